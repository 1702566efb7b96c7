"""Input table schemas and readers. Each table is a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tastekin.sources.files import SharedPath

_RATING_FIELDS = "rating_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE"

SCHEMAS = {
    "train_ratings": f"{_RATING_FIELDS}, rated_at TIMESTAMP",
    "test_ratings": f"{_RATING_FIELDS}, rated_at TIMESTAMP",
    "dense_train_ratings": _RATING_FIELDS,
    "dense_test_ratings": _RATING_FIELDS,
    "movies": "movie_id BIGINT, title STRING",
    "rating_feed": (
        "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, "
        "rated_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "prediction_requests": (
        "request_id BIGINT, user_id BIGINT, movie_id BIGINT, requested_at TIMESTAMP"
    ),
    "similarity_requests": "request_id BIGINT, user_id BIGINT, other_id BIGINT",
    "recommendation_requests": "request_id BIGINT, user_id BIGINT, list_size INT",
    "rating_lines": "line_id BIGINT, file_id BIGINT, dataset STRING, line STRING",
    "rating_files": "file_id BIGINT, file_name STRING, field_sep STRING, declared_rows BIGINT",
    "personal_lines": "line_id BIGINT, line STRING",
}

BYTES_PER_BATCH = 16 * 2**30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a file stream, splitting any backlog into bounded micro-batches."""
    path = f"{folder}/{name}.parquet"
    if SharedPath(spark, path).is_file():
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        path = f"{folder}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)
