"""Streaming ingestion of raw rating lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.plans import sql
from tastekin.session import job
from tastekin.sources import delimited
from tastekin.sources.store import Store
from tastekin.sources.tables import read_table, stream_table
from tastekin.streaming.runner import add_to_totals, run_stream

TOTALS = (
    "dataset STRING, accepted BIGINT, skipped BIGINT, rejected BIGINT, stars DOUBLE"
)


@job
def stream_load_ratings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest rating lines as they arrive and return the running totals per dataset.

    Writes the ``ratings``, ``quarantine`` and ``totals`` tables to the store at ``output``.
    """
    lines_df = stream_table(spark, folder, "rating_lines")
    parsed_df = delimited.parse_listed_lines(
        lines_df, read_table(spark, folder, "rating_files")
    )
    store = Store(spark, output, "stream_load_ratings")
    store.declare("ratings", delimited.accepted(parsed_df).schema)
    store.declare("quarantine", delimited.rejected(parsed_df).schema)
    store.declare("totals", TOTALS)

    def process_batch(batch_df: DataFrame) -> None:
        store.append("ratings", delimited.accepted(batch_df))
        store.append("quarantine", delimited.rejected(batch_df))
        rating_sum = F.expr("sum(rating) FILTER (WHERE status = 'accepted') AS stars")
        batch_totals_df = batch_df.groupBy("dataset").agg(
            *delimited.status_counts(), rating_sum
        )
        add_to_totals(store, "totals", batch_totals_df)

    run_stream(parsed_df, store, process_batch, every)
    mean_expr = "try_divide(stars, accepted) AS mean_rating"
    return store.read("totals").selectExpr("dataset", *delimited.STATUSES, mean_expr)


STREAM_LOAD_RATINGS_SQL = f"""
SELECT dataset, {sql.STATUS_COUNTS}, avg(rating) FILTER (status = 'accepted') AS mean_rating
FROM {sql.LISTED_LINES} GROUP BY dataset"""
