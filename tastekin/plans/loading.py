"""Ingestion jobs that parse raw lines into typed ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.plans import sql
from tastekin.session import job
from tastekin.sources import delimited, sheet
from tastekin.sources.store import Store
from tastekin.sources.tables import read_table


@job
def load_ratings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all rating files into one typed table, using each file's own separator.

    Writes ``ratings`` and ``quarantine`` to the store at ``output``. A rerun overwrites both.
    """
    parsed = delimited.keep_parsed(_read_parsed_lines(spark, folder))
    store = Store(spark, output)
    store.replace_all(
        ratings=delimited.accepted(parsed), quarantine=delimited.rejected(parsed)
    )
    store.commit()
    return store.read("ratings")


LOAD_RATINGS_SQL = f"""
SELECT line_id, dataset, user_id, movie_id, rating
FROM {sql.LISTED_LINES} WHERE status = 'accepted'"""


@job
def rejected_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List the malformed rating lines with a rejection reason, so they can be fixed upstream."""
    return delimited.rejected(_read_parsed_lines(spark, folder))


REJECTED_RATING_LINES_SQL = f"""
SELECT line_id, file_id,
       CASE WHEN movie_id IS NULL THEN 'bad_movie'
            WHEN rating IS NULL THEN 'bad_rating' ELSE 'out_of_range' END AS reason,
       line
FROM {sql.LISTED_LINES} WHERE status = 'rejected'"""


@job
def rating_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each file's accepted rating count with its declared row count."""
    files = read_table(spark, folder, "rating_files")
    return delimited.check_declared_counts(_read_parsed_lines(spark, folder), files)


RATING_COUNT_CHECK_SQL = f"""
SELECT *, CASE WHEN declared_rows IS NULL THEN 'undeclared' WHEN accepted = declared_rows THEN 'ok'
               WHEN accepted < declared_rows THEN 'short' ELSE 'over' END AS status
FROM (SELECT file_id, {sql.STATUS_COUNTS}, f.declared_rows
      FROM {sql.LISTED_LINES} FULL JOIN rating_files f USING (file_id) GROUP BY ALL)"""


@job
def personal_ratings(
    spark: SparkSession, folder: str, user_id: int = sheet.SHEET_USER_ID
) -> DataFrame:
    """Parse the personal sheet into ratings for a new user."""
    return sheet.parse_sheet_ratings(
        read_table(spark, folder, "personal_lines"), user_id
    )


PERSONAL_RATINGS_SQL = f"SELECT * FROM {sql.SHEET_RATINGS}"


@job
def personal_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the movie title lookup table from the personal sheet."""
    return sheet.parse_sheet_titles(read_table(spark, folder, "personal_lines"))


PERSONAL_TITLES_SQL = f"SELECT * FROM {sql.SHEET_TITLES}"


@job
def augmented_ratings(
    spark: SparkSession, folder: str, user_id: int = sheet.SHEET_USER_ID
) -> DataFrame:
    """Append the personal sheet's ratings to those of the tab-separated train and test files."""
    lines = read_table(spark, folder, "rating_lines").filter(
        F.col("dataset").isin("train", "test")
    )
    ratings = delimited.accepted(delimited.parse_lines(lines))
    return sheet.union_personal_ratings(
        ratings, personal_ratings(spark, folder, user_id)
    )


AUGMENTED_RATINGS_SQL = f"SELECT * FROM {sql.AUGMENTED_RATINGS}"


def _read_parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines, files = (
        read_table(spark, folder, name) for name in ("rating_lines", "rating_files")
    )
    return delimited.parse_listed_lines(lines, files)
