"""A personal rating sheet: CSV records ``id,title,rating``, most of them left unrated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.functions.stars import FIVE_STAR_SCALE
from tastekin.functions.text import csv_field, to_integer, to_number

# Default user id for the sheet's owner in the rating data.
SHEET_USER_ID = 944


def parse_sheet_ratings(lines: DataFrame, user_id: int = SHEET_USER_ID) -> DataFrame:
    """Return a rating by ``user_id`` for each line with a movie id and a valid star rating."""
    return lines.select(
        "line_id",
        F.lit(user_id).cast("bigint").alias("user_id"),
        to_integer(csv_field("line", 0)).alias("movie_id"),
        to_number(csv_field("line", 2)).alias("rating"),
    ).filter(F.isnotnull("movie_id") & FIVE_STAR_SCALE.holds("rating"))


def parse_sheet_titles(lines: DataFrame) -> DataFrame:
    """Return the last non-empty ``title`` for each movie."""
    titles = lines.select(
        "line_id",
        to_integer(csv_field("line", 0)).alias("movie_id"),
        csv_field("line", 1).alias("title"),
    ).filter("movie_id IS NOT NULL AND title <> ''")
    return titles.groupBy("movie_id").agg(F.max_by("title", "line_id").alias("title"))


def union_personal_ratings(
    ratings: DataFrame, personal_ratings: DataFrame
) -> DataFrame:
    """Union both rating sets without deduplicating, tagging ``source`` as "data" or "personal"."""
    columns = ["line_id", "user_id", "movie_id", "rating"]
    base_ratings = ratings.select(F.lit("data").alias("source"), *columns)
    return base_ratings.unionByName(
        personal_ratings.select(F.lit("personal").alias("source"), *columns)
    )
