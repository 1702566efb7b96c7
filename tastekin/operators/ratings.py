"""Validation and deduplication of rating rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.functions.stars import FIVE_STAR_SCALE, RatingScale

RATING_KEY = ["user_id", "movie_id"]


def is_valid_rating(scale: RatingScale = FIVE_STAR_SCALE) -> Column:
    """Return a predicate for rows with non-null user and movie ids and a rating on the scale."""
    return F.isnotnull("user_id") & F.isnotnull("movie_id") & scale.holds("rating")


def filter_valid_ratings(
    ratings: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Keep only valid rows. Operators expect validated ratings unless documented otherwise."""
    return ratings.filter(is_valid_rating(scale))


def get_latest_ratings(
    ratings: DataFrame, order: Column | str = "rating_id"
) -> DataFrame:
    """Deduplicate to one ``rating`` per user and movie, keeping the latest by ``order``."""
    return ratings.groupBy(*RATING_KEY).agg(F.max_by("rating", order).alias("rating"))


def get_distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs, dropping rows where either id is null."""
    return df.select(*RATING_KEY).dropna().distinct()


def create_single_row_df(spark: SparkSession, **ids: int) -> DataFrame:
    """Create a one-row DataFrame of ids, for querying a single user, movie or pair."""
    values = ", ".join(f"{int(value)}L" for value in ids.values())
    return spark.sql(f"VALUES ({values})").toDF(*ids)
