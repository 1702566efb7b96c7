"""Input readers shared by the batch jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastekin.operators import feed
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.ratings import (
    RATING_KEY,
    get_latest_ratings,
    filter_valid_ratings,
)
from tastekin.sources.store import Store
from tastekin.sources.tables import read_table


def read_training_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid training ratings, including duplicates."""
    return filter_valid_ratings(read_table(spark, folder, "train_ratings"))


def held_out(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid test ratings, including duplicates."""
    return filter_valid_ratings(read_table(spark, folder, "test_ratings"))


def prediction_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``request_id`` with the user and movie to predict a rating for."""
    return read_table(spark, folder, "prediction_requests").select(
        "request_id", *RATING_KEY
    )


def build_training_matrix(spark: SparkSession, folder: str) -> RatingMatrix:
    """Build the rating matrix from the latest training rating per user and movie."""
    return RatingMatrix.of(get_latest_ratings(read_training_ratings(spark, folder)))


def open_store(
    spark: SparkSession,
    folder: str,
    output: str | None,
    job_name: str,
    on_create: Callable[[Store], None] | None = None,
) -> Store:
    """Open a job's store, initializing it if it has no commits.

    A new store's ledger is seeded with the latest training ratings. ``on_create``, if given, is
    then called before the first commit.
    """
    store = Store(spark, output, job_name)
    if not store.commits:
        feed.start_ledger(
            store, get_latest_ratings(read_training_ratings(spark, folder))
        )
        if on_create:
            on_create(store)
        store.commit()
    return store
