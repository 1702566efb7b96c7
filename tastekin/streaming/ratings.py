"""Ratings and rating statistics, updated incrementally from the live feed.

Events count however late they arrive, so these jobs use no watermark and retain their state
indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.functions.dates import MICROS_PER_HOUR, micros_between, utc_day
from tastekin.operators import feed, refresh
from tastekin.operators.ratings import RATING_KEY, filter_valid_ratings
from tastekin.plans import sql
from tastekin.plans.inputs import open_store
from tastekin.session import job
from tastekin.sources.store import Store
from tastekin.sources.tables import stream_table
from tastekin.streaming.runner import run_stream


@job
def stream_current_ratings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest rating for each user and movie, using only the feed."""
    latest_df = feed.winning_events(stream_table(spark, folder, "rating_feed")).drop(
        "rated_at"
    )
    store = Store(spark, output, "stream_current_ratings")
    store.declare("ratings", latest_df.schema, key=RATING_KEY)
    changes_df = latest_df.withColumn("deleted", F.col("rating") == feed.WITHDRAWN)
    run_stream(
        changes_df,
        store,
        lambda batch_df: store.upsert("ratings", batch_df),
        every,
        mode="update",
    )
    return store.read("ratings")


STREAM_CURRENT_RATINGS_SQL = f"""
SELECT user_id, movie_id, event_id, rating FROM {sql.LATEST_EVENTS} WHERE rating <> 0"""


@job
def stream_user_averages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's mean rating as feed events are applied to the training ratings."""
    store = open_store(
        spark, folder, output, "stream_user_averages", refresh.start_user_means
    )

    def process_batch(batch_df: DataFrame) -> None:
        refresh.update_user_means(store, feed.apply_events(store, batch_df))

    run_stream(stream_table(spark, folder, "rating_feed"), store, process_batch, every)
    return refresh.user_means(store).withColumnRenamed("mean", "mean_rating")


STREAM_USER_AVERAGES_SQL = f"""
SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating
FROM {sql.MERGED_RATINGS} GROUP BY user_id"""


@job
def stream_daily_movie_ratings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    late_after_hours: int = 48,
) -> DataFrame:
    """Aggregate ratings per movie and UTC day, counting late arrivals separately."""
    is_late = (
        micros_between("rated_at", "received_at") > late_after_hours * MICROS_PER_HOUR
    )
    daily_df = (
        filter_valid_ratings(stream_table(spark, folder, "rating_feed"))
        .filter("rated_at IS NOT NULL")
        .dropDuplicates(["event_id"])
        .groupBy(utc_day("rated_at").alias("rated_on"), "movie_id")
        .agg(
            F.count_if(~is_late).alias("ratings"),
            F.avg(F.when(~is_late, F.col("rating"))).alias("mean_rating"),
            F.count_if(is_late).alias("late"),
        )
    )
    store = Store(spark, output, "stream_daily_movie_ratings")
    store.declare("daily", daily_df.schema, key=["rated_on", "movie_id"])
    run_stream(
        daily_df,
        store,
        lambda batch_df: store.upsert("daily", batch_df),
        every,
        mode="update",
    )
    return store.read("daily")


STREAM_DAILY_MOVIE_RATINGS_SQL = f"""
SELECT make_timestamp(epoch_us(rated_at))::DATE AS rated_on, movie_id,
       count(*) FILTER (on_time) AS ratings, avg(rating) FILTER (on_time) AS mean_rating,
       count(*) FILTER (NOT on_time) AS late
FROM (SELECT DISTINCT *, epoch(received_at) - epoch(rated_at) <= 48 * 3600 AS on_time
      FROM {sql.usable("rating_feed")} WHERE rated_at IS NOT NULL)
GROUP BY ALL"""
