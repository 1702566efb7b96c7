"""Streaming inference with a static model, and monitoring of prediction quality.

The model is fitted before the first batch and saved alongside the job's store. A resumed run
reloads it, so all predictions come from the same model even if the training ratings have changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.evaluation.holdout import absolute_error
from tastekin.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    period_index,
    utc_day,
)
from tastekin.operators.baseline import Baseline
from tastekin.operators.ratings import RATING_KEY, filter_valid_ratings
from tastekin.operators.requests import Requests, unused_id, with_titles
from tastekin.operators.saved import ROWS, SavedModel, save
from tastekin.operators.weighted import NearestNeighbours
from tastekin.plans import sql
from tastekin.plans.inputs import read_training_ratings, build_training_matrix
from tastekin.plans.recommendation import RECOMMEND_ON_REQUEST_SQL
from tastekin.session import job
from tastekin.sources.scratch import materialize
from tastekin.sources.store import Store
from tastekin.sources.tables import read_table, stream_table
from tastekin.streaming.runner import add_to_totals, run_stream

_EVENTS_SQL = f"(SELECT DISTINCT * FROM {sql.usable('rating_feed')})"


@job
def stream_predictions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming prediction request exactly once, using the user's nearest neighbours."""
    store = Store(spark, output, "stream_predictions")
    store.declare("answers", "request_id BIGINT, prediction DOUBLE")
    model = _load_static_neighbours(store, folder)

    def process_batch(batch_df: DataFrame) -> None:
        store.append("answers", model.predict(batch_df))

    run_stream(
        stream_table(spark, folder, "prediction_requests"), store, process_batch, every
    )
    return store.read("answers")


STREAM_PREDICTIONS_SQL = f"""
SELECT request_id, prediction FROM {sql.knn(sql.LATEST_TRAIN, "prediction_requests")}"""


@job
def stream_recommendations(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Serve each incoming recommendation request exactly once, with titles from the catalogue."""
    store = Store(spark, output, "stream_recommendations")
    store.declare(
        "answers",
        "request_id BIGINT, rank INT, user_id BIGINT, movie_id BIGINT, title STRING, "
        "prediction DOUBLE",
    )
    model = _load_static_neighbours(store, folder)
    title_store = _load_static_titles(store, folder)
    user_rows_df = model.store.read(ROWS)
    sentinel_id = unused_id(user_rows_df)

    def process_batch(batch_df: DataFrame) -> None:
        requests = Requests.of(batch_df, user_rows_df, sentinel_id)
        neighbours = model.recommending_to(requests.users)
        responses_df = materialize(requests.answered_by(neighbours), "answers")
        store.append(
            "answers",
            with_titles(responses_df, title_store.matching("movies", responses_df)),
        )

    run_stream(
        stream_table(spark, folder, "recommendation_requests"),
        store,
        process_batch,
        every,
    )
    return store.read("answers")


STREAM_RECOMMENDATIONS_SQL = RECOMMEND_ON_REQUEST_SQL


@job
def stream_error_monitor(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the baseline's daily MAE and cold starts on live ratings to decide when to refit."""
    store = Store(spark, output, "stream_error_monitor")
    store.declare("daily", "received_on DATE, scored BIGINT, cold BIGINT, error DOUBLE")
    model = _load_static_baseline(store, folder)
    known_users_df = model.user_means.means.selectExpr("user_id", "true AS known_user")
    known_movies_df = model.movies.selectExpr("movie_id", "true AS known_movie")

    def process_batch(batch_df: DataFrame) -> None:
        scored_df = model.predict(batch_df.join(known_movies_df, "movie_id", "left"))
        scored_df = scored_df.join(known_users_df, "user_id", "left")
        daily_df = scored_df.groupBy(utc_day("received_at").alias("received_on")).agg(
            F.count("*").alias("scored"),
            F.expr("count_if(known_user IS NULL OR known_movie IS NULL) AS cold"),
            F.sum(absolute_error()).alias("error"),
        )
        add_to_totals(store, "daily", daily_df)

    run_stream(_stream_rating_events(spark, folder), store, process_batch, every)
    return store.read("daily").selectExpr(
        "received_on", "scored", "cold", "error / scored AS mae"
    )


STREAM_ERROR_MONITOR_SQL = f"""
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, count(*) AS scored,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM {sql.TRAIN})
                        OR movie_id NOT IN (SELECT movie_id FROM {sql.TRAIN})) AS cold,
       avg(abs(prediction - rating)) AS mae
FROM {sql.baseline(sql.TRAIN, _EVENTS_SQL)} GROUP BY 1"""


@job
def stream_request_outcomes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    within_hours: int = 24,
) -> DataFrame:
    """Join each request's baseline prediction to the ratings given in the next ``within_hours``.

    Either side of the stream-stream join may arrive first, and arbitrarily late. The join key
    includes the rating's time bucket, so a frequently requested user-movie pair is not compared
    across its entire history.
    """
    window_micros = within_hours * MICROS_PER_HOUR
    request_period = period_index("requested_at", window_micros)
    requests_df = stream_table(spark, folder, "prediction_requests").dropna(
        subset=RATING_KEY
    )
    requests_df = requests_df.withColumn(
        "period", F.explode(F.array(request_period, request_period + 1))
    )
    events_df = _stream_rating_events(spark, folder).withColumn(
        "period", period_index("rated_at", window_micros)
    )
    within_window = micros_between("requested_at", "rated_at").between(0, window_micros)
    matched_df = requests_df.join(events_df, [*RATING_KEY, "period"]).filter(
        within_window
    )

    store = Store(spark, output, "stream_request_outcomes")
    store.declare(
        "outcomes",
        "request_id BIGINT, event_id BIGINT, prediction DOUBLE, rating DOUBLE",
    )
    model = _load_static_baseline(store, folder)
    run_stream(
        matched_df,
        store,
        lambda batch_df: store.append("outcomes", model.predict(batch_df)),
        every,
    )
    return store.read("outcomes")


STREAM_REQUEST_OUTCOMES_SQL = f"""
SELECT request_id, event_id, prediction, rating
FROM {sql.baseline(sql.TRAIN, "prediction_requests")} JOIN {_EVENTS_SQL} USING (user_id, movie_id)
WHERE epoch(rated_at) - epoch(requested_at) BETWEEN 0 AND 24 * 3600"""


def _stream_rating_events(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_ratings(
        stream_table(spark, folder, "rating_feed")
    ).dropDuplicates(["event_id"])


def _load_static_neighbours(store: Store, folder: str) -> SavedModel:
    model_path = f"{store.folder}/model"
    if not Store(store.spark, model_path).commits:
        save(
            NearestNeighbours.fit(build_training_matrix(store.spark, folder)),
            model_path,
        )
    return SavedModel.load(store.spark, model_path)


def _load_static_titles(store: Store, folder: str) -> Store:
    """Return a store with ``movies`` sharded by ID, so a batch reads only the shards it needs."""
    title_store = Store(store.spark, f"{store.folder}/titles")
    if not title_store.commits:
        title_store.replace(
            "movies", read_table(store.spark, folder, "movies"), ["movie_id"]
        )
        title_store.commit()
    return title_store


def _load_static_baseline(store: Store, folder: str) -> Baseline:
    model_path = f"{store.folder}/model"
    if not Store(store.spark, model_path).commits:
        Baseline.fit(read_training_ratings(store.spark, folder)).save(model_path)
    return Baseline.load(store.spark, model_path)
