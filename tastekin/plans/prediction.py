"""Jobs that predict ratings for the requested user-movie pairs."""

from pyspark.sql import DataFrame, SparkSession

from tastekin.operators.baseline import Baseline
from tastekin.operators.history import compute_point_in_time_averages
from tastekin.operators.predictors import (
    fit_predictors,
    predict_with_similarities,
    predict_means_and_baseline,
    add_mean_ratings,
)
from tastekin.operators.ratings import get_latest_ratings
from tastekin.operators.similarity import COSINE, JACCARD
from tastekin.operators.weighted import (
    NEIGHBOURS,
    AllRatersPredictor,
    NearestNeighbours,
    uniform_predictor,
)
from tastekin.plans import sql
from tastekin.plans.inputs import (
    prediction_requests,
    read_training_ratings,
    build_training_matrix,
)
from tastekin.session import job
from tastekin.sources.tables import read_table

_REQUESTS_SQL = "(SELECT request_id, user_id, movie_id FROM prediction_requests)"


@job
def predict_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict from the global mean, the user's mean and the movie's mean."""
    user_means, movie_means = fit_predictors(
        read_training_ratings(spark, folder), ("user", "movie")
    ).values()
    return add_mean_ratings(prediction_requests(spark, folder), user_means, movie_means)


PREDICT_AVERAGES_SQL = f"SELECT * FROM {sql.means(sql.TRAIN, _REQUESTS_SQL)}"


@job
def point_in_time_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the global, user and movie means as of each request's timestamp.

    Uses the training ratings and the feed events received before the request.
    """
    requests, feed = (
        read_table(spark, folder, name)
        for name in ("prediction_requests", "rating_feed")
    )
    return compute_point_in_time_averages(
        requests, get_latest_ratings(read_training_ratings(spark, folder)), feed
    )


POINT_IN_TIME_AVERAGES_SQL = f"""
WITH known AS (
    SELECT request_id, k.user_id, k.movie_id, rating, NULL AS event
    FROM prediction_requests, {sql.LATEST_TRAIN} k
    UNION ALL
    SELECT request_id, e.user_id, e.movie_id, rating, [epoch_us(rated_at), event_id]
    FROM prediction_requests JOIN {sql.VALID_EVENTS} e ON received_at < requested_at),
standing AS (
    SELECT request_id, user_id AS rater, movie_id AS rated, rating FROM known
    QUALIFY row_number() OVER (PARTITION BY request_id, user_id, movie_id
                               ORDER BY event DESC NULLS LAST) = 1 AND rating <> 0)
SELECT request_id, avg(rating) AS global_mean,
       count(*) FILTER (rater = user_id) AS user_ratings,
       coalesce(avg(rating) FILTER (rater = user_id), avg(rating)) AS user_mean,
       count(*) FILTER (rated = movie_id) AS movie_ratings,
       coalesce(avg(rating) FILTER (rated = movie_id), avg(rating)) AS movie_mean
FROM prediction_requests LEFT JOIN standing USING (request_id) GROUP BY request_id"""


@job
def predict_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Predict from the user's mean and the movie's mean deviation."""
    return Baseline.fit(read_training_ratings(spark, folder)).predict(
        prediction_requests(spark, folder)
    )


PREDICT_BASELINE_SQL = f"SELECT * FROM {sql.baseline(sql.TRAIN, _REQUESTS_SQL)}"


@job
def explain_baseline_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each baseline prediction with its deviation and the global, user and movie means."""
    return predict_means_and_baseline(
        read_training_ratings(spark, folder), prediction_requests(spark, folder)
    )


EXPLAIN_BASELINE_PREDICTION_SQL = f"""
SELECT * FROM {sql.baseline(sql.TRAIN, sql.means(sql.TRAIN, _REQUESTS_SQL))}"""


@job
def predict_uniform(spark: SparkSession, folder: str) -> DataFrame:
    """Predict from all raters of the movie, weighted equally."""
    predictor = uniform_predictor(build_training_matrix(spark, folder))
    return predictor.predict(prediction_requests(spark, folder))


PREDICT_UNIFORM_SQL = f"SELECT * FROM {sql.baseline(sql.LATEST_TRAIN, _REQUESTS_SQL)}"


@job
def predict_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Predict from all raters of the movie, weighted by adjusted cosine similarity."""
    predictor = AllRatersPredictor(build_training_matrix(spark, folder), COSINE)
    return predictor.predict(prediction_requests(spark, folder))


PREDICT_COSINE_SQL = (
    f"SELECT * FROM {sql.predict_all_raters(sql.LATEST_TRAIN, _REQUESTS_SQL, 'cosine')}"
)


@job
def predict_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Predict from all raters of the movie, weighted by Jaccard similarity."""
    predictor = AllRatersPredictor(build_training_matrix(spark, folder), JACCARD)
    return predictor.predict(prediction_requests(spark, folder))


PREDICT_JACCARD_SQL = f"SELECT * FROM {sql.predict_all_raters(sql.LATEST_TRAIN, _REQUESTS_SQL, 'jaccard')}"


@job
def predict_from_similarities(
    spark: SparkSession, folder: str, similarities: str
) -> DataFrame:
    """Predict with precomputed weights from a Parquet table of user_id, other_id and similarity."""
    requests = prediction_requests(spark, folder)
    similarities_df = spark.read.parquet(similarities)
    return predict_with_similarities(
        read_training_ratings(spark, folder), requests, similarities_df
    )


@job
def predict_knn(spark: SparkSession, folder: str, k: int = NEIGHBOURS) -> DataFrame:
    """Predict from the user's nearest neighbours."""
    requests = prediction_requests(spark, folder)
    return NearestNeighbours.fit(
        build_training_matrix(spark, folder), k, requests
    ).predict(requests)


PREDICT_KNN_SQL = f"SELECT * FROM {sql.knn(sql.LATEST_TRAIN, _REQUESTS_SQL)}"


@job
def explain_knn_predictions(
    spark: SparkSession, folder: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Return the three neighbours with the largest absolute contribution to each kNN prediction."""
    requests = prediction_requests(spark, folder)
    top_contributors = NearestNeighbours.fit(
        build_training_matrix(spark, folder), k, requests
    ).explain(requests)
    return top_contributors.select(
        "request_id", "rank", "neighbour_id", "similarity", "contribution"
    )


EXPLAIN_KNN_PREDICTIONS_SQL = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY round(abs(contribution), 9) DESC, neighbour_id)::INT AS rank,
       neighbour_id, similarity, contribution
FROM (SELECT *,
             similarity * dev / sum(abs(similarity)) OVER (PARTITION BY request_id) AS contribution
      FROM prediction_requests
      JOIN (SELECT * EXCLUDE (rank) FROM {sql.votes(sql.LATEST_TRAIN, sql.neighbours(sql.LATEST_TRAIN, 300))})
      USING (user_id, movie_id))
WHERE abs(contribution) >= 1e-9 QUALIFY rank <= 3"""
