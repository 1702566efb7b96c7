"""Jobs that compute descriptive statistics for the training ratings."""

from pyspark.sql import DataFrame, SparkSession

from tastekin.functions.stars import FIVE_STAR_SCALE
from tastekin.operators import statistics
from tastekin.operators.baseline import (
    GroupMeans,
    compute_mean_deviations,
    normalize_ratings,
)
from tastekin.operators.ratings import RATING_KEY, get_latest_ratings
from tastekin.plans import sql
from tastekin.plans.inputs import held_out, read_training_ratings
from tastekin.session import job
from tastekin.sources.tables import read_table


@job
def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training rows, valid ratings, users and movies, and compute the global mean."""
    return statistics.summarize_ratings(read_table(spark, folder, "train_ratings"))


RATING_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM train_ratings) AS rows_read, count(*) AS ratings,
       count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       avg(rating) AS mean_rating
FROM {sql.TRAIN}"""


@job
def user_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rating count, distinct movie count and mean rating per user."""
    return statistics.compute_average_ratings(
        read_training_ratings(spark, folder), "user_id", movies="movie_id"
    )


USER_AVERAGES_SQL = f"""
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating
FROM {sql.TRAIN} GROUP BY user_id"""


@job
def movie_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rating count, distinct rater count and mean rating per rated movie."""
    return statistics.compute_average_ratings(
        read_training_ratings(spark, folder), "movie_id", raters="user_id"
    )


MOVIE_AVERAGES_SQL = f"""
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
FROM {sql.TRAIN} GROUP BY movie_id"""


@job
def movie_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each movie's average normalized deviation from its raters' mean ratings."""
    return compute_mean_deviations(
        _read_normalized_ratings(spark, folder)
    ).withColumnRenamed("deviation", "mean_dev")


MOVIE_DEVIATIONS_SQL = f"""
SELECT movie_id, ratings, d AS mean_dev FROM {sql.compute_movie_deviations(sql.TRAIN)}"""


@job
def catalogue_rating_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rating mean and stddev per catalogue movie, to find divisive and unrated ones."""
    return statistics.compute_rating_spread(
        read_training_ratings(spark, folder), read_table(spark, folder, "movies")
    )


CATALOGUE_RATING_SPREAD_SQL = f"""
SELECT movie_id, title, count(rating) AS ratings, coalesce(avg(rating), 0) AS mean_rating,
       coalesce(stddev_pop(rating), 0) AS std_rating
FROM movies LEFT JOIN {sql.TRAIN} USING (movie_id) GROUP BY movie_id, title"""


@job
def normalized_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Center each rating on its user's mean and divide by that mean's distance to the scale end."""
    scale = FIVE_STAR_SCALE.room("rating", "user_mean").alias("scale")
    return _read_normalized_ratings(spark, folder).select(
        "rating_id", *RATING_KEY, "user_mean", scale, "dev"
    )


NORMALIZED_RATINGS_SQL = f"""
SELECT rating_id, user_id, movie_id, mean AS user_mean,
       CASE WHEN rating > mean THEN 5 - mean WHEN rating < mean THEN mean - 1 ELSE 1 END AS scale,
       dev
FROM {sql.deviations(sql.TRAIN)}"""


@job
def unit_norm_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """L2-normalize each user's deviations, so that cosine similarity reduces to a dot product."""
    return statistics.compute_unit_vectors(
        get_latest_ratings(read_training_ratings(spark, folder))
    )


UNIT_NORM_RATINGS_SQL = (
    f"SELECT user_id, movie_id, norm, weight FROM {sql.deviations(sql.LATEST_TRAIN)}"
)


@job
def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Export one sparse vector per user: the rated movie ids and their L2-normalized weights."""
    return statistics.build_user_profiles(unit_norm_ratings(spark, folder))


USER_PROFILES_SQL = f"""
SELECT user_id, max(norm) AS norm, list(movie_id ORDER BY movie_id) AS movie_ids,
       list(weight ORDER BY movie_id) AS weights
FROM {sql.deviations(sql.LATEST_TRAIN)} GROUP BY user_id"""


@job
def repeated_rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate (user, movie) pairs with the latest rating, which neighbourhood models use."""
    return statistics.find_duplicate_pairs(read_training_ratings(spark, folder))


REPEATED_RATING_PAIRS_SQL = f"""
SELECT user_id, movie_id, count(*) AS ratings, count(DISTINCT rating) AS distinct_ratings,
       avg(rating) AS mean_rating, arg_max(rating, rating_id) AS last_rating
FROM {sql.TRAIN} GROUP BY user_id, movie_id HAVING count(*) > 1"""


@job
def holdout_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag test ratings that are cold starts or that leak from the training set."""
    test_df = held_out(spark, folder).select("rating_id", *RATING_KEY)
    return statistics.flag_overlap(read_training_ratings(spark, folder), test_df)


HOLDOUT_OVERLAP_AUDIT_SQL = f"""
WITH train AS {sql.TRAIN}
SELECT rating_id, user_id, movie_id,
       user_id IN (SELECT user_id FROM train) AS known_user,
       movie_id IN (SELECT movie_id FROM train) AS known_movie,
       EXISTS (FROM train WHERE user_id = t.user_id AND movie_id = t.movie_id) AS seen_pair
FROM {sql.TEST} t"""


@job
def approx_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct raters and movies per month and overall, to track rating matrix growth."""
    return statistics.compute_monthly_activity(read_training_ratings(spark, folder))


@job
def neighbour_search_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cost of a neighbour search before running it, bucketed by raters per movie."""
    return statistics.estimate_search_cost(read_training_ratings(spark, folder))


NEIGHBOUR_SEARCH_COST_SQL = f"""
SELECT (2 ** floor(log2(raters)))::BIGINT AS raters_from, count(*) AS movies,
       sum(raters)::BIGINT AS ratings, sum(raters ** 2) AS products
FROM (SELECT count(*) AS raters FROM {sql.LATEST_TRAIN} GROUP BY movie_id) GROUP BY 1"""


def _read_normalized_ratings(spark: SparkSession, folder: str) -> DataFrame:
    ratings = read_training_ratings(spark, folder)
    return normalize_ratings(ratings, GroupMeans.fit(ratings, "user_id").means)
