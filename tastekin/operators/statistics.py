"""Summary statistics and data quality checks for ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.functions.dates import utc_month
from tastekin.functions.numbers import floor_power_of_two, stable_mean
from tastekin.operators.matrix import add_unit_weights, compute_user_vectors
from tastekin.operators.ratings import RATING_KEY, is_valid_rating
from tastekin.scaling.skew import attach
from tastekin.sources.scratch import materialize

# 2**14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14


def summarize_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Return one row with the input row count and summary statistics of the valid ratings."""
    valid_cols = {
        name: F.when(is_valid_rating(), F.col(name)) for name in (*RATING_KEY, "rating")
    }
    return raw_ratings.withColumns(valid_cols).selectExpr(
        "count(*) AS rows_read",
        "count(rating) AS ratings",
        "count(DISTINCT user_id) AS users",
        "count(DISTINCT movie_id) AS movies",
        "avg(rating) AS mean_rating",
    )


def compute_average_ratings(
    ratings: DataFrame, key: str, **distinct_cols: str
) -> DataFrame:
    """Return the rating count, the requested distinct counts and the mean rating per ``key``."""
    return ratings.groupBy(key).agg(
        F.count("*").alias("ratings"),
        *(
            F.count_distinct(column).alias(alias)
            for alias, column in distinct_cols.items()
        ),
        F.avg("rating").alias("mean_rating"),
    )


def compute_rating_spread(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add each movie's rating count, mean and population standard deviation (0 if unrated)."""
    movie_stats = ratings.groupBy("movie_id").agg(
        F.count("*").alias("ratings"),
        stable_mean("rating").alias("mean_rating"),
        F.expr("if(min(rating) = max(rating), 0, stddev_pop(rating)) AS std_rating"),
    )
    return catalogue.join(movie_stats, "movie_id", "left").fillna(
        0, movie_stats.columns[1:]
    )


def find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Return the duplicate user-movie pairs with their statistics and last loaded rating."""
    pair_stats = ratings.groupBy(*RATING_KEY).agg(
        F.count("*").alias("ratings"),
        F.count_distinct("rating").alias("distinct_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.max_by("rating", "rating_id").alias("last_rating"),
    )
    return pair_stats.filter("ratings > 1")


def flag_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Flag whether each test row's user, movie and user-movie pair appear in the training set."""
    flag_keys = {
        "seen_pair": RATING_KEY,
        "known_movie": ["movie_id"],
        "known_user": ["user_id"],
    }
    flagged = test
    for flag, join_key in flag_keys.items():
        flagged = attach(
            flagged,
            train.select(*join_key).distinct().withColumn(flag, F.lit(True)),
            join_key,
        )
    return flagged.fillna(False, list(flag_keys)).select(
        *test.columns, *reversed(flag_keys)
    )


def compute_unit_vectors(ratings: DataFrame) -> DataFrame:
    """Return each rating's unit-vector ``weight`` and its user's ``norm``.

    The input must have at most one rating per user and movie.
    """
    ratings = materialize(ratings, "ratings")
    user_vectors = materialize(compute_user_vectors(ratings), "users")
    return add_unit_weights(ratings, user_vectors).select(*RATING_KEY, "norm", "weight")


def build_user_profiles(vectors: DataFrame) -> DataFrame:
    """Collect ``compute_unit_vectors`` output into one row per user.

    Each row has the parallel arrays ``movie_ids`` and ``weights``. This format is for export only:
    row size grows with the user's history, so no downstream step uses it.
    """
    sorted_cells = F.expr("sort_array(collect_list(struct(movie_id, weight))) AS cells")
    profiles = vectors.groupBy("user_id", "norm").agg(sorted_cells)
    return profiles.selectExpr(
        "user_id", "norm", "cells.movie_id AS movie_ids", "cells.weight AS weights"
    )


def find_unrated_movies(ratings: DataFrame, user_id: int) -> DataFrame:
    """Return the movies rated by other users but not by ``user_id``, with their rater counts."""
    movie_stats = ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("raters"),
        F.bool_or(F.col("user_id") == user_id).alias("seen"),
    )
    return movie_stats.filter("NOT seen").drop("seen")


def estimate_search_cost(ratings: DataFrame) -> DataFrame:
    """Bucket movies by rater count and count the ``products`` an all-pairs comparison needs."""
    rater_counts = ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("raters")
    )
    return rater_counts.groupBy(floor_power_of_two("raters").alias("raters_from")).agg(
        F.count("*").alias("movies"),
        F.sum("raters").alias("ratings"),
        F.expr("sum(double(raters) * raters) AS products"),
    )


def compute_monthly_activity(ratings: DataFrame) -> DataFrame:
    """Return the rating count and approximate distinct user and movie counts per UTC month.

    Ratings without a timestamp fall under 'undated', and 'all' holds the totals. The data is
    scanned once: the overall estimates come from merging the monthly HyperLogLog sketches.
    """
    month = F.regexp_replace(utc_month("rated_at").cast("string"), "-01$", "")
    sketches = ratings.groupBy(F.coalesce(month, F.lit("undated")).alias("period")).agg(
        F.count("*").alias("ratings"),
        F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        F.hll_sketch_agg("movie_id", SKETCH_PRECISION).alias("movies"),
    )
    sketches = materialize(sketches, "sketches")
    overall = sketches.selectExpr(
        "'all'",
        "coalesce(sum(ratings), 0)",
        "hll_union_agg(users)",
        "hll_union_agg(movies)",
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in ("users", "movies")}
    return sketches.union(overall).withColumns(estimates)
