"""Evaluation metrics for predictors on held-out ratings.

Throughout this module, ``scored_df`` holds test ratings with one prediction column per predictor,
as returned by ``predictors.predict_all``, and ``prediction_cols`` names those columns.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import quantize_score, snap_to_zero
from tastekin.operators.baseline import Predictor
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.ratings import RATING_KEY, get_distinct_pairs
from tastekin.operators.weighted import NearestNeighbours
from tastekin.scaling.skew import attach, build_ranking_order, top_k, union_all
from tastekin.sources.scratch import materialize, materialize_each

# Candidate neighbourhood sizes.
DEFAULT_K_VALUES = (10, 30, 50, 100, 200, 300, 400, 800, 943)
SUPPORT_BUCKETS = (0, 1, 5, 20, 100)
PERCENTILES = (25, 50, 75, 90, 95, 99)
MIN_LIKED_RATING = 4.0


def absolute_error(prediction_col: str = "prediction") -> Column:
    """Return the absolute difference between the prediction and the actual rating."""
    return F.abs(F.col(prediction_col) - F.col("rating"))


def mean_absolute_error(prediction_col: str = "prediction") -> Column:
    """Return an aggregate expression for the mean absolute error (MAE)."""
    return snap_to_zero(F.avg(absolute_error(prediction_col)))


def errors(predictor: Predictor, test: DataFrame) -> DataFrame:
    """Return exactly one row with the rating count (``scored``), ``mae`` and ``rmse``."""
    return predictor.predict(test.select(*RATING_KEY, "rating")).agg(
        F.count("*").alias("scored"),
        mean_absolute_error().alias("mae"),
        snap_to_zero(F.sqrt(F.avg(absolute_error() ** 2))).alias("rmse"),
    )


def compare_errors(predictors: dict[str, Predictor], test: DataFrame) -> DataFrame:
    """Return one row of ``errors`` metrics per ``predictor``."""
    error_fns = (partial(errors, predictor, test) for predictor in predictors.values())
    results = zip(
        predictors,
        materialize_each(test.sparkSession, "errors", test.count(), *error_fns),
    )
    return union_all(
        df.select(F.lit(name).alias("predictor"), "*") for name, df in results
    )


def compute_errors_by_k(
    model: NearestNeighbours, test: DataFrame, sizes: Sequence[int] = DEFAULT_K_VALUES
) -> DataFrame:
    """Compute the ``mae`` and the count of ``supported`` ratings per neighbourhood size ``k``."""
    metrics_df = (
        model.predict_at(test.select(*RATING_KEY, "rating"), sizes)
        .groupBy("k")
        .agg(
            mean_absolute_error().alias("mae"),
            F.count_if("supported").alias("supported"),
        )
    )
    k_values_df = test.sparkSession.tvf.explode(F.lit(list(sizes))).toDF("k")
    return k_values_df.join(metrics_df, "k", "left").fillna(0, ["supported"])


def compute_errors_by_support(
    scored_df: DataFrame, prediction_cols: Sequence[str], matrix: RatingMatrix
) -> DataFrame:
    """Compute MAE bucketed by the number of training ratings for the user and for the movie."""

    def support_bucket(count_col: str) -> Column:
        bounds_met = (
            F.when(F.col(count_col) >= lower_bound, lower_bound)
            for lower_bound in SUPPORT_BUCKETS
        )
        return F.greatest(F.lit(0), *bounds_met)

    support_df = scored_df.join(
        matrix.users.select("user_id", "movies"), "user_id", "left"
    )
    support_df = support_df.join(matrix.movies, "movie_id", "left")
    bucket_cols = support_bucket("movies").alias("user_band"), support_bucket(
        "raters"
    ).alias("movie_band")
    return compute_errors_by_group(support_df, prediction_cols, *bucket_cols)


def compute_errors_by_group(
    scored_df: DataFrame, prediction_cols: Sequence[str], *group_cols: Column | str
) -> DataFrame:
    """Compute the rating count (``scored``) and each predictor's ``<name>_mae`` per group."""
    mae_cols = (
        mean_absolute_error(name).alias(f"{name}_mae") for name in prediction_cols
    )
    return scored_df.groupBy(*group_cols).agg(F.count("*").alias("scored"), *mae_cols)


def compute_calibration(
    scored_df: DataFrame, prediction_cols: Sequence[str]
) -> DataFrame:
    """Compare predicted and actual ratings per predictor and rounded prediction (``stars``)."""
    unpivoted_df = scored_df.unpivot(
        ["rating"], list(prediction_cols), "predictor", "prediction"
    ).dropna()
    stars = F.floor(quantize_score("prediction") / 1e9 + 0.5).cast("int")
    return unpivoted_df.groupBy("predictor", stars.alias("stars")).agg(
        F.count("*").alias("scored"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
        mean_absolute_error().alias("mae"),
    )


def compute_ndcg(
    scored_df: DataFrame, prediction_cols: Sequence[str], cutoff: int = 10
) -> DataFrame:
    """Compute each predictor's ``<name>_ndcg`` for every user with multiple test ``movies``.

    NDCG is the normalized discounted cumulative gain over the top ``cutoff`` ranks.
    """
    scored_df = materialize(scored_df.withColumn("ideal", F.col("rating")), "scored")
    unpivoted_df = scored_df.unpivot(
        [*RATING_KEY, "rating"], [*prediction_cols, "ideal"], "ordered_by", "score"
    )
    dcg_df = (
        top_k(
            unpivoted_df,
            ["user_id", "ordered_by"],
            build_ranking_order("score", "movie_id"),
            cutoff,
        )
        .groupBy("user_id")
        .pivot("ordered_by", [*prediction_cols, "ideal"])
        .agg(F.expr("sum(rating / log2(rank + 1))"))
    )
    eligible_users_df = (
        scored_df.groupBy("user_id")
        .agg(F.count("*").alias("movies"))
        .filter("movies > 1")
    )
    ndcg_cols = (
        (F.col(name) / F.col("ideal")).alias(f"{name}_ndcg") for name in prediction_cols
    )
    return eligible_users_df.join(dcg_df, "user_id").select(
        "user_id", "movies", *ndcg_cols
    )


def compute_error_percentiles(
    predictor: Predictor, test: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate the ``abs_error`` at each percentile ``pct``, to within 0.01 of a percentile."""
    quantiles = [pct / 100 for pct in percentiles]
    estimates_col = F.percentile_approx(
        absolute_error(), quantiles, accuracy=10_000
    ).alias("estimates")
    estimates_df = predictor.predict(test.select(*RATING_KEY, "rating")).agg(
        estimates_col
    )
    exploded_df = estimates_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("at", "pct")
    )
    return exploded_df.selectExpr("pct", "estimates[at] AS abs_error")


def get_liked_unseen_movies(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the movies that training users liked in the test set and did not rate in training."""
    liked_df = get_distinct_pairs(test.filter(F.col("rating") >= MIN_LIKED_RATING))
    unseen_df = liked_df.join(get_distinct_pairs(train), RATING_KEY, "left_anti")
    return attach(unseen_df, train.select("user_id").distinct(), "user_id", "inner")


def compute_precision_recall(
    recommendations_df: DataFrame, liked_df: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute mean precision and recall at each cutoff ``n``, treating liked movies as relevant."""
    hit_counts = (F.expr(f"count_if(rank <= {n}) AS hits_{n}") for n in cutoffs)
    ranks_df = liked_df.join(recommendations_df, RATING_KEY, "left")
    user_hits_df = ranks_df.groupBy("user_id").agg(
        F.count("*").alias("liked"), *hit_counts
    )
    metric_structs = (
        F.struct(
            F.lit(n).alias("n"),
            F.count("*").alias("users"),
            F.expr(f"coalesce(sum(hits_{n}), 0) AS hits"),
            F.expr(f"avg(hits_{n}) / {n} AS mean_precision"),
            F.expr(f"avg(hits_{n} / liked) AS mean_recall"),
        )
        for n in cutoffs
    )
    return user_hits_df.agg(F.array(*metric_structs).alias("rates")).select(
        F.inline("rates")
    )
