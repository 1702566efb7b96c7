"""Model selection between the baseline and k-NN models, using a validation split.

Candidates are identified by their number of neighbours ``k``, where k = 0 denotes the baseline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.evaluation.holdout import DEFAULT_K_VALUES, errors, compute_errors_by_k
from tastekin.functions.numbers import quantize_score
from tastekin.operators.baseline import Baseline
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.ratings import RATING_KEY
from tastekin.operators.saved import SavedModel, save
from tastekin.operators.weighted import NearestNeighbours
from tastekin.scaling.skew import attach, add_rank
from tastekin.sources.scratch import materialize
from tastekin.sources.store import Store

# Hold out 1/N of each user's ratings for validation.
VALIDATION_HOLDOUT_SIZE = 5


def mark_validation_split(ratings: DataFrame) -> DataFrame:
    """Keep the latest rating per user and movie, and flag each user's newest as ``held_back``.

    Recency is determined by load order (``rating_id``).
    """
    latest_df = ratings.groupBy(*RATING_KEY).agg(
        F.max_by("rating", "rating_id").alias("rating"),
        F.max("rating_id").alias("rating_id"),
    )
    latest_df = materialize(latest_df, "kept")
    user_counts_df = latest_df.groupBy("user_id").count()
    ranked_df = attach(
        add_rank(latest_df, ["user_id"], [F.desc("rating_id")]),
        user_counts_df,
        "user_id",
        "inner",
    )
    holdout_expr = f"rank <= count div {VALIDATION_HOLDOUT_SIZE} AS held_back"
    return materialize(
        ranked_df.selectExpr(*RATING_KEY, "rating", holdout_expr), "split"
    )


def compute_validation_errors(split_df: DataFrame) -> DataFrame:
    """Fit each candidate on the training rows and compute its ``validation_mae`` on the rest."""
    train_df = split_df.filter("NOT held_back")
    validation_df = split_df.filter("held_back")
    baseline_errors_df = errors(Baseline.fit(train_df), validation_df).selectExpr(
        "0 AS k", "mae AS validation_mae"
    )
    model = NearestNeighbours.fit(
        RatingMatrix.of(train_df), max(DEFAULT_K_VALUES), validation_df
    )
    return materialize(
        baseline_errors_df.union(
            compute_errors_by_k(model, validation_df).select("k", "mae")
        ),
        "validation",
    )


def select_best_k(errors_df: DataFrame) -> int:
    """Return the ``k`` with the lowest MAE to nine decimal places, breaking ties by smaller ``k``."""
    return errors_df.orderBy(quantize_score("validation_mae"), "k").first().k


def save_candidate(ratings: DataFrame, k: int, model_dir: str) -> None:
    """Fit and save a candidate model. ``ratings`` must be deduplicated by user and movie."""
    if k:
        save(NearestNeighbours.fit(RatingMatrix.of(ratings), k), model_dir)
    else:
        Baseline.fit(ratings).save(model_dir)


def load_candidate(spark: SparkSession, model_dir: str) -> Baseline | SavedModel:
    """Load the latest fully saved model. Raises ``FileNotFoundError`` if there is none."""
    model_cls = SavedModel if Store(spark, model_dir).properties.get("k") else Baseline
    return model_cls.load(spark, model_dir)
