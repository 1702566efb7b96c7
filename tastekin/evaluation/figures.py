"""Report metrics, returned as rows of ``section``, ``metric`` and ``value``.

In addition to errors over the full test set, each report spot-checks a few users and a movie.
Section and metric names are fixed by the report format. Input ratings must include the ``line_id``
assigned when they were read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.evaluation.holdout import (
    DEFAULT_K_VALUES,
    mean_absolute_error,
    compute_errors_by_k,
)
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.predictors import fit_predictors, predict_means_and_baseline
from tastekin.operators.ranks import add_similarity_from_lists
from tastekin.operators.ratings import (
    RATING_KEY,
    get_latest_ratings,
    create_single_row_df,
)
from tastekin.operators.recommend import recommend
from tastekin.operators.similarity import add_pair_similarities
from tastekin.operators.weighted import NearestNeighbours
from tastekin.scaling.skew import union_all
from tastekin.session import run_concurrently

K_SWEEP_SECTION = "N.2"
_PERSONAL_LAST_ORDER = f"line_id + if(source = 'personal', {10**36}BD, 0)"


@dataclass(frozen=True)
class SpotCheck:
    """The user and movie to spot-check in reports, and the other users to compare against."""

    user: int = 1
    movie: int = 1
    peer: int = 2
    neighbours: Sequence[int] = (1, 864, 886)
    k: int = 10

    @property
    def prediction_name(self) -> str:
        return f"PredUser{self.user}Item{self.movie}"

    def pair(self, spark: SparkSession) -> DataFrame:
        return create_single_row_df(spark, user_id=self.user, movie_id=self.movie)

    def added_to(self, test: DataFrame) -> DataFrame:
        """Append the spot-check pair to the test set with a null rating, so one pass scores both."""
        pair_df = self.pair(test.sparkSession)
        return test.select(*RATING_KEY, "rating").unionByName(
            pair_df, allowMissingColumns=True
        )


DEFAULT_SPOT_CHECK = SpotCheck()


def compute_baseline_metrics(
    train: DataFrame, test: DataFrame, spot_check: SpotCheck = DEFAULT_SPOT_CHECK
) -> DataFrame:
    """Compute B.1 (averages used in the spot-check prediction) and B.2 (MAE of four baselines)."""
    mae_metrics = {
        "1.GlobalAvgMAE": mean_absolute_error("global_mean"),
        "2.UserAvgMAE": mean_absolute_error("user_mean"),
        "3.ItemAvgMAE": mean_absolute_error("movie_mean"),
        "4.BaselineMAE": mean_absolute_error(),
    }
    predictions_df = predict_means_and_baseline(train, spot_check.added_to(test))
    return _aggregate_metrics(
        predictions_df, {"B.1": _average_aggregates(spot_check), "B.2": mae_metrics}
    )


def compute_cluster_metrics(
    train: DataFrame, test: DataFrame, spot_check: SpotCheck = DEFAULT_SPOT_CHECK
) -> DataFrame:
    """Compute D.1: the averages used in the spot-check prediction and the baseline MAE."""
    predictions_df = predict_means_and_baseline(train, spot_check.added_to(test))
    return _aggregate_metrics(
        predictions_df,
        {"D.1": _average_aggregates(spot_check) | {"6.Mae": mean_absolute_error()}},
    )


def compute_personalized_metrics(
    train: DataFrame, test: DataFrame, spot_check: SpotCheck = DEFAULT_SPOT_CHECK
) -> DataFrame:
    """Compute P.1 to P.3: spot checks and MAE for uniform, cosine and Jaccard similarity."""
    spark = train.sparkSession
    pairs_df = spot_check.added_to(test)
    predictors = fit_predictors(train, ("uniform", "cosine", "jaccard"), "line_id")
    prediction_dfs = run_concurrently(
        spark,
        *(partial(predictor.predict, pairs_df) for predictor in predictors.values()),
    )
    name = spot_check.prediction_name
    prediction = _spot_check_value("prediction")
    predictor_metrics = (
        {"P.1": {f"1.{name}": prediction, "2.OnesMAE": mean_absolute_error()}},
        {
            "P.2": {
                f"2.{name}": prediction,
                "3.AdjustedCosineMAE": mean_absolute_error(),
            }
        },
        {
            "P.3": {
                f"2.{name}": prediction,
                "3.JaccardPersonalizedMAE": mean_absolute_error(),
            }
        },
    )

    user_pair_df = create_single_row_df(
        spark, user_id=spot_check.user, other_id=spot_check.peer
    )
    similarity_df = add_pair_similarities(predictors["cosine"].matrix, user_pair_df)
    similarity_metrics = {
        "P.2": {
            f"1.AdjustedCosineUser{spot_check.user}User{spot_check.peer}": F.max(
                "cosine"
            )
        },
        "P.3": {
            f"1.JaccardUser{spot_check.user}User{spot_check.peer}": F.max("jaccard")
        },
    }
    return union_all(
        [
            _aggregate_metrics(similarity_df, similarity_metrics),
            *map(_aggregate_metrics, prediction_dfs, predictor_metrics),
        ]
    )


def compute_knn_metrics(
    train: DataFrame,
    test: DataFrame,
    spot_check: SpotCheck = DEFAULT_SPOT_CHECK,
    k_values: Sequence[int] = DEFAULT_K_VALUES,
) -> DataFrame:
    """Compute N.1 (similarities and a prediction at the spot-check ``k``) and N.2 (MAE by ``k``)."""
    matrix = RatingMatrix.of(get_latest_ratings(train, "line_id"))
    model = NearestNeighbours.fit(
        matrix, max(spot_check.k, *k_values), spot_check.added_to(test)
    )
    pair_df = spot_check.pair(train.sparkSession)
    spot_check_model = model.narrowed(pair_df).truncated(spot_check.k)

    def metric_columns(
        section: str, metric: Column | str, k: Column | int, value_col: str
    ) -> list[Column]:
        fields = {
            "section": section,
            "metric": metric,
            "k": k,
            "value": F.col(value_col),
        }
        return [F.lit(value).alias(name) for name, value in fields.items()]

    neighbour_ids = F.posexplode(F.lit(list(spot_check.neighbours))).alias(
        "at", "other_id"
    )
    similarity_df = add_similarity_from_lists(
        spot_check_model.lists, pair_df.select("user_id", neighbour_ids)
    )
    similarity_name = F.format_string(
        f"%d.k{spot_check.k}u{spot_check.user}v%d", F.col("at") + 1, "other_id"
    )
    prediction_name = f"{len(spot_check.neighbours) + 1}.{spot_check.prediction_name}"
    errors_by_k_df = compute_errors_by_k(model, test, k_values)
    return union_all(
        [
            similarity_df.select(
                metric_columns("N.1", similarity_name, spot_check.k, "similarity")
            ),
            spot_check_model.predict(pair_df).select(
                metric_columns("N.1", prediction_name, spot_check.k, "prediction")
            ),
            errors_by_k_df.select(
                metric_columns(K_SWEEP_SECTION, "1.kNN-Mae", F.col("k"), "mae")
            ),
        ]
    )


def compute_recommender_metrics(
    ratings: DataFrame,
    titles: DataFrame,
    user_id: int,
    spot_check: SpotCheck = DEFAULT_SPOT_CHECK,
) -> DataFrame:
    """Compute R.1 (the spot-check prediction) and R.2 (a user's top unseen movies, with titles).

    ``ratings`` is the output of ``sheet.union_personal_ratings``. When deduplicating, personal
    ratings take precedence over the dataset, then later lines over earlier ones.
    """
    pair_df = spot_check.pair(ratings.sparkSession)
    user_df = create_single_row_df(ratings.sparkSession, user_id=user_id)
    matrix = RatingMatrix.of(get_latest_ratings(ratings, F.expr(_PERSONAL_LAST_ORDER)))
    model = NearestNeighbours.fit(
        matrix, users=user_df.union(pair_df.select("user_id"))
    )
    spot_check_df = model.predict(pair_df).selectExpr(
        "*", "1 AS rank", "string(NULL) AS title"
    )
    recommendations_df = recommend(model, users=user_df).join(
        titles, "movie_id", "left"
    )
    return union_all(
        df.select(
            F.lit(section).alias("section"), "rank", *RATING_KEY, "title", "prediction"
        )
        for section, df in (("R.1", spot_check_df), ("R.2", recommendations_df))
    )


def _average_aggregates(spot_check: SpotCheck) -> dict[str, Column]:
    return {
        "1.GlobalAvg": _spot_check_value("global_mean"),
        f"2.User{spot_check.user}Avg": _spot_check_value("user_mean"),
        f"3.Item{spot_check.movie}Avg": _spot_check_value("movie_mean"),
        f"4.Item{spot_check.movie}AvgDev": _spot_check_value("deviation"),
        f"5.{spot_check.prediction_name}": _spot_check_value("prediction"),
    }


def _spot_check_value(col_name: str) -> Column:
    """Return an aggregate that reads a column from the spot-check row, whose rating is null."""
    return F.max(F.when(F.isnull("rating"), F.col(col_name)))


def _aggregate_metrics(
    rows: DataFrame, sections: dict[str, dict[str, Column]]
) -> DataFrame:
    """Compute the aggregates of all sections in a single pass and return one row per metric."""
    metric_structs = (
        F.struct(F.lit(section), F.lit(metric), value.alias("value"))
        for section, metrics in sections.items()
        for metric, value in metrics.items()
    )
    metrics_df = rows.agg(F.array(*metric_structs).alias("cells")).select(
        F.inline("cells")
    )
    return metrics_df.toDF("section", "metric", "value")
