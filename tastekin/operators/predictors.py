"""Registry of predictors by name, for jobs that compare them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tastekin.operators.baseline import Baseline, GroupMeans, OverallMean, Predictor
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.ratings import get_latest_ratings
from tastekin.operators.similarity import COSINE, JACCARD
from tastekin.operators.weighted import (
    AllRatersPredictor,
    PrecomputedSimilarityPredictor,
    NearestNeighbours,
    uniform_predictor,
)
from tastekin.session import run_concurrently

# Fitted on all ratings, including a user's repeated ratings of the same movie.
RATINGS_PREDICTORS = {
    "global": OverallMean.fit,
    "user": partial(GroupMeans.fit, key="user_id"),
    "movie": partial(GroupMeans.fit, key="movie_id"),
    "baseline": Baseline.fit,
}
# Fitted on the rating matrix, which holds only the latest rating per user and movie.
MATRIX_PREDICTORS = {
    "uniform": uniform_predictor,
    "cosine": partial(AllRatersPredictor, measure=COSINE),
    "jaccard": partial(AllRatersPredictor, measure=JACCARD),
    "knn": NearestNeighbours.fit,
}
PREDICTOR_NAMES = (*RATINGS_PREDICTORS, *MATRIX_PREDICTORS)


def fit_predictors(
    ratings: DataFrame,
    names: Sequence[str] = PREDICTOR_NAMES,
    order: str = "rating_id",
    users: DataFrame | None = None,
) -> dict[str, Predictor]:
    """Fit the named predictors concurrently. The ``order`` column determines the latest rating.

    Pass ``users`` to restrict the neighbour search to the users who need predictions.
    """
    if not names or set(names) - set(PREDICTOR_NAMES):
        raise ValueError(
            f"Name one or more of these predictors: {', '.join(PREDICTOR_NAMES)}."
        )
    matrix = (
        RatingMatrix.of(get_latest_ratings(ratings, order))
        if MATRIX_PREDICTORS.keys() & set(names)
        else None
    )
    matrix_factories = MATRIX_PREDICTORS | {
        "knn": partial(MATRIX_PREDICTORS["knn"], users=users)
    }

    def fit(name: str) -> Predictor:
        return (
            matrix_factories[name](matrix)
            if name in matrix_factories
            else RATINGS_PREDICTORS[name](ratings)
        )

    fitted = run_concurrently(
        ratings.sparkSession, *(partial(fit, name) for name in names)
    )
    return dict(zip(names, fitted))


def predict_with_similarities(
    ratings: DataFrame, pairs: DataFrame, similarities: DataFrame
) -> DataFrame:
    """Predict ratings for the pairs using ``PrecomputedSimilarityPredictor``."""
    return PrecomputedSimilarityPredictor(
        RatingMatrix.of(get_latest_ratings(ratings)), similarities
    ).predict(pairs)


def predict_all(pairs: DataFrame, predictors: dict[str, Predictor]) -> DataFrame:
    """Add one prediction column per predictor, named after its key in ``predictors``."""
    for name, predictor in predictors.items():
        pairs = predictor.predict(pairs).selectExpr(
            *pairs.columns, f"prediction AS `{name}`"
        )
    return pairs


def add_mean_ratings(
    pairs: DataFrame, users: GroupMeans, movies: GroupMeans
) -> DataFrame:
    """Add ``global_mean``, ``user_mean`` and ``movie_mean`` columns to the pairs."""
    means = {
        "global_mean": OverallMean(users.overall),
        "user_mean": users,
        "movie_mean": movies,
    }
    return predict_all(pairs, means)


def predict_means_and_baseline(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the ``add_mean_ratings`` columns and the baseline's ``deviation`` and ``prediction``."""
    movie_means, baseline = fit_predictors(ratings, ("movie", "baseline")).values()
    return baseline.predict(add_mean_ratings(pairs, baseline.user_means, movie_means))
