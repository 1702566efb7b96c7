"""Test every predictor on 16 ratings against expected values computed to six decimal places."""

import pytest

from tastekin.evaluation.holdout import errors, compute_errors_by_k
from tastekin.functions.stars import RatingScale
from tastekin.operators.baseline import Baseline
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.predictors import fit_predictors
from tastekin.operators.similarity import add_pair_similarities
from tastekin.operators.weighted import (
    PrecomputedSimilarityPredictor,
    NearestNeighbours,
)
from tests.support import assert_same_rows, create_df, create_ratings_df

TRAIN = {
    1: {10: 5, 20: 3, 30: 1},
    2: {10: 4, 20: 2, 40: 3},
    3: {10: 1, 20: 5, 30: 4},
    4: {20: 3, 50: 3},
    5: {50: 1, 60: 5},
    6: {10: 5, 30: 1, 60: 5},
}
# User 4 has zero rating variance, (1, 10) is in the training data, and user 9 and movie 99 are unknown.
TEST = {
    (1, 40): 3,
    (2, 30): 2,
    (3, 40): 2,
    (4, 10): 4,
    (5, 10): 2,
    (1, 10): 5,
    (9, 10): 3,
    (1, 99): 4,
    (9, 99): 2,
    (2, 60): 4,
}
BASELINE = [3, 1.933333, 3.333333, 3.75, 3.75, 3.75, 3.867188, 3, 3.1875, 5], 0.870469
PREDICTIONS_AND_MAE = {
    "global": ([3.1875] * 10, 0.9375),
    "user": ([3, 3, 3.333333, 3, 3, 3, 3.1875, 3, 3.1875, 3], 0.970833),
    "movie": ([3, 2, 3, 3.75, 3.75, 3.75, 3.75, 3.1875, 3.1875, 5], 0.8),
    "baseline": BASELINE,
    "uniform": BASELINE,
    "cosine": ([3, 1.617322, 3.333333, 3, 5, 4.83278, 3.1875, 3, 3.1875, 5], 0.925823),
    "jaccard": (
        [3, 2.166667, 3.333333, 3.333333, 5, 3.5, 3.1875, 3, 3.1875, 5],
        1.004167,
    ),
    "one neighbour": ([3, 1, 3.333333, 3, 5, 5, 3.1875, 3, 3.1875, 3], 0.970833),
    "two neighbours": (
        [3, 1, 3.333333, 3, 5, 4.620204, 3.1875, 3, 3.1875, 5],
        1.008813,
    ),
}


def approx_six_decimals(values):
    return pytest.approx(values, abs=1e-6)


@pytest.fixture(scope="module")
def train(spark):
    ratings = {
        (user, movie): r
        for user, user_ratings in TRAIN.items()
        for movie, r in user_ratings.items()
    }
    return create_ratings_df(spark, ratings)


@pytest.fixture(scope="module")
def held_out(spark):
    return create_ratings_df(spark, TEST)


@pytest.fixture(scope="module")
def predictors(train):
    models = fit_predictors(train, order="rating")
    knn = models["knn"]
    return models | {
        "one neighbour": knn.truncated(1),
        "two neighbours": knn.truncated(2),
    }


@pytest.mark.parametrize("name", PREDICTIONS_AND_MAE)
def test_predictions_and_mae(predictors, held_out, name):
    expected, mae = PREDICTIONS_AND_MAE[name]
    rows = predictors[name].predict(held_out).collect()
    predictions = {(row.user_id, row.movie_id): row.prediction for row in rows}
    assert [predictions[pair] for pair in TEST] == approx_six_decimals(expected)
    assert errors(predictors[name], held_out).first().mae == approx_six_decimals(mae)


def test_similarities(spark, predictors):
    expected = {
        (1, 2): (0.5, 0.5),
        (1, 3): (-0.673575, 1),
        (6, 1): (0.816497, 0.5),
        (2, 5): (0, 0),
        (4, 5): (0, 0.333333),
        (1, 1): (1, 1),
        (4, 4): (0, 1),
        (9, 9): (0, 0),
        (1, None): (0, 0),
    }
    pairs_df = create_df(spark, expected, "user_id BIGINT, other_id BIGINT")
    actual = {
        row[:2]: row[2:]
        for row in add_pair_similarities(predictors["knn"].matrix, pairs_df).collect()
    }
    assert actual == {
        pair: approx_six_decimals(values) for pair, values in expected.items()
    }


def test_k_sweep_matches_separate_fits(predictors, held_out):
    errors_by_k = compute_errors_by_k(
        predictors["knn"], held_out, sizes=(1, 2, 4)
    ).collect()
    expected = {1: 0.970833, 2: 1.008813, 4: 1.008813}
    assert {row.k: row.mae for row in errors_by_k} == approx_six_decimals(expected)


def test_requesting_more_neighbours_than_model_has_raises(predictors, held_out):
    with pytest.raises(ValueError, match="2 neighbours"):
        predictors["two neighbours"].truncated(3)
    with pytest.raises(ValueError, match="2 neighbours"):
        compute_errors_by_k(predictors["two neighbours"], held_out, sizes=(1, 3))


def test_uniform_similarities_match_baseline(spark, predictors, held_out):
    similarities = [(user, other, 1.0) for user in (*TRAIN, 9) for other in TRAIN]
    similarities = create_df(
        spark, similarities, "user_id BIGINT, other_id BIGINT, similarity DOUBLE"
    )
    predictions_df = PrecomputedSimilarityPredictor(
        predictors["knn"].matrix, similarities
    ).predict(held_out)
    assert_same_rows(predictions_df, predictors["baseline"].predict(held_out))


def test_changing_rating_scale_rescales_predictions_linearly(
    train, predictors, held_out
):
    scale = RatingScale(-10.0, 10.0)
    rescale_expr = "5 * {0} - 15 AS {0}".format
    rescaled_df = train.selectExpr("user_id", "movie_id", rescale_expr("rating"))
    rescaled_models = {
        "baseline": Baseline.fit(rescaled_df, scale),
        "knn": NearestNeighbours.fit(RatingMatrix.of(rescaled_df, scale)),
    }
    for name, model in rescaled_models.items():
        expected_df = predictors[name].predict(held_out)
        assert_same_rows(
            model.predict(held_out).select("user_id", "movie_id", "prediction"),
            expected_df.selectExpr("user_id", "movie_id", rescale_expr("prediction")),
        )
