"""Tests for matrix-vector products that do not shuffle the cached matrix, on synthetic ratings."""

import numpy as np

from tastekin.operators.echoes import Echoes
from tastekin.operators.matrix import RatingMatrix
from tests.support import assert_same_rows, create_ratings_df


def test_gram_vector_product_is_exact_and_does_not_shuffle_blocks(either_spark, capsys):
    rng = np.random.default_rng(0)
    dense_ratings = rng.integers(1, 6, (40, 12)) * (
        rng.random((40, 12)) < np.linspace(1, 0.1, 12)
    )
    dense_ratings[0] = 3
    ratings = {
        pair: float(rating) for pair, rating in np.ndenumerate(dense_ratings) if rating
    }
    matrix = RatingMatrix.of(create_ratings_df(either_spark, ratings))
    weights = np.zeros(dense_ratings.shape)
    for cell in matrix.cells.collect():
        weights[cell.user_id, cell.movie_id] = cell.weight
    users_df = matrix.users.selectExpr("user_id", "sin(user_id) AS x")
    with Echoes.within(matrix) as gram_operator:
        result_df = gram_operator.of(users_df, ["x"]).select("user_id", "echo_x")
        result_df.explain()
        assert_same_rows(
            result_df, enumerate((weights @ weights.T @ np.sin(np.arange(40))).tolist())
        )
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan[plan.index("CoGroups") : plan.index("InMemoryTableScan")]
    )
    assert not gram_operator.columns.is_cached
