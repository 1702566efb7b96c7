"""Tests for the dense-catalogue jobs."""

import numpy as np
import pytest
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.neighbours import links
from tastekin.operators.screening import flag_suspicious_users
from tastekin.plans import sql
from tests.support import assert_same_rows, create_ratings_df, run_sql

LATEST_TRAIN = sql.get_latest_ratings(sql.usable("dense_train_ratings"))


def compute_exact_predictions(input_dir, k):
    """Compute exact kNN predictions for all known users and movies using dense matrices."""
    query = f"SELECT user_id, movie_id, mean, dev, weight FROM {sql.deviations(LATEST_TRAIN)}"
    user_ids, movie_ids, *values = map(np.array, zip(*run_sql(query, input_dir)[1]))
    (users, row_idx), (movies, col_idx) = map(np.unique_inverse, (user_ids, movie_ids))
    means, deviations, unit_vectors, rated = matrices = np.zeros(
        (4, len(users), len(movies))
    )
    matrices[:, row_idx, col_idx] = *values, np.ones(len(row_idx))
    weights = unit_vectors @ unit_vectors.T - 3 * np.eye(len(users))
    means = means.max(axis=1, keepdims=True)
    weights[weights < np.partition(weights, -k)[:, [-k]]] = 0
    predicted_devs = weights @ deviations / np.maximum(np.abs(weights) @ rated, 1e-9)
    return (
        users,
        movies,
        means + predicted_devs * np.where(predicted_devs > 0, 5 - means, means - 1),
    )


@pytest.mark.parametrize(
    ("opponents", "strangers", "nearest_id", "closeness"),
    [(0, [], None, 0.0), (3, [], 1, -1.0), (20, [70, 50], 50, -0.8)],
)
def test_users_without_overlap_rank_above_negatively_correlated_users(
    spark, opponents, strangers, nearest_id, closeness
):
    ratings = {(0, 1): 5.0, (0, 2): 1.0} | {(user, 3): 4.0 for user in strangers}
    ratings |= {
        (1 + user, movie): movie * 4.0 - 3
        for user in range(opponents)
        for movie in (1, 2)
    }
    result_df = flag_suspicious_users(
        RatingMatrix.of(create_ratings_df(spark, ratings))
    ).filter("user_id = 0")
    assert_same_rows(result_df, [(0, 2, nearest_id, closeness, False)])
