"""Test top-k similarities of user pairs against brute force, on synthetic ratings."""

import pytest

from tastekin.operators import ranks
from tastekin.operators.matrix import RatingMatrix
from tests.brute_force import BruteForceReference
from tests.samples import generate_edge_case_ratings
from tests.support import assert_same_rows, create_df, create_ratings_df

RATINGS = generate_edge_case_ratings(seed=1)
REFERENCE = BruteForceReference(RATINGS)
USERS = [*REFERENCE.devs, 5000, None]
QUERY_PAIRS = [(user, other) for user in USERS for other in USERS] + [(1, 2)] * 2


def assert_top_k_similarities(spark, k):
    expected = {
        (user, other): similarity for user, other, _, similarity in REFERENCE.links(k)
    }
    expected |= {(user, user): 1.0 for user in USERS if user is not None}
    matrix = RatingMatrix.of(create_ratings_df(spark, RATINGS))
    pairs_df = create_df(spark, QUERY_PAIRS, "user_id BIGINT, other_id BIGINT")
    actual_df = ranks.add_top_k_similarity(matrix, pairs_df, k)
    assert_same_rows(
        actual_df, [(*pair, expected.get(pair, 0.0)) for pair in QUERY_PAIRS]
    )


# The smaller k splits the ties among duplicate accounts. The larger includes negative cosines.
@pytest.mark.parametrize("k", [3, 40])
def test_ranks_pairs_without_building_neighbour_lists(spark, monkeypatch, k):
    monkeypatch.delattr(ranks, "neighbour_lists")
    assert_top_k_similarities(spark, k)


def test_handles_mix_of_high_fanout_and_regular_users(tight_spark):
    assert_top_k_similarities(tight_spark, 3)
