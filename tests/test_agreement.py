"""Tests that one sparse product yields both cosine and Jaccard neighbours, on synthetic ratings."""

import pytest

from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.neighbours import compute_measure_agreement
from tastekin.scaling import products
from tests.brute_force import BruteForceReference
from tests.support import assert_same_rows, create_ratings_df
from tests.test_footprint import capture_results
from tests.test_updates import generate_community_ratings

K = 4
# User 1 gives every movie the same rating, and user 2 has no movie in common with anyone.
RATINGS = generate_community_ratings() | {(1, 10): 3.0, (1, 11): 3.0, (2, 9000): 4.0}


@pytest.mark.parametrize("piece_size", [300, 1_000_000])
def test_both_measures_share_one_sparse_product(spark, monkeypatch, piece_size):
    session = spark.newSession()
    reference = BruteForceReference(RATINGS)
    session.conf.set("spark.tastekin.piece_size", piece_size)

    def build_expected_row(user):
        top_k_by_measure = (
            reference.neighbours(user, K, measure) for measure in ("cosine", "jaccard")
        )
        cosine, jaccard = (
            {other for other, score in top_k.items() if score > 0}
            for top_k in top_k_by_measure
        )
        return user, len(cosine), len(jaccard), len(cosine & jaccard)

    captured_products = capture_results(monkeypatch, products, "_product")
    agreement_df = compute_measure_agreement(
        RatingMatrix.of(create_ratings_df(session, RATINGS)), K
    )
    assert_same_rows(agreement_df, map(build_expected_row, reference.means))
    assert len(captured_products) == 1
