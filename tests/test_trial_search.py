"""Tests that the approximate search's trial run reads only the data it needs. Uses synthetic ratings."""

from tastekin.operators import candidates
from tastekin.operators.matrix import RatingMatrix
from tastekin.scaling import products, skew
from tests.brute_force import BruteForceReference
from tests.support import assert_same_rows, create_ratings_df
from tests.test_footprint import count_stripe_entries, capture_results
from tests.test_updates import generate_community_ratings


def test_trial_run_packs_only_raters_of_sampled_users_movies(spark, monkeypatch):
    ratings = generate_community_ratings()
    matrix = RatingMatrix.of(create_ratings_df(spark, ratings))
    monkeypatch.setattr(candidates, "CHAMPIONS", matrix.summary.most_raters - 1)
    captured_packs = capture_results(monkeypatch, products, "packs")
    neighbours_df = candidates.find_approximate_neighbours(matrix, 3, trial_users=2)
    assert_same_rows(
        neighbours_df,
        [link for link in BruteForceReference(ratings).links(3) if link[3] > 0],
    )
    exact_entries, trial_entries, final_entries = (
        count_stripe_entries([packs]) for packs in captured_packs
    )
    assert max(exact_entries, trial_entries) < final_entries / 5


def test_prefilter_is_skipped_when_key_count_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "FEW_KEYS", 3)
    df = spark.range(10)
    assert_same_rows(
        skew.prefilter_by_key(df, spark.range(3), "id"), [(0,), (1,), (2,)]
    )
    assert skew.prefilter_by_key(df, spark.range(4), "id") is df
