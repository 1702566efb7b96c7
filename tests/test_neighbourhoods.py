"""Test neighbours, predictions and recommendations against brute force, with and without hot keys."""

import numpy as np
import pytest

from tastekin.operators import long_tail
from tastekin.operators.baseline import Baseline
from tastekin.operators.blockbusters import Fans
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.neighbours import links, neighbour_lists
from tastekin.operators.similarity import COSINE, JACCARD, entries
from tastekin.operators.weighted import AllRatersPredictor, NearestNeighbours
from tastekin.scaling.skew import build_ranking_order, top_k
from tastekin.session import Limits
from tests.brute_force import BruteForceReference
from tests.samples import generate_edge_case_ratings
from tests.support import assert_same_rows, create_df, create_ratings_df

RATINGS = generate_edge_case_ratings(seed=1)
REFERENCE = BruteForceReference(RATINGS)
ALL_PAIRS = [
    (user, movie)
    for user in [*REFERENCE.devs, 5000]
    for movie in [*REFERENCE.movies, None]
]
MEASURES = {"cosine": COSINE, "jaccard": JACCARD}
K = 12


@pytest.fixture(scope="module")
def matrix(either_spark):
    return RatingMatrix.of(create_ratings_df(either_spark, RATINGS))


@pytest.fixture(scope="module")
def model(matrix):
    return NearestNeighbours.fit(matrix, K)


def predict_all_pairs(predictor):
    pairs_df = create_df(
        predictor.matrix.spark, ALL_PAIRS, "user_id BIGINT, movie_id BIGINT"
    )
    return predictor.predict(pairs_df).drop("deviation")


def test_users_with_one_hot_movie_avoid_full_rater_scan(tight_spark):
    matrix = RatingMatrix.of(create_ratings_df(tight_spark, RATINGS))
    hot_movies = matrix.movies.filter(
        f"raters > {Limits.of(tight_spark).hot_key_size}"
    ).collect()
    eligible_users = [
        u
        for u, devs in REFERENCE.devs.items()
        if sum(bool(devs.get(m)) for m, _ in hot_movies) == 1
    ]
    assert len(hot_movies) > 1 and 20 < len(eligible_users) < len(REFERENCE.devs)

    hot_movie_index = Fans.among(matrix, matrix.cells, COSINE, depth=8)
    top_candidates = hot_movie_index.strongest
    # Exclude users with a unique deviation sign pattern, who gain nothing from a candidate list.
    sign_patterns = {
        u: [np.sign(REFERENCE.devs[u].get(movie, 0)) for movie, _ in hot_movies]
        for u in eligible_users
    }
    eligible_users = [
        u
        for u in eligible_users
        if list(sign_patterns.values()).count(sign_patterns[u]) > 1
    ]
    assert len(eligible_users) > 20
    neighbours_df = entries(hot_movie_index.closest(2), "user_id").toDF(
        "user_id", "other_id", "score"
    )
    neighbours_df = top_k(
        neighbours_df, ["user_id"], build_ranking_order("score", "other_id"), 2
    )
    expected = [
        (u, v, score, rank)
        for u, v, rank, score in REFERENCE.links(2)
        if u in eligible_users
    ]
    assert_same_rows(
        [row for row in neighbours_df.collect() if row.user_id in eligible_users],
        expected,
    )
    unresolved_df, _ = top_candidates.unsettled(neighbours_df.filter("rank = 2"))
    assert not {row.user_id for row in unresolved_df.collect()} & set(eligible_users)


@pytest.mark.parametrize(
    ("measure", "k"), [("cosine", 1), ("cosine", 40), ("jaccard", 2), ("cosine", 1500)]
)
def test_neighbours_match_reference(matrix, measure, k):
    assert_same_rows(
        links(neighbour_lists(matrix, k, MEASURES[measure])),
        REFERENCE.links(k, measure),
    )


@pytest.mark.parametrize(
    ("measure", "k", "tile_gain"),
    [("cosine", 2, 1), ("cosine", 40, 100), ("jaccard", 5, 100)],
)
def test_index_and_tiled_search_match_reference(
    tight_spark, monkeypatch, measure, k, tile_gain
):
    monkeypatch.setattr(Fans, "among", lambda *_: None)
    monkeypatch.setattr(long_tail, "SETUP_COST", 0)
    monkeypatch.setattr(long_tail, "PAIRS_PER_PRODUCT", tile_gain)
    matrix = RatingMatrix.of(create_ratings_df(tight_spark, RATINGS))
    assert_same_rows(
        links(neighbour_lists(matrix, k, MEASURES[measure])),
        REFERENCE.links(k, measure),
    )


def test_truncating_equals_fitting_with_smaller_k(model):
    assert_same_rows(links(model.truncated(5).lists), REFERENCE.links(5))


def test_nearest_neighbour_predictions_match_reference(model):
    expected = [
        (u, m, REFERENCE.predict(u, m, REFERENCE.neighbours(u, K)))
        for u, m in ALL_PAIRS
    ]
    assert_same_rows(predict_all_pairs(model), expected)


@pytest.mark.parametrize("measure", MEASURES)
def test_all_raters_predictions_match_reference(matrix, measure):
    similarity = getattr(REFERENCE, measure)
    weights = {
        u: {v: similarity(u, v) for v in REFERENCE.devs}
        for u in [*REFERENCE.devs, 5000]
    }
    expected = [(u, m, REFERENCE.predict(u, m, weights[u])) for u, m in ALL_PAIRS]
    assert_same_rows(
        predict_all_pairs(AllRatersPredictor(matrix, MEASURES[measure])), expected
    )


def test_constant_ratings_have_zero_deviation_despite_rounding_error(spark):
    ratings_df = create_ratings_df(
        spark, {(user, movie): 3.3 for user in (1, 2) for movie in range(3)}
    )
    matrix = RatingMatrix.of(ratings_df)
    assert {(row.dev, row.weight) for row in matrix.cells.collect()} == {(0, 0)}
    assert {
        row.mean for row in Baseline.fit(ratings_df).user_means.means.collect()
    } == {3.3}
