"""Test that predictions from a large matrix need no neighbour lists, on synthetic ratings."""

import random

import pytest

from tastekin.operators import search
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.neighbours import links
from tastekin.operators.similarity import COSINE, JACCARD
from tastekin.operators.weighted import NearestNeighbours
from tastekin.sources.scratch import short_lived_scratch
from tests.brute_force import BruteForceReference
from tests.support import assert_same_rows, create_df, create_ratings_df

BULK_ACCOUNT, INDIFFERENT, LEFT_OUT = 60, 61, 5
_draw = random.Random(0)
_pairs = [(user, movie) for user in range(60) for movie in _draw.sample(range(90), 5)]
_pairs += [(BULK_ACCOUNT, movie) for movie in range(90)]
RATINGS = {pair: float(_draw.randint(1, 5)) for pair in _pairs} | {
    (INDIFFERENT, 0): 3.0
}
REFERENCE = BruteForceReference(RATINGS)
QUERY_PAIRS = [
    (user, movie)
    for user in [*range(63), None]
    for movie in [*range(0, 99, 7), 0, None]
]


@pytest.fixture(scope="module")
def matrix(spark):
    session = spark.newSession()
    session.conf.set("spark.tastekin.piece_size", 200)
    return RatingMatrix.of(create_ratings_df(session, RATINGS))


@pytest.fixture(scope="module")
def asks(matrix):
    return create_df(matrix.spark, QUERY_PAIRS, "user_id BIGINT, movie_id BIGINT")


@pytest.fixture
def listed(monkeypatch):
    """Collect the IDs of the users whose neighbour lists are built."""
    user_ids = []
    original_neighbour_lists = search.neighbour_lists

    def spy(*args):
        lists_df = original_neighbour_lists(*args)
        user_ids.extend(row.user_id for row in lists_df.collect())
        return lists_df

    monkeypatch.setattr(search, "neighbour_lists", spy)
    return user_ids


def get_expected_prediction(user, movie, k, measure="cosine"):
    return REFERENCE.predict(user, movie, REFERENCE.neighbours(user, k, measure))


@pytest.mark.parametrize("name, measure", [("cosine", COSINE), ("jaccard", JACCARD)])
def test_sweep_builds_neighbour_list_only_for_bulk_account(
    matrix, asks, listed, name, measure
):
    k_values = (3, 1, 57, 100)
    predictions_df = NearestNeighbours.fit(matrix, 100, measure=measure).predict_at(
        asks, k_values
    )
    expected = [
        (*pair, k, get_expected_prediction(*pair, k, name))
        for pair in QUERY_PAIRS
        for k in k_values
    ]
    assert_same_rows(predictions_df.drop("supported"), expected)
    assert listed == [BULK_ACCOUNT]


def test_user_excluded_from_fit_falls_back_to_user_mean(matrix, asks, listed):
    model = NearestNeighbours.fit(matrix, 57, asks.filter(f"user_id <> {LEFT_OUT}"))
    expected = [
        (
            u,
            m,
            REFERENCE.means[u] if u == LEFT_OUT else get_expected_prediction(u, m, 57),
        )
        for u, m in QUERY_PAIRS
    ]
    assert_same_rows(model.predict(asks).drop("deviation"), expected)
    assert listed == [BULK_ACCOUNT]


def test_neighbour_lists_are_built_once_and_survive_scratch_cleanup(matrix, listed):
    model = NearestNeighbours.fit(matrix, 4)
    with short_lived_scratch(matrix.spark):
        num_users = model.lists.count()
    assert_same_rows(links(model.lists), REFERENCE.links(4))
    assert len(listed) == num_users
