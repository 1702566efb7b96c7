"""Tests that kNN prediction builds few neighbour lists and reads few ratings, on synthetic data."""

import random

import pytest

from tastekin.operators import long_tail, neighbours, search
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.weighted import NearestNeighbours
from tests.brute_force import BruteForceReference
from tests.support import assert_same_rows, create_df, create_ratings_df

BULK_ACCOUNT, BLOCKBUSTER, K = 200, 300, 5
_draw = random.Random(0)
_pairs = [(user, movie) for user in range(200) for movie in _draw.sample(range(300), 4)]
_pairs += [(BULK_ACCOUNT, movie) for movie in range(301)]
_pairs += [(user, BLOCKBUSTER) for user in range(30)]
RATINGS = {pair: float(_draw.randint(1, 5)) for pair in _pairs}
REFERENCE = BruteForceReference(RATINGS)
QUERY_PAIRS = [(user, movie) for user in range(0, 201, 5) for movie in range(0, 301, 6)]


@pytest.fixture
def matrix(spark, monkeypatch):
    monkeypatch.setattr(long_tail, "WALKS_FROM", 0, raising=False)
    session = spark.newSession()
    session.conf.set("spark.tastekin.piece_size", 500)
    session.conf.set("spark.tastekin.hot_key_size", 20)
    return RatingMatrix.of(create_ratings_df(session, RATINGS))


def assert_predictions_match_reference(model, spark):
    predictions_df = model.predict(
        create_df(spark, QUERY_PAIRS, "user_id BIGINT, movie_id BIGINT")
    )
    neighbours_by_user = {
        user: REFERENCE.neighbours(user, K)
        for user in {user for user, _ in QUERY_PAIRS}
    }
    expected = [
        (user, movie, REFERENCE.predict(user, movie, neighbours_by_user[user]))
        for user, movie in QUERY_PAIRS
    ]
    assert_same_rows(predictions_df.drop("deviation"), expected)


def test_builds_neighbour_list_only_for_bulk_account_and_reads_only_its_neighbours(
    matrix, monkeypatch
):
    users_with_lists = set()
    rater_ids = set()
    original_tallies = search.tallies

    def tallies_spy(submatrix, neighbour_lists_df, *args):
        users_with_lists.update(row.user_id for row in neighbour_lists_df.collect())
        rater_ids.update(row.user_id for row in submatrix.cells.collect())
        return original_tallies(submatrix, neighbour_lists_df, *args)

    monkeypatch.setattr(search, "tallies", tallies_spy)
    assert_predictions_match_reference(NearestNeighbours.fit(matrix, K), matrix.spark)
    assert users_with_lists == {BULK_ACCOUNT}
    assert rater_ids == set(REFERENCE.neighbours(BULK_ACCOUNT, K))
