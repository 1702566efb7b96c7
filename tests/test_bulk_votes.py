"""Tests for per-task data volume when predicting from all raters of a movie, on synthetic ratings."""

import pytest
from pyspark.sql import functions as F

from tastekin.operators import long_tail
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.meetings import Meetings
from tastekin.operators.similarity import JACCARD, to_user_factor
from tastekin.operators.weighted import AllRatersPredictor
from tastekin.scaling import products
from tests.support import assert_same_rows, create_df, create_ratings_df
from tests.test_blockbusters import SkewedDataset
from tests.test_footprint import capture_results

BULK_ACCOUNT_ID = 1000


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(long_tail, "WALKS_FROM", 0, raising=False)
    session = spark.newSession()
    session.conf.set("spark.tastekin.hot_key_size", 40)
    return session


def test_bulk_account_chunks_stay_within_size_limit(session, monkeypatch):
    ratings = {(BULK_ACCOUNT_ID, movie): 1.0 + movie % 5 for movie in range(600)}
    ratings |= {
        (user, movie): 1.0 + (user + movie) % 5
        for user in range(1, 30)
        for movie in (0, user)
    }
    matrix = RatingMatrix.of(create_ratings_df(session, ratings))
    pairs_df = matrix.cells.select("user_id", "movie_id")
    expected = AllRatersPredictor(matrix, JACCARD).predict(pairs_df).collect()
    session.conf.set("spark.tastekin.piece_size", 200)
    chunked_dfs = capture_results(monkeypatch, products, "deal")
    assert_same_rows(AllRatersPredictor(matrix, JACCARD).predict(pairs_df), expected)
    chunk_sizes_df = (
        chunked_dfs[0]
        .groupBy("row", "piece")
        .agg(F.sum(F.size("ids")).alias("entries"))
    )
    assert chunk_sizes_df.agg(F.max("entries")).first()[0] <= 200


def test_hot_movie_skips_lookup_when_self_join_is_cheap(session, monkeypatch):
    dataset = SkewedDataset(session, 310, shares=[0.2])
    monkeypatch.delattr(Meetings, "looked_up")
    queries = [(user, movie) for user in range(300) for movie in (0, 1 + user % 50)]
    pairs_df = create_df(session, queries, "user_id BIGINT, movie_id BIGINT")
    predictions_df = (
        AllRatersPredictor(dataset.matrix, JACCARD).predict(pairs_df).drop("prediction")
    )
    assert_same_rows(
        predictions_df,
        [(*query, dataset.deviation(*query, JACCARD)) for query in queries],
    )


def test_self_join_is_not_cheap_for_movies_rated_by_all_users(session):
    matrix = SkewedDataset(session, 300).matrix
    assert not long_tail.is_self_join_cheap(
        matrix, to_user_factor(matrix.cells, JACCARD.value)
    )
