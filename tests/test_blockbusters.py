"""Tests for how cost scales when many users rate the same movies (hot keys), on synthetic ratings."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastekin.operators import long_tail, ranks
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.neighbours import links, neighbour_lists
from tastekin.operators.similarity import COSINE, JACCARD
from tastekin.operators.weighted import AllRatersPredictor
from tastekin.scaling import boxes, products
from tests.support import assert_same_rows, create_df

BLOCKBUSTERS, RARE_MOVIES, K = 3, 5, 10
SIZES = (1500, 3000)


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.tastekin.hot_key_size", 100)
    return session


@pytest.fixture(scope="module")
def crowds(session):
    return {num_users: SkewedDataset(session, num_users) for num_users in SIZES}


@pytest.fixture
def product_counts(monkeypatch):
    """Record the number of joined entries in each sparse product as it is built."""
    counts, original_deal = [], products.deal

    def deal_spy(joined_df, *args):
        counts.append(joined_df.agg(F.sum(F.size("ids"))).first()[0] or 0)
        return original_deal(joined_df, *args)

    monkeypatch.setattr(products, "deal", deal_spy)
    return counts


class SkewedDataset:
    """Ratings of popular movies plus a few rare ones per user, as a RatingMatrix and dense arrays."""

    def __init__(
        self, spark, users, shares=(1,) * BLOCKBUSTERS, rare_movies=RARE_MOVIES
    ):
        rng = np.random.default_rng(users)
        rated = np.zeros((users, users), bool)
        rated[:, : len(shares)] = (
            np.random.default_rng(0).random((users, len(shares))) < shares
        )
        np.put_along_axis(
            rated, rng.integers(users, size=(users, rare_movies)), True, axis=1
        )
        ratings = rng.integers(2, 11, rated.shape) / 2
        counts = rated.sum(axis=1, keepdims=True)
        means = (ratings * rated).sum(axis=1, keepdims=True) / counts
        self.rated = rated
        self.devs = (
            rated * (ratings - means) / np.where(ratings > means, 5 - means, means - 1)
        )
        unit_vectors = self.devs / np.linalg.norm(self.devs, axis=1, keepdims=True)
        overlap = rated.astype(float) @ rated.T
        self.similarities = {
            COSINE: unit_vectors @ unit_vectors.T,
            JACCARD: overlap / (counts + counts.T - overlap),
        }
        user_ids, movie_ids = np.nonzero(rated)
        ratings_table = pa.table(
            {"user_id": user_ids, "movie_id": movie_ids, "rating": ratings[rated]}
        )
        self.matrix = RatingMatrix.of(spark.createDataFrame(ratings_table))

    def links(self, measure):
        scores = self.similarities[measure] - 2 * np.eye(len(self.devs))
        top_k = np.argsort(-np.floor(scores * 1e9 + 0.5), kind="stable")[:, :K].tolist()
        return [
            (user, neighbour, rank, float(scores[user, neighbour]))
            for user, neighbours in enumerate(top_k)
            for rank, neighbour in enumerate(neighbours, 1)
            if abs(scores[user, neighbour]) >= 1e-9
        ]

    def deviation(self, user, movie, measure=COSINE):
        weights = self.similarities[measure][user] * self.rated[:, movie]
        return float(weights @ self.devs[:, movie] / max(np.abs(weights).sum(), 1e-3))


@pytest.mark.parametrize("measure", [COSINE, JACCARD], ids=["cosine", "jaccard"])
def test_exact_neighbour_search_cost_is_subquadratic(crowds, product_counts, measure):
    costs = []
    for dataset in crowds.values():
        assert_same_rows(
            links(neighbour_lists(dataset.matrix, K, measure)), dataset.links(measure)
        )
        costs.append(sum(product_counts) - sum(costs))
    assert costs[1] < 3 * costs[0]
    assert costs[1] < BLOCKBUSTERS * SIZES[1] ** 2 / 5


def test_prediction_cost_is_bounded_by_raters_of_queried_movies(
    session, crowds, product_counts
):
    num_users, dataset = SIZES[1], crowds[SIZES[1]]
    movie_ids = np.flatnonzero(dataset.rated.sum(axis=0) > 2)[BLOCKBUSTERS:].tolist()
    queries = [(user, movie_ids[user % len(movie_ids)]) for user in range(num_users)]
    pairs_df = create_df(session, queries, "user_id BIGINT, movie_id BIGINT")
    predictions_df = (
        AllRatersPredictor(dataset.matrix, COSINE).predict(pairs_df).drop("prediction")
    )
    assert_same_rows(
        predictions_df, [(*query, dataset.deviation(*query)) for query in queries]
    )
    assert sum(product_counts) < 12 * sum(
        dataset.rated[:, movie].sum() for _, movie in queries
    )


@pytest.mark.parametrize("measure", [COSINE, JACCARD], ids=["cosine", "jaccard"])
def test_predicting_hot_movies_avoids_self_join_on_hot_keys(
    session, crowds, product_counts, monkeypatch, measure
):
    costs = []
    rater_class_counts = []
    original_in_tiles = boxes.in_tiles

    def in_tiles_spy(queries_df, raters_df, *args):
        rater_class_counts.append(raters_df.count())
        return original_in_tiles(queries_df, raters_df, *args)

    monkeypatch.setattr(boxes, "in_tiles", in_tiles_spy)
    for num_users, dataset in crowds.items():
        queries = [(user, user % BLOCKBUSTERS) for user in range(num_users)]
        pairs_df = create_df(session, queries, "user_id BIGINT, movie_id BIGINT")
        predictions_df = (
            AllRatersPredictor(dataset.matrix, measure)
            .predict(pairs_df)
            .drop("prediction")
        )
        assert_same_rows(
            predictions_df,
            [(*query, dataset.deviation(*query, measure)) for query in queries],
        )
        costs.append(sum(product_counts) - sum(costs))
    assert costs[1] < 2.2 * costs[0]
    assert measure is COSINE or max(rater_class_counts) < 20


def test_raters_spanning_many_tiles_are_aggregated_by_bounding_box(spark, monkeypatch):
    session = spark.newSession()
    for name, value in {"hot_key_size": 100, "piece_size": 1200}.items():
        session.conf.set(f"spark.tastekin.{name}", value)
    monkeypatch.delattr("tastekin.operators.all_votes.tallies_in_tiles")
    dataset = SkewedDataset(session, SIZES[1], shares=(1, 0.8, 0.7))
    queries = [(user, user % BLOCKBUSTERS) for user in range(300)]
    pairs_df = create_df(session, queries, "user_id BIGINT, movie_id BIGINT")
    predictions_df = (
        AllRatersPredictor(dataset.matrix, COSINE).predict(pairs_df).drop("prediction")
    )
    assert_same_rows(
        predictions_df, [(*query, dataset.deviation(*query)) for query in queries]
    )


def test_index_search_prunes_most_raters_of_popular_movies(session, product_counts):
    dataset = SkewedDataset(session, 3000, shares=[0.1] * 12, rare_movies=16)
    result_rows = long_tail.search_by_index(
        dataset.matrix, dataset.matrix.users, K
    ).collect()
    resolved_users = {row.user_id for row in result_rows}
    assert_same_rows(
        result_rows,
        [link for link in dataset.links(COSINE) if link[0] in resolved_users],
    )
    assert len(resolved_users) > 2000
    join_sizes = dataset.rated[list(resolved_users)].sum(axis=0) * dataset.rated.sum(
        axis=0
    )
    assert product_counts[-1] < join_sizes[12:].sum() + join_sizes[:12].sum() / 3


def test_long_tail_search_is_exact_and_shuffles_few_products(session, product_counts):
    dataset = SkewedDataset(session, 1500, shares=2 / np.arange(3, 300), rare_movies=8)
    assert_same_rows(links(neighbour_lists(dataset.matrix, K)), dataset.links(COSINE))
    assert sum(product_counts) < dataset.matrix.summary.meetings / 2


def test_pairs_pruned_by_closer_candidates_skip_neighbour_search(
    session, crowds, monkeypatch
):
    dataset, searched_users = crowds[SIZES[0]], []

    def neighbour_lists_spy(matrix, k, users):
        searched_users.extend(row.user_id for row in users.collect())
        return neighbour_lists(matrix, k, users=users)

    monkeypatch.setattr(ranks, "neighbour_lists", neighbour_lists_spy)
    top_k_scores = {
        (user, other): similarity
        for user, other, _, similarity in dataset.links(COSINE)
    }
    queries = [(user, user + 1) for user in range(1000)] + list(top_k_scores)[:30]
    pairs_df = create_df(session, queries, "user_id BIGINT, other_id BIGINT")
    result_df = ranks.add_top_k_similarity(dataset.matrix, pairs_df, K)
    assert_same_rows(
        result_df, [(*query, top_k_scores.get(query, 0.0)) for query in queries]
    )
    assert len(set(searched_users)) < 100
