"""Tests for exact nearest-neighbour search on a dense catalogue, on synthetic ratings."""

import numpy as np
import pyarrow as pa

from tastekin.kernels import blocks
from tastekin.operators import blockbusters, long_tail
from tastekin.operators.blockbusters import Fans
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.neighbours import records_to_lists, links
from tastekin.operators.similarity import COSINE
from tests.brute_force import BruteForceReference
from tests.support import assert_same_rows, create_ratings_df

DENSE_RATINGS = np.random.default_rng(0).integers(0, 6, (150, 18)).astype(float)
DENSE_RATINGS[:12] = DENSE_RATINGS[0]
RATINGS = {
    pair: float(rating) for pair, rating in np.ndenumerate(DENSE_RATINGS) if rating
}


def test_duplicate_users_on_dense_catalogue_get_no_candidate_list(
    tight_spark, monkeypatch
):
    matrix = RatingMatrix.of(create_ratings_df(tight_spark, RATINGS))
    monkeypatch.setattr(blockbusters, "BARS_FROM", 0)
    assert Fans.among(matrix, matrix.cells, COSINE, 30) is None


def test_threshold_pruning_returns_one_exact_record_per_query_user(spark, monkeypatch):
    matrix = RatingMatrix.of(create_ratings_df(spark, RATINGS))
    monkeypatch.setattr(long_tail, "BARS_FROM", 0)
    records_df = long_tail.search_by_tiles(
        matrix, matrix.users.select("user_id"), 8, COSINE
    )
    assert records_df.count() == len(DENSE_RATINGS)
    assert_same_rows(
        links(records_to_lists(matrix, records_df, 8)),
        BruteForceReference(RATINGS).links(8),
    )


def test_single_precision_keeps_scores_just_above_threshold():
    values = np.random.default_rng(1).normal(size=(300, 40))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    cosines = values @ values.T - 2 * np.eye(300)
    vectors = pa.table(
        {"id": range(300), "keys": [[*range(40)]] * 300, "values": values.tolist()}
    )
    queries = vectors.append_column("bar", pa.array(cosines.max(axis=1) - 1e-12))
    actual = (
        blocks.nearest_above(queries, vectors, 3)
        .select(["row", "ids", "scores"])
        .to_pylist()
    )
    expected = [
        (row, [int(c.argmax())], [float(c.max())]) for row, c in enumerate(cosines)
    ]
    assert_same_rows([record.values() for record in actual], expected)
