"""The in-task steps, on batches cut at arbitrary places."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastekin.kernels import arrays, blocks, half_spaces, rows
from tests.brute_force import rank_ids

IDS = st.sampled_from([-(2**63), -1, 0, 1, 2, 3, 4, 2**63 - 1])
HALVES = st.integers(-4, 4).map(lambda n: n / 2)
STRIPES = st.tuples(
    IDS, st.integers(0, 1), HALVES, st.dictionaries(IDS, HALVES, min_size=1)
)
SCORES = st.sampled_from([1.0, 4.9999999996, 5.0, 5.0000000004, 5.000000001])
DEVS = st.sampled_from([-1.0, 0.0, 0.5, 1.0])
WEIGHTS = st.sampled_from([-0.5, 0.25, 1.0])
fast_settings = settings(deadline=None, database=None)

LONGS = pa.list_(pa.int64())
DOUBLES = pa.list_(pa.float64())
USER_BATCH_SCHEMA = pa.schema(
    {
        "user_id": "int64",
        "mean": "double",
        "list_size": "int32",
        "ids": LONGS,
        "scores": DOUBLES,
    }
)


def to_sorted_tuples(batches):
    return sorted(
        tuple(record.values()) for batch in batches for record in batch.to_pylist()
    )


@fast_settings
@given(st.lists(STRIPES, min_size=1), st.integers(1, 5))
def test_row_sums_do_not_depend_on_the_batches(stripes, batch_size):
    stripes.sort(key=lambda stripe: stripe[:2])
    table = pa.Table.from_pylist(
        [
            {
                "row": row,
                "piece": piece,
                "value": own,
                "ids": [*pack],
                "values": [*pack.values()],
            }
            for row, piece, own, pack in stripes
        ]
    )
    expected = Counter()
    for row, piece, own, pack in stripes:
        expected.update({(row, piece, id): own * value for id, value in pack.items()})
    kernel = partial(rows.sum_row, combine=rows.dot_product, keep=None)
    records = pa.Table.from_batches(
        rows.apply_by_row(table.to_batches(batch_size), kernel)
    )
    found = [
        ((record["row"], record["piece"], id), score)
        for record in records.to_pylist()
        for id, score in zip(record["ids"], record["scores"])
    ]
    assert found == sorted(expected.items())


@fast_settings
@given(st.dictionaries(IDS, SCORES), st.integers(1, 10))
def test_best_follows_the_ranking_order(scores, n):
    ids = np.array([*scores], dtype=np.int64)
    assert (
        ids[arrays.top_n_indices(ids, np.array([*scores.values()]), n)].tolist()
        == rank_ids(scores)[:n]
    )


def to_sparse_table(dense):
    keys = [np.flatnonzero(row) for row in dense]
    values = [row[at] for row, at in zip(dense, keys)]
    return pa.table({"id": range(len(dense)), "keys": keys, "values": values})


@pytest.mark.parametrize("width", [1, 3, 8, 300])
def test_tiles_give_what_dense_matrices_do(width, monkeypatch):
    monkeypatch.setattr(blocks, "SCORES_AT_ONCE", 5000)
    draw = np.random.default_rng(width)
    rated = draw.random((400, width)) < 0.7 / np.arange(1, width + 1)
    rated[range(400), draw.integers(width, size=400)] = True
    units = rated * draw.choice([-2.0, -1.0, 1.0, 3.0], rated.shape)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    sizes = rated.sum(axis=1, keepdims=True) + draw.integers(3, size=(400, 1)) + 0.0
    cosines = units[:50] @ units.T
    shared = rated[:50].astype(int) @ rated.T
    devs = draw.normal(size=400)
    heads = draw.integers(1, 4, 400)
    for tally, values, scores in (
        (blocks.cosine_tallies, units, cosines),
        (
            blocks.jaccard_tallies,
            rated * sizes,
            shared / (sizes[:50] + sizes.T - shared),
        ),
    ):
        voters = (
            to_sparse_table(values)
            .append_column("devs", [devs])
            .append_column("heads", [heads])
        )
        assert np.allclose(
            tally(to_sparse_table(values[:50]), voters),
            [scores @ devs, abs(scores) @ heads],
        )
    for found in blocks.nearest(
        to_sparse_table(units[:50]), to_sparse_table(units), keep=5
    ).to_pylist():
        row = found["row"]
        scores = {
            id: s for id, s in enumerate(cosines[row]) if id != row and abs(s) > 1e-9
        }
        assert (found["ids"], found["nonzeros"]) == (rank_ids(scores)[:5], len(scores))


def test_the_tree_forms_few_of_the_products_in_three_dimensions(monkeypatch):
    work, products = Counter(), half_spaces._products

    def counted(queries, points):
        work[size] += len(queries) * len(points)
        return products(queries, points)

    monkeypatch.setattr(half_spaces, "_products", counted)
    for size in (1024, 4096):
        queries, points = np.random.default_rng(size).normal(size=(2, size, 3))
        assert np.allclose(
            half_spaces.sum_abs_inner_products(queries, points),
            products(queries, points),
        )
    assert work[4096] < 9 * work[1024] and work[4096] < 4096**2 / 6
