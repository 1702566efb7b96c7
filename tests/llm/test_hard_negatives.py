"""Compare hard negative mining with brute-force scoring in Python integers, on synthetic vectors."""

from math import floor, isfinite

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tastekin.llm import strassen
from tastekin.llm.hard_negatives import TopKHeaps, MiningConfig, mine_negatives
from tests.llm.corpora import EMBEDDING_SCHEMA, make_invalid_vectors
from tests.support import assert_same_rows, create_df

LABELLED_SCHEMA = f"{EMBEDDING_SCHEMA}, label INT"
fast_settings = settings(deadline=None, database=None, max_examples=40)


def compute_triples(rows, every, config):
    vectors = {
        vec_id: ([floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and None not in vector
        and all(map(isfinite, vector))
    }
    triples, (low, high) = [], config.window
    for anchor in (vec_id for vec_id in vectors if vec_id % every == 0):
        anchor_vector, label = vectors[anchor]
        scores = {
            i: sum(x * y for x, y in zip(anchor_vector, vector))
            for i, (vector, _) in vectors.items()
        }
        candidate_ids = sorted(vectors.keys() - {anchor}, key=lambda i: (-scores[i], i))
        negative_ids = [i for i in candidate_ids if vectors[i][1] != label]
        for p in [i for i in candidate_ids if vectors[i][1] == label][
            : config.positives
        ]:
            hard_ids = [
                n
                for n in negative_ids
                if low * scores[p] <= 100 * scores[n] <= high * scores[p]
            ]
            ranked = enumerate(hard_ids[: config.negatives], 1)
            triples += [
                (anchor, p, rank, n, scores[p], scores[n]) for rank, n in ranked
            ]
    return triples


@fast_settings
@given(st.integers(1, 9), st.integers(1, 9), st.integers(0, 140), st.integers(0, 140))
def test_strassen_is_exact_for_any_shape_despite_overflow(
    n_left, n_right, left_dim, right_dim
):
    rng = np.random.default_rng(left_dim)
    shared_dim = min(left_dim, right_dim)
    left, right = (
        rng.integers(-(2**62), 2**62, s)
        for s in ((n_left, left_dim), (n_right, right_dim))
    )
    assert (
        strassen.inner_products(left, right)
        == left[:, :shared_dim] @ right[:, :shared_dim].T
    ).all()


def test_strassen_uses_seven_products_per_level_for_single_vector_pair(monkeypatch):
    levels, original_multiply = [], strassen._multiply
    monkeypatch.setattr(
        strassen,
        "_multiply",
        lambda *args: levels.append(args[-1]) or original_multiply(*args),
    )
    assert strassen.inner_products(*np.ones((2, 1, 64), np.int64)).tolist() == [[64]]
    assert np.bincount(levels).tolist() == [49, 7, 1]


@fast_settings
@given(st.permutations(range(-15, 15)), st.integers(1, 6))
def test_top_k_heaps_are_independent_of_insertion_order_and_batching(ids, n_batches):
    heaps = TopKHeaps(2, 4)
    for batch in np.array_split(np.array(ids), n_batches):
        heaps.offer(
            batch, np.stack([batch % 3, -batch]), np.stack([batch != -13, batch > 12])
        )
    entries = sorted(zip(*(column.tolist() for column in heaps.entries())))
    assert entries == [
        *((0, i, 2) for i in (-10, -7, -4, -1)),
        (1, 13, -13),
        (1, 14, -14),
    ]


@pytest.mark.parametrize(
    ("mining", "tile_components"),
    [(MiningConfig(), 1 << 20), (MiningConfig(2, 3, (50, 100), 2), 2000)],
)
def test_triples_match_brute_force(spark, mining, tile_components):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 20))
    vectors[::3] = vectors[1]
    labels = rng.choice([0, 0, 0, 1, 2, -5, None], 600).tolist()
    rows = list(zip(range(-300, 300), vectors.tolist(), labels))
    rows += [
        (1000 + 20 * i, vector, 1) for i, vector in enumerate(make_invalid_vectors(20))
    ]
    rows += [
        (None, rows[0][1], 0),
        *rows[:30],
        (2000, [1.0] * 20, 77),
        (2**63 - 1, [9.0] * 3, 0),
    ]
    rows += [(3000, [1.0] * 20, 88), (-(2**63), [-1.0] * 20, 88)]
    df = create_df(spark, rows, LABELLED_SCHEMA).withColumns(
        {"tile": F.lit(1), "rank": F.lit("mine")}
    )
    expected = compute_triples(rows, 20, mining)
    assert len(expected) > 100
    result_df = mine_negatives(df, df.vec_id % 20 == 0, mining, tile_components)
    assert_same_rows(result_df, expected)


def test_window_bounds_are_inclusive_even_when_score_times_100_overflows(spark):
    magnitudes = [2e9, 1e9, 9e8 + 1, 9e8, 3e8, 3e8 - 1]
    df = create_df(
        spark,
        [(i, [magnitude], int(i > 1)) for i, magnitude in enumerate(magnitudes)],
        LABELLED_SCHEMA,
    )
    result_df = mine_negatives(df, df.vec_id == 0, MiningConfig(scale=1))
    expected = [
        (0, 1, 1, 3, 2 * 10**18, 18 * 10**17),
        (0, 1, 2, 4, 2 * 10**18, 6 * 10**17),
    ]
    assert_same_rows(result_df, expected)
    with pytest.raises(PythonException, match="64 bits"):
        mine_negatives(df, df.vec_id == 0)


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)]])
def test_empty_or_single_row_input_yields_no_triples(spark, rows):
    assert (
        mine_negatives(create_df(spark, rows, LABELLED_SCHEMA), F.lit(True)).collect()
        == []
    )
