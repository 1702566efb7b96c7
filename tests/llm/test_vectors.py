"""Tests for embedding near-duplicate detection and nearest-neighbour search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastekin.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tastekin.llm.embedding_dedup import (
    PrincipalAxes,
    Tile,
    _iter_tile_pair_passes,
    cluster_embeddings,
)
from tastekin.llm.nearest import VectorIndex
from tests.llm.brute_force import find_components
from tests.llm.corpora import EMBEDDING_SCHEMA, make_invalid_vectors
from tests.support import assert_same_rows, create_df


def generate_clustered_vectors(count, dimension, seed=0):
    """Generate clustered vectors of varying norm, noisy enough that not all are near-duplicates."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimension)) * np.linspace(2, 0.5, dimension)
    vectors = centres[rng.integers(12, size=count)] + 0.5 * rng.normal(
        size=(count, dimension)
    )
    return vectors * rng.uniform(0.5, 2, (count, 1))


def create_embeddings_df(spark, vectors):
    """Return an embeddings DataFrame and the ids of its invalid vectors.

    The given vectors get ids from 0 and the invalid ones get negative ids. The DataFrame also
    contains duplicate rows and a null id, which the code under test must ignore.
    """
    rows = list(enumerate(vectors.tolist()))
    invalid_rows = [
        (-1 - i, vector)
        for i, vector in enumerate(make_invalid_vectors(vectors.shape[1]) * 2)
    ]
    df = create_df(
        spark, [*rows, *invalid_rows, *rows[:5], (None, rows[0][1])], EMBEDDING_SCHEMA
    ).repartition(3)
    return df.withColumn("score", F.lit("clash")), [
        vec_id for vec_id, _ in invalid_rows
    ]


@pytest.mark.parametrize("dimension, tile_size", [(24, 8192), (24, 90), (2, 40)])
def test_clusters_match_brute_force(spark, dimension, tile_size):
    vectors = generate_clustered_vectors(700, dimension)
    vectors[100:300:2] = vectors[7]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    vectors[1] *= 1e200
    embeddings_df, invalid_ids = create_embeddings_df(spark, vectors)
    clusters = find_components(range(700), lambda a, b: is_similar[a, b])
    expected = [
        (i, int(is_similar[i].sum()) - 1, clusters[i], clusters[i] == i)
        for i in range(700)
    ]
    # The two identical vectors that lack a component match each other but none of the rest.
    first_id = invalid_ids[-1]
    second_id = invalid_ids[len(invalid_ids) // 2 - 1]
    expected += [(first_id, 1, first_id, True), (second_id, 1, first_id, False)]
    expected += [(i, 0, i, True) for i in invalid_ids if i not in (first_id, second_id)]
    assert_same_rows(cluster_embeddings(embeddings_df, 0.9, tile_size), expected)


@pytest.fixture(scope="module")
def mixed(spark):
    """Return vectors of two common and three rare dimensions, as a list and as a DataFrame."""
    counts = {8: 40, 5: 30, 3: 6, 700: 3, 9: 1}
    vectors = [
        vector
        for dim, count in counts.items()
        for vector in generate_clustered_vectors(count, dim)
    ]
    vectors += [vectors[70], 2 * vectors[76]]
    return vectors, create_df(
        spark, [(i, v.tolist()) for i, v in enumerate(vectors)], EMBEDDING_SCHEMA
    )


def test_clustering_handles_mixed_dimensions(mixed):
    vectors, embeddings_df = mixed
    unit_vectors = [vector / np.linalg.norm(vector) for vector in vectors]
    ids = range(len(vectors))
    is_similar = np.array(
        [
            [len(a) == len(b) and a @ b >= 0.9 for b in unit_vectors]
            for a in unit_vectors
        ]
    )
    clusters = find_components(ids, lambda a, b: is_similar[a, b])
    expected = [
        (i, int(is_similar[i].sum()) - 1, clusters[i], clusters[i] == i) for i in ids
    ]
    assert_same_rows(cluster_embeddings(embeddings_df, 0.9, tile_size=20), expected)


def test_search_handles_mixed_dimensions(mixed):
    (vectors, embeddings_df), expected = mixed, []
    for query_id, query in enumerate(vectors):
        candidates = [
            i
            for i, vector in enumerate(vectors)
            if i != query_id and len(vector) == len(query)
        ]
        nearest = sorted(candidates, key=lambda i: -query @ vectors[i])[:3]
        expected += [(query_id, rank, i) for rank, i in enumerate(nearest, 1)]
    result_df = VectorIndex.of(embeddings_df, tables=2, bucket_size=10).search(
        embeddings_df, 3, recall=1.0
    )
    assert_same_rows(result_df.drop("score"), expected)


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [3.0, 1.0, 0.0]), (2, [3.0, 0.0, 1.0]), (3, [3.0, -1.0, -1e-7])]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert_same_rows(
        cluster_embeddings(create_df(spark, rows, EMBEDDING_SCHEMA)), expected
    )


def test_bounds_prune_dissimilar_pairs_before_last_axis(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 64))
    vectors[599] = vectors[5] + 0.01
    axes = PrincipalAxes.of(
        create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA), 64
    )
    left = Tile(vectors[:300], axes)
    right = Tile(vectors[300:], axes)
    all_indices = np.arange(300)
    rows, columns = left.contenders(all_indices, right, all_indices, 0.9)
    assert axes.stops[-1] < 64
    assert (rows.tolist(), columns.tolist()) == ([5], [299])


@pytest.mark.parametrize("reach, furthest", [(0.25, 2), (2.0, 6)])
def test_tiles_in_range_are_paired_once_with_bounded_replication(
    spark, reach, furthest
):
    tiles_df = spark.range(7).selectExpr("id AS tile", "id / 10 AS height")
    passes = [
        pairs.count().collect() for pairs in _iter_tile_pair_passes(tiles_df, reach)
    ]
    tile_pairs = sorted((left, right) for pairs in passes for left, right, _ in pairs)
    assert tile_pairs == [
        (a, b) for a in range(7) for b in range(a, 7) if b - a <= furthest
    ]
    assert max(sum(copies for *_, copies in pairs) for pairs in passes) <= 4 * 7


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(
        hadamard_transform(np.eye(16, dtype=np.float32)), np.array(signs) / 4
    )


def test_probe_sequence_starts_at_own_bucket_and_covers_all_buckets():
    hasher = CrossPolytopeHash.with_buckets(50_000, 100, 3, seed=0)
    vectors = generate_clustered_vectors(4, 100)
    all_probes = hasher.probes(vectors, hasher.buckets)
    assert hasher.axes == (64, 64, 2)
    assert (np.sort(all_probes).reshape(4, -1) == np.arange(3 * hasher.buckets)).all()
    for count in (1, 20):
        assert (hasher.probes(8 * vectors, count) == all_probes[..., :count]).all()


@pytest.mark.parametrize("bucket_size, tile_size", [(4, 1024), (128, 20)])
@pytest.mark.parametrize("shape", ["clustered", "uniform"])
def test_search_recall_is_at_least_90_percent(spark, shape, bucket_size, tile_size):
    vectors = np.random.default_rng(0).normal(size=(3000, 40))
    vectors = generate_clustered_vectors(3000, 40) if shape == "clustered" else vectors
    embeddings_df, _ = create_embeddings_df(spark, vectors)
    index = VectorIndex.of(embeddings_df, bucket_size=bucket_size)
    queries_df = embeddings_df.where("vec_id % 10 = 0")
    result_df = index.search(queries_df, 10, tuning_queries=60, tile_size=tile_size)
    top_k = (
        result_df.orderBy("query_id", "rank").toPandas().to_numpy().reshape(300, 10, 4)
    )
    dot_products = vectors[::10] @ vectors.T
    dot_products[range(300), range(0, 3000, 10)] = -np.inf
    exact_scores = np.take_along_axis(dot_products, top_k[..., 2].astype(int), axis=1)
    assert (top_k[..., 1] == np.arange(1, 11)).all()
    assert (
        np.allclose(top_k[..., 3], exact_scores, rtol=1e-12)
        and (np.diff(exact_scores) < 0).all()
    )
    assert (exact_scores >= np.sort(dot_products)[:, [-10]]).mean() >= 0.9


def test_large_k_returns_all_candidates_with_ties_broken_by_smaller_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (6, [-1.0, 0.0]),
        (2, [0.0, 0.0]),
    ]
    embeddings_df = create_df(spark, rows, EMBEDDING_SCHEMA)
    result_df = VectorIndex.of(embeddings_df).search(
        embeddings_df.where("vec_id < 3"), 20
    )
    assert_same_rows(result_df, [(0, 1, 4, 2.0), (0, 2, 9, 2.0), (0, 3, 6, -1.0)])


def test_search_among_identical_vectors_returns_smallest_ids(spark):
    embeddings_df = create_df(
        spark, [(i, [0.1, 0.7, 0.2]) for i in range(3000)], EMBEDDING_SCHEMA
    )
    result_df = (
        VectorIndex.of(embeddings_df)
        .search(embeddings_df.where("vec_id IN (1, 2999)"), 2)
        .drop("score")
    )
    assert_same_rows(result_df, [(1, 1, 0), (1, 2, 2), (2999, 1, 0), (2999, 2, 1)])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    embeddings_df = create_df(spark, rows, EMBEDDING_SCHEMA)
    assert_same_rows(
        cluster_embeddings(embeddings_df), [(i, 0, i, True) for i, _ in rows]
    )
    assert VectorIndex.of(embeddings_df).search(embeddings_df, 5).collect() == []
