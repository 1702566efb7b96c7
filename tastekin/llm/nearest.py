"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

The number of buckets grows with the index, and each query is shuffled only to the buckets it
probes. It is scored exactly against each bucket's vectors, with skewed buckets split into tiles.
Hash tables are searched a few at a time to bound the replicated data on disk, and each pass emits
only candidates that reach the current k-th best score. Queries that still have fewer than k
results are then retried with more probes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tastekin.kernels.arrays import flat, to_list_array
from tastekin.llm.cross_polytope import CrossPolytopeHash
from tastekin.llm.frames import deduplicate_by_key, stored, materialize_with_aggregate
from tastekin.llm.vectors import (
    filter_valid_embeddings,
    count_by_dimension,
    has_dimension,
    matrix,
)
from tastekin.scaling.skew import top_k, union_all

PROBE_GROWTH = 1.25
# Probe count multiplier for each retry of a query with fewer than k results.
FURTHER = 8
QUERIES_AT_ONCE = 64
# Bound on the rounding difference between a matrix product and a plain sum, relative to the norms.
ROUNDING = 1e-12

_FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of valid vectors: ``vec_id``, ``embedding`` and ``buckets`` (one per table).

    Queries only match vectors of the same dimension. Each dimension has its own hash tables in
    ``hashings``.

    Null, zero and non-finite vectors are dropped from both the index and the queries, as are rows
    with a null id. Rows are deduplicated by id, keeping the smallest vector. Other columns are
    ignored. An empty index or query set gives an empty result.
    """

    entries: DataFrame
    hashings: tuple[CrossPolytopeHash, ...]

    @classmethod
    def of(
        cls, df: DataFrame, tables: int = 12, bucket_size: int = 128, seed: int = 0
    ) -> "VectorIndex":
        """Build an index with enough buckets to average at most ``bucket_size`` vectors each."""
        df = deduplicate_by_key(df.select("vec_id", "embedding"), "vec_id", "embedding")
        vectors = filter_valid_embeddings(df)
        hashers = tuple(
            CrossPolytopeHash.with_buckets(
                ceil(count / bucket_size), dimension, tables, seed
            )
            for dimension, count in count_by_dimension(vectors).items()
        )
        entries = vectors.withColumn("buckets", F.expr("array(0L)")).limit(0)
        for hasher in hashers:
            dim_vectors = vectors.filter(has_dimension(hasher.dimension))
            entries = entries.union(
                dim_vectors.withColumn("buckets", _probe_buckets(hasher, probes=1))
            )
        return cls(stored(entries, "index"), hashers)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        tuning_queries: int = 256,
        tables_per_pass: int = 4,
        tile_size: int = 1024,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` vectors by inner product, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties are broken
        by the smaller id, and a query gets fewer than ``k`` results only if the index is too small.
        The probe count is tuned to reach ``recall`` against brute force on a sample of at most
        ``tuning_queries``. A task scores about ``tile_size`` vectors by as many queries at a time.
        """
        queries = deduplicate_by_key(
            queries.select("vec_id", "embedding"), "vec_id", "embedding"
        )
        queries = filter_valid_embeddings(queries)
        # Ties go to the smaller id, so only the first k + 1 duplicates of a vector can be returned.
        entries = top_k(self.entries, ["embedding"], [F.asc("vec_id")], k + 1).drop(
            "rank"
        )
        entries = stored(entries, "contenders")
        results = [_empty_results(queries)]
        for hasher in self.hashings:
            dim_entries, dim_queries = (
                df.filter(has_dimension(hasher.dimension)) for df in (entries, queries)
            )
            sample = (
                dim_queries.orderBy(F.xxhash64("vec_id"))
                .limit(tuning_queries)
                .toArrow()
            )
            probes = _probes_needed(dim_entries, hasher, sample, k, recall)
            search = _NearestNeighbourSearch(dim_entries, hasher, k, tile_size)
            results.append(search.filled(dim_queries, probes, tables_per_pass))
        return union_all(results).select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _NearestNeighbourSearch:
    """Top-k search over index ``entries`` that share one dimension."""

    entries: DataFrame
    hashing: CrossPolytopeHash
    k: int
    tile_size: int

    def filled(
        self, queries: DataFrame, probes: int, tables_per_pass: int
    ) -> DataFrame:
        """Search all tables, then retry incomplete queries in the first, which has every entry."""
        tables = self.hashing.tables
        # The first pass has no score thresholds and emits the most rows, so it covers only one table.
        pass_bounds = sorted({1, *range(0, tables, tables_per_pass), tables})
        results = self._improved(_empty_results(queries), queries, probes, pass_bounds)
        while probes < self.hashing.buckets:
            incomplete = queries.join(self._bars(results), "vec_id", "left_anti")
            queries, num_incomplete = materialize_with_aggregate(incomplete, "short")
            if not num_incomplete:
                break
            probes = min(FURTHER * probes, self.hashing.buckets)
            results = self._improved(results, queries, probes, [0, 1])
        return results

    def _improved(
        self,
        results: DataFrame,
        queries: DataFrame,
        probes: int,
        pass_bounds: list[int],
    ) -> DataFrame:
        """Update the top-k results with one pass per range of tables in ``pass_bounds``."""
        queries = stored(
            queries.withColumn("buckets", _probe_buckets(self.hashing, probes)),
            "queries",
        )
        skewed_buckets = _find_skewed_buckets(self.entries, queries, self.tile_size)
        k = self.k
        for start, end in pairwise(pass_bounds):
            queries_with_threshold = queries.join(self._bars(results), "vec_id", "left")
            bucketed_entries = _explode_buckets(self.entries, start, end)
            bucketed_queries = _explode_buckets(
                queries_with_threshold, start * probes, end * probes
            )
            tiles = _group_by_tile(
                bucketed_entries, skewed_buckets, "row", "column"
            ).cogroup(_group_by_tile(bucketed_queries, skewed_buckets, "column", "row"))
            candidates = tiles.applyInArrow(
                lambda left, right: _find_top_k_pairs(left, right, k), _FOUND
            )
            results = stored(
                _top_k_per_query(candidates.union(results.drop("rank")), k), "nearest"
            )
        return results

    def _bars(self, results: DataFrame) -> DataFrame:
        return results.filter(F.col("rank") == self.k).selectExpr(
            "query_id AS vec_id", "score AS bar"
        )


def _empty_results(queries: DataFrame) -> DataFrame:
    return queries.selectExpr(
        "vec_id AS query_id", "vec_id", "0D AS score", "0 AS rank"
    ).limit(0)


def _probe_buckets(hasher: CrossPolytopeHash, probes: int) -> Column:
    """Return a column of the ``probes`` buckets nearest to each embedding in every hash table."""

    @F.arrow_udf("ARRAY<BIGINT>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        buckets = hasher.probes(matrix(embeddings), probes)
        return to_list_array(buckets.ravel(), np.full(len(buckets), buckets[0].size))

    return compute_buckets("embedding")


def _probes_needed(
    entries: DataFrame,
    hasher: CrossPolytopeHash,
    sample: pa.Table,
    k: int,
    recall: float,
) -> int:
    """Estimate the probes per table needed to reach ``recall`` on the sampled queries."""
    scored = entries.mapInArrow(
        lambda batches: _search_batches(batches, sample, k), _FOUND
    )
    ground_truth = entries.join(F.broadcast(_top_k_per_query(scored, k)), "vec_id")
    ground_truth = ground_truth.select("query_id", "buckets").toArrow()
    if not len(ground_truth):
        return 1
    neighbour_buckets = flat(ground_truth["buckets"]).reshape(-1, hasher.tables, 1)
    expected_buckets = [
        neighbour_buckets[ground_truth["query_id"].to_numpy() == query_id]
        for query_id in sample["vec_id"].to_numpy()
    ]
    probes = 1
    while probes < hasher.buckets:
        probed_buckets = hasher.probes(matrix(sample["embedding"]), probes)
        hits = sum(
            (expected == probed).any(axis=(1, 2)).sum()
            for expected, probed in zip(expected_buckets, probed_buckets)
        )
        if hits >= recall * len(ground_truth):
            break
        probes = min(hasher.buckets, ceil(probes * PROBE_GROWTH))
    return probes


def _explode_buckets(df: DataFrame, start: int, end: int) -> DataFrame:
    """Explode ``buckets[start:end]`` into one row per ``bucket``."""
    bucket = F.explode(F.slice("buckets", start + 1, end - start))
    return df.withColumn("bucket", bucket).drop("buckets")


def _find_skewed_buckets(
    entries: DataFrame, queries: DataFrame, tile_size: int
) -> DataFrame:
    """Return buckets that need multiple tiles, with their tile grid's ``rows`` and ``columns``."""
    assignments = entries.selectExpr("explode(buckets) AS bucket", "true AS held")
    assignments = assignments.union(queries.selectExpr("explode(buckets)", "false"))
    grid = assignments.groupBy("bucket").agg(
        F.expr(f"greatest(1, ceil(count_if(held) / {tile_size})) AS rows"),
        F.expr(f"greatest(1, ceil(count_if(NOT held) / {tile_size})) AS columns"),
    )
    return stored(grid.filter("rows * columns > 1"), "crowded")


def _group_by_tile(
    df: DataFrame, crowded: DataFrame, own: str, other: str
) -> GroupedData:
    """Group by tile, salting rows along the ``own`` axis and replicating them along ``other``."""
    salted = df.join(crowded, "bucket", "left").selectExpr(
        *df.columns,
        f"pmod(xxhash64(vec_id), ifnull({own}s, 1)) AS {own}",
        f"explode(sequence(0L, ifnull({other}s, 1) - 1)) AS {other}",
    )
    return salted.groupBy("bucket", "row", "column")


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` candidates, deduplicating those found in several tables."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _search_batches(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Run ``_find_top_k_pairs`` for a small set of queries against each batch of entries."""
    for entries in batches:
        yield from _find_top_k_pairs(entries, queries, k).to_batches()


def _find_top_k_pairs(entries: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries that reach its score threshold (``bar``), if any."""
    results = [
        pa.schema(
            {"query_id": "int64", "vec_id": "int64", "score": "double"}
        ).empty_table()
    ]
    if len(entries):
        ids = entries["vec_id"].to_numpy()
        vectors = matrix(entries["embedding"])
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            results.append(
                _rerank(ids, vectors, queries[start : start + QUERIES_AT_ONCE], k)
            )
    return pa.concat_tables(results).combine_chunks()


def _rerank(
    ids: np.ndarray, vectors: np.ndarray, queries: pa.Table, k: int
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = matrix(queries["embedding"])
    not_self = query_ids[:, None] != ids
    approx_scores = np.where(not_self, query_vectors @ vectors.T, -np.inf)
    thresholds = np.partition(approx_scores, kth := max(0, len(ids) - k))[:, kth]
    if "bar" in queries.column_names:
        thresholds = np.fmax(thresholds, queries["bar"].to_numpy())
    margins = (
        ROUNDING
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    query_idx, entry_idx = np.nonzero(
        not_self & ~(approx_scores < (thresholds - margins)[:, None])
    )
    # Unlike a matrix product, einsum rounds identically in every tile, so equal vectors tie exactly.
    scores = np.einsum("ij,ij->i", query_vectors[query_idx], vectors[entry_idx])
    order = np.lexsort((ids[entry_idx], -scores, query_idx))
    top_idx = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_idx]],
            "vec_id": ids[entry_idx[top_idx]],
            "score": scores[top_idx],
        }
    )
