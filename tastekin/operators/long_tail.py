"""Exact neighbour search for users whose hot movies are too varied to share a bucket.

With movies sorted from rare to popular, the cosine contribution from a given movie onwards is at
most the product of the two *suffix* norms (Bayardo and others, 2007; Anastasiu and Karypis, 2015).
A hot movie's raters are therefore indexed in bands by suffix norm. Each query user gets a threshold
(``bar``) from an approximate search and reads only the bands that could contribute most of it.
Candidates are scored in full if their partial score plus the remaining bound reaches the threshold.

If a query user overlaps heavily with almost everyone, no bound can prune most candidates. Such
users are compared with all users in tiles, which is far cheaper than a self-join on their movies.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastekin.functions.numbers import EPSILON
from tastekin.kernels import blocks
from tastekin.operators.champions import rerank_candidates, compute_initial_thresholds
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.similarity import COSINE, SimilarityMeasure, to_user_factor
from tastekin.scaling.grids import in_tiles, tile_size, vectors
from tastekin.scaling.products import contenders, multiply
from tastekin.scaling.skew import attach, semi_join
from tastekin.session import Limits
from tastekin.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
    materialized,
)

BANDS = 16
# Fraction of the threshold that skipped bands may contribute. Lower means fewer pairs to verify.
UNREAD_SHARE = 0.7
# A tile compares about this many pairs in the time that a self-join takes for one product.
PAIRS_PER_PRODUCT = 4
# Approximate setup cost of the index or tile search, in products per rating in the matrix.
SETUP_COST = 30
# A round of pooled search yields this many top-k lists per user, or the minimum number of
# neighbours that justifies a pass, whichever is larger.
LISTS_PER_WAVE = 5
SMALLEST_WAVE = 100_000_000
# From this user count, tile search covers growing fractions of users, raising thresholds each round.
BARS_FROM = 20_000
SHARES = (0, 1 / 64, 1 / 8, 1)
# In those rounds, tiles grow up to ``piece_size`` to avoid replicating a vector more than this.
COPIES = 8
# From this user count, hot-movie self-joins are avoided only if that offsets the extra matrix scans.
WALKS_FROM = 20_000
# A self-joined hot movie must fit in a piece this many times, so co-located users can share it.
SHARERS = 8

RECORDS = "row BIGINT, ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>, positives BIGINT, nonzeros BIGINT"


def is_self_join_cheap(matrix: RatingMatrix, own: DataFrame) -> bool:
    """Return whether joining ``own`` to all raters of its movies is cheaper than avoiding the join.

    If so, the extra cost from hot movies stays within a fixed multiple of the number of ratings.
    """
    summary = matrix.summary
    limits = Limits.of(matrix.spark)
    if summary.most_raters <= limits.hot_key_size:
        return True
    if summary.users < WALKS_FROM or summary.most_raters * SHARERS > limits.piece_size:
        return False
    hot_join_cost = (
        own.filter(F.col("degree") > limits.hot_key_size)
        .agg(F.sum("degree"))
        .first()[0]
    )
    return (hot_join_cost or 0) <= SETUP_COST * summary.ratings


def find_expensive_query_users(
    matrix: RatingMatrix, cells: DataFrame, measure: SimilarityMeasure
) -> DataFrame | None:
    """Return the users in ``cells`` who rated a hot movie or are cheaper to search with tiles.

    Return None if a self-join for all of them costs no more than setting up another search.
    """
    summary = matrix.summary
    limits = Limits.of(matrix.spark)
    is_dense = summary.meetings > max(summary.users**2, limits.piece_size)
    if summary.most_raters <= limits.hot_key_size and not is_dense:
        return None
    non_bulk_cells = cells.filter(
        f"{measure.value} <> 0 AND movies <= {limits.hot_key_size}"
    )
    user_costs = non_bulk_cells.groupBy("user_id").agg(
        F.expr("sum(raters) load"), F.expr("max(raters) top")
    )
    exceeds_tile_cost = F.col("load") * PAIRS_PER_PRODUCT > summary.users
    expensive_users = user_costs.filter(
        exceeds_tile_cost | (F.col("top") > limits.hot_key_size)
    )
    expensive_users, stats = materialize_with_aggregates(
        expensive_users, "costly", load=F.expr("ifnull(sum(load), 0)")
    )
    return (
        expensive_users.select("user_id")
        if stats["load"] > SETUP_COST * summary.ratings
        else None
    )


def search_by_index(
    matrix: RatingMatrix, query_users: DataFrame, k: int
) -> DataFrame | None:
    """Return exactly ``k`` cosine links per query user the index serves cheaply, or None if none."""
    hot_key_size = Limits.of(matrix.spark).hot_key_size
    summary = matrix.summary
    if summary.most_raters <= hot_key_size:
        return None
    index, bands = _build_banded_index(matrix, hot_key_size)
    thresholds = compute_initial_thresholds(
        matrix, semi_join(matrix.cells, query_users, "user_id"), k
    ).toDF("id", "bar")
    query_entries = attach(index, thresholds, "id", "inner").selectExpr(
        "id",
        "key",
        "value",
        "suffix",
        "head AS own_head",
        "bar",
        f"bar * {UNREAD_SHARE} AS unread",
    )
    probes = query_entries.join(bands, "key").filter(
        f"band = 0 OR suffix * band / {BANDS} >= unread"
    )
    probes = materialize(probes.drop("suffix"), "reads")
    user_costs = probes.groupBy("id").agg(F.sum("degree").alias("load"))
    low_cost_users = user_costs.filter(
        F.col("load") * PAIRS_PER_PRODUCT <= summary.users
    ).select("id")
    eligible_users, num_eligible = materialize_with_count(low_cost_users, "served")
    if not num_eligible:
        return None
    postings = index.drop("suffix").join(bands, ["key", "band"])
    pairs = contenders(
        probes.join(eligible_users, "id", "left_semi"), postings, summary.ratings
    )
    links = rerank_candidates(matrix, pairs.toDF("user_id", "other_id"), k)
    return links.join(eligible_users.toDF("user_id"), "user_id", "left_semi")


def search_by_tiles(
    matrix: RatingMatrix, query_users: DataFrame, k: int, measure: SimilarityMeasure
) -> DataFrame:
    """Return each query user's top ``k`` among all users, as partial matrix product records."""
    candidates = get_non_bulk_vectors(matrix, measure).withColumn("pool", F.lit(0))
    queries = semi_join(candidates, query_users.toDF("id"), "id")
    if measure is not COSINE or matrix.summary.users < BARS_FROM:
        return search_in_pools(matrix, queries, candidates, k, measure)
    queries, unit_hash = materialize(queries, "askers"), F.expr(
        "pmod(xxhash64('lot', id), 1024) / 1024"
    )
    rounds = [
        (queries, candidates.filter((unit_hash >= lo) & (unit_hash < hi)))
        for lo, hi in pairwise(SHARES)
    ]
    size = min(matrix.summary.ratings / COPIES, Limits.of(matrix.spark).piece_size)
    kernel = partial(blocks.nearest_above, keep=k)
    records = _search_in_rounds(rounds, kernel, k, max(size, tile_size(matrix.spark)))
    return _add_unpooled_candidates(matrix, records, queries, candidates, k, measure)


def get_non_bulk_vectors(
    matrix: RatingMatrix, measure: SimilarityMeasure = COSINE
) -> DataFrame:
    """Return the vectors of all users except bulk accounts, which are too large for a tile."""
    non_bulk_cells = matrix.cells.filter(
        F.col("movies") <= Limits.of(matrix.spark).hot_key_size
    )
    return materialize(
        vectors(to_user_factor(non_bulk_cells, measure.value).filter("value <> 0")),
        "vectors",
    )


def search_in_pools(
    matrix: RatingMatrix,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    measure: SimilarityMeasure = COSINE,
) -> DataFrame:
    """Like ``search_by_tiles``, but search only each query's pools and the users in no pool."""
    kernel = partial(blocks.nearest, keep=k, compare=measure.compare)
    num_rounds = ceil(
        queries.count() / max(LISTS_PER_WAVE * matrix.summary.users, SMALLEST_WAVE / k)
    )
    if num_rounds > 1:
        round_filters = (
            F.pmod(F.xxhash64("pool"), F.lit(num_rounds)) == i
            for i in range(num_rounds)
        )
        records = _search_in_rounds(
            [(queries.filter(cond), candidates.filter(cond)) for cond in round_filters],
            kernel,
            k,
        )
    else:
        records = in_tiles(queries, candidates, kernel, RECORDS)
    return _add_unpooled_candidates(matrix, records, queries, candidates, k, measure)


def _add_unpooled_candidates(
    matrix: RatingMatrix,
    records: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Append each query's top ``k`` among users in no pool, and mark all records as partial."""
    factor = (
        to_user_factor(matrix.cells, measure.value).filter("value <> 0").drop("degree")
    )
    unpooled_cells, num_unpooled = materialize_with_count(
        factor.join(candidates, "id", "left_anti"), "outside"
    )
    if num_unpooled:
        degrees = unpooled_cells.groupBy("key").agg(F.count("*").alias("degree"))
        query_factor, unpooled_factor = (
            attach(side, degrees, "key", "inner")
            for side in (semi_join(factor, queries, "id"), unpooled_cells)
        )
        unpooled_records = multiply(
            query_factor, unpooled_factor, num_unpooled, measure.combine, k
        )
        records = records.unionByName(unpooled_records.drop("piece"))
    return records.withColumnRenamed("row", "user_id").withColumn("piece", F.expr("1L"))


def _search_in_rounds(
    rounds: Sequence[tuple[DataFrame, DataFrame]],
    kernel: Callable,
    k: int,
    size: float | None = None,
) -> DataFrame:
    """Search one batch of queries and candidates per round, and return one record per query user.

    Only the running top ``k`` is kept, and its ``k``-th score is the threshold for the next round.
    """
    top_records = rounds[0][0].sparkSession.createDataFrame([], RECORDS).limit(0)
    count_aggs = [F.sum(name).alias(name) for name in ("positives", "nonzeros")]
    with ExitStack() as stack:
        for queries, candidates in rounds:
            thresholds = top_records.selectExpr(
                "row AS id", f"get(scores, {k - 1}) - {2 * EPSILON} AS bar"
            )
            bounded_queries = queries.join(thresholds, "id", "left").fillna(
                float("-inf"), ["bar"]
            )
            partial_records = in_tiles(
                bounded_queries, candidates, kernel, RECORDS, size
            ).union(top_records)
            collected = partial_records.groupBy("row").agg(
                F.expr("collect_list((ids, scores)) lists"), *count_aggs
            )
            collected = collected.withColumns(
                {n: F.flatten(f"lists.{n}") for n in ("ids", "scores")}
            )
            merged = collected.drop("lists").mapInArrow(
                partial(blocks.shortlists, keep=k), RECORDS
            )
            with stack.pop_all():
                top_records = stack.enter_context(materialized(merged, "nearest"))
        return materialize(top_records, "nearest")


def _build_banded_index(
    matrix: RatingMatrix, hot_key_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the inverted index and the entry count (``degree``) per movie and ``band``.

    Each entry has the norm of its user's hot-movie weights (``head``). Hot-movie entries also have
    a ``suffix`` norm, which maps to a band of 1 or higher. All other movies use band 0.
    """
    weights = to_user_factor(matrix.cells, "weight").filter("value <> 0")
    popularity_window = Window.partitionBy("id").orderBy(F.desc("degree"), "key")
    suffix_norm = F.sqrt(F.sum(F.expr("value * value")).over(popularity_window))
    hot_entries = weights.filter(f"degree > {hot_key_size}").withColumn(
        "suffix", suffix_norm
    )
    head_norms = hot_entries.groupBy("id").agg(F.max("suffix").alias("head"))
    entries = hot_entries.union(
        weights.filter(f"degree <= {hot_key_size}").withColumn("suffix", F.lit(0.0))
    )
    index = attach(entries, head_norms, "id").selectExpr(
        "id",
        "key",
        "value",
        "suffix",
        "ifnull(head, 0) AS head",
        f"ceil(suffix * {BANDS}) AS band",
    )
    index = materialize(index, "index")
    bands = index.groupBy("key", "band").agg(F.count("*").alias("degree"))
    return index, materialize(bands, "bands")
