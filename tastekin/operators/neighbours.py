"""Exact k-nearest-neighbour search.

Every other user is a candidate neighbour, including the many with similarity 0. Those are counted
but never stored: they rank between the positive and the negative neighbours.

*Neighbour lists* have one row per user: the neighbours' ``ids`` and ``scores``, best first, and the
counts of ``positives`` and ``zeros`` that rank before the negative ones. ``links`` explodes them
into one row per neighbour.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.operators import long_tail
from tastekin.operators.blockbusters import Fans
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.similarity import (
    COSINE,
    JACCARD,
    SimilarityMeasure,
    entries,
    compute_similarity_rows,
)
from tastekin.scaling.products import (
    multiply_two_values,
    explode_parallel_arrays,
    wide_rows,
)
from tastekin.scaling.skew import build_ranking_order, semi_join, top_k, union_all
from tastekin.session import run_concurrently
from tastekin.sources.scratch import materialize, materialize_with_aggregates

RANK_EXPR = "int(at + 1 + if(at < positives, 0, zeros)) AS rank"
_LIST_COLUMNS = ["user_id", "ids", "scores", "positives", "zeros"]
# Each pass scans the posting lists deeper by this factor for users whose top k is unresolved.
DEPTH_GROWTH_FACTOR = 4


def neighbour_lists(
    matrix: RatingMatrix,
    k: int,
    measure: SimilarityMeasure = COSINE,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k``-nearest-neighbour lists for all users, or only for those in ``users``."""
    results, cells = _search_without_self_join(matrix, k, measure, users)
    return union_all(
        [
            *results,
            records_to_lists(
                matrix, compute_similarity_rows(matrix, cells, measure, k), k
            ),
        ]
    )


def lists_to_read_once(
    matrix: RatingMatrix,
    k: int,
    measure: SimilarityMeasure = COSINE,
    users: DataFrame | None = None,
) -> DataFrame:
    """Like ``neighbour_lists``, but most lists are computed lazily and never materialized."""
    results, cells = _search_without_self_join(matrix, k, measure, users)
    row_degrees = cells.selectExpr("user_id AS row", "raters AS degree")
    if (wide_users := wide_rows(row_degrees, matrix.summary.ratings)) is not None:
        wide_users = wide_users.selectExpr("row AS user_id")
        wide_cells, cells = (
            cells.join(wide_users, "user_id", how) for how in ("left_semi", "left_anti")
        )
        results.append(
            records_to_lists(
                matrix, compute_similarity_rows(matrix, wide_cells, measure, k), k
            )
        )
    records = compute_similarity_rows(matrix, cells, measure, k).withColumn(
        "zeros", _zero_similarity_count(matrix)
    )
    return union_all(
        [*results, truncate_lists(records, count_top_k_expr(k)).select(_LIST_COLUMNS)]
    )


def _search_without_self_join(
    matrix: RatingMatrix, k: int, measure: SimilarityMeasure, users: DataFrame | None
) -> tuple[list[DataFrame], DataFrame]:
    """Search by posting lists, index and tiles; return the lists and the remaining users' cells."""
    if k < 1:
        raise ValueError("At least one neighbour is needed.")
    cells = matrix.cells
    if users is not None:
        cells = semi_join(cells, users, "user_id")
    # Scan a margin beyond k, since a candidate's other movies can lower their similarity.
    results = []
    pending = cells
    depth = k + k // 4 + 20
    while hot_key_search := Fans.among(matrix, pending, measure, depth):
        full_lists = records_to_lists(matrix, hot_key_search.closest(k), k).filter(
            F.col("positives") >= k
        )
        kth_exprs = f"get(ids, {k - 1}) AS other_id", f"get(scores, {k - 1}) AS score"
        unresolved, num_unresolved = hot_key_search.strongest.unsettled(
            full_lists.selectExpr("user_id", *kth_exprs)
        )
        results.append(full_lists.join(unresolved, "user_id", "left_anti"))
        # Computing a few full similarity rows is cheaper than another pass over the matrix.
        if num_unresolved * matrix.summary.most_raters <= matrix.summary.ratings:
            break
        pending = cells.join(unresolved, "user_id", "left_semi")
        depth = depth * DEPTH_GROWTH_FACTOR
    if results:
        cells = cells.join(union_all(results), "user_id", "left_anti")
    if (
        expensive_users := long_tail.find_expensive_query_users(matrix, cells, measure)
    ) is not None:
        cells = cells.join(expensive_users, "user_id", "left_anti")
        pending = expensive_users
        if (
            measure is COSINE
            and (index_links := long_tail.search_by_index(matrix, expensive_users, k))
            is not None
        ):
            results.append(materialize(links_to_lists(index_links), "neighbours"))
            pending = expensive_users.join(results[-1], "user_id", "left_anti")
        results.append(
            records_to_lists(
                matrix, long_tail.search_by_tiles(matrix, pending, k, measure), k
            )
        )
    return results, cells


def count_top_k_expr(k: int) -> str:
    """Return a SQL expression counting the neighbours in a list that rank in the top ``k``."""
    return f"int(least(size(ids), greatest(least(positives, {k}), {k} - zeros)))"


def truncate_lists(lists: DataFrame, length_expr: str) -> DataFrame:
    """Truncate neighbour lists to the length given by a SQL expression."""
    return lists.withColumns(
        {n: F.expr(f"slice({n}, 1, {length_expr})") for n in ("ids", "scores")}
    )


def links(lists: DataFrame) -> DataFrame:
    """Explode lists to one row per ``user_id`` and ``neighbour_id``, with ``rank`` and ``similarity``."""
    exploded = explode_parallel_arrays(
        lists, "user_id", RANK_EXPR, neighbour_id="ids", similarity="scores"
    )
    return exploded.select("user_id", "neighbour_id", "rank", "similarity")


def links_to_lists(positive_links: DataFrame) -> DataFrame:
    """Aggregate ``links`` rows into neighbour lists. All similarities must be positive."""
    sorted_neighbours = F.expr(
        "sort_array(collect_list(struct(rank, neighbour_id, similarity))) AS best"
    )
    fields = "best.neighbour_id", "best.similarity", "bigint(size(best))", "0L"
    return (
        positive_links.groupBy("user_id")
        .agg(sorted_neighbours)
        .selectExpr("user_id", *fields)
        .toDF(*_LIST_COLUMNS)
    )


def find_positive_links(
    matrix: RatingMatrix,
    k: int,
    measure: SimilarityMeasure = COSINE,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the ``links`` to each user's ``k`` nearest neighbours with positive similarity."""
    return links(neighbour_lists(matrix, k, measure, users)).filter("similarity > 0")


def compute_measure_agreement(matrix: RatingMatrix, k: int) -> DataFrame:
    """Return the sizes of each user's cosine and Jaccard lists and of their intersection."""

    def get_positive_neighbour_ids(measure: SimilarityMeasure, alias: str) -> DataFrame:
        lists = neighbour_lists(matrix, k, measure)
        return lists.selectExpr(
            "user_id", f"slice(ids, 1, least(positives, {k})) AS {alias}"
        )

    value_exprs = f"{COSINE.value} AS value", f"double({JACCARD.value}) AS second"
    cells = matrix.cells.selectExpr(
        "user_id AS id", "movie_id AS key", "raters AS degree", *value_exprs
    )
    is_sparse = matrix.summary.meetings <= matrix.summary.users**2
    if k > 0 and is_sparse and long_tail.is_self_join_cheap(matrix, cells):
        joined = matrix.users.join(
            _find_neighbours_by_both_measures(matrix, cells, k), "user_id", "left"
        )
    else:
        cosine, jaccard = run_concurrently(
            matrix.spark,
            lambda: get_positive_neighbour_ids(COSINE, "cosine"),
            lambda: get_positive_neighbour_ids(JACCARD, "jaccard"),
        )
        joined = matrix.users.join(cosine, "user_id", "left").join(
            jaccard, "user_id", "left"
        )
    return joined.selectExpr(
        "user_id",
        "coalesce(array_size(cosine), 0) AS cosine_size",
        "coalesce(array_size(jaccard), 0) AS jaccard_size",
        "coalesce(array_size(array_intersect(cosine, jaccard)), 0) AS shared",
    )


def records_to_lists(matrix: RatingMatrix, records: DataFrame, k: int) -> DataFrame:
    """Materialize the records of a top-``k`` matrix product and merge them into one list per user."""
    zero_count = _zero_similarity_count(matrix)
    records = records.withColumn("zeros", zero_count)
    # Don't truncate the pieces of a split row: its zero count is only known after merging.
    records = truncate_lists(
        records, f"if(piece = 0, {count_top_k_expr(k)}, size(ids))"
    )
    records, stats = materialize_with_aggregates(
        records, "neighbours", pieces=F.expr("count_if(piece > 0)")
    )
    if not stats["pieces"]:
        return records.select(_LIST_COLUMNS)
    merged = _merge_pieces(records.filter("piece > 0"), k).withColumn(
        "zeros", zero_count
    )
    merged = materialize(
        truncate_lists(merged, count_top_k_expr(k)).select(_LIST_COLUMNS), "neighbours"
    )
    return records.filter("piece = 0").select(_LIST_COLUMNS).unionByName(merged)


def _zero_similarity_count(matrix: RatingMatrix) -> Column:
    return F.lit(matrix.summary.users - 1) - F.col("nonzeros")


def _find_neighbours_by_both_measures(
    matrix: RatingMatrix, cells: DataFrame, k: int
) -> DataFrame:
    """Find each user's positive ``cosine`` and ``jaccard`` neighbours in a single self-join."""
    records = multiply_two_values(
        cells, matrix.summary.ratings, COSINE.combine, JACCARD.combine, k
    )
    records = materialize(records.withColumnRenamed("row", "user_id"), "neighbours")
    unsplit = records.filter("piece = 0").selectExpr(
        "user_id",
        "slice(ids, 1, cut) AS cosine",
        "slice(ids, cut + 1, size(ids)) AS jaccard",
    )
    candidates = entries(
        records.filter("piece > 0"), "user_id", "at < cut AS by_cosine"
    )
    nearest = top_k(
        candidates,
        ["user_id", "by_cosine"],
        build_ranking_order("similarity", "other_id"),
        k,
    )
    merged = nearest.groupBy("user_id").agg(
        F.expr("collect_list(other_id) FILTER (WHERE by_cosine)"),
        F.expr("collect_list(other_id) FILTER (WHERE NOT by_cosine)"),
    )
    return unsplit.union(merged)


def _merge_pieces(pieces: DataFrame, k: int) -> DataFrame:
    counts = pieces.groupBy("user_id").agg(
        F.expr("sum(positives) AS positives"), F.expr("sum(nonzeros) AS nonzeros")
    )
    nearest = top_k(
        entries(pieces, "user_id"),
        ["user_id"],
        build_ranking_order("similarity", "other_id"),
        k,
    )
    sorted_neighbours = F.expr(
        "sort_array(collect_list(struct(rank, other_id, similarity))) AS best"
    )
    lists = counts.join(
        nearest.groupBy("user_id").agg(sorted_neighbours), "user_id", "left"
    )
    array_exprs = (
        "ifnull(best.other_id, array()) AS ids",
        "ifnull(best.similarity, array()) AS scores",
    )
    return lists.selectExpr("*", *array_exprs)
