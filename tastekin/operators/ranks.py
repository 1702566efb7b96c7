"""Similarity of user pairs when each user keeps only their ``k`` nearest neighbours.

A pair keeps its cosine if fewer than ``k`` other users outrank it, which can be checked without
building a neighbour list. For most users, higher-ranked candidates are counted in the task that
computes their similarities, and the task emits only the pairs in the top ``k``.

This is too expensive for a skewed (``crowded``) user, who rated a hot-key movie or has more
candidates than fit in a task. Their pairs are first pruned with a threshold from the champion
lists, at a cost independent of movie popularity. Their neighbour list is built only if a pair
remains unresolved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.kernels.rows import EntryRole
from tastekin.operators.champions import compute_initial_thresholds
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.meetings import Meetings
from tastekin.operators.neighbours import links, neighbour_lists
from tastekin.operators.similarity import (
    COSINE,
    USER_PAIR_KEY,
    to_user_factor,
    add_pair_similarities,
)
from tastekin.scaling.products import to_factor, filter_within_rank
from tastekin.scaling.skew import attach, semi_join
from tastekin.session import Limits
from tastekin.sources.scratch import materialize, materialize_with_aggregates


def add_top_k_similarity(matrix: RatingMatrix, pairs: DataFrame, k: int) -> DataFrame:
    """Add ``similarity``: the cosine for top-``k`` neighbours, 1 for self-pairs, otherwise 0."""
    if k < 1:
        raise ValueError("At least one neighbour is needed.")
    queries = pairs.select(*USER_PAIR_KEY).filter("user_id <> other_id").distinct()
    query_users, stats = materialize_with_aggregates(
        _askers(matrix, queries), "askers", crowded=F.count_if("crowded")
    )
    top_pairs = _filter_pairs_by_rank(
        matrix, queries, query_users.filter("NOT crowded"), k
    )
    if stats["crowded"]:
        top_pairs = top_pairs.union(
            _find_neighbours_by_threshold(
                matrix, semi_join(queries, query_users.filter("crowded"), "user_id"), k
            )
        )
    return _join_similarities(pairs, top_pairs)


def add_similarity_from_lists(lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """Like ``add_top_k_similarity``, but using precomputed neighbour lists."""
    return _join_similarities(pairs, _flatten_neighbour_lists(lists))


def _askers(matrix: RatingMatrix, queries: DataFrame) -> DataFrame:
    """Return query users with nonzero weights, their query count (``asks``) and ``crowded`` flag."""
    limits = Limits.of(matrix.spark)
    query_counts = queries.groupBy("user_id").agg(F.count("*").alias("asks"))
    cells = attach(matrix.cells.filter("weight <> 0"), query_counts, "user_id", "inner")
    is_skewed = f"max(raters) > {limits.hot_key_size} OR sum(raters) + asks > {limits.piece_size}"
    return cells.groupBy("user_id", "asks").agg(F.expr(f"{is_skewed} AS crowded"))


def _filter_pairs_by_rank(
    matrix: RatingMatrix, queries: DataFrame, query_users: DataFrame, k: int
) -> DataFrame:
    """Keep the query pairs in the top ``k``. Queried ids join each user's row as an extra pack."""
    weights = to_user_factor(matrix.cells, COSINE.value).filter("value <> 0")
    query_weights = weights.join(
        query_users.selectExpr("user_id AS id"), "id", "left_semi"
    )
    query_factor = to_factor(query_users, "user_id", "user_id", "0", "asks")
    target_factor = to_factor(
        query_users.join(queries, "user_id"), "bigint(other_id)", "user_id", "0", "asks"
    )
    operands = Meetings.all_of(
        [
            Meetings.walked(query_weights, weights, EntryRole.WALKED),
            Meetings.walked(query_factor, target_factor, EntryRole.VOTE),
        ]
    )
    summary = matrix.summary
    return filter_within_rank(
        *operands, summary.ratings, COSINE.combine, k, summary.users - 1
    )


def _find_neighbours_by_threshold(
    matrix: RatingMatrix, queries: DataFrame, k: int
) -> DataFrame:
    """Find the neighbours of users who have a query pair that their threshold does not prune."""
    nonzero_pairs = materialize(
        add_pair_similarities(matrix, queries).filter("cosine <> 0"), "related"
    )
    thresholds = compute_initial_thresholds(
        matrix, semi_join(matrix.cells, nonzero_pairs, "user_id"), k
    )
    unresolved = attach(nonzero_pairs, thresholds, "user_id").filter(
        "bar IS NULL OR cosine > bar"
    )
    return _flatten_neighbour_lists(
        neighbour_lists(matrix, k, users=materialize(unresolved, "in-doubt"))
    )


def _flatten_neighbour_lists(lists: DataFrame) -> DataFrame:
    return links(lists).drop("rank")


def _join_similarities(pairs: DataFrame, kept: DataFrame) -> DataFrame:
    return pairs.join(
        kept.toDF(*USER_PAIR_KEY, "similarity"), USER_PAIR_KEY, "left"
    ).selectExpr(
        *pairs.columns,
        "if(user_id = other_id, 1D, coalesce(similarity, 0D)) AS similarity",
    )
