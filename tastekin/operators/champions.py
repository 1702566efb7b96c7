"""Approximate nearest-neighbour search with champion lists, linear in the number of ratings.

A close neighbour almost always has a large weight on some shared movie. Each movie therefore
indexes only its *champion list*: the raters with the largest positive and negative weights.
Candidates are shortlisted by partial score and reranked by exact cosine. Because the returned
similarities are exact, they are a lower bound on those of the true nearest neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import EPSILON
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.similarity import (
    USER_PAIR_KEY,
    to_user_factor,
    compute_pair_cosines,
    entries,
)
from tastekin.scaling.products import multiply
from tastekin.scaling.skew import build_ranking_order, semi_join, top_k

CHAMPIONS = 32
SHORTLIST_SIZE = 16


def search_champion_lists(
    matrix: RatingMatrix,
    cells: DataFrame,
    k: int,
    num_champions: int,
    shortlist_size: int,
) -> DataFrame:
    """Return the top ``k`` links, in both directions, between users in ``cells`` and champions."""
    return rerank_candidates(
        matrix, shortlist_candidates(matrix, cells, num_champions, shortlist_size), k
    )


def shortlist_candidates(
    matrix: RatingMatrix, cells: DataFrame, num_champions: int, shortlist_size: int
) -> DataFrame:
    """Pair each user in ``cells`` with the champions that have the highest partial scores."""
    nonzero_cells = matrix.cells.filter("weight <> 0")
    needs_pruning = F.col("raters") > num_champions
    signed_cells = nonzero_cells.filter(needs_pruning).withColumn(
        "side", F.signum("weight")
    )
    champions = top_k(
        signed_cells,
        ["movie_id", "side"],
        build_ranking_order(F.abs("weight"), "user_id"),
        num_champions,
    )
    indexed_cells = nonzero_cells.filter(~needs_pruning).union(
        champions.select(nonzero_cells.columns)
    )
    query_factor, candidate_factor = (
        to_user_factor(
            df.withColumn("raters", F.least("raters", F.lit(2 * num_champions))),
            "weight",
        )
        for df in (cells.filter("weight <> 0"), indexed_cells)
    )
    partial_scores = multiply(
        query_factor, candidate_factor, matrix.summary.ratings, keep=shortlist_size
    )
    return entries(partial_scores, "row AS user_id").select(*USER_PAIR_KEY)


def rerank_candidates(matrix: RatingMatrix, pairs: DataFrame, k: int) -> DataFrame:
    """Score pairs by exact cosine and keep the top ``k`` positive links for users on both sides."""
    both_directions = (
        "stack(2, user_id, other_id, other_id, user_id) AS (user_id, neighbour_id)"
    )
    scored = compute_pair_cosines(matrix, pairs).filter("cosine > 0")
    scored = scored.selectExpr(both_directions, "cosine AS similarity")
    top_links = top_k(
        scored, ["user_id"], build_ranking_order("similarity", "neighbour_id"), k
    )
    return top_links.select("user_id", "neighbour_id", "rank", "similarity")


def compute_initial_thresholds(
    matrix: RatingMatrix, cells: DataFrame, k: int
) -> DataFrame:
    """Return a lower bound (``bar``) on the top-``k`` similarities of the users in ``cells``.

    The bound sits just below the ``k``-th approximate neighbour's cosine, since a slightly lower
    score may still tie with it. Users without ``k`` neighbours or a positive bound are omitted.
    """
    links = search_champion_lists(
        matrix, cells, k, max(k, CHAMPIONS), max(k + k // 2, SHORTLIST_SIZE)
    )
    kth_links = semi_join(links.filter(F.col("rank") == k), cells, "user_id")
    return kth_links.selectExpr("user_id", f"similarity - {2 * EPSILON} AS bar").filter(
        "bar > 0"
    )
