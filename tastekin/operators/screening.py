"""Shilling detection: flag accounts that are unusually similar to their nearest neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import quantize_score, ratio_or_zero, snap_to_zero
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.neighbours import neighbour_lists
from tastekin.operators.similarity import add_pair_similarities
from tastekin.scaling.skew import top_k, union_all
from tastekin.scaling.threshold import DEPTH_GROWTH_FACTOR
from tastekin.sources.scratch import materialize_with_aggregates


def flag_suspicious_users(
    matrix: RatingMatrix, k: int = 10, min_closeness: float = 0.8, min_movies: int = 10
) -> DataFrame:
    """Return each user's ``movies`` count, ``nearest_id``, ``closeness`` and ``suspect`` flag.

    Closeness is the mean cosine of the ``k`` nearest neighbours, including those with zero or
    negative similarity. Users with few movies can match others by chance, so are never flagged.
    """
    lists = neighbour_lists(matrix, k)
    num_other_users = max(matrix.summary.users - 1, 0)
    users = matrix.users.join(lists, "user_id", "left")
    nearest_is_zero = F.expr(
        f"ifnull(positives, 0) = 0 AND ifnull(zeros, {num_other_users}) > 0"
    )
    zero_neighbours = _find_first_zero_similarity_users(
        matrix, users.filter(nearest_is_zero).select("user_id")
    )
    score_sum = F.expr("aggregate(scores, 0D, (total, score) -> total + score)")
    closeness = snap_to_zero(ratio_or_zero(score_sum, F.lit(min(k, num_other_users))))
    is_close = quantize_score("closeness") >= quantize_score(F.lit(min_closeness))
    return (
        users.join(zero_neighbours, "user_id", "left")
        .select(
            "user_id",
            "movies",
            F.expr("coalesce(stranger_id, get(ids, 0)) AS nearest_id"),
            closeness.alias("closeness"),
        )
        .withColumn("suspect", is_close & (F.col("movies") >= min_movies))
    )


def _find_first_zero_similarity_users(
    matrix: RatingMatrix, users: DataFrame
) -> DataFrame:
    """For each user, find the smallest other user id with similarity 0 (``stranger_id``), if any."""
    results, depth = [], DEPTH_GROWTH_FACTOR
    while True:
        smallest_ids = top_k(
            matrix.users.selectExpr("user_id other_id"), [], [F.asc("other_id")], depth
        )
        candidates = users.withColumn("rank", F.expr(f"explode(sequence(1, {depth}))"))
        candidates = add_pair_similarities(
            matrix, candidates.join(smallest_ids, "rank")
        )
        first_zero_id = F.expr(
            "min(other_id) FILTER (WHERE cosine = 0 AND other_id <> user_id)"
        )
        matches, stats = materialize_with_aggregates(
            candidates.groupBy("user_id").agg(first_zero_id.alias("stranger_id")),
            "strangers",
            waiting=F.expr("count_if(stranger_id IS NULL)"),
        )
        results.append(matches.dropna())
        if not stats["waiting"] or depth >= matrix.summary.users:
            return union_all(results)
        users = matches.filter("stranger_id IS NULL").select("user_id")
        depth = depth * DEPTH_GROWTH_FACTOR
