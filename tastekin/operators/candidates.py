"""Similarity search over a small candidate set per user instead of all co-raters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import EPSILON, floor_power_of_two
from tastekin.operators.champions import (
    CHAMPIONS,
    SHORTLIST_SIZE,
    search_champion_lists,
    rerank_candidates,
    shortlist_candidates,
)
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.neighbours import find_positive_links
from tastekin.operators.similarity import USER_PAIR_KEY, compute_pair_similarities
from tastekin.scaling.products import replicate_across_packs, assign_pack
from tastekin.scaling.skew import add_rank
from tastekin.sources.scratch import materialize


def find_approximate_neighbours(
    matrix: RatingMatrix,
    k: int = 10,
    target_ratio: float = 0.95,
    trial_users: int = 500,
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per user, with ``rank`` and cosine ``similarity``.

    The champion list size needed depends on the data, so it is increased until a random sample of
    ``trial_users`` users reaches ``target_ratio`` of the exact search's total similarity. The
    reported similarities are always exact, and so is the search once the lists include all raters.
    """
    sample = (
        matrix.users.orderBy(F.xxhash64("user_id")).select("user_id").limit(trial_users)
    )
    sample = materialize(matrix.cells.join(sample, "user_id", "left_semi"), "trial")
    submatrix = matrix.part(sample, "movie_id")
    target_similarity = target_ratio * _total_similarity(
        find_positive_links(submatrix, k, users=sample)
    )
    num_champions = CHAMPIONS
    shortlist_size = max(k, SHORTLIST_SIZE)
    while num_champions < matrix.summary.most_raters:
        pairs = materialize(
            shortlist_candidates(submatrix, sample, num_champions, shortlist_size),
            "shortlists",
        )
        paired_users = pairs.select(F.explode(F.array(*USER_PAIR_KEY)).alias("user_id"))
        links = rerank_candidates(matrix.part(paired_users, "user_id"), pairs, k)
        if (
            _total_similarity(links.join(sample, "user_id", "left_semi"))
            >= target_similarity
        ):
            break
        num_champions = 3 * num_champions
        shortlist_size = shortlist_size + shortlist_size // 2
    return search_champion_lists(matrix, matrix.cells, k, num_champions, shortlist_size)


def _total_similarity(links: DataFrame) -> float:
    return links.agg(F.sum("similarity")).first()[0] or 0.0


def compute_recall(
    matrix: RatingMatrix, approx_links: DataFrame, exact_links: DataFrame
) -> DataFrame:
    """Evaluate approximate links against exact links, grouped by the users' movie counts.

    ``recall`` is the fraction of exact ``links`` that were found. ``similarity_share`` is the ratio
    of total similarities, so it gives partial credit for a neighbour who is nearly as close.
    """
    link_key = ["user_id", "neighbour_id"]
    all_links = exact_links.selectExpr(*link_key, "similarity AS best").unionByName(
        approx_links.select(*link_key, "similarity"), allowMissingColumns=True
    )
    # Repartition by user so that the link aggregation and the users join share one shuffle.
    by_link = all_links.repartition("user_id").groupBy(link_key)
    merged_links = by_link.agg(
        *(F.max(name).alias(name) for name in ("best", "similarity"))
    )
    return (
        merged_links.join(matrix.users, "user_id")
        .groupBy(floor_power_of_two("movies").alias("movies_from"))
        .agg(
            F.count("best").alias("links"),
            F.expr("try_divide(count(best + similarity), count(best)) AS recall"),
            F.expr(
                "try_divide(ifnull(sum(similarity), 0), sum(best)) AS similarity_share"
            ),
        )
    )


def find_similar_pairs_by_jaccard(
    matrix: RatingMatrix, threshold: float = 0.25
) -> DataFrame:
    """Return user pairs, smaller id first, whose Jaccard ``similarity`` is at least ``threshold``.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008). With each user's movies sorted from rare
    to popular, a qualifying pair's first shared movie must be followed by enough movies in both
    lists. Popular movies therefore rarely generate candidates, and no qualifying pair is missed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    relaxed_threshold = threshold - EPSILON
    cells = matrix.cells.select("user_id", "movie_id", "movies", "raters")
    ranked = add_rank(cells, ["user_id"], [F.asc("raters"), F.asc("movie_id")]).filter(
        "raters > 1"
    )
    ranked = ranked.selectExpr(
        "user_id AS id",
        "movie_id AS key",
        "raters AS degree",
        "movies",
        "movies - rank + 1 AS left",
    )
    # Users with a and b movies qualify if they share at least ``overlap_ratio * (a + b)`` movies.
    overlap_ratio = relaxed_threshold / (1 + relaxed_threshold)
    probe_prefixes = replicate_across_packs(
        ranked.filter(f"left >= {relaxed_threshold} * movies")
    )
    index_prefixes = assign_pack(
        ranked.filter(f"left >= {2 * overlap_ratio} * movies")
    ).selectExpr(
        "key", "pack", "id AS other_id", "movies AS other_movies", "left AS other_left"
    )
    candidates = (
        probe_prefixes.withColumnRenamed("id", "user_id")
        .join(index_prefixes.hint("merge"), ["key", "pack"])
        .filter(
            "other_movies < movies OR (other_movies = movies AND other_id < user_id)"
        )
        .filter(f"least(left, other_left) >= {overlap_ratio} * (movies + other_movies)")
        .select(*USER_PAIR_KEY)
    )
    similar_pairs = compute_pair_similarities(matrix, candidates).filter(
        F.col("jaccard") >= threshold
    )
    return similar_pairs.selectExpr(*USER_PAIR_KEY, "jaccard AS similarity")
