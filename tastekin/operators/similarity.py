"""User similarity (adjusted cosine and Jaccard) for all pairs, given pairs or a single user."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import snap_to_unit_range
from tastekin.kernels import blocks
from tastekin.kernels import rows as kernels
from tastekin.operators.matrix import RatingMatrix
from tastekin.scaling.intersections import find_matching_cells
from tastekin.scaling.products import (
    to_factor,
    multiply,
    packs,
    self_multiply_upper_triangle,
    explode_parallel_arrays,
)
from tastekin.scaling.skew import attach, build_ranking_order, add_rank

USER_PAIR_KEY = ["user_id", "other_id"]


@dataclass(frozen=True)
class SimilarityMeasure:
    """A user-user similarity measure, accumulated over co-rated movies.

    Attributes:
        value: the column of the matrix cells that the measure reads.
        combine: computes the similarity from both users' values on all co-rated movies.
        compare: computes pairwise similarities between the vectors on the two sides of a tile.
        tally: computes the query users' weighted vote sums for a tile of query and rater vectors.
        direction: 1 if a larger magnitude makes users more similar, -1 if less.
        extent: computes a normalization factor from the maximum and count of a subset of a user's
            values, so that users who rank all others alike get similar normalized values.
        ceiling: computes an upper bound on the score from those values, given a representative's
            score, their maximum, the smallest such maximum in the represented group, and their count.
    """

    value: str
    combine: kernels.CombineFn
    compare: blocks.CompareFn
    tally: blocks.VoteSumFn
    direction: int
    extent: Callable[[Column, Column], Column]
    ceiling: Callable[[Column, Column, Column, Column], Column]


COSINE = SimilarityMeasure(
    value="weight",
    combine=kernels.cosine,
    compare=blocks.cosines,
    tally=blocks.cosine_tallies,
    direction=1,
    extent=lambda user_max, count: user_max * F.sqrt(count),
    ceiling=lambda score, user_max, group_min, count: score * user_max * F.sqrt(count),
)

JACCARD = SimilarityMeasure(
    value="movies",
    combine=kernels.overlap_over_union,
    compare=blocks.overlaps_over_unions,
    tally=blocks.jaccard_tallies,
    direction=-1,
    extent=lambda user_max, count: F.lit(1.0),
    ceiling=lambda score, user_max, group_min, count: count
    / (user_max - group_min + count / score),
)


def to_user_factor(cells: DataFrame, value_expr: str) -> DataFrame:
    """Convert matrix cells to a product factor of users, with the movie as join key."""
    return to_factor(
        cells, id="user_id", key="movie_id", value=value_expr, degree="raters"
    )


def to_movie_factor(cells: DataFrame, value_expr: str) -> DataFrame:
    """Convert matrix cells to a product factor of movies, with the user as join key."""
    return to_factor(
        cells, id="movie_id", key="user_id", value=value_expr, degree="movies"
    )


def compute_similarity_rows(
    matrix: RatingMatrix,
    cells: DataFrame,
    measure: SimilarityMeasure,
    keep: int | None = None,
) -> DataFrame:
    """Return what ``cells`` contribute to their users' similarities to all users, as product records."""
    left, right = (
        to_user_factor(c, measure.value).filter("value <> 0")
        for c in (cells, matrix.cells)
    )
    records = multiply(left, right, matrix.summary.ratings, measure.combine, keep)
    return records.withColumnRenamed("row", "user_id")


def find_overlapping_pairs(
    matrix: RatingMatrix, measure: SimilarityMeasure
) -> DataFrame:
    """Return all user pairs that share a movie, smaller id first, with ``common`` and ``similarity``.

    The output is quadratic in a movie's number of raters. No other operator depends on it.
    """
    cells = to_user_factor(matrix.cells, measure.value)
    records = self_multiply_upper_triangle(
        cells, matrix.summary.ratings, measure.combine
    )
    return entries(records, "row AS user_id").select(
        *USER_PAIR_KEY, "common", "similarity"
    )


def entries(records: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Explode product records into ``other_id``, ``similarity`` and, if available, ``common``."""
    optional_arrays = {"common": "commons"} if "commons" in records.columns else {}
    return explode_parallel_arrays(
        records,
        *passthrough_exprs,
        other_id="ids",
        similarity="scores",
        **optional_arrays,
    )


def add_pair_similarities(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Add ``cosine`` and ``jaccard`` to rows with ``user_id`` and ``other_id``; 0 if unknown."""
    similarities = compute_pair_similarities(matrix, pairs).toDF(
        "_low", "_high", "cosine", "jaccard"
    )
    keyed_pairs = pairs.withColumns(
        {"_low": _pick_user_id(F.least), "_high": _pick_user_id(F.greatest)}
    )
    joined = attach(keyed_pairs, similarities, ["_low", "_high"]).fillna(
        0.0, ["cosine", "jaccard"]
    )
    return joined.drop("_low", "_high")


def compute_pair_similarities(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Compute ``cosine`` and ``jaccard`` for the distinct pairs that share a movie, smaller id first."""
    with_counts = _add_movie_counts(matrix, compute_pair_cosines(matrix, pairs))
    jaccard = "common / (movies + other_movies - common) AS jaccard"
    return with_counts.selectExpr(*USER_PAIR_KEY, "cosine", jaccard)


def compute_pair_cosines(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Like ``compute_pair_similarities``, but return only ``cosine`` and the ``common`` movie count."""
    cosine = snap_to_unit_range(F.expr("sum(score * value)"))
    return (
        _find_shared_movies(matrix, _orient_pairs_by_size(matrix, pairs))
        .groupBy(
            F.least("row", "key").alias("user_id"),
            F.greatest("row", "key").alias("other_id"),
        )
        .agg(F.count("*").alias("common"), cosine.alias("cosine"))
    )


def compare_movie_sets(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Add each pair's ``common_ids`` and the sizes of both set differences and of the union."""
    oriented_pairs = _orient_pairs_by_size(matrix, pairs)
    shared_movies = (
        _find_shared_movies(matrix, oriented_pairs)
        .groupBy("row", "key")
        .agg(F.sort_array(F.collect_list("id")).alias("common_ids"))
    )
    joined = attach(oriented_pairs, shared_movies, ["row", "key"])
    return joined.withColumn(
        "common_ids", F.expr("ifnull(common_ids, array())")
    ).selectExpr(
        *pairs.columns,
        "common_ids",
        "movies - size(common_ids) AS only_user",
        "other_movies - size(common_ids) AS only_other",
        "movies + other_movies - size(common_ids) AS union_size",
    )


def rank_by_similarity(matrix: RatingMatrix, user_id: int) -> DataFrame:
    """Return all other users as ``other_id``, with their cosine ``similarity`` to the user and ``rank``."""
    is_user = F.col("user_id") == user_id
    user_weights = matrix.cells.filter(is_user).selectExpr("movie_id", "weight AS own")
    similarities = (
        matrix.cells.filter(~is_user)
        .join(user_weights, "movie_id", "left")
        .groupBy(F.col("user_id").alias("other_id"))
        .agg(
            snap_to_unit_range(F.expr("coalesce(sum(weight * own), 0)")).alias(
                "similarity"
            )
        )
    )
    return add_rank(similarities, [], build_ranking_order("similarity", "other_id"))


def _pick_user_id(select_fn: Callable[..., Column]) -> Column:
    """Return the smaller or larger of the two user ids, or null if either is null."""
    return F.when(
        F.isnotnull("user_id") & F.isnotnull("other_id"), select_fn(*USER_PAIR_KEY)
    )


def _add_movie_counts(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    user_counts = matrix.users.select("user_id", "movies")
    other_counts = user_counts.toDF("other_id", "other_movies")
    with_counts = pairs.join(user_counts, "user_id", "left").join(
        other_counts, "other_id", "left"
    )
    return with_counts.fillna(0, ["movies", "other_movies"])


def _orient_pairs_by_size(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Add both users' movie counts, the user with more movies as ``row`` and the other as ``key``.

    Only the smaller side's movies are shuffled, so a pair with a bulk account costs no extra.
    """
    first_is_larger = (
        "movies > other_movies OR (movies = other_movies AND user_id > other_id)"
    )
    return _add_movie_counts(matrix, pairs).selectExpr(
        "*",
        f"if({first_is_larger}, user_id, other_id) AS row",
        f"if({first_is_larger}, other_id, user_id) AS key",
    )


def _find_shared_movies(matrix: RatingMatrix, oriented_pairs: DataFrame) -> DataFrame:
    """Return each distinct pair's shared movies as ``id``, with weights ``score`` and ``value``."""
    size_exprs = (
        "least(movies, other_movies) AS degree",
        "greatest(movies, other_movies) AS length",
    )
    distinct_pairs = (
        oriented_pairs.selectExpr("row", "key", *size_exprs)
        .filter("degree > 0")
        .distinct()
    )
    cells = to_movie_factor(matrix.cells, "weight")
    return find_matching_cells(
        packs(cells).selectExpr("key AS row", "ids", "values AS scores"),
        distinct_pairs,
        cells,
    )
