"""Neighbour votes: for a requested user-movie pair, the ratings of the movie by the neighbours.

Arguments shared by the functions in this module:

- ``lists``: neighbour lists with ``user_id``, ``ids`` and ``scores``, possibly split across several
  rows per user.
- ``asks``: the distinct user-movie pairs to predict.
- ``kept``: extra output columns, as SQL expressions over the list's columns and the neighbour's
  index ``at`` in the list.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.kernels import blocks
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.ratings import RATING_KEY
from tastekin.operators.similarity import to_movie_factor, to_user_factor
from tastekin.scaling.grids import in_tiles
from tastekin.scaling.intersections import find_matching_cells
from tastekin.scaling.products import PIECES_PER_CROWD, packs
from tastekin.scaling.skew import attach
from tastekin.session import Limits
from tastekin.sources.scratch import materialize

_COLUMN_ALIASES = {
    "row": "user_id",
    "key": "movie_id",
    "id": "other_id",
    "value": "dev",
    "score": "similarity",
}


def votes(
    matrix: RatingMatrix, lists: DataFrame, asks: DataFrame, *kept: str
) -> DataFrame:
    """Return ``other_id``, ``dev`` and ``similarity`` per requested pair and voting neighbour."""
    list_lengths = lists.groupBy("user_id").agg(F.expr("sum(size(ids)) AS length"))
    lookups = attach(
        asks.select(*RATING_KEY).join(matrix.movies, "movie_id"),
        list_lengths,
        "user_id",
        "inner",
    )
    lookups = lookups.selectExpr(
        "user_id AS row", "movie_id AS key", "raters AS degree", "length"
    )
    list_rows = lists.withColumnRenamed("user_id", "row")
    return find_matching_cells(
        list_rows, lookups, to_user_factor(matrix.cells, "dev"), *kept
    ).withColumnsRenamed(_COLUMN_ALIASES)


def tallies(
    matrix: RatingMatrix, lists: DataFrame, asks: DataFrame, *kept: str
) -> DataFrame:
    """Return the votes with weighted deviation (``pull``) and absolute similarity (``force``)."""
    weighted_terms = "similarity * dev AS pull", "abs(similarity) AS force"
    return votes(matrix, lists, asks, *kept).selectExpr("*", *weighted_terms)


def compute_deviations_by_size(
    ranked_votes: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Aggregate ``tallies`` output with a ``rank`` column into a ``deviations`` array per pair.

    The array has one entry per neighbourhood size, which is null if that size has no votes.
    """
    rank_filter = "FILTER (WHERE rank <= {})".format
    deviations_sql = ", ".join(
        f"sum(pull) {rank_filter(k)} / sum(force) {rank_filter(k)}" for k in sizes
    )
    return ranked_votes.groupBy(*RATING_KEY).agg(
        F.expr(f"array({deviations_sql}) AS deviations")
    )


def dense_tallies(matrix: RatingMatrix, lists: DataFrame, asks: DataFrame) -> DataFrame:
    """Compute partial sums of ``tallies`` for a dense rating matrix.

    Use this when most movies have more raters than a neighbour list has entries. A join would
    shuffle a whole list for every requested pair. Instead, raters are hashed into buckets (the
    ``pool`` column), and each slice of a list is shuffled to its bucket once, together with the
    movies requested for its user.
    """
    piece_size = Limits.of(matrix.spark).piece_size
    num_buckets = ceil(matrix.summary.ratings / ((PIECES_PER_CROWD - 1) * piece_size))
    bucket_expr = f"pmod(xxhash64('pool', {{}}), {num_buckets})".format
    raters = packs(to_movie_factor(matrix.cells, "dev"))
    raters = raters.selectExpr(
        "key AS id", "ids AS keys", "values", f"{bucket_expr('key')} AS pool"
    )
    pairs_with_counts = attach(
        asks, asks.groupBy("user_id").count(), "user_id", "inner"
    )
    requested_movies = packs(
        pairs_with_counts.selectExpr(
            "bigint(movie_id) id", "bigint(user_id) key", "count degree"
        )
    )
    query_users = requested_movies.selectExpr("key AS user_id", "ids AS asked").join(
        lists, "user_id"
    )
    slice_expr = f"filter(arrays_zip(ids, scores), voter -> {bucket_expr('voter.ids')} = pool) AS part"
    query_users = (
        query_users.withColumn(
            "pool", F.expr(f"explode(sequence(0L, {num_buckets - 1}))")
        )
        .selectExpr("user_id AS id", "asked", "pool", slice_expr)
        .selectExpr("id", "asked", "pool", "part.ids AS keys", "part.scores AS values")
    )
    return in_tiles(
        materialize(query_users, "askers"),
        materialize(raters, "voters"),
        blocks.listed_tallies,
        "user_id BIGINT, movie_id BIGINT, pull DOUBLE, force DOUBLE",
        PIECES_PER_CROWD * piece_size,
    )
