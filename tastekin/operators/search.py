"""Lazy neighbour search, deferred until it is known how the neighbours will be used.

Lists of hundreds of neighbours are many times larger than the ratings, yet prediction needs only
the few neighbours who rated a queried movie. For most users, neighbours are therefore ranked and
their votes aggregated in the task that computes the similarities, which emits only weighted means.

This is too expensive for a skewed (``crowded``) user: one with more candidates than a task should
scan or, when the self-join is costly, one who rated or queries a hot-key movie. These users fall
back to neighbour lists.
"""

from collections.abc import Sequence
from contextvars import copy_context
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.operators import long_tail
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.neighbours import RANK_EXPR, lists_to_read_once, neighbour_lists
from tastekin.operators.ratings import RATING_KEY
from tastekin.operators.similarity import SimilarityMeasure, to_user_factor
from tastekin.operators.votes import compute_deviations_by_size, tallies
from tastekin.scaling.homes import picks
from tastekin.scaling.polls import aggregate_neighbour_votes
from tastekin.scaling.skew import FEW_KEYS, semi_join
from tastekin.session import Limits
from tastekin.sources.scratch import (
    materialize,
    materialize_each,
    materialize_with_aggregates,
)


class NeighbourSearch:
    """Lazy ``k``-nearest-neighbour search for all users, or only for those in ``users``."""

    def __init__(
        self,
        matrix: RatingMatrix,
        k: int,
        measure: SimilarityMeasure,
        users: DataFrame | None,
    ):
        self.matrix = matrix
        self.k = k
        self.measure = measure
        self.users = users
        self._lists: DataFrame | None = None
        # Capture the context so the lists last as long as the search, even if first built in a shorter scope.
        self._context, self._lock = copy_context(), Lock()

    @property
    def is_pending(self) -> bool:
        return self._lists is None

    def pays_to_wait(self) -> bool:
        """Return whether to defer the search: the matrix is large and too sparse for tiling."""
        summary = self.matrix.summary
        piece_size = Limits.of(self.matrix.spark).piece_size
        return (
            self.k > 0
            and summary.ratings > piece_size
            and summary.meetings <= summary.users**2
        )

    def lists(self) -> DataFrame:
        """Return the neighbour lists, building and caching them on first use."""
        with self._lock:
            if self.is_pending:
                args = self.matrix, self.k, self.measure, self.users
                self._lists = self._context.run(neighbour_lists, *args)
            return self._lists

    def lists_to_read_once(self) -> DataFrame:
        """Return the lists without caching them, for callers that persist the result themselves."""
        return lists_to_read_once(self.matrix, self.k, self.measure, self.users)

    def deviations(self, queries: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Compute ``deviations`` for distinct user-movie pairs, omitting pairs without votes.

        There is one value for each of the ascending neighbourhood ``sizes``, null if it has no votes.
        """
        spark = self.matrix.spark
        num_ratings = self.matrix.summary.ratings
        return materialize_each(
            spark, "polls", num_ratings, lambda: self._deviations(queries, sizes)
        )[0]

    def _deviations(self, queries: DataFrame, sizes: Sequence[int]) -> DataFrame:
        matrix, summary = self.matrix, self.matrix.summary
        values = to_user_factor(matrix.cells, self.measure.value).filter("value <> 0")
        query_factor = materialize(
            to_user_factor(matrix.movies.join(queries, "movie_id"), "0"), "asks"
        )
        query_users, stats = materialize_with_aggregates(
            self._askers(values, query_factor, len(sizes)),
            "askers",
            crowded=F.count_if("crowded"),
            entries=F.expr("ifnull(sum(if(crowded, 0, entries)), 0)"),
        )
        value_exprs = f"double({self.measure.value}) AS value", "dev AS vote"
        cells = matrix.cells.selectExpr(
            "user_id AS id", "movie_id AS key", "raters degree", *value_exprs
        )
        row_loads = query_users.filter("NOT crowded").selectExpr(
            "id AS row", "entries", "picks"
        )
        regular_deviations = aggregate_neighbour_votes(
            cells,
            query_factor,
            row_loads,
            stats["entries"],
            self.measure.combine,
            sizes,
            summary.users - 1,
        ).toDF(*RATING_KEY, "deviations")
        if not stats["crowded"]:
            return regular_deviations
        skewed_users = materialize(
            query_users.filter("crowded").selectExpr("id AS user_id"), "crowded"
        )
        lists = neighbour_lists(matrix, self.k, self.measure, skewed_users)
        skewed_queries = query_factor.selectExpr(
            "id AS user_id", "key AS movie_id"
        ).join(skewed_users, "user_id")
        if stats["crowded"] * self.k <= FEW_KEYS:
            matrix = matrix.part(lists.selectExpr("explode(ids) AS user_id"), "user_id")
        return regular_deviations.union(
            compute_deviations_by_size(
                tallies(matrix, lists, skewed_queries, RANK_EXPR), sizes
            )
        )

    def _askers(
        self, values: DataFrame, query_factor: DataFrame, means_per_query: int
    ) -> DataFrame:
        """Return each query user's ``id``, ``entries``, ``picks`` and ``crowded`` flag."""
        summary = self.matrix.summary
        limits = Limits.of(self.matrix.spark)
        cells = values.selectExpr("*", "false AS asks").union(
            query_factor.selectExpr("*", "true")
        )
        is_skewed = F.sum("degree") > limits.piece_size
        if not long_tail.is_self_join_cheap(self.matrix, cells):
            is_skewed |= F.max("degree") > limits.hot_key_size
            is_skewed |= F.sum("degree") > summary.users / long_tail.PAIRS_PER_PRODUCT
        user_stats = cells.groupBy("id").agg(
            is_skewed.alias("crowded"),
            F.expr("bool_or(asks) AS asks"),
            F.expr(f"sum(degree) + {means_per_query} * count_if(asks) AS entries"),
            picks("key", "degree", limits.pack_size),
        )
        if self.users is not None:
            user_stats = semi_join(
                user_stats, self.users.selectExpr("user_id AS id"), "id"
            )
        return user_stats.filter("asks")
