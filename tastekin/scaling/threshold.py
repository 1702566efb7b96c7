"""Exact top-n lists that score only the candidates that could qualify.

This is the threshold algorithm of Fagin, Lotem and Naor (2001), run for all users at once. Items
are indexed in posting lists sorted by a value, and each user is linked to some of those lists. On
at least one of them, an item's score is bounded above by ``ceiling``, a function of its value.
Each pass scores the heads of the posting lists, and a user's result is final once it is full and
no unread item could enter it. The remaining users continue to a deeper pass. Depth affects only
the cost, never the results.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import FINE_SCORE_SCALE, quantize_score
from tastekin.scaling.products import stripes
from tastekin.scaling.skew import (
    attach,
    build_ranking_order,
    estimate_task_count,
    top_k,
    union_all,
)
from tastekin.session import Limits
from tastekin.sources.scratch import materialize, materialize_with_count

# The read depth is multiplied by this factor after each pass.
DEPTH_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class CandidateIndex:
    """Posting lists of candidate items, with an upper bound on their scores.

    Attributes:
        key: the columns that identify a posting list.
        item: the item id column.
        stock: the postings, with ``key``, ``item`` and ``value``.
        follows: each user's posting lists, with ``user_id``, ``key`` and any columns that
            ``ceiling`` reads.
        ceiling: the upper bound on the score for a value. Must be non-decreasing in the value.
    """

    key: list[str]
    item: str
    stock: DataFrame
    follows: DataFrame
    ceiling: Callable[[Column], Column]


@dataclass(frozen=True)
class Pass:
    """The state of one pass of the threshold algorithm.

    Attributes:
        shelves: the candidate index.
        depth: the number of items read from each posting list.
        users: the pending users, whose results are not final yet.
        waiting: the number of pending users.
        tops: the first ``depth`` items of each posting list.
        entries: the row count of ``tops``.
    """

    shelves: CandidateIndex
    depth: int
    users: DataFrame
    waiting: int
    tops: DataFrame
    entries: int

    @classmethod
    def begin(
        cls, index: CandidateIndex, depth: int, users: DataFrame, num_pending: int
    ) -> "Pass":
        """Read the top ``depth`` items of each posting list, breaking quantized-value ties by id."""
        order = [F.desc("grade"), F.asc(index.item)]
        top_items = top_k(_quantize_values(index), index.key, order, depth)
        return cls(
            index,
            depth,
            users,
            num_pending,
            *materialize_with_count(top_items, "shelf-tops"),
        )

    def follows(self) -> DataFrame:
        """Return the links between pending users and their posting lists."""
        return self.shelves.follows.join(self.users, "user_id", "left_semi")

    def offers(self) -> DataFrame:
        """Return candidates: ``follows()`` joined to each top item and its ``value``.

        All users may share one posting list, so items are joined as arrays and exploded only after
        repartitioning by user.
        """
        key = self.shelves.key
        item = self.shelves.item
        user_lists = self.follows()
        length = max(1, min(self.depth, self.entries))
        postings = self.tops.selectExpr(
            *key, f"{item} AS id", "value", f"{length} AS degree"
        )
        joined = stripes(user_lists.withColumn("degree", F.lit(length)), postings, key)
        fits_one_pack = length <= Limits.of(joined.sparkSession).pack_size
        partition_cols = ["user_id"] if fits_one_pack else ["user_id", "pack"]
        partitioned = joined.repartition(
            estimate_task_count(joined.sparkSession, self.waiting * length),
            *partition_cols,
        )
        explode_expr = f"inline(arrays_zip(ids, values)) AS ({item}, value)"
        return partitioned.selectExpr(*user_lists.columns, explode_expr)

    def unsettled(self, last_ranked: DataFrame) -> tuple[DataFrame, int]:
        """Return the users whose results an unread item could still enter, and their count.

        ``last_ranked`` has the last item and ``score`` of every full result list. An unread item
        has either the cutoff's quantized value (``grade``) and a greater id, or a lower quantized
        value and any id.
        """
        key = self.shelves.key
        item = self.shelves.item
        upper_bound = self.shelves.ceiling
        cutoffs = self.tops.filter(F.col("rank") == self.depth)
        max_unread = (
            _quantize_values(self.shelves)
            .join(cutoffs.selectExpr(*key, "grade AS cut", f"{item} AS cut_id"), key)
            .groupBy(*key, "cut_id")
            .agg(
                F.expr("max(value) FILTER (WHERE grade = cut) AS level"),
                F.expr("max(value) FILTER (WHERE grade < cut) AS lower"),
            )
        )
        thresholds = last_ranked.select(
            "user_id", quantize_score("score").alias("bar"), F.col(item).alias("bar_id")
        )
        wins_tie = "level = bar AND cut_id < bar_id"
        unresolved = (
            attach(self.follows(), max_unread, key, "inner")
            .withColumns(
                {
                    name: quantize_score(upper_bound(F.col(name)))
                    for name in ("level", "lower")
                }
            )
            .join(thresholds, "user_id", "left")
            .filter(f"bar IS NULL OR lower >= bar OR level > bar OR ({wins_tie})")
        )
        return materialize_with_count(
            self.users.join(unresolved, "user_id", "left_semi"), "waiting"
        )


def find_top_items(
    index: CandidateIndex | Callable[[DataFrame, int], CandidateIndex],
    users: DataFrame,
    score_fn: Callable[[Pass], DataFrame],
    max_list_size: int,
    depth: int,
    num_pending: int | None = None,
) -> DataFrame:
    """Return each user's top items, as ``user_id``, the item column, ``score`` and ``rank``.

    Args:
        index: the candidate index, or a function that builds it from a pass's users and depth.
        users: one row per ``user_id`` with the requested ``list_size``, at most ``max_list_size``.
        score_fn: returns the exact ``score`` of all of a pass's candidates and of any items that
            no upper bound covers, once each. It may omit those that are ineligible or outranked.
        depth: the number of items the first pass reads from each posting list.
        num_pending: the approximate number of users, if known without counting them.
    """
    if max_list_size < 1:
        raise ValueError("Lists must have at least one place.")
    users = users.select("user_id", "list_size")
    results = []
    num_pending = users.count() if num_pending is None else num_pending
    while num_pending or not results:
        pass_index = index(users, depth) if callable(index) else index
        current_pass = Pass.begin(pass_index, depth, users, num_pending)
        item = pass_index.item
        scored = score_fn(current_pass).select("user_id", item, "score")
        ranked = top_k(
            scored, ["user_id"], build_ranking_order("score", item), max_list_size
        ).join(users, "user_id")
        ranked = materialize(ranked.filter("rank <= list_size"), "best")
        users, num_pending = current_pass.unsettled(ranked.filter("rank = list_size"))
        results.append(
            ranked.join(users, "user_id", "left_anti") if num_pending else ranked
        )
        depth *= DEPTH_GROWTH_FACTOR
    return union_all(results).select("user_id", item, "score", "rank")


def _quantize_values(index: CandidateIndex) -> DataFrame:
    return index.stock.withColumn("grade", F.rint(F.col("value") * FINE_SCORE_SCALE))
