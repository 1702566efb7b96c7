"""Repeated multiplication of user vectors by the Gram matrix, without reshuffling the ratings.

Each movie takes the weighted sum of its raters' vectors, and each user then takes the weighted sum
of their movies' results (the ``echo_*`` columns). Movies with mostly the same raters are grouped
into a *block* that stays cached in its partition. A user's vector is thus shuffled once per block,
and per-movie sums stay local to a task. Hot movies do not fit in a block and are summed with joins.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.kernels.dense import block_echoes
from tastekin.operators.matrix import RatingMatrix
from tastekin.scaling.homes import picks, seats
from tastekin.scaling.skew import attach, estimate_task_count
from tastekin.session import Limits
from tastekin.sources.scratch import materialize, materialized


@dataclass(frozen=True)
class Echoes:
    """A block-partitioned rating matrix for repeated Gram matrix products.

    Attributes:
        columns: one row per movie, with its ``block`` and its raters' ``ids`` and ``weights``.
        guests: routing table from each ``user_id`` to the blocks (``to_block``) needing its vector.
        tasks: the number of partitions that ``columns`` is cached in.
        blockbusters: the hot-movie cells excluded from the blocks, or None if there are none.
    """

    columns: DataFrame
    guests: DataFrame
    tasks: int
    blockbusters: DataFrame | None

    @classmethod
    @contextmanager
    def within(cls, matrix: RatingMatrix) -> Iterator["Echoes"]:
        """Partition the matrix into blocks and persist them for the duration of the context."""
        hot_key_size = Limits.of(matrix.spark).hot_key_size
        cells = matrix.cells.select("user_id", "movie_id", "weight", "raters").filter(
            "weight <> 0"
        )
        is_hot = F.col("raters") > hot_key_size
        hot_cells = None
        if matrix.summary.most_raters > hot_key_size:
            hot_cells = materialize(cells.filter(is_hot), "blockbusters")
        num_partitions = estimate_task_count(matrix.spark, matrix.summary.ratings)
        with materialized(
            _columns(matrix, cells.filter(~is_hot), num_partitions), "columns"
        ) as movie_vectors:
            columns = (
                _split_into_blocks(movie_vectors)
                .repartition(num_partitions, "block")
                .sortWithinPartitions("block")
            )
            try:
                columns.persist(StorageLevel.DISK_ONLY)
                routing_table = columns.selectExpr(
                    "block", "explode(ids) AS user_id"
                ).distinct()
                routing_table = materialize(
                    routing_table.toDF("to_block", "user_id"), "guests"
                )
                yield cls(columns, routing_table, num_partitions, hot_cells)
            finally:
                columns.unpersist()

    def of(self, users: DataFrame, vector_cols: list[str]) -> DataFrame:
        """Add each of ``vector_cols`` times the Gram matrix as ``echo_<name>``, one row per user."""
        vectors = users.select("user_id", *vector_cols)
        routed_vectors = self.guests.join(vectors, "user_id").repartition(
            self.tasks, "to_block"
        )
        schema = ", ".join(
            ["user_id BIGINT", *(f"{name} DOUBLE" for name in vector_cols)]
        )
        cogrouped = self.columns.groupBy("block").cogroup(
            routed_vectors.groupBy("to_block")
        )
        partial_sums = cogrouped.applyInArrow(
            lambda block, user_vectors: block_echoes(block, user_vectors, vector_cols),
            schema,
        )
        if self.blockbusters is not None:
            hot_cells = self.blockbusters
            sum_exprs = weighted_sums(vector_cols)
            movie_sums = (
                hot_cells.join(vectors, "user_id").groupBy("movie_id").agg(*sum_exprs)
            )
            user_sums = (
                attach(hot_cells, movie_sums, "movie_id", "inner")
                .groupBy("user_id")
                .agg(*sum_exprs)
            )
            partial_sums = partial_sums.union(user_sums)
        products = partial_sums.groupBy("user_id").agg(
            *(F.sum(n).alias(f"echo_{n}") for n in vector_cols)
        )
        return users.join(products, "user_id", "left").fillna(0.0, products.columns[1:])


def weighted_sums(vector_cols: list[str]) -> list[Column]:
    """Build aggregate expressions that sum each of ``vector_cols`` weighted by ``weight``."""
    return [F.expr(f"sum(weight * {name}) AS {name}") for name in vector_cols]


def _columns(matrix: RatingMatrix, cells: DataFrame, num_partitions: int) -> DataFrame:
    """Return one sparse vector per movie, with its raters' most common user group (``crowd``)."""
    limits = Limits.of(matrix.spark)
    summary = matrix.summary
    user_loads = cells.groupBy(F.col("user_id").alias("row")).agg(
        F.count("*").alias("entries"), picks("movie_id", "raters", limits.pack_size)
    )
    num_groups = max(ceil(summary.ratings / limits.piece_size), num_partitions)
    user_groups = seats(
        materialize(user_loads, "loads"),
        summary.meetings,
        limits.piece_size,
        num_groups,
    )
    assigned_cells = cells.join(user_groups.toDF("user_id", "crowd"), "user_id").drop(
        "raters"
    )
    return (
        assigned_cells.repartition(num_partitions, "movie_id")
        .groupBy("movie_id")
        .agg(
            F.mode("crowd").alias("crowd"),
            F.expr("collect_list((user_id, weight)) AS cells"),
        )
        .selectExpr(
            "movie_id", "crowd", "cells.user_id AS ids", "cells.weight AS weights"
        )
    )


def _split_into_blocks(columns: DataFrame) -> DataFrame:
    """Hash each user group's movies into enough blocks for each block to fit in a task."""
    target_block_size = 2 * Limits.of(columns.sparkSession).piece_size
    block_counts = columns.groupBy("crowd").agg(
        F.expr(f"ceil(sum(size(ids)) / {target_block_size}) AS parts")
    )
    block_expr = "xxhash64(crowd, pmod(xxhash64(movie_id), parts)) AS block"
    return columns.join(materialize(block_counts, "parts"), "crowd").selectExpr(
        block_expr, "ids", "weights"
    )
