"""Weighted k-NN vote aggregation, computed in the same task that finds the neighbours.

Query ids are grouped into batches (``crowd``), like the rows of a large matrix product. Here the
matrix is multiplied by itself, so a query's own cells are already in the packs (per-key chunks of
cells) sent to its batch and need no separate shuffle. Each cell also carries its batch id into its
pack, so packs can be routed to the batches that need them without a join.

Nearly every batch needs the most frequent keys, and both their cell count and the number of batches
grow with the input. A bounded number of these hot-key cells is therefore broadcast instead.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.kernels import polls as kernels
from tastekin.kernels.rows import CombineFn
from tastekin.scaling.homes import seats
from tastekin.scaling.products import (
    PIECES_PER_CROWD,
    replicate_across_packs,
    assign_pack,
)
from tastekin.scaling.skew import estimate_task_count
from tastekin.session import Limits
from tastekin.sources.scratch import materialize

# Maximum total number of broadcast hot-key cells, as a fraction of `piece_size`.
HOT_KEY_CAPACITY_FRACTION = 0.25


def aggregate_neighbour_votes(
    cells: DataFrame,
    requests: DataFrame,
    row_stats: DataFrame,
    total_entries: int,
    combine: CombineFn,
    k_values: Sequence[int],
    rivals: int,
) -> DataFrame:
    """Run ``kernels.compute_knn_weighted_means`` for the query ids in ``row_stats``.

    The caller must exclude wide (oversized) query rows.

    Args:
        cells: sparse matrix cells, with an additional ``vote`` column.
        requests: distinct ``id`` and ``key``, with the key's ``degree``.
        row_stats: the query rows in the schema that ``homes.seats`` expects, whose ``entries``
            sum to ``total_entries``.
    """
    limits = Limits.of(cells.sparkSession)
    capacity = PIECES_PER_CROWD * limits.piece_size
    num_tasks = estimate_task_count(cells.sparkSession, total_entries)
    assignments = materialize(
        seats(
            row_stats,
            total_entries,
            capacity,
            max(ceil(total_entries / capacity), num_tasks),
        ),
        "seats",
    )
    assignments = assignments.toDF("id", "crowd").hint("merge")
    is_hot_key = F.col("key").isin(_find_hot_keys(cells))
    hot_cells = cells.filter(is_hot_key).drop("degree").toArrow()
    # Only a key's pack count matters from here on, so clamp the degree: equal values compress well.
    degree = F.greatest("degree", F.lit(limits.pack_size)).alias("degree")
    requests = requests.select("id", "key", degree).join(assignments, "id")
    cells = cells.filter(~is_hot_key).select("id", "key", "value", "vote", degree)
    routed_packs = _route_packs(
        cells.join(assignments, "id", "left"), requests, is_hot_key
    )
    routed_packs = routed_packs.repartition(num_tasks, "to_crowd").groupBy("to_crowd")
    batches = (
        requests.repartition(num_tasks, "crowd").groupBy("crowd").cogroup(routed_packs)
    )
    return batches.applyInArrow(
        lambda batch_requests, packs: kernels.compute_knn_weighted_means(
            batch_requests, packs, hot_cells, combine, k_values, rivals
        ),
        "id BIGINT, key BIGINT, means ARRAY<DOUBLE>",
    )


def _find_hot_keys(cells: DataFrame) -> list[int]:
    """Return the most frequent keys that span multiple packs, up to the broadcast capacity."""
    limits = Limits.of(cells.sparkSession)
    capacity = int(HOT_KEY_CAPACITY_FRACTION * limits.piece_size)
    multi_pack_cells = cells.filter(
        F.col("degree").between(limits.pack_size + 1, capacity)
    )
    keys_by_degree = (
        multi_pack_cells.select("key", "degree")
        .distinct()
        .orderBy(F.desc("degree"), "key")
    )
    top_keys = keys_by_degree.take(capacity // limits.pack_size)
    return [
        row.key
        for row, total in zip(top_keys, accumulate(r.degree for r in top_keys))
        if total <= capacity
    ]


def _route_packs(
    cells: DataFrame, requests: DataFrame, is_hot_key: Column
) -> DataFrame:
    """Emit each pack once per batch (``to_crowd``) that needs its ``values``, ``votes`` or both."""
    tagged_cells = cells.withColumn(
        "walker", F.expr("if(value <> 0, crowd, NULL)")
    ).drop("crowd")
    combined = tagged_cells.unionByName(
        requests.withColumnRenamed("crowd", "asker"), allowMissingColumns=True
    )
    # A batch needs every pack of a key, not just the packs that contain its own cells.
    multi_pack_rows = combined.filter(
        ~is_hot_key & (F.col("degree") > Limits.of(cells.sparkSession).pack_size)
    )
    replicated = replicate_across_packs(
        multi_pack_rows.select("key", "degree", "walker", "asker").distinct()
    )
    # Split ids into 32-bit halves: pack copies dominate the shuffle, and unused upper bits would
    # not compress away.
    id_halves = (
        "int(shiftright(shiftleft(id, 32), 32)) AS low, int(shiftright(id, 32)) AS high"
    )
    cell_struct = f"struct({id_halves}, value, vote)"
    highs_expr = "if(array_min(cells.high) = 0 AND array_max(cells.high) = 0, NULL, cells.high) AS highs"
    packs = (
        assign_pack(combined)
        .withColumn("id", F.expr("if(asker IS NULL, id, NULL)"))
        .unionByName(replicated, allowMissingColumns=True)
        .drop("degree")
        .repartition("key", "pack")
        .groupBy("key", "pack")
        .agg(
            F.expr(
                f"collect_list({cell_struct}) FILTER (WHERE id IS NOT NULL) AS cells"
            ),
            F.collect_set("walker").alias("walkers"),
            F.collect_set("asker").alias("askers"),
        )
    )
    # Order the batches so those needing values (walkers) come first and votes (askers) last.
    values_only = "array_except(walkers, askers)"
    votes_only = "array_except(askers, walkers)"
    ordered_batches = (
        f"concat({values_only}, array_intersect(walkers, askers), {votes_only})"
    )
    array_exprs = (
        "cells.low AS lows",
        highs_expr,
        "cells.value AS values",
        "cells.vote AS votes",
    )
    offset_exprs = "size(walkers) AS walkers", f"size({values_only}) AS first_asker"
    return (
        packs.filter("size(cells) > 0")
        .selectExpr("key", *array_exprs, *offset_exprs, f"{ordered_batches} AS crowds")
        .selectExpr("*", "posexplode(crowds) AS (at, to_crowd)")
        .withColumn("values", F.expr("if(at < walkers, values, NULL)"))
        .withColumn("votes", F.expr("if(at >= first_asker, votes, NULL)"))
        .drop("walkers", "first_asker", "crowds", "at")
    )
