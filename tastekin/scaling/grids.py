"""All-pairs processing of sparse vectors in bounded tiles, for inputs where most pairs overlap.

A vector is a row with an ``id``, sorted ``keys`` and their ``values``. It is replicated once per
tile of the other side, each holding thousands of vectors, and individual pairs are never shuffled.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tastekin.session import Limits
from tastekin.sources.scratch import materialize_with_aggregates

# A tile is expanded into a dense matrix, so it holds only a fraction of `piece_size` cells.
TILES_PER_PIECE = 4
# To keep all cores busy, the query side of a tile may be up to this many times smaller.
DOWNSAMPLING_FACTOR = 8


def vectors(cells: DataFrame) -> DataFrame:
    """Collect matrix cells into one vector per ``id``. The caller must filter out oversized ids."""
    collected = cells.groupBy("id").agg(
        F.expr("sort_array(collect_list((key, value))) AS cells")
    )
    return collected.selectExpr("id", "cells.key AS keys", "cells.value AS values")


def tile_size(spark: SparkSession) -> float:
    """Return the number of cells on each side of a tile."""
    return Limits.of(spark).piece_size / TILES_PER_PIECE


def in_tiles(
    own: DataFrame,
    others: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    size: float | None = None,
) -> DataFrame:
    """Apply ``kernel`` to a tiled cross join of ``own`` and ``others`` within each ``pool``.

    Each pair of vectors occurs in exactly one tile. The kernel receives both sides of a tile,
    either of which may be empty. Pass a smaller ``size`` than the default if the kernel's output
    grows with the number of pairs.
    """
    spark = own.sparkSession
    size = size or tile_size(spark)
    num_cores = spark.sparkContext.defaultParallelism
    cell_counts = own.selectExpr("pool", "size(keys) AS own", "0 AS other")
    cell_counts = cell_counts.union(others.selectExpr("pool", "0", "size(keys)"))
    min_rows_expr = f"sum(own) / {size}D"
    grid = cell_counts.groupBy("pool").agg(
        F.expr(
            f"ceil(greatest({min_rows_expr}, least({DOWNSAMPLING_FACTOR} * {min_rows_expr}, {num_cores}))) AS rows"
        ),
        F.expr(f"ceil(sum(other) / {size}D) AS columns"),
    )
    grid, metrics = materialize_with_aggregates(
        grid.filter("rows * columns > 0"),
        "grid",
        tiles=F.expr("ifnull(sum(rows * columns), 1)"),
    )
    # Tiles are small but compute-heavy, so the partition count must not be based on data size.
    max_partitions = max(
        4 * num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_partitions = min(2 * metrics["tiles"], max_partitions)
    tile_key = ["pool", "row", "column"]

    def group_by_tile(df: DataFrame, hash_axis: str, replica_axis: str) -> GroupedData:
        replicated = df.join(grid, "pool").selectExpr(
            *df.columns,
            f"pmod(xxhash64(id), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}",
        )
        return (
            replicated.toDF(*replicated.columns)
            .repartition(num_partitions, *tile_key)
            .groupBy(*tile_key)
        )

    tiles = group_by_tile(own, "row", "column").cogroup(
        group_by_tile(others, "column", "row")
    )
    return tiles.applyInArrow(lambda left, right: kernel(left, right), schema)
