"""Weighted vote sums over groups of vectors, using bounding boxes to prune comparisons.

Query vectors (``askers``) and ``voters`` are grouped by ``pool``, and voters also have ``devs`` and
``heads`` columns. A *tally* holds a query's ``VECTOR`` columns and two partial sums: ``pull`` (the
weighted deviations) and ``force`` (the absolute weights). Tallies for the same query are additive.

When the weight is an inner product, this module adds a distributed top level to the tree in
``kernels.half_spaces``. Low-dimensional voters with the same keys form a *family*, and a large
family is partitioned by direction into *boxes* of roughly one tile each. A box that lies entirely
on one side of a query's hyperplane contributes through its precomputed sums. A query is therefore
shuffled only to the boxes that its hyperplane intersects: none with one key, about one with two
keys, and about the square root of the box count with three.
"""

from collections.abc import Callable
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastekin.kernels.blocks import (
    TREE_DIMENSIONS,
    VoteSumFn,
    box_tallies,
    cosine_tallies,
)
from tastekin.scaling.grids import in_tiles, tile_size
from tastekin.scaling.skew import union_all
from tastekin.session import Limits
from tastekin.sources.scratch import materialize, materialize_with_count

VECTOR = ["pool", "keys", "values"]
# A query-by-box tile holds all of its pairs, so each side is sized at this times sqrt(piece_size).
BOX_TILE_SIDE = 4

_FAMILY = ["pool", "keys"]
_BOX = [*_FAMILY, "place"]
_VOTER = ["id", "keys", "values", "devs", "heads"]
_TALLY = "pool BIGINT, keys ARRAY<BIGINT>, values ARRAY<DOUBLE>, id BIGINT, pull DOUBLE, force DOUBLE"


def tallies_in_tiles(
    askers: DataFrame, voters: DataFrame, tally: VoteSumFn
) -> DataFrame:
    """Compute tallies for any weight function by comparing each query with its whole pool."""
    return _sum_in_tiles(askers, voters, tally, _TALLY).drop("id")


def compute_tallies_by_box(askers: DataFrame, voters: DataFrame) -> DataFrame:
    """Compute tallies weighted by inner product, pruning large families with bounding boxes."""
    large_families, num_families = materialize_with_count(
        _find_large_families(voters), "families"
    )
    unboxed_sums = tallies_in_tiles(
        askers, voters.join(large_families, _FAMILY, "left_anti"), cosine_tallies
    )
    if not num_families:
        return unboxed_sums
    projected = _project_onto_cube(voters.join(large_families, _FAMILY))
    boxes = materialize(
        _aggregate_boxes(projected).withColumn("id", F.monotonically_increasing_id()),
        "boxes",
    )
    size = BOX_TILE_SIDE * sqrt(Limits.of(voters.sparkSession).piece_size)
    box_sums = _sum_in_tiles(
        askers, boxes, box_tallies, f"{_TALLY}, cut ARRAY<BIGINT>", size
    )
    box_sums = materialize(box_sums, "beside")

    box_ids = boxes.selectExpr(*_BOX, "id AS box")
    box_queries = box_sums.selectExpr("explode(cut) AS pool", "id", "keys", "values")
    box_voters = projected.join(box_ids, _BOX).selectExpr("box AS pool", *_VOTER)
    intersected_sums = tallies_in_tiles(
        box_queries, box_voters, cosine_tallies
    ).withColumnRenamed("pool", "box")
    intersected_sums = intersected_sums.join(box_ids.select("box", "pool"), "box").drop(
        "box"
    )
    return union_all([unboxed_sums, box_sums.drop("id", "cut"), intersected_sums])


def _sum_in_tiles(
    askers: DataFrame,
    others: DataFrame,
    sum_fn: Callable,
    schema: str,
    size: float | None = None,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def sum_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return arrow_schema.empty_table()
        query_columns = left.select([*VECTOR, "id"]).columns
        return pa.table([*query_columns, *sum_fn(left, right)], arrow_schema.names)

    return in_tiles(askers, others, sum_tile, schema, size)


def _find_large_families(voters: DataFrame) -> DataFrame:
    """Return the families to split, with ``steps`` per key set so boxes do not outnumber tiles."""
    tiles_per_key = f"count / {tile_size(voters.sparkSession)}D"
    steps_expr = (
        f"floor(pow({tiles_per_key}, 1 / greatest(size(keys) - 1, 1))) AS steps"
    )
    family_counts = (
        voters.where(F.size("keys") <= TREE_DIMENSIONS).groupBy(_FAMILY).count()
    )
    return family_counts.selectExpr(*_FAMILY, steps_expr).where("steps > 0")


def _project_onto_cube(voters: DataFrame) -> DataFrame:
    """Add each voter's ``largest`` value by magnitude and its cube-face grid cell, ``place``."""
    max_value = F.array_max("values")
    min_value = F.array_min("values")
    grid_cell_expr = (
        "transform(values, v -> least(floor((v / largest + 1) * steps / 2), steps - 1))"
    )
    with_largest = voters.withColumn(
        "largest", F.when(max_value >= -min_value, max_value).otherwise(min_value)
    )
    return with_largest.selectExpr(
        "*", f"array_append({grid_cell_expr}, array_position(values, largest)) place"
    )


def _aggregate_boxes(projected: DataFrame) -> DataFrame:
    """Aggregate voters into one row per box, in the schema that ``box_tallies`` expects."""
    agg_exprs = {
        "centres": "max(value / largest) + min(value / largest)",
        "widths": "max(value / largest) - min(value / largest)",
        "pulls": "sum(value * devs)",
        "forces": "sum(value * heads * sign(largest))",
    }
    return (
        projected.selectExpr("*", "inline(arrays_zip(keys, values)) AS (key, value)")
        .groupBy(*_BOX, "key")
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
        .groupBy(_BOX)
        .agg(F.sort_array(F.collect_list(F.struct("key", *agg_exprs))).alias("sums"))
        .selectExpr(*_BOX, *(f"sums.{name} AS {name}" for name in agg_exprs))
    )
