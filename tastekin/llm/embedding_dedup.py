"""Exact near-duplicate detection for embeddings, using a tiled similarity join with PCA pruning.

After the unit vectors are rotated onto their principal axes, the leading coordinates have the most
variance. Cosine similarity is bounded above by the partial dot product plus the product of the
residual norms, so most pairs are pruned after a few coordinates. Vectors are range-partitioned into
tiles along the first axis, and tiles too far apart on that axis are never compared. Pairs that pass
every bound are verified in double precision on the original vectors.

Tile pairs are compared in passes, nearest first. Each pass shuffles at most four copies of a vector
and outputs one row per linked vector, so disk usage is linear regardless of the number of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise, product
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tastekin.kernels.forest import union_components
from tastekin.llm.frames import deduplicate_by_key, stored, materialize_with_aggregate
from tastekin.llm.vectors import (
    filter_valid_embeddings,
    count_by_dimension,
    has_dimension,
    matrix,
    rescale_rows,
    l2_normalize,
)
from tastekin.scaling.components import connected_components
from tastekin.scaling.skew import attach, add_rank

# Cumulative explained variance ratios at which the upper bound is checked.
EXPLAINED_VARIANCE_RATIOS = (0.45, 0.7, 0.85)
# Bounds are computed in single precision, whose rounding error is far below this margin.
MARGIN = 1e-3
BLOCK_SIZE = 512
# In each pass, a tile is compared with this many later tiles and this many earlier ones.
PARTNERS_PER_PASS = 2
# Maximum number of coordinates (vectors times dimension) per tile.
MAX_COORDINATES = 2 << 20

_LINK_SCHEMA = "node BIGINT, root BIGINT, linked BIGINT"


def cluster_embeddings(
    df: DataFrame, threshold: float = 0.9, tile_size: int | None = None
) -> DataFrame:
    """Cluster embeddings by linking pairs whose cosine similarity is at least ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (the number of direct neighbors),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that
    id). Identical vectors are deduplicated before comparison. Each task compares two tiles of
    ``tile_size`` vectors at a time. The default is the largest size that fits in memory and keeps
    every core busy. The result does not depend on the tile size.

    Each vector is compared with all others of the same dimension, unless it is null, zero or
    non-finite. Rows with a null id are dropped, and duplicate ids keep the smallest vector. Other
    columns are ignored, and empty input gives empty output.
    """
    df = deduplicate_by_key(df.select("vec_id", "embedding"), "vec_id", "embedding")
    valid_vectors = filter_valid_embeddings(df)
    unique_vectors = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    unique_vectors = stored(unique_vectors, "distinct")
    links = unique_vectors.selectExpr("node", "node AS root", "0L AS linked").limit(0)
    for dimension, num_vectors in count_by_dimension(unique_vectors).items():
        if num_vectors > 1:
            max_tile_size = tile_size or _choose_tile_size(
                df.sparkSession, num_vectors, dimension
            )
            same_dimension = unique_vectors.filter(has_dimension(dimension))
            links = links.union(
                _find_links_across_tiles(
                    same_dimension, dimension, threshold, max_tile_size
                )
            )
    # Most vectors are their own node, so only exact duplicates need a join on the embedding.
    duplicates = valid_vectors.join(unique_vectors.filter("copies > 1"), "embedding")
    return (
        df.selectExpr("CAST(vec_id AS BIGINT)")
        .join(duplicates.select("vec_id", "node", "copies"), "vec_id", "left")
        .withColumn("node", F.ifnull("node", "vec_id"))
        .transform(attach, links, "node")
        .selectExpr(
            "vec_id",
            "ifnull(copies - 1, 0) + ifnull(linked, 0) AS n_links",
            "ifnull(root, node) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


@dataclass(frozen=True)
class PrincipalAxes:
    """A PCA rotation sorted by descending variance, and the axis counts where bounds are checked."""

    rotation: np.ndarray
    stops: tuple[int, ...]

    @classmethod
    def of(cls, vectors: DataFrame, dimension: int) -> "PrincipalAxes":
        """Fit the principal axes of the normalized vectors from per-partition moment sums."""
        partial_moments = vectors.select("embedding").mapInArrow(
            _compute_partial_moments, "cell BIGINT, moment DOUBLE"
        )
        cells = (
            partial_moments.groupBy("cell")
            .agg(F.sum("moment").alias("moment"))
            .toArrow()
        )
        moments = np.zeros((dimension + 1, dimension + 1))
        moments.flat[cells["cell"].to_numpy()] = cells["moment"].to_numpy()
        num_vectors = max(moments[0, 0], 1)
        vector_sum = moments[0, 1:]
        variances, rotation = np.linalg.eigh(
            moments[1:, 1:] - np.outer(vector_sum, vector_sum) / num_vectors
        )
        cum_variance = np.cumsum(np.maximum(variances[::-1], 0))
        stops = (
            np.searchsorted(
                cum_variance, cum_variance[-1] * np.array(EXPLAINED_VARIANCE_RATIOS)
            )
            + 1
        )
        return cls(
            np.ascontiguousarray(rotation[:, ::-1]), tuple(np.unique(stops).tolist())
        )


class Tile:
    """A group of vectors and their principal-axis projections, split into pruning stages.

    The last two columns of a stage are the residual norms after and before it. The latter is negated
    in ``facing``, so a single matrix product both adds the stage's partial dot product to the bound
    and replaces the previous residual term with the tighter one.
    """

    def __init__(self, vectors: np.ndarray, axes: PrincipalAxes):
        self.vectors = rescale_rows(vectors)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        rotated = (
            self.vectors @ axes.rotation / np.sqrt(self.squares)[:, None]
        ).astype(np.float32)
        self.stages = []
        self.facing = []
        prev_residual = np.zeros(len(vectors), np.float32)
        for start, stop in pairwise((0, *axes.stops)):
            residual = np.linalg.norm(rotated[:, stop:], axis=1)
            self.stages.append(
                np.column_stack([rotated[:, start:stop], residual, prev_residual])
            )
            self.facing.append(
                np.column_stack([rotated[:, start:stop], residual, -prev_residual])
            )
            prev_residual = residual

    def blocks(self) -> list[np.ndarray]:
        size = len(self.vectors)
        return np.split(np.arange(size), range(BLOCK_SIZE, size, BLOCK_SIZE))

    def contenders(
        self, rows: np.ndarray, other: "Tile", columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in this tile and ``other`` that remain candidates after pruning."""
        bound = None
        if other is self and rows[-1] >= columns[0]:
            bound = np.where(rows[:, None] < columns, np.float32(0), -np.inf)
        for left_stage, right_stage in zip(self.stages, other.facing):
            delta = left_stage.take(rows, axis=0) @ right_stage.take(columns, axis=0).T
            bound = delta if bound is None else bound + delta
            is_candidate = bound.max(axis=1) >= threshold - MARGIN
            rows = rows[is_candidate]
            bound = bound[is_candidate]
            if not len(rows):
                return rows, columns[:0]
            is_candidate = bound.max(axis=0) >= threshold - MARGIN
            columns = columns[is_candidate]
            bound = bound.compress(is_candidate, axis=1)
        return rows, columns

    def cosines(
        self, rows: np.ndarray, other: "Tile", columns: np.ndarray
    ) -> np.ndarray:
        squared_norms = np.outer(self.squares[rows], other.squares[columns])
        return self.vectors[rows] @ other.vectors[columns].T / np.sqrt(squared_norms)


def _find_links_across_tiles(
    unique_vectors: DataFrame, dimension: int, threshold: float, tile_size: int
) -> DataFrame:
    """Find the similarity links among any number of vectors of the same dimension."""
    axes = PrincipalAxes.of(unique_vectors, dimension)
    links = None
    for tile_pairs in _iter_tile_pair_passes(
        _assign_tiles(unique_vectors, axes, tile_size), sqrt(2 - 2 * threshold) + MARGIN
    ):
        new_links = tile_pairs.applyInArrow(
            lambda tile_pair: _compare_tiles(tile_pair, axes, threshold), _LINK_SCHEMA
        )
        links = _merge_links_by_node(
            stored(new_links if links is None else new_links.union(links), "links")
        )
    return links


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of a partition's unit vectors, each augmented with a leading 1."""
    augmented = (
        np.insert(l2_normalize(matrix(batch["embedding"])), 0, 1, axis=1)
        for batch in batches
    )
    moments = np.ravel(sum((vectors.T @ vectors for vectors in augmented), 0.0))
    yield pa.record_batch({"cell": np.arange(len(moments)), "moment": moments})


def _choose_tile_size(spark: SparkSession, num_vectors: int, dimension: int) -> int:
    """Choose large tiles to minimize passes, while leaving a tile pair per core in each pass."""
    vectors_per_core = ceil(
        num_vectors * PARTNERS_PER_PASS / spark.sparkContext.defaultParallelism
    )
    return min(vectors_per_core, ceil(MAX_COORDINATES / dimension))


def _assign_tiles(
    unique_vectors: DataFrame, axes: PrincipalAxes, tile_size: int
) -> DataFrame:
    """Project each vector onto the first axis (``height``) and assign its ``tile`` in that order."""
    first_axis = axes.rotation[:, 0].copy()

    @F.arrow_udf("DOUBLE")
    def project_onto_first_axis(embeddings: pa.Array) -> pa.Array:
        return pa.array(l2_normalize(matrix(embeddings)) @ first_axis)

    projected = stored(
        unique_vectors.withColumn("height", project_onto_first_axis("embedding")),
        "heights",
    )
    projected = add_rank(projected, [], [F.asc("height"), F.asc("node")])
    return stored(
        projected.withColumn("tile", F.expr(f"(rank - 1) div {tile_size}")), "tiles"
    )


def _iter_tile_pair_passes(
    tiled: DataFrame, max_distance: float
) -> Iterator[GroupedData]:
    """Yield vectors grouped by tile pair (``left <= right``), nearest first, to ``max_distance``."""
    extents = tiled.groupBy("tile").agg(
        F.min("height").alias("low"), F.max("height").alias("high")
    )
    extents = stored(extents, "extents")
    for offset in count(0, PARTNERS_PER_PASS):
        right_tiles_expr = (
            f"sequence(tile + {offset}, tile + {offset + PARTNERS_PER_PASS - 1})"
        )
        candidate_pairs = extents.selectExpr(
            "tile AS left", "high", f"explode({right_tiles_expr}) AS tile"
        )
        pairs = candidate_pairs.join(extents.drop("high"), "tile").filter(
            F.expr("low - high") <= max_distance
        )
        assignments = pairs.selectExpr(
            "left",
            "tile AS right",
            "explode(array_distinct(array(left, tile))) AS tile",
        )
        assignments, num_assignments = materialize_with_aggregate(
            assignments, "tile-pairs"
        )
        if offset and not num_assignments:
            return
        # Tiles are small but compute-heavy, so set the partition count explicitly, not by data size.
        replicated = tiled.drop("height", "rank").join(assignments, "tile")
        yield replicated.repartition(
            max(1, 2 * num_assignments), "left", "right"
        ).groupBy("left", "right")


def _merge_links_by_node(links: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its total ``linked`` count and smallest connected ``root``."""
    roots = connected_components(links.select("node", "root")).toDF("node", "root")
    return roots.join(
        links.groupBy("node").agg(F.sum("linked").alias("linked")), "node"
    )


def _compare_tiles(
    tile_pair: pa.Table, axes: PrincipalAxes, threshold: float
) -> pa.Table:
    """Return the neighbor count and local component root of each linked vector in a tile pair."""
    tile_pair = tile_pair.sort_by("tile")
    vectors = matrix(tile_pair["embedding"])
    copies = tile_pair["copies"].to_numpy()
    right_offset = int(
        np.searchsorted(tile_pair["tile"].to_numpy(), tile_pair["right"][0].as_py())
    )
    right = Tile(vectors[right_offset:], axes)
    left = Tile(vectors[:right_offset], axes) if right_offset else right
    link_counts = np.zeros(len(tile_pair), np.int64)
    roots = np.arange(len(tile_pair))
    for rows, columns in product(left.blocks(), right.blocks()):
        if rows[0] >= columns[-1] + right_offset:
            continue
        rows, columns = left.contenders(rows, right, columns, threshold)
        if not len(rows):
            continue
        is_similar = left.cosines(rows, right, columns) >= threshold
        columns = columns + right_offset
        is_similar &= rows[:, None] < columns
        link_counts[rows] += is_similar @ copies[columns]
        link_counts[columns] += copies[rows] @ is_similar
        row_idx, col_idx = np.nonzero(is_similar)
        roots = union_components(roots, rows[row_idx], columns[col_idx])
    nodes = tile_pair["node"].to_numpy()
    return pa.table(
        {"node": nodes, "root": nodes[roots], "linked": link_counts}
    ).filter(link_counts > 0)
