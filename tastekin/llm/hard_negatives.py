"""Mine hard negatives for contrastive training: differently labeled rows scoring near a positive.

Vectors are quantized, so scores are exact integers and ties are not rounding artifacts. Anchors are
scored against all rows in tiles, which are hash-partitioned by id and so stay balanced despite label
skew or duplicate vectors. Each tile uses Strassen matrix multiplication and emits only bounded top-k
heaps, which Spark merges. This runs twice: first to find the positives, then to find the negatives
within each positive's score range.

Anchors are processed in sequential bands, so at most one copy of the rows is on disk at a time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.kernels.arrays import flat, lengths, run_indices, concat_ranges
from tastekin.llm.frames import deduplicate_by_key, stored, materialize_with_aggregate
from tastekin.llm.strassen import inner_products
from tastekin.llm.vectors import IS_FINITE_EXPR
from tastekin.scaling.skew import top_k, union_all

ANCHORS_PER_BATCH = 128
CANDIDATES_PER_BATCH = 2048

_MIN_SCORE = np.iinfo(np.int64).min
_POSITIVES_SCHEMA = "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT"
_NEGATIVES_SCHEMA = f"{_POSITIVES_SCHEMA}, negative_id BIGINT, negative_score BIGINT"


@dataclass(frozen=True)
class MiningConfig:
    """Parameters for hard negative mining.

    Attributes:
        positives: the number of other rows with the same label to select per anchor.
        negatives: the number of rows with a different label to select per positive.
        window: the minimum and maximum negative score, as percentages of the positive's score.
        scale: the quantization factor. A component ``x`` becomes ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 10
    window: tuple[int, int] = (30, 90)
    scale: int = 256


def mine_negatives(
    rows: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    tile_components: int = 4 << 20,
) -> DataFrame:
    """Mine training triplets from rows of ``vec_id``, ``embedding`` and an integer ``label``.

    Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Ranking is by descending score, with ties broken by
    the smaller id. Each task holds candidate rows totaling about ``tile_components`` vector
    components, plus a quarter as many anchors. The result does not depend on the tile size.

    Rows with a null id, a null label or a null or non-finite vector are dropped, and duplicate ids
    keep the smallest vector. Shorter vectors are zero-padded. Other columns are ignored, and empty
    input gives empty output. Fails if the vector norms are large enough to risk a 64-bit overflow.
    """
    rows = rows.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.col("label").cast("bigint"),
        is_anchor,
    ).toDF("vec_id", "embedding", "label", "is_anchor")
    rows = deduplicate_by_key(
        rows.filter("label IS NOT NULL").filter(IS_FINITE_EXPR), "vec_id", "embedding"
    )
    anchors, num_anchors = materialize_with_aggregate(
        rows.filter("is_anchor").drop("is_anchor"), "anchors"
    )
    num_rows, max_dimension = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    rows_per_tile = ceil(tile_components / (max_dimension or 1))
    num_tiles = max(
        ceil(num_rows / rows_per_tile),
        2 * rows.sparkSession.sparkContext.defaultParallelism,
    )
    num_bands = max(ceil(4 * num_anchors / rows_per_tile), 1)
    return union_all(
        _mine_band(
            anchors.filter(_hash_bucket(num_bands) == band),
            rows.drop("is_anchor"),
            num_tiles,
            mining,
        )
        for band in range(num_bands)
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


class TopKHeaps:
    """A set of ``count`` bounded min-heaps, each holding its top ``size`` scores and their ids.

    The root of a heap is its worst entry, so most candidates are rejected with one comparison. A
    heap's contents do not depend on insertion order, which makes the heaps mergeable.
    """

    def __init__(self, count: int, size: int):
        self._size = size
        self._heaps = [[] for _ in range(count)]
        self._roots = np.full(count, _MIN_SCORE)

    def offer(self, ids: np.ndarray, scores: np.ndarray, eligible: np.ndarray) -> None:
        """Update each heap with the ids marked ``eligible`` in its row of ``scores``."""
        eligible = eligible & (scores >= self._roots[:, None])
        if len(overfull := np.flatnonzero(eligible.sum(axis=1) > self._size)):
            masked_scores = np.where(eligible[overfull], scores[overfull], _MIN_SCORE)
            eligible[overfull] &= (
                masked_scores
                >= np.partition(masked_scores, -self._size)[:, [-self._size]]
            )
        heap_idx, col_idx = np.nonzero(eligible)
        order = np.lexsort((ids[col_idx], -scores[heap_idx, col_idx], heap_idx))
        top_idx = order[
            np.arange(len(heap_idx)) - np.searchsorted(heap_idx, heap_idx) < self._size
        ]
        heap_idx = heap_idx[top_idx]
        col_idx = col_idx[top_idx]
        entries = zip(scores[heap_idx, col_idx].tolist(), (~ids[col_idx]).tolist())
        for i, entry in zip(heap_idx.tolist(), entries):
            heap = self._heaps[i]
            (heappush if len(heap) < self._size else heappushpop)(heap, entry)
            if len(heap) == self._size:
                self._roots[i] = heap[0][0]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap index, id and score of every entry as parallel arrays."""
        all_entries = np.array(
            [entry for heap in self._heaps for entry in heap], np.int64
        ).reshape(-1, 2)
        return (
            run_indices([len(heap) for heap in self._heaps]),
            ~all_entries[:, 1],
            all_entries[:, 0],
        )


def _mine_band(
    anchors: DataFrame, rows: DataFrame, num_tiles: int, mining: MiningConfig
) -> DataFrame:
    def search_tiles(queries: DataFrame, search_fn: Callable, schema: str) -> DataFrame:
        def search_tile(tile_rows: pa.Table, tile_queries: pa.Table) -> pa.Table:
            names = [field.split()[0] for field in schema.split(",")]
            batches = (
                tile_queries.sort_by("label").to_batches(ANCHORS_PER_BATCH)
                if len(tile_rows)
                else []
            )
            results = [
                pa.record_batch(search_fn(b, tile_rows, mining), names)
                for b in batches
                if len(b)
            ]
            return pa.Table.from_batches(
                results, pa.schema(dict.fromkeys(names, pa.int64()))
            )

        all_tiles = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_tiles - 1)))
        sides = rows.withColumn("tile", _hash_bucket(num_tiles)), queries.withColumn(
            "tile", all_tiles
        )
        # Tiles are small but compute-heavy, so set the partition count explicitly, not by data size.
        grouped_rows, grouped_queries = (
            side.repartition(2 * num_tiles, "tile").groupBy("tile") for side in sides
        )
        return grouped_rows.cogroup(grouped_queries).applyInArrow(search_tile, schema)

    def merge_heaps(
        heaps: DataFrame, group_keys: list[str], prefix: str, size: int
    ) -> DataFrame:
        order_by = [F.desc(f"{prefix}_score"), F.asc(f"{prefix}_id")]
        return stored(top_k(heaps, group_keys, order_by, size), f"{prefix}s")

    heaps = search_tiles(anchors, _find_positives, _POSITIVES_SCHEMA)
    positives = merge_heaps(heaps, ["anchor_id"], "positive", mining.positives)
    positives_by_anchor = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.array("positive_id", "positive_score")).alias("positives")
    )
    heaps = search_tiles(
        anchors.join(positives_by_anchor, "vec_id"), _find_negatives, _NEGATIVES_SCHEMA
    )
    return merge_heaps(
        heaps, ["anchor_id", "positive_id"], "negative", mining.negatives
    )


def _hash_bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(count))


def _find_positives(
    anchors: pa.RecordBatch, rows: pa.Table, mining: MiningConfig
) -> list[np.ndarray]:
    anchor_ids = anchors["vec_id"].to_numpy()
    anchor_labels = anchors["label"].to_numpy()
    heaps = TopKHeaps(len(anchors), mining.positives)
    candidates = rows.filter(pc.is_in(rows["label"], anchors["label"]))
    for ids, labels, scores in _iter_score_blocks(anchors, candidates, mining.scale):
        heaps.offer(
            ids,
            scores,
            (anchor_labels[:, None] == labels) & (anchor_ids[:, None] != ids),
        )
    anchor_idx, *ids_and_scores = heaps.entries()
    return [anchor_ids[anchor_idx], *ids_and_scores]


def _find_negatives(
    anchors: pa.RecordBatch, rows: pa.Table, mining: MiningConfig
) -> list[np.ndarray]:
    anchor_idx = run_indices(lengths(anchors["positives"]))
    anchor_labels = anchors["label"].to_numpy()
    positives = flat(pc.list_flatten(anchors["positives"])).reshape(-1, 2)
    # Use Python integers, since multiplying a score by 100 can overflow 64 bits.
    low, high = (
        percent * positives[:, [1]].astype(object) for percent in mining.window
    )
    low, high = (
        bound.clip(_MIN_SCORE, ~_MIN_SCORE).astype(int)
        for bound in (-(-low // 100), high // 100)
    )
    heaps = TopKHeaps(len(positives), mining.negatives)
    for ids, labels, scores in _iter_score_blocks(anchors, rows, mining.scale):
        scores = scores[anchor_idx]
        label_differs = (anchor_labels[:, None] != labels)[anchor_idx]
        heaps.offer(ids, scores, label_differs & (low <= scores) & (scores <= high))
    positive_idx, *ids_and_scores = heaps.entries()
    return [
        anchors["vec_id"].to_numpy()[anchor_idx[positive_idx]],
        *positives[positive_idx].T,
        *ids_and_scores,
    ]


def _iter_score_blocks(
    anchors: pa.RecordBatch, rows: pa.Table, scale: int
) -> Iterator[tuple]:
    """Yield the ids, labels and anchor-by-row score matrix for each batch of rows."""
    anchor_vectors = _quantize_embeddings(anchors["embedding"], scale)
    for batch in filter(len, rows.to_batches(CANDIDATES_PER_BATCH)):
        candidate_vectors = _quantize_embeddings(batch["embedding"], scale)
        if not _max_norm(anchor_vectors) * _max_norm(candidate_vectors) < 2.0**63:
            raise OverflowError(
                "Scores might not fit in 64 bits. Choose a smaller scale."
            )
        scores = inner_products(
            anchor_vectors.astype(np.int64), candidate_vectors.astype(np.int64)
        )
        yield batch["vec_id"].to_numpy(), batch["label"].to_numpy(), scores


def _quantize_embeddings(embeddings: pa.Array, scale: int) -> np.ndarray:
    dimensions = lengths(embeddings)
    vectors = np.zeros((len(dimensions), dimensions.max()))
    vectors[run_indices(dimensions), concat_ranges(0, dimensions)] = flat(embeddings)
    return np.floor(scale * vectors)


def _max_norm(vectors: np.ndarray) -> float:
    return np.linalg.norm(vectors, axis=1).max(initial=1.0)
