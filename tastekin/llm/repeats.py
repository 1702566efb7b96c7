"""Steps shared by word-level and byte-level substring deduplication.

Both find *candidates*, the positions where a duplicated string might start, and then the *first
occurrence* of each distinct candidate string. All other candidates are duplicates. First
occurrences are found by aggregation, so even a passage shared by a third of the corpus is reduced
map-side before the shuffle. Positions are stored as half-open spans ``[start, end)``.

Span lists are dozens of times larger in memory than in the files Spark uses to estimate their size.
All joins on them are therefore sort-merge joins: a broadcast would collect the whole corpus's spans
on the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.kernels.arrays import lengths, run_indices, to_list_array
from tastekin.llm.frames import stored
from tastekin.scaling.skew import attach

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
# Offset between consecutive documents when their spans are flattened into one coordinate space.
ROW_STRIDE = 1 << 33


def find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Collect the anchors whose ``key`` occurs more than once into ``candidates``, per ``doc_id``."""
    duplicate_keys = anchors.groupBy("key").count().filter("count > 1").select("key")
    shared_anchors = attach(anchors, duplicate_keys.hint("merge"), "key", "left_semi")
    anchor_struct = F.struct(
        *(name for name in anchors.columns if name not in ("doc_id", "key"))
    )
    candidates = shared_anchors.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(anchor_struct)).alias("candidates")
    )
    return stored(candidates, "candidates").hint("merge")


def find_first_occurrences(occurrences: DataFrame, *key_columns: str) -> DataFrame:
    """Return the smallest ``(doc_id, start)`` for each distinct value of ``key_columns``."""
    first_occurrences = occurrences.groupBy(*key_columns).agg(
        F.min(F.struct("doc_id", "start")).alias("place")
    )
    return first_occurrences.select(*key_columns, "place.*")


def find_repeated_spans(
    candidates: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Return ``removed`` per ``doc_id``: the maximal spans covered by duplicates of this length."""

    @F.arrow_udf(SPANS_TYPE)
    def compute_removed_spans(
        candidate_spans: pa.Array, first_spans: pa.Array
    ) -> pa.Array:
        starts, ends = _subtract_spans(
            merge_spans(*flatten_spans(candidate_spans)),
            merge_spans(*flatten_spans(first_spans)),
        )
        starts, ends = merge_spans(starts, ends + length - 1)
        spans = pa.StructArray.from_arrays(
            [starts % ROW_STRIDE, ends % ROW_STRIDE], ["start", "end"]
        )
        return to_list_array(
            spans, np.bincount(starts // ROW_STRIDE, minlength=len(candidate_spans))
        )

    first_spans_by_doc = first_occurrences.groupBy("doc_id").agg(
        F.expr("collect_list(struct(start, end)) AS firsts")
    )
    joined = candidates.join(first_spans_by_doc, "doc_id", "left")
    removed_spans = joined.select(
        "doc_id", compute_removed_spans("candidates", "firsts").alias("removed")
    )
    return stored(removed_spans, "spans").hint("merge")


def flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten span lists into start and end arrays, offsetting row ``i`` by ``i * ROW_STRIDE``."""
    offsets = run_indices(lengths(spans)) * ROW_STRIDE
    flat_spans = spans.flatten()
    return tuple(
        flat_spans.field(name).to_numpy() + offsets for name in ("start", "end")
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given byte spans, which must be sorted, from ``text``."""
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )


def _subtract_spans(spans: tuple, excluded: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Subtract ``excluded`` from ``spans``, assuming each is disjoint and ``excluded`` is a subset."""
    starts = np.sort(np.concatenate([spans[0], excluded[1]]))
    ends = np.sort(np.concatenate([spans[1], excluded[0]]))
    return starts[starts < ends], ends[starts < ends]
