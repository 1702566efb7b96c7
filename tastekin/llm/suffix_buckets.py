"""Partitioning of corpus suffixes into bounded buckets that co-locate long common prefixes.

A suffix's bucket key is its *anchor*: the short substring with the smallest hash within its first
``length`` bytes (a minimizer; Roberts et al., 2004). Adjacent suffixes usually share an anchor, so
they are shuffled together as one *run* of text, costing four bytes per suffix instead of a hundred.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.kernels.arrays import lengths, splitmix64, run_indices, concat_ranges
from tastekin.llm.frames import stored, materialize_with_aggregate
from tastekin.llm.repeats import find_first_occurrences
from tastekin.llm.words import flatten_text_bytes, rebatch_by_text_size
from tastekin.scaling.skew import union_all

MIN_ANCHOR_LENGTH = 8
POSITION_BITS = 20
SUFFIXES_PER_BATCH = 1 << 16
RUNS_PER_BATCH = 1 << 15
NARROWING_FACTOR = 8


@dataclass(frozen=True)
class AnchorScheme:
    """Minimizer scheme for suffixes that are compared on their first ``length`` bytes."""

    length: int

    def __post_init__(self):
        if not MIN_ANCHOR_LENGTH <= self.length <= SUFFIXES_PER_BATCH:
            raise ValueError(
                f"The length must be from {MIN_ANCHOR_LENGTH} to {SUFFIXES_PER_BATCH}."
            )

    @property
    def width(self) -> int:
        """The number of possible anchor positions per suffix: a power of two, 64 for 100 bytes."""
        max_width = min(2 * self.length // 3, self.length - MIN_ANCHOR_LENGTH + 1)
        return 1 << max_width.bit_length() - 1

    def anchors(self, texts: DataFrame) -> DataFrame:
        """Return each run's suffix span, anchor ``key``, and byte offset to the anchor (``lead``)."""
        length, width = self.length, self.width
        return texts.mapInArrow(
            lambda batches: (
                _extract_anchors(batch, length, width)
                for batch in rebatch_by_text_size(batches)
            ),
            "doc_id BIGINT, key BIGINT, start INT, end INT, lead INT",
        )

    def runs(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Extract each candidate run's ``text``, covering the first ``length`` bytes of its suffixes."""
        length = self.length
        # Materialize the candidate texts to free the full text shuffle before the run shuffle starts.
        return stored(texts.join(candidates, "doc_id"), "concerned").mapInArrow(
            lambda batches: _extract_runs(batches, length),
            "doc_id BIGINT, start INT, lead INT, text BINARY",
        )

    def buckets(self, runs: DataFrame, most_runs: int) -> tuple[DataFrame, int]:
        """Return each run's first occurrence with its ``bucket``, and a bound on their total bytes.

        A skewed bucket with more than ``most_runs`` runs, e.g. around a boilerplate line, has its
        runs split into narrower ones. Fewer suffixes share more bytes, which gives a finer bucket
        key. At one suffix per run the key covers the whole string, so every bucket ends up bounded.
        """
        finalized_runs = []
        total_bytes = 0
        width = self.width
        while True:
            distinct_runs = find_first_occurrences(
                self._narrowed(runs, width), "bucket", "text", "lead"
            )
            distinct_runs, level_bytes = materialize_with_aggregate(
                distinct_runs, "runs", "sum(length(text))"
            )
            total_bytes += level_bytes
            skewed_counts = (
                distinct_runs.groupBy("bucket")
                .count()
                .filter(F.col("count") > most_runs)
            )
            skewed_buckets, n_skewed = materialize_with_aggregate(
                skewed_counts.select("bucket"), "crowded"
            )
            if not n_skewed or width == 1:
                return union_all([*finalized_runs, distinct_runs]), total_bytes
            finalized_runs.append(
                distinct_runs.join(skewed_buckets, "bucket", "left_anti")
            )
            runs = distinct_runs.join(skewed_buckets, "bucket", "left_semi")
            width = max(1, width // NARROWING_FACTOR)

    def _narrowed(self, runs: DataFrame, width: int) -> DataFrame:
        """Split runs wherever a suffix's distance to the anchor crosses a multiple of ``width``."""
        last_suffix = f"(length(text) - {self.length})"
        part_indices = (
            f"sequence(int((lead - {last_suffix}) div {width}), int(lead div {width}))"
        )
        split_runs = runs.selectExpr(
            "*", f"explode({part_indices}) AS part"
        ).selectExpr(
            "*",
            f"lead - part * {width} AS core",
            f"greatest(0, lead - (part + 1) * {width} + 1) AS skipped",
        )
        return split_runs.selectExpr(
            f"xxhash64(part, substring(text, core + 1, {self.length - width + 1})) AS bucket",
            f"substring(text, skipped + 1, core - skipped + {self.length}) AS text",
            "lead - skipped AS lead",
            "doc_id",
            "start + skipped AS start",
        )


def _extract_anchors(batch: pa.RecordBatch, length: int, width: int) -> pa.RecordBatch:
    data, offsets = flatten_text_bytes(batch["text"])
    run_starts, anchor_positions, keys = _find_anchor_changes(data, length, width)
    # Runs were found on the concatenated texts. Clip them so no substring crosses a text boundary.
    eligible_docs = np.flatnonzero(np.diff(offsets) >= length)
    doc_starts = offsets[eligible_docs]
    doc_ends = offsets[eligible_docs + 1] - length + 1
    first_runs = np.searchsorted(run_starts, doc_starts, "right") - 1
    run_counts = np.searchsorted(run_starts, doc_ends) - first_runs
    run_ids = concat_ranges(first_runs, run_counts)
    doc_indices = run_indices(run_counts)
    starts = np.maximum(run_starts[run_ids], doc_starts[doc_indices])
    ends = np.minimum(
        np.append(run_starts[1:], len(data))[run_ids], doc_ends[doc_indices]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(eligible_docs[doc_indices]),
            "key": keys[run_ids],
            "start": (starts - doc_starts[doc_indices]).astype(np.int32),
            "end": (ends - doc_starts[doc_indices]).astype(np.int32),
            "lead": (anchor_positions[run_ids] - starts).astype(np.int32),
        }
    )


def _find_anchor_changes(data: np.ndarray, length: int, width: int) -> np.ndarray:
    """Return three rows: the suffixes where the anchor changes, the new anchor positions, and keys."""
    results = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(data) - length + 1, SUFFIXES_PER_BATCH):
        hashes = _hash_substrings(
            data[offset : offset + SUFFIXES_PER_BATCH + length - 1], length - width + 1
        )
        minimizers = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        for level in range(width.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )
        changes = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        )
        positions = (minimizers[changes] & (1 << POSITION_BITS) - 1).astype(np.int64)
        results.append(
            np.stack(
                [offset + changes, offset + positions, hashes[positions].view(np.int64)]
            )
        )
    results = np.concatenate(results, axis=1)
    return results[:, np.diff(results[1], prepend=-1) != 0]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes (at least eight) starting at each position."""
    chunk_hashes = splitmix64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += chunk_hashes[offset : offset + len(hashes)]
    return hashes


def _extract_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        texts, all_doc_indices = batch["text"].to_pylist(), run_indices(
            lengths(batch["candidates"])
        )
        for offset in range(0, len(all_doc_indices), RUNS_PER_BATCH):
            doc_indices = all_doc_indices[offset : offset + RUNS_PER_BATCH]
            start, end, lead = (
                batch["candidates"]
                .flatten()[offset : offset + RUNS_PER_BATCH]
                .flatten()
            )
            spans = zip(
                doc_indices.tolist(), start.to_numpy().tolist(), end.to_numpy().tolist()
            )
            runs = pa.array(
                [texts[i][a : b + length - 1] for i, a, b in spans], pa.binary()
            )
            doc_id = batch["doc_id"].take(doc_indices)
            yield pa.record_batch(
                {"doc_id": doc_id, "start": start, "lead": lead, "text": runs}
            )
