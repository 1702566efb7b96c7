"""Deduplication of word windows, using anchors sampled at the positions of a difference cover.

Short n-grams are hashed only at covered word positions: 4 in 13 for 20-word windows. For any two
identical windows, some shift smaller than the period maps both starts to covered positions, and the
n-gram there still ends inside the windows. Identical windows therefore share an aligned anchor.
Only shared anchors are expanded to the full windows containing them, which are then compared by
128-bit hash. Occurrences are never compared pairwise, so the cost is linear no matter how often a
passage repeats.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tastekin.kernels.arrays import run_indices, concat_ranges
from tastekin.llm import repeats
from tastekin.llm.difference_cover import DifferenceCover
from tastekin.llm.frames import (
    wrap_and_left_join,
    deduplicate_by_key,
    stored,
    unwrap_rows,
)
from tastekin.llm.repeats import ROW_STRIDE, remove_spans, merge_spans, flatten_spans
from tastekin.llm.words import WordIndex, rebatch_by_text_size, find_word_bounds


def remove_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a sequence of ``window`` consecutive words that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Windows are matched against the original input, ignoring whitespace differences. Each word is
    removed with its trailing whitespace, and the rest of ``text`` is unchanged. Adds ``n_words``,
    ``n_removed`` and ``removed`` (spans of word positions), overwriting columns of the same names.

    Null, empty and short texts are returned unchanged. Rows with a null id are dropped, and
    duplicate ids keep the smallest text. Empty input gives empty output. Very long texts are
    processed in full.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    texts = docs.selectExpr("CAST(doc_id AS BIGINT)", "text")
    cover = DifferenceCover.up_to(2 * window // 3)
    anchors = texts.mapInArrow(
        partial(_hash_anchors, window=window, cover=cover),
        "doc_id BIGINT, key BIGINT, start INT, end INT",
    )
    candidates = repeats.find_shared_anchors(anchors)
    # Materialize the candidate texts to free the full text shuffle before the window shuffle starts.
    windows = stored(texts.join(candidates, "doc_id"), "concerned").mapInArrow(
        partial(_hash_candidate_windows, window=window),
        "doc_id BIGINT, start INT, high BIGINT, low BIGINT",
    )
    first_occurrences = repeats.find_first_occurrences(
        windows, "high", "low"
    ).withColumn("end", F.col("start") + 1)
    docs_with_spans = wrap_and_left_join(
        docs,
        repeats.find_repeated_spans(candidates, first_occurrences, window),
        "doc_id",
    )
    docs_with_spans = docs_with_spans.withColumn(
        "removed", F.expr("ifnull(removed, array())")
    )
    remove_spans_udf = F.arrow_udf(_remove_word_spans, "text BINARY, n_words BIGINT")
    # Wrap the UDF in explode so a downstream filter does not re-evaluate it in a second worker.
    udf_result = F.explode(
        F.array(remove_spans_udf(F.col("row.text").cast("binary"), "removed"))
    )
    return unwrap_rows(
        docs_with_spans.withColumn("cut", udf_result),
        text=F.col("cut.text").cast("string"),
        n_words=F.col("cut.n_words"),
        n_removed=F.expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
        ),
        removed=F.col("removed"),
    )


def _hash_anchors(
    batches: Iterator[pa.RecordBatch], window: int, cover: DifferenceCover
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's hash and the span of start positions of the windows containing it."""
    anchor_length = window - cover.period + 1
    for batch in rebatch_by_text_size(batches):
        words = WordIndex(batch["text"])
        position_counts = np.where(
            words.counts >= window, words.counts - anchor_length + 1, 0
        )
        doc_indices = run_indices(position_counts)
        positions = concat_ranges(0, position_counts)
        is_covered = cover.covered(position_counts.max())[positions]
        doc_indices = doc_indices[is_covered]
        positions = positions[is_covered]
        ngrams = words.phrases(words.first[doc_indices] + positions, anchor_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "key": np.fromiter(
                    map(xxh3_64_intdigest, ngrams), "u8", len(doc_indices)
                ).view("i8"),
                "start": np.maximum(positions - cover.period + 1, 0).astype(np.int32),
                "end": (
                    np.minimum(positions, words.counts[doc_indices] - window) + 1
                ).astype(np.int32),
            }
        )


def _hash_candidate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the 128-bit hash of every window that contains a shared anchor."""
    for batch in rebatch_by_text_size(batches):
        words = WordIndex(batch["text"])
        starts, ends = merge_spans(*flatten_spans(batch["candidates"]))
        doc_indices, window_starts = np.divmod(
            concat_ranges(starts, ends - starts), ROW_STRIDE
        )
        ngrams = words.phrases(words.first[doc_indices] + window_starts, window)
        hashes = np.fromiter(
            map(xxh3_128_digest, ngrams), "S16", len(doc_indices)
        ).view("i8")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": window_starts.astype(np.int32),
                "high": hashes[0::2],
                "low": hashes[1::2],
            }
        )


def _remove_word_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes | None, spans: list[dict]) -> tuple:
        word_starts, _ = find_word_bounds(np.frombuffer(text or b"", np.uint8))
        if spans:
            offsets = np.append(word_starts, len(text))
            text = remove_spans(
                text, [(offsets[span["start"]], offsets[span["end"]]) for span in spans]
            )
        return text, len(word_starts)

    results = [
        remove_from_text(text.as_py(), spans.as_py())
        for text, spans in zip(texts, removed)
    ]
    return pa.array(results, pa.struct({"text": pa.binary(), "n_words": pa.int64()}))
