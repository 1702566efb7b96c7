"""Exact deduplication of byte substrings using suffix arrays.

Suffixes are partitioned so that all with the same prefix land in the same bucket. A suffix with a
unique anchor cannot match any other, so it is not sorted. The remaining buckets are grouped into
shards of bounded size, and each task builds a shard's suffix array one block at a time. Identical
substrings are adjacent in the suffix array, and only the first occurrence of each is kept.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.kernels.arrays import concat_ranges
from tastekin.llm import repeats
from tastekin.llm.difference_cover import DifferenceCover
from tastekin.llm.frames import wrap_and_left_join, deduplicate_by_key, unwrap_rows
from tastekin.llm.repeats import remove_spans
from tastekin.llm.suffix_buckets import AnchorScheme
from tastekin.llm.suffix_sort import SuffixSorter
from tastekin.llm.words import flatten_text_bytes

COVER_PERIOD = 31
SUFFIXES_PER_BLOCK = 1 << 17


def remove_repeated_strings(
    docs: DataFrame, length: int = 100, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every byte in a substring of ``length`` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one,
    even if the two overlap. Substrings are matched against the original input and never span
    documents. Adds ``n_bytes``, ``removed`` (the maximal removed spans) and ``kept`` (the remaining
    bytes, as binary because a span boundary may split a character), overwriting columns of the same
    names. Each task sorts about ``shard_bytes`` at a time.

    Null texts are treated as empty. Rows with a null id are dropped, and duplicate ids keep the
    smallest text. Empty input gives empty output. Very long texts are processed in full.
    """
    anchor_scheme = AnchorScheme(length)
    docs = deduplicate_by_key(docs, "doc_id", "text")
    texts = docs.selectExpr("CAST(doc_id AS BIGINT)", "CAST(text AS BINARY)")
    candidates = repeats.find_shared_anchors(anchor_scheme.anchors(texts))
    max_runs_per_bucket = max(1, shard_bytes // (2 * length))
    runs, total_bytes = anchor_scheme.buckets(
        anchor_scheme.runs(texts, candidates), max_runs_per_bucket
    )
    shard = F.pmod("bucket", F.lit(max(1, ceil(total_bytes / shard_bytes)))).alias(
        "shard"
    )
    first_occurrences = (
        runs.select(shard, "doc_id", "start", "text")
        .groupBy("shard")
        .applyInArrow(
            lambda shard_runs: _find_first_occurrence_spans(shard_runs, length),
            "doc_id BIGINT, start BIGINT, end BIGINT",
        )
    )
    docs_with_spans = wrap_and_left_join(
        docs,
        repeats.find_repeated_spans(candidates, first_occurrences, length),
        "doc_id",
    )
    text = F.expr("ifnull(binary(row.text), X'')")
    removed = F.expr("ifnull(removed, array())")
    kept_bytes = F.arrow_udf(_remove_byte_spans, "BINARY")(text, removed)
    return unwrap_rows(
        docs_with_spans,
        n_bytes=F.length(text).cast("bigint"),
        removed=removed,
        kept=kept_bytes,
    )


def _find_first_occurrence_spans(runs: pa.Table, length: int) -> pa.Table:
    """Return the spans of a shard's suffixes whose ``length``-byte prefix is a first occurrence."""
    runs = runs.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    text, offsets = flatten_text_bytes(runs["text"].combine_chunks())
    sorter = SuffixSorter(text, DifferenceCover.up_to(COVER_PERIOD))
    is_first = np.zeros(len(text), bool)
    for block in sorter.blocks(
        concat_ranges(offsets[:-1], np.diff(offsets) - length + 1), SUFFIXES_PER_BLOCK
    ):
        is_new_prefix = np.concatenate(
            [[True], ~sorter.agree(block[:-1], block[1:], length)]
        )
        is_first[np.minimum.reduceat(block, np.flatnonzero(is_new_prefix))] = True
    boundaries = np.flatnonzero(np.diff(is_first, prepend=False, append=False))
    run_ids = np.searchsorted(offsets, boundaries[0::2], "right") - 1
    shift = runs["start"].to_numpy()[run_ids] - offsets[run_ids]
    start = boundaries[0::2] + shift
    end = boundaries[1::2] + shift
    return pa.table(
        {"doc_id": runs["doc_id"].take(run_ids), "start": start, "end": end}
    )


def _remove_byte_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    kept_bytes = [
        remove_spans(
            text.as_py(), [(span["start"], span["end"]) for span in spans.as_py()]
        )
        for text, spans in zip(texts, removed)
    ]
    return pa.array(kept_bytes, pa.binary())
