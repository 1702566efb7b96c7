"""Test substring deduplication with both word windows and suffix arrays."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastekin.llm import repeats
from tastekin.llm.difference_cover import DIFFERENCE_COVERS, DifferenceCover
from tastekin.llm.substrings import remove_repeated_windows
from tastekin.llm.suffix_buckets import AnchorScheme
from tastekin.llm.suffix_dedup import remove_repeated_strings
from tastekin.llm.suffix_sort import SuffixSorter
from tests.llm.brute_force import find_repeated_positions, merge_into_spans
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_text,
    generate_duplicate_texts,
    create_dirty_documents_df,
    split_words,
)
from tests.support import assert_same_rows, create_df


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_common_shift_maps_any_two_positions_into_difference_cover(period):
    cover = DifferenceCover.up_to(period)
    covered = cover.covered(2 * period)
    for (first, second), shift in np.ndenumerate(cover.shifts()):
        assert covered[first + shift] and covered[second + shift]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\0" * 40, b"ab" * 30, b"a", b"\xff"]), min_size=1
    ),
    st.sampled_from([1, 7, 31]),
    st.sampled_from([16, 1000]),
)
def test_concatenated_blocks_form_suffix_array(parts, period, block_size):
    text = b"".join(parts)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), DifferenceCover.up_to(period))
    suffix_array = np.concatenate(list(sorter.blocks(np.arange(len(text)), block_size)))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("window", [20, 2, 50])
def test_removed_words_match_brute_force(spark, window):
    texts = generate_duplicate_texts(window)
    words = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    expected = [
        (
            i,
            [w for pos, w in enumerate(words[i]) if pos not in removed],
            len(words[i]),
            len(removed),
        )
        + (merge_into_spans(removed),)
        for i, removed in find_repeated_positions(words, window).items()
    ]
    result_rows = remove_repeated_windows(
        create_dirty_documents_df(spark, texts), window
    ).collect()
    assert_same_rows(
        [(row.doc_id, split_words(row.text), *row[2:]) for row in result_rows], expected
    )
    assert all(
        row.text == texts[row.doc_id] for row in result_rows if not row.n_removed
    )


def test_word_removal_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c", "x", "y"), (2, " top\n\na  b\tc\nend ", "x", "y")]
    docs_df = create_df(spark, rows, f"{DOCUMENT_SCHEMA}, row STRING, removed STRING")
    expected = [(1, "a b c", "x", [], 3, 0), (2, " top\n\nend ", "x", [(1, 4)], 5, 3)]
    assert_same_rows(remove_repeated_windows(docs_df, 3), expected)


@pytest.mark.parametrize(
    "length, shard_bytes", [(100, 2 << 20), (100, 1000), (8, 5000), (37, 900)]
)
def test_removed_bytes_match_brute_force(spark, length, shard_bytes):
    texts = generate_duplicate_texts(length)
    doc_bytes = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (
            i,
            len(doc_bytes[i]),
            merge_into_spans(removed),
            bytes(b for pos, b in enumerate(doc_bytes[i]) if pos not in removed),
        )
        for i, removed in find_repeated_positions(doc_bytes, length).items()
    ]
    docs_df = create_dirty_documents_df(spark, texts).withColumn(
        "removed", F.lit("clash")
    )
    result_df = remove_repeated_strings(docs_df, length, shard_bytes)
    assert_same_rows(result_df.select("doc_id", "n_bytes", "removed", "kept"), expected)


def test_line_shared_by_all_documents_does_not_skew_buckets(spark):
    shared_line = generate_text(-1, 40)[:70]
    rows = [
        (i, f"{generate_text(i, 20)}\n{shared_line}\n{generate_text(i + 0.5, 20)}")
        for i in range(300)
    ]
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA)
    scheme = AnchorScheme(100)
    docs_df = docs_df.withColumn("text", F.col("text").cast("binary"))
    runs_df = scheme.runs(docs_df, repeats.find_shared_anchors(scheme.anchors(docs_df)))
    buckets_df, _ = scheme.buckets(runs_df, most_runs=20)
    assert runs_df.count() >= 300
    assert buckets_df.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 20


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_strings])
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, remove, rows):
    result_df = remove(create_df(spark, rows, DOCUMENT_SCHEMA)).select(
        "doc_id", "removed"
    )
    assert_same_rows(result_df, [(doc_id, []) for doc_id, _ in rows])
