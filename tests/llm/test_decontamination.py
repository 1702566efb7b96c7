"""Compare winnowing with a brute-force sliding-window search. All texts are synthetic."""

import random
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from tastekin.llm import decontamination
from tastekin.llm.decontamination import Benchmark
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    create_dirty_documents_df,
)
from tests.support import assert_same_rows, create_df

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def split_words(text):
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return tuple(re.findall(decontamination.WORD_PATTERN, lowercased))


def overlaps(texts, items, window):
    item_ids_by_window = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_window[words[start : start + window]].add(item_id)
    rows = []
    for doc_id, words in (
        (doc_id, split_words(text)) for doc_id, text in texts.items()
    ):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_window.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        boundaries = sorted(hit_positions ^ {pos + 1 for pos in hit_positions})
        spans = list(zip(boundaries[::2], boundaries[1::2]))
        rows.append((doc_id, len(words), len(hit_positions), spans, sorted(item_ids)))
    return rows


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (7, 1), (6, 6)])
def test_finds_all_overlaps_with_two_word_vocabulary(spark, window, gram):
    """A two-word vocabulary produces duplicate n-grams within a window and many near matches."""
    rng = random.Random(window)
    texts = {i: " ".join(rng.choices("ab", k=rng.randrange(60))) for i in range(200)}
    items = [(i, " ".join(rng.choices("AB", k=window + i))) for i in range(4)] + [
        (9, "a " * 30)
    ]
    result = Benchmark.of(create_df(spark, items, ITEM_SCHEMA), window, gram)
    result = result.overlaps(create_df(spark, texts.items(), DOCUMENT_SCHEMA))
    assert_same_rows(result, overlaps(texts, items, window))


def test_handles_edge_case_items_and_documents(spark):
    passage = generate_text(0, 40).split()
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + n, generate_text(n, n)) for n in range(2, 12)),
    ]
    items += [(100, " ".join(passage)), (9, ", ".join(passage[:12]))] * 2
    items += [(9, "a second text"), (None, "item without id")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(-n, 5)} {generate_text(n, n)}" for n in range(2, 12)),
    ]
    texts += [
        "_".join(passage[start : start + size])
        for start in range(31)
        for size in (9, 10)
    ]
    texts += [
        "ITEM without ID!",
        "A second text; a second",
        f"{generate_text(77, 200_000)} {generate_text(0, 40)}",
    ]
    texts = dict(enumerate(texts, -5))
    docs_df = create_dirty_documents_df(spark, texts).withColumns(
        {"words": F.lit(1), "n_hit": F.lit("mine")}
    )
    benchmark = Benchmark.of(create_df(spark, items, ITEM_SCHEMA))
    expected = overlaps(texts, items, 10)
    assert_same_rows(benchmark.overlaps(docs_df), expected)
    contaminated_ids = {doc_id for doc_id, _, n_hit, *_ in expected if n_hit}
    assert_same_rows(
        benchmark.clean(docs_df),
        [r for r in docs_df.collect() if r.doc_id not in contaminated_ids],
    )


def test_fingerprints_are_sparse_and_use_no_python_udfs(spark, capsys):
    benchmark = Benchmark.of(create_df(spark, [(1, generate_text(0, 20))], ITEM_SCHEMA))
    fingerprints_df = benchmark.fingerprints_of(
        create_df(spark, [(1, generate_text(1, 7000))], DOCUMENT_SCHEMA)
    ).select("at")
    positions = [row.at for row in fingerprints_df.collect()]
    assert (
        len(positions) == len(set(positions)) == pytest.approx(7000 * 2 / 7, rel=0.05)
    )
    fingerprints_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    benchmark = Benchmark.of(create_df(spark, [], ITEM_SCHEMA))
    docs_df = create_df(spark, [(1, generate_text(0, 30))], DOCUMENT_SCHEMA)
    assert_same_rows(benchmark.overlaps(docs_df), [(1, 30, 0, [], [])])
    assert benchmark.overlaps(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
