"""Compare the filter audit with applying the filters sequentially. All texts are synthetic."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tastekin.llm.filter_audit import (
    compute_filter_interactions,
    evaluate_quality_filters,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, create_df


def compute_expected_audit(rows, filter_names):
    """Return the expected audit for one group of (failed filter names, is_good) rows."""
    steps, shapley = [], Counter()
    for order in permutations(filter_names):
        remaining = rows
        for step, name in enumerate(order, 1):
            removed = [is_good for failed, is_good in remaining if name in failed]
            remaining = [row for row in remaining if name not in row[0]]
            n_redundant = sum(name in failed for failed, _ in rows) - len(removed)
            n_exclusive = sum(failed == {name} for failed, _ in rows)
            metrics = (
                len(remaining),
                len(removed),
                n_redundant,
                n_exclusive,
                sum(removed),
            )
            steps.append((name, "".join(order), step, *metrics))
            shapley[name] += len(removed)
    return [(*metrics, shapley[name]) for name, *metrics in steps]


@pytest.mark.parametrize("names", ["z", "zxyw"])
def test_filter_interactions_match_sequential_filtering(spark, names):
    rng = random.Random(0)
    group_keys = rng.choices([None, "", "hot", "rare"], [5, 5, 90, 1], k=400)
    rows = [(key, *rng.choices([None, 0, 0, 1], k=5)) for key in group_keys]
    df = create_df(spark, rows, "cell STRING, kept INT, z INT, x INT, y INT, w INT")
    expected = []
    for key in {key or "" for key in group_keys}:
        group_rows = [row for row in rows if (row[0] or "") == key]
        group_rows = [
            ({n for n, fails in zip(names, row[2:]) if fails}, row[1] == 1)
            for row in group_rows
        ]
        expected += [
            (key, *metrics) for metrics in compute_expected_audit(group_rows, names)
        ]
    filters = {name: F.col(name) == 1 for name in names}
    audit_df = compute_filter_interactions(
        df, "cell", filters, {"good_lost": F.col("kept") == 1}
    )
    assert_same_rows(audit_df, expected)


def test_quality_filters_handle_edge_cases_and_boundary_values(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 199),
        generate_text(0, 200),
        generate_text(1, 200_000),
        "a | b",
    ]
    texts += ["a a", "a a a", "ABC" + "🙂" * 97, "ABC" + "🙂" * 96, *["the same"] * 50]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (None, "one"),
        (None, "alone"),
        (999, "alone"),
    ]
    expected = []
    for doc_id, text in rows:
        text, words = text or "", split_words(text)
        same_text_ids = [
            i
            for i, other_text in rows
            if (other_text or "") == text and None not in (i, doc_id)
        ]
        expected.append(
            (
                *(doc_id, "mine", len(words) < 200, 2 * len(set(words)) < len(words)),
                100 * sum("A" <= character <= "Z" for character in text)
                > 3 * len(text),
                any(symbol in text for symbol in "#$%&*|"),
                any(other_id < doc_id for other_id in same_text_ids),
            )
        )
    conflicting_columns = dict.fromkeys(("words", "short", "digest"), F.lit("mine"))
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(conflicting_columns)
    assert_same_rows(evaluate_quality_filters(docs_df, ["digest"]), expected)


def test_accepts_empty_input_and_rejects_empty_filters(spark):
    flags_df = evaluate_quality_filters(create_df(spark, [], DOCUMENT_SCHEMA))
    assert (
        compute_filter_interactions(flags_df, "doc_id", {"A": "short"}).collect() == []
    )
    with pytest.raises(ValueError, match="filters"):
        compute_filter_interactions(flags_df, "doc_id", {})
