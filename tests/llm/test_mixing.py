import random
from collections import Counter, defaultdict

import pytest

from tastekin.llm.mixing import Mix
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, split_words
from tests.support import assert_same_rows, create_df

SOURCED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, source STRING, copies STRING"
SOURCES = ["", "Zebra", "apple", "hot", "silent", "é", "\U0001f642", None]
SHARES = [0.2, 0.9, 1.5]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(SOURCES, [2, 1, 5, 90, 0, 3, 1, 4], k=30_000)
    rows = [(i, "w " * rng.randint(0, 9), source) for i, source in enumerate(sources)]
    rows += [(None, text, "apple") for text in EDGE_CASE_TEXTS] + [(-1, None, "silent")]
    return [(*row, "mine") for row in rows + rows[:3]]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return Mix.of(
        create_df(spark, rows, SOURCED_DOCUMENT_SCHEMA), (5, 2, 1), SHARES, max_passes=2
    )


def compute_capped_targets(sizes, weights, budget):
    """Allocate the budget by weight, cap each source at twice its size, and redistribute the excess."""
    targets = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 2 * sizes[source]
        for source in targets
        if targets[source] > 2 * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | compute_capped_targets(sizes, uncapped_weights, budget - sum(capped.values()))
        if capped
        else targets
    )


@pytest.mark.parametrize("share", SHARES)
def test_sampled_size_per_source_is_within_half_a_document_of_target(rows, mix, share):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(split_words(text))
    targets = compute_capped_targets(
        sizes, dict(zip(SOURCES, (5, 2, 1) * 3)), share * sizes.total()
    )
    decisions = mix.decisions(share).collect()
    for row in decisions:
        sampled_sizes[row.source] += row.taken
    assert len(decisions) == len(rows) and {row.copies for row in decisions} <= {
        0,
        1,
        2,
    }
    assert {row.source: row.source_size for row in decisions} == sizes
    assert {row.source: row.target for row in decisions} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=4.5)


@pytest.mark.parametrize("share", SHARES)
def test_sampled_documents_match_hash_order_selection(mix, share):
    decisions = mix.decisions(share).collect()
    quotas = {row.source: row for row in decisions}
    sizes_by_source = defaultdict(Counter)
    for row in (sized_rows := mix.sized.filter("size > 0").collect()):
        sizes_by_source[row.source][row.draw] += row.size
    copies = {}
    for source, size_by_hash in sizes_by_source.items():
        full_passes, remaining = divmod(
            quotas[source].target, quotas[source].source_size
        )
        for hash_value in sorted(size_by_hash):
            copies[source, hash_value] = int(full_passes) + (
                2 * remaining >= size_by_hash[hash_value]
            )
            remaining -= size_by_hash[hash_value]
    expected = [
        (row.doc_id, row.size, copies[row.source, row.draw]) for row in sized_rows
    ]
    assert_same_rows(
        [(r.doc_id, r.size, r.copies) for r in decisions if r.size], expected
    )


def test_very_long_document_is_not_truncated(spark):
    docs_df = create_df(
        spark, [(1, "w " * 1_000_000, "x"), (2, "w", "y")], SOURCED_DOCUMENT_SCHEMA
    )
    decisions_df = Mix.of(docs_df, [1], [1.2], max_passes=2).decisions(1.2)
    assert_same_rows(decisions_df.select("doc_id", "taken"), [(1, 1_000_000), (2, 2)])


def test_smaller_mixes_are_subsets_of_larger_mixes(mix):
    copies = defaultdict(list)
    for share in SHARES:
        for row in mix.decisions(share).filter("doc_id > 2").collect():
            copies[row.doc_id].append(row.copies)
    assert all(counts == sorted(counts) for counts in copies.values())


def test_selection_matches_decisions_and_is_deterministic(spark, rows, mix):
    docs_df = create_df(spark, rows[::-1], SOURCED_DOCUMENT_SCHEMA).repartition(5)
    selected_rows = (
        Mix.of(docs_df, (5, 2, 1), [1.5], max_passes=2).select(docs_df, 1.5).collect()
    )
    expected_ids = [
        row.doc_id for row in mix.decisions(1.5).collect() for _ in range(row.copies)
    ]
    assert Counter(row.doc_id for row in selected_rows) == Counter(expected_ids)
    assert set(map(tuple, selected_rows)) <= set(rows)


def test_named_weights_with_budget_exceeding_all_caps(spark):
    docs_df = create_df(
        spark,
        [(1, "a b", "x"), (2, "c", None), (3, "d e f", "unnamed")],
        SOURCED_DOCUMENT_SCHEMA,
    )
    mix = Mix.of(docs_df, {"x": 1, None: 3, "absent": 9}, [10], max_passes=3)
    assert_same_rows(
        mix.decisions(10).select("doc_id", "taken"), [(1, 6), (2, 3), (3, 0)]
    )


def test_handles_empty_input(spark):
    assert (
        Mix.of(create_df(spark, [], SOURCED_DOCUMENT_SCHEMA), [1], [1.5], 2)
        .decisions(1.5)
        .collect()
        == []
    )
