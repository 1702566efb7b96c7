"""Check that data that scales with the corpus is never broadcast. All texts are synthetic."""

import pytest

from tastekin.llm import simhash, substrings
from tastekin.sources import scratch
from tests.support import create_df


@pytest.fixture
def plans(monkeypatch, capsys):
    """Return a function that captures the query plans of a result and its intermediate tables."""
    original_write = scratch.write_and_scan

    def explain_and_write(df, *args, **kwargs):
        df.explain()
        return original_write(df, *args, **kwargs)

    def get_plans(result_df):
        result_df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(scratch, "write_and_scan", explain_and_write)
    return get_plans


def copies(spark, count):
    text = " ".join(f"word{i}" for i in range(30))
    return create_df(
        spark, [(doc_id, text) for doc_id in range(count)], "doc_id BIGINT, text STRING"
    )


def test_fingerprints_and_probes_are_not_broadcast(spark, plans):
    clusters_df = simhash.cluster_by_simhash(copies(spark, 3))
    assert "Broadcast" not in plans(clusters_df)
    assert [row.component_id for row in clusters_df.collect()] == [0, 0, 0]


def test_large_duplicate_id_set_is_not_broadcast(tight_spark, plans):
    deduplicated_df = simhash.drop_near_duplicates(copies(tight_spark, 200))
    assert "BroadcastHashJoin [doc_id" not in plans(deduplicated_df)
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]


def test_span_lists_are_not_broadcast(spark, plans):
    deduplicated_df = substrings.remove_repeated_windows(copies(spark, 3))
    assert "Broadcast" not in plans(deduplicated_df)
    assert [row.n_removed for row in deduplicated_df.orderBy("doc_id").collect()] == [
        0,
        30,
        30,
    ]
