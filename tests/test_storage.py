"""Tests for the table store, scratch storage and default session settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tastekin.session import run_concurrently, apply_default_settings
from tastekin.sources.scratch import materialize, new_scratch_path, short_lived_scratch
from tastekin.sources.store import Store
from tests.support import assert_same_rows, create_df

SCHEMA = "id BIGINT, name STRING"


def test_writes_are_invisible_until_committed(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("names", create_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path)).read("names")
    store.commit(note="first")
    store.append("names", create_df(spark, [(2, "b")], SCHEMA))
    reader = Store(spark, str(tmp_path))
    assert reader.properties == {"note": "first"}
    assert_same_rows(reader.read("names"), [(1, "a")])
    assert_same_rows(store.read("names"), [(1, "a"), (2, "b")])


@pytest.mark.parametrize("starting_rows", [0, 5000])
def test_upserts_and_deletes_rewrite_only_affected_shards(
    spark, tmp_path, starting_rows
):
    expected = {id: str(id**3) for id in range(starting_rows)}
    store = Store(spark, str(tmp_path))
    store.replace("names", create_df(spark, expected.items(), SCHEMA), key=["id"])
    for step in range(5):
        changes = {
            step % 3: f"take {step}",
            (step + 1) % 3: None,
            10 + step: None,
            ~step: "new",
        }
        changes_df = create_df(spark, changes.items(), SCHEMA)
        files_before = store.read("names").inputFiles()
        store.upsert(
            "names", changes_df.selectExpr("*", "name IS NULL AS deleted").coalesce(1)
        )
        store.commit()
        store = Store(spark, str(tmp_path))
        expected = {id: name for id, name in (expected | changes).items() if name}
        assert store.commits == step + 1
        assert_same_rows(store.read("names"), expected.items())
        assert len(set(files_before) - set(store.read("names").inputFiles())) <= len(
            changes
        )


def test_growing_table_is_resharded_and_key_lookup_reads_one_shard(spark):
    store = Store(spark)
    store.declare("names", SCHEMA, key=["id"])
    store.upsert("names", spark.range(6400).selectExpr("id", "string(id) AS name"))
    matched_df = store.matching(
        "names", create_df(spark, [(5,), (5,), (None,)], "id INT")
    )
    assert_same_rows(matched_df, [(5, "5")])
    files = set(store.read("names").inputFiles())
    assert (len(files.intersection(matched_df.inputFiles())), len(files)) == (1, 10)
    store.upsert("names", store.read("names").selectExpr("*", "true AS deleted"))
    assert store.read("names").isEmpty()


def test_uncommitted_batch_is_ignored_after_restart(spark, tmp_path):
    for run in range(2):
        store = Store(spark, str(tmp_path))
        store.declare("names", SCHEMA)
        for name in ("first", "second", "lost"):
            store.commit()
            store.append("names", create_df(spark, [(run, name)], SCHEMA))
    expected = [(run, name) for run in range(2) for name in ("first", "second")]
    assert_same_rows(Store(spark, str(tmp_path)).read("names"), expected)


def test_cleanup_removes_superseded_versions_from_current_run_only(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tastekin.sources.store.GRACE_COMMITS", 2)
    previous_store = Store(spark, str(tmp_path))
    previous_df = previous_store.replace(
        "names", create_df(spark, [(0, "earlier")], SCHEMA)
    )
    previous_store.commit()
    store = Store(spark, str(tmp_path))
    for version in range(6):
        store.replace("names", create_df(spark, [(version, "later")], SCHEMA))
        store.commit()
    assert len(list((tmp_path / "names").iterdir())) == 1 + 2 + 1
    assert_same_rows(
        previous_df.union(store.read("names")), [(0, "earlier"), (5, "later")]
    )


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert Store(spark, str(tmp_path)).properties == {"by": "first"}


def test_opening_store_owned_by_another_job_raises(spark, tmp_path):
    Store(spark, str(tmp_path), owner="one job").commit()
    assert Store(spark, str(tmp_path), owner="one job").commits == 1
    with pytest.raises(ValueError, match="another job"):
        Store(spark, str(tmp_path), owner="another job")


def test_replace_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("somebody else's file")
    store = Store(spark, str(tmp_path))
    previous_df = store.replace("names", create_df(spark, [(1, "a")], SCHEMA))
    store.commit()
    store.replace("names", create_df(spark, [], SCHEMA))
    store.commit()
    assert (tmp_path / "notes.txt").exists()
    assert_same_rows(previous_df, [(1, "a")])


def test_scratch_uses_checkpoint_dir_and_cleans_up_short_lived_data(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    retained_df = materialize(session.range(3), "lasting")
    with short_lived_scratch(session):
        run_concurrently(session, lambda: materialize(session.range(3), "passing"))
        assert list(tmp_path.rglob("passing-*"))
    assert not list(tmp_path.rglob("passing-*"))
    assert retained_df.count() == 3
    assert Path(new_scratch_path(session, "next")).is_relative_to(tmp_path)


def test_scratch_on_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_defaults_do_not_override_user_settings(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(key, "false")
    assert apply_default_settings(session).conf.get(key) == "false"
    assert apply_default_settings(spark.newSession()).conf.get(key) == "true"
