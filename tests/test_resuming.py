"""Tests for stored and streamed results with incremental input and crash recovery."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tastekin.jobs import get_reference_sql
from tastekin.plans import loading, sql
from tastekin.sources.store import Store
from tastekin.streaming import loading as live_loading
from tastekin.streaming import ratings as live_ratings
from tastekin.streaming import serving
from tests.samples import generate_edge_case_tables
from tests.support import add_rows, assert_same_rows, run_sql

TABLES = generate_edge_case_tables(seed=2)
STREAMED_TABLES = (
    "rating_feed",
    "prediction_requests",
    "recommendation_requests",
    "rating_lines",
)
STREAMING_JOBS = [
    live_loading.stream_load_ratings,
    live_ratings.stream_current_ratings,
    live_ratings.stream_user_averages,
    live_ratings.stream_daily_movie_ratings,
    serving.stream_predictions,
    serving.stream_recommendations,
    serving.stream_error_monitor,
    serving.stream_request_outcomes,
]


class SimulatedCrash(Exception):
    pass


def get_input_batch(batch_index, of=3):
    return {name: TABLES[name][batch_index::of] for name in STREAMED_TABLES}


def run_until_crash(job, *args, after_commit=False):
    """Run a job and simulate a crash just before, or just after, its next commit."""
    original_commit = Store.commit

    def failing_commit(store, **properties):
        if after_commit:
            original_commit(store, **properties)
        raise SimulatedCrash("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", failing_commit)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="power cut"
        ):
            job(*args)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_processes_rows_exactly_once_across_crashes(
    spark, tmp_path, output, job
):
    input_dir = add_rows(tmp_path, **TABLES | get_input_batch(0))
    job(spark, input_dir, output)
    add_rows(tmp_path, **get_input_batch(1))
    run_until_crash(job, spark, input_dir, output)
    run_until_crash(job, spark, input_dir, output, after_commit=True)
    add_rows(tmp_path, **get_input_batch(2))
    expected = run_sql(get_reference_sql(job), input_dir)[1]
    # A resumed stream keeps the model and the ratings that it started with.
    add_rows(
        tmp_path, train_ratings=[(10_000 + movie, 1, movie, 1.0) for movie in range(50)]
    )
    assert_same_rows(job(spark, input_dir, output), expected)


def test_running_stream_picks_up_new_files_until_stopped(spark, tmp_path, output):
    job = live_ratings.stream_current_ratings
    input_dir = add_rows(tmp_path, **get_input_batch(0, of=2))

    def wait_for_commits(count):
        deadline = time.monotonic() + 120
        while Store(spark, output).commits < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, input_dir, output, every="1 second")
        try:
            wait_for_commits(1)
            add_rows(tmp_path, **get_input_batch(1, of=2))
            wait_for_commits(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(future.result(), run_sql(get_reference_sql(job), input_dir)[1])


def test_streaming_load_matches_batch_load(spark, tmp_path, output):
    input_dir = add_rows(tmp_path, rating_files=TABLES["rating_files"])
    assert live_loading.stream_load_ratings(spark, input_dir, output).isEmpty()
    for batch_index in range(2):
        add_rows(tmp_path, **get_input_batch(batch_index, of=2))
        live_loading.stream_load_ratings(spark, input_dir, output)
    store = Store(spark, output)
    assert_same_rows(store.read("ratings"), loading.load_ratings(spark, input_dir))
    assert_same_rows(
        store.read("quarantine"), loading.rejected_rating_lines(spark, input_dir)
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(loading.load_ratings, "ratings")],
)
def test_rerun_overwrites_published_table(spark, tmp_path, output, job, table):
    input_dir = add_rows(tmp_path, **TABLES)
    first_run_rows = job(spark, input_dir, output).collect()
    job(spark, input_dir, output)
    assert_same_rows(Store(spark, output).read(table), first_run_rows)
