"""Tests that small incremental batches limit I/O and search but match a full refit. Uses synthetic ratings."""

import random
from itertools import count

import pytest
from tastekin.sources.scratch import materialize
from tastekin.sources.store import Store
from tastekin.streaming import serving
from tests.samples import BULK, RATING_VALUES
from tests.support import add_rows, assert_same_rows, run_sql

K = 4
EVENT_IDS = count()


def generate_community_ratings(users=240):
    """Generate ratings for groups of 12 users sharing 6 movies, plus a bulk account that rates most movies."""
    rng = random.Random(0)
    ratings = {
        (BULK, 10 + movie): rng.choice(RATING_VALUES)
        for movie in range(users // 2)
        if movie % 4
    }
    for user in range(users):
        for movie in rng.sample(range(6), rng.randint(2, 4)):
            ratings[100 + user, 10 + user // 12 * 6 + movie] = rng.choice(RATING_VALUES)
    return ratings


def count_table_files(files, table):
    return sum(f"/{table}/" in path for path in files)


@pytest.fixture
def scanned(monkeypatch):
    """Return a set that records the files scanned by any store since it was last cleared."""
    files, original_scan = set(), Store._scan

    def recording_scan(*args):
        files.update((df := original_scan(*args)).inputFiles())
        return df

    monkeypatch.setattr(Store, "_scan", recording_scan)
    return files


def test_streaming_request_skips_movies_table_and_prunes_title_shards(
    spark, tmp_path, scanned
):
    ratings = generate_community_ratings()
    output_dir = str(tmp_path / "output")
    input_dir = add_rows(
        tmp_path,
        train_ratings=[
            (index, *pair, rating)
            for index, (pair, rating) in enumerate(ratings.items())
        ],
        movies=[(movie, f"Movie {movie}") for movie in range(6400)],
    )
    assert serving.stream_recommendations(spark, input_dir, output_dir).isEmpty()
    add_rows(tmp_path, recommendation_requests=[(1, 100, 2)])
    scanned.clear()
    recommendations_df = serving.stream_recommendations(spark, input_dir, output_dir)
    assert_same_rows(
        recommendations_df, run_sql(serving.STREAM_RECOMMENDATIONS_SQL, input_dir)[1]
    )
    assert not count_table_files(scanned, "model/movies")
    assert count_table_files(scanned, "titles") <= 2
    assert len(list(tmp_path.glob("output/titles/**/*.parquet"))) == 10
