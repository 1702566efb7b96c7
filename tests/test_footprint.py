"""Tests for the shuffle volume, disk usage and task size of large jobs, on synthetic ratings."""

import random
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastekin.evaluation import holdout
from tastekin.operators import long_tail, weighted
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.neighbours import records_to_lists, links
from tastekin.operators.similarity import COSINE, JACCARD, find_overlapping_pairs
from tastekin.operators.weighted import AllRatersPredictor, NearestNeighbours
from tastekin.scaling import products
from tastekin.sources import scratch
from tastekin.sources.store import Store
from tests.support import assert_same_rows, create_ratings_df

CIRCLES = 10
MEMBERS = 20
MOVIES = 40
BULK_ACCOUNT = 1000


@pytest.fixture(scope="module")
def matrix(spark):
    """Build communities of users who share eight movies, plus one account that rated all movies."""
    rng = random.Random(1)
    pairs = [(BULK_ACCOUNT, movie) for movie in range(CIRCLES * MOVIES)]
    for user in range(CIRCLES * MEMBERS):
        rated_movies = [*range(MOVIES - 8, MOVIES), *rng.sample(range(MOVIES - 8), 3)]
        pairs += [(user, movie * CIRCLES + user % CIRCLES) for movie in rated_movies]
    ratings = {pair: float(rng.randint(1, 5)) for pair in pairs}
    return RatingMatrix.of(create_ratings_df(spark.newSession(), ratings))


@pytest.fixture(scope="module")
def model(matrix):
    return NearestNeighbours.fit(matrix, 10)


@pytest.fixture
def set_piece_size(matrix):
    yield lambda size: matrix.spark.conf.set("spark.tastekin.piece_size", size)
    matrix.spark.conf.unset("spark.tastekin.piece_size")


def capture_results(monkeypatch, module, function_name):
    """Patch a function and return a list that collects the return value of each call."""
    results = []
    original = getattr(module, function_name)

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, function_name, spy)
    return results


def count_stripe_entries(stripe_dfs):
    return sum(df.agg(F.sum(F.size("ids"))).first()[0] or 0 for df in stripe_dfs)


def test_grouped_rows_share_shuffled_packs(matrix, set_piece_size, monkeypatch):
    expected = find_overlapping_pairs(matrix, COSINE).collect()
    set_piece_size(2500)
    stripe_dfs = capture_results(monkeypatch, products, "stripes")
    assert_same_rows(find_overlapping_pairs(matrix, COSINE), expected)
    assert count_stripe_entries(stripe_dfs) < matrix.summary.meetings / 4


@pytest.fixture
def tables_on_disk(tmp_path, monkeypatch):
    """Return a function that lists the labels of the test's intermediate tables now on disk."""
    monkeypatch.setattr(scratch, "_checkpoint_root", lambda _: str(tmp_path))
    return lambda: [
        path.parent.name.rpartition("-")[0] for path in tmp_path.rglob("_SUCCESS")
    ]


def create_constant_ratings_df(spark):
    columns = "id AS rating_id", "id % 2 AS user_id", "id AS movie_id", "3D AS rating"
    return spark.range(12).selectExpr(*columns)


def find_leftover_shuffle_files(spark, action):
    """Run ``action`` and return the shuffle files it leaves behind.

    Shuffle IDs are sequential, so the IDs allocated before and after identify its shuffles.
    Cleanup is asynchronous, so poll until the files are gone or the timeout expires.
    """

    def next_shuffle_id():
        return spark.sparkContext._jsc.sc().newShuffleId()

    def list_shuffle_files():
        paths = (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        )
        return [
            path for path in paths if start_id < int(path.name.split("_")[1]) < end_id
        ]

    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = list(disk_manager.localDirsString())
    start_id = next_shuffle_id()
    action()
    end_id = next_shuffle_id()
    deadline = time.monotonic() + 20
    while list_shuffle_files() and time.monotonic() < deadline:
        time.sleep(0.1)
    return list_shuffle_files()


def test_scoring_a_predictor_leaves_no_shuffle_files(matrix):
    errors_df = holdout.errors(AllRatersPredictor(matrix, COSINE), matrix.cells)
    original_conf = matrix.spark.conf.getAll
    assert not find_leftover_shuffle_files(
        matrix.spark, lambda: scratch.materialize(errors_df, "errors")
    )
    assert matrix.spark.conf.getAll == original_conf


def test_saving_a_sharded_table_leaves_no_shuffle_files(matrix):
    def save():
        store.replace("cells", matrix.cells, key=["user_id"], size=1_000_000)

    store = Store(matrix.spark, None)
    assert not find_leftover_shuffle_files(matrix.spark, save)
    assert store.read("cells").count() == matrix.summary.ratings


@pytest.mark.parametrize("measure", [COSINE, JACCARD], ids=["cosine", "jaccard"])
def test_piece_size_is_bounded_for_bulk_account(spark, measure, monkeypatch):
    ratings = {(BULK_ACCOUNT, movie): 1.0 + movie % 5 for movie in range(600)}
    ratings |= {
        (user, m): 1.0 + (user + m) % 5 for user in range(1, 30) for m in (0, user)
    }
    skewed_matrix = RatingMatrix.of(create_ratings_df(spark.newSession(), ratings))
    queries_df = skewed_matrix.cells.filter("movie_id < 2").select(
        "user_id", "movie_id"
    )
    expected = AllRatersPredictor(skewed_matrix, measure).predict(queries_df).collect()
    skewed_matrix.spark.conf.set("spark.tastekin.piece_size", 200)
    skewed_matrix.spark.conf.set("spark.tastekin.hot_key_size", 20)
    piece_dfs = capture_results(monkeypatch, products, "deal")
    assert_same_rows(
        AllRatersPredictor(skewed_matrix, measure).predict(queries_df), expected
    )
    sizes_df = (
        piece_dfs[0].groupBy("row", "piece").agg(F.sum(F.size("ids")).alias("entries"))
    )
    assert sizes_df.agg(F.max("entries")).first()[0] <= 200


def test_batched_pool_search_returns_one_list_per_query_user(model, monkeypatch):
    monkeypatch.setattr(long_tail, "SMALLEST_WAVE", 0)
    vectors_df = long_tail.get_non_bulk_vectors(model.matrix)
    queries_df = vectors_df.withColumn("pool", F.expr("explode(sequence(0L, 10))"))
    candidates_df = vectors_df.withColumn("pool", F.col("id") % 11)
    records_df = long_tail.search_in_pools(
        model.matrix, queries_df, candidates_df, model.k
    )
    assert records_df.count() == vectors_df.count()
    assert_same_rows(
        links(records_to_lists(model.matrix, records_df, model.k)), links(model.lists)
    )


def test_dense_catalogue_prediction_avoids_per_query_list_join(
    tight_spark, monkeypatch
):
    dense_ratings = np.random.default_rng(3).integers(0, 6, (60, 15)).astype(float)
    ratings_df = create_ratings_df(
        tight_spark, {pair: r for pair, r in np.ndenumerate(dense_ratings) if r}
    )
    neighbours_df = tight_spark.range(55).selectExpr(
        "id AS user_id",
        "array(id + 1, id + 3, id + 9) AS ids",
        "array(0.5D, 0.2D, -0.1D) scores",
    )
    dense_model = NearestNeighbours(RatingMatrix.of(ratings_df), neighbours_df, 3)
    queries_df = tight_spark.range(62 * 17).selectExpr(
        "id % 62 AS user_id", "id % 17 - 1 AS movie_id"
    )
    expected = dense_model.predict(queries_df).collect()
    monkeypatch.setattr(weighted, "TILES_FROM", 0)
    join_results = capture_results(monkeypatch, weighted, "tallies")
    assert_same_rows(dense_model.predict(queries_df), expected)
    assert not join_results
