"""Tests for the shuffles and exactness of predictions from a large matrix, on synthetic ratings."""

import random
from typing import NamedTuple

import pytest

from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.similarity import COSINE, JACCARD
from tastekin.operators.weighted import NearestNeighbours
from tastekin.scaling import homes
from tastekin.sources import scratch
from tests.brute_force import BruteForceReference
from tests.support import assert_same_rows, create_df, create_ratings_df

USERS = 200
MOVIES = 400
HIT = 400
SECOND_HIT = 401
INDIFFERENT = 200
_draw = random.Random(0)
_pairs = [
    (user, movie) for user in range(USERS) for movie in _draw.sample(range(MOVIES), 10)
]
_pairs += [(user, HIT) for user in range(70)] + [
    (user, SECOND_HIT) for user in range(50, 110)
]
RATINGS = {pair: float(_draw.randint(1, 5)) for pair in _pairs} | {
    (INDIFFERENT, HIT): 3.0
}
QUERY_PAIRS = [
    (user, movie)
    for user in range(10, 202)
    for movie in (user, _draw.choice([HIT, HIT + 1]))
]
PAIR_SCHEMA = "user_id BIGINT, movie_id BIGINT"


class ShuffleMetrics(NamedTuple):
    types: dict[str, str]
    rows: int
    size: int


def collect_shuffle_metrics(df):
    """Execute a DataFrame and return the metrics of each shuffle in its physical plan."""
    df.collect()
    shuffle_metrics = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            column_types = {
                f.name(): f.dataType().simpleString() for f in node.schema().fields()
            }
            metrics = map(node.metrics().apply, ("shuffleRecordsWritten", "dataSize"))
            shuffle_metrics.append(
                ShuffleMetrics(column_types, *(metric.value() for metric in metrics))
            )
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return shuffle_metrics


def build_matrix(spark, ratings, pack_size=100):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.tastekin.pack_size", pack_size)
    session.conf.set("spark.tastekin.piece_size", 400)
    return RatingMatrix.of(create_ratings_df(session, ratings))


@pytest.fixture(scope="module")
def matrix(spark):
    return build_matrix(spark, RATINGS)


@pytest.fixture
def shuffles(matrix, monkeypatch):
    """Collect the shuffle metrics of every intermediate table that is written."""
    shuffle_metrics = []
    original_write = scratch.write_and_scan

    def spy(df, *args, **kwargs):
        shuffle_metrics.extend(collect_shuffle_metrics(df))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(scratch, "write_and_scan", spy)
    return shuffle_metrics


def assert_sweep_matches_reference(
    matrix, ratings, queries, k_values, measure_name="cosine", measure=COSINE
):
    reference = BruteForceReference(ratings)
    model = NearestNeighbours.fit(matrix, max(k_values), measure=measure)
    neighbours = {
        (u, k): reference.neighbours(u, k, measure_name)
        for u in {u for u, _ in queries}
        for k in k_values
    }
    expected = [
        (u, m, k, reference.predict(u, m, neighbours[u, k]))
        for u, m in queries
        for k in k_values
    ]
    predictions_df = model.predict_at(
        create_df(matrix.spark, queries, PAIR_SCHEMA), k_values
    )
    assert_same_rows(predictions_df.drop("supported"), expected)
    assert model.neighbours.is_pending


def test_individual_rating_rows_are_shuffled_only_twice(matrix, shuffles):
    assert_sweep_matches_reference(matrix, RATINGS, QUERY_PAIRS, [5])
    shuffled_row_count = sum(
        shuffle.rows for shuffle in shuffles if "value" in shuffle.types
    )
    # Queries are partitioned by movie in the same shuffle as the ratings.
    assert 2 * len(RATINGS) <= shuffled_row_count <= 2 * len(RATINGS) + len(QUERY_PAIRS)


@pytest.mark.parametrize("name, measure", [("cosine", COSINE), ("jaccard", JACCARD)])
def test_user_groups_receive_every_pack_of_a_split_movie(
    spark, monkeypatch, name, measure
):
    monkeypatch.setattr(homes, "HOMES_FROM", 0)
    matrix = build_matrix(spark, RATINGS, pack_size=8)
    assert_sweep_matches_reference(
        matrix, RATINGS, QUERY_PAIRS, [190, 1, 20, 20], name, measure
    )


def test_most_popular_movies_skip_shuffle_up_to_size_limit(spark, shuffles):
    assert_sweep_matches_reference(
        build_matrix(spark, RATINGS, pack_size=50), RATINGS, QUERY_PAIRS, [5]
    )
    user_shuffle_rows = max(
        s.rows for s in shuffles if {"vote", "degree"} <= s.types.keys()
    )
    assert user_shuffle_rows == sum(movie != HIT for _, movie in RATINGS)


def test_user_group_without_packs_is_predicted_from_popular_movies(spark):
    matrix = build_matrix(spark, RATINGS, pack_size=50)
    assert_sweep_matches_reference(
        matrix, RATINGS, [(INDIFFERENT, HIT)], [5], "jaccard", JACCARD
    )


def test_ids_are_shuffled_losslessly_as_32_bit_halves(spark, shuffles):
    base_ids = [0, 2**31, 2**32, -(2**32), -50, 2**63 - 50, -(2**63)]
    ids = [base_ids[user % 7] + user // 7 if user < 70 else user for user in range(202)]
    ratings = {(ids[user], movie): rating for (user, movie), rating in RATINGS.items()}
    queries = [(ids[user], movie) for user, movie in QUERY_PAIRS]
    assert_sweep_matches_reference(
        build_matrix(spark, ratings), ratings, queries, [5], "jaccard", JACCARD
    )
    (pack_shuffle,) = (shuffle for shuffle in shuffles if "values" in shuffle.types)
    assert "array<bigint>" not in pack_shuffle.types.values()


def test_sweep_shuffles_deviations_once_and_no_partial_sums(matrix):
    queries_df = create_df(matrix.spark, QUERY_PAIRS, PAIR_SCHEMA)
    predictions_df = NearestNeighbours.fit(matrix, 20).predict_at(
        queries_df, [1, 5, 20]
    )
    base_columns = {"user_id", "movie_id", "_mean"}
    shuffled_columns = [
        name
        for shuffle in collect_shuffle_metrics(predictions_df)
        for name in shuffle.types.keys() - base_columns
    ]
    assert shuffled_columns == ["deviations"]


def test_fitting_on_user_subset_adds_no_query_shuffle(matrix, shuffles):
    queries_df = create_df(matrix.spark, QUERY_PAIRS, PAIR_SCHEMA)
    reference = BruteForceReference(RATINGS)
    predictions_df = NearestNeighbours.fit(
        matrix, 5, queries_df.filter("user_id < 150")
    ).predict(queries_df)
    assert (
        sum({"user_id", "movie_id"} <= shuffle.types.keys() for shuffle in shuffles)
        == 2
    )
    expected = [
        (
            u,
            m,
            (
                reference.means[u]
                if 150 <= u < USERS
                else reference.predict(u, m, reference.neighbours(u, 5))
            ),
        )
        for u, m in QUERY_PAIRS
    ]
    assert_same_rows(predictions_df.drop("deviation"), expected)


def test_queries_with_only_unknown_users_or_movies_fall_back_to_means(matrix):
    assert_sweep_matches_reference(
        matrix, RATINGS, [(999, HIT), (3, 999), (None, None)], [5]
    )
