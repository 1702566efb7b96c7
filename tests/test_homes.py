"""Tests for grouping rows that have many keys in common, on synthetic ratings."""

import random
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.similarity import JACCARD, find_overlapping_pairs
from tastekin.scaling import homes
from tests.support import assert_same_rows, create_ratings_df

NUM_COMMUNITIES = 12


def generate_community_ratings(spark, users_per_community):
    """Build a matrix where each user rates 12 of their community's 30 movies, so favourites differ."""
    rng = random.Random(0)
    ratings = {
        (user, movie * NUM_COMMUNITIES + user % NUM_COMMUNITIES): float(
            rng.randint(1, 5)
        )
        for user in range(NUM_COMMUNITIES * users_per_community)
        for movie in rng.sample(range(30), 12)
    }
    return RatingMatrix.of(create_ratings_df(spark.newSession(), ratings))


def test_row_grouping_does_not_change_similarities(spark, monkeypatch):
    matrix = generate_community_ratings(spark, 15)
    expected = find_overlapping_pairs(matrix, JACCARD).collect()
    monkeypatch.setattr(homes, "HOMES_FROM", 0)
    matrix.spark.conf.set("spark.tastekin.piece_size", 500)
    assert_same_rows(find_overlapping_pairs(matrix, JACCARD), expected)


def test_few_rows_join_packs_without_extra_shuffle(spark, capsys):
    ratings = {(user, movie): 3.0 for user in range(3) for movie in range(40)}
    matrix = RatingMatrix.of(create_ratings_df(spark.newSession(), ratings))
    matrix.spark.conf.set("spark.tastekin.piece_size", 100)
    pairs_df = find_overlapping_pairs(matrix, JACCARD)
    pairs_df.explain()
    plan = capsys.readouterr().out.splitlines()
    assert sum("Exchange" in line and "pack#" in line for line in plan) == 2
    assert_same_rows(pairs_df, [(0, 1, 40, 1.0), (0, 2, 40, 1.0), (1, 2, 40, 1.0)])
