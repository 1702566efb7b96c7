"""Test how often serving from a saved model shuffles the neighbour lists, on synthetic ratings."""

import numpy as np
import pytest
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.weighted import NearestNeighbours
from tests.support import create_ratings_df


@pytest.fixture(scope="module")
def fitted(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.tastekin.pack_size", 15)
    rng = np.random.default_rng(0)
    dense_ratings = rng.integers(1, 6, (30, 8)) * (
        rng.random((30, 8)) < np.linspace(1, 0.2, 8)
    )
    ratings = {
        pair: float(rating) for pair, rating in np.ndenumerate(dense_ratings) if rating
    }
    return NearestNeighbours.fit(
        RatingMatrix.of(create_ratings_df(session, ratings)), 5
    )


def test_neighbour_lists_are_shuffled_once_for_rare_and_popular_movies(fitted, capsys):
    predictions_df = fitted.predict(fitted.matrix.cells.select("user_id", "movie_id"))
    predictions_df.collect()
    predictions_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0].splitlines()
    assert sum("FileScan" in line and "scores#" in line for line in plan) == 1
