"""End-to-end job tests on eight synthetic ratings with hand-computed results. Every user's mean is 3."""

from datetime import UTC, datetime
from math import sqrt

import pytest
from tastekin.plans import prediction
from tests.support import add_rows, assert_same_rows

RATINGS_BY_USER = {
    1: {10: 5, 20: 1},
    2: {10: 5, 20: 1, 30: 4, 40: 2},
    3: {10: 1, 30: 5},
}
MONDAY, TUESDAY = (datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2))
# Users 2 and 3 have normalized deviations of 1/2 and 1 on movie 30. Their cosine similarities with
# user 1 are sqrt(4/5) and -1/2, and their Jaccard similarities are 1/2 and 1/3.
EXPECTED_COSINE_PREDICTION = 3 + 2 * (sqrt(0.8) / 2 - 1 / 2) / (sqrt(0.8) + 1 / 2)
EXPECTED_JACCARD_PREDICTION = 3 + 2 * (1 / 4 + 1 / 3) / (1 / 2 + 1 / 3)


@pytest.fixture
def folder(tmp_path):
    ratings = [
        (user, *rating)
        for user, user_ratings in RATINGS_BY_USER.items()
        for rating in user_ratings.items()
    ]
    return add_rows(
        tmp_path,
        train_ratings=[(index, *rating) for index, rating in enumerate(ratings)],
        test_ratings=[(0, 1, 30, 4), (1, 1, 40, 3), (2, 9, 10, 5)],
        rating_feed=[(0, 1, 20, 0, MONDAY, MONDAY)],
        prediction_requests=[
            (0, 1, 20, MONDAY),
            (1, 1, 20, TUESDAY),
            (2, 9, None, TUESDAY),
        ],
        recommendation_requests=[(0, 1, 2)],
    )


def test_rating_deletion_affects_only_later_requests(spark, folder):
    expected = [
        (0, 3, 2, 3, 2, 1),
        (1, 23 / 7, 1, 5, 1, 1),
        (2, 23 / 7, 0, 23 / 7, 0, 23 / 7),
    ]
    assert_same_rows(prediction.point_in_time_averages(spark, folder), expected)
