"""Small edge-case datasets. All data, including the malformed lines, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

NAN = float("nan")
BULK = 7
SECOND_BULK = 8
CONTRARIAN = 9
ALL_FIVE = 10
ALL_ONE = 11
LONER = 12
RATING_VALUES = [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0, 5.0]


def generate_edge_case_ratings(seed=0, users=60, movies=70):
    """Generate ``{(user, movie): rating}`` with hot movies, bulk and duplicate users, and extreme ids."""
    rng = random.Random(seed)
    catalogue = [*range(3, movies), -5, 2**40, 2**63 - 1]
    ratings = {}
    for user in [
        1,
        2,
        864,
        886,
        0,
        -3,
        -(2**63),
        2**63 - 1,
        *range(100, 100 + users - 20),
    ]:
        for movie in rng.sample(catalogue, rng.randint(1, 9)):
            ratings[user, movie] = rng.choice(RATING_VALUES)
        ratings[user, 1] = rng.choice([5.0] * 9 + [2.0])
        if rng.random() < 0.5:
            ratings[user, 2] = rng.choice(RATING_VALUES)
    ratings |= {
        (BULK, movie): rng.choice(RATING_VALUES) for movie in [1, 2, *catalogue[1:]]
    }
    ratings |= {
        (SECOND_BULK, movie): rng.choice(RATING_VALUES[:7]) for movie in catalogue[::2]
    }
    ratings |= {(CONTRARIAN, 1): 1.0, (CONTRARIAN, 500): 5.0, (LONER, 501): 3.0}
    ratings |= {(ALL_FIVE, movie): 5.0 for movie in (1, 3, 4)}
    ratings |= {(ALL_ONE, movie): 1.0 for movie in (2, 5)}
    for duplicate_user in range(20, 27):
        ratings |= {
            (duplicate_user, 1): 5.0,
            (duplicate_user, 6): 2.0,
            (duplicate_user, 600 + duplicate_user % 2): 3.0,
        }
    return ratings


def generate_edge_case_tables(seed=0):
    """Generate rows for all input tables, with nulls, duplicates, out-of-range values and unknown ids."""
    rng = random.Random(seed)
    ratings = generate_edge_case_ratings(seed)
    users = [*sorted({user for user, _ in ratings}), BULK, BULK, 5000, 5001, None]
    movies = [*sorted({movie for _, movie in ratings}), *[1, 2] * 9, 9000, None]

    def random_pair():
        return rng.choice(users), rng.choice(movies)

    def random_rating():
        return rng.choice([*RATING_VALUES * 3, None, NAN, 0.0, 0.5, 5.5, -1.0])

    def add_ids_and_timestamps(rows):
        months = [datetime(2023, month, 1, tzinfo=UTC) for month in (1, 2, 3, 7)]
        timestamps = [
            None,
            *months,
            *(month - timedelta(seconds=1) for month in months),
        ]
        return [
            (row_id, *row, rng.choice(timestamps))
            for row_id, row in enumerate(rows, -20)
        ]

    train = [(*pair, random_rating()) for pair in rng.sample(sorted(ratings), 40)]
    train += [(*pair, rating) for pair, rating in ratings.items()]
    train += [
        (None, 1, 4.0),
        (1, None, 4.0),
        (5000, 1, NAN),
        (5000, 9000, 99.0),
        (1, 1, None),
    ]
    test = [(*random_pair(), random_rating()) for _ in range(250)]
    test += test[:10]
    query_pairs = [random_pair() for _ in range(150)] + [
        (1, 1),
        (CONTRARIAN, 2),
        (None, None),
    ]
    return {
        "train_ratings": add_ids_and_timestamps(train),
        "test_ratings": add_ids_and_timestamps(test),
        "dense_train_ratings": [(row_id, *row) for row_id, row in enumerate(train)],
        "dense_test_ratings": [(row_id, *row) for row_id, row in enumerate(test)],
        "movies": [
            (movie, rng.choice([None, "", f" Film, {movie} 🎞 "]))
            for movie in range(-5, 80, 2)
        ],
        "similarity_requests": [
            (request_id, user, rng.choice([user, *users]))
            for request_id, user in enumerate([*users * 3, 20, 21])
        ]
        + [
            (-1, BULK, BULK),
            (-2, BULK, SECOND_BULK),
            (-3, ALL_FIVE, ALL_FIVE),
            (-4, 20, 21),
        ],
        "recommendation_requests": [
            (request_id, user, rng.choice([None, -1, 0, 1, 3, 10]))
            for request_id, user in enumerate(users * 2)
        ]
        + [(-1, None, 4), (-2, 5000, 2), (-3, 1, 2**31 - 1)],
        **_generate_streaming_tables(
            rng,
            query_pairs + query_pairs[:20],
            [*rng.sample(sorted(ratings), 60)],
            random_rating,
        ),
        **_generate_text_tables(rng, train, test),
    }


def _generate_streaming_tables(rng, query_pairs, rated_pairs, random_rating):
    # Timestamps span a daylight saving transition in the test session's time zone.
    def random_timestamp():
        return datetime(2024, 4, 5, tzinfo=UTC) + timedelta(hours=12 * rng.randrange(6))

    events = []
    new_user_pairs = [(user, movie) for user in (5000, 5001) for movie in (1, 4, 9)]
    for pair in [*query_pairs, *rated_pairs * 2, *new_user_pairs]:
        event_time = random_timestamp()
        delay = timedelta(hours=rng.choice([-1, 0, 48]), seconds=rng.randrange(2))
        rating = rng.choice([random_rating(), random_rating(), random_rating(), 0.0])
        events.append(
            (
                len(events),
                *pair,
                rating,
                rng.choice([event_time] * 19 + [None]),
                event_time + delay,
            )
        )
    events.append(
        (-1, LONER, 501, 0.0, datetime(2024, 5, 1, tzinfo=UTC), random_timestamp())
    )
    return {
        "rating_feed": rng.sample(events + events[::7], len(events + events[::7])),
        "prediction_requests": [
            (request_id, *pair, random_timestamp())
            for request_id, pair in enumerate(query_pairs)
        ],
    }


def _generate_text_tables(rng, train, test):
    line_formats = [
        "{}\t{}\t{}",
        "{}\t{}\t{}\t1700000000\r",
        " {} \t {} \t {} \t\t",
        "{}\t{}\r\t{}e0",
    ]
    malformed = [
        "",
        "user\titem\trating",
        "# resumed",
        "3",
        "3\t4",
        "3\tx\t4",
        "3.0\t4\t4",
        "3 4 4",
    ]
    malformed += [
        "\ufeff3\t4\t4",
        "\xa03\t4\t4",
        f"3\t{2**63}\t4",
        "3\t4\t4d",
        "+003\t04\t4.",
    ]
    lines = [(1, "train", line) for line in malformed[8:] + malformed]
    lines += [
        (rng.choice([1, 2]), "train", rng.choice(line_formats).format(*row))
        for row in train
    ]
    lines += [(3, "test", rng.choice(line_formats).format(*row)) for row in test]
    lines += [(4, "extra", "1::2::3"), (4, "extra", "1:2::3")]
    lines += [(5, "Extra", "1|2|.5e1"), (5, "", "x")]
    lines += [(9, "extra", "1\t2\t3"), (6, "train", "1,2,3")]
    csv_lines = ["id,title,rating", "1,First,2", "1,First again,5", '3,"Comma, The",1']
    csv_lines += ["", "4", "?5,Odd,3"]
    csv_lines += [
        ' 6 ," ""Quoted"" one ", 4.5 ,seen',
        "7,Off scale,10",
        "8,Unrated,0",
        "9,,3",
        "6,,",
    ]
    csv_lines += [f"{movie},Film {movie}" for movie in range(10, 60)]
    return {
        "rating_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "rating_files": [
            (1, "a", None, 10),
            (2, "b", "", 10_000),
            (3, "c", "\t", None),
            (4, "d", "::", 1),
            (5, "e", "|", 1),
            (6, "f", ",", 1),
            (7, "g", ";", 0),
        ],
        "personal_lines": list(enumerate(csv_lines)),
    }
