"""Building blocks for the jobs' reference SQL, in the DuckDB dialect. Spark never runs these.

Each function takes relations, as table names or subqueries, and returns a subquery. The queries
express the maths directly, without optimisation, e.g. by ranking every user against every other.
"""

STRIP_TEMPLATE = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
PARSE_INTEGER_TEMPLATE = r"try_cast(regexp_extract({}, '^[+-]?[0-9]+$') AS BIGINT)"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PARSE_NUMBER_TEMPLATE = (
    f"try_cast(regexp_extract({{}}, '{_DECIMAL_PATTERN}') AS DOUBLE)"
)
RATING_IN_RANGE = "rating BETWEEN 1 AND 5 AND NOT isnan(rating)"
DEVIATION_EXPR = """
CASE WHEN rating > mean THEN (rating - mean) / (5 - mean)
     WHEN rating < mean THEN (rating - mean) / (mean - 1) ELSE 0 END"""
PREDICTION_EXPR = (
    "mean + deviation * CASE WHEN deviation > 0 THEN 5 - mean ELSE mean - 1 END"
)


def snap_to_zero(value: str) -> str:
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


def usable(ratings: str) -> str:
    return f"(FROM {ratings} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {RATING_IN_RANGE})"


def get_latest_ratings(ratings: str, order_by: str = "rating_id") -> str:
    return f"""(FROM {ratings}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY {order_by} DESC) = 1)"""


TRAIN = usable("train_ratings")
TEST = usable("test_ratings")
LATEST_TRAIN = get_latest_ratings(TRAIN)
VALID_EVENTS = f"""(FROM rating_feed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
AND rated_at IS NOT NULL AND (rating = 0 OR {RATING_IN_RANGE}))"""
LATEST_EVENTS = get_latest_ratings(VALID_EVENTS, "(rated_at, event_id)")
MERGED_RATINGS = f"""(
SELECT user_id, movie_id, coalesce(e.rating, s.rating) AS rating,
       CASE WHEN e.rating IS NULL THEN 'kept'
            WHEN s.rating IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM {LATEST_TRAIN} s FULL JOIN {LATEST_EVENTS} e USING (user_id, movie_id)
WHERE coalesce(e.rating, s.rating) <> 0)"""


def parse_lines(lines: str, separator: str) -> str:
    user, movie, rating = (
        STRIP_TEMPLATE.format(f"string_split(line, {separator})[{n}]")
        for n in (1, 2, 3)
    )
    return f"""(
SELECT *, {PARSE_INTEGER_TEMPLATE.format(user)} AS user_id, {PARSE_INTEGER_TEMPLATE.format(movie)} AS movie_id,
       {PARSE_NUMBER_TEMPLATE.format(rating)} AS rating,
       CASE WHEN user_id IS NULL THEN 'skipped'
            WHEN movie_id IS NOT NULL AND {RATING_IN_RANGE} THEN 'accepted' ELSE 'rejected' END AS status
FROM {lines})"""


LISTED_LINES = parse_lines(
    "rating_lines LEFT JOIN rating_files USING (file_id)",
    "coalesce(nullif(field_sep, ''), chr(9))",
)
STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (status = '{status}') AS {status}"
    for status in ("accepted", "skipped", "rejected")
)


def select_file_ratings(*datasets: str) -> str:
    lines = parse_lines("rating_lines", "chr(9)")
    return f"(FROM {lines} WHERE status = 'accepted' AND dataset IN {list(datasets)})"


_UNQUOTED_FIELD = STRIP_TEMPLATE.format("""replace(field[2:-2], '""', '"')""")
PARSED_SHEET = f"""(
SELECT line_id, {PARSE_INTEGER_TEMPLATE.format("fields[1]")} AS movie_id, fields[2] AS title,
       {PARSE_NUMBER_TEMPLATE.format("fields[3]")} AS rating
FROM (SELECT line_id,
             regexp_extract_all(line || ',', '(\\s*"(?:[^"]|"")*"\\s*|[^,]*),', 1)
                 .list_transform(lambda field: {STRIP_TEMPLATE.format("field")})
                 .list_transform(lambda field: if(field[1] = '"', {_UNQUOTED_FIELD}, field)) AS fields
      FROM personal_lines))"""
SHEET_RATINGS = usable(
    f"(SELECT line_id, 944::BIGINT AS user_id, movie_id, rating FROM {PARSED_SHEET})"
)
SHEET_TITLES = f"""(
SELECT movie_id, arg_max(title, line_id) AS title
FROM {PARSED_SHEET} WHERE movie_id IS NOT NULL AND title <> '' GROUP BY movie_id)"""
AUGMENTED_RATINGS = f"""(
SELECT 'data' AS source, line_id, user_id, movie_id, rating FROM {select_file_ratings("train", "test")}
UNION ALL SELECT 'personal', * FROM {SHEET_RATINGS})"""


def deviations(ratings: str) -> str:
    """Add the per-user ``mean`` and ``norm`` and the per-rating ``dev`` and ``weight`` columns."""
    return f"""(
SELECT *, sqrt(sum(dev * dev) OVER (PARTITION BY user_id)) AS norm,
       CASE WHEN norm > 0 THEN dev / norm ELSE 0 END AS weight
FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS mean, {DEVIATION_EXPR} AS dev FROM {ratings}))"""


def compute_movie_deviations(ratings: str) -> str:
    return f"""(
SELECT movie_id, count(*) AS ratings, {snap_to_zero("avg(dev)")} AS d
FROM {deviations(ratings)} GROUP BY movie_id)"""


def similarities(ratings: str) -> str:
    """Compute cosine and Jaccard similarity for all ordered user pairs with a movie in common.

    Self-pairs are included.
    """
    return f"""(
WITH cells AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {deviations(ratings)})
SELECT a.user_id, b.user_id AS other_id, count(*) AS common,
       {snap_to_zero("sum(a.weight * b.weight)")} AS cosine,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM cells a JOIN cells b USING (movie_id) GROUP BY a.user_id, b.user_id, a.size, b.size)"""


def neighbours(ratings: str, k: int, measure: str = "cosine") -> str:
    """Select each user's top k of all other users, then drop those with zero similarity."""
    return f"""(
WITH people AS (SELECT DISTINCT user_id FROM {ratings})
FROM (SELECT a.user_id, b.user_id AS neighbour_id,
             row_number() OVER (
                 PARTITION BY a.user_id ORDER BY round(coalesce({measure}, 0), 9) DESC, b.user_id
             )::INT AS rank,
             coalesce({measure}, 0) AS similarity
      FROM people a JOIN people b ON a.user_id <> b.user_id
      LEFT JOIN {similarities(ratings)} s ON s.user_id = a.user_id AND s.other_id = b.user_id)
WHERE rank <= {k} AND similarity <> 0)"""


def find_positive_neighbours(ratings: str, measure: str = "cosine") -> str:
    return f"(FROM {neighbours(ratings, 10, measure)} WHERE similarity > 0)"


def find_similar_movies(ratings: str) -> str:
    return f"""(
WITH cells AS (SELECT *, sqrt(sum(dev * dev) OVER (PARTITION BY movie_id)) AS length
               FROM {deviations(ratings)})
SELECT movie_id, other_id,
       row_number() OVER (PARTITION BY movie_id
                          ORDER BY round(similarity, 9) DESC, other_id)::INT AS rank,
       common, similarity
FROM (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS common,
             sum(a.dev * b.dev) / nullif(max(a.length * b.length), 0) AS similarity
      FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL)
WHERE common >= 3 AND similarity >= 1e-9 QUALIFY rank <= 10)"""


def votes(ratings: str, weights: str) -> str:
    return f"""(
SELECT w.*, movie_id, dev
FROM {weights} w JOIN {deviations(ratings)} r ON r.user_id = w.neighbour_id)"""


def predict_from_deviations(
    ratings: str, pairs: str, deviation_lookup: str, key: str
) -> str:
    """Predict each pair's rating from ``d`` in ``deviation_lookup``, joined on ``key``."""
    return f"""(
SELECT * EXCLUDE (mean), {PREDICTION_EXPR} AS prediction
FROM (SELECT p.*, {snap_to_zero("coalesce(d, 0)")} AS deviation,
             coalesce(own_mean, (SELECT avg(rating) FROM {ratings})) AS mean
      FROM {pairs} p
      LEFT JOIN (SELECT user_id, avg(rating) AS own_mean FROM {ratings} GROUP BY 1) USING (user_id)
      LEFT JOIN {deviation_lookup} USING ({key})))"""


def baseline(ratings: str, pairs: str) -> str:
    return predict_from_deviations(
        ratings, pairs, compute_movie_deviations(ratings), "movie_id"
    )


def predict_weighted(ratings: str, pairs: str, weights: str) -> str:
    weighted_deviations = f"""(
SELECT user_id, movie_id, sum(similarity * dev) / nullif(sum(abs(similarity)), 0) AS d
FROM {votes(ratings, weights)} GROUP BY ALL)"""
    return predict_from_deviations(
        ratings, pairs, weighted_deviations, "user_id, movie_id"
    )


def predict_all_raters(ratings: str, pairs: str, measure: str) -> str:
    weights = f"""(
SELECT user_id, other_id AS neighbour_id, {measure} AS similarity FROM {similarities(ratings)})"""
    return predict_weighted(ratings, pairs, weights)


def knn(ratings: str, pairs: str, k: int = 300) -> str:
    return predict_weighted(ratings, pairs, neighbours(ratings, k))


def means(ratings: str, pairs: str) -> str:
    """Add the global, user and movie mean ratings to each pair."""
    return f"""(
SELECT p.*, overall AS global_mean,
       coalesce(of_user, overall) AS user_mean, coalesce(of_movie, overall) AS movie_mean
FROM {pairs} p LEFT JOIN (SELECT avg(rating) AS overall FROM {ratings}) ON true
LEFT JOIN (SELECT user_id, avg(rating) AS of_user FROM {ratings} GROUP BY ALL) USING (user_id)
LEFT JOIN (SELECT movie_id, avg(rating) AS of_movie FROM {ratings} GROUP BY 1) USING (movie_id))"""


def build_predictor_queries(pairs: str) -> dict[str, str]:
    """Map each predictor name to a query that adds its ``prediction`` to the pairs."""
    mean_queries = {
        name: f"(SELECT *, {name}_mean AS prediction FROM {means(TRAIN, pairs)})"
        for name in ("global", "user", "movie")
    }
    return mean_queries | {
        "baseline": baseline(TRAIN, pairs),
        "uniform": baseline(LATEST_TRAIN, pairs),
        "cosine": predict_all_raters(LATEST_TRAIN, pairs, "cosine"),
        "jaccard": predict_all_raters(LATEST_TRAIN, pairs, "jaccard"),
        "knn": knn(LATEST_TRAIN, pairs),
    }


def sweep_neighbourhood_sizes(ratings: str, test: str, measure: str = "cosine") -> str:
    """Compute the MAE and coverage at nine neighbourhood sizes."""
    k_values = "(SELECT unnest([10, 30, 50, 100, 200, 300, 400, 800, 943]) AS k)"
    weighted_deviations = f"""(
SELECT k, user_id, movie_id, sum(similarity * dev) / sum(abs(similarity)) AS d
FROM {votes(ratings, neighbours(ratings, 943, measure))} SEMI JOIN {test} USING (user_id, movie_id)
JOIN {k_values} ON rank <= k GROUP BY ALL)"""
    key = "k, user_id, movie_id"
    return f"""(
WITH shifts AS {weighted_deviations}
SELECT k, avg(abs(prediction - rating)) AS mae, count(d) AS supported
FROM {k_values} LEFT JOIN {predict_from_deviations(ratings, f"(FROM {test}, {k_values})", "shifts", key)} USING (k)
LEFT JOIN shifts USING ({key}) GROUP BY k)"""


def find_unrated_pairs(ratings: str, users: str | None = None) -> str:
    """Pair each of ``users`` (default: all) with every movie in ``ratings`` they have not rated."""
    return f"""(
FROM (FROM (SELECT DISTINCT user_id FROM {users or ratings}),
           (SELECT DISTINCT movie_id FROM {ratings}))
ANTI JOIN {ratings} USING (user_id, movie_id))"""


def select_top_movies(predictions: str, n: int | str = 3) -> str:
    return f"""(
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY round(prediction, 9) DESC, movie_id)::INT AS rank,
       movie_id, prediction
FROM {predictions} QUALIFY rank <= {n})"""


def recommend_movies(ratings: str, n: int | str = 3, users: str | None = None) -> str:
    return select_top_movies(knn(ratings, find_unrated_pairs(ratings, users)), n)


def answer_recommendation_requests(predictions: str) -> str:
    """Select the top movies per request, given predictions for all of its user's candidates."""
    max_list_size = "(SELECT max(coalesce(list_size, 3)) FROM recommendation_requests)"
    return f"""(
SELECT request_id, rank, r.user_id, movie_id, prediction
FROM recommendation_requests r JOIN {select_top_movies(predictions, max_list_size)} l
  ON l.user_id IS NOT DISTINCT FROM r.user_id AND rank <= coalesce(list_size, 3))"""


REQUESTED_CANDIDATES = find_unrated_pairs(LATEST_TRAIN, "recommendation_requests")
