"""Incrementally maintained means and baselines, derived from the ratings ledger in the same store.

Each model has an initializer that fits it on the ledger, and an ``update_`` function that applies
the ledger's latest ``changes`` to only the affected shards. The caller commits, so the ledger and
the model are updated together.

Changing a user's mean changes all of their deviations, so a movie's stored deviation sum includes
only the terms of regular users, who have few ratings. Ratings from bulk accounts are stored
separately and added at read time. An event from a bulk account therefore updates one row instead
of one per movie.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import snap_to_zero
from tastekin.operators.baseline import normalize_ratings
from tastekin.operators.feed import WITHDRAWN, current_ratings, with_changes
from tastekin.operators.ratings import RATING_KEY
from tastekin.session import Limits, run_concurrently
from tastekin.sources.scratch import materialize
from tastekin.sources.store import Store

USERS = "users"
MOVIES = "movies"
TERMS = "terms"
BULK_RATINGS = "bulk_ratings"
# Store sums as decimals so that rounding errors do not accumulate across updates.
_EXACT_DECIMAL_TYPE = "DECIMAL(27, 15)"


def start_user_means(store: Store) -> None:
    """Store each user's rating count (``ratings``), rating sum (``stars``) and ``bulk`` flag.

    Once a user's rating count exceeds the pack size, they remain a bulk account permanently.
    """
    rows = current_ratings(store).selectExpr(
        "user_id", "1", f"CAST(rating AS {_EXACT_DECIMAL_TYPE})", "false"
    )
    store.replace(USERS, _aggregate_user_totals(rows), key=["user_id"])


def update_user_means(store: Store, changes: DataFrame) -> DataFrame:
    """Apply the changes to the affected users' totals, then upsert and return the new totals."""
    deltas = changes.selectExpr(
        "user_id",
        f"int(rating <> {WITHDRAWN}) - int(replaced <> {WITHDRAWN})",
        f"CAST(rating AS {_EXACT_DECIMAL_TYPE}) - CAST(replaced AS {_EXACT_DECIMAL_TYPE})",
        "false",
    )
    totals = _aggregate_user_totals(store.matching(USERS, changes).union(deltas))
    return store.upsert(USERS, totals.withColumn("deleted", F.col("ratings") == 0))


def user_means(store: Store) -> DataFrame:
    """Return each user's rating count (``ratings``) and ``mean``."""
    return _compute_user_means(store.read(USERS))


def initialize_baseline(store: Store) -> None:
    """Store user totals, regular users' deviation terms and their per-movie sums, and bulk ratings."""
    start_user_means(store)
    ratings = current_ratings(store).select(*RATING_KEY, "rating")
    users = store.read(USERS)
    terms = store.replace(
        TERMS,
        _compute_deviation_terms(ratings, users.filter("NOT bulk")),
        key=["user_id"],
    )
    bulk_ratings = ratings.join(users.filter("bulk"), "user_id", "left_semi")
    run_concurrently(
        store.spark,
        partial(store.replace, BULK_RATINGS, bulk_ratings, key=RATING_KEY),
        partial(
            store.replace,
            MOVIES,
            _aggregate_movie_totals(_apply_sign(terms, 1)),
            key=["movie_id"],
        ),
    )


def update_baseline(store: Store, changes: DataFrame) -> None:
    """Subtract the changed users' old terms from the per-movie sums and add their new terms."""
    users, old_terms = run_concurrently(
        store.spark,
        lambda: update_user_means(store, changes),
        lambda: materialize(store.matching(TERMS, changes), "terms"),
    )
    ratings = with_changes(old_terms, changes)
    new_terms = _compute_deviation_terms(
        ratings.filter("NOT deleted"), users.filter("NOT bulk AND NOT deleted")
    )
    bulk_ratings = ratings.join(users.filter("bulk"), "user_id", "left_semi")
    deltas = materialize(
        _aggregate_movie_totals(
            _apply_sign(new_terms, 1).union(_apply_sign(old_terms, -1))
        ),
        "moves",
    )
    movies = _aggregate_movie_totals(store.matching(MOVIES, deltas).union(deltas))
    terms = new_terms.selectExpr("*", "false AS deleted").union(
        old_terms.selectExpr("*", "true")
    )
    run_concurrently(
        store.spark,
        partial(store.upsert, TERMS, terms),
        partial(store.upsert, BULK_RATINGS, bulk_ratings),
        partial(
            store.upsert, MOVIES, movies.withColumn("deleted", F.col("ratings") == 0)
        ),
    )


def read_movie_deviations(store: Store) -> DataFrame:
    """Return each movie's rating count (``ratings``) and mean ``deviation``."""
    bulk_terms = _compute_deviation_terms(
        store.read(BULK_RATINGS), store.read(USERS).filter("bulk")
    )
    totals = _aggregate_movie_totals(
        store.read(MOVIES).union(_apply_sign(bulk_terms, 1))
    )
    deviation = snap_to_zero(F.expr("double(devs) / ratings")).alias("deviation")
    return totals.select("movie_id", "ratings", deviation)


def _compute_user_means(users: DataFrame) -> DataFrame:
    return users.selectExpr("user_id", "ratings", "double(stars / ratings) AS mean")


def _compute_deviation_terms(ratings: DataFrame, users: DataFrame) -> DataFrame:
    normalized = normalize_ratings(ratings, _compute_user_means(users))
    return normalized.selectExpr(
        *RATING_KEY, "rating", f"CAST(dev AS {_EXACT_DECIMAL_TYPE}) AS dev"
    )


def _apply_sign(terms: DataFrame, sign: int) -> DataFrame:
    return terms.selectExpr(
        "movie_id", f"{sign}L", f"CAST({sign} * dev AS {_EXACT_DECIMAL_TYPE})"
    )


def _aggregate_movie_totals(partial_totals: DataFrame) -> DataFrame:
    by_movie = partial_totals.toDF("movie_id", "ratings", "devs").groupBy("movie_id")
    return by_movie.agg(
        F.sum("ratings").alias("ratings"),
        F.sum("devs").cast(_EXACT_DECIMAL_TYPE).alias("devs"),
    )


def _aggregate_user_totals(partial_totals: DataFrame) -> DataFrame:
    by_user = partial_totals.toDF("user_id", "ratings", "stars", "bulk").groupBy(
        "user_id"
    )
    return by_user.agg(
        F.sum("ratings").alias("ratings"),
        F.sum("stars").cast(_EXACT_DECIMAL_TYPE).alias("stars"),
        F.expr(
            f"any(bulk) OR sum(ratings) > {Limits.of(partial_totals.sparkSession).pack_size} AS bulk"
        ),
    )
