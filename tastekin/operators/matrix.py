"""The sparse user-by-movie rating matrix used by all neighbourhood methods."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastekin.functions.numbers import clip, ratio_or_zero
from tastekin.functions.stars import FIVE_STAR_SCALE, RatingScale
from tastekin.operators.baseline import GroupMeans
from tastekin.operators.ratings import RATING_KEY
from tastekin.scaling.skew import prefilter_by_key
from tastekin.session import run_concurrently
from tastekin.sources.scratch import (
    materialize,
    materialize_with_aggregates,
    materialized,
)

# Cell columns that depend only on the user's own ratings.
CELL_COLUMNS = [*RATING_KEY, "rating", "dev", "weight", "movies"]


@dataclass(frozen=True)
class MatrixSummary:
    """Matrix-level statistics that operators use to decide whether hot keys need handling.

    ``meetings`` is the row count of a self-join on movie: the sum of the squares of ``raters``.
    """

    ratings: int
    users: int
    mean: float | None
    most_movies: int
    most_raters: int
    meetings: float


@dataclass(frozen=True)
class RatingMatrix:
    """Ratings centred on each user's mean, with per-user and per-movie aggregates.

    Attributes:
        cells: one row per user and movie, with the ``rating``, its deviation ``dev``, its
            L2-normalised ``weight``, and the marginal counts ``movies`` and ``raters``.
        users: one row per user, with the number of ``movies``, ``mean`` rating and vector ``norm``.
        movies: one row per movie, with the number of ``raters``.
    """

    cells: DataFrame
    users: DataFrame
    movies: DataFrame
    summary: MatrixSummary
    scale: RatingScale = FIVE_STAR_SCALE

    @classmethod
    def of(
        cls, ratings: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
    ) -> "RatingMatrix":
        """Build the matrix from valid ratings, with at most one row per user and movie."""
        id_cols = (F.col(name).cast("bigint") for name in RATING_KEY)
        with materialized(
            ratings.select(*id_cols, F.col("rating").cast("double")), "ratings"
        ) as typed_ratings:
            return cls._of_table(typed_ratings, scale)

    @classmethod
    def _of_table(cls, ratings: DataFrame, scale: RatingScale) -> "RatingMatrix":
        (users, user_totals), (movies, movie_totals) = run_concurrently(
            ratings.sparkSession,
            lambda: materialize_with_aggregates(
                compute_user_vectors(ratings, scale),
                "users",
                ratings=F.expr("coalesce(sum(movies), 0)"),
                users=F.count("*"),
                mean=F.expr("sum(movies * mean) / sum(movies)"),
                most_movies=F.expr("coalesce(max(movies), 0)"),
            ),
            lambda: materialize_with_aggregates(
                ratings.groupBy("movie_id").agg(F.count("*").alias("raters")),
                "movies",
                most_raters=F.expr("coalesce(max(raters), 0)"),
                meetings=F.expr("coalesce(sum(pow(raters, 2)), 0)"),
            ),
        )
        # Join users last to avoid shuffling weights and keep a user's few distinct values adjacent.
        cells = add_unit_weights(ratings.join(movies, "movie_id"), users, scale)
        cells = materialize(cells.select(*CELL_COLUMNS, "raters"), "cells")
        return cls(
            cells, users, movies, MatrixSummary(**user_totals, **movie_totals), scale
        )

    @property
    def spark(self) -> SparkSession:
        return self.cells.sparkSession

    @property
    def user_means(self) -> GroupMeans:
        return GroupMeans("user_id", self.users, self.summary.mean)

    def part(self, keys_df: DataFrame, key: str) -> "RatingMatrix":
        """Return a matrix for operations that read only the cells matching ``keys_df`` on ``key``.

        If there are few such users or movies, the other cells are filtered out before any shuffle.
        """
        return replace(self, cells=prefilter_by_key(self.cells, keys_df, key))


def compute_user_vectors(
    ratings: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Compute each user's number of ``movies``, ``mean`` rating and ``norm`` of the deviations.

    The norm depends on the mean, but both can be derived from the user's rating histogram, which
    has only a few rows even for the most active user.
    """
    user_window = Window.partitionBy("user_id")
    histogram = ratings.groupBy("user_id", "rating").agg(F.count("*").alias("times"))
    mean = F.sum(F.expr("rating * times")).over(user_window) / F.sum("times").over(
        user_window
    )
    mean = clip(
        mean, F.min("rating").over(user_window), F.max("rating").over(user_window)
    )
    return (
        histogram.withColumn("mean", mean)
        .withColumn("dev", scale.deviation("rating", "mean"))
        .groupBy("user_id")
        .agg(
            F.expr("sum(times) AS movies"),
            F.expr("max(mean) AS mean"),
            F.expr("sqrt(sum(times * dev * dev)) AS norm"),
        )
    )


def add_unit_weights(
    ratings: DataFrame, users: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Join ratings to ``compute_user_vectors`` output, adding ``dev`` and normalised ``weight``."""
    centred = ratings.join(users, "user_id").withColumn(
        "dev", scale.deviation("rating", "mean")
    )
    return centred.withColumn("weight", ratio_or_zero("dev", "norm"))
