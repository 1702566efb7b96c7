"""Predictors that do not use similarities: global mean, user mean, movie mean and the baseline.

Every predictor in the library implements ``predict(pairs)``, which takes rows with ``user_id`` and
``movie_id`` and returns them with a ``prediction`` column. The prediction is null only if the
training data was empty. Null ids are treated as unknown.
"""

from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.functions.numbers import double, snap_to_zero, stable_mean
from tastekin.functions.stars import FIVE_STAR_SCALE, RatingScale
from tastekin.sources.scratch import materialize, materialize_with_aggregates
from tastekin.sources.store import Store


class Predictor(Protocol):
    """Interface for rating predictors that can be evaluated."""

    def predict(self, pairs: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class OverallMean:
    """Predicts the mean of all ratings."""

    mean: float | None

    @classmethod
    def fit(cls, ratings: DataFrame) -> "OverallMean":
        return cls(ratings.agg(F.avg("rating")).first()[0])

    def predict(self, pairs: DataFrame, output_col: str = "prediction") -> DataFrame:
        return pairs.withColumn(output_col, double(self.mean))


@dataclass(frozen=True)
class GroupMeans:
    """Predicts the mean rating per user or movie, falling back to ``overall`` for unknown ids.

    ``means`` has one row per ``key`` with its ``mean``.
    """

    key: str
    means: DataFrame
    overall: float | None

    @classmethod
    def fit(cls, ratings: DataFrame, key: str) -> "GroupMeans":
        means, totals = materialize_with_aggregates(
            compute_mean_ratings(ratings, key),
            "means",
            mean=F.expr("sum(ratings * mean) / sum(ratings)"),
        )
        return cls(key, means, totals["mean"])

    def predict(self, pairs: DataFrame, output_col: str = "prediction") -> DataFrame:
        means = self.means.selectExpr(self.key, "mean AS _mean")
        mean = F.coalesce("_mean", double(self.overall))
        return pairs.join(means, self.key, "left").select(
            *pairs.columns, mean.alias(output_col)
        )


@dataclass(frozen=True)
class Baseline:
    """Predicts the user's mean rating, adjusted by the movie's average deviation from user means.

    ``movies`` holds the rating count (``ratings``) and mean ``deviation`` of each rated movie.
    """

    user_means: GroupMeans
    movies: DataFrame
    scale: RatingScale = FIVE_STAR_SCALE

    @classmethod
    def fit(
        cls, ratings: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
    ) -> "Baseline":
        user_means = GroupMeans.fit(ratings, "user_id")
        movies = compute_mean_deviations(
            normalize_ratings(ratings, user_means.means, scale)
        )
        return cls(user_means, materialize(movies, "deviations"), scale)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the movie's ``deviation`` and the ``prediction`` to each pair."""
        with_deviation = pairs.join(
            self.movies.select("movie_id", "deviation"), "movie_id", "left"
        )
        return apply_deviations(
            with_deviation, pairs.columns, self.user_means, self.scale
        )

    def save(self, path: str) -> None:
        """Save the model. An existing model is replaced only after the write completes."""
        store = Store(self.movies.sparkSession, path)
        store.replace_all(users=self.user_means.means, movies=self.movies)
        store.commit(k=0, mean=self.user_means.overall, scale=asdict(self.scale))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Baseline":
        """Load a saved model. Raises ``FileNotFoundError`` if no completed save exists."""
        store = Store(spark, path)
        user_means = GroupMeans(
            "user_id", store.read("users"), store.properties["mean"]
        )
        return cls(
            user_means, store.read("movies"), RatingScale(**store.properties["scale"])
        )


def compute_mean_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Return the rating count (``ratings``) and ``mean`` rating per user or movie."""
    return ratings.groupBy(key).agg(
        F.count("*").alias("ratings"), stable_mean("rating").alias("mean")
    )


def normalize_ratings(
    ratings: DataFrame, user_means: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Add ``user_mean`` and ``dev``, the rating's scaled deviation from that mean."""
    with_mean = ratings.join(
        user_means.selectExpr("user_id", "mean AS user_mean"), "user_id"
    )
    return with_mean.withColumn("dev", scale.deviation("rating", "user_mean"))


def compute_mean_deviations(normalized_ratings: DataFrame) -> DataFrame:
    """Return the rating count (``ratings``) and mean ``deviation`` per movie."""
    return normalized_ratings.groupBy("movie_id").agg(
        F.count("*").alias("ratings"), snap_to_zero(F.avg("dev")).alias("deviation")
    )


def apply_deviations(
    df: DataFrame, columns: list[str], user_means: GroupMeans, scale: RatingScale
) -> DataFrame:
    """Return ``columns``, ``deviation`` (nulls filled with 0) and the resulting ``prediction``."""
    deviation = snap_to_zero(F.coalesce("deviation", F.lit(0.0))).alias("deviation")
    with_mean = user_means.predict(df.select(*columns, deviation), "_user_mean")
    prediction = scale.rating("_user_mean", "deviation").alias("prediction")
    return with_mean.select(*columns, "deviation", prediction)
