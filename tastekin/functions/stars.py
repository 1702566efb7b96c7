"""Arithmetic on a bounded rating scale."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastekin.functions.numbers import clip, column


@dataclass(frozen=True)
class RatingScale:
    """The valid range for ratings and predictions."""

    lowest: float = 1.0
    highest: float = 5.0

    def holds(self, rating: Column | str) -> Column:
        """Check whether a rating is in range. Returns false for NaN and null for null."""
        return column(rating).between(self.lowest, self.highest)

    def clip(self, prediction: Column) -> Column:
        """Clip a prediction to the valid range."""
        return clip(prediction, F.lit(self.lowest), F.lit(self.highest))

    def room(self, rating: Column | str, mean: Column | str) -> Column:
        """Return the distance from the mean to the bound on the rating's side, or 1 at the mean."""
        rating, mean = column(rating), column(mean)
        return (
            F.when(rating > mean, self.highest - mean)
            .when(rating < mean, mean - self.lowest)
            .otherwise(1.0)
        )

    def deviation(self, rating: Column | str, mean: Column | str) -> Column:
        """Return the rating's deviation from the mean, normalized to [-1, 1] by ``room``."""
        return (column(rating) - column(mean)) / self.room(rating, mean)

    def rating(self, mean: Column | str, deviation: Column | str) -> Column:
        """Convert a normalized deviation back to a rating. This is the inverse of ``deviation``."""
        mean, deviation = column(mean), column(deviation)
        scale_factor = F.when(deviation > 0, self.highest - mean).otherwise(
            mean - self.lowest
        )
        return mean + deviation * scale_factor


FIVE_STAR_SCALE = RatingScale()
