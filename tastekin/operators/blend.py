"""A linear blend of several predictors, fitted by ridge regression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.functions.stars import FIVE_STAR_SCALE, RatingScale


@dataclass(frozen=True)
class Blend:
    """A linear model with an ``intercept`` and ``weights`` keyed by prediction column name."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, predictions: DataFrame, input_cols: Sequence[str], l2_penalty: float = 1.0
    ) -> "Blend | None":
        """Minimise the squared errors plus ``l2_penalty`` times the squared weights.

        Means and covariances are computed in a single Spark aggregation, so only the small linear
        system is solved on the driver. Returns None if there are no complete rows.
        """
        columns = [*input_cols, "rating"]
        covariances = (
            F.array(*(F.covar_pop(a, b) for b in columns)) for a in input_cols
        )
        moments = predictions.dropna(subset=columns).agg(
            F.count("*"), F.array(*map(F.avg, columns)), F.array(*covariances)
        )
        num_rows, means, covariances = moments.first()
        if not num_rows:
            return None
        scatter = num_rows * np.array(covariances)
        weights = np.linalg.solve(
            scatter[:, :-1] + l2_penalty * np.eye(len(input_cols)), scatter[:, -1]
        )
        return cls(
            float(means[-1] - weights @ means[:-1]),
            dict(zip(input_cols, weights.tolist())),
        )

    def prediction(self, scale: RatingScale = FIVE_STAR_SCALE) -> Column:
        """Return the blended prediction, clipped to the rating scale."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return scale.clip(self.intercept + sum(terms))
