"""Sparse logistic regression with counterfactual logit pairing (Garg et al., 2019).

The objective is the log loss of the examples, plus ``pairing`` times half the squared logit
difference within each counterfactual pair, plus an elastic net penalty. Weights are constrained to
be non-negative, so that adding benign text cannot mask a toxic passage.
"""

from dataclasses import dataclass

import numpy as np

from tastekin.kernels.arrays import run_offsets

LARGEST_STEP = 1.0
TOLERANCE = 1e-2
MOST_SWEEPS = 20_000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Penalties:
    """Coefficients of the pairing, L1 and L2 penalties, relative to one example's log loss."""

    pairing: float = 1.0
    l1: float = 0.5
    l2: float = 0.05


class SparseColumns:
    """A sparse matrix stored in column-major order."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple
    ):
        order = np.argsort(columns, kind="stable")
        self.shape = shape
        self._rows = rows[order]
        self._columns = columns[order]
        self._values = values[order]
        self._edges = run_offsets(np.bincount(columns, minlength=shape[1]))

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of a column's non-zero entries."""
        entries = slice(self._edges[index], self._edges[index + 1])
        return self._rows[entries], self._values[entries]

    def weighted_sums(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``A.T @ vector``."""
        return np.bincount(
            self._columns, self._values * vector[self._rows], self.shape[1]
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ vector``."""
        terms = self._values * vector[self._columns]
        return np.bincount(self._rows, terms, self.shape[0]).astype(float)


def fit(
    examples: SparseColumns,
    labels: np.ndarray,
    pair_moments: SparseColumns,
    penalties: Penalties,
    start: tuple[np.ndarray, float],
) -> tuple[np.ndarray, float, float]:
    """Fit the model by active-set coordinate descent and return the weights, bias and loss.

    ``pair_moments`` is the sum of outer products of the feature differences over all counterfactual
    pairs. The bias has a prior of half an example per class, so it stays finite with one class or
    none. ``start`` holds the initial weights and bias. Raises ``ArithmeticError`` if the fit does
    not converge.
    """
    weights, bias = start[0].copy(), start[1]
    logits, pairing_gradients = bias + examples.times(weights), pair_moments.times(
        weights
    )

    def update_bias() -> float:
        nonlocal bias
        probs = sigmoid(np.append(logits, bias))
        step = _clip_step(
            (labels.sum() + 0.5 - probs.sum()) / (probs @ (1 - probs) + 1e-9)
        )
        bias += step
        logits[:] += step
        return abs(step)

    def update_weight(feature: int) -> float:
        (rows, values), (moment_rows, moment_values) = examples.column(
            feature
        ), pair_moments.column(feature)
        probs = sigmoid(logits[rows])
        gradient = (
            values @ (probs - labels[rows])
            + penalties.pairing * pairing_gradients[feature]
        )
        gradient += penalties.l1 + penalties.l2 * weights[feature]
        curvature = values**2 @ (probs * (1 - probs))
        curvature += penalties.pairing * (moment_values @ (moment_rows == feature))
        step = max(
            _clip_step(-gradient / (curvature + penalties.l2 + 1e-9)), -weights[feature]
        )
        weights[feature] += step
        logits[rows] += step * values
        pairing_gradients[moment_rows] += step * moment_values
        return abs(step)

    while update_bias() > TOLERANCE:
        pass
    for _ in range(MOST_SWEEPS):
        gradients = examples.weighted_sums(sigmoid(logits) - labels) + penalties.l1
        gradients += penalties.pairing * pairing_gradients
        candidates = np.flatnonzero((gradients < 0) & (weights == 0))
        new_features = candidates[np.argsort(gradients[candidates], kind="stable")]
        step_sizes = [
            update_weight(feature)
            for feature in (*np.flatnonzero(weights), *new_features)
        ]
        if max([update_bias(), *step_sizes]) < TOLERANCE:
            log_loss = (
                np.logaddexp(0, np.append(logits, bias)).sum()
                - logits @ labels
                - bias / 2
            )
            quadratic_penalty = weights @ (
                penalties.pairing * pairing_gradients + penalties.l2 * weights
            )
            return (
                weights,
                bias,
                log_loss + quadratic_penalty / 2 + penalties.l1 * weights.sum(),
            )
    raise ArithmeticError(f"The fit has not settled after {MOST_SWEEPS} sweeps.")


def _clip_step(step: float) -> float:
    return min(max(float(step), -LARGEST_STEP), LARGEST_STEP)
