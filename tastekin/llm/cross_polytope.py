"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015).

Each hash rotates a unit vector with three rounds of random sign flips and a fast Hadamard
transform, then returns the nearest signed axis. A bucket id combines the table index with several
such hashes.
"""

from dataclasses import dataclass
from math import ceil, prod

import numpy as np

from tastekin.llm.vectors import l2_normalize

MAX_AXES = 64
ROTATION_ROUNDS = 3
VECTORS_PER_BATCH = 64


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0, of power-of-two length."""
    size, shape = len(columns), columns.shape
    columns, buffer = columns * np.float32(size**-0.5), np.empty(shape, columns.dtype)
    for level in range(size.bit_length() - 1):
        src = columns.reshape(1 << level, 2, -1)
        dst = buffer.reshape(1 << level, 2, -1)
        np.add(src[:, 0], src[:, 1], out=dst[:, 0])
        np.subtract(src[:, 0], src[:, 1], out=dst[:, 1])
        columns, buffer = dst, src
    return columns.reshape(shape)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash functions for a set of LSH tables; ``axes`` holds the number of axes each hash uses."""

    dimension: int
    tables: int
    axes: tuple[int, ...]
    seed: int

    @classmethod
    def with_buckets(
        cls, min_buckets: int, dimension: int, tables: int, seed: int
    ) -> "CrossPolytopeHash":
        """Combine full-size hashes and a final smaller one for at least ``min_buckets`` per table."""
        axes = [MAX_AXES]
        while (remaining_factor := min_buckets / prod(2 * count for count in axes)) > 1:
            axes.append(min(MAX_AXES, ceil(remaining_factor / 2)))
        return cls(dimension, tables, tuple(axes), seed)

    @property
    def buckets(self) -> int:
        """The number of buckets per table. Bucket ids of table ``t`` start at ``t * buckets``."""
        return prod(2 * count for count in self.axes)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` buckets per vector and table, by summed axis projection.

        The first is the vector's own bucket.
        """
        padded_dim = max(MAX_AXES, 1 << (self.dimension - 1).bit_length())
        shape = (len(self.axes), ROTATION_ROUNDS, padded_dim, 1, self.tables)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        batches = np.split(
            l2_normalize(vectors),
            range(VECTORS_PER_BATCH, len(vectors), VECTORS_PER_BATCH),
        )
        return np.concatenate(
            [self._probes(batch, signs, num_probes) for batch in batches]
        )

    def _probes(
        self, unit_vectors: np.ndarray, signs: np.ndarray, num_probes: int
    ) -> np.ndarray:
        buckets = np.tile(np.arange(self.tables)[:, None], (len(unit_vectors), 1, 1))
        scores = np.zeros(buckets.shape, np.float32)
        for num_axes, hash_signs in zip(self.axes, signs):
            projections = _apply_rotations(unit_vectors, hash_signs)[..., :num_axes]
            vertex_scores = np.concatenate([projections, -projections], axis=2)
            vertices = np.argsort(-vertex_scores, axis=2)
            # Prune: the i-th partial bucket with the j-th vertex is no better than i * j - 1 others.
            rank_bounds = np.outer(
                np.arange(buckets.shape[2]) + 1, np.arange(2 * num_axes) + 1
            )
            bucket_ranks, vertex_ranks = np.nonzero(rank_bounds <= num_probes)
            scores = scores[..., bucket_ranks] + np.take_along_axis(
                vertex_scores, vertices[..., vertex_ranks], 2
            )
            buckets = (
                buckets[..., bucket_ranks] * 2 * num_axes + vertices[..., vertex_ranks]
            )
            top_indices = np.argsort(-scores, axis=2)[..., :num_probes]
            scores, buckets = (
                np.take_along_axis(values, top_indices, 2)
                for values in (scores, buckets)
            )
        return buckets


def _apply_rotations(unit_vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply each table's pseudo-random rotation, returning coordinates by vector and table."""
    rotated = np.zeros((signs.shape[1], len(unit_vectors), 1), np.float32)
    rotated[: unit_vectors.shape[1], :, 0] = unit_vectors.T
    for round_signs in signs:
        rotated = hadamard_transform(rotated * round_signs)
    return np.moveaxis(rotated, 0, 2).copy()
