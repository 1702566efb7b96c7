"""Sum absolute inner products in low dimensions without computing most of the products.

The absolute value is linear on either side of zero. Points are therefore partitioned by direction
into a k-d tree, and a bounding box that lies on one side of a query's hyperplane contributes
through the sum of its points. Only boxes that cross the hyperplane are expanded: in three
dimensions, about the square root of the total number.
"""

import numpy as np

LEAF_SIZE = 16
# Rounding tolerance that distinguishes a box touching the hyperplane from one crossing it.
TOUCHING = 1e-15


def sum_abs_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute ``abs(queries @ points.T).sum(axis=1)``."""
    points = points[points.any(axis=1)]
    sums = np.zeros(len(queries))
    if not len(points):
        return sums
    # Normalize scale and sign: only a point's direction, up to sign, matters for partitioning.
    dominant_coords = np.take_along_axis(
        points, np.abs(points).argmax(axis=1)[:, None], axis=1
    )
    stack = [
        (
            np.arange(len(queries)),
            points / dominant_coords,
            points * np.sign(dominant_coords),
        )
    ]
    while stack:
        query_indices, directions, box_points = stack.pop()
        if len(box_points) <= LEAF_SIZE:
            sums[query_indices] += _products(queries[query_indices], box_points)
            continue
        low = directions.min(axis=0)
        high = directions.max(axis=0)
        normals = queries[query_indices]
        is_crossing = crosses_hyperplane(
            normals @ (high + low), np.abs(normals) @ (high - low)
        )
        sums[query_indices[~is_crossing]] += _products(
            normals[~is_crossing], box_points.sum(axis=0, keepdims=True)
        )
        if is_crossing.any():
            middle = len(box_points) // 2
            # Many directions tie at 1 on the widest axis, so break ties on the next widest.
            halves = np.split(
                np.lexsort(directions.T[(high - low).argsort()]), [middle]
            )
            stack += [
                (query_indices[is_crossing], directions[half], box_points[half])
                for half in halves
            ]
    return sums


def crosses_hyperplane(centres: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Return whether the inner product, which spans ``centres +/- widths``, changes sign per box."""
    return widths > np.abs(centres) + TOUCHING


def _products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.abs(queries @ points.T).sum(axis=1)
