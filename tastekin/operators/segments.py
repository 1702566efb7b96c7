"""User segmentation: spherical k-means on the users' unit-length deviation vectors.

A centroid has one coordinate per movie, so centroids are never materialized. Dot products with them
come from multiplying the user Gram matrix by the segment indicators (see ``Echoes``). On vectors
this sparse, k-means barely moves from its initialization, so it uses spectral initialization:
clusters in the matrix's leading singular vectors.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import EPSILON, double, ratio_or_zero, snap_to_zero
from tastekin.kernels.dense import central_directions
from tastekin.operators.echoes import Echoes, weighted_sums
from tastekin.operators.matrix import RatingMatrix
from tastekin.sources.scratch import materialize, materialize_with_aggregates

POWER_ITERATIONS = 6
MAX_INIT_USERS = 5000


def cluster_users(
    matrix: RatingMatrix, num_segments: int = 8, tolerance: float = 0.002, seed: int = 0
) -> DataFrame:
    """Return each user's zero-based ``segment`` and ``affinity``, the cosine to its centroid.

    Users are reassigned only to a strictly nearer centroid, until at most a ``tolerance`` fraction
    of them moves. Users who always give the same rating have a zero vector, so they keep their
    initial segment with affinity 0.
    """
    with Echoes.within(matrix) as gram_operator:
        assignments, num_moved = (
            _initialize_segments(matrix, gram_operator, num_segments, seed),
            np.inf,
        )
        while num_moved > tolerance * matrix.summary.users:
            assignments, num_moved = _reassign_segments(
                gram_operator, assignments, num_segments
            )
    return assignments


def _reassign_segments(
    gram_operator: Echoes, assignments: DataFrame, num_segments: int
) -> tuple[DataFrame, int]:
    """Assign each user to the nearest centroid; return the assignments and how many changed."""
    names = [f"in_{segment}" for segment in range(num_segments)]
    indicators = (
        f"if(segment = {segment}, 1D, 0D) AS {name}"
        for segment, name in enumerate(names)
    )
    products = gram_operator.of(
        assignments.selectExpr("user_id", "segment", *indicators), names
    )
    # A centroid's squared norm is the sum of its dot products with its own members.
    norm_exprs = {
        name: F.sqrt(snap_to_zero(F.expr(f"sum({name} * echo_{name})")))
        for name in names
    }
    products, norms = materialize_with_aggregates(products, "products", **norm_exprs)
    cosines = (ratio_or_zero(f"echo_{name}", double(norms[name])) for name in names)
    scored = (
        products.withColumn("cosines", F.array(*cosines))
        .withColumn("affinity", F.array_max("cosines"))
        .withColumn("moves", F.expr(f"cosines[segment] < affinity - {EPSILON}"))
    )
    nearest_segment = (
        "if(moves, int(array_position(cosines, affinity)) - 1, segment) AS segment"
    )
    assignments = scored.selectExpr("user_id", nearest_segment, "affinity", "moves")
    assignments, stats = materialize_with_aggregates(
        assignments, "segments", moved=F.count_if("moves")
    )
    return assignments.drop("moves"), stats["moved"]


def _initialize_segments(
    matrix: RatingMatrix, gram_operator: Echoes, num_segments: int, seed: int
) -> DataFrame:
    """Assign all users to initial centroids fitted on a sample of at most ``MAX_INIT_USERS``."""
    axes = [f"axis_{index}" for index in range(num_segments)]
    embeddings = materialize(
        _project_onto_principal_axes(matrix, gram_operator, axes, seed), "places"
    )
    nonzero_embeddings = embeddings.filter(" OR ".join(f"{axis} <> 0" for axis in axes))
    sample = (
        nonzero_embeddings.orderBy(F.xxhash64("user_id"))
        .select(axes)
        .take(MAX_INIT_USERS)
    )
    centroids = central_directions(
        np.array(sample or np.eye(num_segments)), num_segments, seed
    )
    scores = F.array(*_build_linear_combinations(axes, centroids))
    segment = (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    return materialize(
        embeddings.select("user_id", segment.alias("segment")), "segments"
    )


def _project_onto_principal_axes(
    matrix: RatingMatrix, gram_operator: Echoes, axes: list[str], seed: int
) -> DataFrame:
    """Return each user's coordinates on orthonormal principal axes estimated by power iteration."""
    random_init = (
        f"xxhash64({seed}, '{axis}', movie_id) / 1e19D AS {axis}" for axis in axes
    )
    cells = matrix.cells.selectExpr("user_id", "weight", *random_init)
    embeddings = materialize(cells.groupBy("user_id").agg(*weighted_sums(axes)), "axes")
    axis_pairs = list(combinations_with_replacement(axes, 2))
    for _ in range(POWER_ITERATIONS):
        products = {
            f"{a}_{b}": F.expr(f"ifnull(sum({a} * echo_{b}), 0)") for a, b in axis_pairs
        }
        embeddings, products = materialize_with_aggregates(
            gram_operator.of(embeddings, axes), "axes", **products
        )
        gram = np.zeros((len(axes), len(axes)))
        gram[np.triu_indices(len(axes))] = [products[f"{a}_{b}"] for a, b in axis_pairs]
        embeddings = embeddings.selectExpr(
            "user_id", *(f"echo_{axis} AS {axis}" for axis in axes)
        )
        embeddings = embeddings.select(
            "user_id",
            *_build_linear_combinations(axes, _compute_orthonormal_transform(gram)),
        )
    return embeddings


def _compute_orthonormal_transform(gram: np.ndarray) -> np.ndarray:
    """Return a transform that orthonormalizes the vectors, with zero rows if rank-deficient."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram, "U")
    return (
        eigenvectors
        / np.sqrt(np.where(eigenvalues > eigenvalues[-1] * 1e-12, eigenvalues, np.inf))
    ).T


def _build_linear_combinations(axes: list[str], weights: np.ndarray) -> list[Column]:
    sum_exprs = (
        " + ".join(f"{w}D * {axis}" for w, axis in zip(row, axes)) for row in weights
    )
    return [F.expr(sum_expr).alias(axis) for sum_expr, axis in zip(sum_exprs, axes)]
