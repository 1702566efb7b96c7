"""Helpers for validating embeddings and processing them as NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.kernels.arrays import flat

IS_FINITE_EXPR = "forall(embedding, x -> ifnull(abs(x) < double('inf'), false))"
_IS_NONZERO_EXPR = "exists(embedding, x -> x <> 0)"


def filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a finite, nonzero embedding."""
    return (
        df.selectExpr("CAST(vec_id AS BIGINT)", "embedding")
        .filter(IS_FINITE_EXPR)
        .filter(_IS_NONZERO_EXPR)
    )


def has_dimension(*dimensions: int) -> Column:
    """Return a condition that is true when ``embedding`` has one of the given dimensions."""
    return F.size("embedding").isin(list(dimensions))


def count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    """Count embeddings by dimension, in ascending order of dimension."""
    return dict(sorted(vectors.groupBy(F.size("embedding")).count().collect()))


def matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more valid embeddings of the same dimension to rows of a float64 matrix."""
    return flat(embeddings).astype(np.float64).reshape(len(embeddings), -1)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is lossless, so that squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row to unit L2 norm."""
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
