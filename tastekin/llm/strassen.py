"""Exact integer matrix multiplication using Strassen's algorithm (1969).

BLAS does not accelerate integer products, so replacing one of eight block multiplications with a
few additions pays off even for small matrices. All arithmetic is modulo 2**64, so a result that
fits in 64 bits is exact even if an intermediate sum overflows.
"""

import numpy as np

# The recursion halves the inner dimension until it is at most this long.
LEAF_LENGTH = 16
# Beyond this recursion depth, the seven-fold growth in calls costs more than it saves.
MOST_LEVELS = 3


def inner_products(left_vectors: np.ndarray, right_vectors: np.ndarray) -> np.ndarray:
    """Compute ``left_vectors @ right_vectors.T`` in int64, zero-padding the narrower matrix."""
    length = max(left_vectors.shape[1], right_vectors.shape[1])
    levels = min(max(((length - 1) // LEAF_LENGTH).bit_length(), 1), MOST_LEVELS)
    left, right = (
        _pad_matrix(matrix, length, 2**levels)
        for matrix in (left_vectors, right_vectors)
    )
    return _multiply(left, right.T, levels)[: len(left_vectors), : len(right_vectors)]


def _pad_matrix(matrix: np.ndarray, length: int, multiple: int) -> np.ndarray:
    height, width = matrix.shape
    return np.pad(
        matrix, [(0, -height % multiple), (0, length - width + -length % multiple)]
    )


def _multiply(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return left @ right
    product = np.empty((left.shape[0], right.shape[1]), np.int64)
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    m1 = _multiply(a11 + a22, b11 + b22, levels - 1)
    m2 = _multiply(a21 + a22, b11, levels - 1)
    m3 = _multiply(a11, b12 - b22, levels - 1)
    m4 = _multiply(a22, b21 - b11, levels - 1)
    m5 = _multiply(a11 + a12, b22, levels - 1)
    m6 = _multiply(a21 - a11, b11 + b12, levels - 1)
    m7 = _multiply(a12 - a22, b21 + b22, levels - 1)
    c11, c12, c21, c22 = _split_quadrants(product)
    c11[:], c12[:], c21[:], c22[:] = (
        m1 + m4 - m5 + m7,
        m3 + m5,
        m2 + m4,
        m1 - m2 + m3 + m6,
    )
    return product


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row = matrix.shape[0] // 2
    mid_col = matrix.shape[1] // 2
    top, bottom = matrix[:mid_row], matrix[mid_row:]
    return top[:, :mid_col], top[:, mid_col:], bottom[:, :mid_col], bottom[:, mid_col:]
