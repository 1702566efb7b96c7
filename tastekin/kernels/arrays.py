"""Conversions between Arrow lists and flat NumPy arrays, plus hashing and ranking helpers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastekin.functions.numbers import SCORE_SCALE


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def split(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Split a list column into one NumPy array per row. The column must not be empty."""
    return np.split(flat(lists), np.cumsum(lengths(lists))[:-1])


def to_batch(records: list[dict]) -> pa.RecordBatch:
    """Build a RecordBatch from records whose fields are integers or NumPy arrays."""

    def to_column(values: list) -> pa.Array:
        if not isinstance(values[0], np.ndarray):
            return pa.array(values, pa.int64())
        offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(values))

    return pa.record_batch(
        {name: to_column([r[name] for r in records]) for name in records[0]}
    )


def factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as integer codes, assigned in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def fibonacci_hash(ids: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing, which distributes ids evenly even if they share a divisor."""
    return ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> 32).astype(
        np.int64
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the SplitMix64 finalizer, which is collision-free."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for each ``i``."""
    offsets = run_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a ListArray from flat values and the length of each list."""
    return pa.ListArray.from_arrays(run_offsets(counts).astype(np.int32), values)


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Quantize scores to integer units of 1e-9 for ranking comparisons."""
    return np.floor(scores * SCORE_SCALE + 0.5)


def top_n_indices(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the top ``n`` scores, highest first, breaking ties by smaller id."""
    sort_keys = -quantize_scores(scores)
    threshold = np.partition(sort_keys, n)[n] if n < len(sort_keys) else np.inf
    candidates = np.flatnonzero(sort_keys <= threshold)
    return candidates[np.lexsort((ids[candidates], sort_keys[candidates]))[:n]]
