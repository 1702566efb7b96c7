"""Hashed word and stem (word prefix) features for texts and their passages."""

import re

import numpy as np
import pyarrow as pa

from tastekin.kernels.arrays import run_offsets, splitmix64, run_indices, concat_ranges

FEATURE_BITS = 40
STEM_LENGTHS = range(3, 9)
WHOLE_WORD_SALT = np.uint64(0x9E3779B97F4A7C15)
BITMAP_FILTER_BITS = 22
# Stride in words. Passages are two strides long, so any span of up to one stride is fully
# contained in at least one passage.
PASSAGE_STRIDE = 128
ALPHANUMERIC_PATTERN = re.compile(r"[^\W_]+")

# Sparse matrix in COO format: (row, feature, value) arrays, sorted by row and feature.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def count_features(
    texts: list[str], vocabulary: np.ndarray | None = None
) -> SparseEntries:
    """Return log-scaled feature counts as a sparse matrix with one row per text.

    Words are lowercased runs of letters and digits. If a sorted ``vocabulary`` of feature hashes is
    given, other features are dropped and the rest are identified by their vocabulary index.
    """
    word_ids, features, word_counts = _extract_features(texts)
    if vocabulary is not None:
        matched, features = lookup_features(features, vocabulary)
        word_ids = word_ids[matched]
    return _to_log_counts(run_indices(word_counts)[word_ids], features)


def passages(text: str) -> list[str]:
    """Split a text into overlapping passages covering every word. Empty text gives one passage."""
    words = ALPHANUMERIC_PATTERN.findall(text.lower())
    starts = range(0, max(len(words) - PASSAGE_STRIDE, 1), PASSAGE_STRIDE)
    return [" ".join(words[start : start + 2 * PASSAGE_STRIDE]) for start in starts]


def count_passage_features(
    texts: list[str], vocabulary: np.ndarray
) -> tuple[SparseEntries, np.ndarray]:
    """Return the feature counts of every passage and the number of passages per text.

    Equivalent to running ``count_features`` on all ``passages``, without building the strings.
    """
    word_ids, features, word_counts = _extract_features(texts)
    matched, features = lookup_features(features, vocabulary)
    text_ids = run_indices(word_counts)[word_ids[matched]]
    stride_ids = concat_ranges(0, word_counts)[word_ids[matched]] // PASSAGE_STRIDE
    passage_counts = np.maximum((word_counts - 1) // PASSAGE_STRIDE, 1)
    passage_ids = np.stack([stride_ids - 1, stride_ids])
    is_valid = (passage_ids >= 0) & (passage_ids < passage_counts[text_ids])
    rows = (run_offsets(passage_counts)[text_ids] + passage_ids)[is_valid]
    return (
        _to_log_counts(rows, np.broadcast_to(features, is_valid.shape)[is_valid]),
        passage_counts,
    )


def lookup_features(
    features: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``features`` and in the sorted ``vocabulary``.

    A bitmap prefilter cheaply rejects most non-matches before the binary search.
    """
    low_bits_mask = (1 << BITMAP_FILTER_BITS) - 1
    bitmap = np.zeros(low_bits_mask + 1, bool)
    bitmap[vocabulary & low_bits_mask] = True
    candidates = np.flatnonzero(bitmap[features & low_bits_mask])
    vocab_indices = np.searchsorted(vocabulary[:-1], features[candidates])
    found = vocabulary[vocab_indices] == features[candidates]
    return candidates[found], vocab_indices[found]


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, treating nulls as empty strings."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _to_log_counts(rows: np.ndarray, features: np.ndarray) -> SparseEntries:
    pairs, counts = np.unique(rows << FEATURE_BITS | features, return_counts=True)
    return pairs >> FEATURE_BITS, pairs & (1 << FEATURE_BITS) - 1, np.log2(1 + counts)


def _extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's word index, the feature hashes and the word count per text.

    A prefix hash is a sum of (position, character) hashes, so one cumulative sum covers all prefixes.
    """
    texts = [text.lower() + " " for text in texts]
    characters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    in_word = np.strings.isalnum(characters.view("<U1"))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    prefix_sums = np.zeros(lengths.sum() + 1, np.uint64)
    np.cumsum(
        splitmix64(concat_ranges(0, lengths) << 21 | characters[in_word]),
        out=prefix_sums[1:],
    )
    offsets = run_offsets(lengths)
    word_ids = [np.arange(len(starts))]
    hashes = [np.diff(prefix_sums[offsets]) + WHOLE_WORD_SALT]
    for length in STEM_LENGTHS:
        longer_words = np.flatnonzero(lengths > length)
        word_ids.append(longer_words)
        hashes.append(
            prefix_sums[offsets[longer_words] + length]
            - prefix_sums[offsets[longer_words]]
        )
    features = (np.concatenate(hashes) >> 64 - FEATURE_BITS).view(np.int64)
    word_counts = np.diff(np.searchsorted(starts, run_offsets(list(map(len, texts)))))
    return np.concatenate(word_ids), features, word_counts
