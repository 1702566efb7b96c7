"""Blockwise suffix sorting with a difference-cover sample (Kärkkäinen, 2007).

The suffixes at sampled positions are ranked first. Any two suffixes that share a prefix of at least
one period can then be ordered by comparing two sample ranks, regardless of the length of their
common prefix. This allows each block of the suffix array to be built independently.
"""

from collections.abc import Iterator

import numpy as np

from tastekin.llm.difference_cover import DifferenceCover

KEY_BYTES = 8
SAMPLES_PER_BLOCK = 64


class _PartialOrdering:
    """Incremental multi-key sort of positions that reads each key only for unresolved ties.

    Attributes:
        positions: the positions in their current order.
        group: for each index into ``positions``, the start index of its tie group.
        tied: the indices into ``positions`` that are still tied.
    """

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.group = np.zeros(len(positions), np.int64)
        self.tied = np.arange(len(positions))

    def undecided(self) -> np.ndarray:
        return self.positions[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Sort the tied positions within their groups, given one sort key per tied position."""
        tied, group = self.tied, self.group[self.tied]
        order = np.argsort(keys)
        order = order[np.sort(group[order] << 32 | np.arange(len(tied))) & 0xFFFFFFFF]
        self.positions[tied], keys = self.positions[tied[order]], keys[order]
        is_boundary = np.ones(len(tied) + 1, bool)
        is_boundary[1:-1] = (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])
        self.group[tied] = np.maximum.accumulate(tied * is_boundary[:-1])
        self.tied = tied[~(is_boundary[:-1] & is_boundary[1:])]


class SuffixSorter:
    """Sorts arbitrary subsets of the suffixes of a byte array."""

    def __init__(self, text: np.ndarray, cover: DifferenceCover):
        self._size = len(text)
        self._period = cover.period
        self._shifts = cover.shifts()
        padded = np.concatenate([text, np.zeros(cover.period + KEY_BYTES, np.uint8)])
        self._keys = np.ndarray(len(text) + cover.period, ">u8", padded, strides=(1,))
        self._ranks = np.zeros(len(text) + 1, np.int32)
        self._rank_sample(np.flatnonzero(cover.covered(len(text))))

    def blocks(self, suffixes: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in consecutive blocks of about ``block_size``.

        Suffixes with the same first eight bytes are always in the same block.
        """
        sample = np.sort(
            self._key(suffixes[:: max(1, block_size // SAMPLES_PER_BLOCK)])
        )
        splitters = np.unique(sample[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK])
        block_ids = np.searchsorted(splitters, self._key(suffixes))
        for block_id in np.flatnonzero(np.bincount(block_ids)):
            yield self._sorted(suffixes[block_ids == block_id])

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether each pair of suffixes shares its first ``length`` bytes.

        Every suffix must be at least ``length`` bytes long.
        """
        matching = np.arange(len(left))
        for depth in range(0, length, KEY_BYTES):
            diff_bits = self._key(left[matching] + depth) ^ self._key(
                right[matching] + depth
            )
            matching = matching[
                diff_bits >> 8 * max(0, depth + KEY_BYTES - length) == 0
            ]
        return np.bincount(matching, minlength=len(left)) > 0

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sampled suffixes by prefix doubling.

        Each step is a multiple of the period, so rank lookups stay within the sample.
        """
        ordering = self._by_first_period(sample)
        step = self._period
        self._ranks[ordering.positions] = ordering.group
        while len(tied := ordering.tied):
            ordering.refine(self._rank(ordering.undecided() + step))
            self._ranks[ordering.positions[tied]] = ordering.group[tied]
            step *= 2

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix, then break ties with a vectorized quicksort on sample ranks."""
        ordering = self._by_first_period(suffixes)
        rng = np.random.default_rng(0)
        while len(ordering.tied):
            positions = ordering.undecided()
            group = ordering.group[ordering.tied]
            group_starts, sizes = np.unique(group, return_counts=True)
            pivot = np.repeat(
                ordering.positions[group_starts + rng.integers(sizes)], sizes
            )
            shift = self._shifts[positions % self._period, pivot % self._period]
            ordering.refine(
                np.sign(self._rank(positions + shift) - self._rank(pivot + shift))
            )
        return ordering.positions

    def _by_first_period(self, suffixes: np.ndarray) -> _PartialOrdering:
        ordering = _PartialOrdering(suffixes)
        for depth in range(0, self._period, KEY_BYTES):
            ordering.refine(self._key(ordering.undecided() + depth))
        return ordering

    def _key(self, positions: np.ndarray) -> np.ndarray:
        return self._keys[positions].astype(np.uint64)

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up the sample rank of each position.

        Ranks past the end of the text are negative and decreasing, so shorter suffixes sort first.
        """
        ranks = self._ranks[np.minimum(positions, self._size)]
        return np.where(positions < self._size, ranks, self._size - positions - 1)
