"""Task-level helpers for chunking Arrow text arrays and extracting bytes, words and phrases.

A word is a maximal run of characters other than ASCII whitespace (space and 0x09-0x0D).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastekin.kernels.arrays import run_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

CHUNK_BYTES = 2 << 20
PHRASES_PER_BATCH = 1 << 16
MAX_CACHE_BYTES = 128 << 20
BYTES_PER_ENTRY = 150


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``CHUNK_BYTES`` to keep working arrays small. Texts are never split."""
    starts = run_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(starts // CHUNK_BYTES, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def rebatch_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``CHUNK_BYTES`` of ``text``."""
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class WordIndex:
    """Index of the words in a batch of texts, numbered consecutively across texts.

    Attributes:
        first: the index of each text's first word, followed by the total word count.
        counts: the number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_text_bytes(texts)
        data = np.insert(data, offsets[1:], ord(" "))
        starts, ends = find_word_bounds(data)
        self.first = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.first)
        keep_mask = ~_is_whitespace(data)
        keep_mask[ends], data[ends] = True, ord(" ")
        self._spaced = data[keep_mask].tobytes()
        self._places = run_offsets(ends - starts + 1)

    def phrases(self, starts: np.ndarray, length: np.ndarray | int) -> Iterator[bytes]:
        """Yield the n-gram of ``length`` words at each start index, joined by single spaces."""
        data = self._spaced
        begins = self._places[starts]
        ends = self._places[starts + length] - 1
        for offset in range(0, len(starts), PHRASES_PER_BATCH):
            batch = slice(offset, offset + PHRASES_PER_BATCH)
            yield from [
                data[a:b] for a, b in zip(begins[batch].tolist(), ends[batch].tolist())
            ]

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct words and each word occurrence's index into that list."""
        buffers = [None, pa.py_buffer(self._places), pa.py_buffer(self._spaced)]
        words = pa.Array.from_buffers(pa.large_binary(), self.first[-1], buffers)
        encoded = words.dictionary_encode()
        return (
            flatten_text_bytes(encoded.dictionary)[0].tobytes().split(),
            encoded.indices.to_numpy(),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(run_offsets(values)[self.first])


class WordCache:
    """Memoizes an expensive per-word function with bounded memory use."""

    def __init__(self):
        self._known = {}
        self._bytes = 0

    def values(
        self, words: list[bytes], compute: Callable[[list[str]], Iterable]
    ) -> list:
        """Return a value for each of the distinct ``words``, calling ``compute`` on cache misses."""
        if self._bytes > MAX_CACHE_BYTES:
            self._known, self._bytes = {}, 0
        cache = self._known
        values = list(map(cache.get, words))
        missing_indices = [i for i, value in enumerate(values) if value is None]
        missing_words = [words[i].decode(errors="replace") for i in missing_indices]
        for i, value in zip(missing_indices, compute(missing_words)):
            cache[words[i]] = values[i] = value
        self._bytes += sum(map(len, missing_words)) + BYTES_PER_ENTRY * len(
            missing_words
        )
        return values


def find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each word in a byte array."""
    boundaries = np.flatnonzero(
        np.diff(_is_whitespace(data), prepend=True, append=True)
    )
    return boundaries[0::2], boundaries[1::2]


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
