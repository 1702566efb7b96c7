"""Tokenize documents and split them into pieces that fit in a training sequence."""

from collections.abc import Iterator
from functools import partial
from itertools import batched
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tastekin.kernels.arrays import run_offsets, run_indices, concat_ranges
from tastekin.llm.inputs import resolve_vocabulary_path
from tastekin.llm.words import (
    WordCache,
    WordIndex,
    flatten_text_bytes,
    rebatch_by_text_size,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
WORDS_PER_CALL = 256

_PROBE_TEXT = "Words,  apart\n\tor Not..."
_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). A document's last piece may be shorter. Every
    row counts as a document, including duplicates and rows with a null id. Null or empty text
    produces only ``end_id``. Other columns are ignored.

    ``tokenizer_path`` points to a ``tokenizers`` library file. The tokenizer must discard whitespace
    between words, which lets a task tokenize each distinct word only once.
    """
    definition = resolve_vocabulary_path(tokenizer_path).read_text(encoding="utf-8")
    _CachingEncoder(definition).require_separate_words()
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    tokenize = partial(
        _tokenize_batches,
        definition=broadcast_definition,
        capacity=capacity,
        end_id=end_id,
    )
    return docs.selectExpr("CAST(doc_id AS BIGINT)", "text").mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


class _CachingEncoder:
    """A tokenizer wrapper that produces identical ids but encodes each distinct word only once."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            vocabulary = tokenizer.get_vocab().items()
            self._ends_word[
                [i for token, i in vocabulary if token.endswith(suffix)]
            ] = True
        self._memo = WordCache()
        added_tokens = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._is_stop = np.isin(
            np.arange(256), [ord(c) for c in punctuation if c not in added_tokens]
        )
        probe = f"{_PROBE_TEXT} {'s'.join(punctuation)} {added_tokens} {added_tokens.title()}"
        normalized_probe = (
            _normalize_texts(pa.array([probe]), self._is_stop)[0].as_py().decode()
        )
        self._may_simplify = self._encode(normalized_probe) == self._encode(probe)

    def require_separate_words(self) -> None:
        if self._encode(_PROBE_TEXT) != b"".join(
            map(self._encode, _PROBE_TEXT.split())
        ):
            raise ValueError("The tokenizer must drop the white space between words.")

    def documents(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        words = WordIndex(
            _normalize_texts(texts, self._is_stop) if self._may_simplify else texts
        )
        distinct_words, word_indices = words.distinct()
        encoded = pa.array(
            self._memo.values(distinct_words, self._encode_words), pa.large_binary()
        )
        encoded = encoded.take(word_indices)
        token_counts = (
            words.totals(pc.binary_length(encoded).to_numpy())
            // TOKEN_ID_DTYPE.itemsize
        )
        ids = flatten_text_bytes(encoded)[0].view(TOKEN_ID_DTYPE)
        return np.insert(ids, np.cumsum(token_counts), end_id), token_counts + 1

    def _encode_words(self, words: list[str]) -> list[bytes]:
        alpha_encodings = self._encode_together(filter(str.isalpha, words))
        return [
            next(alpha_encodings) if word.isalpha() else self._encode(word)
            for word in words
        ]

    def _encode_together(self, words: Iterator[str]) -> Iterator[bytes]:
        """Batch-encode alphabetic words, or encode singly unless each has one end-of-word token."""
        for batch in batched(words, WORDS_PER_CALL):
            encoded = self._encode(" ".join(batch))
            word_ends = (
                np.flatnonzero(self._ends_word[np.frombuffer(encoded, TOKEN_ID_DTYPE)])
                + 1
            )
            if len(word_ends) == len(batch):
                word_ends = (word_ends * TOKEN_ID_DTYPE.itemsize).tolist()
                yield from [
                    encoded[start:end] for start, end in zip([0, *word_ends], word_ends)
                ]
            else:
                yield from map(self._encode, batch)

    def _encode(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()


def _normalize_texts(texts: pa.Array, is_punctuation: np.ndarray) -> pa.Array:
    """Lowercase capitalized words and split off punctuation: "a Word," becomes "a word ,".

    This reduces the number of distinct words by about a third. Token ids are unchanged for a
    tokenizer that lowercases and splits on punctuation.
    """
    data, offsets = flatten_text_bytes(texts)
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    # Match the second UTF-8 byte of lowercase letters U+00DF to U+00FF, excluding the division sign.
    is_lower[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x9F) & (data[1:] != 0xB7)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    data = data.copy()
    data[np.flatnonzero(is_space[:-2] & is_upper[1:-1] & is_lower[2:]) + 1] += ord(
        "a"
    ) - ord("A")
    split_points = np.flatnonzero(is_lower[:-1] & ~is_lower[1:]) + 1
    split_points = split_points[is_punctuation[data[split_points]]]
    buffers = offsets + np.searchsorted(split_points, offsets), np.insert(
        data, split_points, ord(" ")
    )
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = _CachingEncoder(definition.value)
    for batch in rebatch_by_text_size(batches):
        ids, token_counts = encoder.documents(batch["text"], end_id)
        piece_counts = -(-token_counts // capacity)
        doc_idx = run_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        lengths = np.minimum(capacity, token_counts[doc_idx] - piece_idx * capacity)
        byte_offsets = (run_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
            }
        )
