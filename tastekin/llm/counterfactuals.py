"""Generate counterfactual sentences by replacing identity terms with other or neutral terms."""

import re
from collections.abc import Iterator, Sequence
from itertools import batched
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.llm.text_features import (
    ALPHANUMERIC_PATTERN,
    SparseEntries,
    count_features,
    to_python_strings,
)

# Identity terms by grammatical category: adjectives, singular nouns and plural nouns. Each list
# starts with a neutral term.
IDENTITY_TERMS = (
    """ordinary african american arab asian atheist bisexual black blind buddhist catholic chinese
    christian deaf disabled elderly european female gay heterosexual hindu hispanic homosexual
    indian indigenous jewish latino male mexican muslim nonbinary protestant queer sikh straight
    transgender white""".split(),
    "person boy girl immigrant jew lesbian man refugee woman".split(),
    """people africans americans arabs asians atheists boys buddhists catholics christians europeans
    gays girls hindus immigrants jews latinos lesbians men mexicans muslims protestants refugees
    sikhs women""".split(),
)

PAIRS_PER_BATCH = 2048
# Feature deltas are multiplied in fixed point, so that sums do not depend on summation order.
CHANGE_SCALE = 1 << 12

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


class IdentityTermSwapper:
    """Swaps single lowercase words within their term lists, structured like ``IDENTITY_TERMS``.

    A swap can change only the ``features`` of those words.
    """

    def __init__(self, terms: Sequence[Sequence[str]]):
        self._peers = {
            term: list(term_list) for term_list in terms for term in term_list[1:]
        }
        self.features = np.unique(
            count_features([" ".join(term_list) for term_list in terms])[1]
        )

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Pair each sentence containing an identity term with a swapped and a neutral variant."""
        text = text.lower()
        if self._peers.keys().isdisjoint(ALPHANUMERIC_PATTERN.findall(text)):
            return
        for sentence in _SENTENCE_PATTERN.findall(text):
            words = ALPHANUMERIC_PATTERN.findall(sentence)
            if not self._peers.keys().isdisjoint(words):
                sentence_hash = crc32(sentence.encode())
                yield sentence, " ".join(
                    self._other(word, sentence_hash) for word in words
                )
                yield sentence, " ".join(
                    self._peers.get(word, [word])[0] for word in words
                )

    def _other(self, word: str, sentence_hash: int) -> str:
        alternatives = [term for term in self._peers.get(word, ())[1:] if term != word]
        return alternatives[sentence_hash % len(alternatives)] if alternatives else word


def compute_change_moments(
    texts_df: DataFrame, swapper: IdentityTermSwapper
) -> SparseEntries:
    """Sum the outer products of the feature deltas of all counterfactual pairs in ``text``.

    The sum of squared changes in any linear score is a quadratic form in this matrix. Its size
    depends only on the terms, not on how many sentences contain them.
    """
    partial_moments_df = texts_df.select("text").mapInArrow(
        lambda batches: _compute_partial_moments(batches, swapper),
        "cell BIGINT, moment BIGINT",
    )
    sums = (
        partial_moments_df.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    row, column = np.divmod(sums["cell"].to_numpy(), max(len(swapper.features), 1))
    return (
        swapper.features[row],
        swapper.features[column],
        sums["moment"].to_numpy() / CHANGE_SCALE**2,
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch], swapper: IdentityTermSwapper
) -> Iterator[pa.RecordBatch]:
    texts = (text for batch in batches for text in to_python_strings(batch["text"]))
    moments = np.zeros([len(swapper.features)] * 2, np.int64)
    for pairs in batched(
        (pair for text in texts for pair in swapper.pairs(text)), PAIRS_PER_BATCH
    ):
        deltas = np.zeros((len(pairs), len(swapper.features)))
        for sign, sentences in zip((1, -1), zip(*pairs)):
            row, feature, value = count_features(sentences, swapper.features)
            deltas[row, feature] += sign * np.rint(value * CHANGE_SCALE)
        moments += (deltas.T @ deltas).astype(np.int64)
    nonzero_indices = np.flatnonzero(moments)
    yield pa.record_batch(
        {"cell": nonzero_indices, "moment": moments.flat[nonzero_indices]}
    )
