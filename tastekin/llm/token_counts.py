"""Count word-piece tokens per document without materializing tokens or shuffling."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.llm.frames import unwrap_rows
from tastekin.llm.word_pieces import Automaton, read_word_pieces
from tastekin.llm.words import WordCache, WordIndex, iter_chunk_slices

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


def with_token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns computed from ``text``.

    Each word is tokenized by greedy longest match against the vocabulary file (see
    ``read_word_pieces``). A word that cannot be fully tokenized is unknown and counts as one token.
    There is no limit on word length. Null or empty text has counts of 0.

    All rows are preserved, including duplicates and rows with null ids. Existing columns with the
    same names are overwritten. Empty input produces empty output.
    """
    automaton_bc = docs.sparkSession.sparkContext.broadcast(
        vars(Automaton.of(read_word_pieces(vocabulary)))
    )

    @F.arrow_udf(", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS))
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache()
        count_pieces = partial(map, Automaton(**automaton_bc.value).count)
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                words = WordIndex(texts[chunk])
                distinct_words, inverse = words.distinct()
                piece_counts = np.array(
                    cache.values(distinct_words, count_pieces), np.int64
                )[inverse]
                unknown_counts = words.totals(piece_counts == 0)
                counts = [
                    words.counts,
                    words.totals(piece_counts) + unknown_counts,
                    unknown_counts,
                ]
                yield pa.StructArray.from_arrays(counts, COUNT_COLUMNS)

    counts_df = docs.select(
        F.struct("*").alias("row"), count_tokens("text").alias("counts")
    )
    return unwrap_rows(
        counts_df, **{name: F.col("counts")[name] for name in COUNT_COLUMNS}
    )
