from hypothesis import given, settings
from hypothesis import strategies as st

from tastekin.llm.recipe import WORD_PIECE_VOCABULARY
from tastekin.llm.token_counts import with_token_counts
from tastekin.llm.word_pieces import Automaton, read_word_pieces
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, create_df

MAX_PIECE_LENGTH = 20


def count_pieces_greedily(word, pieces):
    """Count word pieces by brute-force longest match, or return 0 if the word cannot be tokenized."""
    word, pos, count = " " + word, 0, 0
    while pos < len(word):
        match_lengths = [
            n for n in range(1, MAX_PIECE_LENGTH) if word[pos : pos + n] in pieces
        ]
        if not match_lengths:
            return 0
        pos, count = pos + max(match_lengths), count + 1
    return count


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.from_regex(r" ?[abc]{0,5}", fullmatch=True)), st.text("abc", min_size=1)
)
def test_automaton_count_equals_greedy_longest_match(pieces, word):
    for vocabulary in (pieces, pieces | {" a", " b", "a", "b", "c"}):
        assert Automaton.of(vocabulary).count(word) == count_pieces_greedily(
            word, vocabulary
        )


def test_document_token_counts_match_brute_force(spark):
    pieces = set(read_word_pieces(WORD_PIECE_VOCABULARY))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 5000), "abc" * 30_000]),
        (None, "no id"),
        (3, "one"),
    ]
    expected = []
    for doc_id, text in rows:
        counts = [count_pieces_greedily(word, pieces) for word in split_words(text)]
        expected.append(
            (doc_id, text, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    counts_df = with_token_counts(
        create_df(spark, rows, DOCUMENT_SCHEMA), WORD_PIECE_VOCABULARY
    )
    assert_same_rows(counts_df, expected)


def test_handles_plain_text_vocabulary_and_conflicting_column_names(spark, tmp_path):
    vocabulary_path = tmp_path / "vocab.txt"
    vocabulary_path.write_text("un\nunaff\n##able\n##a\n##ff\n")
    schema = "text STRING, N_TOKENS STRING, counts STRING"
    docs_df = create_df(spark, [("unaffable unffa able", "old", "mine")], schema)
    assert_same_rows(
        with_token_counts(docs_df, str(vocabulary_path)).drop("text"),
        [(6, "mine", 3, 1)],
    )
    assert (
        with_token_counts(create_df(spark, [], schema), str(vocabulary_path)).collect()
        == []
    )
