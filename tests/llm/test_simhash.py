import random
from functools import reduce
from itertools import combinations
from operator import xor

import pytest
from pyspark.sql import functions as F

from tastekin.llm.simhash import (
    codewords_within,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tests.llm.brute_force import find_components, compute_simhash
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    create_dirty_documents_df,
)
from tests.support import assert_same_rows, create_df


def generate_near_duplicate_chains():
    """Generate chains of texts by replacing one word at a time, so Hamming distances vary."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "ONE", "two words", generate_text(9, 60_000)]
    for seed in range(4):
        words = generate_text(seed, 400).split()
        for _ in range(50):
            words[rng.randrange(400)] = "changed"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    return dict(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))


@pytest.mark.parametrize(
    "max_distance, pack_size", [(3, 1024), (3, 2), (5, 3), (0, 1024)]
)
def test_clusters_match_brute_force(spark, max_distance, pack_size):
    texts = generate_near_duplicate_chains()
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in texts.items()}
    components = find_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    docs_df = create_dirty_documents_df(spark, texts).withColumn(
        "fingerprint", F.lit("clash")
    )
    result_rows = cluster_by_simhash(docs_df, 3, max_distance, pack_size).collect()
    unsigned_rows = [
        (doc_id, signed % 2**64, component_id)
        for doc_id, signed, component_id in result_rows
    ]
    assert_same_rows(
        unsigned_rows,
        [(doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in texts],
    )
    assert (
        len(set(components.values())) < len(set(fingerprints.values()))
        or max_distance == 0
    )


def test_finds_exactly_the_codewords_within_hamming_distance(spark):
    def is_codeword(bits):
        return reduce(xor, (pos for pos in range(32) if bits >> pos & 1), 0) == 0

    halves = [
        (0,),
        (2**32 - 1,),
        *((random.Random(seed).getrandbits(32),) for seed in range(80)),
    ]
    flip_masks = [
        sum(1 << p for p in positions)
        for n in range(3)
        for positions in combinations(range(32), n)
    ]
    codeword_columns = (
        codewords_within(F.col("half"), distance) for distance in (1, 2)
    )
    for half, within_one, within_two in (
        create_df(spark, halves, "half BIGINT")
        .select("half", *codeword_columns)
        .collect()
    ):
        assert is_codeword(within_one[0]) and (half ^ within_one[0]).bit_count() <= 1
        assert sorted(within_two) == sorted(
            half ^ mask for mask in flip_masks if is_codeword(half ^ mask)
        )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        ("a", 5, "Same text here"),
        ("b", 2, "same  TEXT here"),
        ("c", 9, "other"),
        ("d", 4),
    ]
    docs_df = create_df(spark, rows, f"component_id STRING, {DOCUMENT_SCHEMA}")
    assert_same_rows(drop_near_duplicates(docs_df), [rows[1], rows[2], ("d", 4, None)])


def test_handles_empty_input(spark):
    assert cluster_by_simhash(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
