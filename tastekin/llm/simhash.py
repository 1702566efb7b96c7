"""Near-duplicate detection with SimHash fingerprints, joined on the anchors of a covering code.

In the anchor-point method (Afrati et al., 2012), each bit string is assigned to a codeword within
the code's covering radius, and probes every codeword within that radius plus the distance
threshold. It therefore probes the assigned anchor of every string within the threshold, so
comparing each anchor's probes (``visitors``) with its assigned strings (``residents``) finds every
matching pair.

Over all 64 bits, a fingerprint would probe ten thousand anchors. But fingerprints within ``d`` bits
are within ``d // 2`` on one of their halves, so each half is covered separately with that
threshold. The code is the perfect Hamming code on 31 bits plus one free bit, which has radius 1.
At ``d = 3`` a fingerprint probes at most 34 of 268 million anchors.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tastekin.kernels.arrays import run_indices, concat_ranges, split
from tastekin.kernels.forest import find_component_roots
from tastekin.llm.frames import deduplicate_by_key, stored, materialize_with_aggregate
from tastekin.llm.words import WordIndex, rebatch_by_text_size
from tastekin.scaling.components import connected_components
from tastekin.scaling.skew import attach
from tastekin.session import Limits

HASH_SEED = 42
HALF_BITS = 32
COVERING_RADIUS = 1
PROBES_PER_BATCH = 512


def cluster_by_simhash(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Return each ``doc_id``, its ``fingerprint`` and its cluster's smallest id, ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Identical
    fingerprints are deduplicated before comparison, and an anchor with more than ``bucket_size``
    assigned fingerprints is salted across tasks.

    Texts with no words, including nulls, have fingerprint 0 and are matched like any other. Rows
    with a null id are dropped, and duplicate ids keep the smallest text. Other columns are ignored,
    and empty input gives empty output. Every shingle is used, regardless of text length.
    """
    return _assign_components(
        deduplicate_by_key(docs, "doc_id", "text"), shingle, max_distance, bucket_size
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Keep the smallest-id document of each ``cluster_by_simhash`` cluster, with all its columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicates = _assign_components(docs, shingle, max_distance, bucket_size).filter(
        "doc_id <> component_id"
    )
    duplicates, duplicate_count = materialize_with_aggregate(
        duplicates.select("doc_id"), "duplicates"
    )
    # Ids compress so well that Spark, estimating from file size, would broadcast many millions.
    if duplicate_count > Limits.of(docs.sparkSession).piece_size:
        duplicates = duplicates.hint("merge")
    return docs.join(duplicates, "doc_id", "left_anti").to(docs.schema)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return each ``doc_id`` with a 64-bit SimHash ``fingerprint`` of its ASCII-lowercased text.

    A bit is set if it is set in the XXH64 of more than half of the text's shingles, including
    duplicates. A text with fewer than ``shingle`` words is treated as a single shingle.
    """
    texts = docs.selectExpr("CAST(doc_id AS BIGINT)", "text")
    return texts.mapInArrow(
        partial(_compute_fingerprints, shingle=shingle),
        "doc_id BIGINT, fingerprint BIGINT",
    )


def codewords_within(half: Column, distance: int) -> Column:
    """Return the codewords within ``distance`` of the low 32 bits of ``half``, nearest first.

    Codewords are the bit strings whose set positions XOR to zero. The XOR of a string's set
    positions is its syndrome, so flipping any positions that XOR to the syndrome gives a codeword.
    """
    masks_by_syndrome = [[] for _ in range(HALF_BITS)]
    for weight in range(distance + 1):
        for positions in combinations(range(HALF_BITS), weight):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                f"{sum(1 << p for p in positions)}L"
            )
    syndrome_table = F.array(
        *(F.expr(f"array({', '.join(masks)})") for masks in masks_by_syndrome)
    )
    return F.transform(
        syndrome_table[_syndrome(half)], lambda mask: half.bitwiseXOR(mask)
    )


def _syndrome(half: Column) -> Column:
    def parity(bit_index: int) -> Column:
        parity_mask = sum(
            1 << position for position in range(HALF_BITS) if position >> bit_index & 1
        )
        return F.bit_count(half.bitwiseAND(parity_mask)) % 2 * (1 << bit_index)

    return reduce(add, map(parity, range(HALF_BITS.bit_length() - 1)))


def _assign_components(
    docs: DataFrame, shingle: int, max_distance: int, bucket_size: int
) -> DataFrame:
    doc_fingerprints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct",
    )
    components = connected_components(_find_links(nodes, max_distance, bucket_size))
    labelled_nodes = nodes.join(components.hint("merge"), "node", "left")
    return doc_fingerprints.join(
        labelled_nodes.hint("merge"), "fingerprint"
    ).selectExpr("doc_id", "fingerprint", "ifnull(component, node) AS component_id")


def _find_links(nodes: DataFrame, max_distance: int, bucket_size: int) -> DataFrame:
    """Return enough edges to connect all nodes whose fingerprints are within ``max_distance``."""
    # Bit 32 distinguishes the anchors of the two halves.
    low_half = f"fingerprint & {2**HALF_BITS - 1}"
    high_half = f"shiftrightunsigned(fingerprint, {HALF_BITS}) + {2**HALF_BITS}"
    halves = nodes.selectExpr("*", f"explode(array({low_half}, {high_half})) AS half")
    assigned = halves.withColumn(
        "anchor", codewords_within(F.col("half"), COVERING_RADIUS)[0]
    )
    skewed_anchors = (
        assigned.groupBy("anchor").count().filter(F.col("count") > bucket_size)
    )
    salt = F.expr(
        f"pmod(xxhash64(fingerprint), ceil(ifnull(count, 1) / {bucket_size}))"
    )
    assigned = attach(assigned, skewed_anchors.hint("merge"), "anchor")
    assigned = stored(assigned.withColumn("pack", salt), "residents")
    probe_radius = COVERING_RADIUS + max_distance // 2
    probes = assigned.withColumn(
        "anchor", F.explode(codewords_within(F.col("half"), probe_radius))
    )

    def collect_buckets(df: DataFrame, side: str) -> DataFrame:
        members = F.expr("collect_list(struct(node, fingerprint)) AS members")
        return (
            df.groupBy("anchor", "pack")
            .agg(members)
            .selectExpr(
                "anchor",
                f"members.node AS {side}s",
                f"members.fingerprint AS {side}_bits",
            )
        )

    # Spark estimates the probe side as no larger than the assigned side, and would broadcast it.
    bucket_pairs = collect_buckets(assigned, "resident").join(
        collect_buckets(probes, "visitor").hint("merge"), "anchor"
    )
    # Matching fingerprints probe each other's anchors, so only one direction is needed.
    bucket_pairs = bucket_pairs.filter("array_min(visitors) < array_max(residents)")
    repartitioned = bucket_pairs.repartition(
        "anchor", F.array_min("residents"), F.array_min("visitors")
    )
    compare = partial(_compare_fingerprints, max_distance=max_distance)
    return repartitioned.mapInArrow(compare, "node BIGINT, other BIGINT").filter(
        "node <> other"
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle: int
) -> Iterator[pa.RecordBatch]:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    for batch in rebatch_by_text_size(batches):
        words = WordIndex(pc.ascii_lower(batch["text"]))
        shingle_lengths = np.minimum(words.counts, shingle)
        shingle_counts = np.where(
            shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
        )
        doc_indices = run_indices(shingle_counts)
        shingles = words.phrases(
            concat_ranges(words.first[:-1], shingle_counts),
            shingle_lengths[doc_indices],
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(doc_indices)
        )
        result = np.empty((len(batch), 8), np.uint8)
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                doc_indices * 256 + byte_values, minlength=len(batch) * 256
            ).reshape(-1, 256)
            result[:, byte_index] = np.packbits(
                2 * (histogram @ byte_to_bits) > shingle_counts[:, None]
            )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": result.view("<i8")[:, 0]}
        )


def _compare_fingerprints(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare probes with assigned fingerprints, emitting one edge per node instead of all pairs."""
    for batch in batches:
        star_edges = []
        columns = ("residents", "resident_bits", "visitors", "visitor_bits")
        for assigned_nodes, assigned_bits, probe_nodes, probe_bits in zip(
            *(split(batch[c]) for c in columns)
        ):
            for offset in range(0, len(probe_nodes), PROBES_PER_BATCH):
                differing_bits = (
                    probe_bits[offset : offset + PROBES_PER_BATCH, None] ^ assigned_bits
                )
                row, column = np.nonzero(
                    np.bitwise_count(differing_bits.view("u8")) <= max_distance
                )
                star_edges.append(
                    find_component_roots(
                        probe_nodes[offset + row], assigned_nodes[column]
                    )
                )
        nodes, roots = find_component_roots(*map(np.concatenate, zip(*star_edges)))
        yield pa.record_batch({"node": nodes, "other": roots})
