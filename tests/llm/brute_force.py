"""Brute-force reference implementations of the corpus operators."""

import numpy as np
from xxhash import xxh64_intdigest


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    labels = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += [
                    other
                    for other in nodes
                    if other not in labels and has_edge(node, other)
                ]
    return labels


def find_repeated_positions(sequences, length):
    """Map each document ID to the positions covered by previously seen n-grams of ``length``."""
    seen, covered = set(), {}
    for doc_id, items in sorted(sequences.items()):
        covered[doc_id] = set()
        for start in range(len(items) - length + 1):
            if items[start : start + length] in seen:
                covered[doc_id].update(range(start, start + length))
            seen.add(items[start : start + length])
    return covered


def merge_into_spans(positions):
    """Merge consecutive positions into maximal half-open ``(start, end)`` spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
