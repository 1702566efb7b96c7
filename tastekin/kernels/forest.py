"""Array-based union-find that reduces a bounded set of edges to one edge per node."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tastekin.kernels.arrays import splitmix64


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components in ``roots`` along the edges, labeling each by its smallest index."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    return (
        nodes,
        nodes[
            union_components(
                np.arange(len(nodes)), index[: len(left)], index[len(left) :]
            )
        ],
    )


def local_roots(
    batches: Iterator[pa.RecordBatch], seed: int | None
) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` in a partition to the ``root`` of minimum ``priority`` in its component.

    A node's priority is its hash under ``seed``, or the node id itself if ``seed`` is None.
    """
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, roots = find_component_roots(
        edges["node"].to_numpy(), edges["other"].to_numpy()
    )
    priority = (
        nodes
        if seed is None
        else splitmix64(splitmix64(nodes) + np.uint64(seed)).view(np.int64)
    )
    order = np.lexsort((priority, roots))
    root_indices = order[np.searchsorted(roots[order], roots)]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[root_indices], "priority": priority[root_indices]}
    )
