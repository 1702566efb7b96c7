"""Kernels for one tile of sparse vectors, given as tables of ``id``, sorted ``keys`` and ``values``.

``own`` and ``askers`` hold the query vectors. ``others`` and ``voters`` hold the candidate
neighbours they are compared with.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from math import ceil

import numpy as np
import pyarrow as pa

from tastekin.functions.numbers import EPSILON
from tastekin.kernels.arrays import (
    top_n_indices,
    run_offsets,
    flat,
    lengths,
    run_indices,
    concat_ranges,
    to_batch,
    to_list_array,
)
from tastekin.kernels.half_spaces import sum_abs_inner_products, crosses_hyperplane

# Dense multiplication is cheaper for keys that occur in more than 1/N of the vectors.
DENSE_FROM = 64
SCORES_AT_ONCE = 1 << 20
ROUGH_SCORES_AT_ONCE = 1 << 22
LOOKUPS_AT_ONCE = 1 << 16
# If more than 1/N of the pairs pass the prefilter, a full scan is cheaper than per-pair lookups.
LOOKED_UP_BELOW = 32
# Above this dimensionality, few of a tree's bounding boxes lie entirely on one side of a hyperplane.
TREE_DIMENSIONS = 8

# Takes two tables and yields the similarities of the first with the second, in batches of rows.
CompareFn = Callable[[pa.Table, pa.Table], Iterator[np.ndarray]]
# Takes askers and voters (which also have ``devs`` and ``heads``) and returns the weighted
# deviation sums and absolute weight sums.
VoteSumFn = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]]

_NEAREST = pa.schema(
    {"row": pa.int64(), "ids": pa.list_(pa.int64()), "scores": pa.list_(pa.float64())}
    | {"positives": pa.int64(), "nonzeros": pa.int64()}
)


def inner_products(
    own: pa.Table, others: pa.Table, counted: bool = False, precision: type = np.float64
) -> Iterator[np.ndarray]:
    """Yield the inner products of ``own`` with all of ``others``, in batches of ``own`` rows.

    If ``counted`` is true, every value is treated as 1, which gives the number of shared keys.
    """

    def to_coo(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
        keys = flat(table["keys"])
        values = np.ones(len(keys)) if counted else flat(table["values"])
        return (
            run_indices(lengths(table["keys"])),
            keys,
            values.astype(precision, copy=False),
        )

    other_rows, other_keys, other_values = to_coo(others)
    keys, counts = np.unique(other_keys, return_counts=True)
    key_order = np.argsort(other_keys, kind="stable")
    starts = run_offsets(counts)
    is_dense = counts * DENSE_FROM > len(others)
    dense_others = _to_dense(
        other_rows, other_keys, other_values, len(others), keys[is_dense]
    )
    scores_per_batch = (
        SCORES_AT_ONCE if precision is np.float64 else ROUGH_SCORES_AT_ONCE
    )
    for batch in own.to_batches(ceil(scores_per_batch / max(dense_others.shape))):
        row, key, value = to_coo(batch)
        scores = _to_dense(row, key, value, len(batch), keys[is_dense]) @ dense_others.T
        key_idx = keys[:-1].searchsorted(key)
        match_counts = np.where(
            (keys[key_idx] == key) & ~is_dense[key_idx], counts[key_idx], 0
        )
        match_idx = key_order[concat_ranges(starts[key_idx], match_counts)]
        flat_idx = row.repeat(match_counts) * len(others) + other_rows[match_idx]
        np.add.at(
            scores.reshape(-1),
            flat_idx,
            value.repeat(match_counts) * other_values[match_idx],
        )
        yield scores


def cosines(own: pa.Table, others: pa.Table) -> Iterator[np.ndarray]:
    """Yield batches of cosine similarities. The vectors must have unit length."""
    return (block.clip(-1, 1) for block in inner_products(own, others))


def overlaps_over_unions(own: pa.Table, others: pa.Table) -> Iterator[np.ndarray]:
    """Yield batches of Jaccard similarities. Every value must be the size of its vector's full set."""
    own_sizes, other_sizes = (
        flat(t["values"])[run_offsets(lengths(t["values"]))[:-1]] for t in (own, others)
    )
    for intersections in inner_products(own, others, counted=True):
        batch_sizes, own_sizes = np.split(own_sizes, [len(intersections)])
        yield intersections / (batch_sizes[:, None] + other_sizes - intersections)


def nearest(
    own: pa.Table,
    others: pa.Table,
    keep: int,
    compare: CompareFn = cosines,
    selves: bool = False,
) -> pa.Table:
    """Find each vector's top ``keep`` neighbours in a tile, as records matching ``rows.sum_row``.

    Self-matches are excluded unless ``selves`` is true. If ``own`` has a ``bar`` threshold column,
    scores below the threshold are counted but left out of the neighbour list.
    """
    if not len(own) or not len(others):
        return _NEAREST.empty_table()
    all_ids, records = others["id"].to_numpy(), []
    thresholds = (
        own["bar"].to_numpy()
        if "bar" in own.column_names
        else np.full(len(own), -np.inf)
    )
    score_rows = chain.from_iterable(compare(own, others))
    for row_id, threshold, all_scores in zip(
        own["id"].to_pylist(), thresholds, score_rows
    ):
        is_candidate = (np.abs(all_scores) >= EPSILON) & (selves or all_ids != row_id)
        ids = all_ids[is_candidate]
        scores = all_scores[is_candidate]
        top_idx = np.flatnonzero(scores >= threshold)
        num_positive = np.count_nonzero(scores > 0)
        top_idx = top_idx[top_n_indices(ids[top_idx], scores[top_idx], keep)]
        fields = row_id, ids[top_idx], scores[top_idx], num_positive, len(ids)
        records.append(dict(zip(_NEAREST.names, fields)))
    return pa.table(to_batch(records))


def nearest_above(own: pa.Table, others: pa.Table, keep: int) -> pa.Table:
    """Find cosine neighbours that reach the ``bar`` threshold set by each vector's current list.

    Unlike with ``nearest``, the returned lists may be unsorted and longer than ``keep``.

    Few scores reach a positive threshold, so pairs are prefiltered in single precision with a
    margin for worst-case rounding error, and only those that pass are scored exactly. A list with
    a positive threshold is already full of positive scores, so further ones need not be counted.
    """
    if not len(own) or not len(others):
        return _NEAREST.empty_table()
    is_full = own["bar"].to_numpy() > 0
    own, unfilled = own.filter(is_full).combine_chunks(), own.filter(~is_full)
    thresholds = own["bar"].to_numpy()
    ids = own["id"].to_numpy()
    prefilter_thresholds = (
        thresholds - (lengths(own["keys"]) + 4) * np.finfo(np.float32).eps
    ).astype(np.float32)
    candidates = [np.empty(0, int)]
    needs_full_scan = np.zeros(len(own), bool)
    start = 0
    for approx_scores in inner_products(own, others, precision=np.float32):
        rows = slice(start, start + len(approx_scores))
        pairs = np.flatnonzero(approx_scores >= prefilter_thresholds[rows, None])
        counts = np.bincount(pairs // len(others), minlength=len(approx_scores))
        needs_full_scan[rows] = counts > max(
            keep, min(len(others) / LOOKED_UP_BELOW, 4 * keep)
        )
        candidates.append(
            start * len(others) + pairs[~needs_full_scan[rows].repeat(counts)]
        )
        start += len(approx_scores)
    row, other = np.divmod(np.concatenate(candidates), len(others))
    scores = _pair_inner_products(own, others, row, other)
    other_ids = others["id"].to_numpy()[other]
    is_match = (scores >= np.maximum(thresholds[row], EPSILON)) & (
        other_ids != ids[row]
    )
    matched_rows, sizes = np.unique(row[is_match], return_counts=True)
    lists = to_list_array(other_ids[is_match], sizes), to_list_array(
        scores[is_match].clip(-1, 1), sizes
    )
    prefiltered_results = pa.table(
        [ids[matched_rows], *lists, sizes, sizes], schema=_NEAREST
    )
    full_scan_results = nearest(
        pa.concat_tables([unfilled, own.filter(needs_full_scan)]), others, keep
    )
    return pa.concat_tables([prefiltered_results, full_scan_results])


def shortlists(
    batches: Iterable[pa.RecordBatch], keep: int
) -> Iterator[pa.RecordBatch]:
    """Reduce concatenated neighbour lists from ``nearest`` to the top ``keep`` entries per row."""
    for batch in filter(len, batches):
        ids, scores, sizes = (
            flat(batch["ids"]),
            flat(batch["scores"]),
            lengths(batch["ids"]),
        )
        top_idx = [
            start + top_n_indices(ids[start:end], scores[start:end], keep)
            for start, end in pairwise(run_offsets(sizes))
        ]
        top_idx, sizes = np.concatenate(top_idx), np.minimum(sizes, keep)
        lists = {
            "ids": to_list_array(ids[top_idx], sizes),
            "scores": to_list_array(scores[top_idx], sizes),
        }
        yield pa.record_batch({name: batch[name] for name in _NEAREST.names} | lists)


def listed_tallies(askers: pa.Table, voters: pa.Table) -> pa.Table:
    """Aggregate over each user's neighbour list for every movie in their ``asked`` column.

    ``pull`` is the sum of similarity-weighted deviations and ``force`` is the sum of absolute
    similarities, both over the neighbours who rated the movie. ``askers`` vectors hold similarities
    keyed by neighbour id, and ``voters`` vectors hold deviations keyed by movie id.
    """
    if not len(askers) or not len(voters):
        return pa.table({})
    users, user_idx = np.unique(voters["id"].to_numpy(), return_inverse=True)
    movies, movie_idx = np.unique(flat(voters["keys"]), return_inverse=True)
    cell_keys = movie_idx * len(users) + user_idx.repeat(lengths(voters["keys"]))
    sort_order = np.argsort(cell_keys)
    cell_keys = cell_keys[sort_order]
    deviations = flat(voters["values"])[sort_order]

    def lookup_indices(sorted_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Map ids to indices. Unknown ids get a negative sentinel that cannot match any cell."""
        idx = sorted_ids[:-1].searchsorted(ids)
        return np.where(sorted_ids[idx] == ids, idx, -len(users) * len(movies))

    movie_order = np.argsort(flat(askers["asked"]))
    query_movies = flat(askers["asked"])[movie_order]
    query_rows = run_indices(lengths(askers["asked"]))[movie_order]
    movie_offsets = np.maximum(lookup_indices(movies, query_movies), -1) * len(users)
    neighbour_idx = lookup_indices(users, flat(askers["keys"]))
    scores = flat(askers["values"])
    sizes = lengths(askers["keys"])[query_rows]
    starts = run_offsets(lengths(askers["keys"]))[query_rows]
    weighted_sums, weight_sums = np.zeros((2, len(query_movies)))
    split_points = np.flatnonzero(np.diff(run_offsets(sizes) // LOOKUPS_AT_ONCE))
    for chunk in np.split(np.arange(len(query_movies)), split_points):
        query_idx = run_indices(sizes[chunk])
        entry_idx = concat_ranges(starts[chunk], sizes[chunk])
        lookup_keys = movie_offsets[chunk][query_idx] + neighbour_idx[entry_idx]
        cell_idx = cell_keys[:-1].searchsorted(lookup_keys)
        weights = scores[entry_idx] * (cell_keys[cell_idx] == lookup_keys)
        weighted_sums[chunk] = np.bincount(
            query_idx, weights * deviations[cell_idx], len(chunk)
        )
        weight_sums[chunk] = np.bincount(query_idx, np.abs(weights), len(chunk))
    columns = {
        "user_id": askers["id"].take(query_rows),
        "movie_id": query_movies,
        "pull": weighted_sums,
        "force": weight_sums,
    }
    return pa.table(columns).filter(weight_sums > 0)


def cosine_tallies(askers: pa.Table, voters: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ``sum(dot * devs)`` and ``sum(abs(dot) * heads)`` over ``voters`` for each query."""
    deviations = voters["devs"].to_numpy()
    voter_counts = voters["heads"].to_numpy()
    shared_keys = np.intersect1d(flat(askers["keys"]), flat(voters["keys"]))
    if len(shared_keys) > TREE_DIMENSIONS:
        sums = [
            (block @ deviations, np.abs(block) @ voter_counts)
            for block in inner_products(askers, voters)
        ]
        return tuple(np.concatenate(sums, axis=1))
    query_matrix, voter_matrix = (
        _to_dense(
            run_indices(lengths(t["keys"])),
            flat(t["keys"]),
            flat(t["values"]),
            len(t),
            shared_keys,
        )
        for t in (askers, voters)
    )
    return query_matrix @ (deviations @ voter_matrix), sum_abs_inner_products(
        query_matrix, voter_matrix * voter_counts[:, None]
    )


def box_tallies(
    askers: pa.Table, boxes: pa.Table
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Compute ``cosine_tallies`` over the bounding boxes on one side of each query's hyperplane.

    Also returns the ids of the boxes that each hyperplane crosses. Per key, a box stores the
    ``centres`` and ``widths`` of its members' directions (both doubled) and the sums of their
    ``pulls`` and ``forces``.
    """
    counts = lengths(askers["keys"])
    values = flat(askers["values"])
    keys = to_list_array(flat(askers["keys"]), counts)

    def box_products(query_values: np.ndarray, col_name: str) -> np.ndarray:
        query_vectors = pa.table(
            {"keys": keys, "values": to_list_array(query_values, counts)}
        )
        box_vectors = pa.table({"keys": boxes["keys"], "values": boxes[col_name]})
        return np.concatenate(list(inner_products(query_vectors, box_vectors)))

    is_crossed = crosses_hyperplane(
        box_products(values, "centres"), box_products(np.abs(values), "widths")
    )
    weighted_sums = box_products(values, "pulls").sum(axis=1, where=~is_crossed)
    weight_sums = np.abs(box_products(values, "forces")).sum(axis=1, where=~is_crossed)
    crossed_ids = np.broadcast_to(boxes["id"].to_numpy(), is_crossed.shape)[is_crossed]
    return (
        weighted_sums,
        weight_sums,
        to_list_array(crossed_ids, is_crossed.sum(axis=1)),
    )


def jaccard_tallies(
    askers: pa.Table, voters: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the same sums as ``cosine_tallies``, weighted by Jaccard similarity instead."""
    voter_totals = np.column_stack(
        [voters["devs"].to_numpy(), voters["heads"].to_numpy()]
    )
    sums = [block @ voter_totals for block in overlaps_over_unions(askers, voters)]
    return tuple(np.concatenate(sums).T)


def _pair_inner_products(
    own: pa.Table, others: pa.Table, row: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Compute the inner product of ``own[row[i]]`` and ``others[other[i]]`` for each ``i``."""
    keys, key_codes = np.unique(flat(others["keys"]), return_inverse=True)
    cell_keys = run_indices(lengths(others["keys"])) * len(keys) + key_codes
    other_values = flat(others["values"])
    key_idx = keys[:-1].searchsorted(flat(own["keys"]))
    values = flat(own["values"]) * (keys[key_idx] == flat(own["keys"]))
    sizes = lengths(own["keys"])[row]
    starts = run_offsets(lengths(own["keys"]))[row]
    products = np.zeros(len(row))
    split_points = np.flatnonzero(np.diff(run_offsets(sizes) // LOOKUPS_AT_ONCE))
    for chunk in np.split(np.arange(len(row)), split_points):
        pair_idx = run_indices(sizes[chunk])
        entry_idx = concat_ranges(starts[chunk], sizes[chunk])
        lookup_keys = other[chunk][pair_idx] * len(keys) + key_idx[entry_idx]
        cell_idx = cell_keys[:-1].searchsorted(lookup_keys)
        terms = (
            values[entry_idx]
            * other_values[cell_idx]
            * (cell_keys[cell_idx] == lookup_keys)
        )
        products[chunk] = np.bincount(pair_idx, terms, len(chunk))
    return products


def _to_dense(
    row: np.ndarray,
    key: np.ndarray,
    value: np.ndarray,
    num_rows: int,
    column_keys: np.ndarray,
) -> np.ndarray:
    """Build a dense matrix from the COO entries whose key is in the sorted ``column_keys``."""
    dense = np.zeros((num_rows, len(column_keys)), np.result_type(value, np.float32))
    mask = np.isin(key, column_keys, kind="sort")
    dense[row[mask], column_keys.searchsorted(key[mask])] = value[mask]
    return dense
