"""Kernels that aggregate the stripes (partial products) of each row piece of a sparse product."""

from collections.abc import Callable, Iterable, Iterator
from enum import IntEnum
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tastekin.functions.numbers import FINE_SCORE_SCALE, EPSILON
from tastekin.kernels.arrays import (
    top_n_indices,
    run_offsets,
    flat,
    lengths,
    quantize_scores,
    to_batch,
)

# The entries of one row piece, as equal-length arrays keyed by column name.
Entries = dict[str, np.ndarray]
# Takes a row's id and entries, and returns the fields of its output record: integers and arrays.
Kernel = Callable[[int, Entries], dict]
# Takes, for every matched pair of cells, the slot of its output column and the two values.
CombineFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# A row group's stripes are materialized in batches of about this many entries.
ENTRIES_PER_BATCH = 1 << 17


class EntryRole(IntEnum):
    """The purpose of an entry: the first three build the similarities that weight the last two."""

    WALKED = 0
    LOOKED_UP = 1
    SHELVED = 2
    VOTE = 3
    CORRECTION = 4


def dot_product(slots: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the sum of the elementwise products per slot."""
    return np.bincount(slots, own * other)


def cosine(slots: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the cosine similarity per slot, assuming unit-length vectors."""
    return dot_product(slots, own, other).clip(-1, 1)


def overlap_over_union(
    slots: np.ndarray, own: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the Jaccard index per slot, assuming each cell's value is the size of its set."""
    intersection_sizes = np.bincount(slots)
    size_sums = np.empty(len(intersection_sizes))
    size_sums[slots] = own + other
    return intersection_sizes / (size_sums - intersection_sizes)


def sum_row(row: int, entries: Entries, combine: CombineFn, keep: int | None) -> dict:
    """Aggregate entries into a score per id; with ``keep``, return only the top-scoring other ids."""
    ids, slots = np.unique(entries["ids"], return_inverse=True)
    scores = combine(slots, entries["value"], entries["values"]).astype(
        float, copy=False
    )
    scores[np.abs(scores) < EPSILON] = 0.0
    if keep is None:
        return {"ids": ids, "scores": scores, "commons": np.bincount(slots)}
    is_candidate = (scores != 0) & (ids != row)
    ids = ids[is_candidate]
    scores = scores[is_candidate]
    top_indices = top_n_indices(ids, scores, keep)
    num_positive = np.count_nonzero(scores > 0)
    return {
        "ids": ids[top_indices],
        "scores": scores[top_indices],
        "positives": num_positive,
        "nonzeros": len(ids),
    }


def sum_row_twice(
    row: int, entries: Entries, first: CombineFn, second: CombineFn, keep: int
) -> dict:
    """Concatenate the ``sum_row`` results for the primary values and the ``second`` values.

    The second result starts at index ``cut``. Only positive scores are returned.
    """
    second_entries = entries | {
        "value": entries["own_second"],
        "values": entries["seconds"],
    }
    results = sum_row(row, entries, first, keep), sum_row(
        row, second_entries, second, keep
    )
    ids, scores = (
        [r[name][: r["positives"]] for r in results] for name in ("ids", "scores")
    )
    return {
        "ids": np.concatenate(ids),
        "scores": np.concatenate(scores),
        "cut": len(ids[0]),
    }


def sum_row_above(row: int, entries: Entries, combine: CombineFn) -> dict:
    """Apply ``sum_row`` to the upper triangle: all ids greater than the row's own."""
    return sum_row(row, _select_entries(entries, entries["ids"] > row), combine, None)


def sum_row_once_each(
    row: int, entries: Entries, combine: CombineFn, keep: int
) -> dict:
    """Apply ``sum_row`` after deduplicating the entries by id and ``via`` key."""
    return sum_row(row, _deduplicate_entries(entries), combine, keep)


def best_with_causes(row: int, entries: Entries, keep: int) -> dict:
    """Return the top positive dot products, each with the ``via`` key that contributed most.

    An id with any NaN value is excluded.
    """
    ids, slots = np.unique(entries["ids"], return_inverse=True)
    via = entries["via"]
    contributions = entries["value"] * entries["values"]
    scores = np.bincount(slots, contributions)
    positive_indices = np.flatnonzero(scores >= EPSILON)
    top_indices = positive_indices[
        top_n_indices(ids[positive_indices], scores[positive_indices], keep)
    ]
    order = np.lexsort((via, -quantize_scores(contributions), slots))
    top_contributors = via[order[slots[order].searchsorted(top_indices)]]
    return {
        "ids": ids[top_indices],
        "scores": scores[top_indices],
        "causes": top_contributors,
    }


def within_reach(row: int, entries: Entries) -> dict:
    """Return the other ids whose dot product has an upper bound of at least the threshold ``bar``.

    The bound is the partial dot product plus a bound on the remainder, which is less than
    ``unread`` and at most ``own_head`` times the id's ``heads`` value.
    """
    ids, first_indices, slots = np.unique(
        entries["ids"], return_index=True, return_inverse=True
    )
    remainder_bounds = np.minimum(
        entries["unread"][0], entries["own_head"][0] * entries["heads"][first_indices]
    )
    upper_bounds = (
        dot_product(slots, entries["value"], entries["values"]) + remainder_bounds
    )
    return {"ids": ids[(upper_bounds >= entries["bar"][0]) & (ids != row)]}


def within_rank(
    row: int, entries: Entries, combine: CombineFn, keep: int, rivals: int
) -> dict:
    """Return the nonzero scores of the voting ids in the top ``keep`` of all ``rivals`` candidates.

    Candidates that share no key with the row score 0, and so outrank every negative score.
    """
    is_vote = entries["role"] == EntryRole.VOTE
    top_k = sum_row(row, _select_entries(entries, ~is_vote), combine, keep)
    ids, scores = top_k["ids"], top_k["scores"]
    ranks = np.arange(len(ids)) + (scores < 0) * (rivals - top_k["nonzeros"])
    is_top_voter = (ranks < keep) & np.isin(ids, entries["ids"][is_vote], kind="sort")
    return {"ids": ids[is_top_voter], "scores": scores[is_top_voter]}


def stock_shelf(row: int, entries: Entries, combine: CombineFn, depth: int) -> dict:
    """Return the top ``depth`` positive scores, plus up to two more that bound all the others.

    Ranking is by quantized score, then id. The two bounds are the highest remaining score that
    ties with the last one after quantization, and the highest score that quantizes lower.
    """
    ids, slots = np.unique(entries["ids"], return_inverse=True)
    scores = combine(slots, entries["value"], entries["values"])
    ids, scores = ids[scores > 0], scores[scores > 0]
    quantized = np.rint(scores * FINE_SCORE_SCALE)
    selected, remaining = np.split(np.argsort(-quantized, kind="stable"), [depth])
    for group in np.split(
        remaining, [np.count_nonzero(quantized[remaining] == quantized[selected[-1:]])]
    ):
        selected = np.append(selected, group[np.argsort(scores[group])[-1:]])
    return {"ids": ids[selected], "scores": scores[selected]}


def weigh_votes(row: int, entries: Entries, combine: CombineFn) -> dict:
    """Sum the score-weighted votes and the absolute scores per ``via`` key.

    A correction contributes only the difference between its full score and its lookup-only score.
    The row's own vote always has score 1, so it needs no similarity entries.
    """
    is_vote = entries["role"] >= EntryRole.VOTE
    votes = _deduplicate_entries(_select_entries(entries, is_vote))
    voters, voter_indices = np.unique(votes["ids"], return_inverse=True)
    matches = _select_entries(entries, ~is_vote & (len(voters) > 0))
    matches = _deduplicate_entries(
        _select_entries(
            matches,
            voters[np.searchsorted(voters[:-1], matches["ids"])] == matches["ids"],
        )
    )

    def compute_weights(similarity_entries: Entries) -> np.ndarray:
        scores = np.zeros(len(voters))
        similarities = sum_row(row, similarity_entries, combine, None)
        scores[np.searchsorted(voters, similarities["ids"])] = similarities["scores"]
        return scores[voter_indices]

    full_weights = compute_weights(matches)
    already_counted = votes["role"] == EntryRole.CORRECTION
    full_weights[votes["ids"] == row] = 1.0
    if already_counted.any():
        already_counted = already_counted * compute_weights(
            _select_entries(matches, matches["role"] == EntryRole.LOOKED_UP)
        )
    keys, slots = np.unique(votes["via"], return_inverse=True)
    return {
        "keys": keys,
        "pulls": np.bincount(
            slots, (full_weights - already_counted) * votes["values"]
        ).astype(float),
        "forces": np.bincount(
            slots, np.abs(full_weights) - np.abs(already_counted)
        ).astype(float),
    }


def apply_by_row(
    batches: Iterable[pa.RecordBatch], kernel: Kernel
) -> Iterator[pa.RecordBatch]:
    """Apply a kernel to sorted stripes, producing one record per ``row`` and ``piece``."""
    for stripes in _rebatch_by_piece(batches):
        starts, sizes = _piece_starts(stripes), lengths(stripes["ids"])
        entries = {
            name: (
                flat(values)
                if pa.types.is_list(values.type)
                else values.to_numpy().repeat(sizes)
            )
            for name, values in zip(stripes.column_names, stripes.columns)
            if name not in ("row", "piece")
        }
        records = stripes.select(["row", "piece"]).take(starts).to_pylist()
        offsets = run_offsets(np.add.reduceat(sizes, starts)).tolist()
        for record, (start, end) in zip(records, pairwise(offsets)):
            record |= kernel(
                record["row"],
                {name: column[start:end] for name, column in entries.items()},
            )
        yield to_batch(records)


def apply_by_row_group(
    cells: pa.Table, packed_cells: pa.Table, key: list[str], kernel: Kernel
) -> pa.Table:
    """Join the cells of complete rows to ``packed_cells`` on ``key``, then run ``apply_by_row``.

    ``packed_cells`` holds a single copy of each packed record that the rows match.
    """
    cell_keys = cells.select([*key, "row"]).append_column(
        "cell", pa.array(np.arange(len(cells)))
    )
    packed_keys = packed_cells.select(key).append_column(
        "pack", pa.array(np.arange(len(packed_cells)))
    )
    joined = cell_keys.join(packed_keys, key, join_type="inner", use_threads=False)
    if not len(joined):
        return pa.table({})
    joined = joined.sort_by([("row", "ascending"), ("pack", "ascending")])
    cell_indices = joined["cell"].to_numpy()
    packed_indices = joined["pack"].to_numpy()
    cells, packed_cells = (
        cells.combine_chunks(),
        packed_cells.drop_columns(key).combine_chunks(),
    )
    split_points = np.flatnonzero(
        np.diff(
            run_offsets(lengths(packed_cells["ids"])[packed_indices])
            // ENTRIES_PER_BATCH
        )
    )

    def generate_stripes() -> Iterator[pa.RecordBatch]:
        for cell_chunk, packed_chunk in zip(
            np.split(cell_indices, split_points), np.split(packed_indices, split_points)
        ):
            columns = [
                np.zeros_like(cell_chunk),
                *cells.take(cell_chunk).columns,
                *packed_cells.take(packed_chunk).columns,
            ]
            names = ["piece", *cells.column_names, *packed_cells.column_names]
            yield from pa.table(columns, names).to_batches()

    return pa.Table.from_batches(apply_by_row(generate_stripes(), kernel))


def _select_entries(entries: Entries, mask: np.ndarray) -> Entries:
    indices = np.flatnonzero(mask)
    return {name: values[indices] for name, values in entries.items()}


def _deduplicate_entries(entries: Entries) -> Entries:
    """Keep one entry per id and ``via``. Only lookups repeat: once per group that an id is in."""
    role = entries["role"]
    ids = entries["ids"]
    via = entries["via"]
    keep_mask = (role == EntryRole.WALKED) | (role == EntryRole.VOTE)
    if keep_mask.all():
        return entries
    lookups = np.flatnonzero(~keep_mask)
    lookups = lookups[np.lexsort((ids[lookups], via[lookups]))]
    current, previous = lookups[1:], lookups[:-1]
    keep_mask[lookups] = np.append(
        True, (ids[current] != ids[previous]) | (via[current] != via[previous])
    )
    return _select_entries(entries, keep_mask)


def _rebatch_by_piece(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup stripes into roughly batch-sized tables, split only at row or piece boundaries."""
    buffered, current_piece = [], None
    for batch in filter(len, batches):
        last_start = int(_piece_starts(batch)[-1])
        piece = batch["row"][last_start], batch["piece"][last_start]
        if piece != current_piece and (buffered or last_start):
            yield pa.Table.from_batches([*buffered, batch[:last_start]])
            buffered = []
        buffered.append(batch[last_start:])
        current_piece = piece
    if buffered:
        yield pa.Table.from_batches(buffered)


def _piece_starts(stripes: pa.Table | pa.RecordBatch) -> np.ndarray:
    rows = stripes["row"].to_numpy()
    pieces = stripes["piece"].to_numpy()
    return np.flatnonzero(
        np.append(True, (rows[1:] != rows[:-1]) | (pieces[1:] != pieces[:-1]))
    )
