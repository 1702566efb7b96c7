"""k-NN kernel for one group of queries: rank each id's neighbors and average the nearest votes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastekin.kernels.arrays import flat, lengths, concat_ranges, to_list_array
from tastekin.kernels.rows import CombineFn, sum_row


class _Cells(NamedTuple):
    """Sparse matrix cells sorted by ``keys``, with ``ids`` as indices into the sorted distinct ids."""

    keys: np.ndarray
    ids: np.ndarray
    values: np.ndarray

    def some(self, selector: np.ndarray) -> "_Cells":
        return self._make(field[selector] for field in self)


def compute_knn_weighted_means(
    queries: pa.Table,
    packed_cells: pa.Table,
    unpacked_cells: pa.Table,
    combine: CombineFn,
    k_values: Sequence[int],
    rivals: int,
) -> pa.Table:
    """Compute the weighted ``means`` of the nearest neighbors' votes per query ``id`` and ``key``.

    There is one mean for each k in the ascending ``k_values``, null if none of the top k voted.
    ``rivals`` is the total number of candidate neighbors. Those that share no key with the query
    id score 0, and so outrank every negative score.

    A row of ``packed_cells`` has ``values`` if a query id has a value for its key, and ``votes`` if
    that key is queried. Its ids are split into 32-bit halves, ``lows`` and ``highs``, the latter
    null if they are all 0. ``unpacked_cells`` holds all cells of the keys that are not packed.
    The query ids' own cells are included in these two tables.
    """
    if not len(queries):
        return pa.table({})
    queries = queries.select(["id", "key"]).sort_by("id")
    ids, cells, votes = _unpack_cells(packed_cells, unpacked_cells)
    query_cells = cells.some(
        np.isin(ids, queries["id"].to_numpy(), kind="sort")[cells.ids]
    )
    query_cells = query_cells.some(np.argsort(query_cells.ids, kind="stable"))
    query_ids = np.unique(query_cells.ids)
    cell_starts, cell_counts = _find_runs(cells.keys, query_cells.keys)
    vote_starts, vote_counts = _find_runs(votes.keys, queries["key"].to_numpy())
    groups = zip(
        query_ids,
        _find_run_slices(query_cells.ids, query_ids),
        _find_run_slices(queries["id"].to_numpy(), ids[query_ids]),
    )
    weighted_sums, total_weights = np.zeros((2, len(queries), len(k_values)))
    position_by_id = np.full(len(ids), -1)
    for query_id, cell_slice, query_slice in groups:
        matched_indices = concat_ranges(
            cell_starts[cell_slice], cell_counts[cell_slice]
        )
        entries = {
            "ids": cells.ids[matched_indices],
            "values": cells.values[matched_indices],
        }
        entries["value"] = query_cells.values[cell_slice].repeat(
            cell_counts[cell_slice]
        )
        top_k = sum_row(query_id, entries, combine, k_values[-1])
        scores = top_k["scores"]
        ranks = np.arange(1, len(scores) + 1) + (scores < 0) * (
            rivals - top_k["nonzeros"]
        )
        neighbors = top_k["ids"][ranks <= k_values[-1]]
        vote_indices = concat_ranges(vote_starts[query_slice], vote_counts[query_slice])
        position_by_id[neighbors] = np.arange(len(neighbors))
        voter_positions = position_by_id[votes.ids[vote_indices]]
        position_by_id[neighbors] = -1
        neighbor_votes = np.flatnonzero(voter_positions >= 0)
        query_rows = np.arange(query_slice.start, query_slice.stop).repeat(
            vote_counts[query_slice]
        )[neighbor_votes]
        neighbor_positions = voter_positions[neighbor_votes]
        slots = query_rows, np.searchsorted(k_values, ranks[neighbor_positions])
        np.add.at(
            weighted_sums,
            slots,
            scores[neighbor_positions] * votes.values[vote_indices[neighbor_votes]],
        )
        np.add.at(total_weights, slots, np.abs(scores[neighbor_positions]))
    rows_with_votes = np.flatnonzero(total_weights.any(axis=1))
    weighted_sums, total_weights = (
        sums[rows_with_votes].cumsum(axis=1).ravel()
        for sums in (weighted_sums, total_weights)
    )
    means = pa.array(
        weighted_sums / np.where(total_weights > 0, total_weights, 1),
        mask=total_weights == 0,
    )
    return queries.take(rows_with_votes).append_column(
        "means", to_list_array(means, np.full(len(rows_with_votes), len(k_values)))
    )


def _unpack_cells(
    packed_cells: pa.Table, unpacked_cells: pa.Table
) -> tuple[np.ndarray, _Cells, _Cells]:
    """Return the distinct ids, nonzero values and votes across packed and unpacked cells."""
    counts = lengths(packed_cells["lows"])
    lows, highs = (
        flat(packed_cells[half]).astype(np.int64) for half in ("lows", "highs")
    )
    full_ids = lows & 0xFFFFFFFF
    full_ids[(lengths(packed_cells["highs"]) > 0).repeat(counts)] |= highs << 32
    ids, id_indices = np.unique(
        np.append(full_ids, unpacked_cells["id"]), return_inverse=True
    )
    keys = np.append(
        packed_cells["key"].to_numpy().repeat(counts), unpacked_cells["key"]
    )

    def extract_cells(name: str) -> _Cells:
        packed_column = packed_cells[f"{name}s"]
        is_present = np.append(
            (lengths(packed_column) > 0).repeat(counts),
            np.ones(len(unpacked_cells), bool),
        )
        cells = _Cells(
            keys[is_present],
            id_indices[is_present],
            np.append(flat(packed_column), unpacked_cells[name]),
        )
        return cells.some(np.argsort(cells.keys, kind="stable"))

    values = extract_cells("value")
    return ids, values.some(values.values != 0), extract_cells("vote")


def _find_runs(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and run length of each target in a sorted array."""
    starts = sorted_values.searchsorted(targets)
    return starts, sorted_values.searchsorted(targets, "right") - starts


def _find_run_slices(sorted_values: np.ndarray, targets: np.ndarray) -> list[slice]:
    return [
        slice(start, start + count)
        for start, count in zip(*_find_runs(sorted_values, targets))
    ]
