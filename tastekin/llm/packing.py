"""Best-fit packing of pieces into training sequences, using an island-model genetic algorithm.

Pieces are sorted by length and assigned round-robin to shards of bounded size, so every shard
matches the corpus's length distribution, even when many pieces have the same length. Several
islands search each shard in parallel, each as a separate Spark group. Between epochs, a shuffle
migrates each island's best packing to the next island.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.kernels.arrays import run_offsets, flat, split, to_batch
from tastekin.llm.frames import stored, materialize_with_aggregate, unwrap_rows
from tastekin.llm.genetic import Island
from tastekin.scaling.skew import add_rank

_POPULATION_SCHEMA = (
    "shard BIGINT, island BIGINT, place BIGINT, sizes ARRAY<BIGINT>, bins ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Search parameters for the genetic packing algorithm.

    Attributes:
        shard_size: maximum pieces per shard. Each shard may leave one sequence partially filled.
        islands: populations per shard, arranged in a ring topology.
        epochs: rounds of evolution. Each island's best packing migrates after every round.
        generations: generations per epoch.
        population: packings per island.
        seed: random seed. The same seed and pieces give the same result on any cluster.
    """

    shard_size: int = 8192
    islands: int = 3
    epochs: int = 3
    generations: int = 8
    population: int = 6
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, using as few sequences as the search finds.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as produced by
    ``tokenize_into_pieces``; any other length raises ``ValueError``. Sequences are contiguous from
    offset 0. Every row is packed, including duplicates and rows with null ids, and empty input
    gives empty output. Other columns are preserved, but existing ``sequence_id`` and ``offset``
    columns are overwritten. Ties in length are broken by id, so reruns are deterministic.
    """
    indexed_pieces = pieces.select(
        F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")
    )
    invalid_count_expr = (
        f"count_if(NOT ifnull(row.length BETWEEN 1 AND {capacity}, false))"
    )
    indexed_pieces, num_invalid = materialize_with_aggregate(
        indexed_pieces, "pieces", invalid_count_expr
    )
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces have no length between 1 and {capacity}."
        )
    shards = _group_into_shards(indexed_pieces, config.shard_size)
    population = shards.selectExpr(
        "shard",
        f"explode(sequence(0L, {config.islands - 1})) AS island",
        "0L AS place",
        "sizes",
        "CAST(array() AS ARRAY<BIGINT>) AS bins",
    )
    for epoch in range(config.epochs):
        population = _run_epoch(population, capacity, config, epoch)
    layouts = (
        population.filter("place = 0")
        .groupBy("shard")
        .applyInArrow(
            lambda elites: _select_best_layout(elites, capacity),
            "shard BIGINT, bins ARRAY<BIGINT>, offsets ARRAY<BIGINT>",
        )
    )
    assignments = shards.join(layouts, "shard").selectExpr(
        "shard", "inline(arrays_zip(numbers, bins, offsets)) AS (number, bin, offset)"
    )
    sequence_id = F.col("shard") * config.shard_size + F.col("bin")
    packed = indexed_pieces.join(stored(assignments, "places"), "number")
    return unwrap_rows(packed, sequence_id=sequence_id, offset=F.col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, and piece ``doc_ids`` and ``offsets``."""
    parts = F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _group_into_shards(indexed_pieces: DataFrame, shard_size: int) -> DataFrame:
    """Return one row per ``shard``, with its pieces' row ids (``numbers``) and ``sizes``."""
    lengths = indexed_pieces.selectExpr(
        "number", "row.doc_id", "row.piece", "bigint(row.length) AS size"
    )
    num_shards = max(1, ceil(lengths.count() / shard_size))
    ranked = add_rank(lengths, [], [F.desc("size"), F.asc("doc_id"), F.asc("piece")])
    members = ranked.groupBy(F.expr(f"rank % {num_shards} AS shard")).agg(
        F.expr("sort_array(collect_list(struct(rank, number, size))) AS members")
    )
    shards = members.selectExpr(
        "shard", "members.number AS numbers", "members.size AS sizes"
    )
    return stored(shards, "shards")


def _run_epoch(
    population: DataFrame, capacity: int, config: PackingConfig, epoch: int
) -> DataFrame:
    """Evolve each island, then migrate a copy of its best packing to the next island."""

    def evolve_island(members: pa.Table) -> pa.Table:
        shard = members["shard"][0].as_py()
        island_id = members["island"][0].as_py()
        rng = np.random.default_rng([config.seed, shard, island_id, epoch])
        island = Island(flat(members["sizes"][:1]), capacity, rng)
        packings = [
            bins for bins in split(members.sort_by("place")["bins"]) if len(bins)
        ]
        evolved = island.evolve(packings, config.population, config.generations)
        rows = [
            {
                "shard": shard,
                "island": island_id,
                "place": rank,
                "sizes": island.sizes,
                "bins": bins,
            }
            for rank, bins in enumerate(evolved)
        ]
        migrant = rows[0] | {
            "island": (island_id + 1) % config.islands,
            "place": config.population,
        }
        return pa.table(to_batch([*rows, migrant]))

    # Populations are small but CPU-heavy, so fix the partition count to prevent size-based coalescing.
    num_partitions = int(
        population.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    islands = population.repartition(num_partitions, "shard", "island").groupBy(
        "shard", "island"
    )
    return islands.applyInArrow(evolve_island, _POPULATION_SCHEMA)


def _select_best_layout(elites: pa.Table, capacity: int) -> pa.Table:
    """Select a shard's lowest-cost packing and return each piece's bin and token offset in it."""
    sizes = flat(elites["sizes"][:1])
    evaluator = Island(sizes, capacity, np.random.default_rng(0))
    bins = min(split(elites.sort_by("island")["bins"]), key=evaluator.cost)
    order = np.argsort(bins, kind="stable")
    global_offsets = run_offsets(sizes[order])[:-1]
    offsets = np.empty_like(global_offsets)
    offsets[order] = (
        global_offsets - global_offsets[np.searchsorted(bins[order], bins[order])]
    )
    layout = {"shard": elites["shard"][0].as_py(), "bins": bins, "offsets": offsets}
    return pa.table(to_batch([layout]))
