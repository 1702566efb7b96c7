"""Row-wise sparse matrix multiplication that avoids shuffling individual pairs.

Both factors are tables of cells: ``id``, the join ``key``, a ``value``, and ``degree``, the
number of cells the right factor has for that key. The right cells of a key are collected into
arrays (*packs*), and each left cell is joined to its key's packs to form *stripes*. Stripes are
partitioned by row and then summed, so pairs exist only inside a task, one row at a time.

In a large product, rows that share a home key form row groups (the ``crowd`` column). They join
mostly the same packs, so a pack is shuffled once per group and stripes are built inside the task.

To handle skew, a hot key's cells are split into packs of about ``Limits.pack_size``, and a wide
row's entries into *pieces* of at most about ``Limits.piece_size``.
"""

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil, inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.functions.numbers import snap_to_zero
from tastekin.kernels import rows as kernels
from tastekin.scaling.homes import picks, seats
from tastekin.scaling.skew import attach, estimate_task_count
from tastekin.session import Limits
from tastekin.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
)

# Wide rows are shuffled entry by entry, which costs several times more, so they use smaller pieces.
LOOSE_ENTRY_COST = 6
# A row group holds only packs, not expanded entries, so it can cover this many pieces.
PIECES_PER_CROWD = 4
_SCORES = "ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
_ALL_SCORES = f"{_SCORES}, commons ARRAY<BIGINT>"
_BEST_SCORES = f"{_SCORES}, positives BIGINT, nonzeros BIGINT"
# A row matches its own id on every key, so partitioning by id cannot spread those entries.
_NOT_OWN = "piece = 0 OR ids[0] <> row"

# Takes stripes that were split into pieces and drops the entries their kernel does not need.
RowFilter = Callable[[DataFrame], DataFrame]


def to_factor(df: DataFrame, id: str, key: str, value: str, degree: str) -> DataFrame:
    """Project columns or SQL expressions onto the factor schema."""
    return df.selectExpr(
        f"{id} AS id",
        f"{key} AS key",
        f"double({value}) AS value",
        f"{degree} AS degree",
    )


def multiply(
    left: DataFrame,
    right: DataFrame,
    size: int,
    combine: kernels.CombineFn = kernels.dot_product,
    keep: int | None = None,
) -> DataFrame:
    """Return the product as one record per ``row`` and ``piece``; an unsplit row has only piece 0.

    A record lists the right ``ids`` that share a key with the row, their ``scores``, and the
    number of shared keys in ``commons``. With ``keep``, it lists only the top ``keep`` nonzero
    scores of other ids, best first, and counts all such scores in ``nonzeros`` and ``positives``.

    ``size`` is an upper bound on the number of right cells.
    """
    fields = _ALL_SCORES if keep is None else _BEST_SCORES
    kernel = partial(kernels.sum_row, combine=combine, keep=keep)
    return _product(
        left, right, size, kernel, fields, None if keep is None else _drop_self_entries
    )


def multiply_two_values(
    cells: DataFrame,
    size: int,
    first: kernels.CombineFn,
    second: kernels.CombineFn,
    keep: int,
) -> DataFrame:
    """Compute the self-products of a factor's ``value`` and ``second`` columns in one pass.

    Returns the records produced by ``kernels.sum_row_twice``.
    """
    kernel = partial(kernels.sum_row_twice, first=first, second=second, keep=keep)
    left = cells.withColumnRenamed("second", "own_second")
    return _product(
        left, cells, size, kernel, f"{_SCORES}, cut BIGINT", _drop_self_entries
    )


def multiply_with_local_aggregation(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the dot product ``score`` and ``common`` key count for each ``row`` and ``id``.

    Intended for rows with far more entries than there are ids. Entries are aggregated map-side, so
    only partial sums are shuffled.
    """
    joined = stripes(left.withColumnRenamed("id", "row"), right)
    joined = joined.selectExpr(
        "row", "value", "inline(arrays_zip(ids, values)) AS (id, other)"
    )
    score = snap_to_zero(F.expr("sum(value * other)")).alias("score")
    return joined.groupBy("row", "id").agg(score, F.count("*").alias("common"))


def find_top_with_contributors(
    left: DataFrame, right: DataFrame, size: int, keep: int
) -> DataFrame:
    """Apply ``kernels.best_with_causes`` per piece; return ``row``, ``id``, ``score``, ``cause``."""
    kernel = partial(kernels.best_with_causes, keep=keep)
    fields = f"{_SCORES}, causes ARRAY<BIGINT>"
    records = _product(
        left.withColumn("via", F.col("key")), right, size, kernel, fields
    )
    return explode_parallel_arrays(
        records, "row", id="ids", score="scores", cause="causes"
    )


def multiply_distinct(
    left: DataFrame, right: DataFrame, size: int, combine: kernels.CombineFn, keep: int
) -> DataFrame:
    """Like ``multiply``, for factors with a ``role``; count each id pair once per ``via`` value."""
    kernel = partial(kernels.sum_row_once_each, combine=combine, keep=keep)
    return _product(left, right, size, kernel, _BEST_SCORES)


def aggregate_weighted_votes(
    left: DataFrame, right: DataFrame, size: int, combine: kernels.CombineFn
) -> DataFrame:
    """Weight vote cells by ``multiply_distinct``-style scores in the task that computes them.

    Returns ``row``, ``key`` (the vote's ``via`` value), ``pull`` (the sum of score times vote) and
    ``force`` (the sum of absolute scores).
    """
    kernel = partial(kernels.weigh_votes, combine=combine)
    fields = "keys ARRAY<BIGINT>, pulls ARRAY<DOUBLE>, forces ARRAY<DOUBLE>"
    records = _product(
        left, right, size, kernel, fields, partial(_redistribute_own_votes, size=size)
    )
    return explode_parallel_arrays(
        records, "row", key="keys", pull="pulls", force="forces"
    )


def contenders(left: DataFrame, right: DataFrame, size: int) -> DataFrame:
    """Return the ``row``, ``id`` pairs that ``kernels.within_reach`` keeps in a partial product."""
    records = _product(left, right, size, kernels.within_reach, "ids ARRAY<BIGINT>")
    return explode_parallel_arrays(records, "row", id="ids")


def filter_within_rank(
    left: DataFrame,
    right: DataFrame,
    size: int,
    combine: kernels.CombineFn,
    keep: int,
    rivals: int,
) -> DataFrame:
    """Return each ``row``, ``id`` and ``score`` kept by ``kernels.within_rank``.

    The input must not contain wide rows.
    """
    kernel = partial(kernels.within_rank, combine=combine, keep=keep, rivals=rivals)
    records = _product(left, right, size, kernel, _SCORES)
    return explode_parallel_arrays(records, "row", id="ids", score="scores")


def stock_shelves(
    left: DataFrame, right: DataFrame, size: int, combine: kernels.CombineFn, depth: int
) -> DataFrame:
    """Materialize just enough positive scores, as ``row``, ``id`` and ``score``, to determine each
    row's top ``depth`` and the highest score below them.
    """
    kernel = partial(kernels.stock_shelf, combine=combine, depth=depth)
    records = _product(left, right, size, kernel, _SCORES)
    return materialize(
        explode_parallel_arrays(records, "row", id="ids", score="scores"), "stock"
    )


def self_multiply_upper_triangle(
    cells: DataFrame, size: int, combine: kernels.CombineFn
) -> DataFrame:
    """Multiply a factor by itself, emitting each pair only in the row of its smaller id."""
    kernel = partial(kernels.sum_row_above, combine=combine)
    return _product(cells, cells, size, kernel, _ALL_SCORES, _drop_self_entries)


def explode_parallel_arrays(df: DataFrame, *kept: str, **arrays: str) -> DataFrame:
    """Explode parallel arrays into one row per index ``at``.

    Selects the ``kept`` SQL expressions and each array's element, aliased to its keyword.
    """
    first_array = next(iter(arrays.values()))
    indexed = df.selectExpr("*", f"posexplode({first_array}) AS (at, _)")
    return indexed.selectExpr(
        *kept, *(f"{array}[at] AS {name}" for name, array in arrays.items())
    )


def stripes(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str] = ("key",),
    join_fn: Callable = attach,
) -> DataFrame:
    """Join each left cell to every pack of its key, producing one row per cell and pack.

    If the left side has no hot keys, a plain join as ``join_fn`` saves one shuffle of the packs.
    """
    return join_fn(
        replicate_across_packs(left),
        packs(right, key).hint("merge"),
        [*key, "pack"],
        "inner",
    )


def packs(cells: DataFrame, key: Sequence[str] = ("key",)) -> DataFrame:
    """Group cells by key and ``pack``, collecting ``ids`` and ``values`` as parallel arrays.

    Any extra column is also collected, under its name with an "s" suffix.
    """
    fields = [name for name in cells.columns if name not in (*key, "degree", "pack")]
    return (
        (cells if "pack" in cells.columns else assign_pack(cells))
        .groupBy(*key, "pack")
        .agg(F.collect_list(F.struct(*fields)).alias("cells"))
        .selectExpr(*key, "pack", *(f"cells.{name} AS {name}s" for name in fields))
    )


def assign_pack(cells: DataFrame) -> DataFrame:
    """Add a ``pack`` column that salts each cell's key with a hash of its id."""
    return cells.withColumn(
        "pack", F.pmod(F.xxhash64("id"), _compute_pack_count(cells.sparkSession))
    )


def replicate_across_packs(cells: DataFrame) -> DataFrame:
    """Replicate each cell once for every ``pack`` of its key."""
    pack_ids = F.sequence(F.lit(0), _compute_pack_count(cells.sparkSession) - 1)
    return cells.withColumn("pack", F.explode(pack_ids))


def deal(
    met: DataFrame, loads: DataFrame, size: int, thin: RowFilter | None = None
) -> DataFrame:
    """Assign a ``piece`` to the stripes in ``met``, then partition and sort by ``row`` and piece.

    ``loads`` has ``row`` and ``degree``; summing ``degree`` gives each row's entry count without
    building the entries. ``size`` is an approximate upper bound on that count.
    """
    wide = wide_rows(loads, size)
    pieces = split_wide_rows(met, wide)
    if thin and wide is not None:
        pieces = thin(pieces)
    partitioned = pieces.repartition(
        estimate_task_count(met.sparkSession, size), "row", "piece"
    )
    return partitioned.sortWithinPartitions("row", "piece")


def wide_rows(loads: DataFrame, size: int) -> DataFrame | None:
    """Return the rows too large for one piece and their number of ``pieces``, or None if none."""
    limit = Limits.of(loads.sparkSession).piece_size
    if size <= limit:
        return None
    totals = (
        loads.groupBy("row")
        .agg(F.sum("degree").alias("entries"))
        .filter(f"entries > {limit}")
    )
    piece_counts = totals.selectExpr(
        "row", f"ceil(entries * {LOOSE_ENTRY_COST} / {limit}) AS pieces"
    )
    wide, count = materialize_with_count(piece_counts, "wide-rows")
    return wide if count else None


def split_wide_rows(met: DataFrame, wide: DataFrame | None) -> DataFrame:
    """Hash-partition a wide row's entries by id, so that all entries of an id share a piece."""
    if wide is None:
        return met.withColumn("piece", F.expr("0L"))
    position = F.explode_outer(
        F.when(F.isnotnull("pieces"), F.sequence(F.lit(1), F.size("ids")))
    )
    array_cols = [name for name, dtype in met.dtypes if dtype.startswith("array")]
    slices = {
        name: F.expr(f"coalesce(slice({name}, at, 1), {name})") for name in array_cols
    }
    piece = F.expr("coalesce(1 + pmod(xxhash64(element_at(ids, at)), pieces), 0)")
    exploded = met.join(wide, "row", "left").withColumn("at", position)
    return exploded.withColumns(slices | {"piece": piece}).drop("at", "pieces")


def _product(
    left: DataFrame,
    right: DataFrame,
    size: int,
    kernel: kernels.Kernel,
    fields: str,
    thin: RowFilter | None = None,
) -> DataFrame:
    """Apply the kernel to each product row. Extra columns in both factors extend the join key."""
    left = left.withColumnRenamed("id", "row")
    key = [
        n for n in left.columns if n in right.columns and n not in ("value", "degree")
    ]
    limits = Limits.of(left.sparkSession)
    schema = f"row BIGINT, piece BIGINT, {fields}"

    def multiply_by_row(cells: DataFrame, num_rows: float = inf) -> DataFrame:
        joined = stripes(
            cells,
            right,
            key,
            attach if num_rows > limits.pack_size else type(cells).join,
        )
        partitioned = deal(joined.drop("key", "pack", "degree"), cells, size, thin)
        return partitioned.mapInArrow(
            partial(kernels.apply_by_row, kernel=kernel), schema
        )

    if size <= limits.piece_size:
        return multiply_by_row(left)
    # Repartition first: a key's cells are scattered, so map-side packing would be a wasted sort.
    right = assign_pack(right).repartition(*key, "pack")
    is_wide = F.col("entries") > limits.piece_size
    popular_keys = picks("key", "degree", limits.pack_size)
    loads, stats = materialize_with_aggregates(
        left.groupBy("row").agg(F.sum("degree").alias("entries"), popular_keys),
        "loads",
        count=F.count("*"),
        wide=F.count_if(is_wide),
        entries=F.sum(F.when(~is_wide, F.col("entries"))),
    )
    if (stats["entries"] or 0) <= PIECES_PER_CROWD * limits.piece_size:
        return multiply_by_row(left, stats["count"])
    group_capacity = PIECES_PER_CROWD * limits.piece_size
    num_tasks = estimate_task_count(left.sparkSession, stats["entries"])
    num_groups = max(ceil(stats["entries"] / group_capacity), num_tasks)
    assignments = seats(
        loads.filter(~is_wide), stats["entries"], group_capacity, num_groups
    )
    assigned = materialize(
        left.join(assignments.hint("merge"), "row", "left"), "seated"
    )
    members = assigned.filter("crowd IS NOT NULL")
    group_keys = members.selectExpr("crowd AS to_crowd", *key, "degree").distinct()
    group_packs = stripes(group_keys, right, key, type(group_keys).join).drop(
        "pack", "degree"
    )
    group_packs = (
        group_packs.toDF(*group_packs.columns)
        .repartition(num_tasks, "to_crowd")
        .groupBy("to_crowd")
    )
    cogrouped = (
        members.drop("degree")
        .repartition(num_tasks, "crowd")
        .groupBy("crowd")
        .cogroup(group_packs)
    )
    records = cogrouped.applyInArrow(
        lambda cells, right_packs: kernels.apply_by_row_group(
            cells.drop_columns("crowd"),
            right_packs.drop_columns("to_crowd"),
            key,
            kernel,
        ),
        schema,
    )
    if not stats["wide"]:
        return records
    return records.union(
        multiply_by_row(assigned.filter("crowd IS NULL").drop("crowd"), stats["wide"])
    )


def _drop_self_entries(pieces: DataFrame) -> DataFrame:
    return pieces.filter(_NOT_OWN)


def _deduplicate_lookups(pieces: DataFrame) -> DataFrame:
    """Deduplicate lookups, which repeat for each group that their id shares with the row."""
    return pieces.filter(
        f"{_NOT_OWN} OR role <> {kernels.EntryRole.WALKED:d}"
    ).distinct()


def _redistribute_own_votes(pieces: DataFrame, size: int) -> DataFrame:
    """Hash a row's own votes into separate pieces by voted key, as they need no other entries."""
    num_pieces = ceil(
        size * LOOSE_ENTRY_COST / Limits.of(pieces.sparkSession).piece_size
    )
    keeps_piece = f"{_NOT_OWN} OR role <> {kernels.EntryRole.VOTE:d}"
    piece = F.expr(f"if({keeps_piece}, piece, -1 - pmod(xxhash64(via), {num_pieces}))")
    return _deduplicate_lookups(pieces).withColumn("piece", piece)


def _compute_pack_count(spark: SparkSession) -> Column:
    return F.ceil(F.col("degree") / Limits.of(spark).pack_size)
