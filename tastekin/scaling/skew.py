"""Skew-resistant joins and rankings that stay distributed when one key holds much of the data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastekin.functions.numbers import quantize_score
from tastekin.sources.scratch import materialize, materialize_with_count

ROWS_PER_TASK = 100_000
# This many ids take only a few megabytes, so they are safe to broadcast.
FEW_KEYS = 250_000


def attach(
    rows: DataFrame, totals: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join unmaterialized aggregates (``totals``) to rows whose join key may be skewed.

    Adaptive query execution splits a skewed key only if both sides of the join read directly from
    a shuffle, but Spark would reuse the partitioning of an aggregate on that key. Recomputing the
    key forces another shuffle of the totals. Materialized tables do not need this workaround.
    """
    keys = [on] if isinstance(on, str) else on
    return rows.join(
        totals.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def semi_join(rows: DataFrame, other: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose ``key`` exists in ``other``."""
    return attach(rows, other.select(*key).distinct(), list(key), "left_semi").select(
        rows.columns
    )


def prefilter_by_key(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return a superset of the ``semi_join`` result without shuffling ``rows``.

    The result is exact if there are few enough keys to broadcast; otherwise no rows are removed.
    """
    keys, count = materialize_with_count(other.select(key).distinct(), "keys")
    if count > FEW_KEYS:
        return rows
    return rows.join(F.broadcast(keys), key, "left_semi").select(rows.columns)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the task count for a high fan-out stage, which sizing by bytes would set too low."""
    cores = spark.sparkContext.defaultParallelism
    max_tasks = max(4 * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(cores, min(max_tasks, rows // ROWS_PER_TASK))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more tables by column name."""
    return reduce(DataFrame.unionByName, tables)


def build_ranking_order(score: Column | str, tie_breaker: str) -> list[Column]:
    """Return the order used by all rankings: score descending at nine decimals, then id ascending."""
    return [quantize_score(score).desc(), F.asc(tie_breaker)]


def top_k(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark limits each group to ``k`` rows on the map side, so a skewed group shrinks before the
    shuffle. If ``k`` is too large for that optimization, groups are ranked across tasks instead.
    """
    if k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return rows.withColumn("rank", rank).filter(F.col("rank") <= k)
    top_rows = add_rank(rows, by, order).filter(F.col("rank") <= k)
    return top_rows.withColumn("rank", F.col("rank").cast("int"))


def add_rank(rows: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add a 1-based ``rank`` within each group, or a global rank if ``by`` is empty.

    Rows are range-partitioned and sorted. A row's rank is its position within its group in that
    partition, plus the group's row count in earlier partitions. The window processes only one
    count per group and partition.
    """
    partitioned = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(position_cols), "ranges")
    range_stats = indexed.groupBy(*by, "_range").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = range_stats.select(
        *by, "_range", (running_count - F.col("_last")).alias("_shift")
    )
    with_offsets = attach(indexed, offsets, [*by, "_range"], "inner")
    return with_offsets.select(*rows.columns, F.expr("_place + _shift AS rank"))


def compute_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace each value column with its running total per group, partitioned as in ``add_rank``."""
    partitioned = rows.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    indexed = materialize(partitioned, "ranges")
    range_sums = indexed.groupBy(*by, "_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    prior_ranges = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (F.sum(name).over(prior_ranges).alias(f"_{name}") for name in value_cols)
    within_range = Window.partitionBy(*by, "_range").orderBy(*order)
    totals = {
        n: F.sum(n).over(within_range) + F.ifnull(f"_{n}", F.lit(0)) for n in value_cols
    }
    with_offsets = indexed.join(
        range_sums.select(*by, "_range", *offsets), [*by, "_range"]
    )
    return with_offsets.withColumns(totals).select(rows.columns)
