"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.scaling.skew import top_k
from tastekin.sources.scratch import materialize, materialize_with_aggregates

_MATERIALIZE_CONF = {
    # Shuffle files are as large as the corpus and are not needed once a step's output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, free its shuffle files, and read it back."""
    with storing(df.sparkSession):
        return materialize(df, label)


def materialize_with_aggregate(
    df: DataFrame, label: str, aggregate: Column | str = "count(*)"
) -> tuple:
    """Materialize ``df`` like ``stored`` and also return ``aggregate`` over it, or 0 if null."""
    aggregate = F.expr(aggregate) if isinstance(aggregate, str) else aggregate
    with storing(df.sparkSession):
        materialized, aggregates = materialize_with_aggregates(
            df, label, total=aggregate
        )
    return materialized, aggregates["total"] or 0


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep one row per key.

    The row with the smallest ``order_col`` is kept, with nulls last. The duplicate check reads only
    the key column, so the common case of already unique keys avoids shuffling full rows.
    """
    df = df.filter(F.col(key).isNotNull())
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    wrapped = df.select(key, F.struct("*").alias("row"))
    order_by = [F.col("row")[order_col].asc_nulls_last(), F.to_json("row")]
    return top_k(wrapped, [key], order_by, 1).select("row.*")


def wrap_and_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Wrap ``left`` in a ``row`` struct to avoid column name collisions, then left-join ``right``."""
    return left.select(key, F.struct("*").alias("row")).join(right, key, "left")


def unwrap_rows(wrapped: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_cols``, replacing same-named columns in place."""
    names = wrapped.schema["row"].dataType.names
    original_cols = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return wrapped.select(
        *(
            original_cols | {name: col.alias(name) for name, col in new_cols.items()}
        ).values()
    )


@contextmanager
def storing(spark: SparkSession) -> Iterator[None]:
    """Temporarily set Spark configs for corpus-sized writes, without overriding user settings."""
    unset_keys = [key for key in _MATERIALIZE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _MATERIALIZE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
