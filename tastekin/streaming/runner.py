"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.sources.scratch import new_scratch_path, short_lived_scratch
from tastekin.sources.store import Store


def run_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch and commit its store writes with the batch ID.

    The checkpoint is kept in the store's directory, so a later run resumes where this one stopped.
    If Spark replays an already committed batch, it is detected by its batch ID and skipped.

    Args:
        every: a processing-time trigger interval such as "1 minute"; the query runs until stopped.
            If omitted, the query processes the data available at startup and then terminates.
        mode: the stream's output mode.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(store.spark):
            # Staging the batch advances the streaming state exactly once, even on a replay, and
            # lets process_batch run as a regular batch job with adaptive query execution.
            staging_path = new_scratch_path(store.spark, "batch")
            batch_df.write.parquet(staging_path)
            if batch_id > store.properties.get("batch", -1):
                process_batch(
                    store.spark.read.schema(batch_df.schema).parquet(staging_path)
                )
                store.commit(batch=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(on_batch).outputMode(mode).trigger(**trigger)
    )
    with _configure_state_partitions(stream_df.sparkSession):
        query = writer.start(checkpointLocation=f"{store.folder}/stream")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def add_to_totals(store: Store, name: str, batch_totals_df: DataFrame) -> None:
    """Add a batch's totals to a small running-totals table keyed by its first column."""
    key, *value_cols = batch_totals_df.columns
    combined_df = store.read(name).unionByName(batch_totals_df)
    store.replace(
        name,
        combined_df.groupBy(key).agg(*(F.sum(col).alias(col) for col in value_cols)),
    )


@contextmanager
def _configure_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, default to one state store partition per core instead of Spark's 200."""
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if spark.conf.get(conf_key, None) is not None or not sc.master.startswith("local"):
        yield
        return
    spark.conf.set(conf_key, sc.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
