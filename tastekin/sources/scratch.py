"""Intermediate tables in the cluster's shared checkpoint directory.

Data that a job reads twice or builds in a loop is written as Parquet and read back. This truncates
the lineage, survives executor loss, and gives Spark accurate sizes for choosing join strategies.
"""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastekin.session import run_concurrently
from tastekin.sources.files import SharedPath

# Steps up to this row count underuse the cluster and need little disk, so they run concurrently.
SIDE_BY_SIDE_ROWS = 500_000
# Compresses id columns much better than the default Parquet codec.
COMPRESSION = "zstd"
# Intermediates are mostly distinct doubles, so dictionary encoding only adds overhead.
_OPTIONS = {"parquet.enable.dictionary": "false"}
_temp_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writers: Counter[SparkSession] = Counter()
_writers_lock = Lock()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, cleaned up by the time the application exits."""
    folder = _temp_folder.get() or _get_run_folder(spark, _checkpoint_root(spark))
    return f"{folder}/{label}-{uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediates on exit, so they do not accumulate in long-running jobs.

    DataFrames and models built inside the block must be saved before it exits.
    """
    folder = new_scratch_path(spark, "block")
    with SharedPath(spark, folder).temporary_folder():
        token = _temp_folder.set(folder)
        try:
            yield
        finally:
            _temp_folder.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write the rows to scratch storage and return a scan of the result."""
    return write_and_scan(rows, new_scratch_path(rows.sparkSession, label), **_OPTIONS)


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits."""
    folder = new_scratch_path(rows.sparkSession, label)
    with SharedPath(rows.sparkSession, folder).temporary_folder():
        yield write_and_scan(rows, f"{folder}/rows", **_OPTIONS)


def materialize_with_aggregates(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also compute global aggregates in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return materialize(observed, label), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also count the rows in the same pass."""
    df, metrics = materialize_with_aggregates(rows, label, rows_written=F.count("*"))
    return df, metrics["rows_written"]


def materialize_each(
    spark: SparkSession, label: str, size: int, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Materialize each step's result and delete its intermediates.

    If the input row count ``size`` is large, steps run sequentially to limit peak disk usage.
    """

    def run_step(step: Callable[[], DataFrame]) -> DataFrame:
        result_path = new_scratch_path(spark, label)
        with short_lived_scratch(spark):
            return write_and_scan(step(), result_path)

    if size <= SIDE_BY_SIDE_ROWS:
        return run_concurrently(spark, *(partial(run_step, step) for step in steps))
    return [run_step(step) for step in steps]


def write_and_scan(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write the rows to a new Parquet directory and return a scan of it."""
    with freeing_shuffles(rows.sparkSession):
        rows.write.options(**options).parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write, unless the session already configures it.

    Otherwise shuffle files remain until garbage collection runs on the driver. The setting is
    session-wide, so it is reference-counted and the last thread to finish unsets it.
    """
    with _writers_lock:
        if (
            owns_setting := spark in _active_writers
            or spark.conf.get(_FREE_SHUFFLES, None) is None
        ):
            spark.conf.set(_FREE_SHUFFLES, "true")
            _active_writers[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _writers_lock:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(_FREE_SHUFFLES)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastekin-"))
    return sc.getCheckpointDir()


@cache
def _get_run_folder(spark: SparkSession, root: str) -> str:
    folder = f"{root.rstrip('/')}/tastekin-{uuid4().hex}"
    SharedPath(spark, folder).make_folder_until_exit()
    return folder
