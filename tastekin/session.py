"""Session settings, the size limits that split hot keys, and concurrent job submission."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, fields
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These take effect only when a session starts.
STARTUP_SETTINGS = {
    # One pass of a job overflows the default codegen cache, so loops and streams would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    # Otherwise Spark leaves a skewed join unsplit whenever an aggregation on its key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each Arrow batch is held in several off-heap copies, and that memory is not released.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming state holds every event id, which outgrows the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(app_name: str, master: str | None = None) -> SparkSession:
    """Start a session on ``master``, defaulting to the one set by spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULT_SETTINGS`` without overriding values already set on the session."""
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def job(run: Callable) -> Callable:
    """Decorate an entry point to call ``apply_default_settings`` on its first argument, a session."""

    @wraps(run)
    def run_with_defaults(spark: SparkSession, *args: object, **kwargs: object):
        return run(apply_default_settings(spark), *args, **kwargs)

    return run_with_defaults


@dataclass(frozen=True)
class Limits:
    """Size thresholds for skew handling. They affect query plans, never results.

    Each can be set on the session as ``spark.tastekin.<name>``.

    Attributes:
        pack_size: the number of ratings of one movie or user shuffled together as one array.
        piece_size: the number of products of one user or movie, or of links, that one task holds
            in memory.
        hot_key_size: the rating count above which a movie or user is a hot key, whose ratings
            are looked up rather than scanned.
    """

    pack_size: int = 1024
    piece_size: int = 1_000_000
    hot_key_size: int = 8000

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        """Read the limits from the session config, falling back to the defaults."""
        return cls(
            *(
                int(spark.conf.get(f"spark.tastekin.{f.name}", str(f.default)))
                for f in fields(cls)
            )
        )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark steps concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
