"""Versioned table store: partitioned Parquet directories tracked by a JSON commit manifest."""

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from math import ceil, inf, sqrt
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastekin.session import run_concurrently
from tastekin.sources.files import SharedPath
from tastekin.sources.scratch import (
    COMPRESSION,
    freeing_shuffles,
    materialize_with_count,
    materialize_with_aggregates,
    new_scratch_path,
)

# Ratio of rows per shard to number of shards. Both therefore grow with the square root of the
# table size: 125 shards for a million rows, and 125,000 for a trillion.
SHARD_SIZE_TO_COUNT_RATIO = 64
# Retain superseded directories for this many commits so that in-flight readers can finish.
GRACE_COMMITS = 100


@dataclass
class _TableMetadata:
    """A table's schema and layout: each shard's directory and each run's appended batch count."""

    schema: dict
    key: Sequence[str] = ()
    by: Sequence[str] = ()
    size: int = 0
    shards: int = 1
    folders: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def shard(self) -> Column:
        schema = StructType.fromJson(self.schema)
        key_hash = F.xxhash64(
            *(F.col(name).cast(schema[name].dataType) for name in self.by)
        )
        return F.pmod(key_hash, F.lit(self.shards))


class Store:
    """Named tables and properties as of the last commit, plus this instance's uncommitted writes.

    Every write goes to a new directory, and ``commit`` publishes a manifest of the current ones.
    Readers therefore never see a partial update, an interrupted run leaves the last commit
    readable, and nothing is overwritten. Reads are plain Parquet scans. A store supports only one
    writer at a time.

    Keyed tables are hash-partitioned into *shards*, so a few keys can be read or rewritten without
    touching the rest of the table. Appended rows are partitioned by batch.

    A long-running writer deletes its own superseded directories after a grace period. Data written
    by earlier runs is never deleted.

    If ``folder`` is omitted, the store uses scratch space and lasts only as long as the
    application. A job that resumes from existing state passes its name as ``owner``; opening a
    store that it did not write raises ``ValueError``.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, owner: str | None = None
    ):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "store")
        self.commits = self._count_commits()
        manifest = (
            json.loads(self._pointer(self.commits - 1).read_text())
            if self.commits
            else {}
        )
        self.properties: dict = manifest.get("properties", {})
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        self._run = self._new_version()
        self._own_folders: set[str] = set()
        self._superseded: deque[set[str]] = deque()
        if (
            owner
            and self.properties.setdefault("owner", None if self.commits else owner)
            != owner
        ):
            raise ValueError(f"{self.folder} was not written by {owner}.")

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of a table. Later writes do not affect the returned DataFrame."""
        table = self._table(name)
        batch_counts = table.batches.items()
        batch_folders = (
            f"{name}/{run}/batch={n}"
            for run, count in batch_counts
            for n in range(count)
        )
        return self._scan(table, [*table.folders.values(), *batch_folders])

    def matching(
        self, name: str, lookup_df: DataFrame, max_keys: float = inf
    ) -> DataFrame:
        """Return the rows whose shard key appears in ``lookup_df``, scanning only their shards.

        Above ``max_keys`` distinct keys, those shards are returned unfiltered to avoid a shuffle.
        """
        table = self._table(name)
        keys_df = lookup_df.select(*table.by).dropna().distinct()
        keys_df, stats = materialize_with_aggregates(
            keys_df, "keys", shards=F.collect_set(table.shard()), count=F.count("*")
        )
        df = self._scan_shards(table, stats["shards"])
        if stats["count"] > max_keys:
            return df
        return df.join(keys_df, list(table.by), "left_semi").select(df.columns)

    def declare(
        self, name: str, schema: StructType | str, key: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist. Later upserts match rows on ``key``."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._tables.setdefault(name, _TableMetadata(schema.jsonValue(), key, by=key))

    def replace(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        shard_by: Sequence[str] = (),
        size: int | None = None,
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the stored table.

        Args:
            key: the columns that later upserts match rows on.
            shard_by: the subset of ``key`` to shard by. Defaults to the full key.
            size: the approximate number of values in ``df``. Passing it avoids a count.
        """
        if key and size is None:
            df, size = materialize_with_count(df, name)
        table = _TableMetadata(
            df.schema.jsonValue(),
            key,
            shard_by or key,
            size or 0,
            _compute_shard_count(size or 0),
        )
        table.folders = self._write(name, table, df)
        self._tables[name] = table
        return self.read(name)

    def replace_all(self, **tables: DataFrame) -> None:
        """Replace several unkeyed tables, writing them concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to an unkeyed table as a new batch, selecting only the table's columns."""
        table = self._table(name)
        batch_id = table.batches.get(self._run, 0)
        columns = StructType.fromJson(table.schema).names
        df.select(columns).write.parquet(
            self._path(f"{name}/{self._run}/batch={batch_id}")
        )
        table.batches[self._run] = batch_id + 1

    def upsert(self, name: str, changes_df: DataFrame) -> DataFrame:
        """Upsert ``changes_df``, replacing all rows with matching keys by rewriting their shards.

        Rows whose optional ``deleted`` column is true are deletes. Returns the materialized changes.
        """
        table = self._table(name)
        changes_df, stats = materialize_with_aggregates(
            changes_df,
            "changes",
            shards=F.collect_set(table.shard()),
            size=F.count("*"),
        )
        upserts_df = (
            changes_df.filter("NOT deleted")
            if "deleted" in changes_df.columns
            else changes_df
        )

        def apply_changes(df: DataFrame) -> DataFrame:
            unchanged_df = df.join(changes_df, list(table.key), "left_anti")
            return unchanged_df.select(df.columns).union(upserts_df.select(df.columns))

        table.size += stats["size"]
        if _compute_shard_count(table.size) >= 2 * table.shards:
            self.replace(name, apply_changes(self.read(name)), table.key, table.by)
        elif stats["size"]:
            new_folders = self._write(
                name, table, apply_changes(self._scan_shards(table, stats["shards"]))
            )
            unchanged_shards = table.folders.keys() - set(map(str, stats["shards"]))
            table.folders = {
                shard: table.folders[shard] for shard in unchanged_shards
            } | new_folders
        return changes_df

    def commit(self, **properties: object) -> None:
        """Publish all writes since the last commit, together with the given properties."""
        self.properties |= properties
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = json.dumps({"tables": tables, "properties": self.properties})
        self._pointer(self.commits).publish_text(manifest)
        self.commits += 1
        self._remove_own_superseded()

    def _remove_own_superseded(self) -> None:
        in_use = {
            folder
            for table in self._tables.values()
            for folder in table.folders.values()
        }
        self._superseded.append(self._own_folders - in_use)
        self._own_folders &= in_use
        if len(self._superseded) > GRACE_COMMITS:
            for folder in self._superseded.popleft():
                SharedPath(self.spark, self._path(folder)).remove_own_folder()

    def _table(self, name: str) -> _TableMetadata:
        if name not in self:
            raise FileNotFoundError(
                f"{self.folder} holds no completely written table {name!r}."
            )
        return self._tables[name]

    def _scan(self, table: _TableMetadata, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table.schema))
        return reader.parquet(*map(self._path, folders))

    def _scan_shards(self, table: _TableMetadata, shards: Iterable[int]) -> DataFrame:
        return self._scan(
            table, filter(None, (table.folders.get(str(shard)) for shard in shards))
        )

    def _write(self, name: str, table: _TableMetadata, df: DataFrame) -> dict[str, str]:
        """Write ``df`` as a new version and return the directory of each non-empty shard."""
        version = f"{name}/{self._new_version()}"
        if table.key:
            # Rebalance so that a shard skewed by a hot key can be written by several tasks.
            sharded_df = df.withColumn("shard", table.shard()).hint(
                "rebalance", "shard"
            )
            sharded_df = sharded_df.observe(
                observation := Observation(), F.collect_set("shard").alias("shards")
            )
            with freeing_shuffles(df.sparkSession):
                writer = sharded_df.write.partitionBy("shard")
                writer.parquet(self._path(version), compression=COMPRESSION)
            folders = {
                str(shard): f"{version}/shard={shard}"
                for shard in observation.get["shards"]
            }
        else:
            with freeing_shuffles(df.sparkSession):
                df.write.parquet(self._path(version))
            folders = {"0": version}
        self._own_folders.update(folders.values())
        return folders

    def _new_version(self) -> str:
        return f"{self.commits:08d}-{uuid4().hex[:12]}"

    def _count_commits(self) -> int:
        """Count commits by binary search. Manifest numbers have no gaps, so no listing is needed."""
        upper_bound = 1
        while self._pointer(upper_bound - 1).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, key=lambda n: not self._pointer(n).exists()
        )

    def _pointer(self, commit_id: int) -> SharedPath:
        return SharedPath(self.spark, self._path(f"commits/{commit_id:08d}.json"))

    def _path(self, relative_path: str) -> str:
        return f"{self.folder}/{relative_path}"


def _compute_shard_count(size: int) -> int:
    return max(ceil(sqrt(size / SHARD_SIZE_TO_COUNT_RATIO)), 1)
