"""Atomic multi-table transactions on a folder of Spark tables.

Spark's overwrite modes delete before writing and cover one table at a time, but a load must replace
a partition of rates atomically and a tick must be written to both tables or neither. Every write
therefore goes to a new folder, and a small versioned commit file lists the folders in each table::

    _commits/000000000007.json
    unified_rates/write=0-3f9c.../rate_date=2025-03-12/part-....parquet

Files are never deleted or modified. A failed job leaves only orphan folders that no commit references.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from datetime import date
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.functions.times import utc_date
from quoteloom.sources.files import HadoopFileSystem
from quoteloom.sources.folder import empty_table
from quoteloom.sources.scratch import observe_metrics
from quoteloom.tables import Table

# Spark's partition value for a null date. Also used as the only partition key of an unpartitioned table.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each micro-batch adds a tier-0 folder. This many same-tier folders in a partition are compacted into one of the next tier.
# Each row is therefore rewritten once per tier, and a day of ten-second batches has at most a few dozen folders.
_FOLDERS_PER_MERGE = 8
_COMPACTION_TIERS = 3

PartitionDates = Iterable[date | str]


class WriteResult(NamedTuple):
    """The folders created by a write, keyed by date, plus the row ``count`` and metrics if any were requested."""

    folders: dict[str, list[str]]
    seen: dict[str, Any]


def count_rows_by_day(df: DataFrame, column: str) -> dict[str, int]:
    """Return the row count per date. Safe to collect, as the result size depends only on the number of dates."""
    counts_df = df.groupBy(column).count().select(col(column).cast("string"), "count")
    return {day or NULL_PARTITION: count for day, count in counts_df.collect()}


def collect_distinct_days(df: DataFrame, column: str) -> list[str]:
    """Return the sorted distinct dates in a column."""
    return sorted(count_rows_by_day(df, column))


def _conform_to_table(table: Table, df: DataFrame) -> DataFrame:
    dated_df = (
        df.withColumn(table.day, utc_date(table.dated_by)) if table.dated_by else df
    )
    return dated_df.select(table.columns)


class Snapshot:
    """All tables in a store as of one commit, plus the job progress metadata in ``notes``."""

    def __init__(
        self,
        store: "Store",
        version: int,
        tables: dict[str, dict],
        notes: dict[str, Any],
    ):
        self.store = store
        self.version = version
        self.tables = tables
        self.notes = notes

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def days(self, table: Table) -> list[str]:
        """Return the table's partition dates in sorted order."""
        return sorted(self.tables.get(table.name, {}))

    def read(self, table: Table, days: PartitionDates | None = None) -> DataFrame:
        """Read the table, or only the given date partitions. A table that was never written reads as empty."""
        partitions = self.tables.get(table.name, {})
        selected_days = (
            partitions.keys() if days is None else partitions.keys() & map(str, days)
        )
        return self._read_folders(
            table, {day: partitions[day] for day in sorted(selected_days)}
        )

    def _read_folders(
        self, table: Table, folders_by_day: dict[str, list[str]]
    ) -> DataFrame:
        base_path = self.store.path(table)
        paths = [
            f"{base_path}/{folder}"
            for folders in folders_by_day.values()
            for folder in folders
        ]
        if not paths:
            return empty_table(self.store.spark, table)
        reader = self.store.spark.read.format(table.format).schema(
            f"{table.schema}, write string"
        )
        df = reader.option("basePath", base_path).load(paths).select(table.columns)
        return (
            _conform_to_table(table, table.fold(df))
            if table.fold and len(paths) > len(folders_by_day)
            else df
        )


class Transaction(Snapshot):
    """A set of writes that commit atomically. Reads within the transaction see its uncommitted writes."""

    def append(self, table: Table, df: DataFrame, **metrics: Column) -> WriteResult:
        """Append rows, creating the table if needed. ``metrics`` are aggregates over the appended rows."""
        partitions = self.tables.setdefault(table.name, {})
        result = self.store.write_files(table, df, **metrics)
        for day, folders in result.folders.items():
            partitions.setdefault(day, []).extend(folders)
        for tier in range(_COMPACTION_TIERS):
            tier_folders = {
                day: [
                    name
                    for name in partitions[day]
                    if name.startswith(f"write={tier}-")
                ]
                for day in result.folders
            }
            to_compact = {
                day: group
                for day, group in tier_folders.items()
                if len(group) >= _FOLDERS_PER_MERGE
            }
            if to_compact:
                compacted = self.store.write_files(
                    table, self._read_folders(table, to_compact), tier + 1
                ).folders
                for day, group in to_compact.items():
                    partitions[day] = [
                        name for name in partitions[day] if name not in group
                    ] + compacted[day]
        return result

    def read_written(self, table: Table, write_result: WriteResult) -> DataFrame:
        """Read only the rows added by one ``append`` call."""
        return self._read_folders(table, write_result.folders)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.tables[table.name] = self.store.write_files(table, df).folders

    def overwrite_days(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df`` (dynamic partition overwrite)."""
        self.tables.setdefault(table.name, {}).update(
            self.store.write_files(table, df).folders
        )

    def drop_days(self, table: Table, days: PartitionDates) -> None:
        """Drop the given date partitions from the table as of this commit."""
        for day in days:
            self.tables.get(table.name, {}).pop(str(day), None)

    def replace_days(
        self, table: Table, days: PartitionDates, df: DataFrame, **metrics: Column
    ) -> WriteResult:
        """Drop the given date partitions, then ``append`` all of ``df``, including rows for other dates."""
        self.drop_days(table, days)
        return self.append(table, df, **metrics)

    def merge(
        self, table: Table, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite only the affected partitions by applying ``merge_fn`` to the union of existing and new rows."""
        days = self._touched(table, df)
        self.replace_days(
            table,
            days,
            merge_fn(self.read(table, days).union(_conform_to_table(table, df))),
        )

    def upsert(self, table: Table, df: DataFrame, keys: list[str]) -> None:
        """Insert the rows, replacing all existing rows with matching keys. The key must determine the partition date."""
        days = self._touched(table, df)
        unmatched_df = self.read(table, days).join(df.select(keys), keys, "left_anti")
        self.replace_days(
            table, days, unmatched_df.unionByName(_conform_to_table(table, df))
        )

    @staticmethod
    def _touched(table: Table, df: DataFrame) -> list[str]:
        return (
            collect_distinct_days(_conform_to_table(table, df), table.day)
            if table.day
            else [NULL_PARTITION]
        )


class Store:
    """A folder of tables with atomic commits. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._version = 0

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest). Use one snapshot for consistent reads across tables."""
        version = self._latest_version() if version is None else version
        commit = (
            self._files.read_json(self._commit_path(version))
            if version
            else {"tables": {}, "notes": {}}
        )
        return Snapshot(self, version, commit["tables"], commit["notes"])

    def read(self, table: Table, days: PartitionDates | None = None) -> DataFrame:
        return self.snapshot().read(table, days)

    def commit_stream(self) -> DataFrame:
        """Return a stream with one row per commit, used to trigger downstream jobs."""
        return self.spark.readStream.text(f"{self.root}/_commits/*.json")

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block succeeds and no concurrent writer has committed."""
        base_snapshot = self.snapshot()
        txn = Transaction(
            self,
            base_snapshot.version + 1,
            deepcopy(base_snapshot.tables),
            deepcopy(base_snapshot.notes),
        )
        yield txn
        if (txn.tables, txn.notes) != (base_snapshot.tables, base_snapshot.notes):
            staging_path = f"{self.root}/_commits/draft-{uuid4().hex}"
            self._files.write_json(
                staging_path, {"tables": txn.tables, "notes": txn.notes}
            )
            self._files.publish(staging_path, self._commit_path(txn.version))

    def write_files(
        self, table: Table, df: DataFrame, tier: int = 0, **metrics: Column
    ) -> WriteResult:
        """Write rows to a new folder, which is invisible to readers until committed."""
        write_dir = f"write={tier}-{uuid4().hex}"
        target_path = f"{self.path(table)}/{write_dir}"
        partition_cols = [table.day] if table.day else []
        # Rebalancing coalesces small partitions into few files and splits large ones across many tasks.
        output_df = _conform_to_table(table, df).hint(
            "rebalance", *partition_cols, *table.file_by
        )
        output_df, observation = (
            observe_metrics(output_df, **metrics) if metrics else (output_df, None)
        )
        if table.sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *table.sort_by)
        output_df.write.format(table.format).partitionBy(*partition_cols).save(
            target_path
        )
        folders = {NULL_PARTITION: [write_dir]}
        if table.day:
            folders = {
                name.partition("=")[2]: [f"{write_dir}/{name}"]
                for name in self._files.names(target_path, table.day)
            }
        return WriteResult(folders, observation.get if observation else {})

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit: superseded data and output from failed jobs.

        A retention job may delete them once they are older than every active writer and reader.
        """
        tables, unused = self.snapshot().tables, []
        for name in (
            self._files.names(self.root) if self._files.exists(self.root) else []
        ):
            referenced = {
                folder
                for folders in tables.get(name, {}).values()
                for folder in folders
            }
            for write_dir in self._files.names(f"{self.root}/{name}", "write="):
                partition_dirs = [
                    f"{write_dir}/{entry}"
                    for entry in self._files.names(f"{self.root}/{name}/{write_dir}")
                    if "=" in entry
                ]
                unused += [
                    f"{self.root}/{name}/{folder}"
                    for folder in partition_dirs or [write_dir]
                    if folder not in referenced
                ]
        return unused

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = self._version, 1
        while step:
            if self._files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._version = version
        return version
