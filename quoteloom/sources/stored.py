"""Access to the raw and processed tick tables, and the commit metadata that views use for partition pruning."""

from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from quoteloom.functions.times import epoch_micros, to_utc
from quoteloom.operators.grouping import get_last_row_per_key
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.store import Transaction, Snapshot, Store, WriteResult
from quoteloom.tables import (
    ENRICHED_TICKS,
    PROCESSED_TICKS,
    RAW_TICKS,
    STORED_RAW_TICKS,
    Table,
)

LATEST_TICKS = Table(
    "latest_ticks",
    ENRICHED_TICKS.fields[:-1],
    fold=lambda ticks: get_last_row_per_key(ticks, ["coin"], ["event_time", "id"]),
)

WRITE_TIME_COLUMNS = {STORED_RAW_TICKS: "ingested_at", ENRICHED_TICKS: "processed_at"}


class StoredTicks:
    """The raw and processed tick tables. A table that does not exist yet reads as empty.

    Each method prunes the ticks for one kind of view and may return a superset of the requested rows. For plain
    tables, where Spark handles predicate pushdown itself, all rows are returned.
    """

    def __init__(self, raw: DataFrame, processed: DataFrame, raw_exists: bool = True):
        self.raw = raw
        self.processed = processed
        self.raw_exists = raw_exists

    @staticmethod
    def in_folder(folder: DataFolder) -> "StoredTicks":
        """Read the tick tables from an exported data folder."""
        raw, processed = map(folder.read_or_empty, (RAW_TICKS, PROCESSED_TICKS))
        return StoredTicks(raw, processed, folder.has(RAW_TICKS))

    @staticmethod
    def in_store(store: Store) -> "StoredTicks":
        """Read the tick tables written by the consumer, pinned to the store's current snapshot."""
        return _LiveTicks(store.snapshot())

    def written_since(self, start: datetime) -> tuple[DataFrame, DataFrame]:
        """Return the raw and processed ticks written at or after ``start``, plus each table's latest write."""
        return self.raw, self.processed

    def happened_since(self, start: datetime) -> DataFrame:
        """Return the processed ticks with an event time at or after ``start``."""
        return self.processed

    def latest_of_each_coin(self) -> DataFrame:
        """Return the latest processed tick for each coin."""
        return self.processed

    def newest(self, count: int, coin: str | None = None) -> DataFrame:
        """Return the latest ``count`` processed ticks, for one coin or across all coins."""
        return self.processed


class _LiveTicks(StoredTicks):
    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot
        self.raw_exists = snapshot.has(STORED_RAW_TICKS)

    @cached_property
    def raw(self) -> DataFrame:
        return self._snapshot.read(STORED_RAW_TICKS)

    @cached_property
    def processed(self) -> DataFrame:
        return self._snapshot.read(ENRICHED_TICKS)

    def written_since(self, start: datetime) -> tuple[DataFrame, DataFrame]:
        def read_recent_partitions(table: Table) -> DataFrame:
            last_writes = self._snapshot.notes.get(_last_writes_key(table), {})
            cutoff = min(epoch_micros(start), max(last_writes.values(), default=0))
            return self._snapshot.read(
                table,
                [
                    day
                    for day, written_at in last_writes.items()
                    if written_at >= cutoff
                ],
            )

        return read_recent_partitions(STORED_RAW_TICKS), read_recent_partitions(
            ENRICHED_TICKS
        )

    def happened_since(self, start: datetime) -> DataFrame:
        first_day = str(to_utc(start).date())
        return self._snapshot.read(
            ENRICHED_TICKS, [day for day in self._days() if day >= first_day]
        )

    def latest_of_each_coin(self) -> DataFrame:
        return self._snapshot.read(LATEST_TICKS)

    def newest(self, count: int, coin: str | None = None) -> DataFrame:
        coin_filter = lit(True) if coin is None else col("coin") == coin
        days, num_days = self._days(), 1
        if (
            coin is not None
            and self.latest_of_each_coin().filter(coin_filter).isEmpty()
        ):
            days = []
        while True:
            ticks = self._snapshot.read(ENRICHED_TICKS, days[-num_days:])
            if (
                num_days >= len(days)
                or ticks.filter(coin_filter).limit(count).count() == count
            ):
                return ticks
            num_days *= 2

    def _days(self) -> list[str]:
        return self._snapshot.days(ENRICHED_TICKS)


class AppendResult(NamedTuple):
    """The number of raw ticks appended, and the highest id written to either table (0 if none)."""

    count: int
    last_id: int


def append_ticks(
    change: Transaction, raw_df: DataFrame, enriched_df: DataFrame
) -> AppendResult:
    """Append to both tick tables atomically. Each DataFrame is evaluated only once."""
    dfs_by_table = {STORED_RAW_TICKS: raw_df, ENRICHED_TICKS: enriched_df}
    results = [
        _append_and_track_write_times(change, table, ticks, last_id=F.max("id"))
        for table, ticks in dfs_by_table.items()
    ]
    appended_df = change.read_written(ENRICHED_TICKS, results[1])
    change.append(
        LATEST_TICKS, LATEST_TICKS.fold(appended_df.select(LATEST_TICKS.columns))
    )
    return AppendResult(
        results[0].seen["count"],
        max(0, *(result.seen["last_id"] or 0 for result in results)),
    )


def replace_ticks(
    change: Transaction, table: Table, days: list[str], ticks: DataFrame
) -> None:
    """Replace the given event date partitions of a tick table with ``ticks``."""
    change.drop_days(table, days)
    for day in days:
        change.notes.get(_last_writes_key(table), {}).pop(day, None)
    _append_and_track_write_times(change, table, ticks)


def _append_and_track_write_times(
    change: Transaction, table: Table, ticks: DataFrame, **metrics: Column
) -> WriteResult:
    """Append to a tick table and record each partition's last write time, since late ticks go to older partitions."""
    write_time = unix_micros(WRITE_TIME_COLUMNS[table])
    result = change.append(
        table, ticks, first=F.min(write_time), last=F.max(write_time), **metrics
    )
    write_times_by_day = dict.fromkeys(result.folders, result.seen["last"])
    if result.seen["first"] != result.seen["last"]:
        stored_df = change.read(table, result.folders)
        write_times_by_day = dict(
            stored_df.groupBy(col(table.day).cast("string"))
            .agg(F.max(write_time))
            .collect()
        )
    last_writes = change.notes.setdefault(_last_writes_key(table), {})
    last_writes.update(
        {
            day: max(ts, last_writes.get(day, ts))
            for day, ts in write_times_by_day.items()
            if ts is not None
        }
    )
    return result


def _last_writes_key(table: Table) -> str:
    return f"last_writes.{table.name}"
