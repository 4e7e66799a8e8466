"""Landing zone for raw daily documents, stored as JSON Lines and partitioned by source and day."""

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quoteloom.market import CRYPTO_SOURCE, FOREX_SOURCE
from quoteloom.session import run_concurrently
from quoteloom.sources.store import Transaction, PartitionDates, Snapshot, Store
from quoteloom.tables import RAW_SNAPSHOTS

SOURCES = (FOREX_SOURCE, CRYPTO_SOURCE)

# Documents from all other sources share one folder. They are never loaded, but keep the archive complete.
_OTHER_SOURCES = "other_sources"

# Each line stores its document as a string in `body`, so even truncated documents are preserved verbatim.
_TABLES = {
    name: replace(RAW_SNAPSHOTS, name=name, day="snapshot_date", format="json")
    for name in (*SOURCES, _OTHER_SOURCES)
}


def land_source(
    change: Transaction,
    source: str,
    documents: DataFrame,
    days: list[date] | None = None,
) -> None:
    """Write one source's documents within a transaction on the landing zone's store. See ``LandingZone.land``."""
    source_df = documents.filter(
        ~col("source").isin(*SOURCES)
        if source == _OTHER_SOURCES
        else col("source") == source
    )
    if days is None:
        change.overwrite_days(_TABLES[source], source_df)
    else:
        change.replace_days(
            _TABLES[source], days, source_df.filter(col("snapshot_date").isin(days))
        )


class LandingZone:
    """Stores documents with the ``raw_snapshots`` schema. The folder is created on the first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    def land(self, documents: DataFrame, days: list[date] | None = None) -> None:
        """Atomically overwrite the date partitions present in ``documents``, leaving all others unchanged.

        If ``days`` is given, only those partitions are written, and each is replaced even if it has no new documents.
        """
        with self.store.change() as change:
            run_concurrently(
                self.store.spark,
                *(
                    partial(land_source, change, name, documents, days)
                    for name in _TABLES
                )
            )

    def days(self, source: str) -> list[date]:
        """Return the dates for which the source has at least one document."""
        return [
            date.fromisoformat(day)
            for day in self.store.snapshot().days(_TABLES[source])
        ]

    def read(self, days: list[date] | None = None) -> DataFrame:
        """Read documents from all sources, scanning only the partitions in ``days`` if given."""
        return _read(self.store.snapshot(), dict.fromkeys(_TABLES, days))

    def landed_since(self, version: int) -> tuple[DataFrame, int]:
        """Return the documents in partitions written after commit ``version``, and the latest commit version."""
        previous_tables = self.store.snapshot(version).tables
        latest_snapshot = self.store.snapshot()
        changed_days = {
            name: [
                day
                for day, folders in latest_snapshot.tables.get(name, {}).items()
                if folders != previous_tables.get(name, {}).get(day)
            ]
            for name in _TABLES
        }
        return _read(latest_snapshot, changed_days), latest_snapshot.version


def _read(snapshot: Snapshot, days: dict[str, PartitionDates | None]) -> DataFrame:
    # Setting `source` to a literal lets Spark prune the other source's scan when filtering on that column.
    source_dfs = (
        snapshot.read(_TABLES[source], days[source]).withColumn("source", lit(source))
        for source in SOURCES
    )
    return reduce(
        DataFrame.unionByName,
        source_dfs,
        snapshot.read(_TABLES[_OTHER_SOURCES], days[_OTHER_SOURCES]),
    )
