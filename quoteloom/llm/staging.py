"""Staging tables for corpus jobs: written to shared scratch storage, counted, and broadcast only when small."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, zeroifnull

from quoteloom.settings import PositiveIntSetting
from quoteloom.sources.scratch import (
    observe_metrics,
    create_scratch_folder,
    scratch_scope,
)

# Maximum entries (a few dozen bytes each) in a broadcast lookup table. Only counted tables are broadcast.
LOOKUP_ENTRIES = PositiveIntSetting("spark.quoteloom.llm.lookupEntries", 500_000)

# Maximum size in bytes of a broadcast Bloom filter.
FILTER_BYTES = PositiveIntSetting("spark.quoteloom.llm.filterBytes", 192 * 1024 * 1024)

# Approximate bytes of text per batch of n-gram lookups when the filter is not broadcast.
BUNDLE_BYTES = PositiveIntSetting("spark.quoteloom.llm.bundleBytes", 2 * 1024 * 1024)

# Maximum number of token and stem log-odds entries (16 bytes each) to broadcast.
LOG_ODDS_ENTRIES = PositiveIntSetting("spark.quoteloom.llm.logOddsEntries", 4_000_000)

_STAGING_CONF = {
    # Delete shuffle files as soon as the table is written instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default Arrow batch of 10,000 rows would hold tens of megabytes of documents.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class StagedTable:
    """A materialized DataFrame that survives executor loss, with its row count and total size in caller-defined units."""

    rows: DataFrame
    count: int
    size: int

    def lookup(self) -> DataFrame:
        """Return the rows with a join hint for use as a lookup table. Assumes ``size`` counts entries.

        Tables up to ``LOOKUP_ENTRIES`` are broadcast. Larger ones use a sort-merge join, where both sides are
        shuffled and Spark splits skewed partitions.
        """
        is_small = self.size <= LOOKUP_ENTRIES.get(self.rows.sparkSession)
        return broadcast(self.rows) if is_small else self.rows.hint("merge")


def stage(df: DataFrame, size: Column | None = None) -> StagedTable:
    """Write ``df`` to scratch storage and read it back. ``size`` is the size of each row and defaults to 1."""
    return stage_with_cleanup(df.sparkSession, lambda: df, size)


def stage_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], size: Column | None = None
) -> StagedTable:
    """Stage the DataFrame returned by ``build``, then delete any intermediate tables that ``build`` staged."""
    path = f"{create_scratch_folder(spark, 'corpus')}/rows"
    with scratch_scope():
        df, observation = observe_metrics(
            build(), size=zeroifnull(F.sum(lit(1) if size is None else size))
        )
        with _override_conf(spark, _STAGING_CONF):
            df.write.parquet(path)
    metrics = observation.get
    return StagedTable(
        spark.read.schema(df.schema).parquet(path), metrics["count"], metrics["size"]
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
