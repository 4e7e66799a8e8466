"""Helpers for reading a data folder and creating the scratch stores that queries run their jobs against."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quoteloom.plans.rate_table import bootstrap_rates_table, get_last_rate_id
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.landing import LandingZone
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.store import Store
from quoteloom.tables import RATES, RAW_SNAPSHOTS, Table


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return DataFolder(spark, data_dir).read(table)


def read_repartitioned(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return DataFolder(spark, data_dir).read(table, spread=True)


def read_or_empty(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return DataFolder(spark, data_dir).read_or_empty(table)


def create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "store"))


def create_scratch_landing_zone(spark: SparkSession) -> LandingZone:
    return LandingZone(spark, f"{create_scratch_folder(spark, 'landing')}/documents")


def rates_copy(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store with a materialized copy of the data folder's rates table."""
    store = create_scratch_store(spark)
    bootstrap_rates_table(store, read_or_empty(spark, data_dir, RATES))
    return store


def landed_copy(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> LandingZone:
    """Create a scratch landing zone with the data folder's documents as JSON files, for one day or all days."""
    landing_zone = create_scratch_landing_zone(spark)
    landing_zone.land(read(spark, data_dir, RAW_SNAPSHOTS), days=[day] if day else None)
    return landing_zone


def existing_rate_id(store: Store) -> Column:
    """Return a column with the id of each rate already in the store, and null for rates inserted later."""
    return when(col("id") <= get_last_rate_id(store.snapshot()), col("id")).alias(
        "stored_id"
    )
