"""Daily batch queries: ingest captured responses into the landing zone and load the rates table."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.functions.numbers import PERCENT
from quoteloom.operators import cross_rates, documents
from quoteloom.plans import daily_load, daily_run, drills
from quoteloom.plans.ingest import ingest
from quoteloom.queries.defaults import NEXT_RUN, TODAY
from quoteloom.queries.workspace import (
    landed_copy,
    create_scratch_landing_zone,
    rates_copy,
    read,
    read_repartitioned,
    existing_rate_id,
)
from quoteloom.session import run_concurrently
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.landing import LandingZone
from quoteloom.sources.store import Store
from quoteloom.tables import (
    CROSS_FORMULAS,
    FEED_SYMBOLS,
    FOREX_RESPONSES,
    RATES,
    RAW_SNAPSHOTS,
    SPOT_RESPONSES,
)

_CLEAN_COLUMNS = ["object_key", *documents.RATE_COLUMNS]
_LOADED_COLUMNS = [*cross_rates.SERVED_COLUMNS, "ingested_at"]


def snapshot_ingest(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Land the captured responses as daily documents and return one row per rate entry."""
    landing = create_scratch_landing_zone(spark)
    inputs = (
        read(spark, data_dir, table)
        for table in (FOREX_RESPONSES, SPOT_RESPONSES, FEED_SYMBOLS)
    )
    ingest(landing, *inputs, day)
    entries = documents.explode_document_rates(landing.read())
    return entries.select(
        "source", "feed_id", "snapshot_date", "symbol", "amount", "ingested_at"
    )


def clean_forex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid EUR rates from all landed forex documents."""
    return documents.clean_forex(
        read_repartitioned(spark, data_dir, RAW_SNAPSHOTS)
    ).select(_CLEAN_COLUMNS)


def clean_crypto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid USD prices from all landed crypto documents."""
    return documents.clean_crypto(
        read_repartitioned(spark, data_dir, RAW_SNAPSHOTS)
    ).select(_CLEAN_COLUMNS)


def derive_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive cross rates from the EUR legs of each complete forex document."""
    eur_legs = documents.clean_forex(read_repartitioned(spark, data_dir, RAW_SNAPSHOTS))
    return cross_rates.derive_cross_rates(
        eur_legs, read(spark, data_dir, CROSS_FORMULAS)
    ).select(_CLEAN_COLUMNS)


def daily_rates_load(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Load one day and return the full rates table. ``stored_id`` is null for new rows."""
    landing, store = _prepare_landing_and_rates(spark, data_dir, run_date)
    existing_id = existing_rate_id(store)
    daily_load.load_day(landing, store, read(spark, data_dir, CROSS_FORMULAS), run_date)
    return store.read(RATES).select(existing_id, *_LOADED_COLUMNS)


def daily_batch_run(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Run the daily batch end to end, from captured responses to the rates table, and return the inserted rows."""
    store = rates_copy(spark, data_dir)
    run = daily_run.run_day(
        DataFolder(spark, data_dir),
        create_scratch_landing_zone(spark),
        store,
        run_date,
        retry_delay=timedelta(0),
    )
    return _with_decimal_change(run.load.inserted).select(_LOADED_COLUMNS)


def daily_rates_rerun(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Count rows per incoming key before loading, after an interrupted load, and after two complete loads."""
    landing, store = _prepare_landing_and_rates(spark, data_dir, run_date)
    return drills.run_idempotency_drill(
        landing, store, read(spark, data_dir, CROSS_FORMULAS), run_date
    )


def daily_rates_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill a range of landed days and return the distinct inserted rows with their run dates."""
    landing, store = _prepare_landing_and_rates(spark, data_dir)
    reports = daily_load.backfill_daily_loads(
        landing, store, read(spark, data_dir, CROSS_FORMULAS), first_day, last_day
    )
    empty_df = spark.createDataFrame(
        [],
        "snapshot_date date, currency_pair string, source string, rate_date date, "
        "rate decimal(18,6), prev_rate decimal(18,6), pct_change double",
    )
    inserted = reduce(
        DataFrame.union,
        [report.inserted.select(empty_df.columns) for report in reports] or [empty_df],
    )
    return (
        _with_decimal_change(inserted)
        .withColumnRenamed("snapshot_date", "run_date")
        .distinct()
    )


def daily_rates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed documents and return the full rates table with each row's merge action."""
    store = rates_copy(spark, data_dir)
    existing_id = existing_rate_id(store)
    archive = read_repartitioned(spark, data_dir, RAW_SNAPSHOTS)
    formulas = read(spark, data_dir, CROSS_FORMULAS)
    upserted = daily_load.upsert_archive(store, archive, formulas)
    rates = (
        store.read(RATES)
        .join(upserted.select("id", "action"), "id", "left")
        .fillna("kept", ["action"])
    )
    return rates.select(
        existing_id, "currency_pair", "rate_date", "source", "rate", "action"
    )


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed's daily document as complete, partial, unusable or missing."""
    archive = read_repartitioned(spark, data_dir, RAW_SNAPSHOTS)
    return documents.snapshot_coverage(archive, read(spark, data_dir, FEED_SYMBOLS))


def _prepare_landing_and_rates(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> tuple[LandingZone, Store]:
    return tuple(
        run_concurrently(
            spark,
            partial(landed_copy, spark, data_dir, day),
            partial(rates_copy, spark, data_dir),
        )
    )


def _with_decimal_change(df: DataFrame) -> DataFrame:
    return df.withColumn("pct_change", col("pct_change").cast(PERCENT))
