"""Individual steps of the larger jobs, run over full tables to inspect intermediate results."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.functions import numbers
from quoteloom.operators import (
    cross_rates,
    health,
    imports,
    messages,
    rate_quality,
    rate_views,
    responses,
    tick_views,
)
from quoteloom.operators import daily_change as incoming_rates
from quoteloom.operators.rolling import with_rolling_mean
from quoteloom.queries.defaults import AS_OF
from quoteloom.queries.workspace import (
    landed_copy,
    create_scratch_store,
    read,
    read_or_empty,
    read_repartitioned,
)
from quoteloom.sources.stored import StoredTicks
from quoteloom.streaming.consumer import bootstrap_tick_tables
from quoteloom.tables import (
    CROSS_FORMULAS,
    FEED_SYMBOLS,
    FOREX_RESPONSES,
    PROCESSED_TICKS,
    RATE_IMPORTS,
    RATES,
    RAW_SNAPSHOTS,
    RAW_TICKS,
    SPOT_RESPONSES,
    TICK_MESSAGES,
)


def stamp_forex_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forex documents that the ingest job would write to the landing zone."""
    return responses.stamp_forex_snapshots(read(spark, data_dir, FOREX_RESPONSES))


def assemble_crypto_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crypto documents that the ingest job would write to the landing zone."""
    spot_responses = read_repartitioned(spark, data_dir, SPOT_RESPONSES)
    symbols = read(spark, data_dir, FEED_SYMBOLS)
    return responses.assemble_crypto_snapshots(spot_responses, symbols)


def land_raw_snapshots(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Write the archived documents to the landing zone as JSON files and read them back."""
    return landed_copy(spark, data_dir, day).read()


def unify_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined forex, cross and crypto rates to load from each landed document."""
    archive = read_repartitioned(spark, data_dir, RAW_SNAPSHOTS)
    return incoming_rates.unify_rates(archive, read(spark, data_dir, CROSS_FORMULAS))


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming rate with the rows currently stored for the day before its run date."""
    return incoming_rates.daily_change(
        unify_rates(spark, data_dir), read_or_empty(spark, data_dir, RATES)
    )


def normalize_nullable_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imported previous rates and changes as strings, with all NaN variants replaced by null."""
    import_rows = read(spark, data_dir, RATE_IMPORTS).select(
        "line_id", *rate_quality.NULLABLE_NUMERIC_COLUMNS
    )
    return imports.normalize_nullable_numeric(
        import_rows, rate_quality.NULLABLE_NUMERIC_COLUMNS
    )


def repair_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rates after NaN cleanup, the first step of the repair job."""
    return rate_quality.repair_nan(read(spark, data_dir, RATES))


def backfill_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the cross rate backfill, the second step of the repair job, would insert."""
    return cross_rates.backfill_cross_rates(
        repair_nan(spark, data_dir), read(spark, data_dir, CROSS_FORMULAS)
    )


def snapshot_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross pairs that the rate snapshot derives because they were never stored."""
    latest_rates = rate_views.latest_rate_per_pair(read(spark, data_dir, RATES))
    return cross_rates.snapshot_cross_rates(
        latest_rates, read(spark, data_dir, CROSS_FORMULAS)
    )


def latest_rate_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in the rates table."""
    return rate_views.get_latest_rate_date(read_or_empty(spark, data_dir, RATES))


def latest_date_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist rates for the table's latest date, ordered by pair."""
    return rate_views.select_watchlist_rates(
        rate_views.filter_to_latest_date(read(spark, data_dir, RATES))
    ).orderBy("currency_pair", "id")


def mean_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean absolute value of all finite stored changes, as the overview does for the latest changes."""
    return read_or_empty(spark, data_dir, RATES).agg(
        numbers.mean_abs(col("pct_change")).alias("mean_abs_change")
    )


def spot_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer's message for each captured response. Skipped responses have a null payload."""
    return responses.spot_to_ticks(read_repartitioned(spark, data_dir, SPOT_RESPONSES))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's timestamp string and parsed event time, dropping rows that cannot be parsed."""
    decoded = messages.decode_ticks(read_repartitioned(spark, data_dir, TICK_MESSAGES))
    return decoded.filter(col("event_time").isNotNull()).select(
        "seq", "timestamp", "event_time"
    )


def pct_from_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rolling mean and deviation, which the export omits, to the processed ticks."""
    return with_rolling_mean(read(spark, data_dir, PROCESSED_TICKS)).select(
        tick_views.SERVING_COLUMNS
    )


def write_tick_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw and processed tables from the exported raw ticks and return their full outer join on id."""
    store = create_scratch_store(spark)
    bootstrap_tick_tables(store, read(spark, data_dir, RAW_TICKS))
    ticks = StoredTicks.in_store(store)
    return ticks.raw.drop("event_date").join(
        ticks.processed.select("id", "vwap_1min", "pct_from_vwap"), "id", "full"
    )


def raw_recent_count(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the monitor's count of raw ticks written in the last two minutes."""
    return health.raw_recent_count(read_or_empty(spark, data_dir, RAW_TICKS), as_of)


def health_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the counts and latest timestamps used by the health panel."""
    tables = (
        read_or_empty(spark, data_dir, table)
        for table in (RAW_TICKS, PROCESSED_TICKS, RATES)
    )
    return health.health_counts(*tables, as_of)
