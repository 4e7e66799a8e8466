"""Reports on historical ticks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quoteloom.functions.times import timestamp_literal
from quoteloom.operators import (
    candles,
    correlation,
    repricing,
    rolling,
    signals,
    smoothing,
)
from quoteloom.plans.warehouse import TICK_ARCHIVE, archive_ticks
from quoteloom.queries.defaults import TICK_CUTOFF
from quoteloom.queries.workspace import create_scratch_store, read
from quoteloom.tables import RATES, RAW_TICKS


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's 60-second rolling mean and deviation from it, computed in event-time order."""
    return rolling.with_rolling_mean(read(spark, data_dir, RAW_TICKS)).select(
        rolling.SIGNAL_COLUMNS
    )


def late_tick_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks whose live rolling mean was affected by out-of-order arrival, with the corrected mean."""
    return rolling.find_restated_ticks(read(spark, data_dir, RAW_TICKS))


def tick_archive(
    spark: SparkSession, data_dir: str, cutoff: datetime = TICK_CUTOFF
) -> DataFrame:
    """Archive the ticks ingested before ``cutoff``, then the rest, and aggregate the archive by date and coin."""
    store = create_scratch_store(spark)
    ticks = read(spark, data_dir, RAW_TICKS)
    is_before_cutoff = col("ingested_at") < timestamp_literal(cutoff)
    archive_ticks(store, ticks.filter(is_before_cutoff))
    archive_ticks(store, ticks.filter(~is_before_cutoff | col("ingested_at").isNull()))
    return (
        store.read(TICK_ARCHIVE)
        .groupBy("event_date", "coin")
        .agg(
            count("*").alias("ticks"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum("price_usd").cast("decimal(38,6)").alias("price_sum"),
        )
    )


def tick_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each coin's candles at minute, hour and day granularity."""
    return candles.build_candles(read(spark, data_dir, RAW_TICKS))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's hourly time-weighted average price (TWAP)."""
    return smoothing.time_weighted_price(read(spark, data_dir, RAW_TICKS))


def spike_free_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's hourly mean price after iteratively removing outliers until none remain."""
    return smoothing.spike_free_price(read(spark, data_dir, RAW_TICKS))


def price_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponentially weighted moving average price at each tick, with a one-minute half-life."""
    return smoothing.compute_ewma(read(spark, data_dir, RAW_TICKS))


def ticks_in_euro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tick to EUR using the latest daily rate loaded as of its event time."""
    return repricing.ticks_in_euro(
        read(spark, data_dir, RAW_TICKS), read(spark, data_dir, RATES)
    )


def ticks_in_btc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each non-BTC tick to BTC using the latest BTC tick within the preceding minute."""
    return repricing.ticks_in_btc(read(spark, data_dir, RAW_TICKS))


def coin_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlation of one-minute returns between coins."""
    return correlation.coin_correlation(read(spark, data_dir, RAW_TICKS))


def deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of each coin's deviation from its rolling mean, for setting alert thresholds."""
    return signals.deviation_quantiles(read(spark, data_dir, RAW_TICKS))


def signal_reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each coin's mean reversion: how much of a deviation from the mean is reversed by the next tick."""
    return signals.fit_mean_reversion(read(spark, data_dir, RAW_TICKS))
