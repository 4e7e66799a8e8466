"""Monitoring queries for pipeline health, data freshness and completeness."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import health, responses, tick_quality, topic_stats
from quoteloom.plans.monitor import check_stream, require_healthy
from quoteloom.plans.warehouse import PAYLOAD_SKETCHES, write_payload_sketches
from quoteloom.queries.defaults import AS_OF
from quoteloom.queries.workspace import (
    create_scratch_store,
    read,
    read_or_empty,
    read_repartitioned,
)
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.stored import StoredTicks
from quoteloom.tables import (
    FOREX_RESPONSES,
    PROCESSED_TICKS,
    RATES,
    RAW_TICKS,
    SPOT_RESPONSES,
    TICK_MESSAGES,
)


def stream_monitor(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, strict: bool = False
) -> DataFrame:
    """Return the tick stream's health check result. If ``strict``, raise an error unless the stream is healthy."""
    health_check = require_healthy if strict else check_stream
    return health_check(
        StoredTicks.in_folder(DataFolder(spark, data_dir)), as_of
    ).verdict


def monitor_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream health check at five-minute intervals over the tick history."""
    return health.monitor_replay(
        read(spark, data_dir, RAW_TICKS), read(spark, data_dir, PROCESSED_TICKS)
    )


def health_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the health panel metrics: recent writes, latest timestamps, delay, lag and statuses."""
    tables = (
        read_or_empty(spark, data_dir, table)
        for table in (RAW_TICKS, PROCESSED_TICKS, RATES)
    )
    return health.health_status(*tables, as_of)


def enriched_recent_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each coin's tick count and mean price over the last five minutes of processing time."""
    return health.enriched_recent_stats(
        read_or_empty(spark, data_dir, PROCESSED_TICKS), as_of
    )


def ops_timeline(
    spark: SparkSession, data_dir: str, minutes: int = 120, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the mean lag and write count per minute within the lookback window."""
    return health.ops_timeline(
        read_or_empty(spark, data_dir, PROCESSED_TICKS), as_of, minutes
    )


def freshness_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compliance with the ten-second freshness SLA by coin and hour."""
    return health.compute_freshness_report(read(spark, data_dir, PROCESSED_TICKS))


def lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail lag percentiles per hour."""
    return health.lag_percentiles(read(spark, data_dir, PROCESSED_TICKS))


def tick_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and processed tick tables and return the mismatches."""
    return tick_quality.reconcile_tick_tables(
        read(spark, data_dir, RAW_TICKS), read(spark, data_dir, PROCESSED_TICKS)
    )


def stuck_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least one minute in which a coin's ticks kept arriving with an unchanged price."""
    return tick_quality.stuck_price_runs(read(spark, data_dir, RAW_TICKS))


def daily_rate_tick_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored daily crypto rate with the ticks around its fetch time."""
    return tick_quality.daily_rate_tick_check(
        read(spark, data_dir, RATES), read(spark, data_dir, RAW_TICKS)
    )


def distinct_payload_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored hourly sketches into message and approximate distinct payload counts by hour, day and overall."""
    store = create_scratch_store(spark)
    write_payload_sketches(store, read(spark, data_dir, TICK_MESSAGES))
    return topic_stats.roll_up_sketches(store.read(PAYLOAD_SKETCHES))


def busiest_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot keys that each account for at least 1% of the topic's messages."""
    return topic_stats.find_hot_keys(read(spark, data_dir, TICK_MESSAGES))


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each price service's successes, timeouts, errors and invalid responses by poller and day."""
    forex = read(spark, data_dir, FOREX_RESPONSES)
    spot = read_repartitioned(spark, data_dir, SPOT_RESPONSES)
    return responses.fetch_reliability(forex, spot)
