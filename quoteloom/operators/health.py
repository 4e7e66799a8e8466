"""Liveness, throughput and lag metrics for the tick stream and the daily load.

Lookback windows have no upper bound, so rows written after ``as_of`` are included. The lower bound is
exclusive for the monitor and inclusive for the dashboard.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from quoteloom.functions.numbers import mean_price
from quoteloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    ceil_time,
    floor_time,
    to_utc,
    timestamp_literal,
    to_micros,
    micros_between,
    shift_time,
)
from quoteloom.operators.grouping import summarize_quantiles, combine_summaries

# The monitor runs every 5 minutes and expects a raw tick in the last 2 minutes and an enriched tick in the last 5.
CHECK_INTERVAL = timedelta(minutes=5)
RAW_LOOKBACK = timedelta(minutes=2)
ENRICHED_LOOKBACK = timedelta(minutes=5)

PANEL_LOOKBACK = timedelta(minutes=5)
FRESHNESS_TARGET = timedelta(seconds=10)
HEALTHY = "healthy"


def lag_micros() -> Column:
    """Return a tick's processing lag in microseconds: 0 if clock skew makes it negative, null if unknown."""
    lag = micros_between("event_time", "processed_at")
    return when(lag < 0, 0).otherwise(lag)


def price_stats_aggregates() -> list[Column]:
    """Return aggregate expressions for the tick count and the mean price rounded to cents."""
    avg_price = mean_price(F.sum("price_usd"), count("*"), "decimal(18,2)")
    return [count("*").alias("ticks"), avg_price.alias("avg_price")]


def raw_recent_count(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return a single row counting the raw ticks ingested within the monitor's lookback window."""
    recent_df = raw.filter(
        col("ingested_at") > shift_time(timestamp_literal(as_of), -RAW_LOOKBACK)
    )
    return recent_df.agg(count("*").alias("raw_rows_2m"))


def enriched_recent_stats(processed: DataFrame, as_of: datetime) -> DataFrame:
    """Compute ``price_stats_aggregates`` per coin for ticks processed within the monitor's lookback window."""
    recent_df = processed.filter(
        col("processed_at") > shift_time(timestamp_literal(as_of), -ENRICHED_LOOKBACK)
    )
    return recent_df.groupBy("coin").agg(*price_stats_aggregates())


def evaluate_stream_health(
    raw: DataFrame, processed: DataFrame, as_of: datetime, raw_exists: bool = True
) -> DataFrame:
    """Return a single row with the monitor's ``status`` and the underlying counts."""
    enriched_counts_df = enriched_recent_stats(processed, as_of).agg(
        zeroifnull(F.sum("ticks")).alias("enriched_rows_5m"),
        count("*").alias("enriched_coins_5m"),
    )
    status = _monitor_status() if raw_exists else lit("missing_table")
    return combine_summaries(raw_recent_count(raw, as_of), enriched_counts_df).select(
        status.alias("status"), "*"
    )


def monitor_replay(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Recompute the status of every past health check, using only the rows written by its check time."""

    def count_rows_per_check(
        df: DataFrame, time_column: str, lookback: timedelta, count_column: str
    ) -> DataFrame:
        # No lookback exceeds the check interval, so a row can only count toward the next check.
        bucketed_df = df.withColumn(
            "check_time", ceil_time(time_column, CHECK_INTERVAL)
        )
        in_window_df = bucketed_df.filter(
            col(time_column) > shift_time("check_time", -lookback)
        )
        return in_window_df.groupBy("check_time").agg(count("*").alias(count_column))

    start = unix_micros(ceil_time(F.min("ingested_at"), CHECK_INTERVAL))
    end = unix_micros(F.max("ingested_at"))
    bounds_df = raw.agg(start.alias("first"), end.alias("last")).filter("first <= last")
    days_df = bounds_df.select(
        "last", explode(sequence("first", "last", lit(to_micros(DAY)))).alias("first")
    )
    check_times = sequence(
        "first",
        least("last", col("first") + to_micros(DAY) - 1),
        lit(to_micros(CHECK_INTERVAL)),
    )
    checks_df = days_df.select(explode(check_times).alias("at")).select(
        timestamp_micros("at").alias("check_time")
    )
    return (
        checks_df.join(
            count_rows_per_check(raw, "ingested_at", RAW_LOOKBACK, "raw_rows_2m"),
            "check_time",
            "left",
        )
        .join(
            count_rows_per_check(
                processed, "processed_at", ENRICHED_LOOKBACK, "enriched_rows_5m"
            ),
            "check_time",
            "left",
        )
        .fillna(0)
        .withColumn("status", _monitor_status())
    )


def health_counts(
    raw: DataFrame, processed: DataFrame, rates: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a single row with the recent row count and the latest timestamp or date of each table."""
    window_start = shift_time(timestamp_literal(as_of), -PANEL_LOOKBACK)
    return combine_summaries(
        raw.agg(
            count_if(col("ingested_at") >= window_start).alias("raw_rows_5m"),
            F.max("ingested_at").alias("latest_raw_time"),
        ),
        processed.agg(
            count_if(col("processed_at") >= window_start).alias("enriched_rows_5m"),
            F.max("processed_at").alias("latest_stream_time"),
        ),
        rates.agg(
            F.max("rate_date").alias("latest_batch_date"),
            count_if(col("rate_date") == to_utc(as_of).date()).alias(
                "batch_rows_today"
            ),
        ),
    )


def health_status(
    raw: DataFrame, processed: DataFrame, rates: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the health panel row. ``failed_writes`` and ``uptime_pct`` are fixed placeholders, not measurements."""
    is_running = col("enriched_rows_5m") > 0
    delay_micros = greatest(
        micros_between("latest_stream_time", timestamp_literal(as_of)), lit(0)
    )
    return health_counts(raw, processed, rates, as_of).withColumns(
        {
            "broker_status": when(col("raw_rows_5m") > 0, "Healthy").otherwise(
                "No data"
            ),
            "consumer_status": when(is_running, "Running").otherwise("Waiting"),
            "batch_status": when(col("batch_rows_today") > 0, "success").otherwise(
                "pending"
            ),
            "last_tick_delay_s": F.round(delay_micros, -5) / to_micros(SECOND),
            "consumer_lag": greatest(
                col("raw_rows_5m") - col("enriched_rows_5m"), lit(0)
            ),
            "failed_writes": lit(0).cast("long"),
            "freshness_sla_s": lit(FRESHNESS_TARGET // SECOND).cast("long"),
            "uptime_pct": when(is_running, 99.9).otherwise(0.0),
        }
    )


def aggregate_lag_by_minute(processed: DataFrame) -> DataFrame:
    """Compute the mean lag and write count per minute of processing time. Supports batch and streaming input."""
    total_lag = F.sum(lag_micros().cast("decimal(18,0)")).cast("double")
    timestamped_df = processed.filter(col("processed_at").isNotNull())
    return timestamped_df.groupBy(
        floor_time("processed_at", MINUTE).alias("minute_start")
    ).agg(
        (total_lag / count("*") / to_micros(SECOND)).alias("ingest_lag_s"),
        count("*").alias("writes_per_min"),
    )


def ops_timeline(
    processed: DataFrame, as_of: datetime, minutes: int = 120
) -> DataFrame:
    """Apply ``aggregate_lag_by_minute`` to the last ``minutes``, oldest first. Minutes without writes are omitted."""
    recent_df = processed.filter(
        col("processed_at") >= shift_time(timestamp_literal(as_of), -minutes * MINUTE)
    )
    return aggregate_lag_by_minute(recent_df).orderBy("minute_start")


def compute_freshness_report(
    processed: DataFrame, target: timedelta = FRESHNESS_TARGET
) -> DataFrame:
    """Summarize processing lag against the freshness target for each coin and hour of event time."""
    lag = lag_micros()
    return processed.groupBy(
        "coin", floor_time("event_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("ticks"),
        count_if(lag.isNull()).alias("unknown_ticks"),
        count_if(lag > to_micros(target)).alias("late_ticks"),
        avg((lag <= to_micros(target)).cast("int")).alias("on_time_share"),
        (F.max(lag) / to_micros(SECOND)).alias("max_lag_s"),
    )


def lag_percentiles(processed: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 lag per hour of processing time."""
    bucketed_df = processed.withColumn("hour_start", floor_time("processed_at", HOUR))
    return summarize_quantiles(
        bucketed_df, "hour_start", lag_micros() / to_micros(SECOND), suffix="_s"
    )


def _monitor_status() -> Column:
    status = when(col("raw_rows_2m") == 0, "stalled")
    return status.when(col("enriched_rows_5m") == 0, "consumer_down").otherwise(HEALTHY)
