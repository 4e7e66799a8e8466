"""Data quality checks for stored ticks."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    stack,
    unix_micros,
    when,
)

from quoteloom.functions.numbers import mean_price
from quoteloom.functions.times import MINUTE, floor_time, from_utc_ntz, shift_time
from quoteloom.market import CRYPTO_SOURCE
from quoteloom.operators.slices import (
    Slices,
    running_max,
    running_min,
    running_sum,
    build_tick_slices,
)
from quoteloom.sources.scratch import compute_metrics, materialize
from quoteloom.tables import TICK_KEY


def reconcile_tick_tables(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the tick keys whose row counts differ between the raw and processed tables."""
    combined = raw.select(*TICK_KEY, lit(True).alias("is_raw")).union(
        processed.select(*TICK_KEY, lit(False))
    )
    counts = combined.groupBy(*TICK_KEY).agg(
        count_if("is_raw").alias("raw_rows"),
        count_if(~col("is_raw")).alias("processed_rows"),
    )
    finding = when(col("processed_rows") == 0, "unprocessed").when(
        col("raw_rows") == 0, "no_raw"
    )
    return counts.filter("raw_rows <> processed_rows").withColumn(
        "finding", finding.otherwise("count_differs")
    )


def stuck_price_runs(
    ticks: DataFrame, min_duration: timedelta = MINUTE, max_gap: timedelta = 2 * MINUTE
) -> DataFrame:
    """Find runs of consecutive ticks in which a coin's price is unchanged for at least ``min_duration``.

    Runs are first detected within each slice. Only a slice's first and last runs can cross a slice
    boundary, so those are merged per coin; all other runs are already final.
    """
    meets_min_duration = col("run_end") >= shift_time("run_start", min_duration)
    segments = (
        build_tick_slices(ticks)
        .with_slice(ticks, "slice")
        .select(
            "coin",
            "slice",
            "price_usd",
            col("id").alias("first_id"),
            col("event_time").alias("run_start"),
            col("event_time").alias("run_end"),
            lit(1).alias("ticks"),
            lit(True).alias("may_go_on"),
        )
    )
    slice_runs = _merge_adjacent_runs(segments, ["coin", "slice"], max_gap).filter(
        meets_min_duration | col("opens") | col("closes")
    )
    slice_runs = slice_runs.withColumn(
        "inner_slice", when(~col("opens") & ~col("closes"), col("slice"))
    )
    runs = _merge_adjacent_runs(
        slice_runs.withColumnRenamed("opens", "may_go_on"),
        ["coin", "inner_slice"],
        max_gap,
    )
    return runs.filter(meets_min_duration).select(
        "first_id", "coin", "price_usd", "run_start", "run_end", "ticks"
    )


def daily_rate_tick_check(
    rates: DataFrame, ticks: DataFrame, tolerance: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compare each stored crypto rate with its pair's ticks within ``tolerance`` of its fetch time.

    A range join would match every duplicate rate with every nearby tick. Instead, time is bucketed into
    blocks as long as a rate's range, so each range is a suffix of one block plus a prefix of the next.
    Running aggregates from both ends of each block provide those two parts.
    """
    ticks = ticks.filter(col("price_usd") > 0)
    endpoints = _build_range_endpoints(rates, ticks, tolerance).withColumn(
        "block", floor_time("event_time", 2 * tolerance)
    )
    block_keys = ["currency_pair", "block", "direction"]
    candidate_ticks = (
        ticks.withColumnsRenamed({"pair": "currency_pair", "id": "tick_id"})
        .withColumn("block", floor_time("event_time", 2 * tolerance))
        .join(endpoints.select(block_keys).distinct(), ["currency_pair", "block"])
        .select(*block_keys, "event_time", "tick_id", "price_usd")
    )
    events = endpoints.unionByName(candidate_ticks, allowMissingColumns=True)
    events = materialize(
        events.withColumn("step", unix_micros("event_time") * col("direction"))
    )

    price = col("price_usd")
    # Ticks have a null rate `id`, so they sort before an endpoint with the same timestamp and are included in its range.
    partial_stats = Slices(events, block_keys, ["step", "id", "tick_id"]).with_running(
        events,
        ticks=running_sum(price.isNotNull().cast("int")),
        total=running_sum(price),
        low=running_min(price),
        high=running_max(price),
    )
    range_stats = (
        partial_stats.filter(col("id").isNotNull() & (col("ticks") > 0))
        .groupBy("id", "currency_pair", "rate")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.min("low").alias("tick_low"),
            F.max("high").alias("tick_high"),
            mean_price(F.sum("total"), F.sum("ticks")).alias("tick_mean"),
        )
    )
    return range_stats.withColumn(
        "in_range", col("rate").between(col("tick_low"), col("tick_high"))
    )


def _build_range_endpoints(
    rates: DataFrame, ticks: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return both endpoints of each crypto rate's time range, for ranges that overlap the period covered by ``ticks``.

    ``direction`` is the scan direction through the endpoint's block: -1 (backward) for the start, 1 for the end.
    """
    fetched_at = from_utc_ntz(col("ingested_at"))
    start = shift_time(fetched_at, -tolerance)
    end = shift_time(fetched_at, tolerance)
    tick_bounds = compute_metrics(
        ticks,
        first=unix_micros(F.min("event_time")),
        last=unix_micros(F.max("event_time")),
    )
    may_have_ticks = (unix_micros(end) >= tick_bounds["first"]) & (
        unix_micros(start) <= tick_bounds["last"]
    )
    candidate_rates = rates.filter(
        (col("source") == CRYPTO_SOURCE) & (col("rate") > 0) & may_have_ticks
    )
    endpoints = stack(lit(2), lit(-1), start, lit(1), end)
    return candidate_rates.select(
        "id", "currency_pair", "rate", endpoints.alias("direction", "event_time")
    )


def _merge_adjacent_runs(
    segments: DataFrame, keys: list[str], max_gap: timedelta
) -> DataFrame:
    """Merge consecutive same-price segments into runs, flagging each key's first (``opens``) and last (``closes``)."""
    order_window = Window.partitionBy(*keys).orderBy("run_start", "first_id")
    previous_end = lag("run_end").over(order_window)
    is_same_price = col("price_usd") == lag("price_usd").over(order_window)
    continues_run = is_same_price & (
        col("run_start") <= shift_time(previous_end, max_gap)
    )
    flagged = segments.withColumns(
        {
            "starts": ~coalesce(col("may_go_on") & continues_run, lit(False)),
            "opens": previous_end.isNull(),
            "closes": lead("run_end").over(order_window).isNull(),
        }
    )
    first_id = last(when(col("starts"), col("first_id")), ignorenulls=True)
    with_run_ids = flagged.withColumn(
        "first_id",
        first_id.over(order_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return with_run_ids.groupBy(*keys, "first_id", "price_usd").agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("ticks").alias("ticks"),
        F.max("opens").alias("opens"),
        F.max("closes").alias("closes"),
    )
