"""Compute the rolling mean of each coin's price and each tick's deviation from it.

Ticks carry no volume, so despite its name the ``vwap_1min`` column is an unweighted mean.
"""

from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from quoteloom.functions.numbers import PRICE, mean_price, percent_deviation
from quoteloom.functions.times import HOUR, floor_time, to_micros, shift_time
from quoteloom.market import MEAN_WINDOW
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.slices import Slices, build_tick_slices
from quoteloom.sources.folder import empty_table
from quoteloom.sources.scratch import stage_measured
from quoteloom.tables import Table

SIGNAL_COLUMNS = ["id", "coin", "price_usd", "event_time", "vwap_1min", "pct_from_vwap"]

# Queued ticks with the same clock are evicted together, so they are aggregated into one row.
QUEUES = Table(
    "queues",
    ("coin string", "clock timestamp", "ticks bigint", "price_sum decimal(38,6)"),
)

_MAX_TIME_RANGES = 16

# Sentinel for a null id, which sorts first.
_MIN_ID = -(2**63)


class LiveMeansResult(NamedTuple):
    """Ticks enriched with their live means, and the updated queue state for each coin."""

    ticks: DataFrame
    queues: DataFrame


def with_rolling_mean(
    ticks: DataFrame, window: timedelta = MEAN_WINDOW, slices: Slices | None = None
) -> DataFrame:
    """Add the coin's mean price over the trailing ``window`` ending at each tick, in event-time order."""
    sum_inputs = {"window_total": col("price_usd"), "window_ticks": lit(1)}
    summed = (slices or build_tick_slices(ticks)).with_trailing_sums(
        ticks, window, **sum_inputs
    )
    return _with_mean_and_deviation(summed).drop("window_ticks")


def with_rolling_mean_for_subset(
    subset: DataFrame, ticks: DataFrame, window: timedelta = MEAN_WINDOW
) -> DataFrame:
    """Compute ``with_rolling_mean`` for a small ``subset`` of each coin's ticks without sorting all ``ticks``."""
    subset, metrics = stage_measured(
        subset, hours=collect_set(unix_micros(floor_time("event_time", HOUR)))
    )
    window_start = shift_time("tick.event_time", -window)
    periods = explode(
        array(floor_time(window_start, window), floor_time("tick.event_time", window))
    )
    subset_periods = subset.select(
        "coin", struct(*subset.columns).alias("tick")
    ).withColumn("period", periods)
    candidates = ticks.filter(
        _time_range_filter(sorted(metrics["hours"]), window)
    ).withColumn("period", floor_time("event_time", window))

    is_at_or_before = struct("event_time", "id") <= struct("tick.event_time", "tick.id")
    window_rows = join_lookup(
        candidates, subset_periods, ["coin", "period"], 2 * metrics["count"]
    )
    window_rows = window_rows.filter(
        (col("event_time") >= window_start) & is_at_or_before
    )
    sums = window_rows.groupBy("tick").agg(
        F.sum("price_usd").alias("window_total"), count("*").alias("window_ticks")
    )
    return _with_mean_and_deviation(
        sums.select("tick.*", "window_total", "window_ticks")
    ).drop("window_ticks")


def live_means(
    ticks: DataFrame, queues: DataFrame | None = None, window: timedelta = MEAN_WINDOW
) -> LiveMeansResult:
    """Compute the rolling means seen by a consumer that processes each coin's ticks sequentially in ``id`` order.

    Such a consumer keeps a FIFO queue: it evicts entries from the head while they are more than ``window``
    older than the new tick, appends the tick and averages the queue. This can be computed without a loop.
    Define a tick's ``clock`` as the running maximum event time (high-water mark) of its coin. A tick that
    does not advance the clock evicts nothing, and an entry is evicted only once it and all entries ahead
    of it have expired. The queue therefore holds exactly the earlier ticks whose clock is within ``window``
    of the new tick's clock, so the mean follows from a trailing sum ordered by clock.

    Pass the ``queues`` state returned by a previous call to resume from it.
    """
    entries = _union_queued_and_new_ticks(queues, ticks)
    entries_with_clock, slices = Slices(entries, ["coin"], ["is_new", "id"]).with_clock(
        entries, "clock", col("event_time")
    )

    tick_count = coalesce("ticks", lit(1))
    price_sum = coalesce("price_sum", "price_usd")
    summed = slices.with_trailing_sums(
        entries_with_clock, window, window_total=price_sum, window_ticks=tick_count
    )
    summed, metrics = stage_measured(
        _with_mean_and_deviation(summed), coins=approx_count_distinct("coin")
    )
    enriched = summed.filter("is_new").select(
        *ticks.columns, "window_ticks", "vwap_1min", "pct_from_vwap"
    )

    cutoffs = summed.groupBy("coin").agg(
        shift_time(F.max("clock"), -window).alias("front")
    )
    queued = join_lookup(summed, cutoffs, ["coin"], metrics["coins"]).filter(
        col("clock") >= col("front")
    )
    totals = F.sum(tick_count).alias("ticks"), F.sum(price_sum).alias("price_sum")
    return LiveMeansResult(enriched, queued.groupBy("coin", "clock").agg(*totals))


def select_queue_candidates(
    ticks: DataFrame, window: timedelta = MEAN_WINDOW
) -> DataFrame:
    """Select the trailing ticks per coin that let ``live_means`` rebuild the queue state, though not the means.

    A queue starts at the first tick, by id, within ``window`` of its coin's maximum event time. Earlier ticks neither
    remain in it nor affect its clocks. The minimum id per hour gives a safe lower bound for that start in one pass.
    """
    sort_id = coalesce("id", lit(_MIN_ID))
    by_hour = ticks.groupBy("coin", floor_time("event_time", HOUR))
    hourly_bounds = by_hour.agg(
        F.min(sort_id).alias("start"), F.max("event_time").alias("reached")
    )
    hourly_bounds = hourly_bounds.withColumn(
        "front", shift_time(F.max("reached").over(Window.partitionBy("coin")), -window)
    )
    recent_hours = hourly_bounds.filter(col("reached") >= col("front"))
    start_ids, metrics = stage_measured(
        recent_hours.groupBy("coin").agg(F.min("start").alias("start"))
    )
    return (
        join_lookup(ticks, start_ids, ["coin"], metrics["count"])
        .filter(sort_id >= col("start"))
        .select(ticks.columns)
    )


def find_restated_ticks(ticks: DataFrame, window: timedelta = MEAN_WINDOW) -> DataFrame:
    """Return the ticks whose live mean differs from the mean in event-time order, with both values."""
    ticks = ticks.select("id", "coin", "event_time", "price_usd")
    live = live_means(ticks, window=window).ticks.select(
        "id", col("vwap_1min").alias("live_mean")
    )
    restated = with_rolling_mean(ticks, window).withColumnRenamed(
        "vwap_1min", "restated_mean"
    )
    return (
        restated.join(live, "id")
        .filter(~col("live_mean").eqNullSafe(col("restated_mean")))
        .select("id", "coin", "event_time", "live_mean", "restated_mean")
    )


def _time_range_filter(hours: list[int], window: timedelta) -> Column:
    """Build a pushdown predicate covering ``hours`` and the ``window`` before each, skipping the widest gaps.

    A long-inactive coin therefore adds only its own hour to the scan, rather than all the time since.
    """
    gaps = sorted(pairwise(hours), key=lambda gap: gap[0] - gap[1])[
        : _MAX_TIME_RANGES - 1
    ]
    starts = sorted([*hours[:1], *(gap[1] for gap in gaps)])
    ends = sorted([*hours[-1:], *(gap[0] for gap in gaps)])
    bounds = (
        (start - to_micros(window), end + to_micros(HOUR))
        for start, end in zip(starts, ends, strict=True)
    )
    predicates = (
        col("event_time").between(*(timestamp_micros(lit(micros)) for micros in pair))
        for pair in bounds
    )
    return reduce(or_, predicates, lit(False))


def _union_queued_and_new_ticks(
    queues: DataFrame | None, ticks: DataFrame
) -> DataFrame:
    """Union the queue state with new ticks so that sorting by ``is_new`` and ``id`` gives arrival order."""
    queued = empty_table(ticks.sparkSession, QUEUES) if queues is None else queues
    queued = queued.withColumns({"is_new": lit(False), "id": unix_micros("clock")})
    queued = queued.withColumnRenamed("clock", "event_time")
    return ticks.withColumn("is_new", lit(True)).unionByName(
        queued, allowMissingColumns=True
    )


def _with_mean_and_deviation(sums: DataFrame) -> DataFrame:
    """Derive the mean and deviation from ``window_total`` and ``window_ticks``; both are null for a single tick."""
    mean = when(
        col("window_ticks") >= 2, mean_price(col("window_total"), col("window_ticks"))
    )
    deviation = percent_deviation(col("price_usd").try_cast(PRICE), col("vwap_1min"))
    return (
        sums.withColumn("vwap_1min", mean)
        .withColumn("pct_from_vwap", deviation)
        .drop("window_total")
    )
