"""Price estimates that are robust to irregular polling, noise and outliers. Only positive prices are used."""

from datetime import timedelta
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    zeroifnull,
)

from quoteloom.functions.numbers import mean_price, to_micro_units
from quoteloom.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
)
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.slices import build_tick_slices
from quoteloom.sources.scratch import stage_measured

# Weights within an epoch stay well within the range of a double, and the contribution from
# two epochs back is below double precision even relative to the smallest price.
_HALF_LIVES_PER_EPOCH = 256

_COIN_HOUR_KEYS = ["coin", "hour_start"]


def select_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Select the id, coin, event time and price of ticks with a positive price."""
    return ticks.filter(col("price_usd") > 0).select(
        "id", "coin", "event_time", "price_usd"
    )


def time_weighted_price(ticks: DataFrame, max_hold: timedelta = MINUTE) -> DataFrame:
    """Compute each coin's hourly TWAP, weighting prices by the time until the next tick, capped at ``max_hold``."""
    ticks = select_priced_ticks(ticks)
    intervals = build_tick_slices(ticks).with_next(ticks, next_time=col("event_time"))
    intervals = intervals.withColumn(
        "until", least("next_time", shift_time("event_time", max_hold))
    )
    first_hour = unix_micros(floor_time("event_time", HOUR))
    interval_end = unix_micros("until")
    hourly_intervals = intervals.withColumn(
        "hour", explode(sequence(first_hour, interval_end, lit(to_micros(HOUR))))
    )
    duration = least(interval_end, col("hour") + to_micros(HOUR)) - greatest(
        unix_micros("event_time"), "hour"
    )
    return (
        hourly_intervals.filter(duration > 0)
        .groupBy("coin", timestamp_micros("hour").alias("hour_start"))
        .agg(
            (F.sum(duration) / to_micros(SECOND)).alias("covered_s"),
            (F.sum(col("price_usd").cast("double") * duration) / F.sum(duration)).alias(
                "twap"
            ),
        )
    )


def compute_ewma(ticks: DataFrame, half_life: timedelta = MINUTE) -> DataFrame:
    """Compute the price EWMA at each tick: ``w * previous + (1 - w) * price``, where w halves every half-life.

    Unrolled, this is the sum of each tick's ``(1 - w) * price`` so far, decayed by its age. Rescaling those terms
    to the start of a fixed-length epoch (the ``era`` column) gives a running sum that parallelises across slices.
    """
    epoch_length = half_life * _HALF_LIVES_PER_EPOCH
    ticks = select_priced_ticks(ticks)
    slices = build_tick_slices(ticks)
    lagged = slices.with_slice(
        slices.with_previous(ticks, previous_time=col("event_time")), "slice"
    )

    def half_lives_since(start: Column | str) -> Column:
        return micros_between(start, "event_time") / to_micros(half_life)

    weight = coalesce(
        -expm1(-half_lives_since("previous_time") * log(lit(2))), lit(1.0)
    )
    scale_factor = F.pow(2.0, half_lives_since(floor_time("event_time", epoch_length)))
    epoch = floor(
        unix_micros(floor_time("event_time", epoch_length)) / to_micros(epoch_length)
    )
    terms = lagged.withColumns(
        {"era": epoch, "share": weight * col("price_usd") * scale_factor}
    )

    partition_keys = ["coin", "era", "slice"]
    preceding_slices_window = (
        Window.partitionBy("coin", "era")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_epoch_window = (
        Window.partitionBy("coin").orderBy("era").rangeBetween(-1, -1)
    )
    previous_epoch_sum = (
        zeroifnull(F.sum("share").over(previous_epoch_window))
        * 0.5**_HALF_LIVES_PER_EPOCH
    )
    prefix_sum = previous_epoch_sum + zeroifnull(
        F.sum("share").over(preceding_slices_window)
    )
    prefix_sums = (
        terms.groupBy(*partition_keys)
        .agg(F.sum("share").alias("share"))
        .select(*partition_keys, prefix_sum.alias("carried"))
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("event_time", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = terms.withColumn("own", F.sum("share").over(running_window)).join(
        prefix_sums, partition_keys
    )
    return summed.select(
        *ticks.columns, ((col("own") + col("carried")) / scale_factor).alias("ewma")
    )


def spike_free_price(ticks: DataFrame, sigmas: float = 4.0) -> DataFrame:
    """Summarise each coin's hourly prices after iterative sigma clipping at ``sigmas`` standard deviations.

    The prices retained for an hour always form a range. Each iteration is therefore one aggregation over
    the hours that have not converged, and an hour's ticks never need to be collected in a single task.
    """
    hourly = select_priced_ticks(ticks).withColumn(
        "hour_start", floor_time("event_time", HOUR)
    )
    price_micros = to_micro_units(col("price_usd"))
    # Centring integer micro-units on the median avoids catastrophic cancellation in the sums of squares.
    initial_bounds = hourly.groupBy(*_COIN_HOUR_KEYS).agg(
        F.count("*").alias("ticks"),
        percentile_approx(price_micros, 0.5, 100).alias("centre"),
        lit(float("-inf")).alias("floor"),
        lit(float("inf")).alias("ceiling"),
    )
    bounds, metrics = stage_measured(initial_bounds, shrinking=F.count("*"))

    converged = []
    for iteration in count():
        active_ticks = join_lookup(
            hourly, bounds, _COIN_HOUR_KEYS, metrics["shrinking"]
        )
        active_ticks = active_ticks.withColumn(
            "offset", (price_micros - col("centre")).cast("double")
        )
        clipped_stats = _compute_clipping_bounds(
            active_ticks.filter(col("offset").between(col("floor"), col("ceiling"))),
            sigmas,
        )
        hourly_stats, metrics = stage_measured(
            clipped_stats, shrinking=count_if("has_spike")
        )
        converged.append(
            hourly_stats.filter(~col("has_spike")).withColumn("rounds", lit(iteration))
        )
        if not metrics["shrinking"]:
            break
        bounds = hourly_stats.filter("has_spike").select(initial_bounds.columns)
    output_columns = [
        *_COIN_HOUR_KEYS,
        "ticks",
        "kept_ticks",
        "rounds",
        "low_price",
        "high_price",
        "mean_price",
    ]
    return reduce(DataFrame.union, converged).select(output_columns)


def _compute_clipping_bounds(retained_ticks: DataFrame, sigmas: float) -> DataFrame:
    """Summarise each hour's retained ticks and compute the offset bounds for the next iteration."""
    offset, tick_count = col("offset"), F.count("*")
    mean = F.sum(offset) / tick_count
    variance = greatest(
        try_divide(F.sum(offset * offset) - F.sum(offset) * mean, tick_count - 1),
        lit(0.0),
    )
    # The tolerance keeps a tick exactly at the threshold despite floating-point error.
    threshold = sigmas * sqrt(variance) * (1 + 1e-12)
    has_outlier = (F.min(offset) < mean - threshold) | (
        F.max(offset) > mean + threshold
    )
    return retained_ticks.groupBy(*_COIN_HOUR_KEYS, "ticks", "centre").agg(
        tick_count.alias("kept_ticks"),
        F.min("price_usd").alias("low_price"),
        F.max("price_usd").alias("high_price"),
        mean_price(F.sum("price_usd"), tick_count).alias("mean_price"),
        greatest(mean - threshold, F.min(offset)).alias("floor"),
        least(mean + threshold, F.max(offset)).alias("ceiling"),
        ((F.min(offset) < F.max(offset)) & has_outlier).alias("has_spike"),
    )
