"""Statistics of the deviation signal."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, var_pop, when

from quoteloom.functions.numbers import price_ratio
from quoteloom.functions.times import MINUTE, shift_time
from quoteloom.operators.grouping import summarize_quantiles
from quoteloom.operators.rolling import with_rolling_mean
from quoteloom.operators.slices import build_tick_slices


def has_next_tick_within(max_gap: timedelta) -> Column:
    """Check that ``next_time`` is after ``event_time`` by no more than ``max_gap``."""
    return (col("next_time") > col("event_time")) & (
        col("next_time") <= shift_time("event_time", max_gap)
    )


def deviation_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute quantiles of each coin's absolute percent deviation from its rolling mean."""
    return summarize_quantiles(
        with_rolling_mean(ticks), "coin", F.abs("pct_from_vwap").cast("double")
    )


def fit_mean_reversion(
    ticks: DataFrame, horizon: timedelta = MINUTE, min_samples: int = 10
) -> DataFrame:
    """Fit a least-squares regression of next-tick return on deviation per coin; a slope of -1 is full reversion."""
    slices = build_tick_slices(ticks)
    price = col("price_usd")
    enriched = with_rolling_mean(ticks, slices=slices)
    ticks_with_next = slices.with_next(
        enriched, next_time=col("event_time"), next_price=price
    )
    samples = ticks_with_next.filter(
        (price > 0)
        & (col("next_price") > 0)
        & col("pct_from_vwap").isNotNull()
        & has_next_tick_within(horizon)
    ).select(
        "coin",
        col("pct_from_vwap").cast("double").alias("x"),
        (100 * price_ratio(col("next_price") - price, price)).alias("y"),
    )
    r_squared = try_divide(F.pow(covar_pop("y", "x"), 2), var_pop("x") * var_pop("y"))
    slope = try_divide(covar_pop("y", "x"), var_pop("x"))
    fits = samples.groupBy("coin").agg(
        count("*").alias("samples"),
        F.round(slope, 6).alias("slope"),
        F.round(avg("y") - slope * avg("x"), 6).alias("intercept"),
        when(F.min("y") < F.max("y"), F.round(r_squared, 6)).alias("r_squared"),
        (F.min("x") < F.max("x")).alias("x_varies"),
    )
    return fits.filter((col("samples") >= min_samples) & col("x_varies")).drop(
        "x_varies"
    )
