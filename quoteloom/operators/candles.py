"""Aggregate ticks into open, high, low and close (OHLC) candles.

A *partial candle* is a partial aggregate that stores its first tick, last tick and price sum. Partial candles
can therefore be merged exactly, to roll minutes up into hours or add late-arriving ticks to a stored minute.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from quoteloom.functions.numbers import mean_price
from quoteloom.functions.times import DAY, HOUR, MINUTE, floor_time

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]


def build_minute_candles(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into one partial candle per coin and UTC minute."""
    tick = struct("event_time", "id", "price_usd")
    return ticks.groupBy(
        "coin", floor_time("event_time", MINUTE).alias("period_start")
    ).agg(
        F.min(tick).alias("first_tick"),
        F.max(tick).alias("last_tick"),
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        F.sum("price_usd").alias("price_sum"),
        count("*").alias("ticks"),
    )


def merge_partial_candles(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial candles into one per key."""
    return partials.groupBy(*keys).agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("ticks").alias("ticks"),
    )


def with_candle_prices(partials: DataFrame) -> DataFrame:
    """Add the open, close and mean price columns."""
    return partials.withColumns(
        {
            "open_price": col("first_tick.price_usd"),
            "close_price": col("last_tick.price_usd"),
            "mean_price": mean_price(col("price_sum"), col("ticks")),
        }
    )


def build_candles(ticks: DataFrame) -> DataFrame:
    """Build candles at every grain from positive prices. Ticks are scanned once; coarser grains roll up minutes."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            floor_time("minute", interval).alias("period_start"),
        )
        for grain, interval in GRAINS.items()
    )
    minute_candles = build_minute_candles(
        ticks.filter(col("price_usd") > 0)
    ).withColumnRenamed("period_start", "minute")
    keys = ["grain", "coin", "period_start"]
    merged = merge_partial_candles(
        minute_candles.select("*", inline(array(*periods))), keys
    )
    return with_candle_prices(merged).select(
        *keys, *PRICE_COLUMNS, "mean_price", "ticks"
    )
