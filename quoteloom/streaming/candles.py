"""Live one-minute candles.

An arbitrarily late tick can still update its candle, so Spark could never evict a window from its state store.
The table holds the state instead: each batch appends partial candles, which are merged on read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.numbers import to_price
from quoteloom.operators.candles import (
    PRICE_COLUMNS,
    merge_partial_candles,
    build_minute_candles,
    with_candle_prices,
)
from quoteloom.operators.messages import select_valid_ticks, validate_ticks
from quoteloom.sources.store import Transaction, Store
from quoteloom.streaming.runner import start_job
from quoteloom.tables import Table

_TICK_TYPE = "struct<event_time: timestamp, id: bigint, price_usd: decimal(18,6)>"
_SUM_TYPE = "decimal(38,6)"

LIVE_CANDLES = Table(
    "live_candles",
    (
        "coin string",
        "period_start timestamp",
        f"first_tick {_TICK_TYPE}",
        f"last_tick {_TICK_TYPE}",
        "high_price decimal(18,6)",
        "low_price decimal(18,6)",
        f"price_sum {_SUM_TYPE}",
        "ticks bigint",
    ),
    fold=lambda partials: merge_partial_candles(partials, ["coin", "period_start"]),
).split_by("event_date", of="period_start", sort_by=("coin", "period_start"))


def start_candles(
    messages: DataFrame,
    listed_coins: DataFrame,
    store: Store,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Validate messages and merge their ticks into the stored candles, skipping prices that overflow the price type."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(
            LIVE_CANDLES,
            build_minute_candles(batch).withColumn(
                "price_sum", col("price_sum").cast(_SUM_TYPE)
            ),
        )

    ticks = select_valid_ticks(validate_ticks(messages, listed_coins))
    prices = ticks.select(
        "id", "coin", "event_time", to_price(col("price_usd")).alias("price_usd")
    )
    return start_job(
        LIVE_CANDLES.name,
        prices.filter(col("price_usd").isNotNull()),
        store,
        process_batch,
        every,
    )


def live_candles(store: Store) -> DataFrame:
    """Return the stored one-minute candles."""
    minute_start = col("period_start").alias("minute_start")
    return with_candle_prices(store.read(LIVE_CANDLES)).select(
        "coin", minute_start, *PRICE_COLUMNS, "ticks"
    )
