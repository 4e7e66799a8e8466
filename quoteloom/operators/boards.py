"""Dashboard metrics that combine the latest ticks with the latest rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from quoteloom.functions.numbers import mean_abs, nan_to_null
from quoteloom.functions.text import money_text
from quoteloom.operators.grouping import combine_summaries
from quoteloom.operators.rate_views import display_order


def overview(latest_ticks: DataFrame, latest_rates: DataFrame) -> DataFrame:
    """Return the summary row. Its batch date comes from the first rate in display order, which may not be the latest."""
    return combine_summaries(
        latest_ticks.agg(
            count("*").alias("live_assets"),
            mean_abs(col("pct_from_vwap")).alias("avg_stream_gap"),
            F.max("event_time").alias("latest_stream_time"),
        ),
        latest_rates.agg(
            count("*").alias("batch_pairs"),
            mean_abs(col("pct_change")).alias("avg_batch_change"),
            min_by("rate_date", struct(*display_order())).alias("latest_batch_date"),
        ),
    ).select(
        "live_assets",
        "batch_pairs",
        "avg_stream_gap",
        "avg_batch_change",
        "latest_stream_time",
        "latest_batch_date",
    )


def build_market_board(
    tick_snapshot: DataFrame,
    latest_rates: DataFrame,
    live_limit: int = 3,
    daily_limit: int = 6,
) -> DataFrame:
    """Return the latest ticks and the first rates in display order as dashboard cards with a common schema."""
    top_ticks = tick_snapshot.filter(col("position") <= live_limit)
    live_cards = _format_cards(
        top_ticks,
        "live",
        "pair",
        "price_usd",
        col("pct_from_vwap").cast("double"),
        lit("signal"),
    )

    top_rates = latest_rates.orderBy(*display_order()).limit(daily_limit)
    top_rates = top_rates.withColumn(
        "position", row_number().over(Window.orderBy(*display_order()))
    )
    change = nan_to_null(col("pct_change"))
    label = when(change.isNotNull(), "24h").otherwise("signal")
    return live_cards.union(
        _format_cards(top_rates, "daily", "currency_pair", "rate", change, label)
    )


def _format_cards(
    df: DataFrame,
    board: str,
    pair_col: str,
    price_col: str,
    change: Column,
    label: Column,
) -> DataFrame:
    display_change = coalesce(change, lit(0.0))
    return df.select(
        lit(board).alias("board"),
        col("position").cast("long"),
        col(pair_col).alias("pair"),
        money_text(col(price_col)).alias("price_text"),
        display_change.alias("change"),
        label.alias("label"),
        (display_change >= 0).alias("is_up"),
    )
