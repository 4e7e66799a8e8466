"""Dashboard views over the processed ticks.

Tables written by the consumer already contain each tick's rolling mean and deviation, which are served as is.
For exports without these columns, they are computed from only the ticks that the view needs.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from quoteloom.functions.text import money_text, percent_text
from quoteloom.functions.times import format_time_of_day, to_utc, timestamp_literal
from quoteloom.market import MEAN_WINDOW
from quoteloom.operators.grouping import get_last_row_per_key
from quoteloom.operators.rolling import with_rolling_mean, with_rolling_mean_for_subset

SERVING_COLUMNS = [
    "id",
    "coin",
    "pair",
    "price_usd",
    "vwap_1min",
    "pct_from_vwap",
    "event_time",
    "processed_at",
]


def get_latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return the latest tick for each coin, regardless of its age."""
    return _build_serving_ticks(
        get_last_row_per_key(ticks, ["coin"], ["event_time", "id"]), ticks
    )


def stream_snapshot(ticks: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank the result of ``get_latest_ticks`` by recency, optionally keeping only the top ``limit`` rows."""
    ranked_df = _with_recency_rank(get_latest_ticks(ticks))
    return ranked_df if limit is None else ranked_df.filter(col("position") <= limit)


def format_coin_quotes(ticks: DataFrame) -> DataFrame:
    """Format each coin's latest price, rolling mean, deviation and event time for display."""
    return get_latest_ticks(ticks).select(
        "coin",
        money_text(col("price_usd")).alias("last_price"),
        money_text(col("vwap_1min")).alias("mean_text"),
        percent_text(col("pct_from_vwap")).alias("signal_text"),
        format_time_of_day("event_time").alias("last_event"),
    )


def recent_events(
    ticks: DataFrame, limit: int = 30, coin: str | None = None
) -> DataFrame:
    """Return the latest ``limit`` ticks for one coin or across all coins."""
    if coin is not None:
        ticks = ticks.filter(col("coin") == coin)
    return _with_recency_rank(
        _build_serving_ticks(ticks.orderBy(*_newest_first_order()).limit(limit), ticks)
    )


def recent_events_per_coin(ticks: DataFrame, limit: int = 40) -> DataFrame:
    """Return the latest ``limit`` ticks per coin. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(Window.partitionBy("coin").orderBy(*_newest_first_order()))
    latest_df = ticks.withColumn("position", rank).filter(col("position") <= limit)
    return _build_serving_ticks(latest_df, ticks, col("position").cast("long"))


def stream_timeseries(
    ticks: DataFrame,
    as_of: datetime,
    coin: str | None = "BTC",
    minutes: int = 180,
    ordered: bool = True,
) -> DataFrame:
    """Return ticks for one coin, or all coins, starting ``minutes`` before ``as_of``.

    The time range has no upper bound. Rows are sorted oldest first if ``ordered`` is set.
    """
    coin_ticks = ticks if coin is None else ticks.filter(col("coin") == coin)
    series_df = _select_serving_ticks_since(
        coin_ticks, to_utc(as_of) - timedelta(minutes=minutes)
    )
    return series_df.orderBy("event_time", "id") if ordered else series_df


def stream_timeseries_widened(
    ticks: DataFrame, as_of: datetime, minutes: int = 30, fallback_minutes: int = 60
) -> DataFrame:
    """Return each coin's ticks from the last ``minutes``, or from the last ``fallback_minutes`` if it has none."""
    lookback_start = timestamp_literal(to_utc(as_of) - timedelta(minutes=minutes))
    fallback_start = to_utc(as_of) - timedelta(minutes=fallback_minutes)
    is_recent = col("event_time") >= lookback_start
    active_coins = (
        ticks.filter(is_recent)
        .select("coin", lit(minutes).alias("lookback_minutes"))
        .distinct()
    )
    joined_df = _select_serving_ticks_since(ticks, fallback_start).join(
        active_coins, "coin", "left"
    )
    return joined_df.filter(is_recent | col("lookback_minutes").isNull()).select(
        *SERVING_COLUMNS,
        coalesce("lookback_minutes", lit(fallback_minutes)).alias("lookback_minutes")
    )


def _build_serving_ticks(
    subset_df: DataFrame, ticks: DataFrame, *extra_columns: Column
) -> DataFrame:
    enriched_df = (
        subset_df
        if "vwap_1min" in ticks.columns
        else with_rolling_mean_for_subset(subset_df, ticks)
    )
    return enriched_df.select(*SERVING_COLUMNS, *extra_columns)


def _select_serving_ticks_since(ticks: DataFrame, start: datetime) -> DataFrame:
    if "vwap_1min" not in ticks.columns:
        ticks = with_rolling_mean(_filter_since(ticks, start - MEAN_WINDOW))
    return _filter_since(ticks, start).select(SERVING_COLUMNS)


def _filter_since(ticks: DataFrame, start: datetime) -> DataFrame:
    """Keep ticks at or after ``start``. The ``event_date`` filter is redundant but enables partition pruning."""
    if "event_date" in ticks.columns:
        ticks = ticks.filter(col("event_date") >= start.date())
    return ticks.filter(col("event_time") >= timestamp_literal(start))


def _with_recency_rank(df: DataFrame) -> DataFrame:
    """Add a ``position`` column that ranks rows newest first.

    The window is unpartitioned, so the input must be small: a page of ticks, or one tick per listed coin.
    """
    return df.withColumn(
        "position",
        row_number().over(Window.orderBy(*_newest_first_order())).cast("long"),
    )


def _newest_first_order() -> list[Column]:
    return [desc("event_time"), desc("id")]
