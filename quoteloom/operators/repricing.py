"""Convert tick prices to another currency at the latest rate known at event time (as-of joins)."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, sort_array, struct, when

from quoteloom.functions.times import MINUTE, from_utc_ntz, shift_time
from quoteloom.operators.slices import Slices, running_max, with_binary_search
from quoteloom.settings import BROADCAST_ROWS
from quoteloom.sources.scratch import stage_measured
from quoteloom.tables import RECENCY_ORDER

_TICK_COLUMNS = ["id", "coin", "event_time", "price_usd"]


def ticks_in_euro(ticks: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each tick at the latest EUR/USD rate loaded by its event time, avoiding look-ahead bias."""
    eur_rates = rates.filter((col("currency_pair") == "EUR/USD") & (col("rate") > 0))
    eur_rates = eur_rates.dropna(subset=["rate_date", "transformed_at"])
    eur_rates = eur_rates.groupBy(
        from_utc_ntz(col("transformed_at")).alias("event_time")
    )
    updates, metrics = stage_measured(
        eur_rates.agg(F.max(struct(*RECENCY_ORDER, "rate")).alias("known"))
    )

    ticks = ticks.select(_TICK_COLUMNS)
    if metrics["count"] <= BROADCAST_ROWS.get(ticks.sparkSession):
        matched = _asof_join_by_lookup(ticks, updates, metrics["count"])
    else:
        matched = _asof_join_by_sort(
            ticks.unionByName(updates, allowMissingColumns=True)
        )
    return matched.select(
        *_TICK_COLUMNS,
        "known.rate_date",
        col("known.rate").alias("eur_usd"),
        (col("price_usd").cast("double") / col("known.rate")).alias("price_eur"),
    )


def ticks_in_btc(ticks: DataFrame, max_age: timedelta = MINUTE) -> DataFrame:
    """Convert each non-BTC tick at the latest positive BTC price, or to null if that is older than ``max_age``."""
    is_btc = col("coin") == "BTC"
    btc_quote = when(is_btc, struct("event_time", "id", "price_usd"))
    ticks_and_quotes = ticks.filter(~is_btc | (col("price_usd") > 0)).select(
        *_TICK_COLUMNS, btc_quote.alias("known")
    )
    fresh_quote = when(
        col("known.event_time") >= shift_time("event_time", -max_age), col("known")
    )
    return _asof_join_by_sort(ticks_and_quotes).select(
        *_TICK_COLUMNS,
        fresh_quote["id"].alias("btc_id"),
        fresh_quote["price_usd"].alias("btc_usd"),
        (col("price_usd").cast("double") / fresh_quote["price_usd"]).alias("price_btc"),
    )


def _asof_join_by_sort(df: DataFrame) -> DataFrame:
    """As-of join a union of ticks and updates, where updates are the rows with a non-null ``known``.

    Each tick gets the maximum ``known`` at or before its event time.
    """
    df = df.withColumn("is_tick", col("known").isNull())
    merged = Slices(df, [], ["event_time", "is_tick", "id"]).with_running(
        df, known=running_max(col("known"))
    )
    return merged.filter("is_tick")


def _asof_join_by_lookup(
    ticks: DataFrame, updates: DataFrame, update_count: int
) -> DataFrame:
    """As-of join a small set of updates by binary search in each task, without shuffling the ticks."""
    latest_updates = updates.withColumn(
        "known", F.max("known").over(Window.orderBy("event_time"))
    )
    timeline = latest_updates.agg(
        sort_array(collect_list(struct("event_time", "known")))
    ).scalar()
    indexed = with_binary_search(
        ticks.withColumn("timeline", timeline),
        "passed",
        lambda index: get("timeline", index)["event_time"] <= col("event_time"),
        update_count,
    )
    return indexed.withColumn("known", get("timeline", col("passed") - 1)["known"])
