"""Compute day-over-day changes for incoming rates and prepare them for the rates table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    datediff,
    lag,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from quoteloom.functions.numbers import (
    PERCENT,
    percent_change,
    percent_deviation,
    snap_quotient_to_decimal,
    to_price,
)
from quoteloom.market import FOREX_SOURCE, LOADED_CROSS_SOURCE
from quoteloom.operators.cross_rates import derive_cross_rates
from quoteloom.operators.documents import clean_rates
from quoteloom.operators.grouping import get_last_row_per_key
from quoteloom.operators.joins import left_join_skewed
from quoteloom.sources.scratch import materialize, stage_measured
from quoteloom.tables import LOAD_ORDER, RATE_KEY

CHANGE_JOIN_KEYS = ["currency_pair", "snapshot_date"]


def unify_rates(documents: DataFrame, formulas: DataFrame) -> DataFrame:
    """Union the documents' forex and crypto rates with the cross rates derived from each forex document."""
    cleaned = materialize(clean_rates(documents))
    return cleaned.unionByName(
        derive_cross_rates(cleaned.filter(col("source") == FOREX_SOURCE), formulas)
    )


def daily_change(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``pct_change`` by joining each incoming rate to its pair's stored rows from the day before its run.

    The join uses the run date (``snapshot_date``), not the incoming ``rate_date``. A missing day yields a null
    change, and a day that is stored twice yields two rows. A non-positive previous rate is treated as null.
    """
    joined = left_join_skewed(incoming, to_previous_rates(stored), CHANGE_JOIN_KEYS)
    return joined.withColumn(
        "pct_change", percent_change(col("rate"), col("prev_rate"))
    )


def prepare_rates_for_storage(rates: DataFrame) -> DataFrame:
    """Round ``rate`` for storage, keep the original as ``raw_rate``, and set ``reject_reason`` on overflowing rows."""
    rounded = rates.withColumns({"raw_rate": col("rate"), "rate": stored_rate()})
    reason = when(col("rate").isNull(), "rate_overflow")
    return rounded.withColumn(
        "reject_reason",
        reason.when(~is_change_in_range(col("pct_change")), "change_overflow"),
    )


def plan_upsert(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest document's rate per pair, date and source with its merge ``action``, dropping rate overflows.

    The change is computed against the post-upsert rate of the same pair and source on the day before ``rate_date``.
    """
    latest = get_last_row_per_key(incoming, RATE_KEY, ["snapshot_date", "object_key"])
    upserts = latest.withColumns(
        {"raw_rate": col("rate"), "rate": stored_rate()}
    ).dropna(subset="rate")
    upserts, metrics = stage_measured(upserts, first_day=F.min(unix_date("rate_date")))
    recent_stored = stored.filter(
        col("rate_date")
        >= date_from_unix_date(lit(metrics["first_day"]).cast("int") - 1)
    )
    existing = recent_stored.groupBy(*RATE_KEY).agg(
        max_by(struct("rate"), struct(*LOAD_ORDER)).alias("held")
    )

    pair_source_window = Window.partitionBy("currency_pair", "source").orderBy(
        "rate_date"
    )
    prev_rate = lag(coalesce("rate", "held.rate")).over(pair_source_window)
    is_consecutive = (
        datediff("rate_date", lag("rate_date").over(pair_source_window)) == 1
    )
    return (
        upserts.join(existing, RATE_KEY, "full")
        .withColumn("prev_rate", when(is_consecutive & (prev_rate > 0), prev_rate))
        .filter(col("rate").isNotNull())
        .withColumn(
            "pct_change",
            percent_change(col("raw_rate"), col("prev_rate")).try_cast(PERCENT),
        )
        .withColumn(
            "action", when(col("held").isNull(), "inserted").otherwise("updated")
        )
        .drop("held")
    )


def recompute_changes(rates: DataFrame) -> DataFrame:
    """Recompute ``prev_rate`` and ``pct_change`` for stored rows, setting ``is_changed`` if either differs.

    Each row is compared with its pair's most recently loaded positive rate for the day before its ``rate_date``.
    """
    by_next_day = rates.filter(col("rate") > 0).groupBy(
        "currency_pair", date_add("rate_date", 1).alias("rate_date")
    )
    previous_rates = materialize(
        by_next_day.agg(max_by("rate", struct(*LOAD_ORDER)).alias("earlier_rate"))
    )
    recomputed = {
        "prev_rate": col("earlier_rate").cast("double"),
        "pct_change": percent_deviation(col("rate"), col("earlier_rate")).cast(
            "double"
        ),
    }
    same_rate, same_change = (
        col(name).eqNullSafe(value) for name, value in recomputed.items()
    )
    joined = rates.join(previous_rates, ["currency_pair", "rate_date"], "left")
    return joined.withColumns(
        {**recomputed, "is_changed": ~(same_rate & same_change)}
    ).drop("earlier_rate")


def to_previous_rates(stored: DataFrame) -> DataFrame:
    """Return stored rates as ``prev_rate``, keyed by the next day's run date. Keeps ``copies`` if present."""
    prev_rate = when(col("rate") > 0, col("rate")).alias("prev_rate")
    run_date = date_add("rate_date", 1).alias("snapshot_date")
    return stored.select(
        "currency_pair", run_date, prev_rate, *{"copies"}.intersection(stored.columns)
    )


def stored_rate() -> Column:
    """Round ``rate`` to six decimal places. Quoted rates round as written; cross rates are quotients, snapped first."""
    rate = col("rate")
    return to_price(
        when(
            col("source") == LOADED_CROSS_SOURCE, snap_quotient_to_decimal(rate)
        ).otherwise(rate)
    )


def is_change_in_range(change: Column) -> Column:
    """Check whether a percent change is null or fits the rates table's decimal type."""
    return change.isNull() | change.try_cast(PERCENT).isNotNull()
