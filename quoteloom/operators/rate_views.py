"""Dashboard queries over the rates table."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from quoteloom.market import WATCHED_PAIRS
from quoteloom.operators.cross_rates import (
    SERVED_COLUMNS,
    derive_rate_series,
    snapshot_cross_rates,
)
from quoteloom.operators.grouping import get_last_row_per_key, scalar_aggregate
from quoteloom.operators.slices import with_row_number
from quoteloom.sources.scratch import materialize
from quoteloom.tables import RECENCY_ORDER

WATCHLIST_COLUMNS = [
    "id",
    "currency_pair",
    "rate_date",
    "prev_rate",
    "pct_change",
    "source",
]


def display_order() -> list[Column]:
    """Return the dashboard's sort keys for rates: source, then pair, with nulls last."""
    return [
        col("source").isNull(),
        col("source"),
        col("currency_pair").isNull(),
        col("currency_pair"),
    ]


def get_latest_rate_date(rates: DataFrame) -> DataFrame:
    """Return a single row with the maximum ``rate_date``, which is null if no row has a date."""
    return rates.agg(F.max("rate_date").alias("latest_rate_date"))


def filter_to_latest_date(rates: DataFrame) -> DataFrame:
    """Keep rows on the table's overall latest date. Pairs with no row on that date are omitted."""
    return rates.filter(col("rate_date") == scalar_aggregate(rates, F.max("rate_date")))


def latest_date_snapshot(rates: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the rows from ``filter_to_latest_date`` in display order, up to ``limit`` if given."""
    sorted_df = filter_to_latest_date(rates).orderBy(*display_order(), "id")
    return sorted_df if limit is None else sorted_df.limit(limit)


def latest_rate_per_pair(rates: DataFrame) -> DataFrame:
    """Return each pair's latest row with a non-null date, regardless of its age or rate."""
    keyed_df = rates.dropna(subset=["currency_pair", "rate_date"])
    return get_last_row_per_key(keyed_df, ["currency_pair"], RECENCY_ORDER).select(
        rates.columns
    )


def rate_snapshot(
    rates: DataFrame, formulas: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return each pair's latest rate, plus derived rates for cross pairs that were never stored.

    With ``limit``, return only the first ``limit`` rows in display order.
    """
    latest_df = materialize(
        latest_rate_per_pair(rates.drop("ingested_at")).select(SERVED_COLUMNS)
    )
    stored_df = latest_df.withColumn("rate", col("rate").cast("double"))
    snapshot_df = stored_df.unionByName(snapshot_cross_rates(latest_df, formulas))
    return (
        snapshot_df
        if limit is None
        else snapshot_df.orderBy(*display_order()).limit(limit)
    )


def filter_to_lookback(rates: DataFrame, today: date, days: int) -> DataFrame:
    """Keep rows with a ``rate_date`` on or after ``today`` minus ``days``. There is no upper bound."""
    return rates.filter(col("rate_date") >= today - timedelta(days=days))


def rate_series(rates: DataFrame, pair: str, today: date, days: int = 30) -> DataFrame:
    """Return one pair's rows in the lookback window, oldest first, without deduplicating or filling gaps."""
    return (
        filter_to_lookback(rates, today, days)
        .filter(col("currency_pair") == pair)
        .orderBy("rate_date", "id")
    )


def rate_series_or_derived(
    rates: DataFrame,
    formulas: DataFrame,
    today: date,
    days: int = 30,
    pair: str | None = None,
) -> DataFrame:
    """Return the chart series for one pair or all pairs, deriving it from a pair's legs if it has no recent rows."""
    recent_df = filter_to_lookback(rates, today, days).filter(
        col("currency_pair").isNotNull()
    )
    pair_filter = lit(True) if pair is None else col("currency_pair") == pair
    if pair is not None:
        legs = (
            formulas.filter(pair_filter)
            .select("numerator_pair", "denominator_pair")
            .first()
            or ()
        )
        recent_df = recent_df.filter(col("currency_pair").isin(pair, *legs))
    recent_df = materialize(
        recent_df.select(
            "id",
            "currency_pair",
            "rate",
            "prev_rate",
            "pct_change",
            "rate_date",
            "source",
        )
    )
    stored_df = recent_df.filter(pair_filter)
    unmatched_formulas_df = formulas.filter(pair_filter).join(
        stored_df.select("currency_pair").distinct(), "currency_pair", "left_anti"
    )

    numbered_df = with_row_number(stored_df, ["currency_pair"], ["rate_date", "id"])
    numbered_df = numbered_df.withColumns(
        {"rate": col("rate").cast("double"), "is_derived": lit(False)}
    )
    derived_df = derive_rate_series(
        recent_df, materialize(unmatched_formulas_df)
    ).withColumn("is_derived", lit(True))
    output_columns = [
        "currency_pair",
        "position",
        "rate",
        "prev_rate",
        "pct_change",
        "rate_date",
        "source",
        "is_derived",
    ]
    return numbered_df.select(output_columns).union(derived_df.select(output_columns))


def select_watchlist_rates(
    rates: DataFrame, pairs: Sequence[str] = WATCHED_PAIRS
) -> DataFrame:
    """Select the stored previous rates and percentage changes for the watchlist pairs."""
    return rates.filter(col("currency_pair").isin(*pairs)).select(WATCHLIST_COLUMNS)


def watchlist_history(
    rates: DataFrame, pairs: Sequence[str] = WATCHED_PAIRS
) -> DataFrame:
    """Return all watchlist rows, numbered by date descending (nulls first), then pair and id."""
    watchlist_df = select_watchlist_rates(rates, pairs).withColumn(
        "age", -unix_date("rate_date")
    )
    return with_row_number(watchlist_df, [], ["age", "currency_pair", "id"]).select(
        "id", "position", *WATCHLIST_COLUMNS[1:]
    )
