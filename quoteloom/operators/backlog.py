"""Reconstruct the history that each daily load in a backlog would read, without running the loads sequentially.

A run's rates never depend on an earlier run, but their row counts do: a rate is stored once per history row
against which its percent change is in range. That count is the only state carried from one day to the next.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from quoteloom.functions.numbers import PRICE, percent_change
from quoteloom.operators.daily_change import (
    CHANGE_JOIN_KEYS,
    to_previous_rates,
    is_change_in_range,
    stored_rate,
)
from quoteloom.sources.scratch import materialize

_QUOTE_KEYS = [*CHANGE_JOIN_KEYS, "rate_date", "rate"]


def reconstruct_history_per_run(
    incoming: DataFrame, stored: DataFrame, run_dates: list[date]
) -> DataFrame:
    """Return the previous-day rows that each run would read, so that one ``daily_change`` call covers all runs.

    Each run overwrites its own date. Rows already stored for that date, or loaded for it by an earlier run,
    are therefore deleted before the next run reads them, and rows loaded for a past date arrive too late to be read.
    A row that would be stored several times is returned once, with its count in ``copies``.
    """
    is_overwritten = col("rate_date").isin(run_dates)
    is_day_before_run = date_add("rate_date", 1).isin(run_dates)
    retained = stored.filter(is_day_before_run & ~is_overwritten).select(
        "currency_pair", "rate_date", "rate"
    )

    days_ahead = datediff("rate_date", "snapshot_date")
    visible_incoming = incoming.filter(
        is_day_before_run & ((days_ahead == 0) | ((days_ahead > 0) & ~is_overwritten))
    )
    return retained.withColumn("copies", lit(1)).unionByName(
        materialize(
            _with_stored_row_counts(_distinct_quotes(visible_incoming, retained))
        )
    )


def _distinct_quotes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate the storable rates, adding the rounded ``price`` and the occurrence count ``repeats``.

    ``stored_matches`` counts the stored rows against which the change is in range; it is null if no stored row joins.
    """
    quotes = incoming.groupBy(*_QUOTE_KEYS, stored_rate().alias("price")).agg(
        count("*").alias("repeats")
    )
    is_in_range = is_change_in_range(percent_change(col("rate"), col("prev_rate")))
    matches = quotes.join(to_previous_rates(stored), CHANGE_JOIN_KEYS).select(
        *quotes.columns, is_in_range.cast("int").alias("fits")
    )
    grouped = quotes.unionByName(matches, allowMissingColumns=True).groupBy(
        *quotes.columns
    )
    return grouped.agg(F.sum("fits").alias("stored_matches")).filter(
        col("price").isNotNull()
    )


def _with_stored_row_counts(quotes: DataFrame) -> DataFrame:
    """Return each accepted quote with the number of ``copies`` that its run would store."""
    # Each symbol belongs to one feed, so a pair's collected list has only about one entry per run.
    quote_struct = struct(
        "snapshot_date", "rate_date", "rate", "price", "repeats", "stored_matches"
    )
    by_pair = quotes.groupBy("currency_pair").agg(
        sort_array(collect_list(quote_struct)).alias("quotes")
    )
    empty_history = array().cast(
        f"array<struct<rate_date: date, rate: {PRICE}, copies: bigint>>"
    )
    return by_pair.select(
        "currency_pair",
        inline(aggregate("quotes", empty_history, _append_quote_if_accepted)),
    )


def _append_quote_if_accepted(loaded: Column, quote: Column) -> Column:
    """Append a quote to a pair's loaded rows, unless its change is out of range against every history row."""
    history = F.filter(
        loaded, lambda row: date_add(row["rate_date"], 1) == quote["snapshot_date"]
    )

    def add_in_range_copies(acc: Column, row: Column) -> Column:
        return acc + when(
            is_change_in_range(percent_change(quote["rate"], row["rate"])),
            row["copies"],
        ).otherwise(0)

    match_count = aggregate(
        history, zeroifnull(quote["stored_matches"]), add_in_range_copies
    )
    has_history = quote["stored_matches"].isNotNull() | (size(history) > 0)
    copies = quote["repeats"] * when(has_history, match_count).otherwise(1)
    new_row = struct(
        quote["rate_date"].alias("rate_date"),
        quote["price"].alias("rate"),
        copies.alias("copies"),
    )
    return concat(loaded, F.filter(array(new_row), lambda row: row["copies"] > 0))
