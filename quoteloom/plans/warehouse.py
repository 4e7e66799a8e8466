"""Incrementally loaded warehouse tables: the tick archive, monthly rates and payload sketches."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, last_day, lit

from quoteloom.operators.grouping import get_last_row_per_key
from quoteloom.operators.rate_history import summarize_monthly_rates
from quoteloom.operators.topic_stats import build_hourly_payload_sketches
from quoteloom.sources.store import Store
from quoteloom.tables import STORED_RAW_TICKS, TICK_KEY, Table

TICK_ARCHIVE = replace(STORED_RAW_TICKS, name="tick_archive")

MONTHLY_RATES = Table(
    "monthly_rates",
    (
        "currency_pair string",
        "month_start date",
        "rate_days bigint",
        "open_rate decimal(18,6)",
        "close_rate decimal(18,6)",
        "low_rate decimal(18,6)",
        "high_rate decimal(18,6)",
        "mean_rate double",
        "change_pct double",
    ),
    day="month_start",
    sort_by=("currency_pair",),
)

PAYLOAD_SKETCHES = Table(
    "payload_sketches", ("hour_start timestamp", "messages bigint", "sketch binary")
).split_by("received_date", of="hour_start")


def archive_ticks(store: Store, ticks: DataFrame) -> None:
    """Merge raw ticks into the archive, deduplicating on the tick key and keeping the lowest id.

    Only the affected event date partitions are rewritten, and the load is idempotent.
    """
    with store.change() as txn:
        txn.merge(
            TICK_ARCHIVE,
            ticks,
            lambda df: get_last_row_per_key(df, TICK_KEY, [bitwise_not("id")]),
        )


def rebuild_monthly_summary(
    store: Store, rates: DataFrame, month: date | None = None
) -> None:
    """Rebuild the full monthly summary, or only the month containing the given date."""
    with store.change() as txn:
        if month is None:
            txn.overwrite(MONTHLY_RATES, summarize_monthly_rates(rates))
        else:
            month_start = month.replace(day=1)
            month_rates = rates.filter(
                col("rate_date").between(month_start, last_day(lit(month_start)))
            )
            txn.replace_days(
                MONTHLY_RATES, [month_start], summarize_monthly_rates(month_rates)
            )


def write_payload_sketches(store: Store, messages: DataFrame) -> None:
    """Write hourly payload sketches, overwriting their date partitions. ``messages`` must cover complete days."""
    with store.change() as txn:
        txn.overwrite_days(PAYLOAD_SKETCHES, build_hourly_payload_sketches(messages))
