"""Rates table maintenance: replace NaNs, backfill cross rates, recompute changes and deduplicate rows."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from quoteloom.operators.cross_rates import backfill_cross_rates
from quoteloom.operators.daily_change import recompute_changes
from quoteloom.operators.rate_quality import has_nan, repair_nan, deduplicate_rates
from quoteloom.plans.rate_table import conform_to_rates_schema, assign_ids_and_timestamp
from quoteloom.sources.scratch import materialize
from quoteloom.sources.store import (
    NULL_PARTITION,
    Store,
    collect_distinct_days,
    count_rows_by_day,
)
from quoteloom.tables import RATES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairReport:
    cleaned_rows: int
    inserted_rows: int
    latest_rate_date: date | None


def repair_rates(
    store: Store, formulas: DataFrame, now: datetime | None = None
) -> RepairReport:
    """Atomically replace NaNs with nulls and backfill missing cross rates. The repair is idempotent.

    Only partitions that contain a NaN are rewritten, and the result is validated before the commit.
    """
    with store.change() as txn:
        existing_df = txn.read(RATES)
        nan_counts_by_day = count_rows_by_day(
            existing_df.filter(has_nan()), "rate_date"
        )
        backfilled_df, metrics = assign_ids_and_timestamp(
            txn, backfill_cross_rates(repair_nan(existing_df), formulas), now
        )
        repaired_df = repair_nan(txn.read(RATES, nan_counts_by_day)).union(
            conform_to_rates_schema(backfilled_df)
        )
        remaining_nan_count = txn.replace_days(
            RATES, nan_counts_by_day, repaired_df, left=count_if(has_nan())
        ).seen["left"]
        if remaining_nan_count:
            raise RuntimeError(
                f"{remaining_nan_count} rows would still hold NaN, so the repair was not committed"
            )
    latest_date = max(
        (date.fromisoformat(day) for day in txn.days(RATES) if day != NULL_PARTITION),
        default=None,
    )
    report = RepairReport(
        sum(nan_counts_by_day.values()), metrics["count"], latest_date
    )
    log.info("%s", report)
    return report


def rebuild_changes(store: Store) -> int:
    """Atomically recompute ``prev_rate`` and ``pct_change`` for every row and return the number of rows updated.

    Only partitions with updated rows are rewritten, so a second run writes nothing.
    """
    with store.change() as txn:
        recomputed_df = materialize(recompute_changes(txn.read(RATES)))
        changed_counts_by_day = count_rows_by_day(
            recomputed_df.filter("is_changed"), "rate_date"
        )
        partition_value = coalesce(col("rate_date").cast("string"), lit(NULL_PARTITION))
        txn.replace_days(
            RATES,
            changed_counts_by_day,
            recomputed_df.filter(partition_value.isin(list(changed_counts_by_day))),
        )
    log.info(
        "restated %d rates on %d dates",
        sum(changed_counts_by_day.values()),
        len(changed_counts_by_day),
    )
    return sum(changed_counts_by_day.values())


def compact_rates(store: Store) -> DataFrame:
    """Atomically deduplicate rates by pair, date and source; return the retained rows with their ``copies`` counts."""
    with store.change() as txn:
        deduplicated_df = materialize(deduplicate_rates(txn.read(RATES)))
        days_with_duplicates = collect_distinct_days(
            deduplicated_df.filter(col("copies") > 1), "rate_date"
        )
        txn.replace_days(
            RATES,
            days_with_duplicates,
            deduplicated_df.filter(
                col("rate_date").cast("string").isin(days_with_duplicates)
            ),
        )
    return deduplicated_df
