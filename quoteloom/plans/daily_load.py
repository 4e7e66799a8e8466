"""Load landed documents into the rates table with a daily load, a backfill or an upsert."""

import logging
from dataclasses import dataclass
from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, datediff, lit

from quoteloom.functions.times import DAY
from quoteloom.operators.backlog import reconstruct_history_per_run
from quoteloom.operators.daily_change import (
    daily_change,
    prepare_rates_for_storage,
    plan_upsert,
    unify_rates,
)
from quoteloom.operators.grouping import replicate_rows
from quoteloom.plans.rate_table import conform_to_rates_schema, assign_ids_and_timestamp
from quoteloom.sources.landing import SOURCES, LandingZone
from quoteloom.sources.store import Transaction, Store
from quoteloom.tables import RATE_KEY, RATES, Table

log = logging.getLogger(__name__)

REJECTED_RATES = Table(
    "rejected_rates",
    (
        "snapshot_date date",
        "object_key string",
        "currency_pair string",
        "raw_rate double",
        "prev_rate decimal(18,6)",
        "pct_change double",
        "reject_reason string",
    ),
    day="snapshot_date",
)

_LOADED_DAYS_KEY = "loaded_days"


class MissingSourceError(RuntimeError):
    """Raised when a source has no landed documents for the run date."""


@dataclass(frozen=True)
class LoadReport:
    """Summary of one commit. ``inserted`` holds the new rows, each with the ``snapshot_date`` of its run."""

    runs: list[date]
    inserted: DataFrame
    inserted_rows: int
    rejected_rows: int


def load_day(
    landing: LandingZone,
    store: Store,
    formulas: DataFrame,
    run_date: date,
    skipped_feeds: DataFrame | None = None,
    now: datetime | None = None,
) -> LoadReport:
    """Atomically overwrite the ``run_date`` partition with that day's rates.

    Only the run date's partition is cleared. Rates with an earlier date, such as those in weekend documents,
    are appended again on every run; use ``upsert_archive`` to load without these duplicates.
    """
    missing_sources = [
        source for source in SOURCES if run_date not in landing.days(source)
    ]
    if missing_sources:
        raise MissingSourceError(
            f"no {' or '.join(missing_sources)} document was landed on {run_date}"
        )
    documents = landing.read([run_date])
    if skipped_feeds is not None:
        documents = documents.join(
            skipped_feeds.select("feed_id"), "feed_id", "left_anti"
        )
    with store.change() as txn:
        rates_df = daily_change(
            unify_rates(documents, formulas), txn.read(RATES, [run_date - DAY])
        )
        return load_unified_rates(txn, rates_df, [run_date], now)


def backfill_daily_loads(
    landing: LandingZone,
    store: Store,
    formulas: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
    days_per_commit: int = 31,
    now: datetime | None = None,
) -> list[LoadReport]:
    """Backfill the landed days in a range that are not yet loaded, producing the same rows as ``load_day``.

    A day with only one source is loaded from that source. Days are processed in batches, each with a single
    pass over the data and a single commit. An interrupted job resumes from its last commit.
    """
    landed_days = {
        day
        for source in SOURCES
        for day in landing.days(source)
        if first_day <= day <= last_day
    }
    loaded_days = set(store.snapshot().notes.get(_LOADED_DAYS_KEY, []))
    reports = []
    for run_dates in map(
        list,
        batched(
            sorted(day for day in landed_days if str(day) not in loaded_days),
            days_per_commit,
        ),
    ):
        with store.change() as txn:
            incoming_df = unify_rates(landing.read(run_dates), formulas)
            history_df = reconstruct_history_per_run(
                incoming_df,
                txn.read(RATES, [run_date - DAY for run_date in run_dates]),
                run_dates,
            )
            rates_df = replicate_rows(
                daily_change(incoming_df, history_df), coalesce("copies", lit(1))
            ).drop("copies")
            reports.append(load_unified_rates(txn, rates_df, run_dates, now))
    return reports


def load_unified_rates(
    txn: Transaction,
    rates_df: DataFrame,
    run_dates: list[date],
    now: datetime | None = None,
) -> LoadReport:
    """Clear the run dates' partitions and insert valid rows; rows that overflow the schema go to ``rejected_rates``."""
    # Readers break ties on a duplicate date by id, so later runs must get higher ids.
    run_index = datediff("snapshot_date", lit(run_dates[0]))
    staged_df, metrics = assign_ids_and_timestamp(
        txn,
        prepare_rates_for_storage(rates_df),
        now,
        run_index,
        rejected=count("reject_reason"),
    )
    is_valid = col("reject_reason").isNull()
    is_overwritten_later = col("rate_date").isin(run_dates) & (
        col("rate_date") > col("snapshot_date")
    )
    txn.replace_days(
        RATES,
        run_dates,
        conform_to_rates_schema(staged_df.filter(is_valid & ~is_overwritten_later)),
    )
    txn.drop_days(REJECTED_RATES, run_dates)
    if metrics["rejected"]:
        txn.append(REJECTED_RATES, staged_df.filter(~is_valid))
        log.warning(
            "%d rates overflow the table; see %s",
            metrics["rejected"],
            txn.store.path(REJECTED_RATES),
        )
    txn.notes[_LOADED_DAYS_KEY] = sorted(
        {*txn.notes.get(_LOADED_DAYS_KEY, []), *map(str, run_dates)}
    )
    report = LoadReport(
        run_dates,
        staged_df.filter(is_valid),
        metrics["count"] - metrics["rejected"],
        metrics["rejected"],
    )
    log.info(
        "%s to %s: inserting %d rates",
        run_dates[0],
        run_dates[-1],
        report.inserted_rows,
    )
    return report


def upsert_archive(
    store: Store, documents: DataFrame, formulas: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Upsert the latest document's rate as the only row for its pair, date and source; return the upserted rows.

    Only partitions with an incoming rate are rewritten, and upserting the same documents again adds no rows.
    """
    with store.change() as txn:
        upserts_df, _ = assign_ids_and_timestamp(
            txn, plan_upsert(unify_rates(documents, formulas), txn.read(RATES)), now
        )
        txn.upsert(RATES, conform_to_rates_schema(upserts_df), RATE_KEY)
    return upserts_df
