"""Recovery drills: inject a mid-write failure into a job on a test store, restart it and inspect the stored data."""

from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from quoteloom.functions.times import HOUR, floor_time
from quoteloom.operators.daily_change import unify_rates
from quoteloom.plans.daily_load import load_day
from quoteloom.sources.landing import LandingZone
from quoteloom.sources.scratch import materialize
from quoteloom.sources.store import Store, WriteResult, collect_distinct_days
from quoteloom.sources.stored import StoredTicks
from quoteloom.streaming.consumer import get_processed_message_count, start_consumer
from quoteloom.tables import RATE_KEY, RATES, STORED_RAW_TICKS, Table


class InjectedFailureError(RuntimeError):
    """Raised by a drill to simulate a job failure."""


class FaultInjectingStore(Store):
    """A store that raises right after writing the target table's files, once at least ``commits`` commits exist."""

    def __init__(self, store: Store, target_table: Table, commits: int = 0):
        super().__init__(store.spark, store.root)
        self._table = target_table
        self._commits = commits
        self.has_stopped = False

    def write_files(
        self, table: Table, df: DataFrame, tier: int = 0, **metric_exprs: Column
    ) -> WriteResult:
        result = super().write_files(table, df, tier, **metric_exprs)
        if table.name == self._table.name and self.snapshot().version >= self._commits:
            self.has_stopped = True
            raise InjectedFailureError(f"stopped after writing files of {table.name}")
        return result


def run_idempotency_drill(
    landing: LandingZone, store: Store, formulas: DataFrame, run_date: date
) -> DataFrame:
    """Fail a daily load mid-write, then rerun it twice; return the stored row count per incoming key at each step."""
    snapshots = {"rows_before": store.snapshot()}
    with suppress(InjectedFailureError):
        load_day(landing, FaultInjectingStore(store, RATES), formulas, run_date)
    snapshots["rows_after_stop"] = store.snapshot()
    for step in ("rows_after_first", "rows_after_second"):
        load_day(landing, store, formulas, run_date)
        snapshots[step] = store.snapshot()

    incoming_keys = materialize(
        unify_rates(landing.read([run_date]), formulas).select(RATE_KEY).distinct()
    )
    days = collect_distinct_days(incoming_keys, "rate_date")
    step_dfs = (
        snapshot.read(RATES, days).withColumn("step", lit(step))
        for step, snapshot in snapshots.items()
    )
    counts = reduce(DataFrame.union, step_dfs).groupBy(*RATE_KEY)
    counts = counts.agg(
        *(count_if(col("step") == step).alias(step) for step in snapshots)
    )
    return incoming_keys.join(counts, RATE_KEY, "left").fillna(0)


def run_restart_drill(
    messages: DataFrame, listed_coins: DataFrame, store: Store
) -> DataFrame:
    """Fail the consumer between its second batch's two table writes, restart it and return both tables' hourly totals.

    Two messages are enough to trigger the failure. If the consumer processes at least two without failing,
    recovery was never exercised and the drill raises an error.
    """
    initial_snapshot = store.snapshot()
    faulty_store = FaultInjectingStore(
        store, STORED_RAW_TICKS, commits=initial_snapshot.version + 1
    )
    try:
        start_consumer(
            messages, listed_coins, faulty_store, least_batches=2
        ).awaitTermination()
    except StreamingQueryException:
        if not faulty_store.has_stopped:
            raise
    if (
        not faulty_store.has_stopped
        and get_processed_message_count(store.snapshot())
        - get_processed_message_count(initial_snapshot)
        > 1
    ):
        raise RuntimeError("the consumer ran to its end without being stopped")
    start_consumer(messages, listed_coins, store).awaitTermination()
    return _compute_hourly_totals(StoredTicks.in_store(store))


def _compute_hourly_totals(ticks: StoredTicks) -> DataFrame:
    raw_df = ticks.raw.select("coin", "event_time", "price_usd")
    combined_df = raw_df.unionByName(
        ticks.processed.select("coin", "event_time", "vwap_1min", "id"),
        allowMissingColumns=True,
    )
    return combined_df.groupBy(
        "coin", floor_time("event_time", HOUR).alias("hour_start")
    ).agg(
        count("price_usd").alias("raw_rows"),
        count("id").alias("enriched_rows"),
        zeroifnull(F.sum("price_usd")).cast("decimal(38,6)").alias("price_sum"),
        count("vwap_1min").alias("mean_rows"),
        zeroifnull(F.sum("vwap_1min")).cast("decimal(38,6)").alias("vwap_sum"),
    )
