"""Reconcile the raw and processed tick streams incrementally.

Spark's stream-stream outer join emits an unmatched row only after the watermark passes it, and drops rows that
arrive later. Instead, both sides are stored and each batch is joined with only the stored rows that are close
enough in time to match. The result does not depend on arrival order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.times import (
    floor_time,
    to_micros,
    seconds_between,
    shift_time,
    utc_date,
)
from quoteloom.sources.store import Transaction, Store
from quoteloom.streaming.runner import start_job
from quoteloom.tables import TICK_FIELDS, TICK_KEY, Table

MATCH_TIMEOUT = timedelta(minutes=5)

TICK_WRITES = Table(
    "tick_writes", (*TICK_FIELDS, "is_raw boolean", "written_at timestamp")
).split_by("written_date", of="written_at", file_by=("coin",))

WRITE_MATCHES = Table(
    "write_matches",
    (
        "raw_id bigint",
        "processed_id bigint",
        "coin string",
        "ingested_at timestamp",
        "delay_s double",
    ),
).split_by("ingested_date", of="ingested_at")


def start_write_match(
    raw: DataFrame,
    processed: DataFrame,
    store: Store,
    deadline: timedelta = MATCH_TIMEOUT,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Match each raw tick to every tick with the same key that was processed within ``deadline`` of its ingestion."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        min_micros, max_micros = batch.agg(
            unix_micros(F.min("written_at")), unix_micros(F.max("written_at"))
        ).first()
        if min_micros is None:
            return
        bounds = [
            timestamp_micros(lit(micros))
            for micros in (
                min_micros - to_micros(deadline),
                max_micros + to_micros(deadline),
            )
        ]
        in_range = col("written_at").between(*bounds) & col("written_date").between(
            *map(utc_date, bounds)
        )
        stored_writes = (
            txn.read(TICK_WRITES)
            .filter(in_range)
            .drop("written_date")
            .withColumn("is_new", lit(False))
        )
        writes = stored_writes.unionByName(batch.withColumn("is_new", lit(True)))
        txn.append(WRITE_MATCHES, _find_new_matches(writes, deadline))
        txn.append(TICK_WRITES, batch)

    write_events = _to_write_events(raw, "ingested_at", is_raw=True).union(
        _to_write_events(processed, "processed_at", is_raw=False)
    )
    return start_job(WRITE_MATCHES.name, write_events, store, process_batch, every)


def write_matches(store: Store) -> DataFrame:
    """Return all matches so far, plus one row for each unmatched raw tick."""
    snapshot = store.snapshot()
    raw = (
        snapshot.read(TICK_WRITES)
        .filter("is_raw")
        .select(col("id").alias("raw_id"), "coin")
    )
    matches = snapshot.read(WRITE_MATCHES).select(
        "raw_id", "processed_id", "coin", "delay_s"
    )
    unmatched = raw.join(matches.select("raw_id").distinct(), "raw_id", "left_anti")
    return matches.unionByName(unmatched, allowMissingColumns=True)


def _to_write_events(ticks: DataFrame, timestamp_col: str, is_raw: bool) -> DataFrame:
    events = ticks.select(
        "id",
        *TICK_KEY,
        lit(is_raw).alias("is_raw"),
        col(timestamp_col).alias("written_at")
    )
    return events.filter(col("written_at").isNotNull())


def _find_new_matches(writes: DataFrame, deadline: timedelta) -> DataFrame:
    """Return matches with at least one new side. A time bucket in the join key avoids comparing distant duplicates."""
    bucket_size = 4 * deadline
    write_struct = struct("id", "written_at", "is_new")
    bucket = floor_time("written_at", bucket_size)
    candidate_buckets = explode(
        array_distinct(
            array(bucket, floor_time(shift_time("written_at", deadline), bucket_size))
        )
    )
    raw = writes.filter("is_raw").select(
        *TICK_KEY, write_struct.alias("raw"), candidate_buckets.alias("period")
    )
    processed = writes.filter("NOT is_raw").select(
        *TICK_KEY, write_struct.alias("done"), bucket.alias("period")
    )
    within_deadline = col("done.written_at").between(
        col("raw.written_at"), shift_time("raw.written_at", deadline)
    )
    return (
        raw.join(processed, [*TICK_KEY, "period"])
        .filter(within_deadline & (col("raw.is_new") | col("done.is_new")))
        .select(
            col("raw.id").alias("raw_id"),
            col("done.id").alias("processed_id"),
            "coin",
            col("raw.written_at").alias("ingested_at"),
            seconds_between("raw.written_at", "done.written_at").alias("delay_s"),
        )
    )
