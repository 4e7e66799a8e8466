"""Gap-based sessionization of each coin's ticks.

Spark's ``session_window`` needs a watermark to emit results, and would drop a late tick that bridges two sessions.
Instead, each batch appends session fragments spanning at most one day, which are merged on read.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.times import floor_time, shift_time, utc_date
from quoteloom.sources.store import Transaction, Store
from quoteloom.streaming.runner import start_job
from quoteloom.tables import Table

MAX_SESSION_GAP = timedelta(minutes=2)

SESSION_FRAGMENTS = Table(
    "session_pieces",
    (
        "coin string",
        "first_time timestamp",
        "last_time timestamp",
        "ticks bigint",
        "event_date date",
    ),
    day="event_date",
)


def start_sessions(
    ticks: DataFrame,
    store: Store,
    gap: timedelta = MAX_SESSION_GAP,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Keep the stored sessions up to date. A session ends only after inactivity longer than ``gap``."""
    table = replace(
        SESSION_FRAGMENTS,
        fold=lambda fragments: _merge_sessions(fragments, ["coin", "event_date"], gap),
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        # Ticks in the same gap-sized time bucket always share a session, so pre-aggregate them before sorting.
        buckets = batch.groupBy(
            "coin",
            utc_date("event_time").alias("event_date"),
            floor_time("event_time", gap),
        )
        fragments = buckets.agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("ticks"),
        )
        txn.append(table, table.fold(fragments))

    return start_job(
        SESSION_FRAGMENTS.name,
        ticks.select("coin", "event_time"),
        store,
        process_batch,
        every,
    )


def sessions(store: Store, gap: timedelta = MAX_SESSION_GAP) -> DataFrame:
    """Return the stored sessions, including open ones, merged across day boundaries."""
    return _merge_sessions(store.read(SESSION_FRAGMENTS), ["coin"], gap)


def _merge_sessions(fragments: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    """Merge session fragments that overlap or are at most ``gap`` apart."""
    window_spec = Window.partitionBy(*keys).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = fragments.withColumn(
        "is_apart", col("first_time") > shift_time(max_previous_end, gap)
    )
    with_session_id = flagged.withColumn(
        "session", count_if("is_apart").over(window_spec)
    )
    merged = with_session_id.groupBy(*keys, "session").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("ticks").alias("ticks"),
    )
    return merged.drop("session")
