"""Consume tick messages and write them to the raw and enriched tick tables.

Each coin's rolling-window queue is stored in a table and committed with the ticks. A per-key stateful function
would send a hot coin's entire batch to one task, whereas ``live_means`` distributes it across the cluster.
"""

import logging
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.numbers import PRICE, to_price
from quoteloom.functions.text import exceeds_max_length
from quoteloom.functions.times import timestamp_literal
from quoteloom.market import MEAN_WINDOW
from quoteloom.operators.messages import (
    select_valid_ticks,
    validate_ticks,
    drop_valid_payloads,
)
from quoteloom.operators.rolling import (
    QUEUES,
    LiveMeansResult,
    live_means,
    select_queue_candidates,
    with_rolling_mean,
)
from quoteloom.session import run_concurrently
from quoteloom.sources.scratch import materialize
from quoteloom.sources.store import Transaction, Snapshot, Store
from quoteloom.sources.stored import append_ticks
from quoteloom.streaming.runner import increment_counters, start_ordered_job
from quoteloom.tables import STORED_RAW_TICKS, Table

log = logging.getLogger(__name__)

CONSUMER_JOB_NAME = "consumer"

CONSUMER_QUEUES = replace(QUEUES, name="consumer_queues")
BOOTSTRAP_QUEUES = replace(QUEUES, name="adopted_queues")
REPLAY_QUEUES = replace(QUEUES, name="replay_queues")

# Dead-letter table for messages written to neither tick table. Valid but unwritable ticks have a coin and no payload.
DROPPED_TICKS = Table(
    "dropped_ticks",
    (
        "seq bigint",
        "reject_reason string",
        "coin string",
        "payload string",
        "dropped_at timestamp",
    ),
).split_by("dropped_date", of="dropped_at")

REPLAYED_MEANS = Table(
    "replayed_means",
    (
        "id bigint",
        "coin string",
        "price_usd decimal(18,6)",
        "event_time timestamp",
        "vwap_1min decimal(18,6)",
        "pct_from_vwap decimal(10,4)",
    ),
).split_by("event_date", of="event_time")

# A stored tick's id is its message's `seq` plus an offset, which avoids collisions with bootstrapped ids.
_ID_OFFSET_KEY = "tick_id_offset"

# A price too large to store is still queued. Capping it is safe, as any price from the cap up overflows every mean.
_QUEUED_PRICE_TYPE = "decimal(28,6)"
_MAX_PRICE = Decimal(10**22 - 1)


def start_consumer(
    messages: DataFrame,
    listed_coins: DataFrame,
    store: Store,
    window: timedelta = MEAN_WINDOW,
    every: timedelta | None = None,
    max_ahead: timedelta | None = None,
    least_batches: int = 1,
) -> StreamingQuery:
    """Validate messages, add each coin's live mean and deviation, and append to both tick tables.

    A single far-future tick blocks eviction from its coin's queue; set ``max_ahead`` to reject such ticks.
    The counters ``written_ticks``, ``rejected_ticks`` and ``unwritten_ticks`` are kept in the store's ``notes``.
    """

    def validate(batch: DataFrame) -> DataFrame:
        return drop_valid_payloads(validate_ticks(batch, listed_coins, max_ahead))

    stream = messages.drop("msg_key")
    batch_fn = partial(_process_batch, window=window)
    return start_ordered_job(
        CONSUMER_JOB_NAME,
        stream,
        col("seq"),
        store,
        batch_fn,
        every,
        least_batches,
        prepare=validate,
    )


def bootstrap_tick_tables(
    store: Store,
    raw: DataFrame,
    window: timedelta = MEAN_WINDOW,
    processed: DataFrame | None = None,
) -> None:
    """Initialize both tick tables and the queues from existing ticks so that the consumer can resume from them.

    ``processed`` ticks keep their ids and write times, so past outages stay visible, and get the dashboard's rolling
    means. If ``processed`` is omitted, each raw tick gets its live mean and is treated as processed at ingestion time.
    """
    with store.change() as change:
        if change.has(STORED_RAW_TICKS):
            raise FileExistsError(f"{store.path(STORED_RAW_TICKS)} exists already")
        if processed is None:
            means = live_means(raw, window=window)
            enriched = means.ticks.withColumnRenamed("ingested_at", "processed_at")
        else:
            queue_candidates = select_queue_candidates(
                raw.select("id", "coin", "price_usd", "event_time"), window
            )
            means = live_means(materialize(queue_candidates), window=window)
            enriched = with_rolling_mean(processed, window)
        change.notes[_ID_OFFSET_KEY] = append_ticks(change, raw, enriched).last_id + 1
        change.overwrite(CONSUMER_QUEUES, means.queues)
        change.overwrite(BOOTSTRAP_QUEUES, change.read(CONSUMER_QUEUES))


def enrich_ticks(
    validated: DataFrame,
    queues: DataFrame,
    window: timedelta,
    known: DataFrame | None = None,
) -> LiveMeansResult:
    """Compute ``live_means`` for the valid messages and set ``reject_reason`` on ticks that cannot be stored.

    ``known`` holds previously decoded ticks. They are processed in order with the rest and keep any extra columns.
    """
    capped_price = coalesce(
        to_price(col("price_usd"), _QUEUED_PRICE_TYPE), lit(_MAX_PRICE)
    )
    ticks = (
        select_valid_ticks(validated)
        .drop("received_at")
        .withColumn("price_usd", capped_price)
    )
    if known is not None:
        ticks = ticks.unionByName(known, allowMissingColumns=True)
    means = live_means(ticks, queues, window)
    output_cols = {
        "reject_reason": _write_failure_reason(),
        "price_usd": col("price_usd").try_cast(PRICE),
    }
    return LiveMeansResult(means.ticks.withColumns(output_cols), means.queues)


def get_writable_ticks(
    enriched: DataFrame, snapshot: Snapshot, now: Column
) -> DataFrame:
    """Return the ticks from ``enrich_ticks`` that fit both tables, with ids and write timestamps assigned."""
    metadata_cols = {
        "id": col("id") + get_id_offset(snapshot),
        "ingested_at": now,
        "processed_at": now,
    }
    return enriched.filter(col("reject_reason").isNull()).withColumns(metadata_cols)


def get_dropped_ticks(validated: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return the rejected messages and the ticks from ``enrich_ticks`` that cannot be stored."""
    rejected = validated.select("seq", "reject_reason", "payload")
    unwritten = enriched.select(col("id").alias("seq"), "reject_reason", "coin")
    return rejected.unionByName(unwritten, allowMissingColumns=True).filter(
        col("reject_reason").isNotNull()
    )


def get_processed_message_count(snapshot: Snapshot) -> int:
    return sum(
        snapshot.notes.get(f"{outcome}_ticks", 0)
        for outcome in ("written", "rejected", "unwritten")
    )


def get_id_offset(snapshot: Snapshot) -> int:
    return snapshot.notes.get(_ID_OFFSET_KEY, 0)


def start_mean_replay(
    ticks: DataFrame,
    store: Store,
    window: timedelta = MEAN_WINDOW,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Replay stored ticks in id order to reproduce the means that the live consumer computed."""

    def replay_batch(change: Transaction, batch: DataFrame) -> None:
        means = live_means(batch, change.read(REPLAY_QUEUES), window)
        run_concurrently(
            store.spark,
            partial(change.append, REPLAYED_MEANS, means.ticks),
            partial(change.overwrite, REPLAY_QUEUES, means.queues),
        )

    projected = ticks.select("id", "coin", "price_usd", "event_time")
    return start_ordered_job(
        REPLAYED_MEANS.name, projected, col("id"), store, replay_batch, every
    )


def _process_batch(
    change: Transaction, validated: DataFrame, window: timedelta
) -> None:
    """Enrich one batch, write its valid and dropped ticks, and update the queues and counters."""
    means = enrich_ticks(validated, change.read(CONSUMER_QUEUES), window)
    now = timestamp_literal(datetime.now(UTC))
    ticks = get_writable_ticks(means.ticks, change, now)
    dropped = get_dropped_ticks(validated, means.ticks).withColumn("dropped_at", now)
    # Run the large writes first: if one fails, the batch is retried and the other tables' scans would be wasted.
    written = append_ticks(change, ticks, ticks)
    dropped_result, _ = run_concurrently(
        change.store.spark,
        partial(change.append, DROPPED_TICKS, dropped, unwritten=F.count("coin")),
        partial(change.overwrite, CONSUMER_QUEUES, means.queues),
    )
    unwritten_count = dropped_result.seen["unwritten"]
    counts = {
        "written": written.count,
        "rejected": dropped_result.seen["count"] - unwritten_count,
        "unwritten": unwritten_count,
    }
    increment_counters(
        change, **{f"{outcome}_ticks": count for outcome, count in counts.items()}
    )
    log.info("consumed a batch: %s", counts)


def _write_failure_reason() -> Column:
    """Return the reason a valid tick cannot be stored, or null. An unexpectedly null number indicates overflow."""
    has_overflow = (
        col("price_usd").try_cast(PRICE).isNull()
        | ((col("window_ticks") >= 2) & col("vwap_1min").isNull())
        | ((col("vwap_1min") != 0) & col("pct_from_vwap").isNull())
    )
    return when(exceeds_max_length("pair", "source"), "too_long").when(
        has_overflow, "overflow"
    )
