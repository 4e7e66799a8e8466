"""Recover the legacy producer's ticks, which the consumer dropped because they have no pair."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from quoteloom.functions.times import timestamp_literal, utc_date
from quoteloom.market import MEAN_WINDOW
from quoteloom.operators.messages import (
    DECODED_COLUMNS,
    validate_ticks,
    drop_valid_payloads,
)
from quoteloom.session import run_concurrently
from quoteloom.sources.scratch import compute_metrics, materialize, stage_measured
from quoteloom.sources.store import Transaction, Snapshot, Store, collect_distinct_days
from quoteloom.sources.stored import LATEST_TICKS, WRITE_TIME_COLUMNS, replace_ticks
from quoteloom.streaming import consumer
from quoteloom.streaming.consumer import (
    BOOTSTRAP_QUEUES,
    CONSUMER_JOB_NAME,
    CONSUMER_QUEUES,
    DROPPED_TICKS,
    get_id_offset,
)
from quoteloom.streaming.runner import get_job_position
from quoteloom.tables import ENRICHED_TICKS, STORED_RAW_TICKS, Table

log = logging.getLogger(__name__)

# The consumer's processed message count as of the last recovery.
_RECOVERED_MESSAGES_KEY = "recovered_messages"


@dataclass(frozen=True)
class RecoveryReport:
    """The diff of the tick tables before and after recovery, and counts of still-dropped messages by reject reason."""

    changes: DataFrame
    still_dropped: dict[str, int]


class _RewrittenPartitions(NamedTuple):
    """The ``event_date`` partitions that were overwritten in each tick table."""

    raw: list[str]
    enriched: list[str]


def recover_legacy_ticks(
    store: Store,
    messages: DataFrame,
    listed_coins: DataFrame,
    window: timedelta = MEAN_WINDOW,
    max_ahead: timedelta | None = None,
) -> RecoveryReport:
    """Atomically rebuild the tick tables and consumer queues as if every legacy message had included its pair.

    ``messages`` must contain every message the consumer has processed; later ones are left to the consumer.
    ``window`` and ``max_ahead`` must match the consumer's settings. Existing ticks keep their write timestamps,
    only affected partitions are rewritten, and a second run is a no-op.
    """
    before = store.snapshot()
    days = _RewrittenPartitions([], [])
    with store.change() as txn:
        processed_count = consumer.get_processed_message_count(txn)
        if processed_count != txn.notes.get(_RECOVERED_MESSAGES_KEY, 0):
            pending_df, reused_ticks, reused_count = (
                messages.filter(col("seq") <= get_job_position(txn, CONSUMER_JOB_NAME)),
                None,
                0,
            )
            if _can_reuse_ticks(txn, pending_df, listed_coins):
                reused_ticks, reused_count = (
                    _read_consumed_ticks(txn),
                    txn.notes["written_ticks"],
                )
                pending_df = _read_dropped_messages(
                    txn, pending_df, needs_arrival_time=max_ahead is not None
                )
            validated_df = validate_ticks(
                pending_df, listed_coins, max_ahead, accept_legacy=True
            )
            staged_df, metrics = stage_measured(drop_valid_payloads(validated_df))
            input_count = reused_count + metrics["count"]
            if input_count != processed_count:
                raise ValueError(
                    f"the consumer has handled {processed_count} messages, but {input_count} of them were given"
                )
            days = _replay_messages(txn, staged_df, reused_ticks, window)
            txn.notes[_RECOVERED_MESSAGES_KEY] = processed_count
            txn.notes["written_ticks"] = (
                processed_count
                - txn.notes["rejected_ticks"]
                - txn.notes["unwritten_ticks"]
            )
    still_dropped = dict(
        txn.read(DROPPED_TICKS).groupBy("reject_reason").count().collect()
    )
    log.info(
        "recovered ticks on %d dates; still dropped: %s",
        len(days.enriched),
        still_dropped,
    )
    return RecoveryReport(_diff_tick_snapshots(before, txn, days), still_dropped)


def _can_reuse_ticks(
    snapshot: Snapshot, consumed_messages: DataFrame, listed_coins: DataFrame
) -> bool:
    """Return whether each stored tick maps to exactly one message, and that message is still valid."""
    # A negative seq would put the tick's id in the range used by bootstrapped ticks.
    metrics = compute_metrics(
        consumed_messages, numbers=count_distinct(when(col("seq") >= 0, col("seq")))
    )
    unlisted_df = snapshot.read(LATEST_TICKS).join(listed_coins, "coin", "left_anti")
    return (
        metrics["count"]
        == metrics["numbers"]
        == consumer.get_processed_message_count(snapshot)
        and unlisted_df.isEmpty()
    )


def _read_consumed_ticks(snapshot: Snapshot) -> DataFrame:
    """Read the ticks written by the consumer, using the source message's ``seq`` as ``id``."""
    consumed_ticks = snapshot.read(ENRICHED_TICKS).filter(
        ~_is_bootstrapped_tick(snapshot)
    )
    stored_columns = col("vwap_1min").alias("stored_mean"), col("processed_at").alias(
        "stored_at"
    )
    seq = (col("id") - get_id_offset(snapshot)).alias("id")
    return consumed_ticks.select(
        seq, "coin", "pair", "price_usd", "event_time", *stored_columns
    )


def _read_dropped_messages(
    snapshot: Snapshot, consumed_messages: DataFrame, needs_arrival_time: bool
) -> DataFrame:
    """Read the messages that were written to neither tick table.

    Rejected messages were stored with their payload but without their arrival time.
    """
    dropped_df = snapshot.read(DROPPED_TICKS)
    needs_lookup = col("coin").isNotNull() | lit(needs_arrival_time)
    matched_df = consumed_messages.join(
        materialize(dropped_df.filter(needs_lookup).select("seq")), "seq", "left_semi"
    )
    return matched_df.unionByName(
        dropped_df.filter(~needs_lookup).select("seq", "payload"),
        allowMissingColumns=True,
    )


def _replay_messages(
    change: Transaction,
    validated_df: DataFrame,
    known: DataFrame | None,
    window: timedelta,
) -> _RewrittenPartitions:
    """Reprocess the messages together with the ``known`` ticks and overwrite the consumer's previous output."""
    enrichment = consumer.enrich_ticks(
        validated_df, change.read(BOOTSTRAP_QUEUES), window, known
    )
    now = timestamp_literal(datetime.now(UTC))
    days, _, _ = run_concurrently(
        change.store.spark,
        partial(
            (
                _write_ticks_with_id_lookup
                if known is None
                else _write_ticks_incrementally
            ),
            change,
            enrichment.ticks,
            now,
        ),
        partial(change.overwrite, CONSUMER_QUEUES, enrichment.queues),
        partial(
            _rewrite_dropped_messages,
            change,
            consumer.get_dropped_ticks(validated_df, enrichment.ticks),
            now,
        ),
    )
    change.overwrite(LATEST_TICKS, LATEST_TICKS.fold(change.read(ENRICHED_TICKS)))
    return days


def _write_ticks_incrementally(
    change: Transaction, replayed: DataFrame, now: Column
) -> _RewrittenPartitions:
    """Write replayed ticks that carry their stored mean and write timestamp, so detecting changes needs no join.

    The raw table has no rolling means, so new ticks are appended and only partitions with deletions are rewritten.
    """
    replayed = replayed.withColumn("event_date", utc_date("event_time"))
    was_stored = col("stored_at").isNotNull()
    is_writable = col("reject_reason").isNull()
    is_restated = is_writable & ~col("stored_mean").eqNullSafe(col("vwap_1min"))
    dates_with_deletes = collect_set(
        when(~is_writable, col("event_date").cast("string"))
    )
    changed_df, metrics = stage_measured(
        replayed.filter((was_stored != is_writable) | is_restated),
        lost_on=dates_with_deletes,
    )
    days = _RewrittenPartitions(
        sorted(metrics["lost_on"]), collect_distinct_days(changed_df, "event_date")
    )

    deleted_ids = changed_df.filter(~is_writable).select(
        (col("id") + get_id_offset(change)).alias("id")
    )
    inserts_df = consumer.get_writable_ticks(
        changed_df.filter(~was_stored), change, now
    ).select(STORED_RAW_TICKS.columns)
    raw_df = (
        change.read(STORED_RAW_TICKS, days.raw)
        .join(deleted_ids, "id", "left_anti")
        .union(inserts_df)
    )
    enriched_df = _filter_by_event_dates(
        consumer.get_writable_ticks(replayed, change, coalesce("stored_at", now)),
        days.enriched,
    )
    run_concurrently(
        change.store.spark,
        partial(replace_ticks, change, STORED_RAW_TICKS, days.raw, raw_df),
        partial(
            _rewrite_tick_partitions, change, ENRICHED_TICKS, enriched_df, days.enriched
        ),
    )
    return days


def _write_ticks_with_id_lookup(
    change: Transaction, replayed: DataFrame, now: Column
) -> _RewrittenPartitions:
    """Write ticks that were all decoded from scratch, looking up their stored means and write timestamps by id."""
    ticks = consumer.get_writable_ticks(replayed, change, now).withColumn(
        "event_date", utc_date("event_time")
    )
    diff_columns = ["id", "event_date", "vwap_1min"]
    combined_df = (
        change.read(ENRICHED_TICKS)
        .filter(~_is_bootstrapped_tick(change))
        .select(diff_columns)
        .union(ticks.select(diff_columns))
    )
    days = collect_distinct_days(
        combined_df.groupBy(*diff_columns).count().filter("count = 1"), "event_date"
    )

    def rewrite_table(table: Table) -> None:
        timestamped_df = _preserve_stored_timestamp(
            _filter_by_event_dates(ticks, days),
            change.read(table, days),
            "id",
            WRITE_TIME_COLUMNS[table],
        )
        _rewrite_tick_partitions(change, table, timestamped_df, days)

    run_concurrently(
        change.store.spark,
        partial(rewrite_table, STORED_RAW_TICKS),
        partial(rewrite_table, ENRICHED_TICKS),
    )
    return _RewrittenPartitions(days, days)


def _is_bootstrapped_tick(snapshot: Snapshot) -> Column:
    """Return a predicate for ticks that were bootstrapped rather than consumed, and so have no source message."""
    return lit(snapshot.has(BOOTSTRAP_QUEUES)) & (col("id") < get_id_offset(snapshot))


def _filter_by_event_dates(ticks: DataFrame, days: list[str]) -> DataFrame:
    return ticks.filter(col("event_date").cast("string").isin(days))


def _rewrite_tick_partitions(
    change: Transaction, table: Table, ticks: DataFrame, days: list[str]
) -> None:
    bootstrapped_df = change.read(table, days).filter(_is_bootstrapped_tick(change))
    replace_ticks(
        change, table, days, bootstrapped_df.union(ticks.select(table.columns))
    )


def _rewrite_dropped_messages(
    change: Transaction, dropped: DataFrame, now: Column
) -> None:
    timestamped_df = _preserve_stored_timestamp(
        dropped.withColumn("dropped_at", now),
        change.read(DROPPED_TICKS),
        "seq",
        "dropped_at",
    )
    metrics = change.replace_days(
        DROPPED_TICKS,
        change.days(DROPPED_TICKS),
        timestamped_df,
        unwritten=count("coin"),
    ).seen
    change.notes.update(
        rejected_ticks=metrics["count"] - metrics["unwritten"],
        unwritten_ticks=metrics["unwritten"],
    )


def _preserve_stored_timestamp(
    df: DataFrame, existing_df: DataFrame, key: str, timestamp_column: str
) -> DataFrame:
    """Take ``timestamp_column`` from the existing row with the same ``key``, if there is one."""
    existing_timestamps = existing_df.select(
        key, col(timestamp_column).alias("earlier")
    )
    return df.join(existing_timestamps, key, "left").withColumn(
        timestamp_column, coalesce("earlier", timestamp_column)
    )


def _diff_tick_snapshots(
    before: Snapshot, after: Snapshot, days: _RewrittenPartitions
) -> DataFrame:
    """Return the ticks that were inserted, removed or restated between two snapshots.

    Raw rows that were not rewritten are identical in both snapshots, so they are read only once.
    """

    def read_ticks(
        snapshot: Snapshot,
        struct_name: str,
        raw_days: list[str],
        join_type: str,
        *signal_columns: str,
    ) -> DataFrame:
        ticks_df = snapshot.read(ENRICHED_TICKS, days.enriched).select(
            "id", *signal_columns
        )
        ticks_df = ticks_df.join(
            snapshot.read(STORED_RAW_TICKS, raw_days), "id", join_type
        )
        return ticks_df.select(
            "id", struct(*DECODED_COLUMNS, *signal_columns).alias(struct_name)
        )

    old, new = col("old"), col("new")
    action = when(old.isNull(), "inserted").when(
        new.isNull(), when(old["coin"].isNotNull(), "removed")
    )
    action = action.when(~old["vwap_1min"].eqNullSafe(new["vwap_1min"]), "restated")
    return (
        read_ticks(before, "old", days.raw, "left", "vwap_1min")
        .join(
            read_ticks(
                after, "new", days.enriched, "inner", "vwap_1min", "pct_from_vwap"
            ),
            "id",
            "full",
        )
        .filter(action.isNotNull())
        .select(
            (col("id") - get_id_offset(after)).alias("seq"),
            action.alias("action"),
            *(
                when(new.isNull(), old[name]).otherwise(new[name]).alias(name)
                for name in DECODED_COLUMNS
            ),
            old["vwap_1min"].alias("old_vwap"),
            *(new[name].alias(name) for name in ("vwap_1min", "pct_from_vwap")),
        )
    )
