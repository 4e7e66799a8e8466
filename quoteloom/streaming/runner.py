"""Exactly-once delivery of micro-batches to a store."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteloom.sources.scratch import scratch_scope
from quoteloom.sources.store import Transaction, Snapshot, Store
from quoteloom.streaming.batches import StagedRows
from quoteloom.tables import Table

log = logging.getLogger(__name__)

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_job(
    name: str,
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and commit its writes atomically with the batch id.

    Spark replays the last batch after a crash. If that batch was already committed, it is skipped.
    For a streaming aggregation, each batch contains only the updated groups.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        with store.change() as txn:
            process_batch(txn, batch)
            txn.notes[f"last_batch.{name}"] = batch_id

    return _start_query(name, stream, store, commit, every)


def start_ordered_job(
    name: str,
    stream: DataFrame,
    sort_key: Column,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: timedelta | None = None,
    min_batches: int = 1,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Like ``start_job``, for a job that must process rows in order of the integer column ``sort_key``.

    Available rows are range-partitioned into batches on that key, so file size and age have no effect.
    Each batch is committed with the position it reached, and a restarted job resumes from there.
    Out-of-order rows are still processed, and are counted under ``late_rows.<name>`` in the store's ``notes``.

    Put expensive per-row work in ``prepare``: unlike transformations on the stream, it skips already committed rows.
    """
    position_key = f"position.{name}"
    resume_key = f"resume_after.{name}"

    def commit(df: DataFrame, batch_id: int) -> None:
        metadata = store.snapshot().notes
        is_resumed = metadata.get(resume_key) is not None
        if is_resumed:
            df = df.filter(sort_key > metadata[resume_key])
        if prepare is not None:
            df = prepare(df)
        # When resuming a micro-batch, its late rows were already counted in its first commit.
        staged = StagedRows(
            df, sort_key, None if is_resumed else metadata.get(position_key)
        )
        if staged.late:
            log.warning(
                "%s got %d rows from before its position, %d",
                name,
                staged.late,
                metadata[position_key],
            )
        for index, batch in enumerate(staged.batches(min_batches)):
            with scratch_scope(), store.change() as txn:
                process_batch(txn, batch.rows)
                increment_counters(
                    txn, **{f"late_rows.{name}": 0 if index else staged.late}
                )
                positions = {
                    txn.notes.get(position_key),
                    staged.last_place if batch.cut is None else batch.cut,
                }
                txn.notes.update(
                    {
                        position_key: max(positions - {None}, default=None),
                        resume_key: batch.cut,
                    }
                )
                if batch.cut is None:
                    txn.notes[f"last_batch.{name}"] = batch_id

    return _start_query(name, stream, store, commit, every)


def get_job_position(snapshot: Snapshot, name: str) -> int | None:
    """Return an ordered job's high-water mark: the highest sort key it has processed."""
    return snapshot.notes.get(f"position.{name}")


def start_upserts(
    table: Table, aggregated: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table by appending updated groups; the table's ``fold`` keeps the latest."""
    return start_job(
        table.name,
        aggregated,
        store,
        lambda txn, updates: txn.append(table, updates),
        every,
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session already sets a provider."""
    is_provider_unset = spark.conf.get(_STATE_PROVIDER_KEY, None) is None
    if is_provider_unset:
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if is_provider_unset:
            spark.conf.unset(_STATE_PROVIDER_KEY)


def increment_counters(txn: Transaction, **counts: int) -> None:
    """Increment counters in the store's ``notes`` as part of the batch's commit."""
    txn.notes.update(
        {name: txn.notes.get(name, 0) + count for name, count in counts.items()}
    )


def _start_query(
    name: str,
    stream: DataFrame,
    store: Store,
    commit: Callable[[DataFrame, int], None],
    every: timedelta | None,
) -> StreamingQuery:
    def commit_once(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = store.snapshot().notes.get(f"last_batch.{name}", -1)
        if batch_id == last_committed_id:
            # Spark's state store only advances if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        elif batch_id == last_committed_id + 1:
            with scratch_scope():
                commit(batch, batch_id)
        else:
            raise RuntimeError(
                f"{name} is at batch {batch_id}, but {store.root} was written up to {last_committed_id}"
            )

    writer = stream.writeStream.foreachBatch(commit_once).outputMode("update")
    writer = writer.option("checkpointLocation", f"{store.root}/_progress/{name}")
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    return writer.trigger(**trigger).start()
