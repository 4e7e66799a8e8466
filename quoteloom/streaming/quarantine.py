"""Quarantine invalid tick messages for inspection and count all messages by validation outcome."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.times import floor_time
from quoteloom.operators.messages import validate_ticks, drop_valid_payloads
from quoteloom.sources.scratch import materialize
from quoteloom.sources.store import Transaction, Store
from quoteloom.streaming.runner import start_job
from quoteloom.tables import TICK_MESSAGES, Table

COUNT_WINDOW = timedelta(minutes=5)

QUARANTINE = Table(
    "quarantined_messages", (*TICK_MESSAGES.fields, "reject_reason string")
).split_by("received_date", of="received_at")

OUTCOME_COUNTS = Table(
    "outcome_counts",
    ("window_start timestamp", "outcome string", "messages bigint", "first_seq bigint"),
    fold=lambda counts: counts.groupBy("window_start", "outcome").agg(
        F.sum("messages").alias("messages"), F.min("first_seq").alias("first_seq")
    ),
).split_by("received_date", of="window_start")


def start_quarantine(
    messages: DataFrame,
    listed_coins: DataFrame,
    store: Store,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append rejected messages to the quarantine table and update the outcome counts for each window."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        materialized = materialize(batch)
        txn.append(QUARANTINE, materialized.filter(col("reject_reason").isNotNull()))
        outcomes = materialized.select(
            floor_time("received_at", COUNT_WINDOW).alias("window_start"),
            coalesce("reject_reason", lit("valid")).alias("outcome"),
            lit(1).alias("messages"),
            col("seq").alias("first_seq"),
        )
        txn.append(OUTCOME_COUNTS, OUTCOME_COUNTS.fold(outcomes))

    validated = drop_valid_payloads(validate_ticks(messages, listed_coins))
    return start_job(
        QUARANTINE.name,
        validated.select(*messages.columns, "reject_reason"),
        store,
        process_batch,
        every,
    )


def outcome_shares(store: Store) -> DataFrame:
    """Return the stored outcome counts, each with its share of the messages in its window."""
    share = col("messages") / F.sum("messages").over(Window.partitionBy("window_start"))
    return store.read(OUTCOME_COUNTS).drop("received_date").withColumn("share", share)
