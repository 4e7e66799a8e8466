"""Deduplicate redelivered rows in a stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from quoteloom.sources.store import Transaction, Store
from quoteloom.streaming.runner import start_ordered_job, state_on_disk
from quoteloom.tables import TICK_MESSAGES, Table

FORWARDED_MESSAGES = Table("forwarded_messages", TICK_MESSAGES.fields).split_by(
    "received_date", of="received_at"
)


def deduplicate_stream(stream: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Keep the first row per key: the one with the lowest ``order_col`` in the first micro-batch containing the key.

    ``dropDuplicates`` would keep an arbitrary row from that batch and send every duplicate of a hot key to one
    task. Partial aggregation reduces duplicates before the shuffle. Each row is tagged with its batch timestamp,
    which Spark preserves on replay, and a key is new as long as it has been seen with only one such timestamp.
    """
    value_cols = [
        order_col,
        *(name for name in stream.columns if name not in (key_col, order_col)),
    ]
    aggregated = (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(key_col)
        .agg(
            F.min(struct(*value_cols)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    return aggregated.filter("is_new").select(key_col, "first.*")


def start_dedup(
    messages: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Forward each distinct payload once, no matter how late its duplicates arrive."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(FORWARDED_MESSAGES, batch)

    deduplicated = deduplicate_stream(
        messages.filter(col("payload").isNotNull()), "payload", "seq"
    )
    with state_on_disk(messages.sparkSession):
        return start_ordered_job(
            FORWARDED_MESSAGES.name,
            deduplicated,
            col("seq"),
            store,
            process_batch,
            every,
        )
