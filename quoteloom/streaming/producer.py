"""Convert captured spot responses to tick messages and publish them to a topic."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, unix_micros
from pyspark.sql.streaming import StreamingQuery

from quoteloom.operators.responses import spot_to_ticks
from quoteloom.sources.scratch import compute_metrics
from quoteloom.sources.store import Transaction, Store
from quoteloom.sources.topic import Topic
from quoteloom.streaming.dedup import deduplicate_stream
from quoteloom.streaming.runner import (
    increment_counters,
    start_ordered_job,
    state_on_disk,
)

log = logging.getLogger(__name__)


def start_producer(
    responses: DataFrame, topic: Topic, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate responses and publish one message for each that contains a price.

    The store tracks the job's progress and keeps the counters ``published_ticks`` and ``skipped_responses`` in ``notes``.
    """

    def process_batch(txn: Transaction, messages: DataFrame) -> None:
        metrics = compute_metrics(messages, published=count("payload"))
        topic.publish(
            messages.filter(col("payload").isNotNull()),
            txn.notes.get("published_batches", 0),
        )
        skipped_count = metrics["count"] - metrics["published"]
        increment_counters(
            txn,
            published_batches=1,
            published_ticks=metrics["published"],
            skipped_responses=skipped_count,
        )
        log.info(
            "published %d ticks and skipped %d responses",
            metrics["published"],
            skipped_count,
        )

    deduplicated = deduplicate_stream(
        spot_to_ticks(responses), "response_id", "received_at"
    )
    with state_on_disk(responses.sparkSession):
        return start_ordered_job(
            "producer",
            deduplicated,
            unix_micros("received_at"),
            store,
            process_batch,
            every,
        )
