"""The tick topic, backed by either Kafka or a shared folder."""

from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
)

from quoteloom.sources.files import HadoopFileSystem
from quoteloom.tables import TICK_MESSAGES, Table

PUBLISHED_TICKS = Table(
    "published_ticks", (*TICK_MESSAGES.fields, "response_id bigint")
)
SEND_ORDER = ["received_at", "response_id"]

# A Kafka message's `seq` packs its offset into the high bits and its partition number into the low bits.
_KAFKA_PARTITION_BITS = 16

# `monotonically_increasing_id` reserves this many ids per partition.
_IDS_PER_PARTITION = 2**33


class Topic(Protocol):
    """The topic interface used by the producer and the consumer."""

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish rows with ``msg_key``, ``payload``, ``received_at`` and ``response_id``, oldest first."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest. ``seq`` gives the arrival order within each key."""


class FolderTopic:
    """A file-backed, single-producer topic with one segment folder per micro-batch.

    Each batch is published exactly once by an atomic rename, as supported by HDFS and POSIX file systems.
    """

    def __init__(
        self, spark: SparkSession, root: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files_per_batch = files_per_batch or spark.sparkContext.defaultParallelism
        self._files = HadoopFileSystem(spark, self.root)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        if self._files.exists(self._segment(batch_id)):
            return
        first_seq = (
            self._files.read_json(f"{self._segment(batch_id - 1)}/_end.json")["seq"]
            if batch_id
            else 0
        )
        # Reserve a sequence range for each file that is large enough to hold the whole batch.
        batch_size = messages.count()
        row_index = monotonically_increasing_id() % _IDS_PER_PARTITION
        sequenced_df = (
            messages.repartitionByRange(self.files_per_batch, *SEND_ORDER)
            .sortWithinPartitions(*SEND_ORDER)
            .withColumn(
                "seq",
                first_seq + spark_partition_id().cast("long") * batch_size + row_index,
            )
        )
        staging_path = f"{self.root}/draft-{uuid4().hex}"
        sequenced_df.select(PUBLISHED_TICKS.columns).write.parquet(staging_path)
        self._files.write_json(
            f"{staging_path}/_end.json",
            {"seq": first_seq + self.files_per_batch * batch_size},
        )
        self._files.publish(staging_path, self._segment(batch_id))

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(PUBLISHED_TICKS.schema).parquet(
            f"{self.root}/segment-*"
        )

    def read(self) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        if not self._files.exists(self._segment(0)):
            return self.spark.createDataFrame([], PUBLISHED_TICKS.schema)
        return self.spark.read.schema(PUBLISHED_TICKS.schema).parquet(
            f"{self.root}/segment-*"
        )

    def _segment(self, batch_id: int) -> str:
        return f"{self.root}/segment-{batch_id:012d}"


class KafkaTopic:
    """A Kafka topic keyed by coin, with at-least-once delivery. Requires Spark's Kafka connector."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        messages_per_batch: int = 10_000_000,
    ):
        self.spark = spark
        self.servers = servers
        self.name = name
        self.messages_per_batch = messages_per_batch

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def stream(self) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.messages_per_batch,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. Kafka preserves a key's order only if a single task sends it.

    Messages with a null key need no ordering, so they are distributed across all tasks.
    """
    response_id_bytes = col("response_id").cast("string").cast("binary")
    header = struct(lit("response_id").alias("key"), response_id_bytes.alias("value"))
    return (
        messages.repartition(coalesce("msg_key", col("response_id").cast("string")))
        .sortWithinPartitions(*SEND_ORDER)
        .select(
            col("msg_key").alias("key"),
            col("payload").alias("value"),
            array(header).alias("headers"),
        )
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to tick messages."""
    return records.select(
        (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias("seq"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("received_at"),
    )
