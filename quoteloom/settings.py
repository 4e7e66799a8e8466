"""Tuning settings read from the Spark session. They affect how work is partitioned, never the results."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class PositiveIntSetting:
    """A positive integer in the session configuration. The default may be a function of the core count."""

    key: str
    default: int | Callable[[int], int]

    def get(self, spark: SparkSession) -> int:
        configured = spark.conf.get(self.key, None)
        if configured is None:
            return (
                self.default(spark.sparkContext.defaultParallelism)
                if callable(self.default)
                else self.default
            )
        if int(configured) < 1:
            raise ValueError(f"{self.key} must be at least 1, not {configured}")
        return int(configured)


# Approximate minimum rows per slice when splitting ordered processing of a single key.
ROWS_PER_SLICE = PositiveIntSetting(
    "spark.quoteloom.rowsPerSlice", lambda cores: min(2_500 * cores, 2_000_000)
)

# A computed table is broadcast only after a count confirms that it has at most this many rows.
BROADCAST_ROWS = PositiveIntSetting("spark.quoteloom.broadcastRows", 100_000)

# Approximate maximum rows passed to a Python task at once.
PYTHON_TASK_ROWS = PositiveIntSetting("spark.quoteloom.pythonTaskRows", 250_000)

# Input bytes per core in each streaming micro-batch.
BATCH_BYTES_PER_CORE = PositiveIntSetting(
    "spark.quoteloom.batchBytesPerCore", 128 * 1024 * 1024
)


def get_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism
