"""Reader for a data folder, which has one Parquet file or folder named ``<table>.parquet`` per input table."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.settings import get_batch_bytes
from quoteloom.sources.files import HadoopFileSystem
from quoteloom.tables import Table

# Repartitioning pays off above the minimum size, until the table has about one input split per core.
_MIN_REPARTITION_BYTES = 256 * 1024
_SPLIT_BYTES = 8 * 1024 * 1024


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    fields = (field.split(maxsplit=1) for field in table.fields)
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in fields)
        )
        .limit(0)
    )


class DataFolder:
    """Reads exported tables with their declared schemas, in batch or streaming mode."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._cores = spark.sparkContext.defaultParallelism

    def has(self, table: Table) -> bool:
        return self._files.exists(self._path(table))

    def read(self, table: Table, spread: bool = False) -> DataFrame:
        """Read a table. Set ``spread`` before expensive per-row work to repartition a table with few files across all cores."""
        df = self.spark.read.schema(table.schema).parquet(self._path(table))
        return self._spread(table, df) if spread else df

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, treating a missing one as empty, as in a new deployment. Other errors propagate."""
        return self.read(table) if self.has(table) else empty_table(self.spark, table)

    def stream(self, table: Table, spread: bool = False) -> DataFrame:
        """Stream the table's existing and new files in size-limited micro-batches, with no ordering guarantee."""
        return self._stream(
            table, spread, maxBytesPerTrigger=get_batch_bytes(self.spark)
        )

    def arrivals(self, table: Table, spread: bool = False) -> DataFrame:
        """Stream all pending files in one micro-batch, for order-sensitive jobs that do their own batching."""
        return self._stream(table, spread)

    def _stream(self, table: Table, spread: bool, **options: int) -> DataFrame:
        reader = self.spark.readStream.schema(table.schema).options(**options)
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        df = reader.parquet(f"{self.root}/{{{table.name}.parquet}}")
        return self._spread(table, df) if spread else df

    def _spread(self, table: Table, df: DataFrame) -> DataFrame:
        sizes = (
            self._files.first_sizes(self._path(table), self._cores)
            if self.has(table)
            else []
        )
        needs_repartition = (
            len(sizes) < self._cores
            and _MIN_REPARTITION_BYTES < sum(sizes) < _SPLIT_BYTES * self._cores
        )
        return df.repartition(self._cores) if needs_repartition else df

    def _path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"
