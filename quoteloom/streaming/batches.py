"""Split incoming rows into batches of bounded size by range partitioning on a sort key."""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, get, lit, percentile_approx

from quoteloom.operators.slices import with_binary_search
from quoteloom.settings import get_batch_bytes
from quoteloom.sources.files import HadoopFileSystem
from quoteloom.sources.scratch import observe_metrics, create_scratch_folder

# Maximum error of a batch boundary, as a fraction of the batch size.
_BOUNDARY_RELATIVE_ERROR = 0.01


class Batch(NamedTuple):
    """Rows that sort after all earlier batches. ``cut`` is the inclusive upper bound, or None for the last batch."""

    rows: DataFrame
    cut: int | None


class StagedRows:
    """Unordered rows staged once to scratch storage. ``sort_key`` is an integer column giving the processing order.

    ``late`` counts the rows whose key is below ``position``. ``last_place`` is the maximum key, or None without rows.
    """

    def __init__(self, df: DataFrame, sort_key: Column, position: int | None):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._place = sort_key
        self._folder = create_scratch_folder(self._spark, "arrivals")
        observed, observation = observe_metrics(
            df, late=count_if(sort_key < lit(position)), last=F.max(sort_key)
        )
        observed.write.parquet(f"{self._folder}/all")
        self._count, self.late, self.last_place = map(
            observation.get.get, ["count", "late", "last"]
        )

    def batches(self, min_batches: int = 1) -> Iterator[Batch]:
        """Yield batches in key order. Equal keys stay together, so ties may produce fewer than ``min_batches``."""
        fs = HadoopFileSystem(self._spark, self._folder)
        df = self._read("all")
        num_batches = min(
            max(
                min_batches,
                ceil(fs.size(f"{self._folder}/all") / get_batch_bytes(self._spark)),
            ),
            self._count,
        )
        bounds = self._cuts(df, num_batches) if num_batches > 1 else []
        if not bounds:
            yield Batch(df, None)
            return
        bucketed = with_binary_search(
            df, "batch", lambda i: get(lit(bounds), i) < self._place, len(bounds)
        )
        bucketed.hint("rebalance", "batch").write.partitionBy("batch").parquet(
            f"{self._folder}/cut"
        )
        for index, upper_bound in enumerate([*bounds, None]):
            yield Batch(self._read(f"cut/batch={index}"), upper_bound)

    def _cuts(self, df: DataFrame, num_batches: int) -> list[int]:
        fractions = [i / num_batches for i in range(1, num_batches)]
        (quantiles,) = df.agg(
            percentile_approx(
                self._place, fractions, ceil(num_batches / _BOUNDARY_RELATIVE_ERROR)
            )
        ).first()
        return sorted(
            {quantile for quantile in quantiles if quantile < self.last_place}
        )

    def _read(self, subdir: str) -> DataFrame:
        # The quantile sketch stores keys as doubles, so with very large keys the range between two bounds may be empty.
        if not HadoopFileSystem(self._spark, self._folder).exists(
            f"{self._folder}/{subdir}"
        ):
            return self._read("all").limit(0)
        return self._spark.read.schema(self._schema).parquet(f"{self._folder}/{subdir}")
