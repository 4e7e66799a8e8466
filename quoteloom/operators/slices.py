"""Window functions that stay parallel under key skew.

``Window.partitionBy("coin")`` sends all of a coin's rows to one task, and fixed time buckets are just
as skewed during a burst. Here an initial scan of the key and order columns samples boundaries (``_cuts``)
that range-partition each large key into slices of similar size, regardless of the data distribution.
The window runs within each slice, and any state needed from other slices comes from overlapping rows or
per-slice aggregates. Boundaries only affect how work is split: results match those of a plain window.
"""

from collections.abc import Callable
from copy import copy
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from quoteloom.functions.times import to_micros, shift_time
from quoteloom.settings import ROWS_PER_SLICE
from quoteloom.sources.scratch import materialize

# Using several samples per boundary and several slices per shuffle partition balances task sizes.
_SAMPLES_PER_BOUNDARY = 4
_SLICES_PER_PARTITION = 16
_MAX_BOUNDARIES = 100_000


class Running(NamedTuple):
    """A running aggregate: its input column, aggregate function, and function for merging partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Running:
    return Running(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column) -> Running:
    return Running(value, F.max, greatest)


def running_min(value: Column) -> Running:
    return Running(value, F.min, least)


def with_binary_search(
    df: DataFrame, name: str, predicate: Callable[[Column], Column], length: int
) -> DataFrame:
    """Add the number of leading indexes below ``length`` that satisfy ``predicate``, using binary search."""
    df = df.withColumn(name, lit(0))
    for bit in reversed(range(length.bit_length())):
        index, step = col(name), 1 << bit
        # Setting bits from the most significant down avoids addition and therefore overflow checks.
        df = df.withColumn(
            name,
            index.bitwiseOR(
                when(predicate(index.bitwiseOR(step - 1)), step).otherwise(0)
            ),
        )
    return df


class Slices:
    """Slice boundaries for a DataFrame. The ``order`` columns must uniquely identify rows within a key.

    Each method takes a DataFrame, so calls can be chained without resampling the boundaries.
    """

    def __init__(self, df: DataFrame, keys: list[str], order: list[str]):
        self.keys = keys
        self.order = order
        spark = df.sparkSession
        max_boundaries = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
            _MAX_BOUNDARIES,
        )
        # The sample limit bounds everything this class collects, broadcasts or sorts in a single task.
        uniform_hash = xxhash64(*keys, *order) / 2.0**64 + 0.5
        sample = df.select(*keys, *order).filter(
            uniform_hash <= _SAMPLES_PER_BOUNDARY / ROWS_PER_SLICE.get(spark)
        )
        sample = sample.orderBy(uniform_hash).limit(
            max_boundaries * _SAMPLES_PER_BOUNDARY
        )
        sorted_sample = sort_array(collect_list(struct(*order)))
        boundaries = F.filter(
            sorted_sample, lambda _, index: (index + 1) % _SAMPLES_PER_BOUNDARY == 0
        )
        self._fix(
            sample.groupBy(*keys)
            .agg(boundaries.alias("_cuts"))
            .filter(size("_cuts") > 0)
        )

    def with_previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value from the key's previous row (``lag``); null for the first row."""
        return self._with_neighbour(df, values, lag, home=array_min)

    def with_next(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value from the key's next row (``lead``); null for the last row."""
        return self._with_neighbour(df, values, lead, home=array_max)

    def with_running(
        self, df: DataFrame, inclusive: bool = True, **columns: Running
    ) -> DataFrame:
        """Add running aggregates over the key's preceding rows and, if ``inclusive``, the current row."""
        sliced = self._sliced(df)
        running_window = self._in_slice(*self.order).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        local_aggs = {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in columns.items()
        }
        result = self._gathered(sliced).withColumns(local_aggs)
        if self.most_cuts:
            result = result.join(
                broadcast(self._carries(sliced, columns)),
                [*self.keys, "_slice"],
                "left",
            )
            combined_aggs = {
                name: agg.combine(col("_carried")[name], col(name))
                for name, agg in columns.items()
            }
            result = result.withColumns(combined_aggs)
        return result.drop("_slice", "_carried")

    def with_trailing_sums(
        self, df: DataFrame, span: timedelta, **values: Column
    ) -> DataFrame:
        """Add sums over the key's rows from ``span`` before the current row (inclusive) through the current row.

        The first order column must be the timestamp, and the values must be non-null exact numerics. The sums
        are derived from running sums, so their cost does not grow with the number of rows in the span.
        """
        inputs = df.withColumns(values)
        names = list(values)
        if not self.most_cuts:
            summed = self._sums_in_slice(self._sliced(inputs), span, names)
        elif self._has_slice_within(span):
            summed = self._sums_by_entry_and_exit(materialize(inputs), span, names)
        else:
            summed = self._sums_by_overlap(inputs, span, names)
        return summed.select(*df.columns, *names)

    def with_slice(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's slice index within its key, for callers that merge per-slice results themselves."""
        return self._sliced(df).drop("_cuts").withColumnRenamed("_slice", name)

    def with_clock(
        self, df: DataFrame, name: str, time: Column
    ) -> tuple[DataFrame, "Slices"]:
        """Add the key's running maximum ``time`` (its clock), and return the same slices ordered by clock first.

        The clock never decreases, so row order is unchanged. Each boundary only needs the clock of earlier slices.
        """
        clock_agg = {name: running_max(time)}
        clock_slices = copy(self)
        clock_slices.order = [name, *self.order]
        if not self.most_cuts:
            return self.with_running(df, **clock_agg), clock_slices
        prefix_aggs = self._carries(self._sliced(df), clock_agg).filter("_slice > 0")
        boundary_clocks = prefix_aggs.join(broadcast(self._cuts), self.keys)
        lower_bound = get("_cuts", col("_slice") - 1)
        clock_boundary = struct(
            col("_carried")[name].alias(name),
            *(lower_bound[field].alias(field) for field in self.order),
        )
        clock_slices._fix(
            boundary_clocks.groupBy(*self.keys).agg(
                sort_array(collect_list(clock_boundary)).alias("_cuts")
            )
        )

        sliced = (
            self._sliced(df)
            .drop("_cuts")
            .join(broadcast(clock_slices._cuts), self.keys, "left")
        )
        running_window = self._in_slice(*self.order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        repartitioned = self._gathered(sliced.withColumn(name, lower_bound[name]))
        return (
            repartitioned.withColumn(
                name, greatest(name, F.max(time).over(running_window))
            ).drop("_slice"),
            clock_slices,
        )

    def _fix(self, boundaries: DataFrame) -> None:
        """Collect the boundaries to the driver so that every pass and task retry uses the same slices."""
        collected = boundaries.toArrow()
        self.most_cuts = max(map(len, collected["_cuts"]), default=0)
        self._cuts = (
            boundaries.sparkSession.createDataFrame(collected, boundaries.schema)
            if self.most_cuts
            else None
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of the key's boundaries at or before the row."""
        if self.most_cuts and self.keys:
            df = df.join(broadcast(self._cuts), self.keys, "left")
        elif self.most_cuts:
            df = df.withColumn("_cuts", self._cuts.scalar())
        sort_key = struct(*self.order)
        return with_binary_search(
            df, "_slice", lambda index: get("_cuts", index) <= sort_key, self.most_cuts
        )

    def _gathered(self, sliced: DataFrame) -> DataFrame:
        """Repartition by slice. Otherwise Spark would reuse an existing partitioning on the key alone."""
        return (
            sliced.drop("_cuts").repartition(*self.keys, "_slice")
            if self.most_cuts
            else sliced
        )

    def _with_neighbour(
        self, df: DataFrame, values: dict, offset_fn: Callable, home: Callable
    ) -> DataFrame:
        """Replicate each boundary row to both adjacent slices, and keep the copy in the slice with its neighbour."""
        sliced = self._sliced(df)
        neighbours = {
            name: offset_fn(value).over(self._in_slice(*self.order))
            for name, value in values.items()
        }
        if not self.most_cuts:
            return sliced.withColumns(neighbours).drop("_slice")
        slice_id = col("_slice")
        is_boundary = get("_cuts", slice_id - 1) == struct(*self.order)
        target_slices = when(is_boundary, array(slice_id - 1, slice_id)).otherwise(
            array(slice_id)
        )
        overlapped = self._gathered(
            sliced.withColumn("_home", home(target_slices)).withColumn(
                "_slice", explode(target_slices)
            )
        )
        return (
            overlapped.withColumns(neighbours)
            .filter(slice_id == col("_home"))
            .drop("_slice", "_home")
        )

    def _sums_in_slice(
        self, sliced: DataFrame, span: timedelta, names: list[str]
    ) -> DataFrame:
        """Compute trailing sums as the running sum at each row minus the running sum before its span starts."""
        running_window = self._in_slice("_time", *self.order[1:]).rowsBetween(
            Window.unboundedPreceding, 0
        )
        expired_window = self._in_slice("_time").rangeBetween(
            Window.unboundedPreceding, -to_micros(span) - 1
        )
        return (
            sliced.withColumn("_time", unix_micros(self.order[0]))
            .withColumns(
                {f"_all_{name}": F.sum(name).over(running_window) for name in names}
            )
            .withColumns(
                {
                    name: col(f"_all_{name}")
                    - zeroifnull(F.sum(name).over(expired_window))
                    for name in names
                }
            )
        )

    def _has_slice_within(self, span: timedelta) -> bool:
        """Check whether any slice is dense enough to fit entirely within ``span``."""
        time_col = self.order[0]
        is_short = transform(
            "_cuts",
            lambda boundary, index: get("_cuts", index + 1)[time_col]
            <= shift_time(boundary[time_col], span),
        )
        return not self._cuts.filter(array_contains(is_short, True)).isEmpty()

    def _sums_by_overlap(
        self, df: DataFrame, span: timedelta, names: list[str]
    ) -> DataFrame:
        """Compute trailing sums by replicating each slice's tail to the next. Slices must be longer than ``span``."""
        time_col = self.order[0]
        slice_id = col("_slice")
        is_in_tail = get("_cuts", slice_id)[time_col] <= shift_time(time_col, span)
        target_slices = explode(
            when(is_in_tail, array(slice_id, slice_id + 1)).otherwise(array(slice_id))
        )
        overlapped = self._gathered(
            self._sliced(df)
            .withColumn("_home", slice_id)
            .withColumn("_slice", target_slices)
        )
        return self._sums_in_slice(overlapped, span, names).filter(
            slice_id == col("_home")
        )

    def _sums_by_entry_and_exit(
        self, df: DataFrame, span: timedelta, names: list[str]
    ) -> DataFrame:
        """Compute trailing sums as a running sum of deltas: add each row on entry and subtract it after ``span``.

        This doubles the row count, but exit events are sliced like entry events, so a burst causes no skew at either end.
        """
        time_micros = unix_micros(self.order[0])
        tiebreakers = self.order[1:]
        is_entry = col("_enters")
        events = df.withColumn("_enters", explode(lit([True, False]))).withColumns(
            {
                "_time": when(is_entry, time_micros).otherwise(
                    time_micros + to_micros(span) + 1
                ),
                **{
                    name: when(is_entry, col(name))
                    for name in df.columns
                    if name not in self.keys + tiebreakers
                },
                **{
                    name: when(is_entry, col(name)).otherwise(-col(name))
                    for name in names
                },
            }
        )
        sums = {name: running_sum(col(name)) for name in names}
        return (
            Slices(events, self.keys, ["_time", "_enters", *tiebreakers])
            .with_running(events, **sums)
            .filter(is_entry)
        )

    def _carries(self, sliced: DataFrame, columns: dict[str, Running]) -> DataFrame:
        """Aggregate over each slice's preceding slices. Covers only keys with boundaries: at most two rows per boundary."""
        split_key_rows = (
            sliced.filter(col("_cuts").isNotNull()) if self.keys else sliced
        )
        totals = (agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = struct(
            *(
                agg.aggregate(col(name)).over(preceding_window).alias(name)
                for name, agg in columns.items()
            )
        )
        by_slice = split_key_rows.groupBy(*self.keys, "_slice").agg(*totals)
        return by_slice.select(*self.keys, "_slice", prefix_aggs.alias("_carried"))

    def _in_slice(self, *order: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*order)


def with_row_number(
    df: DataFrame, keys: list[str], order: list[str], name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return Slices(df, keys, order).with_running(df, **{name: running_sum(lit(1))})


def build_tick_slices(ticks: DataFrame) -> Slices:
    """Build slices keyed by coin and ordered by event time, with ``id`` as the tiebreaker."""
    return Slices(ticks, ["coin"], ["event_time", "id"])
