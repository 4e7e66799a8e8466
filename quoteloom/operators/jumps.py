"""Detect price jumps between ticks, in arrival order."""

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnull,
    lit,
    stack,
    struct,
    unix_micros,
    when,
)

from quoteloom.functions.numbers import price_ratio
from quoteloom.functions.times import to_micros
from quoteloom.operators.slices import Slices, running_max, running_min
from quoteloom.settings import PYTHON_TASK_ROWS
from quoteloom.sources.scratch import materialize, stage_measured

# A jump is uniquely identified by its coin and its event time in microseconds.
_JUMP_KEY_COLUMNS = ["coin", "at"]


def with_last_quote(
    ticks: DataFrame, previous_quotes: DataFrame | None = None
) -> DataFrame:
    """Add ``last_time`` and ``last_price`` from the coin's latest tick, by event time, among earlier arrivals.

    ``previous_quotes`` is the output of ``get_last_quotes`` for earlier ticks.
    """
    combined_df = _union_quotes_and_ticks(previous_quotes, ticks)
    running_df = Slices(combined_df, ["coin"], ["id"]).with_running(
        combined_df, inclusive=False, last=running_max(_sortable_quote_struct())
    )
    return running_df.filter(col("id").isNotNull()).select(
        *ticks.columns,
        col("last.event_time").alias("last_time"),
        col("last.price_usd").alias("last_price")
    )


def get_last_quotes(
    ticks: DataFrame, previous_quotes: DataFrame | None = None
) -> DataFrame:
    """Return each coin's latest ``event_time`` and its ``price_usd``, breaking ties by earliest arrival."""
    latest_df = (
        _union_quotes_and_ticks(previous_quotes, ticks)
        .groupBy("coin")
        .agg(F.max(_sortable_quote_struct()).alias("last"))
    )
    return latest_df.select("coin", "last.event_time", "last.price_usd")


def detect_price_jumps(
    ticks: DataFrame, threshold_pct: Decimal = Decimal(1)
) -> DataFrame:
    """Return ticks that are newer than their last quote and differ from it by at least ``threshold_pct``.

    Expects the columns added by ``with_last_quote``. The comparison uses exact decimal arithmetic.
    """
    price_change = col("price_usd") - col("last_price")
    is_newer = col("event_time") > col("last_time")
    return ticks.filter(
        is_newer & (F.abs(price_change) * 100 >= col("last_price") * lit(threshold_pct))
    ).select(
        "id",
        "coin",
        "event_time",
        "price_usd",
        col("last_price").alias("prev_price"),
        (100 * price_ratio(price_change, col("last_price"))).alias("jump_pct"),
    )


def apply_alert_cooldown(
    jumps: DataFrame, last_alerts: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Keep jumps at least ``cooldown`` after the coin's previous alert. Each one is an alert and restarts the cooldown.

    Jump times are unique per coin, so each alert determines the next. The resulting chain is traversed in a
    single task per coin if every coin has few enough jumps, and otherwise by pointer doubling with self-joins.
    """
    quiet_micros = max(to_micros(cooldown), 1)
    joined_df = jumps.join(last_alerts, "coin", "left").withColumn(
        "at", unix_micros("event_time")
    )
    eligible_df = materialize(
        joined_df.filter(
            isnull("last_alert")
            | (col("at") >= unix_micros("last_alert") + quiet_micros)
        )
    )
    fits_in_task = (
        eligible_df.groupBy("coin")
        .count()
        .filter(col("count") > PYTHON_TASK_ROWS.get(eligible_df.sparkSession))
        .isEmpty()
    )
    apply_cooldown = (
        _apply_cooldown_with_arrow
        if fits_in_task
        else _apply_cooldown_by_pointer_doubling
    )
    return eligible_df.join(
        apply_cooldown(eligible_df.select(_JUMP_KEY_COLUMNS), quiet_micros),
        _JUMP_KEY_COLUMNS,
        "left_semi",
    ).select(jumps.columns)


def _apply_cooldown_with_arrow(jumps: DataFrame, quiet_micros: int) -> DataFrame:
    def select_alerts(coin_jumps: pa.Table) -> pa.Table:
        sorted_jumps = coin_jumps.sort_by("at")
        times = sorted_jumps["at"].to_numpy()
        next_indices = np.searchsorted(times, times + quiet_micros)
        alert_indices = [0]
        while next_indices[alert_indices[-1]] < len(times):
            alert_indices.append(next_indices[alert_indices[-1]])
        return sorted_jumps.take(alert_indices)

    return jumps.groupBy("coin").applyInArrow(select_alerts, jumps.schema)


def _apply_cooldown_by_pointer_doubling(
    jumps: DataFrame, quiet_micros: int
) -> DataFrame:
    """Follow the alert chain from each coin's first jump, doubling the alerts found and the pointer distance each pass."""
    # In reverse time order, the running minimum at the end of a jump's cooldown is the next eligible jump.
    boundaries = stack(
        lit(2), -col("at"), lit(False), -col("at") - quiet_micros, lit(True)
    )
    boundaries_df = jumps.select(*_JUMP_KEY_COLUMNS, boundaries.alias("step", "is_end"))
    next_jump_time = running_min(when(~col("is_end"), col("at")))
    pointers_df = (
        Slices(boundaries_df, ["coin"], ["step", "is_end"])
        .with_running(boundaries_df, to=next_jump_time)
        .filter("is_end")
    )
    alerts_df = jumps.groupBy("coin").agg(F.min("at").alias("at"))
    while True:
        pointers_df = materialize(pointers_df.select(*_JUMP_KEY_COLUMNS, "to").dropna())
        new_alerts_df, metrics = stage_measured(
            alerts_df.join(pointers_df, _JUMP_KEY_COLUMNS).select("coin", "to")
        )
        if not metrics["count"]:
            return alerts_df
        alerts_df = alerts_df.union(new_alerts_df)
        pointers_df = pointers_df.withColumnRenamed("to", "via").join(
            pointers_df.withColumnRenamed("at", "via"), ["coin", "via"]
        )


def _union_quotes_and_ticks(
    previous_quotes: DataFrame | None, ticks: DataFrame
) -> DataFrame:
    """Union the ticks with any previous quotes, whose null ``id`` sorts them before every tick."""
    return (
        ticks
        if previous_quotes is None
        else ticks.unionByName(previous_quotes, allowMissingColumns=True)
    )


def _sortable_quote_struct() -> Column:
    """Return a struct whose maximum is the quote with the latest event time, breaking ties by earliest arrival."""
    return struct(
        "event_time",
        isnull("id").alias("is_old"),
        bitwise_not("id").alias("earliness"),
        "price_usd",
    )
