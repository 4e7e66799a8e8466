"""Sliced windows match standard Spark windows and keep partitions small on skewed data."""

from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    timestamp_seconds,
    when,
)

from quoteloom.operators.slices import (
    Slices,
    running_max,
    running_min,
    running_sum,
    build_tick_slices,
    with_row_number,
)
from quoteloom.settings import ROWS_PER_SLICE
from quoteloom.tables import RAW_TICKS
from tests.builders import make_df, make_tick
from tests.compare import assert_same_rows, collect_rows

ORDER_COLUMNS = ["event_time", "id"]


@pytest.fixture
def ticks(spark, awkward_rows):
    return make_df(spark, RAW_TICKS, awkward_rows[RAW_TICKS])


@pytest.fixture(params=[["coin"], [], ["coin", "pair"]], ids=str)
def keys(request):
    return request.param


def test_lag_and_lead(ticks, keys, either_size):
    slices = Slices(ticks, keys, ORDER_COLUMNS)
    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    value = col("ingested_at")
    actual_df = slices.with_next(slices.with_previous(ticks, before=value), after=value)
    expected_df = ticks.select("id", lag(value).over(window), lead(value).over(window))
    assert_same_rows(
        actual_df.select("id", "before", "after"), collect_rows(expected_df)
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates(ticks, keys, inclusive, as_if_large):
    sparse_price = when(col("id") % 50 == 0, col("price_usd"))
    actual_df = Slices(ticks, keys, ORDER_COLUMNS).with_running(
        ticks,
        inclusive,
        total=running_sum(sparse_price),
        low=running_min(sparse_price),
        high=running_max(sparse_price),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    expected_df = ticks.select(
        "id",
        *(aggregate(sparse_price).over(window) for aggregate in (F.sum, F.min, F.max)),
    )
    assert_same_rows(
        actual_df.select("id", "total", "low", "high"), collect_rows(expected_df)
    )


@pytest.mark.parametrize(
    "span", [timedelta(0), timedelta(seconds=60), timedelta(hours=2)], ids=str
)
@pytest.mark.parametrize("pace", ["bursty", "steady"])
def test_trailing_sums(spark, awkward_rows, pace, span, either_size):
    rows = (
        awkward_rows[RAW_TICKS]
        if pace == "bursty"
        else [make_tick(id, id // 2 * 60, id % 7) for id in range(300)]
    )
    ticks_df = make_df(spark, RAW_TICKS, rows)
    actual_df = build_tick_slices(ticks_df).with_trailing_sums(
        ticks_df, span, total=col("price_usd")
    )

    def compute_expected_sum(row: dict):
        return sum(
            other["price_usd"]
            for other in rows
            if other["coin"] == row["coin"]
            and (row["event_time"] - span,)
            <= (other["event_time"], other["id"])
            <= (row["event_time"], row["id"])
        )

    assert_same_rows(
        actual_df.select("id", "total"),
        [(row["id"], compute_expected_sum(row)) for row in rows],
    )


def test_row_number_with_nulls_in_partition_and_order_columns(ticks, either_size):
    df = ticks.withColumn("key", nullif(col("coin"), lit("BTC")))
    expected_df = df.select(
        "id", row_number().over(Window.partitionBy("key").orderBy("ingested_at", "id"))
    )
    assert_same_rows(
        with_row_number(df, ["key"], ["ingested_at", "id"]).select("id", "position"),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize(
    "work",
    [
        lambda slices, df: slices.with_next(df, value=col("id")),
        lambda slices, df: slices.with_running(df, value=running_sum(col("id"))),
        lambda slices, df: slices.with_trailing_sums(
            df, timedelta(seconds=60), value=col("id")
        ),
    ],
    ids=["next", "running", "trailing"],
)
def test_hot_key_with_identical_timestamps_does_not_skew_partitions(
    spark, configure, monkeypatch, work
):
    configure(ROWS_PER_SLICE, 1_000)
    is_hot = col("id") % 3 == 0
    coin = when(is_hot, "0").otherwise((col("id") % 100).cast("string"))
    event_time = timestamp_seconds(when(is_hot, 0).otherwise(col("id")))
    skewed_df = spark.range(90_000).withColumns(
        {"coin": coin, "event_time": event_time}
    )

    max_group_sizes = []
    original_repartition = type(skewed_df).repartition

    def spy_repartition(df, *keys):
        max_group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(skewed_df), "repartition", spy_repartition)
    assert work(build_tick_slices(skewed_df), skewed_df).count() == 90_000
    assert max_group_sizes and max(max_group_sizes) < 9_000


def test_empty_input(ticks, keys, as_if_large):
    assert with_row_number(ticks.limit(0), keys, ORDER_COLUMNS).count() == 0
