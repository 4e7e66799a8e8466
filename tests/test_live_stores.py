"""Bootstrapping and querying the live stores avoids unnecessary computation."""

from datetime import timedelta

import pytest

from quoteloom.operators.rolling import live_means, select_queue_candidates
from quoteloom.queries import dashboard
from quoteloom.sources.stored import LATEST_TICKS
from quoteloom.streaming import consumer
from quoteloom.tables import PROCESSED_TICKS, RAW_TICKS
from tests.builders import exact, make_df, make_tick
from tests.compare import assert_same_rows, collect_rows


def test_bootstrap_computes_live_means_only_for_queue_candidates(
    spark, store, monkeypatch
):
    replayed_ids = []

    def spy_live_means(ticks, **options):
        replayed_ids.extend(collect_rows(ticks, "id"))
        return live_means(ticks, **options)

    monkeypatch.setattr(consumer, "live_means", spy_live_means)
    raw_df = make_df(
        spark,
        RAW_TICKS,
        [
            make_tick(1, 0, 1),
            make_tick(2, 9_000, 2),
            make_tick(3, 90_000, 10),
            make_tick(4, 5, 20),
        ],
    )
    processed_df = raw_df.withColumnRenamed("ingested_at", "processed_at").select(
        PROCESSED_TICKS.columns
    )
    consumer.bootstrap_tick_tables(store, raw_df, processed=processed_df)

    assert collect_rows(
        store.read(consumer.CONSUMER_QUEUES), "coin", "ticks", "price_sum"
    ) == [("BTC", 2, exact(30))]
    assert collect_rows(store.read(LATEST_TICKS), "id") == [(3,)]
    assert sorted(replayed_ids) == [(3,), (4,)]


@pytest.mark.parametrize("window", [timedelta(seconds=60), timedelta(hours=2)], ids=str)
def test_queue_candidates_produce_same_queues_as_all_ticks(
    spark, awkward_rows, window, as_if_large
):
    # Synthetic bad data: a duplicate row, and a null in each column that a queue depends on.
    hour_boundary_ticks = [
        make_tick(id, seconds, id, coin="A")
        for id, seconds in enumerate([-9_000, 3_550, 3_610, 0, 3_600])
    ]
    null_ticks = [
        make_tick(9, 0, 5, coin=column) | {column: None}
        for column in ("id", "coin", "event_time", "price_usd")
    ]
    preceding_ticks = [
        make_tick(8, -9_000, 7, coin=column)
        for column in ("id", "event_time", "price_usd")
    ]
    rows = [
        *awkward_rows[RAW_TICKS],
        *hour_boundary_ticks,
        hour_boundary_ticks[2],
        *null_ticks,
        *preceding_ticks,
    ]
    ticks_df = make_df(spark, RAW_TICKS, rows)
    actual_df = live_means(
        select_queue_candidates(ticks_df, window), window=window
    ).queues
    assert_same_rows(
        actual_df, collect_rows(live_means(ticks_df, window=window).queues)
    )


def test_empty_input_yields_no_queue_candidates(spark):
    assert select_queue_candidates(make_df(spark, RAW_TICKS, [])).isEmpty()


def test_chart_points_plan_does_not_sort_ticks(spark, awkward_dir):
    plan = (
        dashboard.live_store_views(spark, awkward_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "event_time" in plan and "Sort [event_time" not in plan
