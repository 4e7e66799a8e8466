"""Tests for the dashboard views, health metrics and stream monitor."""

import logging

import pytest

from quoteloom.operators import health, tick_views
from quoteloom.plans.dashboard import (
    read_view,
    refresh_dashboard,
    get_refresh_time,
    list_view_names,
)
from quoteloom.plans.drills import InjectedFailureError, FaultInjectingStore
from quoteloom.plans.monitor import StreamUnhealthyError, check_stream, require_healthy
from quoteloom.plans.views import Views
from quoteloom.queries import dashboard, monitoring
from quoteloom.queries.catalog import all_queries, render_sql
from quoteloom.queries.defaults import AS_OF
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.stored import StoredTicks
from quoteloom.streaming.consumer import bootstrap_tick_tables
from quoteloom.tables import (
    CROSS_FORMULAS,
    ENRICHED_TICKS,
    PROCESSED_TICKS,
    RATES,
    RAW_TICKS,
    Table,
)
from tests.builders import time_at, exact, make_df, make_tick
from tests.compare import assert_same_rows, collect_rows, run_sql

NOW = time_at(600)


@pytest.fixture
def ticks(spark) -> StoredTicks:
    """Return ticks written exactly five and two minutes before ``NOW``, plus one in between with negative lag from clock skew."""
    writes = [("BTC", 100, 298, 300), ("BTC", 102, 333, 330), ("ETH", 50, 478.5, 480)]
    rows = [
        make_tick(
            id,
            event_offset,
            price,
            coin,
            ingested_at=time_at(write_offset),
            processed_at=time_at(write_offset),
        )
        for id, (coin, price, event_offset, write_offset) in enumerate(writes)
    ]
    return StoredTicks(
        make_df(spark, RAW_TICKS, rows), make_df(spark, PROCESSED_TICKS, rows)
    )


def test_monitor_lookback_excludes_lower_bound(ticks, caplog):
    assert collect_rows(check_stream(ticks, NOW).verdict) == [("stalled", 0, 2, 2)]
    with caplog.at_level(logging.INFO, "quoteloom"), pytest.raises(
        StreamUnhealthyError, match="stalled"
    ):
        require_healthy(ticks, NOW)
    assert "BTC had 1 ticks at a mean price of 102.00" in caplog.messages


def test_monitor_raises_unless_stream_is_healthy(ticks, store):
    require_healthy(ticks, time_at(599))
    with pytest.raises(StreamUnhealthyError, match="consumer_down"):
        require_healthy(StoredTicks(ticks.raw, ticks.processed.limit(0)), time_at(599))
    with pytest.raises(StreamUnhealthyError, match="missing_table"):
        require_healthy(StoredTicks.in_store(store), NOW)


def test_health_status_lookback_includes_lower_bound(spark, ticks):
    status_df = health.health_status(
        ticks.raw, ticks.processed, make_df(spark, RATES, []), NOW
    )
    assert collect_rows(status_df) == [
        (
            3,
            time_at(480),
            3,
            time_at(480),
            None,
            0,
            "Healthy",
            "Running",
            "pending",
            120.0,
            0,
            0,
            10,
            99.9,
        )
    ]
    subsecond_delay_df = health.health_status(
        ticks.raw, ticks.processed, make_df(spark, RATES, []), time_at(480.25)
    )
    assert collect_rows(subsecond_delay_df, "last_tick_delay_s") == [(0.3,)]


def test_negative_lag_is_clamped_to_zero(ticks):
    assert collect_rows(health.ops_timeline(ticks.processed, NOW, minutes=5)) == [
        (time_at(300), 1.0, 2),
        (time_at(480), 1.5, 1),
    ]


def test_empty_data_dir_reports_zero_metrics(spark, tmp_path):
    empty_dir = str(tmp_path)
    assert collect_rows(dashboard.dashboard_overview(spark, empty_dir)) == [
        (0, 0, 0.0, 0.0, None, None)
    ]
    assert collect_rows(monitoring.stream_monitor(spark, empty_dir)) == [
        ("missing_table", 0, 0, 0)
    ]
    expected_status = (
        0,
        None,
        0,
        None,
        None,
        0,
        "No data",
        "Waiting",
        "pending",
        0.0,
        0,
        0,
        10,
        0.0,
    )
    assert collect_rows(monitoring.health_status(spark, empty_dir)) == [expected_status]


@pytest.mark.parametrize(
    "name",
    [
        "stream_snapshot",
        "stream_timeseries",
        "recent_events",
        "rate_snapshot",
        "rate_series",
        "ops_timeline",
    ],
)
def test_missing_table_returns_empty_view_with_same_schema(
    spark, tmp_path, awkward_dir, name
):
    query = all_queries()[name]
    empty_df = query(spark, str(tmp_path))
    assert (empty_df.count(), empty_df.dtypes) == (0, query(spark, awkward_dir).dtypes)


def test_views_on_enriched_ticks_return_stored_vwaps(spark, store):
    raw_ticks = [
        make_tick(1, 200, 120),
        make_tick(2, 100, 90),
        make_tick(3, 210, 123),
        make_tick(4, 0, 1, "ETH"),
    ]
    bootstrap_tick_tables(store, make_df(spark, RAW_TICKS, raw_ticks))
    enriched_df = store.read(ENRICHED_TICKS)
    assert collect_rows(
        tick_views.stream_snapshot(enriched_df, limit=1), "id", "vwap_1min"
    ) == [(3, exact(111))]
    assert collect_rows(
        tick_views.stream_timeseries(enriched_df, NOW), "vwap_1min"
    ) == [(exact(105),), (None,), (exact(111),)]
    assert collect_rows(
        tick_views.recent_events(enriched_df, coin="ETH"), "id", "position"
    ) == [(4, 1)]


def test_overview_respects_coin_and_pair_limits(spark, awkward_dir):
    overview_df = dashboard.dashboard_overview(spark, awkward_dir, coins=3, pairs=10)
    assert collect_rows(overview_df, "live_assets", "batch_pairs") == [(3, 10)]


def test_refresh_materializes_all_views_atomically(spark, awkward_dir, store, ticks):
    folder = DataFolder(spark, awkward_dir)
    rates_df = folder.read(RATES)
    formulas_df = folder.read(CROSS_FORMULAS)
    refresh_dashboard(
        store, Views(StoredTicks.in_folder(folder), rates_df, formulas_df), AS_OF
    )
    with pytest.raises(InjectedFailureError):
        refresh_dashboard(
            FaultInjectingStore(store, Table("recent_events", ())),
            Views(ticks, rates_df.limit(0), formulas_df),
            NOW,
        )

    snapshot, expected_counts = store.snapshot(), []
    assert (len(list_view_names(snapshot)), get_refresh_time(snapshot)) == (8, AS_OF)
    for name in list_view_names(snapshot):
        columns, expected = run_sql(awkward_dir, render_sql(name))
        assert read_view(snapshot, name).columns == columns
        assert_same_rows(read_view(snapshot, name), expected)
        expected_counts.append((name, len(expected), AS_OF))
    assert_same_rows(dashboard.dashboard_refresh(spark, awkward_dir), expected_counts)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        (
            "stream_timeseries",
            ["EqualTo(coin,BTC)", "GreaterThanOrEqual(event_time"],
            None,
        ),
        (
            "rate_series",
            ["EqualTo(currency_pair,EUR/USD)", "GreaterThanOrEqual(rate_date"],
            None,
        ),
        ("ops_timeline", ["GreaterThanOrEqual(processed_at"], "price_usd"),
        ("enriched_recent_stats", ["GreaterThan(processed_at"], "event_time"),
        ("clean_crypto", ["EqualTo(source,coinbase)"], "feed_id"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, name, pushed, unread
):
    scan_metadata = (
        all_queries()[name](spark, awkward_dir)
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
    )
    assert all(
        predicate in scan_metadata.apply("PushedFilters") for predicate in pushed
    )
    assert unread is None or unread not in scan_metadata.apply("ReadSchema")
