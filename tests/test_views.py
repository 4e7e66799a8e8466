"""Tests for dashboard views served from the live stores."""

from datetime import timedelta
from pathlib import Path

import pytest

from quoteloom.cli import main
from quoteloom.operators import health
from quoteloom.plans.views import VIEWS, Views
from quoteloom.queries import dashboard
from quoteloom.queries.catalog import render_sql
from quoteloom.queries.defaults import AS_OF
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.store import Store
from quoteloom.sources.stored import append_ticks
from quoteloom.streaming.consumer import bootstrap_tick_tables
from quoteloom.tables import (
    CROSS_FORMULAS,
    ENRICHED_TICKS,
    LISTED_COINS,
    PROCESSED_TICKS,
    RATES,
    RAW_SNAPSHOTS,
    RAW_TICKS,
    TICK_MESSAGES,
)
from tests.builders import (
    time_at,
    make_crypto_document,
    exact,
    make_formula,
    formulas,
    make_df,
    make_message,
    date_at,
    make_payload,
    rate,
    make_tick,
    write_data_dir,
)
from tests.compare import assert_same_rows, collect_rows, run_sql

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def lake(spark, awkward_dir, tmp_path_factory) -> Path:
    lake_dir = tmp_path_factory.mktemp("lake")
    assert (
        main(
            f"adopt --source {awkward_dir} --rates {lake_dir}/rates --ticks {lake_dir}/ticks".split()
        )
        == 0
    )
    return lake_dir


@pytest.fixture(scope="module")
def adopted(spark, awkward_dir, lake) -> Views:
    stores = (Store(spark, lake / name) for name in ("ticks", "rates"))
    return Views.of_stores(*stores, DataFolder(spark, awkward_dir).read(CROSS_FORMULAS))


def get_scanned_partitions(view_df) -> list[str]:
    return sorted(
        {
            Path(file).parent.name.partition("event_date=")[2]
            for file in view_df.inputFiles()
        }
        - {""}
    )


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_reference_sql_after_bootstrap(awkward_dir, adopted, name):
    view_df = adopted.serve(
        name, "BTC" if name == "stream_timeseries" else None, as_of=AS_OF
    )
    assert_same_rows(view_df, run_sql(awkward_dir, render_sql(name))[1])


def test_bootstrap_preserves_outage_history(awkward_dir, adopted):
    replayed_df = health.monitor_replay(adopted.ticks.raw, adopted.ticks.processed)
    assert_same_rows(replayed_df, run_sql(awkward_dir, render_sql("monitor_replay"))[1])


def test_view_command_filters_by_coin_and_lookback(spark, awkward_dir, lake, tmp_path):
    view_args = f"--view stream_timeseries --coin ETH --lookback 60 --as-of {AS_OF.isoformat()} --output {tmp_path}/eth"
    assert (
        main(
            f"view --data {awkward_dir} --rates {lake}/rates --ticks {lake}/ticks {view_args}".split()
        )
        == 0
    )
    expected = collect_rows(dashboard.stream_timeseries(spark, awkward_dir, "ETH", 60))
    assert expected
    assert_same_rows(spark.read.parquet(f"{tmp_path}/eth"), expected)


@pytest.mark.parametrize(
    "name", ["stream_timeseries", "recent_events", "rate_series_or_derived"]
)
def test_missing_table_or_unknown_symbol_returns_empty_series(
    spark, adopted, store, name
):
    unknown_symbol_df = adopted.serve(name, coin="NONE", pair="NO/NE", as_of=AS_OF)
    missing_table_df = Views.of_stores(store, store, formulas(spark)).serve(name)
    assert (
        collect_rows(unknown_symbol_df) == collect_rows(missing_table_df) == []
        and unknown_symbol_df.dtypes == missing_table_df.dtypes
    )


def test_old_partitions_are_pruned_unless_late_tick_was_recently_written(spark, store):
    history = [
        make_tick(
            day,
            day * SECONDS_PER_DAY,
            1,
            "BTC" if day else "ETH",
            ingested_at=time_at(day * SECONDS_PER_DAY),
        )
        for day in range(9)
    ]
    bootstrap_tick_tables(store, make_df(spark, RAW_TICKS, history))
    now = time_at(8 * SECONDS_PER_DAY + 60)
    late_ticks = [
        make_tick(20, 2 * SECONDS_PER_DAY, 1, ingested_at=now, processed_at=now)
    ]
    with store.change() as txn:
        append_ticks(
            txn,
            make_df(spark, RAW_TICKS, late_ticks),
            make_df(spark, ENRICHED_TICKS, late_ticks),
        )
    views = Views.of_stores(store, store, formulas(spark))

    active_health_df, idle_health_df = (
        views.serve("health_status", as_of=as_of)
        for as_of in (now, now + timedelta(days=5))
    )
    assert collect_rows(
        active_health_df, "raw_rows_5m", "enriched_rows_5m", "latest_stream_time"
    ) == [(2, 2, now)]
    assert collect_rows(idle_health_df, "raw_rows_5m", "latest_raw_time") == [(0, now)]
    assert (
        get_scanned_partitions(active_health_df)
        == get_scanned_partitions(views.serve("ops_timeline", as_of=now))
        == [str(date_at(2)), str(date_at(8))]
    )

    snapshot_df = views.serve("stream_snapshot")
    recent_events_df = views.serve("recent_events", limit=2)
    assert (collect_rows(snapshot_df, "id"), get_scanned_partitions(snapshot_df)) == (
        [(8,), (0,)],
        [],
    )
    assert (
        collect_rows(recent_events_df, "id"),
        get_scanned_partitions(recent_events_df),
    ) == ([(8,), (7,)], [str(date_at(7)), str(date_at(8))])
    assert collect_rows(views.serve("recent_events", coin="ETH"), "id") == [(0,)]


def test_charts_include_bootstrapped_consumed_loaded_and_derived_points(
    spark, tmp_path
):
    tables = {
        RAW_TICKS: [make_tick(1, 0, 10)],
        PROCESSED_TICKS: [make_tick(8, -601, 99), make_tick(9, 0, 10)],
        TICK_MESSAGES: [make_message(0, make_payload(30, 30))],
        LISTED_COINS: [{"coin": "BTC"}],
        RATES: [
            rate(1, "EUR/USD", date_at(-1), 3),
            rate(2, "EUR/GBP", date_at(-1), 2),
            rate(3, "EUR/GBP", date_at(-2), 9),
        ],
        RAW_SNAPSHOTS: [
            make_crypto_document(date_at(day), {"BTC": 7}) for day in (0, 1)
        ],
        CROSS_FORMULAS: [make_formula("GBP/USD")],
    }
    midnight = -8 * 3_600
    expected = [
        ("tick", "BTC", time_at(0), 10.0, None, None),
        ("tick", "BTC", time_at(30), 30.0, exact(20), exact(50)),
        ("stored_rate", "BTC/USD", time_at(midnight), 7.0, None, None),
        (
            "stored_rate",
            "EUR/USD",
            time_at(midnight - SECONDS_PER_DAY),
            3.0,
            None,
            None,
        ),
        (
            "stored_rate",
            "EUR/GBP",
            time_at(midnight - SECONDS_PER_DAY),
            2.0,
            None,
            None,
        ),
        (
            "derived_rate",
            "GBP/USD",
            time_at(midnight - SECONDS_PER_DAY),
            1.5,
            None,
            None,
        ),
    ]
    assert_same_rows(
        dashboard.live_store_views(
            spark, write_data_dir(tmp_path, tables), 10, 1, time_at(0)
        ),
        expected,
    )
