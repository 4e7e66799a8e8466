"""Check queries that cannot be expressed in SQL against brute-force Python implementations on the same tables."""

from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pytest

from quoteloom.queries import daily, live, rates, ticks
from quoteloom.queries.catalog import render_sql
from quoteloom.queries.defaults import TODAY
from quoteloom.tables import RATE_KEY
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows, run_sql


def fetch_records(data_dir: str, sql: str) -> list[dict]:
    columns, rows = run_sql(data_dir, sql)
    return [dict(zip(columns, row, strict=True)) for row in rows]


@pytest.fixture
def raw_ticks(data_dir) -> list[dict]:
    return fetch_records(data_dir, render_sql("raw_ticks"))


@pytest.fixture
def stored_rates(data_dir) -> list[dict]:
    return fetch_records(data_dir, "FROM unified_rates")


def test_daily_rates_catch_up(spark, data_dir, stored_rates):
    incoming = fetch_records(data_dir, render_sql("unify_rates"))
    table = stored_rates
    expected = set()
    get_output_values = itemgetter(
        "snapshot_date",
        "currency_pair",
        "source",
        "rate_date",
        "rate",
        "prev_rate",
        "pct_change",
    )
    for (run_date,) in run_sql(
        data_dir, "SELECT DISTINCT snapshot_date FROM raw_snapshots ORDER BY 1"
    )[1]:
        table, inserted = brute_force.load_day(table, incoming, run_date)
        expected.update(map(get_output_values, inserted))
    assert_same_rows(daily.daily_rates_catch_up(spark, data_dir), expected)


def test_daily_rates_rerun(spark, data_dir, stored_rates):
    incoming = fetch_records(data_dir, render_sql("unify_rates"))
    get_key = itemgetter(*RATE_KEY)
    after_first_run, _ = brute_force.load_day(stored_rates, incoming, TODAY)
    after_second_run, _ = brute_force.load_day(after_first_run, incoming, TODAY)
    key_counts = [
        Counter(map(get_key, table))
        for table in (stored_rates, stored_rates, after_first_run, after_second_run)
    ]
    keys = {get_key(row) for row in incoming if row["snapshot_date"] == TODAY}
    expected = [(*key, *(counts[key] for counts in key_counts)) for key in keys]
    assert_same_rows(daily.daily_rates_rerun(spark, data_dir), expected)


def test_rolling_vwap_stream(spark, data_dir, raw_ticks):
    actual_df = live.rolling_vwap_stream(spark, data_dir)
    assert_same_rows(
        actual_df.select("id", "vwap_1min"), brute_force.live_means(raw_ticks)
    )


def test_price_jump_alerts_stream(spark, data_dir, raw_ticks):
    expected = brute_force.jump_alerts(raw_ticks, timedelta(minutes=5))
    assert_same_rows(live.price_jump_alerts_stream(spark, data_dir), expected)


def test_price_ewma(spark, data_dir, raw_ticks):
    actual = dict(collect_rows(ticks.price_ewma(spark, data_dir), "id", "ewma"))
    assert actual == pytest.approx(dict(brute_force.ewma(raw_ticks)), rel=1e-8, abs=0)


def test_spike_free_price(spark, data_dir, raw_ticks):
    assert_same_rows(
        ticks.spike_free_price(spark, data_dir),
        brute_force.spike_free_prices(raw_ticks),
    )


def test_usd_conversion_paths(spark, data_dir, stored_rates):
    assert_same_rows(
        rates.usd_conversion_paths(spark, data_dir), brute_force.usd_paths(stored_rates)
    )


def test_convertible_groups(spark, data_dir, stored_rates):
    assert_same_rows(
        rates.convertible_groups(spark, data_dir),
        brute_force.convertible_groups(stored_rates),
    )
