"""Tests that sketch-based reports stay within their error bounds."""

import math

import pytest

from quoteloom.queries import monitoring, ticks
from quoteloom.queries.catalog import render_sql
from quoteloom.tables import PROCESSED_TICKS, RAW_TICKS, TICK_MESSAGES
from tests.builders import time_at, make_message, make_tick, write_data_dir
from tests.compare import collect_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(spark, awkward_rows, tmp_path_factory) -> str:
    """Return a data directory with the edge-case rows plus enough generated rows to trigger sketch compaction."""
    ids = range(10_000, 70_000)
    tick_rows = [
        make_tick(
            id,
            id / 50,
            100 + id**2 % 997,
            processed_at=time_at(id / 50 + id**2 % 9_973 / 99),
        )
        for id in ids
    ]
    messages_with_duplicates = [
        make_message(seq, f"text {seq % 41_000}") for seq in ids
    ]
    extra_rows = {
        RAW_TICKS: tick_rows,
        PROCESSED_TICKS: tick_rows,
        TICK_MESSAGES: messages_with_duplicates,
    }
    tables = {table: awkward_rows[table] + rows for table, rows in extra_rows.items()}
    return write_data_dir(tmp_path_factory.mktemp("crowded"), tables)


def assert_quantiles(estimates_df, sorted_values: list[tuple]) -> None:
    """Assert that each quantile estimate has a rank error of at most 0.2%."""
    estimates_by_key = {key: stats for key, *stats in collect_rows(estimates_df)}
    values_by_key = dict(sorted_values)
    assert estimates_by_key.keys() == values_by_key.keys()
    for key, (count, *quantiles) in estimates_by_key.items():
        assert count == len(values_by_key[key]) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = min(math.ceil((probability + 0.002) * count) + 1, count)
            assert (
                values_by_key[key][min_rank - 1]
                <= estimate
                <= values_by_key[key][max_rank - 1]
            )


def test_lag_percentiles_are_within_error_bounds(spark, crowded_dir):
    lags_sql = f"""SELECT date_trunc('hour', processed_at), list_sort(list(lag_us / 1e6))
        FROM ({render_sql("processed_wall_times")}) WHERE processed_at IS NOT NULL GROUP BY ALL"""
    assert_quantiles(
        monitoring.lag_percentiles(spark, crowded_dir),
        run_sql(crowded_dir, lags_sql)[1],
    )


def test_distinct_payload_counts_are_within_error_bounds(spark, crowded_dir):
    counts_sql = """
        SELECT grain, date_trunc(if(grain = 'hour', 'hour', 'day'), min(received_at))::TIMESTAMP,
            count(*), count(DISTINCT payload)
        FROM tick_messages, (VALUES ('hour', 'hour'), ('day', 'day'), ('all', 'millennium')) grains (grain, unit)
        WHERE payload IS NOT NULL
        GROUP BY grain, date_trunc(unit, received_at)"""
    actual = sorted(
        collect_rows(monitoring.distinct_payload_rollup(spark, crowded_dir))
    )
    expected = sorted(run_sql(crowded_dir, counts_sql)[1])
    for (*period, estimate), (*expected_period, distinct_count) in zip(
        actual, expected, strict=True
    ):
        assert period == expected_period
        assert (
            abs(estimate - distinct_count) <= max(0.05 * distinct_count, 3)
            and estimate <= period[-1]
        )
