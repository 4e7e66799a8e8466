"""Tests for rolling means, smoothing and other reports over stored ticks."""

from datetime import timedelta
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quoteloom.operators import correlation, repricing, rolling, smoothing, tick_quality
from quoteloom.plans.warehouse import TICK_ARCHIVE, archive_ticks
from quoteloom.queries import monitoring
from quoteloom.queries import ticks as tick_queries
from quoteloom.queries.catalog import render_sql
from quoteloom.tables import RATES, RAW_TICKS
from tests import brute_force
from tests.builders import (
    START_DATE,
    time_at,
    exact,
    make_df,
    date_at,
    rate,
    make_tick,
    write_data_dir,
)
from tests.compare import assert_same_rows, collect_rows, run_sql

# (seconds, price) in arrival order. Covers a tick exactly one minute old, tied timestamps, a gap and a late tick.
ARRIVALS = [
    (0, 100),
    (10, 102),
    (60, 104),
    (61, 106),
    (61, 110),
    (200, 120),
    (100, 90),
    (210, 123),
]

STEP_AND_PRICE = st.tuples(st.integers(0, 12), st.integers(0, 3))


def make_tick_series(points, coin: str = "BTC", first_id: int = 0) -> list[dict]:
    return [
        make_tick(id, seconds, price, coin)
        for id, (seconds, price) in enumerate(points, first_id)
    ]


def collect_vwap_signals(enriched_df) -> list[tuple]:
    return collect_rows(enriched_df.orderBy("id"), "vwap_1min", "pct_from_vwap")


def test_event_time_and_arrival_order_means_diverge_at_late_tick(spark, either_size):
    ticks_df = make_df(spark, RAW_TICKS, make_tick_series(ARRIVALS))
    common_prefix = [
        (None, None),
        (101, 0.9901),
        (102, 1.9608),
        (104, 1.9231),
        (105.5, 4.2654),
        (None, None),
    ]
    restated_tail = [(102.5, -12.1951), (121.5, 1.2346)]
    live_tail = [(105, -14.2857), (111, 10.8108)]
    assert collect_vwap_signals(rolling.with_rolling_mean(ticks_df)) == [
        tuple(map(exact, row)) for row in common_prefix + restated_tail
    ]
    assert collect_vwap_signals(rolling.live_means(ticks_df).ticks) == [
        tuple(map(exact, row)) for row in common_prefix + live_tail
    ]
    assert_same_rows(rolling.find_restated_ticks(ticks_df).select("id"), [(6,), (7,)])


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.lists(STEP_AND_PRICE, min_size=6, max_size=25), min_size=4, max_size=8)
)
def test_live_means_match_brute_force_for_any_arrival_order(
    spark, as_if_large, points_per_coin
):
    rows = [
        row
        for coin_index, points in enumerate(points_per_coin)
        for row in make_tick_series(
            [(20 * step, price) for step, price in points],
            f"C{coin_index}",
            100 * coin_index,
        )
    ]
    actual_df = rolling.live_means(make_df(spark, RAW_TICKS, rows)).ticks
    assert_same_rows(actual_df.select("id", "vwap_1min"), brute_force.live_means(rows))


def test_queue_blocked_by_future_timestamp_is_compacted_to_one_row(spark):
    ticks_df = make_df(
        spark,
        RAW_TICKS,
        make_tick_series(
            [(0, 1), (86_400, 2), *((second, 3) for second in range(500))]
        ),
    )
    assert collect_rows(rolling.live_means(ticks_df).queues) == [
        ("BTC", time_at(86_400), 501, exact(1502))
    ]


def test_ewma_matches_brute_force(spark, awkward_dir, awkward_rows, either_size):
    actual = dict(
        collect_rows(tick_queries.price_ewma(spark, awkward_dir), "id", "ewma")
    )
    assert actual == pytest.approx(
        dict(brute_force.ewma(awkward_rows[RAW_TICKS])), rel=1e-8, abs=0
    )


def test_ewma_is_numerically_stable_over_thousands_of_half_lives(spark, either_size):
    rng, half_life = Random(3), timedelta(seconds=1)
    times = [rng.choice([rng.randrange(3_000), 5_000]) for _ in range(900)]
    rows = make_tick_series(
        (seconds, rng.choice([0.000001, 3, 7e11])) for seconds in times
    )
    actual = dict(
        collect_rows(
            smoothing.compute_ewma(make_df(spark, RAW_TICKS, rows), half_life),
            "id",
            "ewma",
        )
    )
    assert actual == pytest.approx(
        dict(brute_force.ewma(rows, half_life)), rel=1e-9, abs=0
    )


def test_spike_removal_matches_brute_force(spark, awkward_rows, tmp_path, either_size):
    masked_outlier_prices = (
        [100] * 40 + [101, 99] + [100 + 10**power for power in range(2, 7)]
    )
    four_sigma_prices = [61_000.123456] * 31 + [61_700.123457, 60_300.123455]
    prices_by_coin = {
        "MASKED": masked_outlier_prices,
        "EDGE": four_sigma_prices,
        "LONE": [5],
        "FLAT": [0.1] * 30,
    }
    rows = list(awkward_rows[RAW_TICKS])
    for coin, prices in prices_by_coin.items():
        rows += make_tick_series(enumerate(prices), coin, 10_000 + len(rows))
    expected = brute_force.spike_free_prices(rows)
    removals_by_coin = {row[0]: row[4] for row in expected}
    assert removals_by_coin["MASKED"] >= 5 and removals_by_coin["EDGE"] == 0
    assert_same_rows(
        tick_queries.spike_free_price(
            spark, write_data_dir(tmp_path, {RAW_TICKS: rows})
        ),
        expected,
    )


def test_correlation_is_independent_of_tile_size(spark, awkward_dir, awkward_rows):
    ticks_df = make_df(spark, RAW_TICKS, awkward_rows[RAW_TICKS])
    actual_df = correlation.coin_correlation(
        ticks_df, coins_per_tile=2, minutes_per_tile=4
    )
    assert_same_rows(actual_df, run_sql(awkward_dir, render_sql("coin_correlation"))[1])


def test_twap_caps_hold_duration_and_splits_at_hour_boundary(spark):
    ticks_df = make_df(
        spark,
        RAW_TICKS,
        make_tick_series([(0, 10), (3_570, 99), (3_570, 40), (3_580, 0)]),
    )
    assert_same_rows(
        smoothing.time_weighted_price(ticks_df),
        [("BTC", time_at(0), 90.0, 20.0), ("BTC", time_at(3_600), 30.0, 40.0)],
    )


def test_stuck_price_run_spans_slices_and_ends_on_price_change(spark, either_size):
    points = [(second, 5) for second in range(300)] + [
        (299, 6),
        (299, 5),
        (358, 5),
        (479, 5),
        (599, 5),
    ]
    runs_df = tick_quality.stuck_price_runs(
        make_df(spark, RAW_TICKS, make_tick_series(points))
    )
    expected = [
        (0, time_at(0), time_at(299), 300),
        (303, time_at(479), time_at(599), 2),
    ]
    assert_same_rows(
        runs_df.select("first_id", "run_start", "run_end", "ticks"), expected
    )


def test_euro_conversion_ignores_rates_loaded_after_tick(spark, either_size):
    loads = [
        (START_DATE, 2, 10),
        (date_at(-1), 9, 20),
        (START_DATE, 4, 30),
        (START_DATE, 5, 30),
        (date_at(1), 0, 35),
    ]
    rates = [
        rate(id, "EUR/USD", day, value, transformed_at=time_at(load_time))
        for id, (day, value, load_time) in enumerate(loads)
    ]
    ticks_df = make_df(
        spark,
        RAW_TICKS,
        make_tick_series((seconds, 100) for seconds in (9, 10, 25, 30, 99)),
    )
    priced_df = repricing.ticks_in_euro(ticks_df, make_df(spark, RATES, rates)).orderBy(
        "id"
    )
    assert collect_rows(priced_df, "price_eur") == [
        (None,),
        (50.0,),
        (50.0,),
        (20.0,),
        (20.0,),
    ]


def test_archive_rewrites_only_affected_partitions_and_is_idempotent(spark, store):
    archive_ticks(
        store, make_df(spark, RAW_TICKS, [make_tick(5, 0, 1), make_tick(6, 86_400, 1)])
    )
    next_day_files = store.read(TICK_ARCHIVE, [date_at(1)]).inputFiles()
    for _ in range(2):
        late_ticks = [
            make_tick(2, 0, 1, source="earlier copy"),
            make_tick(7, 1, 1),
            make_tick(8, 1, 1),
        ]
        archive_ticks(store, make_df(spark, RAW_TICKS, late_ticks))
        assert_same_rows(
            store.read(TICK_ARCHIVE).select("id", "source"),
            [(2, "earlier copy"), (6, None), (7, None)],
        )
    assert store.read(TICK_ARCHIVE, [date_at(1)]).inputFiles() == next_day_files


def test_btc_conversion_uses_latest_positive_btc_tick_in_preceding_minute(
    spark, tmp_path
):
    btc_ticks = [
        make_tick(10, 0, 100),
        make_tick(11, 0, 200),
        make_tick(12, 30, 0),
        make_tick(13, 200, 400),
    ]
    eth_ticks = [
        make_tick(id, seconds, 50, "ETH")
        for id, seconds in enumerate([-1, 0, 60, 61, 200])
    ]
    priced_df = tick_queries.ticks_in_btc(
        spark, write_data_dir(tmp_path, {RAW_TICKS: btc_ticks + eth_ticks})
    )
    expected = [
        (0, None, None),
        (1, 11, 0.25),
        (2, 11, 0.25),
        (3, None, None),
        (4, 13, 0.125),
    ]
    assert_same_rows(priced_df.select("id", "btc_id", "price_btc"), expected)


def test_reversion_regression_fits_alternating_prices_exactly(spark, tmp_path):
    # Ticks are one minute apart, so every rolling mean is 100. The price falls 40% from 125 and rises two thirds from 75.
    alternating_ticks = [make_tick(id, 60 * id, (75, 125)[id % 2]) for id in range(12)]
    insufficient_ticks = [
        {**row, "id": row["id"] + 100, "coin": "ETH"} for row in alternating_ticks[:-1]
    ]
    fit_df = tick_queries.signal_reversion_fit(
        spark,
        write_data_dir(tmp_path, {RAW_TICKS: alternating_ticks + insufficient_ticks}),
    )
    assert_same_rows(fit_df, [("BTC", 10, -2.133333, 13.333333, 1.0)])


def test_daily_rate_is_validated_against_ticks_within_five_minutes(spark, tmp_path):
    quotes = [(-301, 1), (-300, 10), (0, 0), (5, 11), (300, 14), (301, 99)]
    ticks = [make_tick(id, *quote) for id, quote in enumerate(quotes)]
    fetches = [
        (14, 0, "coinbase"),
        (9, 0, "coinbase"),
        (12, 0, "manual"),
        (12, 602, "coinbase"),
    ]
    rates = [
        rate(
            id,
            "BTC/USD",
            START_DATE,
            value,
            ingested_at=time_at(fetch_time),
            source=source,
        )
        for id, (value, fetch_time, source) in enumerate(fetches)
    ]
    actual_df = monitoring.daily_rate_tick_check(
        spark, write_data_dir(tmp_path, {RAW_TICKS: ticks, RATES: rates})
    )
    tick_stats = (3, exact(10), exact(14), exact("11.666667"))
    assert_same_rows(
        actual_df.drop("currency_pair", "rate"),
        [(0, *tick_stats, True), (1, *tick_stats, False)],
    )
