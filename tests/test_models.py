"""The models beat their baselines on held-out rows and have no look-ahead bias."""

import math
from itertools import combinations, pairwise
from random import Random
from statistics import fmean, median

import pytest

from quoteloom.models.move_forecast import forecast_moves
from quoteloom.models.next_move import score_next_moves
from quoteloom.models.risk_tiers import assign_risk_tiers
from quoteloom.queries import forecasts
from quoteloom.queries.catalog import render_sql
from quoteloom.queries.defaults import RATE_CUTOFF
from quoteloom.tables import LISTED_COINS, RATES, RAW_TICKS, TICK_MESSAGES
from tests.builders import (
    time_at,
    make_df,
    make_message,
    date_at,
    make_payload,
    rate,
    make_tick,
    write_data_dir,
)
from tests.compare import assert_same_rows, collect_rows, run_sql

TRAINING_EXAMPLES_SQL = f"""
    SELECT id, lead(price_usd) OVER in_order > price_usd, lead(event_time) OVER in_order < '2025-03-11',
        event_time >= '2025-03-11'
    FROM ({render_sql("raw_ticks")})
    WHERE price_usd > 0
    WINDOW in_order AS (PARTITION BY coin ORDER BY event_time, id)
    QUALIFY lead(price_usd) OVER in_order <> price_usd
        AND epoch_us(lead(event_time) OVER in_order) - epoch_us(event_time) BETWEEN 1 AND 60000000"""

DAILY_MOVES_SQL = f"""
    SELECT currency_pair, rate_date, 100 * abs(log_return) AS size
    FROM ({render_sql("daily_returns")})
    WHERE log_return IS NOT NULL"""


def spread(values) -> float:
    mean = fmean(values)
    return sum((value - mean) ** 2 for value in values)


def test_next_move_classifier_scores_all_holdout_examples_and_beats_base_rate(
    spark, data_dir
):
    examples = run_sql(data_dir, TRAINING_EXAMPLES_SQL)[1]
    predictions = collect_rows(
        forecasts.next_move_classifier(spark, data_dir), "id", "went_up", "p_up"
    )
    assert_same_rows(
        [row[:2] for row in predictions],
        [(id, went_up) for id, went_up, _, is_holdout in examples if is_holdout],
    )
    assert all(0 <= p_up <= 1 for _, _, p_up in predictions)
    if len(predictions) >= 1_000:
        base_rate = fmean(went_up for _, went_up, is_train, _ in examples if is_train)
        brier_score = fmean((p_up - went_up) ** 2 for _, went_up, p_up in predictions)
        assert brier_score <= 0.97 * fmean(
            (base_rate - went_up) ** 2 for _, went_up, _ in predictions
        )


def test_next_move_score_does_not_depend_on_future_prices(spark):
    rng = Random(5)
    prices = [100 + rng.randrange(1_000) / 1_000 for _ in range(120)]

    def score_last_example(next_price: float, cutoff: int = 800) -> float:
        ticks_df = make_df(
            spark,
            RAW_TICKS,
            [
                make_tick(id, 10 * id, price)
                for id, price in enumerate([*prices, next_price])
            ],
        )
        return (
            score_next_moves(ticks_df, time_at(cutoff)).filter("id = 119").first().p_up
        )

    assert score_last_example(1) == pytest.approx(score_last_example(500))
    assert score_last_example(1, cutoff=0) == 0.5


def test_move_forecast_covers_all_holdout_moves_and_beats_median(spark, data_dir):
    moves = run_sql(data_dir, DAILY_MOVES_SQL)[1]
    predictions = collect_rows(forecasts.rate_move_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in predictions],
        [move for move in moves if move[1] >= RATE_CUTOFF],
    )
    assert all(0 <= forecast < math.inf for *_, forecast in predictions)
    if len(predictions) >= 1_000:
        median_move = median(size for _, day, size in moves if day < RATE_CUTOFF)
        mae = fmean(abs(forecast - size) for *_, size, forecast in predictions)
        assert mae <= 0.95 * fmean(
            abs(median_move - size) for *_, size, _ in predictions
        )


def test_move_forecast_has_no_target_leakage(spark):
    def forecast_last_move(last_rate: float, cutoff: int) -> float:
        values = [10 + day**2 % 7 for day in range(20)] + [last_rate]
        rates_df = make_df(
            spark,
            RATES,
            [rate(day, "A/B", date_at(day), value) for day, value in enumerate(values)],
        )
        return (
            forecast_moves(rates_df, date_at(cutoff))
            .orderBy("rate_date")
            .tail(1)[0]
            .predicted_move
        )

    assert forecast_last_move(1, cutoff=15) == pytest.approx(
        forecast_last_move(500, cutoff=15)
    )
    assert forecast_last_move(1, cutoff=2) == pytest.approx(100 * math.log(1.1))
    assert forecast_last_move(1, cutoff=1) == 0


@pytest.mark.parametrize(
    "swings",
    [
        [1, 1, 2, 3, 50, 60, 70, 900, 2_000, 2_100, 30_000, 90_000, 10**6, 10**9],
        [1, 10**9, 10**9 + 1, 10**9 + 2, 10**9 + 50, 10**9 + 51, 10**9 + 900],
        [5, 5, 700, 700],
        [3],
    ],
)
def test_risk_tiers_are_close_to_optimal_clustering(spark, swings):
    rows = [
        rate(
            100 * pair_index + day,
            f"P{pair_index}/USD",
            date_at(day),
            round(1_000 + day % 2 * swing / 10**6, 6),
        )
        for pair_index, swing in enumerate([*swings, 0])
        for day in range(11)
    ]
    short_history_rows = [
        rate(-1 - day, "NEW/USD", date_at(day), day + 1) for day in range(10)
    ]
    assignments = sorted(
        collect_rows(
            assign_risk_tiers(make_df(spark, RATES, rows + short_history_rows)),
            "mean_move",
            "tier",
        )
    )
    log_moves = [math.log(move) for move, _ in assignments]
    tiers = [tier for _, tier in assignments]
    num_tiers = min(4, len(set(swings)))
    assert len(assignments) == len(swings) and len(set(assignments)) == len(set(swings))
    assert tiers == sorted(tiers) and set(tiers) == set(range(1, num_tiers + 1))

    inertia = sum(
        spread([log_move for log_move, label in zip(log_moves, tiers) if label == tier])
        for tier in set(tiers)
    )
    splits = (
        (0, *cuts, len(log_moves))
        for cuts in combinations(range(1, len(log_moves)), num_tiers - 1)
    )
    assert inertia <= 1.25 * min(
        sum(spread(log_moves[start:end]) for start, end in pairwise(split))
        for split in splits
    )


def test_risk_tiers_cover_every_pair_with_enough_moves(spark, data_dir):
    means_sql = f"SELECT currency_pair, avg(size) / 100 FROM ({DAILY_MOVES_SQL}) GROUP BY ALL HAVING count(*) >= 10 AND max(size) > 0"
    assert_same_rows(
        forecasts.pair_risk_clusters(spark, data_dir).drop("tier"),
        run_sql(data_dir, means_sql)[1],
    )


def test_anomaly_thresholds_use_per_coin_history(spark, tmp_path):
    rng = Random(6)
    noise_by_coin = {"CALM": 0.01, "WILD": 3, "NEW": 1}

    def sample_price(coin: str) -> float:
        return round(100 + rng.uniform(-1, 1) * noise_by_coin[coin], 6)

    history_keys = [(step, coin) for step in range(300) for coin in ("CALM", "WILD")]
    history = [
        make_tick(
            id,
            10 * step,
            900 if step == 77 else sample_price(coin),
            coin,
            ingested_at=time_at(10 * step + 1),
        )
        for id, (step, coin) in enumerate(history_keys)
    ]

    messages = [make_message(-1, "ping")]
    for seq, (step, coin) in enumerate(
        (step, coin) for step in range(400, 500) for coin in noise_by_coin
    ):
        if coin == "WILD" and 440 <= step < 460:
            continue
        price = {(420, "CALM"): 102, (420, "WILD"): 102, (499, "NEW"): 300}.get(
            (step, coin), sample_price(coin)
        )
        delay = 400 if (step, coin) == (480, "CALM") else 1
        messages.append(
            make_message(
                seq,
                make_payload(10 * step, price, coin=coin),
                received_at=time_at(10 * step + delay),
            )
        )
    expected = [
        ("CALM", time_at(4_000), "silence"),
        ("WILD", time_at(4_000), "silence"),
        ("CALM", time_at(4_200), "price_move"),
        ("WILD", time_at(4_600), "silence"),
        ("CALM", time_at(4_800), "clock_offset"),
        ("NEW", time_at(4_990), "price_move"),
    ]
    tables = {
        RAW_TICKS: history,
        TICK_MESSAGES: messages,
        LISTED_COINS: [{"coin": coin} for coin in noise_by_coin],
    }
    alerts_df = forecasts.tick_anomaly_model(spark, write_data_dir(tmp_path, tables))
    assert_same_rows(alerts_df.select("coin", "event_time", "kind"), expected)


def test_short_history_affects_thresholds_and_is_baseline_for_first_live_tick(
    spark, tmp_path
):
    prices = [("WILD", 100 + step % 2 * 4) for step in range(300)]
    prices += [("CALM", 100 + step % 2 / 100) for step in range(40)]
    history = [
        make_tick(id, 10 * id, price, coin, ingested_at=time_at(10 * id))
        for id, (coin, price) in enumerate(prices)
    ]
    messages = [
        make_message(3_400, make_payload(3_400, 102, coin="CALM")),
        make_message(3_410, make_payload(3_410, 100, coin="CALM")),
    ]
    tables = {
        RAW_TICKS: history,
        TICK_MESSAGES: messages,
        LISTED_COINS: [{"coin": "CALM"}],
    }
    alerts_df = forecasts.tick_anomaly_model(spark, write_data_dir(tmp_path, tables))
    assert collect_rows(alerts_df, "seq", "kind") == [(3_400, "price_move")]
