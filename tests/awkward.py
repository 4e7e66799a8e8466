"""Generate a small dataset with many edge cases. All data, including the corrupted text, is synthetic.

Timestamps fall on a five-second grid, plus or minus a microsecond, so ties and boundary values are common. Prices
are round numbers, so rounding ties are common too. The data is skewed toward one coin, pair, timestamp and payload.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from random import Random

from quoteloom import tables
from tests.builders import (
    ABSENT,
    INF,
    NAN,
    make_crypto_document,
    make_forex_document,
    make_formula,
    make_json,
    rate,
)

# The last two symbols sort differently by code point than by UTF-16 code unit.
COIN_BASE_PRICES = {
    "BTC": 60_000_000_000,
    "ETH": 2_000_000,
    "TINY": 8,
    "btc": 1_280_000,
    "Ｂ": 500_000,
    "\U0001d505": 640,
}
LISTED_COIN_SYMBOLS = ["BTC", "ETH", "TINY", "\U0001d505"]
FEEDS = {
    1: (["USD", "GBP", "JPY"], ["BTC", "ETH"]),
    2: (["CHF", "CAD", "NOK"], ["SOL"]),
    3: (["SEK"], ['A"B']),
}
BUSY_TIMES = [
    datetime(2025, 3, 10, 23, 55),
    datetime(2025, 3, 12, 7, 53),
    datetime(2025, 3, 12, 8, 57),
    datetime(2025, 3, 12, 10, 57),
    datetime(2025, 3, 12, 11, 52),
]
VALID_AMOUNTS = [0.8, 1, 1.0000005, 1.25, 2.000001, 2, "1.6", " 160.5 ", "1.28e0", "+4"]
EDGE_CASE_AMOUNTS = [
    None,
    0,
    -1,
    NAN,
    INF,
    "NaN",
    "",
    "n/a",
    "1,5",
    True,
    [1],
    4e-7,
    50_000,
    1e13,
    "1e999",
]


def generate_edge_case_tables(seed: int) -> dict[tables.Table, list[dict]]:
    random = Random(seed)
    raw_ticks = _generate_raw_ticks(random)
    symbols = [
        {"symbol": symbol, "source": source, "feed_id": feed_id}
        for feed_id, symbol_lists in FEEDS.items()
        for source, source_symbols in zip(
            ("frankfurter", "coinbase"), symbol_lists, strict=True
        )
        for symbol in source_symbols
    ]
    rows_by_table = {
        tables.LISTED_COINS: [{"coin": coin} for coin in LISTED_COIN_SYMBOLS],
        tables.FEED_SYMBOLS: symbols,
        tables.CROSS_FORMULAS: [
            make_formula("GBP/USD"),
            make_formula("USD/JPY"),
            make_formula("GBP/JPY"),
        ]
        + [
            make_formula("CHF/CAD", 2),
            make_formula("CHF/NOK", 2),
            make_formula("SEK/SEK", 3),
        ],
        tables.FOREX_RESPONSES: _generate_forex_responses(random),
        tables.SPOT_RESPONSES: _generate_spot_responses(random),
        tables.RAW_SNAPSHOTS: _generate_documents(random),
        tables.TICK_MESSAGES: _generate_messages(random, raw_ticks),
        tables.RATE_IMPORTS: _generate_rate_imports(random),
        tables.RAW_TICKS: raw_ticks,
        tables.PROCESSED_TICKS: _generate_processed_ticks(random, raw_ticks),
        tables.RATES: _generate_rates(random),
    }
    return {
        table: random.sample(rows, len(rows)) for table, rows in rows_by_table.items()
    }


def _maybe_edge_case(
    random: Random, default, edge_cases: list, probability: float = 0.1
):
    return random.choice(edge_cases) if random.random() < probability else default


def _random_amount(random: Random):
    return _maybe_edge_case(
        random, random.choice(VALID_AMOUNTS), EDGE_CASE_AMOUNTS, 0.15
    )


def _maybe_corrupt(random: Random, text: str) -> str:
    variants = [
        text[:-1],
        text[: len(text) // 2],
        text + "}",
        f"[{text}]",
        f" {text}\n",
        "",
        "null",
    ]
    return _maybe_edge_case(random, text, variants)


def _add_random_delay(
    random: Random, time: datetime | None, delay_seconds: list
) -> datetime | None:
    delay = random.choice(delay_seconds)
    return None if delay is None or time is None else time + timedelta(seconds=delay)


def _generate_raw_ticks(random: Random) -> list[dict]:
    arrivals = []
    for coin, base_price in COIN_BASE_PRICES.items():
        for time in random.sample(BUSY_TIMES, 5 if coin == "BTC" else 3):
            micros = base_price
            for _ in range(60 if coin == "BTC" else 35):
                time += timedelta(
                    seconds=_maybe_edge_case(
                        random, random.choice([0, 5, 10, 15]), [60, 120, 125], 0.05
                    )
                )
                nearby_prices = [
                    base_price,
                    base_price + 1,
                    base_price - 1,
                    base_price * 101 // 100,
                    base_price * 99 // 100,
                ]
                micros = _maybe_edge_case(random, micros, nearby_prices, 0.3)
                price = Decimal(
                    _maybe_edge_case(
                        random, micros, [0, micros * 3, micros * 50, micros * -9], 0.05
                    )
                ).scaleb(-6)
                event_time = time + timedelta(
                    microseconds=_maybe_edge_case(random, 0, [-1, 1])
                )
                arrival_time = time + timedelta(
                    seconds=_maybe_edge_case(random, 0, [20, 90, 4000, -200])
                )
                pair = _maybe_edge_case(random, f"{coin}/USD", [f"{coin}-USD"], 0.03)
                arrivals.append(
                    (
                        arrival_time,
                        {
                            "coin": coin,
                            "pair": pair,
                            "price_usd": price,
                            "event_time": event_time,
                        },
                    )
                )
    arrivals += [arrivals[30]] * 40 + random.sample(arrivals, 30)
    arrivals.append(
        (
            arrivals[70][0],
            {**arrivals[70][1], "price_usd": Decimal("999999999999.999999")},
        )
    )
    delays = [0, 0, 5, 5, 0.000001, -5, 120, None]
    return [
        {
            **tick,
            "id": 3 * index - 100,
            "source": "test",
            "ingested_at": _add_random_delay(random, arrival_time, delays),
        }
        for index, (arrival_time, tick) in enumerate(
            sorted(arrivals, key=lambda entry: entry[0])
        )
    ]


def _generate_processed_ticks(random: Random, raw_ticks: list[dict]) -> list[dict]:
    ticks = [
        tick for tick in raw_ticks for _ in range(_maybe_edge_case(random, 1, [0, 2]))
    ]
    ticks += [{**tick, "pair": "ONLY/HERE"} for tick in random.sample(raw_ticks, 5)]
    delays = [0, 5, 10, 10.000001, 300, 300.000001, -0.000001, -20, None]
    return [
        {
            **tick,
            "id": id,
            "processed_at": _add_random_delay(random, tick["ingested_at"], delays),
        }
        for id, tick in zip(
            random.sample(range(10_000), len(ticks)), ticks, strict=True
        )
    ]


def _generate_messages(random: Random, raw_ticks: list[dict]) -> list[dict]:
    messages = []
    for tick in raw_ticks:
        time, coin = tick["event_time"], tick["coin"]
        offset_time = (time + timedelta(hours=5, minutes=30)).isoformat() + "+05:30"
        edge_case_times = [
            offset_time,
            f"{time}Z",
            time.isoformat(),
            str(time.date()),
            "2025-02-30",
            "soon",
            5,
            None,
            ABSENT,
        ]
        text = make_json(
            coin=_maybe_edge_case(random, coin, [f"{coin} ", None, 7, ABSENT], 0.03),
            price_usd=_maybe_edge_case(
                random,
                float(tick["price_usd"]),
                [*EDGE_CASE_AMOUNTS, "12.5", 1e300, ABSENT],
                0.05,
            ),
            pair=_maybe_edge_case(
                random, tick["pair"], ["x" * 21, "é" * 20, None, 1, ABSENT], 0.05
            ),
            timestamp=_maybe_edge_case(
                random, time.isoformat() + "+00:00", edge_case_times, 0.15
            ),
            source=_maybe_edge_case(
                random, "test", ["y" * 51, "y" * 50, None, 3, ABSENT]
            ),
            extra=_maybe_edge_case(
                random, ABSENT, [{"coin": "ETH", "price_usd": [NAN]}]
            ),
        )
        key = _maybe_edge_case(random, coin, [None, "rare"], 0.015)
        payload = _maybe_edge_case(
            random, _maybe_corrupt(random, text), [None, "ping", "ping", "ping"]
        )
        received_at = tick["ingested_at"] or time
        messages.append(
            {
                "seq": tick["id"],
                "msg_key": key,
                "payload": payload,
                "received_at": received_at,
            }
        )
    return messages


def _generate_rates(random: Random) -> list[dict]:
    pairs = ["EUR/USD"] * 4 + [
        "EUR/GBP",
        "EUR/JPY",
        "EUR/CHF",
        "EUR/CAD",
        "EUR/SEK",
        "GBP/USD",
        "eur/usd",
    ]
    pairs += ["BTC/USD", "BTC/USD", "ETH/USD", "USD/GBP", "X/X", "Ｂ/\U0001d505"]
    chain = ["CAD", *(f"T{i}" for i in range(12))]
    days = [
        date(2025, 1, 31),
        *(date(2025, 2, day) for day in (9, 10, 11, 14, 19, 20, 28)),
    ]
    days += [date(2025, 3, day) for day in (2, 3, 7, 10, 11, 12)]
    pair_days = [(pair, day) for pair in pairs for day in days if random.random() < 0.9]
    pair_days += [(f"{base}/{quote}", days[-3]) for base, quote in pairwise(chain)] + [
        ("BTC/USD", days[-1])
    ] * 5
    rows = []
    for id, (pair, day) in zip(
        random.sample(range(5_000), len(pair_days)), pair_days, strict=True
    ):
        loaded_at = datetime(day.year, day.month, day.day, 8)
        row = rate(
            id,
            pair,
            day,
            _maybe_edge_case(
                random,
                random.choice([0.8, 1, 1.001, 1.25, 1.6, 2, 2.000001, 2.665]),
                [0, -1, 0.000001, 90_000],
            ),
            prev_rate=_maybe_edge_case(
                random, random.choice([0.8, 1.0, 2.0]), [NAN, NAN, INF, 0.0, -1.0], 0.3
            ),
            pct_change=_maybe_edge_case(
                random,
                random.choice([0.0, 25.0, 25.01, -20.0, 0.1]),
                [NAN, NAN, -INF],
                0.3,
            ),
            source=(
                "coinbase"
                if pair[:3] in COIN_BASE_PRICES
                else random.choice(["frankfurter"] * 4 + ["manual"])
            ),
            ingested_at=_add_random_delay(random, loaded_at, [0, 0, 5, 300, -120]),
            transformed_at=_add_random_delay(
                random, loaded_at, [0, 0, 60, -60, 2 * 86_400]
            ),
        )
        row_with_nulls = {
            name: _maybe_edge_case(random, value, [None], 0.02)
            for name, value in row.items()
            if name != "id"
        }
        rows.append({**row_with_nulls, "id": id})
    return rows


def _generate_documents(random: Random) -> list[dict]:
    documents = []
    for feed_id, (currencies, coins) in {**FEEDS, 9: (["PLN"], ["ZZZ"])}.items():
        for day in (
            date(2025, 3, day_of_month) for day_of_month in (12, 13, 14, 16, 17)
        ):
            edge_case_dates = [
                str(day + timedelta(days=offset)) for offset in (-1, -1, -2, 1, 2)
            ] + [ABSENT, None, "latest"]
            forex_rates = {
                name: _random_amount(random) for name in [*currencies, f"x{feed_id}"]
            }
            ingested_at = _maybe_edge_case(
                random, f"{day}T08:00:00.5", [ABSENT, "never"]
            )
            rates = _maybe_edge_case(random, forex_rates, [None, {}, ABSENT, [1]])
            rate_date = _maybe_edge_case(random, str(day), edge_case_dates, 0.4)
            amounts = {name: _random_amount(random) for name in coins}
            daily_docs = [
                make_forex_document(day, rates, feed_id, date=rate_date),
                make_crypto_document(
                    day, amounts, feed_id, _ingested_at=ingested_at, date="2001-01-01"
                ),
            ]
            documents += [
                {**doc, "body": _maybe_corrupt(random, doc["body"])}
                for doc in daily_docs
                if random.random() < 0.93
            ]
    return documents


def _generate_responses(random: Random, requests: list[tuple[dict, str]]) -> list[dict]:
    rows = []
    for id, (request, body) in zip(
        random.sample(range(9_000), len(requests)), requests, strict=True
    ):
        status = _maybe_edge_case(random, 200, [None, 399, 400, 503])
        text = None if status is None else _maybe_corrupt(random, body)
        rows += [
            {**request, "response_id": id, "http_status": status, "body": text}
        ] * _maybe_edge_case(random, 1, [2, 9])
    return rows


def _get_fetch_times() -> list[datetime]:
    midnight = datetime(2025, 3, 13)
    return [
        midnight + timedelta(hours=hours) for hours in (0, 8, 8, 23.9999999, 24, 32)
    ]


def _generate_forex_responses(random: Random) -> list[dict]:
    requests = []
    for feed_id, (currencies, _) in FEEDS.items():
        for time in _get_fetch_times():
            rates = _maybe_edge_case(
                random,
                {name: _random_amount(random) for name in currencies},
                [None, {}, "none"],
            )
            content = {
                "date": random.choice(["2025-03-12", "2025-03-13"]),
                "rates": rates,
            }
            body = json.dumps(content, indent=feed_id % 2 or None)
            requests.append(({"feed_id": feed_id, "fetched_at": time}, body))
    return _generate_responses(random, requests)


def _generate_spot_responses(random: Random) -> list[dict]:
    daily_requests = [
        {"poller": "daily", "feed_id": feed_id, "coin": coin, "fetched_at": time}
        for feed_id, (_, coins) in FEEDS.items()
        for coin in [*coins, "STRAY"]
        for time in _get_fetch_times()[4 if coin == "SOL" else 0 :]
    ]
    stream_requests = [
        {
            "poller": _maybe_edge_case(random, "stream", ["legacy", "other"]),
            "coin": random.choice(list(COIN_BASE_PRICES)),
            "fetched_at": datetime(2025, 3, 12, 13)
            + timedelta(
                seconds=random.randrange(0, 400, 5),
                microseconds=_maybe_edge_case(random, 0, [1]),
            ),
        }
        for _ in range(250)
    ]
    bodies = (
        make_json(
            data=_maybe_edge_case(
                random, {"amount": _random_amount(random)}, [None, {}, ABSENT]
            )
        )
        for _ in daily_requests + stream_requests
    )
    return _generate_responses(
        random, list(zip(daily_requests + stream_requests, bodies, strict=True))
    )


def _generate_rate_imports(random: Random) -> list[dict]:
    def random_numeric_string() -> str | None:
        edge_cases = [None, "", " ", " NaN ", "inf", "-Infinity", "1,5", "5%", "1.2.3"]
        edge_cases += ["1e13", "999999999999.9999995", "-2", "0"]
        return _maybe_edge_case(
            random,
            random.choice(["1.5", " 2.0000005 ", "+.5", "3.", "1.25E1", "0.0000004"]),
            edge_cases,
            0.15,
        )

    return [
        {
            "line_id": line_id,
            "currency_pair": _maybe_edge_case(
                random,
                random.choice(["EUR/USD", "EUR/GBP", "EUR/CHF"]),
                [None, "é" * 20, "é" * 21],
            ),
            "base": _maybe_edge_case(random, "EUR", [None, "x" * 11], 0.03),
            "quote": "USD",
            "rate": random_numeric_string(),
            "prev_rate": random_numeric_string(),
            "pct_change": random_numeric_string(),
            "rate_date": _maybe_edge_case(
                random,
                f"2025-03-{random.randint(1, 12):02}",
                [None, "", "2025-3-1", "2025-02-30"],
            ),
            "source": _maybe_edge_case(
                random, "frankfurter", [None, "manual", "s" * 51]
            ),
        }
        for line_id in range(300)
    ]
