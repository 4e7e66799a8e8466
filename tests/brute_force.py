"""Reference implementations of the sequential algorithms, in plain loops and exact arithmetic, to verify Spark jobs."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from fractions import Fraction

from tests.builders import round_to_decimal

MINUTE = timedelta(minutes=1)


def group_by(rows: Iterable[dict], key: Callable[[dict], object]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_coin(ticks: Iterable[dict], *order_by: str) -> Iterable[list[dict]]:
    sorted_ticks = sorted(ticks, key=lambda tick: [tick[name] for name in order_by])
    return group_by(sorted_ticks, lambda tick: tick["coin"]).values()


def filter_positive_prices(ticks: Iterable[dict]) -> list[dict]:
    return [tick for tick in ticks if tick["price_usd"] > 0]


def live_means(ticks: list[dict], window: timedelta = MINUTE) -> list[tuple]:
    """Return each tick's id and rolling mean, using a queue that evicts expired ticks only from the front."""
    means = []
    for series in group_by_coin(ticks, "id"):
        start = 0
        for end, tick in enumerate(series, start=1):
            while series[start]["event_time"] < tick["event_time"] - window:
                start += 1
            total = sum(
                Fraction(window_tick["price_usd"]) for window_tick in series[start:end]
            )
            means.append(
                (
                    tick["id"],
                    (
                        round_to_decimal(total / (end - start), 6)
                        if end - start > 1
                        else None
                    ),
                )
            )
    return means


def jump_alerts(ticks: list[dict], cooldown: timedelta) -> list[tuple]:
    alerts = []
    for previous, *remaining in group_by_coin(filter_positive_prices(ticks), "id"):
        last_alert_time = None
        for tick in remaining:
            time = tick["event_time"]
            if time > previous["event_time"]:
                jump_pct = 100 * (
                    Fraction(tick["price_usd"]) / Fraction(previous["price_usd"]) - 1
                )
                if abs(jump_pct) >= 1 and (
                    last_alert_time is None or time - last_alert_time >= cooldown
                ):
                    last_alert_time = time
                    alerts.append(
                        (
                            tick["id"],
                            tick["coin"],
                            time,
                            tick["price_usd"],
                            previous["price_usd"],
                            float(jump_pct),
                        )
                    )
                previous = tick
    return alerts


def ewma(ticks: list[dict], half_life: timedelta = MINUTE) -> list[tuple]:
    smoothed = []
    for series in group_by_coin(filter_positive_prices(ticks), "event_time", "id"):
        value = float(series[0]["price_usd"])
        time = series[0]["event_time"]
        for tick in series:
            weight = 0.5 ** ((tick["event_time"] - time) / half_life)
            value = weight * value + (1 - weight) * float(tick["price_usd"])
            time = tick["event_time"]
            smoothed.append((tick["id"], value))
    return smoothed


def spike_free_prices(ticks: list[dict]) -> list[tuple]:
    def coin_and_hour(tick: dict) -> tuple:
        return tick["coin"], tick["event_time"].replace(
            minute=0, second=0, microsecond=0
        )

    hourly_groups = group_by(filter_positive_prices(ticks), coin_and_hour)
    results = []
    for key, hour_ticks in hourly_groups.items():
        inliers, clip_rounds = [Fraction(tick["price_usd"]) for tick in hour_ticks], -1
        size = None
        while len(inliers) != size:
            size, clip_rounds, mean = (
                len(inliers),
                clip_rounds + 1,
                sum(inliers) / len(inliers),
            )
            sum_of_squares = sum((price - mean) ** 2 for price in inliers)
            inliers = [
                price
                for price in inliers
                if (price - mean) ** 2 * (size - 1) <= 16 * sum_of_squares
            ]
        price_stats = (
            round_to_decimal(price, 6) for price in (min(inliers), max(inliers), mean)
        )
        results.append((*key, len(hour_ticks), size, clip_rounds, *price_stats))
    return results


def get_conversion_edges(rates: list[dict]) -> list[dict]:
    non_null_rows = (
        row
        for row in rates
        if None not in (row["rate"], row["rate_date"], row["base"], row["quote"])
    )
    return [
        row for row in non_null_rows if row["rate"] > 0 and row["base"] != row["quote"]
    ]


def usd_paths(rates: list[dict]) -> list[tuple]:
    def recency_key(row: dict) -> tuple:
        return (
            row["rate_date"],
            row.get("transformed_at") is not None,
            row.get("transformed_at"),
            row["id"],
        )

    direct_rates = {
        (row["base"], row["quote"]): float(row["rate"])
        for row in sorted(get_conversion_edges(rates), key=recency_key)
    }
    edge_rates = {
        (quote, base): 1 / value for (base, quote), value in direct_rates.items()
    } | direct_rates
    paths = {"USD": (0, None, 1.0)}
    for hops in range(len(edge_rates)):
        for (symbol, via), value in sorted(edge_rates.items()):
            if symbol not in paths and via in paths and paths[via][0] == hops:
                paths[symbol] = (hops + 1, via, value * paths[via][2])
    return [
        (symbol, *paths.get(symbol, (None, None, None)))
        for symbol in {symbol for symbol, _ in edge_rates}
    ]


def convertible_groups(rates: list[dict]) -> list[tuple]:
    members = []
    for day, edges in group_by(
        get_conversion_edges(rates), lambda row: row["rate_date"]
    ).items():
        groups: list[set] = []
        for endpoints in ({edge["base"], edge["quote"]} for edge in edges):
            merged = endpoints.union(*(group for group in groups if group & endpoints))
            groups = [group for group in groups if not group & endpoints] + [merged]
        members += [
            (day, symbol, min(group), len(group), "USD" in group)
            for group in groups
            for symbol in group
        ]
    return members


def load_day(
    table: list[dict], incoming: list[dict], run_date: date
) -> tuple[list[dict], list[dict]]:
    """Return the rates table after one daily load, and the rows that the load inserted."""
    previous_day_rows = (
        row for row in table if row["rate_date"] == run_date - timedelta(days=1)
    )
    previous_by_pair = group_by(previous_day_rows, lambda row: row["currency_pair"])
    inserted = []
    for row in (row for row in incoming if row["snapshot_date"] == run_date):
        value = Fraction(f"{row['rate']:.15g}")
        for previous_row in previous_by_pair[row["currency_pair"]] or [{"rate": None}]:
            prev_rate = (
                previous_row["rate"] if (previous_row["rate"] or 0) > 0 else None
            )
            pct_change = prev_rate and round_to_decimal(
                100 * (value / Fraction(prev_rate) - 1), 4
            )
            if round_to_decimal(value, 6) < 10**12 and abs(pct_change or 0) < 10**6:
                inserted.append(
                    {
                        **row,
                        "rate": round_to_decimal(value, 6),
                        "prev_rate": prev_rate,
                        "pct_change": pct_change,
                    }
                )
    return [row for row in table if row["rate_date"] != run_date] + inserted, inserted
