"""Tests for the column expression helpers."""

import json
import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

from pyspark.sql.functions import col, lit

from quoteloom.functions import json_text, numbers, text, times
from quoteloom.tables import Table
from tests.builders import (
    INF,
    NAN,
    make_single_column_df,
    exact,
    make_df,
    round_to_decimal,
)
from tests.compare import assert_same_rows, collect_rows


def assert_maps_values(spark, data_type: str, column_fn, expected: dict) -> None:
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    assert_same_rows(
        make_single_column_df(spark, data_type, expected).select(
            "value", column_fn(col("value"))
        ),
        expected.items(),
    )


def test_parse_timestamp_accepts_only_supported_iso_formats(spark):
    invalid_inputs = [
        *(
            "junk",
            "",
            "2024",
            "08:00:00",
            "2024-1-5",
            "2024-02-30",
            "0000-01-01",
            "2024-01-15Z",
            " 2024-01-15",
        ),
        *(
            f"2024-01-15T{time}"
            for time in ("08:00", "24:00:00", "08:00:60", "08:00:00.", "08:00:00\n")
        ),
        "2024-01-15T08:00:00+0200",
        "2024-01-15T08:00:00+xx:yy",
    ]
    valid_cases = {
        "2024-01-15": datetime(2024, 1, 15),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-15T08:00:00.5Z": datetime(2024, 1, 15, 8, 0, 0, 500_000),
        "2024-01-15T08:00:00.1234569+02:00": datetime(2024, 1, 15, 6, 0, 0, 123_456),
        "2024-01-15T08:00:00-23:59": datetime(2024, 1, 16, 7, 59),
    }
    assert_maps_values(
        spark,
        "string",
        times.parse_timestamp,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_inputs = [
        "2025-02-29",
        "2025-3-1",
        "2025-03",
        "2025-03-01 ",
        "2025-03-01T00:00:00",
        None,
    ]
    assert_maps_values(
        spark,
        "string",
        times.parse_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_time_functions_use_utc_across_dst_and_before_epoch(spark):
    timestamps = [datetime(2025, 3, 9, hour, 30, 0, 7) for hour in range(8)] + [
        datetime(1969, 12, 31, 23, 59, 59, 1)
    ]
    result_df = make_single_column_df(spark, "timestamp", timestamps).select(
        times.to_utc_ntz("value"),
        times.from_utc_ntz(times.to_utc_ntz("value")),
        times.utc_date("value"),
        times.format_iso_timestamp("value"),
        times.floor_time("value", times.HOUR),
        times.ceil_time("value", times.HOUR),
    )
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    expected = [
        (ts, ts, ts.date(), ts.isoformat(), hour, hour + times.HOUR)
        for ts, hour in zip(timestamps, hours)
    ]
    assert_same_rows(result_df, expected)


def test_naive_datetime_is_treated_as_utc():
    assert times.to_utc(datetime(2025, 1, 1)) == times.to_utc(
        datetime.fromisoformat("2025-01-01T02:00+02:00")
    )
    assert times.to_utc(datetime(2025, 1, 1)).tzinfo is UTC


def test_parse_number_accepts_only_decimal_strings(spark):
    invalid_inputs = [
        "",
        ".",
        "1d",
        "0x1p3",
        "1_000",
        "1,5",
        "NaN",
        "Infinity",
        "\t1",
        "١",
        "1e",
    ]
    valid_cases = {" 1.5 ": 1.5, "+.5": 0.5, "3.": 3.0, "-2E2": -200.0}
    assert_maps_values(
        spark,
        "string",
        numbers.parse_number,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_decimal_rounds_without_floating_point_error(spark):
    expected = {
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "0.000000499999999999999999999": Decimal(0),
        "999999999999.9999994": Decimal("999999999999.999999"),
        "999999999999.9999995": None,
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
        "1e999999999": None,
    }
    assert_maps_values(
        spark,
        "string",
        lambda value: numbers.parse_decimal(value, numbers.PRICE),
        expected,
    )


def test_ratio_rounding_matches_exact_arithmetic(spark):
    rng = Random(1)
    old_values = [
        Decimal(rng.choice([64, 128, 160, 200, 400, 1_000])) / 100 for _ in range(2_000)
    ]
    pairs = [
        (old + Decimal(rng.randint(-9_999, 9_999)).scaleb(-6), old)
        for old in old_values
    ]
    table = Table("pairs", ("new decimal(18,6)", "old decimal(18,6)"))
    new, old = col("new"), col("old")
    result_df = make_df(
        spark, table, ({"new": new, "old": old} for new, old in pairs)
    ).select(
        numbers.percent_deviation(new, old),
        numbers.percent_change(new.cast("double"), old.cast("double")).cast(
            numbers.PERCENT
        ),
        numbers.to_price(
            numbers.snap_quotient_to_decimal(new.cast("double") / old.cast("double"))
        ),
    )
    ratios = [Fraction(new) / Fraction(old) for new, old in pairs]
    assert sum((ratio * 10**6).denominator == 2 for ratio in ratios) > 100
    assert_same_rows(
        result_df,
        [
            (round_to_decimal(100 * ratio - 100, 4),) * 2
            + (round_to_decimal(ratio, 6),)
            for ratio in ratios
        ],
    )


def test_to_price_preserves_precision_of_large_values(spark):
    expected = {
        1e9: exact(10**9),
        999_999_999_999.5: exact("999999999999.5"),
        61_646.0000005: exact("61646.000001"),
    }
    assert_maps_values(
        spark, "double", numbers.to_price, expected | dict.fromkeys([1e12, INF, NAN])
    )


def test_to_price_rounds_down_just_below_midpoint_at_any_magnitude(spark):
    expected = {
        1.0000004999999998: exact(1),
        1.0000005: exact("1.000001"),
        20_000.000000499997: exact(20_000),
    }
    assert_maps_values(spark, "double", numbers.to_price, expected)


def test_quotient_at_exact_midpoint_rounds_up_at_any_magnitude(spark):
    midpoints = [
        Decimal(integer_part) + Decimal("0.0000005")
        for magnitude in (1, 10**4, 10**7)
        for integer_part in range(magnitude, magnitude + 200)
    ]
    expected = {
        float(midpoint * Decimal("1.1")): midpoint + Decimal("0.0000005")
        for midpoint in midpoints
    }
    expected |= dict.fromkeys([None, INF])
    assert_maps_values(
        spark,
        "double",
        lambda value: numbers.to_price(numbers.snap_quotient_to_decimal(value / 1.1)),
        expected,
    )


def test_mean_price_avoids_double_rounding(spark):
    below_midpoint = numbers.mean_price(
        lit(Decimal("0.499999")), lit(1_000_000).cast("long")
    )
    at_midpoint = numbers.mean_price(lit(Decimal("0.000001")), lit(2).cast("long"))
    assert collect_rows(spark.range(1).select(below_midpoint, at_midpoint)) == [
        (Decimal(0), Decimal("0.000001"))
    ]


def test_mean_abs_ignores_non_finite_values_and_returns_zero_for_empty_input(spark):
    values_df = make_single_column_df(spark, "double", [-2.0, 4.0, None, NAN, INF])
    assert values_df.agg(numbers.mean_abs(col("value"))).first()[0] == 3.0
    assert values_df.limit(0).agg(numbers.mean_abs(col("value"))).first()[0] == 0.0


def test_display_formatting_rounds_half_to_even(spark):
    money_cases = {
        exact("1234.565"): "$1,234.56",
        exact("2.675"): "$2.68",
        exact(-1): "$-1.00",
        None: "n/a",
    }
    assert_maps_values(spark, "decimal(18,6)", text.money_text, money_cases)
    assert_maps_values(spark, "double", text.money_text, {2.665: "$2.66"})
    percent_cases = {
        exact("1234.125"): "1234.12%",
        exact("-0.001"): "-0.00%",
        None: "n/a",
    }
    assert_maps_values(spark, "decimal(10,4)", text.percent_text, percent_cases)


def test_json_parsing_is_as_strict_as_python_json(spark):
    # Fuzz the parser with random mutations of a valid synthetic message.
    valid_json = '{"a": 12.5, "n": {"x": [1, null, "}"], "y": NaN}, "b": "t\\"u", "z": [{}, true]}'
    rng = Random(2)
    payloads = {
        valid_json + suffix
        for suffix in ("", f" {valid_json}", f",{valid_json}", "]", ",null")
    } | {f"[{valid_json}]", "{'a': 1}", "{}"}
    payloads |= {
        valid_json + suffix
        for suffix in (",{}]} junk", ",null]}", ',null],"x":[1', '],"values":[{}')
    }
    while len(payloads) < 4_000:
        position = rng.randrange(len(valid_json) + 1)
        inserted_text = rng.choice(["", *'{}[]",: \n0.e-x\\'])
        num_removed = rng.choice([0, 1, 2, 7, 99])
        payloads.add(
            valid_json[:position] + inserted_text + valid_json[position + num_removed :]
        )

    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return dict(pairs)

    def build_expected_row(payload: str) -> tuple:
        try:
            value = json.loads(payload, object_pairs_hook=reject_duplicate_keys)
            a, b = value.get("a"), value.get("b")
        except (ValueError, AttributeError):
            return payload, False, None, None
        is_number = type(a) in (int, float) and math.isfinite(a)
        return (
            payload,
            True,
            float(a) if is_number else None,
            b if isinstance(b, str) else None,
        )

    parsed_df = json_text.with_json_object(
        make_single_column_df(spark, "string", payloads),
        "value",
        "doc",
        ["a", "b", "n"],
    )
    doc = col("doc")
    result_df = parsed_df.select(
        "value",
        doc.isNotNull(),
        json_text.json_number(doc["a"]),
        json_text.json_string(doc["b"]),
    )
    assert_same_rows(result_df, map(build_expected_row, payloads))
