"""Tests for cross-rate rules, views, maintenance and imports on the stored rates."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quoteloom.operators import (
    cross_rates,
    imports,
    rate_history,
    rate_quality,
    rate_views,
)
from quoteloom.operators.documents import clean_forex
from quoteloom.plans.drills import InjectedFailureError, FaultInjectingStore
from quoteloom.plans.imports import REJECTED_IMPORTS, merge_imports
from quoteloom.plans.rate_table import bootstrap_rates_table
from quoteloom.plans.repair import (
    RepairReport,
    compact_rates,
    rebuild_changes,
    repair_rates,
)
from quoteloom.plans.warehouse import MONTHLY_RATES, rebuild_monthly_summary
from quoteloom.tables import RATE_IMPORTS, RATES, RAW_SNAPSHOTS
from tests.builders import (
    START_DATE,
    INF,
    NAN,
    START_TIME,
    time_at,
    make_single_column_df,
    exact,
    make_forex_document,
    formulas,
    make_df,
    date_at,
    rate,
)
from tests.compare import assert_same_rows, collect_rows

# Three days of leg rates. JPY is missing on the last day, and only the middle day has a valid prev_rate.
LEG_RATES_BY_DAY = {
    -4: {"USD": 1.0, "GBP": 0.8, "JPY": 160.0},
    -3: {"USD": 1.2, "GBP": 0.8, "JPY": 150.0},
    0: {"USD": 1.08, "GBP": 0.9},
}


@pytest.fixture
def legs(spark):
    quotes = [
        (day, currency, value)
        for day, values in LEG_RATES_BY_DAY.items()
        for currency, value in values.items()
    ]
    rows = [
        rate(
            id,
            f"EUR/{currency}",
            date_at(day),
            value,
            prev_rate=LEG_RATES_BY_DAY[-4][currency] if day == -3 else NAN,
            ingested_at=time_at(id),
        )
        for id, (day, currency, value) in enumerate(quotes)
    ]
    return make_df(spark, RATES, rows)


def test_document_with_missing_leg_yields_no_cross_rates(spark):
    landed_df = make_df(
        spark,
        RAW_SNAPSHOTS,
        [
            make_forex_document(date_at(day), values)
            for day, values in LEG_RATES_BY_DAY.items()
        ],
    )
    derived_df = cross_rates.derive_cross_rates(clean_forex(landed_df), formulas(spark))
    expected = [
        (date_at(-4), 1.25),
        (date_at(-4), 160.0),
        (date_at(-3), 1.5),
        (date_at(-3), 125.0),
    ]
    assert_same_rows(derived_df.select("rate_date", "rate"), expected)


def test_snapshot_derives_cross_rates_from_legs_with_different_dates(spark, legs):
    snapshot_df = rate_views.rate_snapshot(legs, formulas(spark), limit=2)
    expected = [
        ("GBP/USD", 1.2, None, START_DATE),
        ("USD/JPY", 150 / 1.08, None, START_DATE),
    ]
    assert_same_rows(
        snapshot_df.select("currency_pair", "rate", "pct_change", "rate_date"),
        expected,
        ordered=True,
    )


def test_derived_series_computes_pct_change_from_previous_row(spark, legs, either_size):
    series_df = rate_views.rate_series_or_derived(
        legs, formulas(spark), START_DATE, pair="GBP/USD"
    )
    expected = [(1, 1.25, None, True), (2, 1.5, 20.0, True), (3, 1.2, -20.0, True)]
    assert_same_rows(
        series_df.select("position", "rate", "pct_change", "is_derived"), expected
    )


def test_stale_pair_is_in_latest_rates_but_not_in_latest_date_snapshot(legs):
    assert rate_views.latest_rate_per_pair(legs).count() == 3
    assert collect_rows(rate_views.latest_date_snapshot(legs), "currency_pair") == [
        ("EUR/GBP",),
        ("EUR/USD",),
    ]


def test_repair_is_atomic_and_idempotent(spark, store, legs):
    bootstrap_rates_table(store, legs)
    with pytest.raises(InjectedFailureError):
        repair_rates(FaultInjectingStore(store, RATES), formulas(spark))
    assert_same_rows(store.read(RATES), collect_rows(legs))

    assert repair_rates(store, formulas(spark), now=START_TIME) == RepairReport(
        5, 5, START_DATE
    )
    inserted_df = (
        store.read(RATES)
        .filter("id >= 8")
        .select("currency_pair", "pct_change", "ingested_at", "transformed_at")
    )
    expected = [("GBP/USD", None, 0), ("GBP/USD", 20.0, 3), ("GBP/USD", None, 6)]
    expected += [("USD/JPY", None, 0), ("USD/JPY", -21.875, 3)]
    assert_same_rows(
        inserted_df,
        [
            (pair, pct_change, time_at(usd_leg_id), START_TIME)
            for pair, pct_change, usd_leg_id in expected
        ],
    )

    version = store.snapshot().version
    assert repair_rates(store, formulas(spark)) == RepairReport(0, 0, START_DATE)
    assert store.snapshot().version == version


def test_nan_is_counted_and_cleared_but_null_and_infinity_are_not(spark):
    values = [
        (date_at(-1), NAN, 1.0),
        (START_DATE, NAN, NAN),
        (START_DATE, 2.0, NAN),
        (START_DATE, None, INF),
        (None, NAN, None),
    ]
    rows = [
        rate(id, "A/B", day, 1, prev_rate=prev, pct_change=pct)
        for id, (day, prev, pct) in enumerate(values)
    ]
    rates_df = make_df(spark, RATES, rows)
    assert collect_rows(rate_quality.audit_nan_counts(rates_df)) == [
        (START_DATE, 3, 2, 1, 2, 1)
    ]
    assert collect_rows(
        rate_quality.audit_nan_counts(rates_df.filter("rate_date IS NULL"))
    ) == [(None, 1, 0, 0, 0, 0)]
    expected = [(None, 1.0), (None, None), (2.0, None), (None, INF), (None, None)]
    assert_same_rows(
        rate_quality.repair_nan(rates_df).select("prev_rate", "pct_change"), expected
    )


def test_compaction_keeps_rows_intact_and_is_idempotent(spark, store, awkward_rows):
    rates_df = make_df(spark, RATES, awkward_rows[RATES])
    bootstrap_rates_table(store, rates_df)
    deduplicated_df = compact_rates(store)
    assert (
        deduplicated_df.agg(F.sum("copies")).first()[0]
        == len(awkward_rows[RATES])
        > deduplicated_df.count()
    )
    assert_same_rows(
        store.read(RATES),
        collect_rows(rates_df.join(deduplicated_df, "id", "left_semi")),
    )
    version = store.snapshot().version
    compact_rates(store)
    assert store.snapshot().version == version


def test_import_inserts_missing_and_replaces_invalid_rates_but_keeps_valid_ones(
    spark, store
):
    existing_rows = [
        rate(1, "A/B", START_DATE, 1),
        rate(2, "A/B", START_DATE, 0),
        rate(3, "C/D", START_DATE, None),
        rate(4, "C/D", START_DATE, -1),
    ]
    bootstrap_rates_table(
        store,
        make_df(
            spark, RATES, [*existing_rows, rate(5, "C/D", START_DATE, 0, source=None)]
        ),
    )
    raw_quotes = [
        ("A/B", "7"),
        ("C/D", "6"),
        ("C/D", "8"),
        ("E/F", "9"),
        ("E/F", "1,5"),
    ]
    import_rows = [
        {
            "line_id": line_id,
            "currency_pair": pair,
            "rate": raw_rate,
            "rate_date": str(START_DATE),
            "source": "frankfurter",
        }
        for line_id, (pair, raw_rate) in enumerate(raw_quotes)
    ]
    first_merge_df = merge_imports(store, make_df(spark, RATE_IMPORTS, import_rows))
    assert_same_rows(
        first_merge_df.select("line_id", "action"),
        [(0, "skipped"), (2, "mended"), (3, "inserted")],
    )
    assert collect_rows(store.read(REJECTED_IMPORTS), "rate", "reject_reason") == [
        ("1,5", "bad_number")
    ]
    assert set(
        collect_rows(
            merge_imports(store, make_df(spark, RATE_IMPORTS, import_rows)), "action"
        )
    ) == {("skipped",)}
    expected = [
        ("A/B", 1, False),
        ("A/B", 0, False),
        ("C/D", 0, False),
        ("C/D", 8, True),
        ("E/F", 9, True),
    ]
    assert_same_rows(
        store.read(RATES).select("currency_pair", "rate", col("id") > 5), expected
    )


def test_coerce_numeric_ignores_missing_columns(spark):
    coerced_df = imports.coerce_numeric(
        make_single_column_df(spark, "string", [" 2 ", "-INF", "nAn", "2%"]),
        ["value", "elsewhere"],
    )
    assert_same_rows(coerced_df, [(2.0, 0), (-INF, 0), (None, 0), (None, 1)])


@pytest.mark.parametrize(
    ("kind", "nan", "number"), [("double", NAN, 1.5), ("string", " NAN ", "nano")]
)
def test_nan_becomes_null_in_numeric_and_string_columns(spark, kind, nan, number):
    normalized_df = imports.normalize_nullable_numeric(
        make_single_column_df(spark, kind, [nan, None, number]), ["value"]
    )
    assert_same_rows(normalized_df, [(None,), (None,), (number,)])


def test_rebuilding_a_month_overwrites_only_that_month(spark, store):
    def make_history(value):
        return make_df(
            spark,
            RATES,
            [
                rate(1, "A/B", date(2024, 1, 31), value),
                rate(2, "A/B", date(2024, 2, 29), value),
            ],
        )

    rebuild_monthly_summary(store, make_history(1))
    rebuild_monthly_summary(store, make_history(2), month=date(2024, 2, 10))
    expected = [(date(2024, 1, 1), exact(1)), (date(2024, 2, 1), exact(2))]
    assert_same_rows(
        store.read(MONTHLY_RATES).select("month_start", "close_rate"), expected
    )


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    values = [0.3, 0.3, 0.1, 0.3, 2.1, 0.7]
    rates_df = make_df(
        spark,
        RATES,
        [rate(day, "A/B", date_at(day), value) for day, value in enumerate(values)],
    )
    assert_same_rows(
        rate_history.compute_max_drawdowns(rates_df),
        [("A/B", 200 / 3, date_at(0), date_at(2), date_at(3))],
    )


def test_drift_equal_to_tolerance_is_not_reported(spark):
    quotes = [
        (day, pair, value)
        for day, stored_rate in enumerate([1.1011, 1.101101])
        for pair, value in [
            ("GBP/USD", stored_rate),
            ("EUR/USD", 0.33),
            ("EUR/GBP", 0.3),
        ]
    ]
    rates_df = make_df(
        spark,
        RATES,
        [
            rate(id, pair, date_at(day), value)
            for id, (day, pair, value) in enumerate(quotes)
        ],
    )
    assert collect_rows(
        rate_quality.cross_rate_drift(rates_df, formulas(spark)), "rate_date"
    ) == [(date_at(1),)]


def test_rebuild_changes_uses_latest_positive_rate_of_previous_day(spark, store):
    rows = [
        rate(1, "A/B", date_at(0), 2, transformed_at=time_at(5)),
        rate(2, "A/B", date_at(0), 8),
        rate(3, "A/B", date_at(0), 0, transformed_at=time_at(9)),
        rate(4, "A/B", date_at(1), 3, prev_rate=2.0, pct_change=50.0),
        rate(5, "A/B", date_at(1), -1, prev_rate=NAN),
        rate(6, "A/B", date_at(2), 10**6),
        rate(7, "A/B", date_at(4), 1, prev_rate=9.0),
        rate(8, "A/B", None, 1, pct_change=NAN),
    ]
    bootstrap_rates_table(store, make_df(spark, RATES, rows))
    original_files = store.read(RATES, [date_at(0)]).inputFiles()
    assert (
        rebuild_changes(store),
        rebuild_changes(store),
        store.snapshot().version,
    ) == (4, 0, 2)
    changes_by_id = {4: (2.0, 50.0), 5: (2.0, -150.0), 6: (3.0, None)}
    expected = [(id, *changes_by_id.get(id, (None, None))) for id in range(1, 9)]
    assert_same_rows(
        store.read(RATES).select("id", "prev_rate", "pct_change"), expected
    )
    assert store.read(RATES, [date_at(0)]).inputFiles() == original_files
