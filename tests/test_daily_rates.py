"""Tests for the daily batch pipeline: cleaning, day-over-day change and the jobs that load the rates table."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from quoteloom.operators.daily_change import daily_change, unify_rates
from quoteloom.operators.documents import clean_crypto, clean_forex
from quoteloom.operators.grouping import replicate_rows
from quoteloom.operators.rate_history import get_daily_rates
from quoteloom.plans import daily_load, daily_run
from quoteloom.plans.daily_load import (
    REJECTED_RATES,
    MissingSourceError,
    backfill_daily_loads,
    load_day,
    upsert_archive,
)
from quoteloom.plans.drills import InjectedFailureError, FaultInjectingStore
from quoteloom.plans.ingest import land_crypto
from quoteloom.plans.rate_table import bootstrap_rates_table
from quoteloom.queries import daily, steps
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.store import Store
from quoteloom.tables import (
    CROSS_FORMULAS,
    FEED_SYMBOLS,
    FOREX_RESPONSES,
    RATES,
    RAW_SNAPSHOTS,
    SPOT_RESPONSES,
)
from tests.awkward import FEEDS
from tests.builders import (
    ABSENT,
    START_DATE,
    INF,
    NAN,
    START_TIME,
    make_crypto_document,
    exact,
    make_forex_document,
    make_formula,
    formulas,
    make_df,
    date_at,
    rate,
    write_data_dir,
)
from tests.compare import assert_same_rows, collect_rows

EURO_RATES = {"USD": 1.08, "GBP": 0.85, "JPY": 160.5, "TND": None}
COIN_AMOUNTS = {"BTC": "45000.50", "ETH": "2500.00", "SOL": None}
LOADED_COLUMNS = [
    "currency_pair",
    "base",
    "quote",
    "rate",
    "prev_rate",
    "pct_change",
    "rate_date",
    "source",
    "ingested_at",
]


def make_snapshots_df(spark, *rows):
    return make_df(spark, RAW_SNAPSHOTS, rows)


def make_daily_documents(day: date, dated: date | None = None) -> list[dict]:
    return [
        make_forex_document(day, EURO_RATES, date=str(dated or day)),
        make_crypto_document(day, COIN_AMOUNTS),
    ]


def test_clean_forex_keeps_only_finite_positive_rates(spark):
    rates = {
        **EURO_RATES,
        "A": 0,
        "B": -1,
        "C": NAN,
        "D": INF,
        "E": "soon",
        "F": True,
        "G": {},
        "chf": " 9.5e-1 ",
    }
    cleaned_df = clean_forex(
        make_snapshots_df(spark, make_forex_document(START_DATE, rates, base="USD"))
    )
    expected = {"USD": 1.08, "GBP": 0.85, "JPY": 160.5, "chf": 0.95}
    assert_same_rows(
        cleaned_df.select(
            "currency_pair", "base", "quote", "rate", "rate_date", "ingested_at"
        ),
        [
            (f"EUR/{quote}", "EUR", quote, value, START_DATE, START_TIME)
            for quote, value in expected.items()
        ],
    )


def test_clean_forex_uses_document_date_unless_key_is_missing(spark):
    document_dates = [str(date_at(-3)), ABSENT, None, "latest", 20240115]
    rows = [
        make_forex_document(START_DATE, {"USD": 1}, feed_id, date=value)
        for feed_id, value in enumerate(document_dates)
    ]
    assert_same_rows(
        clean_forex(make_snapshots_df(spark, *rows)).select("feed_id", "rate_date"),
        [(0, date_at(-3)), (1, START_DATE)],
    )


def test_clean_crypto_drops_null_amounts_and_always_uses_run_date(spark):
    cleaned_df = clean_crypto(
        make_snapshots_df(
            spark, make_crypto_document(START_DATE, COIN_AMOUNTS, date="2001-01-01")
        )
    )
    expected = [("BTC/USD", 45000.5, START_DATE), ("ETH/USD", 2500.0, START_DATE)]
    assert_same_rows(cleaned_df.select("currency_pair", "rate", "rate_date"), expected)


def test_unify_rates_combines_forex_cross_and_crypto_rates_in_one_schema(spark):
    unified_df = unify_rates(
        make_snapshots_df(spark, *make_daily_documents(START_DATE)), formulas(spark)
    )
    assert Counter(collect_rows(unified_df, "source")) == {
        ("frankfurter",): 3,
        ("frankfurter_derived",): 2,
        ("coinbase",): 2,
    }
    cross_rates_df = unified_df.filter("source = 'frankfurter_derived'").select(
        "currency_pair", F.round("rate", 6)
    )
    assert_same_rows(cross_rates_df, [("GBP/USD", 1.270588), ("USD/JPY", 148.611111)])


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        ([(-1, 1)], [(exact(1), 10.0)]),
        ([(-3, 1), (0, 1)], [(None, None)]),
        ([(-1, 0), (-1, -1)], [(None, None)] * 2),
        ([(-1, 1), (-1, 1)], [(exact(1), 10.0)] * 2),
    ],
)
def test_daily_change_joins_every_row_from_day_before_run_date(
    spark, history, expected
):
    incoming_df = clean_forex(
        make_snapshots_df(
            spark, make_forex_document(START_DATE, {"USD": 1.1}, date=str(date_at(-2)))
        )
    )
    stored_df = make_df(
        spark,
        RATES,
        [
            rate(id, "EUR/USD", date_at(offset), value)
            for id, (offset, value) in enumerate(history)
        ],
    )
    assert_same_rows(
        daily_change(incoming_df, stored_df).select("prev_rate", "pct_change"), expected
    )


def test_forex_document_is_response_body_plus_ingestion_metadata(
    spark, awkward_dir, awkward_rows
):
    snapshots = collect_rows(
        steps.stamp_forex_snapshots(spark, awkward_dir), "feed_id", "body"
    )
    assert snapshots
    for feed_id, body in snapshots:
        document = json.loads(body)
        assert document["_source"] == "frankfurter"
        assert any(
            (row["feed_id"], row["fetched_at"])
            == (feed_id, datetime.fromisoformat(document["_ingested_at"]))
            and body.startswith(
                (row["body"] or "no body").rstrip()[:-1] + ',"_ingested_at"'
            )
            for row in awkward_rows[FOREX_RESPONSES]
        )


def test_crypto_document_contains_exactly_its_feed_coins(spark, awkward_dir):
    snapshots = collect_rows(
        steps.assemble_crypto_snapshots(spark, awkward_dir),
        "feed_id",
        "snapshot_date",
        "body",
    )
    assert snapshots
    for feed_id, snapshot_date, body in snapshots:
        document = json.loads(body)
        assert list(document["rates"]) == FEEDS[feed_id][1]
        assert (
            document["base"],
            document["_source"],
            document["_ingested_at"][:10],
        ) == ("USD", "coinbase", str(snapshot_date))


def test_reingestion_removes_documents_that_are_no_longer_complete(spark, landing):
    response = {
        "poller": "daily",
        "feed_id": 1,
        "coin": "BTC",
        "http_status": 200,
        "body": '{"data": {"amount": "1"}}',
    }
    responses_df = make_df(
        spark,
        SPOT_RESPONSES,
        [{**response, "response_id": 1, "fetched_at": START_TIME}],
    )
    landing.land(
        make_snapshots_df(spark, make_crypto_document(date_at(-1), COIN_AMOUNTS))
    )
    for requested_coins, expected_days in [
        (["BTC"], [date_at(-1), START_DATE]),
        (["BTC", "ETH"], [date_at(-1)]),
    ]:
        symbols = [
            {"symbol": coin, "source": "coinbase", "feed_id": 1}
            for coin in requested_coins
        ]
        land_crypto(landing, responses_df, make_df(spark, FEED_SYMBOLS, symbols))
        assert landing.days("coinbase") == expected_days


@pytest.mark.parametrize(
    ("run_date", "sizes"), [(START_DATE, [7, 7]), (date_at(1), [7, 12])]
)
def test_rerun_overwrites_run_date_but_duplicates_older_rates(
    spark, landing, store, run_date, sizes
):
    landing.land(
        make_snapshots_df(spark, *make_daily_documents(run_date, dated=START_DATE))
    )
    for expected_count in sizes:
        load_day(landing, store, formulas(spark), run_date)
        assert (
            store.read(RATES).select("id").distinct().count()
            == store.read(RATES).count()
            == expected_count
        )


def test_load_assigns_ids_and_timestamps_and_rejects_overflows(spark, landing, store):
    bootstrap_rates_table(
        store,
        make_df(
            spark,
            RATES,
            [
                rate(500, "BTC/USD", date_at(-1), 0.000001),
                rate(9, "OLD/USD", START_DATE, 1),
            ],
        ),
    )
    documents = make_forex_document(
        START_DATE, {"USD": 1e12, "CHF": 1.0000005}
    ), make_crypto_document(START_DATE, {"BTC": 5})
    landing.land(make_snapshots_df(spark, *documents))
    report = load_day(landing, store, formulas(spark), START_DATE, now=START_TIME)
    assert (report.inserted_rows, report.rejected_rows) == (1, 2)
    loaded_df = store.read(RATES, [START_DATE]).select(
        col("id") > 500, "currency_pair", "rate", "transformed_at"
    )
    assert_same_rows(loaded_df, [(True, "EUR/CHF", exact(1.000001), START_TIME)])
    rejected_df = store.read(REJECTED_RATES).select("currency_pair", "reject_reason")
    assert_same_rows(
        rejected_df, [("EUR/USD", "rate_overflow"), ("BTC/USD", "change_overflow")]
    )


def test_missing_source_fails_load_but_empty_sources_clear_partition(
    spark, landing, store
):
    bootstrap_rates_table(
        store, make_df(spark, RATES, [rate(1, "EUR/USD", START_DATE, 1)])
    )
    landing.land(make_snapshots_df(spark, make_forex_document(START_DATE, {})))
    with pytest.raises(MissingSourceError, match="coinbase"):
        load_day(landing, store, formulas(spark), START_DATE)
    assert store.read(RATES).count() == 1
    landing.land(make_snapshots_df(spark, make_crypto_document(START_DATE, {})))
    load_day(landing, store, formulas(spark), START_DATE)
    assert store.read(RATES).count() == 0


def test_rerun_drill_reports_row_counts_per_attempt(spark, tmp_path):
    stored_rates = [
        rate(1, "EUR/USD", date_at(-1), 1),
        rate(2, "BTC/USD", START_DATE, 1, source="coinbase"),
    ]
    documents = [
        make_forex_document(START_DATE, {"USD": 2}, date=str(date_at(-1))),
        make_crypto_document(START_DATE, {"BTC": 2, "ETH": 3}),
    ]
    data_dir = write_data_dir(
        tmp_path, {RATES: stored_rates, RAW_SNAPSHOTS: documents, CROSS_FORMULAS: []}
    )
    expected = [
        ("EUR/USD", date_at(-1), "frankfurter", 1, 1, 2, 4),
        ("BTC/USD", START_DATE, "coinbase", 1, 1, 1, 1),
        ("ETH/USD", START_DATE, "coinbase", 0, 0, 1, 1),
    ]
    assert_same_rows(daily.daily_rates_rerun(spark, data_dir, START_DATE), expected)


def generate_edge_case_backlog(seed: int) -> tuple[list[dict], list[dict], list[date]]:
    """Generate documents, stored rates and run dates.

    Covers a date gap, pairs present in two feeds, documents dated before or
    after their run date, and rate changes large enough to be rejected.
    """
    rng = Random(seed)
    values = [1, 2, 2, 4e-7, 0.00001, 5_000, 1e9, 1e13]
    run_dates = [date_at(offset) for offset in (0, 1, 2, 4, 5)]
    documents = []
    for run_date in run_dates:
        for feed_id in (1, 2):
            document_date = run_date + timedelta(days=rng.choice([0, 0, 0, -1, 1]))
            euro_rates = {
                currency: rng.choice(values)
                for currency in rng.sample(["USD", "GBP", "JPY", "CHF"], 5 - feed_id)
            }
            amounts = {f"C{i}": rng.choice(values) for i in rng.sample(range(16), 12)}
            documents += [
                make_forex_document(
                    run_date, euro_rates, feed_id, date=str(document_date)
                ),
                make_crypto_document(run_date, amounts, feed_id),
            ]
    pairs = ["EUR/USD", "GBP/USD", *(f"C{i}/USD" for i in range(8))]
    stored_rates = [
        rate(
            id,
            rng.choice(pairs),
            date_at(rng.randint(-1, 4)),
            rng.choice([0, 1, 1, 0.00001]),
        )
        for id in range(80)
    ]
    return documents, stored_rates, run_dates


@pytest.mark.parametrize(("seed", "days_per_commit"), [(1, 31), (2, 3)])
def test_backfill_matches_sequential_daily_loads(
    spark, landing, tmp_path, seed, days_per_commit
):
    documents, stored_rates, run_dates = generate_edge_case_backlog(seed)
    landing.land(make_snapshots_df(spark, *documents))
    sequential_store = Store(spark, tmp_path / "stepwise")
    backfill_store = Store(spark, tmp_path / "at_once")
    for store in (sequential_store, backfill_store):
        bootstrap_rates_table(store, make_df(spark, RATES, stored_rates))
    for run_date in run_dates:
        load_day(landing, sequential_store, formulas(spark), run_date)
    backfill_daily_loads(
        landing, backfill_store, formulas(spark), days_per_commit=days_per_commit
    )
    assert_same_rows(
        backfill_store.read(RATES).select(LOADED_COLUMNS),
        collect_rows(sequential_store.read(RATES), *LOADED_COLUMNS),
    )
    assert_same_rows(
        backfill_store.read(REJECTED_RATES),
        collect_rows(sequential_store.read(REJECTED_RATES)),
    )


def test_replicate_rows_distributes_copies_across_partitions(spark):
    replicated_df = replicate_rows(
        spark.range(1, 3, numPartitions=1), when(col("id") == 1, 1).otherwise(100_000)
    )
    assert_same_rows(replicated_df.groupBy("id").count(), [(1, 1), (2, 100_000)])
    assert (
        max(
            count
            for _, count in collect_rows(
                replicated_df.groupBy(spark_partition_id()).count()
            )
        )
        < 30_000
    )


def test_quoted_and_cross_rates_round_as_exact_decimals(spark, landing, store):
    leg_rates = {"USD": 1.10000055, "GBP": 1.1, "JPY": 1.0000004999999998}
    landing.land(
        make_snapshots_df(
            spark,
            make_forex_document(START_DATE, leg_rates),
            make_crypto_document(START_DATE, {"BTC": 1}),
        )
    )
    load_day(landing, store, formulas(spark), START_DATE)
    rates_by_pair = dict(collect_rows(store.read(RATES), "currency_pair", "rate"))
    assert (rates_by_pair["EUR/JPY"], rates_by_pair["GBP/USD"]) == (
        exact(1),
        exact("1.000001"),
    )


def test_later_response_with_trailing_text_does_not_replace_valid_response(
    spark, tmp_path
):
    # The second body is intentionally malformed.
    bodies = ['{"rates":{"USD":1.1}}', '{"rates":{"USD":9.9}},{}]} junk']
    common_fields = {"fetched_at": START_TIME, "feed_id": 1, "http_status": 200}
    responses = [
        {"response_id": id, "body": body, **common_fields}
        for id, body in enumerate(bodies)
    ]
    data_dir = write_data_dir(
        tmp_path, {FOREX_RESPONSES: responses, SPOT_RESPONSES: [], FEED_SYMBOLS: []}
    )
    assert collect_rows(
        daily.snapshot_ingest(spark, data_dir), "amount", "ingested_at"
    ) == [(1.1, START_TIME)]


def test_interrupted_backfill_resumes_without_reloading_days(spark, landing, store):
    landing.land(
        make_snapshots_df(
            spark,
            *(
                make_forex_document(
                    date_at(offset), {"USD": offset + 1}, date=str(START_DATE)
                )
                for offset in range(5)
            ),
        )
    )
    with pytest.raises(InjectedFailureError):
        backfill_daily_loads(
            landing,
            FaultInjectingStore(store, RATES, commits=1),
            formulas(spark),
            START_DATE,
            date_at(3),
            days_per_commit=1,
        )
    (report,) = backfill_daily_loads(
        landing, store, formulas(spark), START_DATE, date_at(3)
    )
    assert report.runs == [date_at(1), date_at(2), date_at(3)]
    assert (
        backfill_daily_loads(landing, store, formulas(spark), START_DATE, date_at(3))
        == []
    )
    assert store.read(RATES).count() == 4
    assert collect_rows(get_daily_rates(store.read(RATES)), "rate") == [(exact(4),)]


def test_catch_up_query_returns_distinct_rows_with_run_date(spark, tmp_path):
    stored_rates = [
        rate(id, "BTC/USD", date_at(-1), value) for id, value in enumerate([1, 1, 4])
    ]
    documents = [
        make_crypto_document(date_at(offset), {"BTC": amount})
        for offset, amount in [(0, 2), (1, 3), (3, 5)]
    ]
    data_dir = write_data_dir(
        tmp_path,
        {
            RATES: stored_rates,
            RAW_SNAPSHOTS: documents,
            CROSS_FORMULAS: [make_formula("GBP/USD")],
        },
    )
    changes = [(0, 2, 1, 100), (0, 2, 4, -50), (1, 3, 2, 50), (3, 5, None, None)]
    expected = [
        (date_at(offset), "BTC/USD", "coinbase", date_at(offset), *map(exact, values))
        for offset, *values in changes
    ]
    assert_same_rows(daily.daily_rates_catch_up(spark, data_dir), expected)


def test_upsert_adds_no_duplicates_and_leaves_other_partitions_untouched(spark, store):
    stored_rates = [
        rate(1, "EUR/USD", date_at(-1), 1),
        rate(2, "EUR/USD", START_DATE, 3),
        rate(3, "EUR/USD", START_DATE, 3),
    ]
    bootstrap_rates_table(store, make_df(spark, RATES, stored_rates))
    original_files = store.read(RATES, [date_at(-1)]).inputFiles()
    for _ in range(2):
        upsert_archive(
            store,
            make_snapshots_df(
                spark, *make_daily_documents(date_at(1), dated=START_DATE)
            ),
            formulas(spark),
        )
        assert store.read(RATES).count() == 8
        merged_df = store.read(RATES, [START_DATE]).filter("currency_pair = 'EUR/USD'")
        assert collect_rows(merged_df, "rate", "prev_rate", "pct_change") == [
            (exact(1.08), 1.0, 8.0)
        ]
    assert store.read(RATES, [date_at(-1)]).inputFiles() == original_files


@pytest.mark.parametrize("failures", [2, 3])
def test_daily_run_retries_only_failed_stage(
    spark, awkward_dir, landing, store, monkeypatch, failures
):
    landing_versions = []

    def flaky_load(landing, store, *args):
        landing_versions.append(landing.store.snapshot().version)
        target_store = (
            FaultInjectingStore(store, RATES)
            if len(landing_versions) <= failures
            else store
        )
        return daily_load.load_day(landing, target_store, *args)

    def run():
        inputs = DataFolder(spark, awkward_dir)
        return daily_run.run_day(
            inputs, landing, store, date(2025, 3, 13), retry_delay=timedelta(0)
        )

    monkeypatch.setattr(daily_run, "load_day", flaky_load)
    if failures > 2:
        pytest.raises(InjectedFailureError, run)
        assert not store.snapshot().has(RATES)
    else:
        report = run()
        assert (2, "coinbase") in collect_rows(report.missing, "feed_id", "source")
        assert (2,) not in collect_rows(report.load.inserted, "feed_id")
        assert_same_rows(
            store.read(RATES).select("id", "rate"),
            collect_rows(report.load.inserted, "id", "rate"),
        )
    assert len(landing_versions) == 3 and len(set(landing_versions)) == 1
