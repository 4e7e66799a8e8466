"""Recovery reuses the ticks stored by the consumer. All test messages, including the malformed ones, are synthetic."""

from datetime import timedelta

import pytest

from quoteloom.operators.messages import validate_ticks
from quoteloom.plans import recovery
from quoteloom.sources.folder import DataFolder
from quoteloom.streaming.consumer import bootstrap_tick_tables, start_consumer
from quoteloom.tables import (
    ENRICHED_TICKS,
    PROCESSED_TICKS,
    RAW_TICKS,
    STORED_RAW_TICKS,
    TICK_MESSAGES,
)
from tests.builders import (
    ABSENT,
    coins,
    append_stream_file,
    exact,
    make_df,
    make_message,
    make_payload,
    make_tick,
)
from tests.compare import assert_same_rows, collect_rows

COMPARED_COLUMNS = ["seq", "action", "old_vwap", "vwap_1min"]


@pytest.fixture
def recover(spark, store, tmp_path):
    """Return a function that consumes ``(seq, payload)`` pairs and then runs recovery."""

    def consume_and_recover(
        messages, listed_coins=None, **options
    ) -> recovery.RecoveryReport:
        append_stream_file(
            tmp_path,
            TICK_MESSAGES,
            [make_message(seq, payload) for seq, payload in messages],
        )
        folder = DataFolder(spark, tmp_path)
        start_consumer(
            folder.arrivals(TICK_MESSAGES), coins(spark), store, **options
        ).awaitTermination()
        return recovery.recover_legacy_ticks(
            store, folder.read(TICK_MESSAGES), listed_coins or coins(spark), **options
        )

    return consume_and_recover


def test_stored_ticks_are_not_reparsed_and_raw_files_are_not_rewritten(
    store, recover, monkeypatch
):
    parsed_seqs = []

    def spy_validate_ticks(messages, *args, **options):
        parsed_seqs.extend(collect_rows(messages, "seq"))
        return validate_ticks(messages, *args, **options)

    monkeypatch.setattr(recovery, "validate_ticks", spy_validate_ticks)
    payloads = [
        make_payload(0, 10),
        make_payload(1, 20, pair="x" * 21),
        make_payload(2, 60, pair=ABSENT),
        make_payload(3, 30),
        None,
        "",
    ]
    report = recover(enumerate(payloads))

    assert report.still_dropped == {"too_long": 1, "malformed": 2}
    expected = [(2, "inserted", None, exact(30)), (3, "restated", exact(20), exact(30))]
    assert_same_rows(report.changes.select(COMPARED_COLUMNS), expected)
    assert sorted(parsed_seqs) == [(1,), (2,), (4,), (5,)]
    assert not any(STORED_RAW_TICKS.name in folder for folder in store.unused_folders())


def test_removed_tick_is_deleted_from_both_tables_and_reported_with_source(
    store, recover
):
    payloads = [
        make_payload(0, 1e13, pair=ABSENT),
        make_payload(1, 5, source="relay"),
        make_payload(500, 7, source=None),
    ]
    assert collect_rows(
        recover(enumerate(payloads)).changes, "seq", "action", "source"
    ) == [(1, "removed", "relay")]
    assert collect_rows(store.read(STORED_RAW_TICKS), "id", "source") == [(2, None)]
    assert collect_rows(store.read(ENRICHED_TICKS), "id") == [(2,)]


def test_legacy_tick_with_future_timestamp_is_not_recovered(recover):
    report = recover(
        enumerate([make_payload(0, 10), make_payload(86_400, 99, pair=ABSENT)]),
        max_ahead=timedelta(minutes=1),
    )
    assert report.changes.isEmpty() and report.still_dropped == {"future_timestamp": 1}


def test_ticks_of_delisted_coin_are_removed(spark, recover):
    report = recover(
        enumerate([make_payload(0, 10), make_payload(1, 5, coin="ETH")]),
        coins(spark).filter("coin = 'BTC'"),
    )
    assert collect_rows(report.changes, "seq", "action") == [(1, "removed")]
    assert report.still_dropped == {"unknown_coin": 1}


def test_stored_and_dropped_messages_with_same_seq_are_each_counted_once(recover):
    same_seq_messages = [
        (1, make_payload(0, 10)),
        (1, make_payload(0, 5, coin="ETH", pair="x" * 21)),
    ]
    report = recover(
        [*same_seq_messages, (2, make_payload(1, 30, pair=ABSENT)), (3, None)]
    )
    assert collect_rows(report.changes, *COMPARED_COLUMNS) == [
        (2, "inserted", None, exact(20))
    ]
    assert report.still_dropped == {"too_long": 1, "malformed": 1}


def test_bootstrapped_tick_without_raw_row_is_not_reported_as_change(
    spark, store, recover
):
    processed_df = make_df(spark, RAW_TICKS, [make_tick(2, 0, 10)]).withColumnRenamed(
        "ingested_at", "processed_at"
    )
    bootstrap_tick_tables(
        store,
        make_df(spark, RAW_TICKS, [make_tick(1, 0, 10)]),
        processed=processed_df.select(PROCESSED_TICKS.columns),
    )
    assert collect_rows(
        recover([(0, make_payload(1, 30, pair=ABSENT))]).changes, *COMPARED_COLUMNS
    ) == [(0, "inserted", None, exact(20))]
