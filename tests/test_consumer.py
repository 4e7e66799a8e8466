"""Tests for the streaming pipeline: producer, message validation and consumer."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from quoteloom.operators.messages import validate_ticks
from quoteloom.plans.drills import FaultInjectingStore, run_restart_drill
from quoteloom.plans.recovery import recover_legacy_ticks
from quoteloom.queries import steps
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.stored import StoredTicks
from quoteloom.sources.topic import FolderTopic
from quoteloom.streaming import consumer
from quoteloom.streaming.batches import StagedRows
from quoteloom.streaming.consumer import (
    DROPPED_TICKS,
    bootstrap_tick_tables,
    start_consumer,
)
from quoteloom.streaming.live_board import build_live_board
from quoteloom.streaming.producer import start_producer
from quoteloom.tables import (
    ENRICHED_TICKS,
    RAW_TICKS,
    SPOT_RESPONSES,
    STORED_RAW_TICKS,
    TICK_MESSAGES,
)
from tests.builders import (
    ABSENT,
    INF,
    NAN,
    time_at,
    coins,
    append_stream_file,
    exact,
    make_df,
    make_json,
    make_message,
    make_payload,
    make_tick,
    write_data_dir,
)
from tests.compare import assert_same_rows, collect_rows

# Synthetic invalid payloads by reject reason. Some have two errors, to check which takes precedence.
REJECTED_PAYLOADS = {
    "malformed": [
        None,
        "",
        "ping",
        "5",
        make_payload()[:-1],
        make_payload() + "}",
        f"[{make_payload()}]",
    ],
    "missing_fields": [
        "{}",
        make_payload(pair=ABSENT),
        make_payload(pair=None),
        make_payload(pair=7),
        make_payload(price=-1, coin=ABSENT),
    ],
    "bad_price": [
        make_payload(price=price) for price in (None, "12.5", NAN, INF, -INF, True, [1])
    ],
    "non_positive_price": [
        make_payload(price=0),
        make_payload(price=-0.0),
        make_payload(price=-1, coin="DOGE"),
    ],
    "unknown_coin": [
        make_payload(coin=coin, timestamp="junk")
        for coin in ("DOGE", "btc", "BTC ", "ＢTC", None, ["BTC"])
    ],
    "bad_timestamp": [
        make_payload(timestamp=time)
        for time in ("junk", "2024", "08:00:00", "2024-02-30", 1705305600, None)
    ],
}


@pytest.fixture
def consume(spark, store, tmp_path):
    """Return a function that appends messages with consecutive sequence numbers and runs the consumer to completion."""
    seq_numbers = iter(range(100, 10_000))

    def run(*payloads: str, target_store=store, **options) -> None:
        if payloads:
            append_stream_file(
                tmp_path,
                TICK_MESSAGES,
                [make_message(next(seq_numbers), payload) for payload in payloads],
            )
        stream = DataFolder(spark, tmp_path).arrivals(TICK_MESSAGES)
        start_consumer(stream, coins(spark), target_store, **options).awaitTermination()

    return run


def read_vwaps(store) -> list:
    return [
        vwap
        for (vwap,) in collect_rows(
            store.read(ENRICHED_TICKS).orderBy("id"), "vwap_1min"
        )
    ]


def make_response(
    id: int, amount, poller: str = "stream", status: int | None = 200
) -> dict:
    request = {
        "response_id": id,
        "fetched_at": time_at(id + 0.25),
        "poller": poller,
        "coin": "DOGE",
    }
    return {
        **request,
        "http_status": status,
        "body": make_json(data={"amount": amount}),
    }


def validate_payloads(spark, payloads):
    messages_df = make_df(
        spark,
        TICK_MESSAGES,
        [make_message(seq, payload) for seq, payload in enumerate(payloads)],
    )
    return validate_ticks(messages_df, coins(spark)).orderBy("seq")


def test_rejected_message_has_first_reject_reason_and_null_fields(spark):
    cases = [
        (payload, reason)
        for reason, payloads in REJECTED_PAYLOADS.items()
        for payload in payloads
    ]
    result_df = validate_payloads(spark, [payload for payload, _ in cases]).drop(
        "seq", "msg_key", "received_at"
    )
    assert collect_rows(result_df) == [
        (payload, reason, None, None, None, None, None) for payload, reason in cases
    ]


def test_source_defaults_only_when_key_is_missing(spark):
    result_df = validate_payloads(
        spark, [make_payload(source=source) for source in (ABSENT, None, 5, "relay")]
    )
    assert collect_rows(result_df, "source") == [
        ("coinbase_stream",),
        (None,),
        (None,),
        ("relay",),
    ]


def test_unwritable_tick_is_reported_but_stays_in_vwap_window(store, consume):
    consume(
        make_payload(0, 10),
        make_payload(1, 20, pair="x" * 21),
        "ping",
        make_payload(2, 30),
    )
    consume(make_payload(100, 1e300), make_payload(160, 1), make_payload(161, 3))
    assert read_vwaps(store) == [None, exact(20), exact(2)]
    expected_dropped = [
        (101, "too_long"),
        (102, "malformed"),
        (104, "overflow"),
        (105, "overflow"),
    ]
    assert_same_rows(
        store.read(DROPPED_TICKS).select("seq", "reject_reason"), expected_dropped
    )
    metadata = store.snapshot().notes
    assert (
        metadata["written_ticks"],
        metadata["rejected_ticks"],
        metadata["unwritten_ticks"],
    ) == (3, 1, 3)


def test_max_ahead_excludes_future_ticks_from_vwap_window(store, consume):
    consume(
        make_payload(0, 10),
        make_payload(86_400, 99),
        make_payload(100, 20),
        make_payload(163, 30),
        max_ahead=timedelta(minutes=1),
    )
    assert read_vwaps(store) == [None, None, None]
    assert collect_rows(store.read(DROPPED_TICKS), "seq", "reject_reason") == [
        (101, "future_timestamp")
    ]


def test_failure_between_writes_commits_to_neither_table(store, consume):
    consume(make_payload(0, 10))
    with pytest.raises(StreamingQueryException):
        consume(
            make_payload(1, 20),
            target_store=FaultInjectingStore(store, STORED_RAW_TICKS),
        )
    ticks_after_failure = StoredTicks.in_store(store)
    assert (
        collect_rows(ticks_after_failure.raw, "id")
        == collect_rows(ticks_after_failure.processed, "id")
        == [(100,)]
    )

    consume(make_payload(2, 60))
    ticks = StoredTicks.in_store(store)
    assert_same_rows(
        ticks.raw.select("id", "ingested_at").dropna(),
        collect_rows(ticks.processed, "id", "processed_at"),
    )
    assert read_vwaps(store) == [None, exact(15), exact(30)]


def test_failure_orphans_one_write_and_restart_decodes_only_uncommitted_messages(
    spark, store, tmp_path, monkeypatch
):
    # Synthetic messages, including a duplicate, a null payload and an empty payload.
    messages = [
        (1, make_payload(0, 10)),
        (2, None),
        (3, make_payload(1, 20)),
        (4, ""),
        (5, make_payload(2, 30)),
        (5, make_payload(2, 30)),
    ]
    append_stream_file(
        tmp_path,
        TICK_MESSAGES,
        [make_message(seq, payload) for seq, payload in messages],
    )
    stream = DataFolder(spark, tmp_path).arrivals(TICK_MESSAGES)
    decoded_seqs = []
    failing_store = FaultInjectingStore(store, STORED_RAW_TICKS, commits=1)
    with pytest.raises(StreamingQueryException):
        start_consumer(
            stream, coins(spark), failing_store, least_batches=2
        ).awaitTermination()
    assert [STORED_RAW_TICKS.name in folder for folder in store.unused_folders()] == [
        True
    ]

    def spy_validate_ticks(messages_df, *args):
        decoded_seqs.extend(collect_rows(messages_df, "seq"))
        return validate_ticks(messages_df, *args)

    monkeypatch.setattr(consumer, "validate_ticks", spy_validate_ticks)
    start_consumer(stream, coins(spark), store).awaitTermination()
    assert sorted(decoded_seqs) == [(4,), (5,), (5,)]
    expected = [(1, None), (3, exact(15)), (5, exact(20)), (5, exact(22.5))]
    assert_same_rows(store.read(ENRICHED_TICKS).select("id", "vwap_1min"), expected)
    assert_same_rows(
        store.read(DROPPED_TICKS).select("seq", "reject_reason"),
        [(2, "malformed"), (4, "malformed")],
    )


def test_restart_drill_injects_failure_between_messages_or_raises(
    spark, store, tmp_path, monkeypatch
):
    def run_drill(*seqs: int):
        append_stream_file(
            tmp_path,
            TICK_MESSAGES,
            [make_message(seq, make_payload(seq, 10)) for seq in seqs],
        )
        return run_restart_drill(
            DataFolder(spark, tmp_path).arrivals(TICK_MESSAGES), coins(spark), store
        )

    assert collect_rows(run_drill(1, 2), "raw_rows", "enriched_rows", "mean_rows") == [
        (2, 2, 1)
    ]
    assert any(STORED_RAW_TICKS.name in folder for folder in store.unused_folders())
    monkeypatch.setattr(StagedRows, "_cuts", lambda *_: [])
    with pytest.raises(RuntimeError, match="without being stopped"):
        run_drill(3, 4)


def test_live_board_counts_unwritten_ticks(store, consume):
    consume(
        make_payload(0, 100),
        make_payload(1, 1e13),
        make_payload(2, 101),
        make_payload(200, 102),
        make_payload(0, 1e13, coin="ETH"),
        "ping",
    )
    expected = [
        ("BTC", 4, exact(102), None, None, time_at(200)),
        ("ETH", 1, None, None, None, None),
    ]
    assert_same_rows(build_live_board(store), expected)


def test_legacy_recovery_is_idempotent_and_consumer_resumes_from_it(
    spark, store, consume, tmp_path
):
    def recover():
        return recover_legacy_ticks(
            store, DataFolder(spark, tmp_path).read(TICK_MESSAGES), coins(spark)
        )

    bootstrap_tick_tables(
        store, make_df(spark, RAW_TICKS, [make_tick(7, 0, 10, ingested_at=time_at(1))])
    )
    btc_payloads = (
        make_payload(1, 50, pair=ABSENT),
        make_payload(2, 30),
        make_payload(3, 1, pair=None),
    )
    consume(
        *btc_payloads,
        make_payload(0, 1e13, coin="ETH", pair=ABSENT),
        make_payload(1, 5, coin="ETH"),
    )
    write_times = collect_rows(
        store.read(ENRICHED_TICKS).filter("coin = 'BTC'"), "id", "processed_at"
    )

    recovery = recover()
    expected = [
        (100, "inserted", None, exact(30)),
        (101, "restated", exact(20), exact(30)),
    ]
    expected.append((104, "removed", None, None))
    assert_same_rows(
        recovery.changes.select("seq", "action", "old_vwap", "vwap_1min"), expected
    )
    assert recovery.still_dropped == {"missing_fields": 1, "overflow": 2}
    assert set(write_times) < set(
        collect_rows(store.read(ENRICHED_TICKS), "id", "processed_at")
    )
    assert collect_rows(
        StoredTicks.in_store(store).latest_of_each_coin(), "coin", "vwap_1min"
    ) == [("BTC", exact(30))]

    version = store.snapshot().version
    assert recover().changes.isEmpty() and store.snapshot().version == version
    consume(make_payload(4, 70))
    assert read_vwaps(store) == [None, exact(30), exact(30), exact(40)]
    with pytest.raises(ValueError, match="handled 6 messages"):
        recover_legacy_ticks(store, make_df(spark, TICK_MESSAGES, []), coins(spark))


def test_consumer_resumes_from_bootstrapped_ticks_with_custom_window(
    spark, store, consume
):
    window = timedelta(seconds=10)
    bootstrap_tick_tables(
        store,
        make_df(spark, RAW_TICKS, [make_tick(1, 0, 10), make_tick(500, 5, 20)]),
        window,
    )
    consume(make_payload(11, 40), window=window)
    assert read_vwaps(store) == [None, exact(15), exact(30)]


def test_consumer_with_trigger_interval_processes_new_messages(spark, store, tmp_path):
    stream = DataFolder(spark, tmp_path).arrivals(TICK_MESSAGES)
    query = start_consumer(
        stream, coins(spark), store, every=timedelta(milliseconds=100)
    )
    try:
        for seq, price in enumerate([1, 3]):
            append_stream_file(
                tmp_path, TICK_MESSAGES, [make_message(seq, make_payload(seq, price))]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_vwaps(store) == [None, exact(2)]


def test_spot_to_ticks_maps_each_polled_response_to_payload_or_null(spark, tmp_path):
    responses = [
        make_response(1, "1.50"),
        make_response(2, 3, "legacy"),
        make_response(3, "1,5"),
        make_response(4, "1", "daily"),
    ]
    current_format_fields = '"pair":"DOGE/USD","timestamp":"2024-01-15T08:00:01.250000+00:00","source":"coinbase_stream"'
    expected = [
        (
            1,
            "DOGE",
            f'{{"coin":"DOGE","price_usd":1.5,{current_format_fields}}}',
            time_at(1.25),
        ),
        (
            2,
            None,
            '{"coin":"DOGE","price_usd":3.0,"timestamp":"2024-01-15T08:00:02.250000"}',
            time_at(2.25),
        ),
        (3, "DOGE", None, time_at(3.25)),
    ]
    assert_same_rows(
        steps.spot_to_ticks(
            spark, write_data_dir(tmp_path, {SPOT_RESPONSES: responses})
        ),
        expected,
    )


def test_producer_publishes_each_response_once_across_restarts(spark, store, tmp_path):
    topic = FolderTopic(spark, tmp_path / "topic")
    first_batch = [
        make_response(1, " -2e1 "),
        make_response(1, " -2e1 "),
        make_response(2, "1", status=503),
        make_response(3, "1", "daily"),
    ]
    for rows in (
        first_batch,
        [
            make_response(1, " -2e1 "),
            make_response(4, 5, "legacy"),
            make_response(5, "NaN"),
        ],
    ):
        append_stream_file(tmp_path, SPOT_RESPONSES, rows)
        start_producer(
            DataFolder(spark, tmp_path).arrivals(SPOT_RESPONSES), topic, store
        ).awaitTermination()

    current_message, legacy_message = collect_rows(
        topic.read().orderBy("seq"), "response_id", "msg_key", "payload"
    )
    assert (current_message[:2], legacy_message[:2]) == ((1, "DOGE"), (4, None))
    assert json.loads(legacy_message[2]) == {
        "coin": "DOGE",
        "price_usd": 5,
        "timestamp": "2024-01-15T08:00:04.250000",
    }
    assert json.loads(current_message[2]) == {
        "coin": "DOGE",
        "price_usd": -20,
        "pair": "DOGE/USD",
        "timestamp": "2024-01-15T08:00:01.250000+00:00",
        "source": "coinbase_stream",
    }
    assert (
        store.snapshot().notes["published_ticks"],
        store.snapshot().notes["skipped_responses"],
    ) == (2, 2)
