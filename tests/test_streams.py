"""Test that streaming job output is independent of batch boundaries, restarts and replayed batches."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quoteloom.cli import main
from quoteloom.models.anomaly import PROFILES
from quoteloom.plans.drills import InjectedFailureError, FaultInjectingStore
from quoteloom.queries import live
from quoteloom.queries.catalog import render_sql
from quoteloom.settings import BATCH_BYTES_PER_CORE
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.landing import LandingZone
from quoteloom.sources.topic import FolderTopic
from quoteloom.streaming import (
    alerts,
    candles,
    consumer,
    dedup,
    quarantine,
    sessions,
    summaries,
    write_match,
)
from quoteloom.streaming.followers import DOWNSTREAM_JOBS
from quoteloom.tables import (
    RAW_SNAPSHOTS,
    RAW_TICKS,
    SPOT_RESPONSES,
    TICK_MESSAGES,
    Table,
)
from tests import brute_force
from tests.builders import (
    START_DATE,
    time_at,
    coins,
    make_crypto_document,
    append_stream_file,
    make_document,
    make_df,
    make_message,
    date_at,
    make_payload,
    make_tick,
)
from tests.compare import assert_same_rows, collect_rows, run_sql

NUM_CHUNKS = 3

# These jobs receive input sorted by the given column. All others receive shuffled rows.
ORDER_COLUMN_BY_JOB = {"dedup": "seq", "means": "id", "jump-alerts": "id"}

# Maps each job to its reference query and the table or function that provides its output.
EXPECTED_OUTPUTS = {
    "dedup": ("tick_dedup_stream", dedup.FORWARDED_MESSAGES),
    "quarantine": ("tick_quarantine_stream", quarantine.outcome_shares),
    "candles": ("tick_candles_stream", candles.live_candles),
    "means": ("rolling_vwap_stream", consumer.REPLAYED_MEANS),
    "quotes": ("live_quote_upsert_stream", summaries.LIVE_QUOTES),
    "current-rates": ("snapshot_autoload_stream", summaries.CURRENT_RATES),
    "timeline": ("ops_timeline_stream", summaries.LIVE_TIMELINE),
    "sliding-stats": ("recent_stats_stream", summaries.SLIDING_STATS),
    "sessions": ("tick_sessions_stream", sessions.sessions),
    "write-match": ("tick_write_match_stream", write_match.write_matches),
}


def simulate_crash_after_commit(store) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the store commits."""
    (commits_dir,) = Path(store.root).glob("_progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def run_with_restarts(
    spark, job: str, tables: dict, store, data_dir: Path, **options
) -> None:
    """Feed the input in chunks, restarting after each and simulating one crash that makes Spark replay a batch."""
    job_spec = DOWNSTREAM_JOBS[job]
    for table in job_spec.lookups:
        append_stream_file(data_dir, table, tables[table])
    for chunk in range(NUM_CHUNKS):
        for table in job_spec.streams:
            rows = (
                sorted(tables[table], key=lambda row: row[ORDER_COLUMN_BY_JOB[job]])
                if job in ORDER_COLUMN_BY_JOB
                else tables[table]
            )
            append_stream_file(
                data_dir,
                table,
                rows[
                    chunk
                    * len(rows)
                    // NUM_CHUNKS : (chunk + 1)
                    * len(rows)
                    // NUM_CHUNKS
                ],
            )
        job_spec.follow(
            DataFolder(spark, data_dir), store, **options
        ).awaitTermination()
        if chunk == 1:
            simulate_crash_after_commit(store)
    assert store.snapshot().version == NUM_CHUNKS


@pytest.mark.parametrize("job", EXPECTED_OUTPUTS)
def test_job_with_restarts_matches_reference_sql(
    spark, awkward_rows, awkward_dir, store, tmp_path, job
):
    query_name, output = EXPECTED_OUTPUTS[job]
    columns, expected = run_sql(awkward_dir, render_sql(query_name))
    run_with_restarts(spark, job, awkward_rows, store, tmp_path)
    actual_df = store.read(output) if isinstance(output, Table) else output(store)
    assert_same_rows(actual_df.select(columns), expected)
    if job == "quarantine":
        rejected_sql = f"""SELECT seq, payload, reject_reason
            FROM tick_messages JOIN ({render_sql("validate_ticks")}) USING (seq) WHERE reject_reason IS NOT NULL"""
        columns, expected = run_sql(awkward_dir, rejected_sql)
        assert_same_rows(store.read(quarantine.QUARANTINE).select(columns), expected)


def append_files_in_reverse(
    data_dir: Path, table: Table, rows: list[dict], order_column: str
) -> None:
    """Write the rows to three files in reverse order, so the oldest file contains the last rows."""
    rows = sorted(rows, key=lambda row: row[order_column], reverse=True)
    for chunk in range(NUM_CHUNKS):
        append_stream_file(
            data_dir,
            table,
            rows[
                chunk * len(rows) // NUM_CHUNKS : (chunk + 1) * len(rows) // NUM_CHUNKS
            ],
        )
        file = data_dir / f"{table.name}.parquet" / f"part-{chunk}.parquet"
        os.utime(file, (0, file.stat().st_mtime - 60 * (NUM_CHUNKS - chunk)))


@pytest.mark.parametrize("job", ORDER_COLUMN_BY_JOB)
def test_output_is_independent_of_file_mtime_and_batch_size(
    spark, awkward_rows, awkward_dir, store, tmp_path, configure, job
):
    (table,) = DOWNSTREAM_JOBS[job].streams
    append_files_in_reverse(
        tmp_path, table, awkward_rows[table], ORDER_COLUMN_BY_JOB[job]
    )
    configure(BATCH_BYTES_PER_CORE, 1_500)
    DOWNSTREAM_JOBS[job].follow(DataFolder(spark, tmp_path), store).awaitTermination()
    assert store.snapshot().version > 1
    if job in EXPECTED_OUTPUTS:
        columns, expected = run_sql(awkward_dir, render_sql(EXPECTED_OUTPUTS[job][0]))
        assert_same_rows(store.read(EXPECTED_OUTPUTS[job][1]).select(columns), expected)
    else:
        expected = brute_force.jump_alerts(
            awkward_rows[RAW_TICKS], timedelta(minutes=5)
        )
        assert_same_rows(store.read(alerts.JUMP_ALERTS).drop("event_date"), expected)


def test_producer_publishes_in_order_regardless_of_file_mtime(
    spark, awkward_rows, tmp_path, configure
):
    append_files_in_reverse(
        tmp_path, SPOT_RESPONSES, awkward_rows[SPOT_RESPONSES], "fetched_at"
    )
    configure(BATCH_BYTES_PER_CORE, 1_500)
    assert (
        main(
            f"publish --data {tmp_path} --topic {tmp_path}/topic --target {tmp_path}/producer".split()
        )
        == 0
    )
    published = collect_rows(
        FolderTopic(spark, tmp_path / "topic").read().orderBy("seq"),
        "received_at",
        "response_id",
    )
    assert (
        published == sorted(set(published))
        and len(list(tmp_path.glob("topic/segment-*"))) > 1
    )


def test_late_rows_below_saved_offset_are_reported_and_retained(spark, store, tmp_path):
    for seqs in ([5, 6], [2, 3, 9]):
        append_stream_file(
            tmp_path,
            TICK_MESSAGES,
            [make_message(seq, make_payload(seq)) for seq in seqs],
        )
        DOWNSTREAM_JOBS["dedup"].follow(
            DataFolder(spark, tmp_path), store
        ).awaitTermination()
    assert store.read(dedup.FORWARDED_MESSAGES).count() == 5
    assert store.snapshot().notes["late_rows.forwarded_messages"] == 2


def test_jump_alerts_match_brute_force(spark, awkward_dir, awkward_rows, either_size):
    expected = brute_force.jump_alerts(awkward_rows[RAW_TICKS], timedelta(minutes=5))
    assert len(expected) > 10
    assert_same_rows(live.price_jump_alerts_stream(spark, awkward_dir), expected)


def test_jump_alerts_persist_price_and_cooldown_across_restarts(
    spark, awkward_rows, store, tmp_path
):
    cooldown = timedelta(seconds=45)
    run_with_restarts(
        spark, "jump-alerts", awkward_rows, store, tmp_path, quiet=cooldown
    )
    actual_df = store.read(alerts.JUMP_ALERTS)
    assert_same_rows(
        actual_df.drop("event_date"),
        brute_force.jump_alerts(awkward_rows[RAW_TICKS], cooldown),
    )


def test_anomaly_alerts_persist_last_quote_across_restarts(spark, store, tmp_path):
    profiles_df = make_df(
        spark,
        PROFILES,
        [{"coin": "BTC", "price_move": 5.0, "silence": 60.0, "clock_offset": 60.0}],
    )
    for seq, price in enumerate([100, 200, 201]):
        append_stream_file(
            tmp_path, TICK_MESSAGES, [make_message(seq, make_payload(seq, price))]
        )
        stream = DataFolder(spark, tmp_path).stream(TICK_MESSAGES)
        alerts.start_anomaly_alerts(
            stream, coins(spark), profiles_df, store
        ).awaitTermination()
        simulate_crash_after_commit(store)
    assert collect_rows(store.read(alerts.ANOMALY_ALERTS), "seq", "kind") == [
        (1, "price_move")
    ]


def test_late_tick_merges_sessions_across_midnight(spark, store, tmp_path):
    midnight = 16 * 3_600
    for seconds, expected_count in [
        ([midnight - 121, midnight + 119], 2),
        ([midnight - 1], 1),
    ]:
        append_stream_file(
            tmp_path, RAW_TICKS, [make_tick(second, second, 1) for second in seconds]
        )
        sessions.start_sessions(
            DataFolder(spark, tmp_path).stream(RAW_TICKS), store
        ).awaitTermination()
        assert sessions.sessions(store).count() == expected_count
    assert collect_rows(sessions.sessions(store)) == [
        ("BTC", time_at(midnight - 121), time_at(midnight + 119), 3)
    ]


def test_older_landing_zone_document_does_not_overwrite_current_rates(
    spark, landing, store
):
    # The second document is intentionally malformed.
    documents = (
        make_crypto_document(START_DATE, {"BTC": 2}),
        make_document("frankfurter", START_DATE, "{"),
        make_crypto_document(date_at(-1), {"BTC": 1}),
    )
    for document in documents:
        landing.land(make_df(spark, RAW_SNAPSHOTS, [document]))
        summaries.start_current_rates_from_landing(landing, store).awaitTermination()
    assert collect_rows(
        store.read(summaries.CURRENT_RATES), "rate", "rate_date", "quotes_seen"
    ) == [(2.0, START_DATE, 2)]


def test_failed_or_duplicate_landing_does_not_change_current_rates(
    spark, landing, store
):
    failing_zone = LandingZone(spark, landing.store.root)
    failing_zone.store = FaultInjectingStore(landing.store, Table("coinbase", ()))
    with pytest.raises(InjectedFailureError):
        failing_zone.land(
            make_df(
                spark, RAW_SNAPSHOTS, [make_crypto_document(date_at(1), {"BTC": 999})]
            )
        )
    for _ in range(2):
        landing.land(
            make_df(
                spark, RAW_SNAPSHOTS, [make_crypto_document(START_DATE, {"BTC": 2})]
            )
        )
        summaries.start_current_rates_from_landing(landing, store).awaitTermination()
        assert collect_rows(
            store.read(summaries.CURRENT_RATES), "rate", "quotes_seen"
        ) == [(2.0, 1)]


def test_rejects_checkpoint_that_does_not_match_store(spark, store, tmp_path):
    with store.change() as txn:
        txn.notes["last_batch.live_quotes"] = 5
    append_stream_file(tmp_path, RAW_TICKS, [make_tick(1, 0, 1)])
    with pytest.raises(StreamingQueryException, match="written up to 5"):
        summaries.start_live_quotes(
            DataFolder(spark, tmp_path).stream(RAW_TICKS), store
        ).awaitTermination()
