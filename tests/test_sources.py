"""Tests for stores, landing zones, topics, data folders and scratch space."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from quoteloom.settings import BATCH_BYTES_PER_CORE
from quoteloom.sources import scratch
from quoteloom.sources.database import Database
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.store import NULL_PARTITION, Store
from quoteloom.sources.topic import (
    PUBLISHED_TICKS,
    FolderTopic,
    from_kafka_records,
    to_kafka_records,
)
from quoteloom.streaming.runner import start_ordered_job
from quoteloom.tables import RATES, RAW_SNAPSHOTS, RAW_TICKS, Table
from tests.builders import time_at, make_document, make_df, date_at, rate
from tests.compare import assert_same_rows, collect_rows

NOTES = Table("notes", ("id bigint", "text string"))


def rates(spark, *ids_and_days):
    return make_df(
        spark, RATES, [rate(id, "EUR/USD", day, 1) for id, day in ids_and_days]
    )


def ids(df) -> list[int]:
    return sorted(id for (id,) in collect_rows(df, "id"))


def collect_batches(
    stream_df, order_column: str, value_column: str, store: Store
) -> list[list]:
    """Run an ordered job and return the sorted ``value_column`` values of each batch."""
    batches = []

    def record_batch(_change, batch_df) -> None:
        batches.append(sorted(row[value_column] for row in batch_df.collect()))

    start_ordered_job(
        "recorder", stream_df, col(order_column), store, record_batch
    ).awaitTermination()
    return batches


def test_unwritten_table_reads_as_empty_with_schema(spark, store):
    assert store.read(RATES).dtypes == rates(spark).dtypes
    assert store.read(RATES).count() == 0
    assert not store.snapshot().has(RATES)


def test_failed_transaction_leaves_all_tables_unchanged(spark, store):
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.append(RATES, rates(spark, (1, date_at(0))))
        txn.append(NOTES, make_df(spark, NOTES, [{"id": 1}]))
        assert ids(txn.read(RATES)) == [1]
        raise ZeroDivisionError
    assert ids(store.read(RATES)) == ids(store.read(NOTES)) == []
    assert len(store.unused_folders()) == 2


def test_partition_overwrite_preserves_other_partitions_and_older_snapshots(
    spark, store
):
    with store.change() as txn:
        txn.append(RATES, rates(spark, (1, date_at(0)), (2, date_at(1)), (3, None)))
    old_snapshot = store.snapshot()
    with store.change() as txn:
        txn.replace_days(RATES, [date_at(1)], rates(spark, (4, date_at(0))))
    assert ids(Store(spark, store.root).read(RATES)) == [1, 3, 4]
    assert ids(store.read(RATES, [NULL_PARTITION])) == [3]
    assert ids(old_snapshot.read(RATES)) == [1, 2, 3]
    assert [Path(folder).name for folder in store.unused_folders()] == [
        f"rate_date={date_at(1)}"
    ]


def test_conflicting_concurrent_commit_fails_and_changes_nothing(spark, store):
    with pytest.raises(FileExistsError), store.change() as slower_txn:
        slower_txn.notes["winner"] = "slower"
        with Store(spark, store.root).change() as faster_txn:
            faster_txn.notes["winner"] = "faster"
    assert store.snapshot().notes == {"winner": "faster"}


def test_new_reader_finds_latest_commit(spark, store):
    for number in range(1, 20):
        with store.change() as txn:
            txn.notes["number"] = number
        assert Store(spark, store.root).snapshot().notes == {"number": number}


def test_appends_to_one_partition_are_compacted_with_bounded_write_amplification(
    spark, store, monkeypatch
):
    monkeypatch.setattr("quoteloom.sources.store._FOLDERS_PER_MERGE", 5)
    totals_table = Table(
        "totals",
        ("id bigint", "total bigint", "day date"),
        day="day",
        fold=lambda df: df.groupBy("id", "day").agg(F.sum("total").alias("total")),
    )
    for id in range(50):
        with store.change() as txn:
            txn.append(
                totals_table,
                make_df(
                    spark,
                    totals_table,
                    [{"id": key, "total": 1, "day": date_at(0)} for key in (id, -1)],
                ),
            )
        assert len(txn.tables["totals"][str(date_at(0))]) < 10
    assert_same_rows(
        store.read(totals_table).drop("day"), [(-1, 50), *((id, 1) for id in range(50))]
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(store.root).rglob("*.parquet")
        )
        < 2.5 * 100
    )


def test_date_filter_prunes_partitions(spark, store):
    with store.change() as txn:
        txn.append(RATES, rates(spark, (1, date_at(0)), (2, date_at(1))))
    filtered_df = store.read(RATES).filter(col("rate_date") == date_at(1))
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "rate_date" in scan.metadata().apply("PartitionFilters")


def test_documents_land_unmodified_as_json_partitioned_by_source_and_day(
    spark, landing
):
    # The first body is intentionally truncated.
    documents = [
        make_document("frankfurter", date_at(0), '{"rates":\n {"é": NaN'),
        make_document("coinbase", date_at(1), ""),
    ]
    documents.append(make_document("elsewhere", date_at(1), "{}"))
    landing.land(make_df(spark, RAW_SNAPSHOTS, documents))
    assert_same_rows(landing.read(), [tuple(row.values()) for row in documents])
    (file,) = Path(landing.store.root).glob(
        f"frankfurter/*/snapshot_date={date_at(0)}/*.json"
    )
    assert json.loads(file.read_text())["body"] == documents[0]["body"]


def test_landing_a_day_again_overwrites_only_that_partition(spark, landing):
    initial_documents = [
        make_document("coinbase", date_at(day), "first", feed)
        for day in range(3)
        for feed in (1, 2)
    ]
    landing.land(make_df(spark, RAW_SNAPSHOTS, initial_documents))
    landing.land(
        make_df(spark, RAW_SNAPSHOTS, [make_document("coinbase", date_at(1), "again")])
    )
    landing.land(make_df(spark, RAW_SNAPSHOTS, []), days=[date_at(2)])
    assert_same_rows(
        landing.read().select("snapshot_date", "body"),
        [(date_at(0), "first")] * 2 + [(date_at(1), "again")],
    )
    assert landing.days("coinbase") == [date_at(0), date_at(1)]


def test_folder_topic_preserves_order_and_publishes_idempotently(
    spark, tmp_path, store, configure
):
    topic = FolderTopic(spark, tmp_path / "topic", files_per_batch=3)
    assert topic.read().count() == 0

    def publish(batch_id: int, response_ids) -> None:
        rows = [
            {
                "response_id": response_id,
                "payload": "{}",
                "received_at": time_at(response_id),
            }
            for response_id in response_ids
        ]
        topic.publish(make_df(spark, PUBLISHED_TICKS, rows).drop("seq"), batch_id)

    for batch_id, response_ids in [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, []),
        (2, range(29, 1, -1)),
    ]:
        publish(batch_id, response_ids)
    assert collect_rows(topic.read().orderBy("seq"), "response_id") == [
        (response_id,) for response_id in range(30)
    ]
    configure(BATCH_BYTES_PER_CORE, 500)
    batches = collect_batches(topic.stream(), "seq", "response_id", store)
    assert len(batches) > 1 and sum(batches, []) == list(range(30))


def test_kafka_records_include_key_payload_and_response_id(spark):
    messages = [
        {
            "response_id": 7,
            "msg_key": "BTC",
            "payload": '{"coin":"é"}',
            "received_at": time_at(0),
        }
    ]
    records_df = to_kafka_records(make_df(spark, PUBLISHED_TICKS, messages))
    assert records_df.first().headers[0].value == b"7"
    consumed_df = records_df.withColumns(
        {
            "key": col("key").cast("binary"),
            "value": col("value").cast("binary"),
            "partition": lit(3),
            "offset": lit(2).cast("long"),
            "timestamp": current_timestamp(),
        }
    )
    assert collect_rows(
        from_kafka_records(consumed_df), "seq", "msg_key", "payload"
    ) == [(2 * 2**16 + 3, "BTC", '{"coin":"é"}')]


def test_null_key_messages_are_distributed_across_partitions(spark):
    messages_df = make_df(
        spark,
        PUBLISHED_TICKS,
        [
            {"response_id": id, "msg_key": "BTC" if id % 2 else None}
            for id in range(100)
        ],
    )
    plan = to_kafka_records(messages_df)._jdf.queryExecution().sparkPlan().toString()
    assert "hashpartitioning(coalesce(msg_key" in plan


def test_backlog_is_processed_in_order_in_bounded_batches(
    spark, awkward_dir, awkward_rows, configure, store
):
    configure(BATCH_BYTES_PER_CORE, 1_000)
    batches = collect_batches(
        DataFolder(spark, awkward_dir).arrivals(RAW_TICKS), "id", "id", store
    )
    assert len(batches) > 2 and sum(batches, []) == sorted(
        row["id"] for row in awkward_rows[RAW_TICKS]
    )
    assert max(map(len, batches)) < 1.2 * min(
        map(len, batches)
    ) and store.snapshot().version == len(batches)


@pytest.mark.parametrize(
    ("bounds", "ranges"), [("5, 9", (5, 10, 16)), ("NULL, NULL", (None, None, None))]
)
def test_jdbc_read_is_partitioned_by_id_range(spark, monkeypatch, bounds, ranges):
    jdbc_calls = []

    def fake_jdbc(_reader, _url, table, **options):
        jdbc_calls.append(options)
        return (
            rates(spark, (5, date_at(0)))
            if table == RATES.name
            else spark.sql(f"SELECT {bounds}")
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    assert ids(Database(spark, "jdbc:made-up").read(RATES)) == [5]
    assert (
        tuple(map(jdbc_calls[-1].get, ["lowerBound", "upperBound", "numPartitions"]))
        == ranges
    )
    assert "prev_rate double" in jdbc_calls[-1]["properties"]["customSchema"]


def test_read_or_empty_tolerates_missing_table_but_not_corrupt_file(spark, tmp_path):
    folder = DataFolder(spark, tmp_path)
    assert folder.read_or_empty(RATES).count() == 0
    with pytest.raises(AnalysisException):
        folder.read(RATES)
    (tmp_path / "unified_rates.parquet").write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        folder.read_or_empty(RATES).count()


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_df, metrics = scratch.stage_measured(spark.range(5), top=F.max("id"))
        file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert metrics == {"count": 5, "top": 4}
        assert file.is_relative_to(urlparse(scratch.get_shared_root(spark)).path)
    assert not file.exists()
    assert ids(unscoped_df) == [0, 1, 2]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert scratch.get_shared_root(configured_session) == "/shared"
