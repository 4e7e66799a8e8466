"""Streaming queries. Each runs a streaming job over a full input table and returns the written output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import messages
from quoteloom.plans.drills import run_restart_drill
from quoteloom.plans.recovery import recover_legacy_ticks
from quoteloom.queries.workspace import create_scratch_store, read, read_repartitioned
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.stored import StoredTicks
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
from quoteloom.streaming.live_board import run_live_pipeline
from quoteloom.streaming.producer import start_producer
from quoteloom.tables import (
    LISTED_COINS,
    PROCESSED_TICKS,
    RAW_SNAPSHOTS,
    RAW_TICKS,
    SPOT_RESPONSES,
    TICK_MESSAGES,
)


def validate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick message with either its parsed fields or its rejection reason."""
    raw_messages = read_repartitioned(spark, data_dir, TICK_MESSAGES)
    validated = messages.validate_ticks(
        raw_messages, read(spark, data_dir, LISTED_COINS)
    )
    return validated.select("seq", "reject_reason", *messages.DECODED_COLUMNS)


def tick_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over the captured responses and decode the published messages."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    responses = DataFolder(spark, data_dir).arrivals(SPOT_RESPONSES, spread=True)
    start_producer(responses, topic, create_scratch_store(spark)).awaitTermination()
    decoded = messages.decode_ticks(topic.read())
    return decoded.select(
        "response_id", "coin", "price_usd", "pair", "event_time", "source"
    )


def tick_consume(
    spark: SparkSession, data_dir: str, window_seconds: int = 60
) -> DataFrame:
    """Run the consumer over the tick messages and return the ticks written to both the raw and processed tables."""
    folder = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    stream = folder.arrivals(TICK_MESSAGES, spread=True)
    window = timedelta(seconds=window_seconds)
    consumer.start_consumer(
        stream, folder.read(LISTED_COINS), store, window
    ).awaitTermination()
    ticks = StoredTicks.in_store(store)
    joined = ticks.processed.join(ticks.raw.select("id", "source"), "id")
    return joined.select(
        joined["id"].alias("seq"),
        "coin",
        "pair",
        "price_usd",
        "vwap_1min",
        "pct_from_vwap",
        "event_time",
        "source",
    )


def tick_consume_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the consumer between its two table writes, restart it, and aggregate both tables by coin and hour."""
    folder = DataFolder(spark, data_dir)
    return run_restart_drill(
        folder.arrivals(TICK_MESSAGES, spread=True),
        folder.read(LISTED_COINS),
        create_scratch_store(spark),
    )


def legacy_tick_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer, recover the legacy ticks it dropped, and return all stored ticks changed by the recovery."""
    folder = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    listed_coins = folder.read(LISTED_COINS)
    consumer.start_consumer(
        folder.arrivals(TICK_MESSAGES, spread=True), listed_coins, store
    ).awaitTermination()
    return recover_legacy_ticks(
        store, folder.read(TICK_MESSAGES, spread=True), listed_coins
    ).changes


def spot_to_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and consumer over the captured responses and return each coin's latest price and deviation."""
    folder = DataFolder(spark, data_dir)
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    stream = folder.arrivals(SPOT_RESPONSES, spread=True)
    return run_live_pipeline(
        stream, folder.read(LISTED_COINS), topic, create_scratch_store(spark)
    )


def tick_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and count all messages by outcome per five-minute window."""
    folder = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    stream = folder.stream(TICK_MESSAGES, spread=True)
    quarantine.start_quarantine(
        stream, folder.read(LISTED_COINS), store
    ).awaitTermination()
    return quarantine.outcome_shares(store)


def tick_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered payloads and return the remaining messages."""
    store = create_scratch_store(spark)
    dedup.start_dedup(
        DataFolder(spark, data_dir).arrivals(TICK_MESSAGES), store
    ).awaitTermination()
    return store.read(dedup.FORWARDED_MESSAGES).drop("payload", "received_date")


def tick_candles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles directly from the messages, including late-arriving ticks."""
    folder = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    stream = folder.stream(TICK_MESSAGES, spread=True)
    candles.start_candles(stream, folder.read(LISTED_COINS), store).awaitTermination()
    return candles.live_candles(store)


def rolling_vwap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored ticks in arrival order to reproduce the rolling means computed by the live consumer."""
    store = create_scratch_store(spark)
    consumer.start_mean_replay(
        DataFolder(spark, data_dir).arrivals(RAW_TICKS), store
    ).awaitTermination()
    return store.read(consumer.REPLAYED_MEANS).drop("event_date")


def price_jump_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price jumps of at least 1%, throttled to one per coin every five minutes."""
    store = create_scratch_store(spark)
    alerts.start_jump_alerts(
        DataFolder(spark, data_dir).arrivals(RAW_TICKS), store
    ).awaitTermination()
    return store.read(alerts.JUMP_ALERTS).drop("event_date")


def live_quote_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest quote per coin and return the live quotes table."""
    store = create_scratch_store(spark)
    summaries.start_live_quotes(
        DataFolder(spark, data_dir).stream(RAW_TICKS), store
    ).awaitTermination()
    return store.read(summaries.LIVE_QUOTES)


def snapshot_autoload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rate per pair, updated incrementally from incoming documents."""
    folder = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    summaries.start_current_rates(
        folder.stream(RAW_SNAPSHOTS, spread=True), store
    ).awaitTermination()
    return store.read(summaries.CURRENT_RATES).drop("snapshot_date")


def ops_timeline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean lag and write count per minute, updated incrementally from the processed ticks."""
    store = create_scratch_store(spark)
    summaries.start_timeline(
        DataFolder(spark, data_dir).stream(PROCESSED_TICKS), store
    ).awaitTermination()
    return store.read(summaries.LIVE_TIMELINE).drop("processed_date")


def recent_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's tick count and mean price over five-minute windows that slide every minute."""
    store = create_scratch_store(spark)
    summaries.start_sliding_stats(
        DataFolder(spark, data_dir).stream(PROCESSED_TICKS), store
    ).awaitTermination()
    return store.read(summaries.SLIDING_STATS).drop("processed_date")


def tick_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each coin's ticks. Gaps between sessions indicate stalls."""
    store = create_scratch_store(spark)
    sessions.start_sessions(
        DataFolder(spark, data_dir).stream(RAW_TICKS), store
    ).awaitTermination()
    return sessions.sessions(store)


def tick_write_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw tick with its processing delay, which is null if it was not processed within five minutes."""
    folder = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    write_match.start_write_match(
        folder.stream(RAW_TICKS), folder.stream(PROCESSED_TICKS), store
    ).awaitTermination()
    return write_match.write_matches(store)
