"""Run the live pipeline end to end: producer, consumer and live board."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from quoteloom.operators.grouping import get_last_row_per_key
from quoteloom.sources.store import Store
from quoteloom.sources.topic import Topic
from quoteloom.streaming.consumer import DROPPED_TICKS, start_consumer
from quoteloom.streaming.producer import start_producer
from quoteloom.tables import ENRICHED_TICKS


def run_live_pipeline(
    responses: DataFrame, listed_coins: DataFrame, topic: Topic, store: Store
) -> DataFrame:
    """Publish the pending responses, consume the topic, and return the live board."""
    start_producer(responses, topic, store).awaitTermination()
    start_consumer(topic.stream(), listed_coins, store).awaitTermination()
    return build_live_board(store)


def build_live_board(store: Store) -> DataFrame:
    """Return each coin's valid tick count, including unwritten ticks, and the values of its latest written tick."""
    display_cols = ["price_usd", "vwap_1min", "pct_from_vwap", "event_time"]
    snapshot = store.snapshot()
    unwritten = snapshot.read(DROPPED_TICKS).select("coin").dropna()
    ticks = (
        snapshot.read(ENRICHED_TICKS)
        .select("coin", "id", *display_cols)
        .unionByName(unwritten, allowMissingColumns=True)
    )
    return get_last_row_per_key(
        ticks, ["coin"], ["event_time", "id"], ticks=count("*")
    ).select("coin", "ticks", *display_cols)
