"""Summary tables maintained from streams: current quotes, current rates and monitoring metrics."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, count, lit, window
from pyspark.sql.streaming import StreamingQuery

from quoteloom.operators.documents import clean_rates
from quoteloom.operators.grouping import get_last_row_per_key
from quoteloom.operators.health import aggregate_lag_by_minute, price_stats_aggregates
from quoteloom.sources.landing import LandingZone
from quoteloom.sources.scratch import materialize, stage_measured
from quoteloom.sources.store import Transaction, Store
from quoteloom.streaming.runner import start_job, start_upserts, state_on_disk
from quoteloom.tables import Table

_LANDING_VERSION_KEY = "landing_version"


def _make_latest_by_count_reducer(
    keys: list[str], count_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a reducer that keeps each group's latest update. Counts only increase, so the highest is the latest."""
    return lambda updates: get_last_row_per_key(updates, keys, [count_col])


def _get_latest_rates(rates: DataFrame) -> DataFrame:
    order_cols = ["rate_date", "snapshot_date", "object_key"]
    return get_last_row_per_key(
        rates, ["currency_pair"], order_cols, quotes_seen=F.sum("quotes_seen")
    )


LIVE_QUOTES = Table(
    "live_quotes",
    (
        "coin string",
        "id bigint",
        "pair string",
        "price_usd decimal(18,6)",
        "event_time timestamp",
        "ticks bigint",
    ),
    fold=_make_latest_by_count_reducer(["coin"], "ticks"),
)

CURRENT_RATES = Table(
    "current_rates",
    (
        "currency_pair string",
        "rate double",
        "rate_date date",
        "source string",
        "object_key string",
        "quotes_seen bigint",
        "snapshot_date date",
    ),
    fold=_get_latest_rates,
)

SEEN_DOCUMENTS = Table(
    "seen_documents", ("object_key string", "snapshot_date date"), day="snapshot_date"
)

LIVE_TIMELINE = Table(
    "live_timeline",
    ("minute_start timestamp", "ingest_lag_s double", "writes_per_min bigint"),
    fold=_make_latest_by_count_reducer(["minute_start"], "writes_per_min"),
).split_by("processed_date", of="minute_start")

SLIDING_STATS = Table(
    "sliding_stats",
    (
        "coin string",
        "window_start timestamp",
        "ticks bigint",
        "avg_price decimal(18,2)",
    ),
    fold=_make_latest_by_count_reducer(["coin", "window_start"], "ticks"),
).split_by("processed_date", of="window_start")


def start_live_quotes(
    ticks: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain each coin's latest tick and tick count. Late ticks are counted but never replace the latest tick."""
    projected = ticks.select("coin", "id", "pair", "price_usd", "event_time")
    quotes = get_last_row_per_key(
        projected, ["coin"], ["event_time", "id"], ticks=count("*")
    )
    return start_upserts(LIVE_QUOTES, quotes, store, every)


def start_current_rates(
    documents: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain each pair's latest rate, regardless of document arrival order. Each ``object_key`` is counted once."""
    return start_job(CURRENT_RATES.name, documents, store, _ingest_documents, every)


def start_current_rates_from_landing(
    landing: LandingZone, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Like ``start_current_rates``, but driven by a landing zone's commit log, so failed writes are never read."""

    def process_batch(change: Transaction, _commits: DataFrame) -> None:
        documents, change.notes[_LANDING_VERSION_KEY] = landing.landed_since(
            change.notes.get(_LANDING_VERSION_KEY, 0)
        )
        _ingest_documents(change, documents)

    return start_job(
        CURRENT_RATES.name, landing.store.commit_stream(), store, process_batch, every
    )


def start_timeline(
    processed: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the mean ingest lag and write count for each minute of ``processed_at``."""
    return start_upserts(
        LIVE_TIMELINE, aggregate_lag_by_minute(processed), store, every
    )


def start_sliding_stats(
    processed: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain each coin's tick count and mean price over five-minute ``processed_at`` windows sliding by one minute."""
    windowed = processed.groupBy(
        "coin", window("processed_at", "5 minutes", "1 minute")
    ).agg(*price_stats_aggregates())
    stats = windowed.withColumn("window_start", col("window.start")).drop("window")
    with state_on_disk(processed.sparkSession):
        return start_upserts(SLIDING_STATS, stats, store, every)


def _ingest_documents(change: Transaction, documents: DataFrame) -> None:
    new_documents, metrics = stage_measured(
        documents, days=concat_ws(" ", collect_set("snapshot_date"))
    )
    if overlapping_days := set(metrics["days"].split()).intersection(
        change.days(SEEN_DOCUMENTS)
    ):
        new_documents = materialize(
            new_documents.join(
                change.read(SEEN_DOCUMENTS, overlapping_days), "object_key", "left_anti"
            )
        )
    quotes = (
        clean_rates(new_documents)
        .withColumn("quotes_seen", lit(1))
        .select(CURRENT_RATES.columns)
    )
    change.append(CURRENT_RATES, _get_latest_rates(quotes))
    change.append(SEEN_DOCUMENTS, new_documents)
