"""Dashboard view queries. Tables that do not exist yet are read as empty."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_date, when

from quoteloom.functions.times import DAY, timestamp_literal, to_micros
from quoteloom.operators import boards, cross_rates, rate_views, tick_views
from quoteloom.plans.daily_load import backfill_daily_loads
from quoteloom.plans.dashboard import (
    read_view,
    refresh_dashboard,
    get_refresh_time,
    list_view_names,
)
from quoteloom.plans.views import Views
from quoteloom.queries.defaults import AS_OF, LIVE_AS_OF, TODAY
from quoteloom.queries.workspace import (
    landed_copy,
    create_scratch_store,
    rates_copy,
    read_or_empty,
)
from quoteloom.session import run_concurrently
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.store import Store
from quoteloom.sources.stored import StoredTicks
from quoteloom.streaming.consumer import bootstrap_tick_tables, start_consumer
from quoteloom.tables import (
    CROSS_FORMULAS,
    LISTED_COINS,
    PROCESSED_TICKS,
    RATES,
    RAW_TICKS,
    TICK_MESSAGES,
)


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    coins: int | None = None,
    pairs: int | None = None,
) -> DataFrame:
    """Return summary metrics for all coins and pairs, or for only the first ``coins`` and ``pairs`` displayed."""
    return boards.overview(*_build_snapshots(spark, data_dir, coins, pairs))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the eight serving tables and return their row counts."""
    store = create_scratch_store(spark)
    ticks = StoredTicks.in_folder(DataFolder(spark, data_dir))
    refresh_dashboard(
        store, Views(ticks, *_read_rates_and_formulas(spark, data_dir)), as_of
    )
    snapshot = store.snapshot()
    row_counts = (
        read_view(snapshot, name).agg(
            lit(name).alias("view_name"), count("*").alias("row_count")
        )
        for name in list_view_names(snapshot)
    )
    return reduce(DataFrame.union, row_counts).withColumn(
        "as_of", timestamp_literal(get_refresh_time(snapshot))
    )


def live_store_views(
    spark: SparkSession,
    data_dir: str,
    minutes: int = 4_320,
    days: int = 14,
    as_of: datetime = LIVE_AS_OF,
) -> DataFrame:
    """Build up-to-date tick and rate stores and return the chart points for all coins and pairs."""
    folder = DataFolder(spark, data_dir)
    stores = run_concurrently(
        spark,
        partial(_build_live_tick_store, folder),
        partial(_build_live_rate_store, folder, as_of.date()),
    )
    views = Views.of_stores(*stores, folder.read_or_empty(CROSS_FORMULAS))
    tick_points = views.serve(
        "stream_timeseries", lookback=minutes, as_of=as_of, ordered=False
    ).select(
        lit("tick").alias("kind"),
        col("coin").alias("subject"),
        col("event_time").alias("point_time"),
        col("price_usd").cast("double").alias("value"),
        "vwap_1min",
        "pct_from_vwap",
    )
    rate_points = views.serve(
        "rate_series_or_derived", lookback=days, as_of=as_of
    ).select(
        when(col("is_derived"), "derived_rate").otherwise("stored_rate").alias("kind"),
        col("currency_pair").alias("subject"),
        timestamp_micros(unix_date("rate_date") * to_micros(DAY)).alias("point_time"),
        col("rate").alias("value"),
    )
    return tick_points.unionByName(rate_points, allowMissingColumns=True)


def market_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards for the three most recently updated coins and the first six daily rates."""
    return boards.build_market_board(*_build_snapshots(spark, data_dir))


def stream_snapshot(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return each coin's latest price and deviation from the rolling mean, ranked by recency."""
    return tick_views.stream_snapshot(_ticks(spark, data_dir), limit)


def coin_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest price, mean, deviation and time as formatted strings."""
    return tick_views.format_coin_quotes(_ticks(spark, data_dir))


def stream_timeseries(
    spark: SparkSession,
    data_dir: str,
    coin: str = "BTC",
    minutes: int = 180,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return one coin's recent ticks and rolling means for the live chart."""
    return tick_views.stream_timeseries(_ticks(spark, data_dir), as_of, coin, minutes)


def stream_timeseries_widened(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each coin's ticks from the last 30 minutes, falling back to the last hour if there are none."""
    return tick_views.stream_timeseries_widened(_ticks(spark, data_dir), as_of)


def recent_events(
    spark: SparkSession, data_dir: str, limit: int = 30, coin: str | None = None
) -> DataFrame:
    """Return the most recent ticks, optionally filtered to one coin."""
    return tick_views.recent_events(_ticks(spark, data_dir), limit, coin)


def recent_events_per_coin(
    spark: SparkSession, data_dir: str, limit: int = 40
) -> DataFrame:
    """Return the ``limit`` most recent ticks for each coin."""
    return tick_views.recent_events_per_coin(_ticks(spark, data_dir), limit)


def rate_snapshot(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the latest rate per pair, deriving cross pairs that were never stored from their legs."""
    return rate_views.rate_snapshot(*_read_rates_and_formulas(spark, data_dir), limit)


def latest_rate_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored row for each pair."""
    return rate_views.latest_rate_per_pair(read_or_empty(spark, data_dir, RATES))


def latest_date_snapshot(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the stored rates for the table's latest date, ordered by source and pair."""
    return rate_views.latest_date_snapshot(read_or_empty(spark, data_dir, RATES), limit)


def rate_series(
    spark: SparkSession,
    data_dir: str,
    pair: str = "EUR/USD",
    days: int = 30,
    today: date = TODAY,
) -> DataFrame:
    """Return one pair's stored rates within the lookback window."""
    return rate_views.rate_series(
        read_or_empty(spark, data_dir, RATES), pair, today, days
    )


def derived_rate_series(
    spark: SparkSession, data_dir: str, days: int = 30, today: date = TODAY
) -> DataFrame:
    """Derive each cross pair's series from its stored legs within the lookback window."""
    rates, formulas = _read_rates_and_formulas(spark, data_dir)
    return cross_rates.derive_rate_series(
        rate_views.filter_to_lookback(rates, today, days), formulas
    )


def rate_series_or_derived(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    today: date = TODAY,
    pair: str | None = None,
) -> DataFrame:
    """Return the stored chart series for one or all pairs, falling back to the derived series if none is stored."""
    return rate_views.rate_series_or_derived(
        *_read_rates_and_formulas(spark, data_dir), today, days, pair
    )


def _build_live_tick_store(folder: DataFolder) -> Store:
    """Bootstrap a scratch store from the folder's ticks, then run the consumer over the folder's messages."""
    store = create_scratch_store(folder.spark)
    bootstrap_tick_tables(
        store,
        folder.read_or_empty(RAW_TICKS),
        processed=folder.read_or_empty(PROCESSED_TICKS),
    )
    start_consumer(
        folder.arrivals(TICK_MESSAGES, spread=True), folder.read(LISTED_COINS), store
    ).awaitTermination()
    return store


def _build_live_rate_store(folder: DataFolder, last_day: date) -> Store:
    store = rates_copy(folder.spark, folder.root)
    backfill_daily_loads(
        landed_copy(folder.spark, folder.root),
        store,
        folder.read_or_empty(CROSS_FORMULAS),
        last_day=last_day,
    )
    return store


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_or_empty(spark, data_dir, PROCESSED_TICKS)


def _read_rates_and_formulas(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_or_empty(spark, data_dir, RATES), read_or_empty(
        spark, data_dir, CROSS_FORMULAS
    )


def _build_snapshots(
    spark: SparkSession,
    data_dir: str,
    coins: int | None = None,
    pairs: int | None = None,
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        partial(stream_snapshot, spark, data_dir, coins),
        partial(rate_snapshot, spark, data_dir, pairs),
    )
