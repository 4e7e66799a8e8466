"""Queries that train models on historical data and score later data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quoteloom.models.move_forecast import forecast_moves
from quoteloom.models.next_move import score_next_moves
from quoteloom.models.risk_tiers import assign_risk_tiers
from quoteloom.queries.defaults import RATE_CUTOFF, TICK_CUTOFF
from quoteloom.queries.workspace import create_scratch_store, read
from quoteloom.sources.folder import DataFolder
from quoteloom.streaming.alerts import (
    ANOMALY_ALERTS,
    train_anomaly_model,
    start_anomaly_alerts,
)
from quoteloom.tables import LISTED_COINS, RATES, RAW_TICKS, TICK_MESSAGES


def next_move_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TICK_CUTOFF
) -> DataFrame:
    """Return the probability that the next price is higher, and the actual outcome, per tick from ``cutoff`` on."""
    return score_next_moves(read(spark, data_dir, RAW_TICKS), cutoff)


def rate_move_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = RATE_CUTOFF
) -> DataFrame:
    """Return the predicted and actual move size for each daily rate from ``cutoff`` on."""
    return forecast_moves(read(spark, data_dir, RATES), cutoff)


def pair_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pairs into four risk tiers, from pegged to highly volatile."""
    return assign_risk_tiers(read(spark, data_dir, RATES))


def tick_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train per-coin baselines on the stored ticks and return the live messages flagged as anomalies."""
    folder = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    profiles = train_anomaly_model(store, folder.read(RAW_TICKS))
    messages = folder.arrivals(TICK_MESSAGES, spread=True)
    start_anomaly_alerts(
        messages, folder.read(LISTED_COINS), profiles, store
    ).awaitTermination()
    return store.read(ANOMALY_ALERTS).drop("event_date")
