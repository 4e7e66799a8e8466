"""Alerts on live ticks: rule-based price jump detection and profile-based anomaly detection."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from quoteloom.models.anomaly import (
    PROFILES,
    find_anomalies,
    fit_anomaly_profiles,
    history_with_previous_quote,
)
from quoteloom.operators.jumps import (
    get_last_quotes,
    detect_price_jumps,
    apply_alert_cooldown,
    with_last_quote,
)
from quoteloom.operators.messages import select_valid_ticks, validate_ticks
from quoteloom.operators.smoothing import select_priced_ticks
from quoteloom.sources.scratch import materialize
from quoteloom.sources.store import Transaction, Store
from quoteloom.streaming.runner import start_ordered_job
from quoteloom.tables import Table

JUMP_ALERTS = Table(
    "jump_alerts",
    (
        "id bigint",
        "coin string",
        "event_time timestamp",
        "price_usd decimal(18,6)",
        "prev_price decimal(18,6)",
        "jump_pct double",
    ),
).split_by("event_date", of="event_time")
JUMP_QUOTES = Table(
    "jump_last_quotes",
    ("coin string", "event_time timestamp", "price_usd decimal(18,6)"),
)
LAST_ALERTS = Table("jump_last_alerts", ("coin string", "last_alert timestamp"))

ANOMALY_ALERTS = Table(
    "anomaly_alerts",
    (
        "seq bigint",
        "coin string",
        "event_time timestamp",
        "price_usd double",
        "kind string",
        "observed double",
        "usual_limit double",
        "score double",
    ),
).split_by("event_date", of="event_time")
ANOMALY_QUOTES = Table(
    "anomaly_last_quotes", ("coin string", "event_time timestamp", "price_usd double")
)

# The same rows as ANOMALY_QUOTES, with each price replaced by the previous quote's price.
EARLIER_QUOTES = replace(ANOMALY_QUOTES, name="anomaly_earlier_quotes")


def start_jump_alerts(
    ticks: DataFrame,
    store: Store,
    threshold_pct: Decimal = Decimal(1),
    quiet: timedelta = timedelta(minutes=5),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append an alert for each price jump, with a per-coin cooldown of ``quiet`` in event time."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        last_alerts = txn.read(LAST_ALERTS)
        jumps = detect_price_jumps(
            _update_last_quotes(txn, JUMP_QUOTES, batch), threshold_pct
        )
        alerts = materialize(apply_alert_cooldown(jumps, last_alerts, quiet))
        txn.append(JUMP_ALERTS, alerts)
        alert_times = last_alerts.union(alerts.select("coin", "event_time"))
        txn.overwrite(
            LAST_ALERTS,
            alert_times.groupBy("coin").agg(F.max("last_alert").alias("last_alert")),
        )

    return start_ordered_job(
        JUMP_ALERTS.name,
        select_priced_ticks(ticks),
        col("id"),
        store,
        process_batch,
        every,
    )


def train_anomaly_model(store: Store, history: DataFrame) -> DataFrame:
    """Fit, store and return anomaly profiles from raw ticks, and seed the quote state for the first live ticks."""
    with_quotes = materialize(history_with_previous_quote(history))
    with store.change() as txn:
        txn.overwrite(PROFILES, fit_anomaly_profiles(with_quotes))
        txn.overwrite(ANOMALY_QUOTES, get_last_quotes(with_quotes))
        txn.overwrite(
            EARLIER_QUOTES, get_last_quotes(_shift_to_previous_quote(with_quotes))
        )
    return store.read(PROFILES)


def start_anomaly_alerts(
    messages: DataFrame,
    listed_coins: DataFrame,
    profiles: DataFrame,
    store: Store,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Score each valid message against its coin's profile and append an alert for each threshold it exceeds."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        shifted = _shift_to_previous_quote(
            materialize(_update_last_quotes(txn, ANOMALY_QUOTES, batch))
        )
        earlier_price = col("last_price").alias("earlier_price")
        with_quotes = _update_last_quotes(txn, EARLIER_QUOTES, shifted).select(
            "tick.*", earlier_price
        )
        txn.append(
            ANOMALY_ALERTS,
            find_anomalies(with_quotes, profiles).withColumnRenamed("id", "seq"),
        )

    ticks = select_valid_ticks(validate_ticks(messages, listed_coins)).drop(
        "pair", "source"
    )
    return start_ordered_job(
        ANOMALY_ALERTS.name, ticks, col("id"), store, process_batch, every
    )


def _update_last_quotes(txn: Transaction, table: Table, ticks: DataFrame) -> DataFrame:
    """Apply ``with_last_quote`` to one batch and persist each coin's latest quote for the next batch."""
    stored_quotes = txn.read(table)
    txn.overwrite(table, get_last_quotes(ticks, stored_quotes))
    return with_last_quote(ticks, stored_quotes)


def _shift_to_previous_quote(ticks: DataFrame) -> DataFrame:
    """Replace each price with the previous quote's, keeping the original row in a ``tick`` struct.

    Looking up the last quote on the result therefore gives the price from two quotes back.
    """
    previous_price = col("last_price").alias("price_usd")
    return ticks.select(
        "id", "coin", "event_time", previous_price, struct("*").alias("tick")
    )
