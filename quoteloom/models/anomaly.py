"""Per-coin baseline profiles and tick anomaly detection.

Each tick has three metrics: its price move, the gap since the coin's previous tick, and the offset between
its event time and arrival time. A coin's profile holds a threshold for each, set to a multiple of a high
quantile of its history. Quantiles are used because the history itself contains spikes and outages.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from quoteloom.functions.times import seconds_between
from quoteloom.operators.grouping import scalar_aggregate
from quoteloom.operators.jumps import with_last_quote
from quoteloom.tables import Table


class ThresholdRule(NamedTuple):
    """Defines a threshold as ``headroom`` times the ``quantile`` of historical values, with a minimum of ``floor``."""

    quantile: float
    headroom: float
    floor: float

    def learn(self, values: Column) -> Column:
        """Return an aggregate expression for the threshold of ``values``, which is null if there are no values."""
        threshold = percentile_approx(values, self.quantile, 1_000) * self.headroom
        return when(threshold < self.floor, self.floor).otherwise(threshold)


THRESHOLD_RULES = {
    "price_move": ThresholdRule(quantile=0.95, headroom=4.0, floor=0.01),
    "silence": ThresholdRule(quantile=0.95, headroom=6.0, floor=1.0),
    "clock_offset": ThresholdRule(quantile=0.9, headroom=10.0, floor=1.0),
}

# The row with a null coin is the pooled profile across all coins.
PROFILES = Table(
    "anomaly_profiles",
    ("coin string", "ticks bigint", *(f"{kind} double" for kind in THRESHOLD_RULES)),
)

# Weight, in ticks, of the pooled threshold in its weighted geometric mean with a coin's own threshold.
_POOLED_PRIOR_TICKS = 20

# Prices are stored to six decimal places, so a change of this size is rounding error rather than a move.
_PRICE_STEP = 1e-6


def history_with_previous_quote(raw_ticks: DataFrame) -> DataFrame:
    """Convert stored raw ticks to the live tick schema and add each tick's previous quote."""
    ticks = raw_ticks.filter(col("price_usd") > 0).select(
        "id",
        "coin",
        "event_time",
        col("price_usd").cast("double"),
        col("ingested_at").alias("received_at"),
    )
    return with_last_quote(ticks)


def fit_anomaly_profiles(history: DataFrame) -> DataFrame:
    """Compute per-coin and pooled thresholds from the output of ``history_with_previous_quote``."""
    thresholds = (
        rule.learn(col(kind)).alias(kind) for kind, rule in THRESHOLD_RULES.items()
    )
    return (
        history.withColumns(_anomaly_metrics())
        .rollup("coin")
        .agg(count("*").alias("ticks"), *thresholds)
    )


def find_anomalies(ticks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row for each threshold a tick exceeds; ``score`` is the observed value divided by the threshold.

    The price move is the smaller of the moves from ``last_price`` and from the ``earlier_price`` before it,
    so reverting from a spike is not flagged as a second anomaly.
    """
    pooled = scalar_aggregate(
        profiles.filter(col("coin").isNull()), first(struct(*THRESHOLD_RULES))
    )
    coin_profiles = profiles.select(
        "coin", struct("ticks", *THRESHOLD_RULES).alias("own")
    )
    enriched = ticks.join(coin_profiles, "coin", "left").withColumn("pooled", pooled)
    metrics = _anomaly_metrics() | {
        "price_move": least(
            _time_scaled_move("last_price"), _time_scaled_move("earlier_price")
        )
    }
    checks = (
        struct(
            lit(kind).alias("kind"),
            metric.alias("observed"),
            _blended_threshold(kind).alias("usual_limit"),
        )
        for kind, metric in metrics.items()
    )
    return (
        enriched.select("id", "coin", "event_time", "price_usd", inline(array(*checks)))
        .withColumn("score", col("observed") / col("usual_limit"))
        .filter(col("score") > 1)
    )


def _blended_threshold(kind: str) -> Column:
    per_coin = col("own")[kind]
    pooled = col("pooled")[kind]
    weight = col("own.ticks") / (col("own.ticks") + _POOLED_PRIOR_TICKS)
    return coalesce(
        F.pow(per_coin, weight) * F.pow(pooled, 1 - weight), per_coin, pooled
    )


def _anomaly_metrics() -> dict[str, Column]:
    """Return the metric expressions by name. ``price_move`` is in percent; the other two are in seconds."""
    gap = seconds_between("last_time", "event_time")
    return {
        "price_move": _time_scaled_move("last_price"),
        "silence": when(gap > 0, gap),
        "clock_offset": F.abs(seconds_between("event_time", "received_at")),
    }


def _time_scaled_move(price_col: str) -> Column:
    """Return the percent move from ``price_col``, with square-root-of-time (random walk) scaling since the last quote."""
    higher = greatest("price_usd", price_col)
    lower = least("price_usd", price_col)
    move = 100 * greatest(log(higher) - log(lower + _PRICE_STEP), lit(0.0))
    return when(
        isnotnull(price_col),
        move / sqrt(1 + F.abs(seconds_between("last_time", "event_time")) / 60),
    )
