"""Predict the direction of a coin's next price change with a logistic regression on its recent movement."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exp, lit, tanh, when, zeroifnull

from quoteloom.functions.numbers import price_ratio
from quoteloom.functions.times import MINUTE, timestamp_literal
from quoteloom.models.linear import fit_linear
from quoteloom.operators.rolling import with_rolling_mean
from quoteloom.operators.signals import has_next_tick_within
from quoteloom.operators.slices import build_tick_slices
from quoteloom.operators.smoothing import select_priced_ticks
from quoteloom.sources.scratch import stage_measured

# Features pass through tanh at several scales (in percent) so one model handles low and high volatility and spikes.
_FEATURES = ("pct_from_vwap", "last_move")
_SCALES = (0.001, 0.01, 0.1, 1.0)


def build_examples(ticks: DataFrame, horizon: timedelta = MINUTE) -> DataFrame:
    """Label the ticks whose next tick is within ``horizon`` and has a different price. Features have no look-ahead."""
    ticks = select_priced_ticks(ticks)
    slices = build_tick_slices(ticks)
    price = col("price_usd")
    ticks_with_prev = slices.with_previous(
        with_rolling_mean(ticks, slices=slices), last_price=price
    )
    ticks_with_next = slices.with_next(
        ticks_with_prev, next_time=col("event_time"), next_price=price
    )
    return ticks_with_next.filter(
        has_next_tick_within(horizon) & (col("next_price") != price)
    ).select(
        "id",
        "coin",
        "event_time",
        "next_time",
        (col("next_price") > price).alias("went_up"),
        col("pct_from_vwap").cast("double"),
        (100 * (price_ratio(price, col("last_price")) - 1)).alias("last_move"),
    )


def score_next_moves(ticks: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the labels known before ``cutoff`` and predict ``p_up`` for the examples at or after it."""
    is_training = col("next_time") < timestamp_literal(cutoff)
    examples, metrics = stage_measured(
        build_examples(ticks),
        share_up=avg(when(is_training, col("went_up").cast("int"))),
    )
    if metrics["share_up"] in (None, 0.0, 1.0):
        # The training set is empty or has a single class, so fall back to a constant probability.
        p_up = lit(0.5 if metrics["share_up"] is None else metrics["share_up"])
    else:
        features = [
            tanh(zeroifnull(name) / scale) for name in _FEATURES for scale in _SCALES
        ]
        regression = LogisticRegression(regParam=0.01, maxIter=15, tol=1e-4)
        log_odds = fit_linear(
            regression,
            examples.filter(is_training),
            features,
            col("went_up").cast("double"),
        )
        p_up = 1 / (1 + exp(-log_odds))
    holdout = examples.filter(col("event_time") >= timestamp_literal(cutoff))
    return holdout.select("id", "coin", "event_time", "went_up", p_up.alias("p_up"))
