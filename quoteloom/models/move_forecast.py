"""Forecast a currency pair's next absolute daily return with a linear regression on its recent returns."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    zeroifnull,
)

from quoteloom.models.linear import fit_linear
from quoteloom.operators.rate_history import pair_date_window, daily_returns
from quoteloom.sources.scratch import stage_measured

# Added to a move (in percent) before taking the log, because pegged pairs often have a move of zero.
_LOG_OFFSET = 0.01

# Upper bound on the log-scaled move between any two storable rates.
_LOG_CEILING = 9.0

_FEATURES = ["long_run", "short_run", "log_gap", "is_first"]


def build_move_features(rates: DataFrame) -> DataFrame:
    """Return each daily move in percent, with features derived only from the pair's earlier moves and the dates."""
    moves = (
        daily_returns(rates)
        .dropna(subset="log_return")
        .withColumn("actual_move", 100 * F.abs("log_return"))
    )
    normalized_move = col("actual_move") / sqrt("gap_days")

    def trailing_mean(window_size: int) -> Column:
        return avg(normalized_move).over(
            pair_date_window().rowsBetween(-window_size, -1)
        )

    return moves.select(
        "currency_pair",
        "rate_date",
        "actual_move",
        zeroifnull(_to_log_scale(trailing_mean(30))).alias("long_run"),
        zeroifnull(_to_log_scale(trailing_mean(5))).alias("short_run"),
        log("gap_days").alias("log_gap"),
        trailing_mean(5).isNull().cast("double").alias("is_first"),
    )


def forecast_moves(rates: DataFrame, cutoff: date) -> DataFrame:
    """Train a single model on the moves before ``cutoff`` and predict the moves on or after it.

    The model is fitted on a log scale so that volatile pairs do not dominate stable ones. Predictions are
    then shifted by the median residual, because the median minimizes absolute error.
    """
    is_training = col("rate_date") < cutoff
    examples, metrics = stage_measured(
        build_move_features(rates), past=count_if(is_training)
    )
    forecast = lit(0.0)
    if metrics["past"]:
        training = examples.filter(is_training)
        label = _to_log_scale(col("actual_move"))
        regression = LinearRegression(regParam=1e-3, solver="normal")
        log_prediction = fit_linear(
            regression, training, [col(name) for name in _FEATURES], label
        )
        median_residual = training.agg(
            percentile_approx(label - log_prediction, 0.5)
        ).first()[0]
        forecast = greatest(
            exp(least(log_prediction + median_residual, lit(_LOG_CEILING)))
            - _LOG_OFFSET,
            forecast,
        )
    return examples.filter(~is_training).select(
        "currency_pair", "rate_date", "actual_move", forecast.alias("predicted_move")
    )


def _to_log_scale(move: Column) -> Column:
    return log(move + _LOG_OFFSET)
