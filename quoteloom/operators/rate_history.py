"""Time series analytics on each currency pair's daily rates.

Per-pair analyses start from ``get_daily_rates``, which deduplicates to one row per pair and date. Each
window partition is therefore bounded by the number of dates, however many duplicates were stored.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sequence,
    stddev_samp,
    struct,
    trunc,
    unix_date,
    when,
)

from quoteloom.functions.numbers import finite_or_null, is_finite, mean_abs, price_ratio
from quoteloom.operators.grouping import get_last_row_per_key
from quoteloom.tables import LOAD_ORDER, RATE_KEY


def filter_usable_rates(rates: DataFrame) -> DataFrame:
    """Keep rows with a non-null pair and date and a positive rate."""
    return rates.filter(col("rate") > 0).dropna(subset=["currency_pair", "rate_date"])


def get_daily_rates(rates: DataFrame) -> DataFrame:
    """Return the most recently loaded positive rate for each pair and date."""
    usable_df = filter_usable_rates(rates).select(
        "currency_pair", "rate_date", "rate", *LOAD_ORDER
    )
    return get_last_row_per_key(
        usable_df, ["currency_pair", "rate_date"], LOAD_ORDER
    ).drop(*LOAD_ORDER)


def pair_date_window() -> WindowSpec:
    """Return a window partitioned by currency pair and ordered by ascending date."""
    return Window.partitionBy("currency_pair").orderBy("rate_date")


def daily_returns(rates: DataFrame) -> DataFrame:
    """Return the daily rates with the ``log_return`` and ``gap_days`` since the pair's previous rate."""
    return get_daily_rates(rates).withColumns(
        {
            "log_return": log(
                price_ratio(col("rate"), lag("rate").over(pair_date_window()))
            ),
            "gap_days": datediff(
                "rate_date", lag("rate_date").over(pair_date_window())
            ),
        }
    )


def forward_fill_rates(rates: DataFrame, today: date) -> DataFrame:
    """Forward-fill each pair's rates to cover every date from its first rate through ``today``."""
    fill_end_date = coalesce(
        date_sub(lead("rate_date").over(pair_date_window()), 1), lit(today)
    )
    return (
        get_daily_rates(rates.filter(col("rate_date") <= today))
        .withColumn("last_day", fill_end_date)
        .withColumn("calendar_date", explode(sequence("rate_date", "last_day")))
        .select("currency_pair", "calendar_date", "rate", "rate_date")
        .withColumn("age_days", datediff("calendar_date", "rate_date"))
    )


def summarize_monthly_rates(rates: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and mean daily rate for each pair and month."""
    monthly_groups = get_daily_rates(rates).groupBy(
        "currency_pair", trunc("rate_date", "month").alias("month_start")
    )
    return monthly_groups.agg(
        count("*").alias("rate_days"),
        min_by("rate", "rate_date").alias("open_rate"),
        max_by("rate", "rate_date").alias("close_rate"),
        F.min("rate").alias("low_rate"),
        F.max("rate").alias("high_rate"),
        (F.sum("rate").cast("double") / count("*")).alias("mean_rate"),
    ).withColumn(
        "change_pct",
        100 * price_ratio(col("close_rate") - col("open_rate"), col("open_rate")),
    )


def compute_volatility(rates: DataFrame, days: int = 30) -> DataFrame:
    """Compute the rolling mean rate and standard deviation of log returns over each date and the preceding ``days``."""
    rolling_window = (
        Window.partitionBy("currency_pair")
        .orderBy(unix_date("rate_date"))
        .rangeBetween(-days, 0)
    )
    return daily_returns(rates).select(
        "currency_pair",
        "rate_date",
        "rate",
        avg(col("rate").cast("double")).over(rolling_window).alias("mean_rate"),
        count("log_return").over(rolling_window).alias("return_count"),
        stddev_samp("log_return").over(rolling_window).alias("volatility"),
    )


def compute_max_drawdowns(rates: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown, with its peak, trough and first recovery dates."""
    # Negate the day number so that `max` breaks ties by earliest date.
    date_tiebreaker = -unix_date("rate_date")
    running_peak = F.max(struct("rate", date_tiebreaker, "rate_date")).over(
        pair_date_window()
    )
    drawdown = price_ratio(col("peak.rate") - col("rate"), col("peak.rate"))
    trough = F.max(struct(drawdown.alias("fall"), date_tiebreaker, "rate_date", "peak"))
    drawdowns_df = get_daily_rates(rates).withColumn("peak", running_peak)
    drawdowns_df = drawdowns_df.withColumn(
        "trough", trough.over(Window.partitionBy("currency_pair"))
    )

    has_drawdown = col("trough.fall") > 0
    is_recovered = (col("rate_date") > col("trough.rate_date")) & (
        col("rate") >= col("trough.peak.rate")
    )
    return drawdowns_df.groupBy("currency_pair").agg(
        (100 * F.max("trough.fall")).alias("drawdown_pct"),
        F.min(when(has_drawdown, col("trough.peak.rate_date"))).alias("peak_date"),
        F.min(when(has_drawdown, col("trough.rate_date"))).alias("trough_date"),
        F.min(when(has_drawdown & is_recovered, col("rate_date"))).alias(
            "recovery_date"
        ),
    )


def get_top_movers(rates: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top gainers and losers by stored ``pct_change`` for each date and source."""
    keyed_df = rates.dropna(subset=RATE_KEY).select(
        *RATE_KEY, "rate", "pct_change", *LOAD_ORDER
    )
    pct_change = col("pct_change")
    partition_keys = ["rate_date", "source", "direction"]
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.abs(pct_change).desc(), "currency_pair"
    )
    # Spark applies the row_number limit in each task before the shuffle, so a large group does not cause skew.
    return (
        get_last_row_per_key(keyed_df, RATE_KEY, LOAD_ORDER)
        .filter(is_finite(pct_change) & (pct_change != 0))
        .withColumn("direction", when(pct_change > 0, "up").otherwise("down"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= limit)
        .select(
            *partition_keys,
            col("position").cast("long"),
            "currency_pair",
            "rate",
            "pct_change"
        )
    )


def compute_mean_abs_change(rates: DataFrame) -> DataFrame:
    """Compute the mean absolute stored ``pct_change`` for each source and date."""
    pct_change = col("pct_change")
    return (
        rates.dropna(subset=["source", "rate_date"])
        .groupBy("source", "rate_date")
        .agg(
            count("*").alias("stored_rows"),
            count(finite_or_null(pct_change)).alias("usable_rows"),
            mean_abs(pct_change).alias("mean_abs_change"),
        )
    )
