"""Reports on historical daily rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import conversion, rate_history
from quoteloom.plans.warehouse import MONTHLY_RATES, rebuild_monthly_summary
from quoteloom.queries.defaults import TODAY
from quoteloom.queries.workspace import create_scratch_store, read
from quoteloom.tables import RATES


def mean_abs_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean absolute daily change by source and date."""
    return rate_history.compute_mean_abs_change(read(spark, data_dir, RATES))


def rate_calendar_fill(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return a rate for every pair and calendar date, forward-filling weekends, holidays and outages."""
    return rate_history.forward_fill_rates(read(spark, data_dir, RATES), today)


def monthly_rate_summary(
    spark: SparkSession, data_dir: str, month: date | None = None
) -> DataFrame:
    """Build and return the warehouse table of open, high, low, close and mean rates by pair and month."""
    store = create_scratch_store(spark)
    rebuild_monthly_summary(store, read(spark, data_dir, RATES), month)
    return store.read(MONTHLY_RATES)


def daily_top_movers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top gainers and losers for each date and source."""
    return rate_history.get_top_movers(read(spark, data_dir, RATES), limit)


def rate_volatility(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Return the trailing mean rate and volatility for each pair and date."""
    return rate_history.compute_volatility(read(spark, data_dir, RATES), days)


def rate_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's maximum drawdown and recovery date."""
    return rate_history.compute_max_drawdowns(read(spark, data_dir, RATES))


def usd_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's USD value using the shortest conversion path through the stored pairs."""
    return conversion.find_usd_conversion_paths(read(spark, data_dir, RATES))


def convertible_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of mutually convertible symbols (connected components) in each date's rates."""
    return conversion.find_convertible_groups(read(spark, data_dir, RATES))
