"""Data quality checks for the stored rates."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    isnan,
    lead,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from quoteloom.functions.numbers import (
    finite_or_null,
    is_finite,
    nan_to_null,
    price_ratio,
)
from quoteloom.market import WATCHED_PAIRS
from quoteloom.operators.grouping import get_last_row_per_key, scalar_aggregate
from quoteloom.operators.joins import prefilter_by_keys
from quoteloom.operators.rate_history import (
    pair_date_window,
    get_daily_rates,
    filter_usable_rates,
)
from quoteloom.operators.rate_views import filter_to_latest_date, select_watchlist_rates
from quoteloom.tables import LOAD_ORDER, RATE_KEY

NULLABLE_NUMERIC_COLUMNS = ("prev_rate", "pct_change")


def has_nan() -> Column:
    """Return whether ``prev_rate`` or ``pct_change`` is NaN, which past loads wrote for unknown values."""
    return isnan("prev_rate") | isnan("pct_change")


def repair_nan(rates: DataFrame) -> DataFrame:
    """Replace NaN with null in the nullable numeric columns."""
    return rates.withColumns(
        {name: nan_to_null(col(name)) for name in NULLABLE_NUMERIC_COLUMNS}
    )


def audit_nan_counts(rates: DataFrame) -> DataFrame:
    """Return a single row of NaN counts for the whole table and for its latest date, computed in one scan."""
    is_prev_nan = isnan("prev_rate")
    is_pct_nan = isnan("pct_change")
    daily_counts_df = rates.groupBy("rate_date").agg(
        count_if(is_prev_nan).alias("prev_nan"),
        count_if(is_pct_nan).alias("pct_nan"),
        count_if(is_prev_nan & is_pct_nan).alias("both_nan"),
    )
    return daily_counts_df.agg(
        F.max("rate_date").alias("latest_rate_date"),
        *(F.sum(name).alias(name) for name in ("prev_nan", "pct_nan")),
        *(
            max_by(name, "rate_date").alias(f"latest_{name}")
            for name in ("prev_nan", "pct_nan", "both_nan")
        ),
    ).fillna(0)


def verify_latest_load(
    rates: DataFrame, pairs: Sequence[str] = WATCHED_PAIRS
) -> DataFrame:
    """Return the watchlist rows for the latest date, each with that date's NaN counts across all pairs."""
    latest_df = filter_to_latest_date(rates)
    nan_counts = struct(
        count_if(isnan("prev_rate")).alias("prev_nan_rows"),
        count_if(isnan("pct_change")).alias("pct_nan_rows"),
    )
    return (
        select_watchlist_rates(latest_df, pairs)
        .withColumn("counts", scalar_aggregate(latest_df, nan_counts))
        .select("*", "counts.*")
        .drop("counts")
    )


def audit_changes(rates: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return rows whose ``pct_change`` is missing, cannot be recomputed, or differs from the recomputed value."""
    prev_rate = col("prev_rate")
    stored_pct = finite_or_null(col("pct_change"))
    expected_pct = col("expected_pct")
    recomputed_pct = when(
        is_finite(prev_rate) & (prev_rate > 0),
        100 * (col("rate") - prev_rate) / prev_rate,
    )
    # The epsilon keeps floating-point error from flagging a difference exactly equal to the tolerance.
    finding = (
        when(expected_pct.isNotNull() & stored_pct.isNull(), "missing")
        .when(expected_pct.isNull() & stored_pct.isNotNull(), "unfounded")
        .when(F.abs(stored_pct - expected_pct) > tolerance + 1e-12, "wrong")
    )
    comparison_df = rates.select(
        "id",
        "currency_pair",
        "rate_date",
        "pct_change",
        recomputed_pct.alias("expected_pct"),
    )
    return comparison_df.withColumn("finding", finding).filter(
        col("finding").isNotNull()
    )


def cross_rate_drift(
    rates: DataFrame, formulas: DataFrame, tolerance_pct: Decimal = Decimal("0.1")
) -> DataFrame:
    """Find dates on which a stored cross rate deviates from the ratio of its legs by more than the tolerance."""
    pair_columns = {
        "stored_rate": "currency_pair",
        "above": "numerator_pair",
        "below": "denominator_pair",
    }
    required_pairs_df = formulas.withColumn(
        "needed", explode(array(*pair_columns.values()))
    )
    filtered_df = prefilter_by_keys(
        rates, required_pairs_df.select(col("needed").alias("currency_pair"))
    )
    joined_df = (
        get_daily_rates(filtered_df)
        .withColumnRenamed("currency_pair", "needed")
        .join(required_pairs_df, "needed")
    )
    pivoted_df = joined_df.groupBy("currency_pair", "rate_date").agg(
        *(
            F.max(when(col("needed") == col(pair_column), col("rate"))).alias(name)
            for name, pair_column in pair_columns.items()
        )
    )
    # Cross-multiply in decimal arithmetic so that the comparison is exact at the tolerance boundary.
    deviation = col("stored_rate") * col("below") - col("above")
    return pivoted_df.filter(
        F.abs(deviation) > col("above") * lit(tolerance_pct / 100)
    ).select(
        "currency_pair",
        "rate_date",
        "stored_rate",
        price_ratio(col("above"), col("below")).alias("implied_rate"),
        (100 * deviation.cast("double") / col("above")).alias("drift_pct"),
    )


def find_rate_gaps(rates: DataFrame, today: date) -> DataFrame:
    """Find the date ranges without a usable rate, from each pair's first usable date through ``today``."""
    rate_dates_df = (
        filter_usable_rates(rates)
        .filter(col("rate_date") <= today)
        .select("currency_pair", "rate_date")
        .distinct()
    )
    gaps_df = rate_dates_df.select(
        "currency_pair",
        date_add("rate_date", 1).alias("gap_start"),
        coalesce(
            date_sub(lead("rate_date").over(pair_date_window()), 1), lit(today)
        ).alias("gap_end"),
    )
    start, end = col("gap_start"), col("gap_end")
    return gaps_df.filter(start <= end).withColumns(
        {
            "missing_days": datediff(end, start) + 1,
            "missing_weekdays": (
                _count_weekdays_before(date_add(end, 1)) - _count_weekdays_before(start)
            ).cast("int"),
            "is_open": end == today,
        }
    )


def deduplicate_rates(rates: DataFrame) -> DataFrame:
    """Keep the most recently loaded row per pair, date and source, adding ``copies`` and ``distinct_rates`` counts.

    Rows with a null in any key column are never treated as duplicates.
    """
    has_complete_key = (
        col("currency_pair").isNotNull()
        & col("rate_date").isNotNull()
        & col("source").isNotNull()
    )
    keyed_df = rates.withColumn("loner", when(~has_complete_key, col("id")))
    count_aggregates = {"copies": count("*"), "distinct_rates": count_distinct("rate")}
    return get_last_row_per_key(
        keyed_df, [*RATE_KEY, "loner"], LOAD_ORDER, **count_aggregates
    ).select(*rates.columns, *count_aggregates)


def _count_weekdays_before(day: Column) -> Column:
    """Count the weekdays from a fixed reference Monday up to, but excluding, ``day``."""
    elapsed_days = datediff(day, lit(date(2001, 1, 1)))
    return floor(elapsed_days / 7) * 5 + least(pmod(elapsed_days, lit(7)), lit(5))
