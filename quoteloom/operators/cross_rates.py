"""Derive cross rates, such as GBP/USD, as the ratio of two euro legs.

One formula table drives four derivations, which differ in the source of the legs: a single document,
each leg's latest row, or all stored rows for a date (for either a chart series or a backfill).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quoteloom.functions.numbers import (
    PERCENT,
    PRICE,
    nan_to_null,
    percent_change,
    price_ratio,
    snap_quotient_to_decimal,
    to_price,
)
from quoteloom.market import ANCHOR_PAIR, IMPLIED_CROSS_SOURCE, LOADED_CROSS_SOURCE
from quoteloom.operators.documents import DOCUMENT_COLUMNS, RATE_COLUMNS
from quoteloom.operators.joins import prefilter_by_keys
from quoteloom.operators.slices import Slices, running_sum
from quoteloom.settings import ROWS_PER_SLICE
from quoteloom.sources.scratch import materialize

SERVED_COLUMNS = [
    "currency_pair",
    "base",
    "quote",
    "rate",
    "prev_rate",
    "pct_change",
    "rate_date",
    "source",
]

_PAIR_COLUMNS = ["currency_pair", "base", "quote"]
_PAIR_DATE_KEYS = ["currency_pair", "rate_date"]


def derive_cross_rates(forex_rates: DataFrame, formulas: DataFrame) -> DataFrame:
    """Derive cross rates for each document that contains every leg required by its feed's formulas."""
    legs = _explode_legs(formulas).join(
        formulas.groupBy("feed_id").agg(count("*").alias("due")), "feed_id"
    )
    rates = forex_rates.drop("base", "quote").withColumnRenamed("currency_pair", "leg")
    # Repartition by document so that the per-formula aggregation and the per-document count share one shuffle.
    by_formula = rates.join(legs, ["feed_id", "leg"]).repartition("object_key")
    by_formula = by_formula.groupBy(
        *DOCUMENT_COLUMNS, "rate_date", "ingested_at", "due", *_PAIR_COLUMNS
    ).agg(
        (
            _leg_value("numerator", col("rate"))
            / _leg_value("denominator", col("rate"))
        ).alias("rate")
    )
    return (
        by_formula.withColumn(
            "made", count("rate").over(Window.partitionBy("object_key"))
        )
        .filter(col("made") == col("due"))
        .withColumn("source", lit(LOADED_CROSS_SOURCE))
        .select(*DOCUMENT_COLUMNS, *RATE_COLUMNS)
    )


def snapshot_cross_rates(latest_rates: DataFrame, formulas: DataFrame) -> DataFrame:
    """Derive the cross rates missing from ``latest_rates`` (one row per pair), skipping feeds with a missing leg."""
    stored_pairs = latest_rates.select("currency_pair")
    incomplete_feeds = (
        _explode_legs(formulas)
        .join(stored_pairs.toDF("leg"), "leg", "left_anti")
        .select("feed_id")
        .distinct()
    )
    missing_pairs = formulas.join(stored_pairs, "currency_pair", "left_anti").join(
        incomplete_feeds, "feed_id", "left_anti"
    )
    numerators, denominators = _split_rate_legs(latest_rates, "prev_rate", "rate_date")
    joined = missing_pairs.join(numerators.drop("rate_date"), "numerator_pair").join(
        denominators.drop("rate_date"), "denominator_pair"
    )
    derived_columns = {
        **_cross_rate_columns(),
        "rate_date": _anchor_leg_column("rate_date"),
        "source": lit(IMPLIED_CROSS_SOURCE),
    }
    return (
        joined.withColumns(derived_columns)
        .filter(col("rate").isNotNull())
        .select(SERVED_COLUMNS)
    )


def backfill_cross_rates(rates: DataFrame, formulas: DataFrame) -> DataFrame:
    """Return rows to insert for each formula and date that has both legs but no cross rate. Duplicate legs fan out."""
    formula_pairs = formulas.select(
        explode(array("currency_pair", "numerator_pair", "denominator_pair"))
    )
    rates = materialize(
        prefilter_by_keys(
            rates.select(*_PAIR_DATE_KEYS, "rate", "prev_rate", "ingested_at"),
            formula_pairs.toDF("currency_pair"),
        )
    )
    numerators, denominators = _split_rate_legs(rates, "prev_rate", "ingested_at")
    missing_pairs = formulas.join(numerators, "numerator_pair").join(
        rates.select(_PAIR_DATE_KEYS).distinct(), _PAIR_DATE_KEYS, "left_anti"
    )
    joined = missing_pairs.join(denominators, ["denominator_pair", "rate_date"])
    ratios = _cross_rate_columns()
    derived_columns = {
        "rate": try_divide("numerator.rate", "denominator.rate").try_cast(PRICE),
        "prev_rate": to_price(snap_quotient_to_decimal(ratios["prev_rate"])).cast(
            "double"
        ),
        "pct_change": ratios["pct_change"].try_cast(PERCENT).cast("double"),
        "source": lit(IMPLIED_CROSS_SOURCE),
        "ingested_at": _anchor_leg_column("ingested_at"),
    }
    return joined.withColumns(derived_columns).select(*SERVED_COLUMNS, "ingested_at")


def derive_rate_series(rates: DataFrame, formulas: DataFrame) -> DataFrame:
    """Derive each formula's series from all same-date combinations of its legs, ordered by date and leg ids.

    ``prev_rate`` is the rate at the previous position. Positions are computed from each leg's row numbers,
    which avoids a global sort of the join output, whose size multiplies with duplicate legs.
    """
    legs = _number_leg_rows(rates, formulas)
    numerators, denominators = _split_rate_legs(legs, "row", "divisor")
    joined = _daily_series_offsets(legs, formulas).join(
        numerators, ["numerator_pair", "rate_date"]
    )
    position = (
        col("before")
        + (col("numerator.row") - 1) * col("divisors")
        + col("denominator.divisor")
    )
    series = joined.join(denominators, ["denominator_pair", "rate_date"]).select(
        *_PAIR_COLUMNS,
        "rate_date",
        position.alias("position"),
        price_ratio(col("numerator.rate"), col("denominator.rate")).alias("rate"),
    )
    derived_columns = {
        "pct_change": percent_change(col("rate"), col("prev_rate")),
        "source": lit(IMPLIED_CROSS_SOURCE),
    }
    return (
        _with_previous_rate(series)
        .withColumns(derived_columns)
        .select("currency_pair", "position", *SERVED_COLUMNS[1:])
    )


def _number_leg_rows(rates: DataFrame, formulas: DataFrame) -> DataFrame:
    """Number rows by id within each pair and date: ``row`` counts all rows, ``divisor`` only non-zero rates."""
    legs = rates.filter(col("rate_date").isNotNull()).select(
        *_PAIR_DATE_KEYS, "id", "rate"
    )
    legs = prefilter_by_keys(
        legs, _explode_legs(formulas).select(col("leg").alias("currency_pair"))
    )
    row_numbers = {
        "row": running_sum(lit(1)),
        "divisor": running_sum((col("rate") != 0).cast("int")),
    }
    return materialize(
        Slices(legs, _PAIR_DATE_KEYS, ["id"]).with_running(legs, **row_numbers)
    )


def _daily_series_offsets(legs: DataFrame, formulas: DataFrame) -> DataFrame:
    """For each formula and date, count usable denominators (``divisors``) and earlier series rows (``before``)."""
    counts = legs.groupBy(*_PAIR_DATE_KEYS).agg(
        F.max("row").alias("rows"), F.max("divisor").alias("divisors")
    )
    numerator_counts = counts.drop("divisors").withColumnRenamed(
        "currency_pair", "numerator_pair"
    )
    denominator_counts = counts.drop("rows").withColumnRenamed(
        "currency_pair", "denominator_pair"
    )
    daily_counts = formulas.join(numerator_counts, "numerator_pair").join(
        denominator_counts, ["denominator_pair", "rate_date"]
    )
    preceding_window = (
        Window.partitionBy("currency_pair")
        .orderBy("rate_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_counts.withColumn(
        "before",
        zeroifnull(F.sum(col("rows") * col("divisors")).over(preceding_window)),
    )


def _with_previous_rate(series: DataFrame) -> DataFrame:
    """Add ``prev_rate`` with a lag over blocks that overlap by one row. Relies on positions being contiguous."""
    block_size = ROWS_PER_SLICE.get(series.sparkSession)
    own_block = expr(f"position div {block_size}")
    next_row_block = expr(f"(position + 1) div {block_size}")
    block_window = Window.partitionBy("currency_pair", "block").orderBy("position")
    return (
        series.withColumn(
            "block", explode(array_distinct(array(own_block, next_row_block)))
        )
        .withColumn("prev_rate", lag("rate").over(block_window))
        .filter(col("block") == own_block)
    )


def _explode_legs(formulas: DataFrame) -> DataFrame:
    """Explode each formula into one row per leg, with the leg's currency pair in ``leg``."""
    return formulas.withColumn(
        "leg", explode(array("numerator_pair", "denominator_pair"))
    )


def _leg_value(role: str, value: Column) -> Column:
    return F.max(when(col("leg") == col(f"{role}_pair"), value))


def _split_rate_legs(rates: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Return the rates as ``numerator`` and ``denominator`` structs for joining, excluding null or zero denominators."""

    def as_leg(role: str, df: DataFrame) -> DataFrame:
        pair = col("currency_pair").alias(f"{role}_pair")
        return df.select(pair, "rate_date", struct("rate", *columns).alias(role))

    return as_leg("numerator", rates), as_leg(
        "denominator", rates.filter(col("rate") != 0)
    )


def _cross_rate_columns() -> dict[str, Column]:
    rate = price_ratio(col("numerator.rate"), col("denominator.rate"))
    prev_rate = nan_to_null(try_divide("numerator.prev_rate", "denominator.prev_rate"))
    return {
        "rate": rate,
        "prev_rate": prev_rate,
        "pct_change": percent_change(rate, prev_rate),
    }


def _anchor_leg_column(column: str) -> Column:
    """Return ``column`` from the EUR/USD leg if the formula has one, otherwise from the numerator."""
    from_denominator = when(
        col("denominator_pair") == ANCHOR_PAIR, col("denominator")[column]
    )
    return from_denominator.otherwise(col("numerator")[column])
