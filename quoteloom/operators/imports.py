"""Parse and validate the string columns of an imported rates table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, lower, trim, when

from quoteloom.functions.evaluation import with_columns_evaluated_once
from quoteloom.functions.numbers import (
    PERCENT,
    PRICE,
    is_decimal_text,
    is_missing_text,
    parse_decimal,
    parse_number,
)
from quoteloom.functions.text import exceeds_max_length
from quoteloom.functions.times import parse_date
from quoteloom.operators.grouping import get_last_row_per_key
from quoteloom.tables import RATE_KEY

NUMERIC_COLUMN_TYPES = {"rate": PRICE, "prev_rate": PRICE, "pct_change": PERCENT}


def normalize_nullable_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace floating-point NaN and the string ``nan`` with null in ``columns``, preserving their types."""
    is_nan = {name: lower(trim(col(name).cast("string"))) == "nan" for name in columns}
    return df.withColumns({name: when(~is_nan[name], col(name)) for name in columns})


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the listed columns that exist to double, counting each row's unparseable values in ``bad_values``.

    Blanks and ``nan`` count as missing, not invalid, and ``inf`` parses as infinity. No rows are dropped and no NaN remains.
    """
    string_columns = {
        name: col(name).cast("string") for name in columns if name in df.columns
    }
    parsed_columns = {
        name: coalesce(parse_number(text), _parse_infinity(text))
        for name, text in string_columns.items()
    }
    error_flags = (
        (parsed_columns[name].isNull() & ~is_missing_text(text)).cast("int")
        for name, text in string_columns.items()
    )
    return df.withColumns({**parsed_columns, "bad_values": sum(error_flags, lit(0))})


def validate_import_lines(imports: DataFrame) -> DataFrame:
    """Add the parsed ``typed_*`` numeric and date columns, and a ``reject_reason`` for the first failed check."""
    typed_df = with_columns_evaluated_once(
        imports, typed_rate_date=parse_date(col("rate_date"))
    )
    for name, data_type in NUMERIC_COLUMN_TYPES.items():
        typed_df = with_columns_evaluated_once(
            typed_df, **{f"typed_{name}": parse_decimal(col(name), data_type)}
        )
    parse_failed = {
        name: isnull(f"typed_{name}") & ~is_missing_text(col(name))
        for name in NUMERIC_COLUMN_TYPES
    }
    reject_reason = (
        when(exceeds_max_length("currency_pair", "base", "quote", "source"), "too_long")
        .when(
            reduce(
                or_,
                (
                    parse_failed[name] & ~is_decimal_text(col(name))
                    for name in parse_failed
                ),
            ),
            "bad_number",
        )
        .when(reduce(or_, parse_failed.values()), "overflow")
        .when(col("rate_date").isNotNull() & isnull("typed_rate_date"), "bad_date")
    )
    return typed_df.withColumn("reject_reason", reject_reason)


def select_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines without a ``reject_reason``, replacing the string columns with their typed values."""
    renames = {f"typed_{name}": name for name in (*NUMERIC_COLUMN_TYPES, "rate_date")}
    return (
        validated_lines.filter(isnull("reject_reason"))
        .drop("reject_reason", *renames.values())
        .withColumnsRenamed(renames)
    )


def plan_merge(valid_lines: DataFrame, existing_rates: DataFrame) -> DataFrame:
    """Keep the last usable line per pair, date and source, and assign its merge ``action``.

    A line is inserted if its key is new, or replaces the existing rows if none has a positive rate; otherwise it is skipped.
    """
    candidates_df = get_last_row_per_key(
        valid_lines.filter(col("rate") > 0).dropna(subset=RATE_KEY),
        RATE_KEY,
        ["line_id"],
    )
    existing_stats_df = existing_rates.groupBy(*RATE_KEY).agg(
        count("*").alias("stored_rows"), F.max("rate").alias("best_rate")
    )
    action = (
        when(col("stored_rows") == 0, "inserted")
        .when(col("best_rate") > 0, "skipped")
        .otherwise("mended")
    )
    joined_df = candidates_df.join(existing_stats_df, RATE_KEY, "left").fillna(
        0, ["stored_rows"]
    )
    return joined_df.withColumn("action", action).drop("best_rate")


def _parse_infinity(text: Column) -> Column:
    sign = when(text.contains("-"), -1).otherwise(1)
    return when(text.rlike(r"(?i)\A *[+-]?inf(inity)? *\z"), sign * float("inf"))
