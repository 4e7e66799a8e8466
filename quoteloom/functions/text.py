"""String length checks and number formatting for the dashboard."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    length,
    lit,
    translate,
)

from quoteloom.market import TEXT_WIDTHS

MISSING_VALUE_TEXT = "n/a"


def exceeds_max_length(*columns: str) -> Column:
    """Check whether any of the given string columns exceeds its maximum length in ``TEXT_WIDTHS``."""
    return coalesce(
        reduce(or_, (length(name) > TEXT_WIDTHS[name] for name in columns)), lit(False)
    )


def money_text(amount: Column) -> Column:
    """Format an amount as ``$1,234.50``, using half-even rounding."""
    return coalesce(
        concat(lit("$"), _format_two_decimals(amount)), lit(MISSING_VALUE_TEXT)
    )


def percent_text(percent: Column) -> Column:
    """Format a percentage as ``1234.50%``. Small negative values keep their sign, as in ``-0.00%``."""
    return coalesce(
        concat(translate(_format_two_decimals(percent), ",", ""), lit("%")),
        lit(MISSING_VALUE_TEXT),
    )


def _format_two_decimals(number: Column) -> Column:
    return format_number(number.cast("decimal(38,18)"), 2)
