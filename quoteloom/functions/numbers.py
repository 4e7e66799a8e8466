"""Price parsing, rounding and comparison. Ties always round away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    format_string,
    lit,
    lower,
    nanvl,
    regexp_extract,
    trim,
    try_divide,
    when,
)

PRICE = "decimal(18,6)"
PERCENT = "decimal(10,4)"

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so ``> 0`` alone does not exclude it."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def nan_to_null(number: Column) -> Column:
    return nanvl(number, lit(None).cast("double"))


def is_decimal_text(text: Column) -> Column:
    """Check whether the string is a decimal number, allowing a sign, an exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def is_missing_text(text: Column) -> Column:
    """Check whether the string is a missing value: null, blank or ``nan`` (case-insensitive)."""
    return text.isNull() | lower(trim(text)).isin("", "nan")


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast would also accept ``1d`` or ``0x1p3``."""
    return regexp_extract(text, _DECIMAL_PATTERN, 0).try_cast("double")


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a string as a decimal, rounding directly from its digits; null if it is invalid or overflows the type."""
    magnitude = F.abs(parse_number(text))
    # Handle extreme exponents using the double, so the cast never computes a huge power of ten.
    return when(magnitude < 1e-39, lit(0).cast(decimal_type)).when(
        magnitude < 1e38, text.try_cast(decimal_type)
    )


def to_price(number: Column, decimal_type: str = PRICE) -> Column:
    """Cast a double to decimal, rounding its shortest decimal representation; null if non-finite or on overflow."""
    return number.try_cast(decimal_type)


def snap_quotient_to_decimal(quotient: Column) -> Column:
    """Round a quotient of doubles to 15 significant digits if that only removes floating-point error.

    A quotient that is mathematically a tie can be slightly smaller in binary, and ``to_price`` would round it down.
    """
    rounded = format_string("%.14e", quotient).try_cast("double")
    return when(
        F.abs(rounded - quotient) <= F.abs(quotient) * 2**-51, rounded
    ).otherwise(quotient)


def to_micro_units(price: Column) -> Column:
    """Convert a scale-6 decimal to an integer number of millionths."""
    return (price * 1_000_000).cast("long")


def price_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two scale-6 decimals and return a double; equal ratios produce identical doubles."""
    return try_divide(to_micro_units(numerator), to_micro_units(denominator))


def mean_price(total: Column, count: Column, decimal_type: str = PRICE) -> Column:
    """Compute a mean from an exact decimal sum; null on overflow. Avoids the double rounding of ``avg``."""
    return try_divide(total.try_cast("decimal(28,6)"), count).try_cast(decimal_type)


def percent_deviation(price: Column, mean: Column) -> Column:
    """Return the percent deviation of a decimal price from a decimal mean; null if undefined or out of range."""
    return (try_divide(price - mean, mean).try_cast("decimal(10,6)") * 100).cast(
        PERCENT
    )


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change between two doubles, rounded to four decimal places; null if undefined."""
    change = finite_or_null(try_divide(100 * (new - old), old))
    # The first rounding removes floating-point error, which would otherwise determine how ties round.
    return F.round(F.round(change, 12), 4)


def mean_abs(number: Column) -> Column:
    """Aggregate the finite values to their mean absolute value, or 0 if there are none."""
    return coalesce(avg(F.abs(finite_or_null(number.cast("double")))), lit(0.0))
