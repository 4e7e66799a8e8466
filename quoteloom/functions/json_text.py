"""Strict parsing of untrusted JSON strings.

Fields are decoded as variants. This distinguishes quoted from unquoted numbers and nulls from
missing keys, and one invalid value does not affect the other fields.
"""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    substring_index,
    try_variant_get,
    when,
)

from quoteloom.functions.evaluation import with_columns_evaluated_once
from quoteloom.functions.numbers import finite_or_null, parse_number

# Key of both the wrapper object and its trailing sentinel element. It is random so that input cannot forge either.
_SENTINEL_KEY = f"seal{token_hex(8)}"


def with_json_object(
    df: DataFrame, json_col: str, output_col: str, keys: list[str]
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, one variant per key; null unless it is a single JSON object.

    Unquoted ``NaN`` and ``Infinity`` are allowed because the feeds emit them. A variant cannot hold an object
    with duplicate keys, so such an object under any of ``keys`` makes the whole string unparseable.
    """
    fields = ", ".join(f"`{key}` variant" for key in keys)
    # Spark stops parsing after the first value and returns partial results for malformed input. Wrapping the input
    # in an array makes trailing text a syntax error too, and the corrupt-record field reports every error.
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['),
        col(json_col),
        lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
    )
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
    parsed = from_json(
        wrapped,
        f"{_SENTINEL_KEY} array<struct<{fields}, {_SENTINEL_KEY} boolean>>, broken string",
        options,
    )
    values = col(output_col)[_SENTINEL_KEY]
    is_single_object = (
        col(output_col)["broken"].isNull()
        & (size(values) == 2)
        & get(values, 1)[_SENTINEL_KEY]
    )
    json_object = when(is_single_object, get(values, 0).dropFields(_SENTINEL_KEY))
    return with_columns_evaluated_once(
        df.withColumn(output_col, parsed), **{output_col: json_object}
    )


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return the value if it is a finite JSON number, otherwise null."""
    is_number = substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return finite_or_null(when(is_number, value.try_cast("double")))


def json_lenient_number(value: Column) -> Column:
    """Return the value if it is a finite number, quoted or unquoted, otherwise null."""
    return finite_or_null(parse_number(value.try_cast("string")))


def json_object_as_map(value: Column) -> Column:
    """Return the value as a map of variants if it is a JSON object, otherwise null."""
    return try_variant_get(value, "$", "map<string, variant>")


def json_field(value: Column, key: str) -> Column:
    """Return the variant at ``key``, or null if the value is not an object or the key is missing."""
    return try_variant_get(value, f"$.{key}", "variant")
