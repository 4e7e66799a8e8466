"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
)

# Words are delimited by these whitespace characters.
WHITESPACE_CHARS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def digest(value: Column) -> Column:
    """Hash a string or binary value to a 16-byte join key (truncated SHA-256)."""
    return unhex(substring(sha2(value, 256), 1, 32))


def text_key() -> Column:
    """Return the join key for results that depend only on the text. Using it allows duplicate or null ids."""
    return digest(text_or_empty())


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def remove_chars(text: Column, characters: str) -> Column:
    """Remove the given characters. Literal replacement works on the raw bytes, whereas a regex would decode them."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for each element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def constant_array(values: Iterable[float]) -> Column:
    """Build an array of doubles from a single literal; ``lit`` would create one expression per element."""
    return split(lit(",".join(f"{value:.6g}" for value in values)), ",").cast(
        "array<double>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_temp_column(df: DataFrame, name: str, value: Column) -> tuple[DataFrame, str]:
    """Add an expensive expression as a uniquely named column; return (df, name). The generator prevents re-evaluation."""
    name = unique_column_name(df, name)
    return df.withColumn(name, explode(array(value))), name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct only once."""
    extended_df, temp_col = with_temp_column(df, "result_fields", struct_expr)
    return (
        extended_df.drop(*extended_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def left_join_as_struct(
    df: DataFrame, lookup_df: DataFrame, **keys: Column
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` as one struct column, null if unmatched, and return the result and that column's name.

    ``keys`` maps lookup columns to expressions on ``df``. The join is null-safe, and column names cannot collide.
    """
    match_col = unique_column_name(df, "matched_row")
    key_cols = {key: unique_column_name(df, f"own_{key}") for key in keys}
    # Compute the join keys as columns before any shuffle, so it does not have to include the text they derive from.
    keyed_df = df.withColumns({key_cols[key]: value for key, value in keys.items()})
    conditions = [col(key_cols[key]).eqNullSafe(col(match_col)[key]) for key in keys]
    return (
        keyed_df.join(
            lookup_df.select(struct("*").alias(match_col)), conditions, "left"
        ).drop(*key_cols.values()),
        match_col,
    )


def first_row_per_group(
    df: DataFrame, group_key: Column, sort_key: Column
) -> DataFrame:
    """Return the row with the smallest ``sort_key`` per group. Partial aggregation reduces hot keys to one row per task."""
    keyed_df = df.select(
        group_key.alias("group"), sort_key.alias("order"), struct("*").alias("row")
    )
    return (
        keyed_df.groupBy("group")
        .agg(min_by("row", "order").alias("row"))
        .select("row.*")
    )


def doc_id_sort_keys() -> list[Column]:
    """Return sort keys that order by ``doc_id`` ascending, nulls last."""
    return [col("doc_id").isNull(), col("doc_id")]
