"""Grouping and aggregation helpers shared across operators."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    max_by,
    percentile_approx,
    sequence,
    struct,
)

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

_COPIES_PER_BLOCK = 4_096


def get_last_row_per_key(
    df: DataFrame, keys: list[str], order: list[Column | str], **extra: Column
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls first), with any ``extra`` aggregates of the group.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in extra
    ]
    last_row = max_by(struct(*value_columns), struct(*order)).alias("picked")
    grouped_df = df.groupBy(*keys).agg(
        last_row, *(aggregate.alias(name) for name, aggregate in extra.items())
    )
    return grouped_df.select(*keys, "picked.*", *extra)


def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, which must be positive. Blocks are repartitioned before expansion."""
    remaining_copies = explode(
        sequence(num_copies.cast("long"), lit(1), lit(-_COPIES_PER_BLOCK))
    )
    blocks_df = df.select(struct("*").alias("row"), remaining_copies.alias("left_over"))
    # An explicit partition count stops AQE from coalescing partitions that are small only until they are expanded.
    repartitioned_df = blocks_df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    block_size = least("left_over", lit(_COPIES_PER_BLOCK)).cast("int")
    return repartitioned_df.select(inline(array_repeat("row", block_size)))


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over the whole DataFrame as a scalar subquery."""
    return df.agg(aggregate).scalar()


def summarize_quantiles(
    ticks: DataFrame, key: str, value: Column, suffix: str = ""
) -> DataFrame:
    """Compute the exact non-null count (``ticks``) and approximate ``p50``, ``p95`` and ``p99`` of ``value`` per key."""
    non_null_df = ticks.select(key, value.alias("value")).filter(
        col("value").isNotNull()
    )
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = (
        quantiles[index].alias(name + suffix) for index, name in enumerate(_QUANTILES)
    )
    return non_null_df.groupBy(key).agg(count("*").alias("ticks"), *quantile_columns)
