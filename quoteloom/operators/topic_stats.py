"""Redelivery and key skew statistics for the tick topic."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    stack,
    xxhash64,
)

from quoteloom.functions.times import DAY, HOUR, floor_time
from quoteloom.operators.grouping import scalar_aggregate

# 2**14 buckets give a sketch of about 8 kB with a standard error below 1%.
_HLL_PRECISION_BITS = 14


def build_hourly_payload_sketches(messages: DataFrame) -> DataFrame:
    """Compute the message count and a HyperLogLog sketch of the payloads for each hour."""
    # Hash the payload first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("payload"), _HLL_PRECISION_BITS)
    by_hour = messages.filter(col("payload").isNotNull()).groupBy(
        floor_time("received_at", HOUR).alias("hour_start")
    )
    return by_hour.agg(count("*").alias("messages"), sketch.alias("sketch"))


def roll_up_sketches(hourly_sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into message counts and distinct-payload estimates by hour, by day and overall."""
    day = floor_time("hour_start", DAY)
    periods = stack(
        lit(3), lit("hour"), "hour_start", lit("day"), day, lit("all"), lit(None)
    )
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        hourly_sketches.select("*", periods.alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min(day)).alias("period_start"),
            F.sum("messages").alias("messages"),
            least(distinct_estimate, F.sum("messages")).alias("distinct_payloads"),
        )
        .drop("period")
    )


def find_hot_keys(
    messages: DataFrame, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the messages with a non-null key.

    Counts are exact, since partial aggregation before the shuffle costs no more than a sketch would.
    """
    key_counts = messages.filter(col("msg_key").isNotNull()).groupBy("msg_key")
    key_counts = key_counts.agg(count("*").alias("estimated_messages"))
    counts_with_total = key_counts.withColumn(
        "total_messages", scalar_aggregate(key_counts, F.sum("estimated_messages"))
    )
    is_hot_key = (
        col("estimated_messages") * min_share.denominator
        >= col("total_messages") * min_share.numerator
    )
    return counts_with_total.filter(is_hot_key)
