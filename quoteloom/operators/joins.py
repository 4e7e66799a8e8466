"""Join helpers that handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from quoteloom.settings import BROADCAST_ROWS

_SALT_BUCKETS = 16


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    lookup_row_count: int,
    salt_by: str = "id",
) -> DataFrame:
    """Inner join with a much smaller lookup table of known size. ``salt_by`` must vary within a join key.

    The lookup is broadcast if it is within the row threshold. Otherwise the join is salted, which also stops a
    downstream aggregate from reusing the join's partitioning; that would keep AQE from splitting skewed partitions.
    """
    if lookup_row_count <= BROADCAST_ROWS.get(df.sparkSession):
        return df.join(broadcast(lookup_df), keys)
    salted_df = df.withColumn("salt", pmod(F.hash(salt_by), lit(_SALT_BUCKETS)))
    replicated_lookup_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_lookup_df, [*keys, "salt"]).drop("salt")


def left_join_skewed(
    left_df: DataFrame, right_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Left join with a right side that may be heavily skewed, as the union of an anti join and an inner join.

    AQE can split skewed partitions on either side of an inner join, but only on the left side of a left join.
    """
    unmatched_df = left_df.join(
        right_df.select(keys).distinct(), keys, "left_anti"
    ).select(left_df.columns)
    return unmatched_df.unionByName(
        left_df.join(right_df, keys), allowMissingColumns=True
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose key is not in ``keys_df``, but only if ``keys_df`` is small enough to broadcast.

    This is a best-effort optimization, so callers must not rely on it for correctness.
    """
    max_broadcast_rows = BROADCAST_ROWS.get(df.sparkSession)
    return (
        df
        if keys_df.count() > max_broadcast_rows
        else df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    )
