"""A broadcast Bloom filter built from Spark SQL expressions, used to let rows skip an unnecessary shuffle.

Values are first hashed into a sparse filter of 2**47 bits, stored as a table with one row per set bit. That filter is
then folded down to a size based on the number of set bits. The broadcast size therefore scales with the number of
values in the filter, not with the number of rows scanned.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from quoteloom.llm.columns import left_join_as_struct
from quoteloom.llm.staging import FILTER_BYTES, stage

# All bits for a value fall in one block, a 4 KiB Spark bitmap. The false positive rate is about 1 in 200.
_BLOCK_BITS = 32_768
_BITS_PER_VALUE = 16
_NUM_HASHES = 3


class BloomFilter:
    """A blocked Bloom filter capped at ``FILTER_BYTES``. Beyond that capacity, the false positive rate increases."""

    def __init__(self, set_bits_df: DataFrame):
        staged_bits = stage(set_bits_df)
        required_blocks = ceil(
            staged_bits.count / _NUM_HASHES * _BITS_PER_VALUE / _BLOCK_BITS
        )
        self.blocks = max(
            1,
            min(
                required_blocks,
                FILTER_BYTES.get(set_bits_df.sparkSession) * 8 // _BLOCK_BITS,
            ),
        )
        bits_by_block = staged_bits.rows.groupBy(
            self._fold(col("block")).alias("block")
        )
        self._bitmaps = stage(
            bits_by_block.agg(bitmap_construct_agg("bit").alias("bitmap"))
        ).rows

    @classmethod
    def of_values(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter containing every value in the column."""
        return cls(_bits_to_set(df, column))

    @classmethod
    def of_repeats(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from the bits that are set more than once, so it contains every duplicated value."""
        return cls(
            _bits_to_set(df, column)
            .groupBy("block", "bit")
            .count()
            .filter("count > 1")
            .drop("count")
        )

    def split(self, df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Split rows by their value into (definitely absent, possibly present), without a shuffle."""
        value = col(column)
        joined_df, match_col = left_join_as_struct(
            df, broadcast(self._bitmaps), block=self._fold(_block_id(value))
        )
        num_bits_set = sum(
            _get_bit(col(match_col)["bitmap"], bit) for bit in _bit_positions(value)
        )
        may_be_present = num_bits_set.eqNullSafe(_NUM_HASHES)
        return joined_df.filter(~may_be_present).drop(match_col), joined_df.filter(
            may_be_present
        ).drop(match_col)

    def _fold(self, block: Column) -> Column:
        return pmod(block, lit(self.blocks))


def _bits_to_set(df: DataFrame, column: str) -> DataFrame:
    value = col(column)
    return df.select(
        _block_id(value).alias("block"),
        explode(array(*_bit_positions(value))).alias("bit"),
    )


def _block_id(value: Column) -> Column:
    return F.hash(value)


def _bit_positions(value: Column) -> list[Column]:
    return [
        pmod(xxhash64(value, lit(seed)), lit(_BLOCK_BITS))
        for seed in range(_NUM_HASHES)
    ]


def _get_bit(bitmap: Column, bit: Column) -> Column:
    byte = substring(bitmap, shiftright(bit, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
