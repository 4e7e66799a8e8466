"""Exact deduplication with a two-pass Bloom filter, using only Spark SQL expressions.

The first pass counts how often each Bloom filter bit is set by the text hashes and keeps the bits set at least
twice. The second pass tests each row against those bits. A row with any bit missing is guaranteed to be unique and
skips the shuffle. Only the remaining candidates are shuffled and grouped by their full SHA-256, so a false positive
adds a little work but never drops a document.

Texts are duplicates if they are identical after removing whitespace, so null and blank texts form a single group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, sha2, struct, xxhash64

from quoteloom.llm.bloom import BloomFilter
from quoteloom.llm.columns import (
    WHITESPACE_CHARS,
    doc_id_sort_keys,
    first_row_per_group,
    text_or_empty,
    with_temp_column,
    remove_chars,
)
from quoteloom.llm.staging import stage


def find_exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Each group keeps its longest text, including whitespace. Ties go to the smallest ``doc_id``, with nulls last.
    Repeated rows all count towards ``group_size`` and get the same ``kept`` value, since they are the same document.
    Texts are scanned once, and only the ``doc_id`` and ``text`` columns are read.
    """
    hashed = stage(
        docs.select(
            "doc_id",
            _dedup_sort_key().alias("preference"),
            _text_sha256().alias("text_sha256"),
        )
    )
    unique, candidates = BloomFilter.of_repeats(hashed.rows, "text_sha256").split(
        hashed.rows, "text_sha256"
    )
    groups = stage(
        candidates.groupBy("text_sha256").agg(
            F.min("preference").alias("best"), count("*").alias("size")
        )
    )
    singletons = unique.withColumns(
        {"best": col("preference"), "size": lit(1).cast("long")}
    )
    return singletons.unionByName(
        candidates.join(groups.lookup(), "text_sha256")
    ).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        col("size").alias("group_size"),
        col("preference").eqNullSafe(col("best")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that ``find_exact_duplicate_groups`` keeps for each group, once even if that row is repeated.

    Unique documents go from the scan to the output without a shuffle.
    """
    hashed, hash_col = with_temp_column(docs, "text_sha256", _text_sha256())
    unique, candidates = BloomFilter.of_repeats(hashed, hash_col).split(
        hashed, hash_col
    )
    sort_key = struct(_dedup_sort_key(), xxhash64("text"))
    return unique.union(first_row_per_group(candidates, col(hash_col), sort_key)).drop(
        hash_col
    )


def _text_sha256() -> Column:
    return sha2(remove_chars(text_or_empty(), WHITESPACE_CHARS), 256)


def _dedup_sort_key() -> Column:
    """Return a sort key that orders the row to keep first."""
    return struct(-length(text_or_empty()), *doc_id_sort_keys())
