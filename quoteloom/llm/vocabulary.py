"""Exact corpus token counts, and an add-one smoothed unigram score used as a baseline for language models."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from quoteloom.llm.arrays import iter_chunk_slices
from quoteloom.llm.columns import (
    text_key,
    text_or_empty,
    with_struct_fields,
    left_join_as_struct,
)
from quoteloom.llm.staging import LOOKUP_ENTRIES, stage, stage_with_cleanup

# The most frequent tokens are looked up map-side. These limits keep the broadcast table under 10 MB.
_MAX_FREQUENT_TOKENS = 131_072
_MAX_FREQUENT_TOKEN_BYTES = 64

_TOKEN_STATS_SCHEMA = "text_key binary, n_tokens long, n_frequent long, log_counts double, rare array<binary>"


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``token`` and ``count``, with the total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int

    @property
    def smoothed_total(self) -> int:
        """The denominator for add-one smoothing, including one extra count shared by all out-of-vocabulary tokens."""
        return self.tokens + self.distinct + 1


def tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened tokens of all texts and each text's offsets. The empty token marks the end of a text."""
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    return token_lists.flatten().cast(
        pa.binary()
    ).dictionary_encode(), token_lists.offsets.to_numpy().astype(np.int64)


def build_vocabulary(docs: DataFrame) -> Vocabulary:
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        _count_tokens, "token binary, count long"
    )
    table = stage(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        size=col("count"),
    )
    return Vocabulary(table.rows, table.size, table.count)


def with_unigram_score(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``, the add-one smoothed log10 probability.

    Null or empty text has only the end token. Scores depend only on the text, so ids may be duplicated or null.
    Frequent tokens are broadcast because they would skew a join; only rare tokens are shuffled.
    """
    text_scores = stage_with_cleanup(
        docs.sparkSession, lambda: _scores_by_text(docs, vocabulary)
    )
    joined, match_col = left_join_as_struct(
        docs, text_scores.lookup(), text_key=text_key()
    )
    return with_struct_fields(joined, col(match_col)["scores"]).drop(match_col)


def _scores_by_text(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``text_key`` and ``scores`` struct for each distinct text."""
    spark = docs.sparkSession
    short_tokens = vocabulary.counts.filter(
        octet_length("token") <= _MAX_FREQUENT_TOKEN_BYTES
    )
    frequent = short_tokens.orderBy(desc("count"), "token").limit(
        min(_MAX_FREQUENT_TOKENS, LOOKUP_ENTRIES.get(spark))
    )
    compute_stats = partial(
        _compute_token_stats,
        spark.sparkContext.broadcast(frequent.toArrow().combine_chunks()),
    )
    texts = docs.select(text_key().alias("text_key"), text_or_empty().alias("text"))
    deduplicated = texts.mapInArrow(compute_stats, _TOKEN_STATS_SCHEMA).dropDuplicates(
        ["text_key"]
    )
    # Each rare token carries its text's key through two shuffles. A surrogate id compresses well; a digest does not.
    token_stats = stage(
        deduplicated.withColumn("number", monotonically_increasing_id())
    ).rows

    # Sum as decimal so the result does not depend on task completion order.
    log_count = F.log10(col("count") + 1).cast("decimal(18,14)")
    rare_tokens = token_stats.select("number", explode("rare").alias("token"))
    in_vocab = rare_tokens.join(
        vocabulary.counts.select("token", log_count.alias("log_count")).hint("merge"),
        "token",
    )
    rare_stats = in_vocab.groupBy("number").agg(
        count("*").alias("n_rare"), F.sum("log_count").alias("rare_log_counts")
    )
    log_counts = col("log_counts") + zeroifnull("rare_log_counts").cast("double")
    scores = struct(
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
        (log_counts - col("n_tokens") * log10(vocabulary.smoothed_total)).alias(
            "base_score"
        ),
    )
    return token_stats.join(rare_stats, "number", "left").select(
        "text_key", scores.alias("scores")
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            tokens, _ = tokenize(batch["text"][chunk])
            yield pa.record_batch(
                {"token": tokens.dictionary, "count": np.bincount(tokens.indices)}
            )


def _compute_token_stats(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each text's frequent tokens and list its remaining (rare) tokens."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            tokens, offsets = tokenize(batch["text"][chunk])
            lookup_indices = pc.index_in(tokens.dictionary, frequent.value["token"])
            counts = (
                frequent.value["count"]
                .take(lookup_indices)
                .fill_null(0)
                .to_numpy()[tokens.indices.to_numpy()]
            )
            rare_indices = np.flatnonzero(counts == 0)
            rare_offsets = np.searchsorted(rare_indices, offsets).astype(np.int32)
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"][chunk],
                    "n_tokens": np.diff(offsets),
                    "n_frequent": np.diff(offsets - rare_offsets),
                    "log_counts": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, tokens.take(rare_indices).dictionary_decode()
                    ),
                }
            )
