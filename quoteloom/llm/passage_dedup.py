"""Exact substring deduplication: remove every repeated passage in a corpus using sharded suffix arrays.

A suffix array over the whole corpus would be many times its size and too large for one machine, so the input is
reduced first, without losing any matches:

1. Split texts into fragments by anchor and shuffle only the anchors. A fragment with a unique anchor cannot contain
   a duplicate window, which filters out most of the corpus.
2. Deduplicate and count the remaining fragments, so a passage with a million copies is sorted only once.
3. Partition the fragments by anchor into fixed-size shards. Sort each shard's suffixes by bucket-pointer refinement
   and compare adjacent suffixes byte for byte.
4. Reprocess skewed anchors (those with too many distinct fragments for one shard, such as boilerplate) recursively
   with longer anchors. The last level uses the whole window as the anchor, so distinct windows never share one.
"""

from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from quoteloom.llm.arrays import flatten_bytes
from quoteloom.llm.columns import (
    digest,
    bind_once,
    text_key,
    text_or_empty,
    with_struct_fields,
    left_join_as_struct,
)
from quoteloom.llm.fragments import split_into_fragments
from quoteloom.llm.staging import StagedTable, stage, stage_with_cleanup
from quoteloom.llm.suffix_array import (
    GRAM_BYTES,
    find_adjacent_prefix_matches,
    build_suffix_array,
)

_SPANS_TYPE = "array<struct<start long, end long>>"

# A suffix array over roughly this many bytes fits in the CPU cache.
_SORT_BYTES = 98_304


def with_duplicate_passages_removed(
    docs: DataFrame, window: int = 200, shard_bytes: int = 1_048_576
) -> DataFrame:
    """Add ``removed``, the maximal duplicate byte spans ``[start, end)``, and ``kept_bytes``, the remaining text.

    A byte is removed if it is in a substring of ``window`` UTF-8 bytes that also occurs at another position in the
    input, including overlapping positions in the same text. Every occurrence is removed, so duplicate rows of at least
    ``window`` bytes lose all their text. Matches never cross document boundaries. Null, empty and short texts lose no
    bytes, and ids are ignored. A span boundary may split a multi-byte character in ``kept_bytes``. ``shard_bytes``
    does not affect the result.
    """
    if window < GRAM_BYTES:
        raise ValueError(
            f"the window must have at least {GRAM_BYTES} bytes, not {window}"
        )
    data = text_or_empty().cast("binary")
    texts = docs.select(
        text_key().alias("key"),
        lit(1).cast("long").alias("copies"),
        data.alias("bytes"),
    )
    find_spans = partial(_find_duplicate_spans, texts, window, window // 4, shard_bytes)
    spans = stage_with_cleanup(docs.sparkSession, find_spans, size("spans"))
    joined, match_col = left_join_as_struct(docs, spans.lookup(), key=text_key())
    removed = coalesce(col(match_col)["spans"], array().cast(_SPANS_TYPE))
    kept_bytes = bind_once(data, lambda text_bytes: _remove_spans(text_bytes, removed))
    return with_struct_fields(
        joined, struct(removed.alias("removed"), kept_bytes.alias("kept_bytes"))
    ).drop(match_col)


def _find_duplicate_spans(
    texts: DataFrame, window: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the maximal duplicate ``spans`` of each key that has any, given rows of ``key``, ``copies``, ``bytes``."""
    passages = stage_with_cleanup(
        texts.sparkSession,
        partial(_find_candidate_passages, texts, window, anchor_bytes),
    )
    fragments = split_into_fragments(
        passages.rows, window, anchor_bytes, with_bytes=True
    )
    n_bytes = octet_length("bytes")
    distinct = stage(
        fragments.groupBy("anchor", "bytes").agg(F.sum("copies").alias("copies")),
        n_bytes,
    )
    duplicates = stage(
        _find_duplicates_in_fragments(distinct, window, anchor_bytes, shard_bytes).toDF(
            "fragment", "low", "high"
        )
    )
    occurrences = fragments.select(
        "key", "start", digest(col("bytes")).alias("fragment")
    )
    occurrences = occurrences.join(duplicates.rows.hint("merge"), "fragment")
    return _merge_spans_by_key(
        occurrences.selectExpr("key", "start + low AS start", "start + high AS end")
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the passages covered by fragments whose anchor occurs more than once."""

    def find_candidate_spans() -> DataFrame:
        full_texts = texts.withColumn("start", lit(0).cast("long"))
        fragments = stage(
            split_into_fragments(full_texts, window, anchor_bytes, with_bytes=False)
        ).rows
        occurrence_count = F.sum(col("copies") + col("recurs").cast("long")).alias(
            "uses"
        )
        repeated_anchors = stage(
            fragments.groupBy("anchor")
            .agg(occurrence_count)
            .filter("uses > 1")
            .select("anchor")
        )
        # Use a sort-merge join: with dozens of anchors and fragments per document, neither side is worth broadcasting.
        return _merge_spans_by_key(
            fragments.join(repeated_anchors.rows.hint("merge"), "anchor", "left_semi")
        )

    def extract_passages(data: Column) -> Column:
        def extract_passage(span: Column) -> Column:
            return struct(
                span["start"].alias("start"),
                _slice_bytes(data, span["start"], span["end"]).alias("bytes"),
            )

        return transform("spans", extract_passage)

    spans = stage_with_cleanup(texts.sparkSession, find_candidate_spans, size("spans"))
    return texts.join(spans.lookup(), "key").select(
        "key", "copies", inline(bind_once(col("bytes"), extract_passages))
    )


def _find_duplicates_in_fragments(
    distinct_fragments: StagedTable, window: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return duplicate spans within distinct fragments as ``key`` (the fragment's digest), ``start`` and ``end``."""
    fragments = distinct_fragments.rows.withColumn("key", digest(col("bytes")))
    shard = pmod(
        xxhash64("anchor"), lit(max(1, ceil(distinct_fragments.size / shard_bytes)))
    )

    def search_shards(df: DataFrame) -> DataFrame:
        shards = df.withColumn("shard", shard).groupBy("shard")
        return shards.applyInArrow(
            lambda table: _repeats_in_shard(table, window),
            "key binary, start long, end long",
        )

    if anchor_bytes == window or distinct_fragments.size <= shard_bytes:
        return search_shards(fragments)
    anchor_sizes = fragments.groupBy("anchor").agg(
        F.sum(octet_length("bytes")).alias("size")
    )
    skewed_anchors = stage(
        anchor_sizes.filter(col("size") > shard_bytes).select("anchor")
    )
    if not skewed_anchors.count:
        return search_shards(fragments)
    skewed_fragments = fragments.join(
        skewed_anchors.lookup(), "anchor", "left_semi"
    ).drop("anchor")
    regular_fragments = fragments.join(skewed_anchors.lookup(), "anchor", "left_anti")
    # Full-window anchors produce one fragment per position, so use them only if slightly shorter ones leave skew.
    next_anchor_bytes = min(
        length for length in (window * 7 // 8, window) if length > anchor_bytes
    )
    skewed_spans = _find_duplicate_spans(
        skewed_fragments, window, next_anchor_bytes, shard_bytes
    )
    return search_shards(regular_fragments).union(
        skewed_spans.select("key", inline("spans"))
    )


def _repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find a shard's duplicate spans in batches of whole anchors, since different anchors never share a window."""
    fragments = shard.sort_by("anchor")
    _, anchor_starts = np.unique(fragments["anchor"], return_index=True)
    _, offsets = flatten_bytes(fragments["bytes"].combine_chunks())
    batch_starts = anchor_starts[
        np.diff(offsets[anchor_starts] // _SORT_BYTES, prepend=-1) > 0
    ]
    batches = (
        fragments[start:end] for start, end in pairwise([*batch_starts, len(fragments)])
    )
    return pa.concat_tables(
        [_find_duplicates_with_suffix_array(batch, window) for batch in batches]
    ).combine_chunks()


def _find_duplicates_with_suffix_array(fragments: pa.Table, window: int) -> pa.Table:
    data, offsets = flatten_bytes(fragments["bytes"].combine_chunks())
    fragment_idx = np.repeat(np.arange(len(fragments)), np.diff(offsets))
    is_window_start = np.arange(len(data)) + window <= offsets[fragment_idx + 1]
    suffix_array = build_suffix_array(data, window)
    suffix_array = suffix_array[is_window_start[suffix_array]]
    matches = find_adjacent_prefix_matches(data, suffix_array, window)

    is_duplicate = is_window_start & (fragments["copies"].to_numpy()[fragment_idx] > 1)
    is_duplicate[suffix_array[matches]] = is_duplicate[suffix_array[matches + 1]] = True
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    keys = fragments["key"].take(fragment_idx[run_starts])
    base_offsets = offsets[fragment_idx[run_starts]]
    return pa.table(
        {
            "key": keys,
            "start": run_starts - base_offsets,
            "end": run_ends + window - 1 - base_offsets,
        }
    )


def _merge_spans_by_key(df: DataFrame) -> DataFrame:
    """Collect each key's sorted, distinct ``spans``, merging those that are adjacent or overlap.

    The spans cover disjoint runs of fixed-length windows, so sorting by start also sorts by end.
    """

    def merge_spans(spans: Column) -> Column:
        opening_spans = F.filter(
            spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
        )
        last_idx = size(spans) - 1
        closing_spans = F.filter(
            spans,
            lambda span, i: (i == last_idx)
            | (get(spans, i + 1)["start"] > span["end"]),
        )
        return arrays_zip(opening_spans["start"], closing_spans["end"]).cast(
            _SPANS_TYPE
        )

    spans_by_key = df.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return spans_by_key.select(
        "key", bind_once(sort_array("spans"), merge_spans).alias("spans")
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. Casting to string and back for the concatenation preserves them."""
    starts = concat(array(lit(0).cast("long")), spans["end"])
    ends = concat(spans["start"], array(octet_length(data).cast("long")))
    gaps = zip_with(
        starts, ends, lambda start, end: _slice_bytes(data, start, end).cast("string")
    )
    return concat_ws("", gaps).cast("binary")
