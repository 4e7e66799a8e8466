"""Log-odds lookup for tokens and stems. The table is broadcast if small enough, and otherwise joined to the texts."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    explode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from quoteloom.llm.arrays import as_bytes, map_texts
from quoteloom.llm.columns import (
    text_key,
    text_or_empty,
    with_struct_fields,
    left_join_as_struct,
)
from quoteloom.llm.staging import LOG_ODDS_ENTRIES

# Alphanumeric runs longer than 40 characters are split into multiple tokens.
TOKEN_PATTERN = re.compile(r"[^\W_]{1,40}")

# A token's stem is its prefix of this length, which most inflected forms of a word share.
STEM_LENGTH = 5

# This seed makes hashes computed in Python match Spark's `xxhash64`.
_SPARK_SEED = 42


class LogOdds(NamedTuple):
    """An in-memory log-odds table sorted by ``entry_key``, using 16 bytes per token or stem."""

    keys: pa.Array = pa.array([], pa.int64())
    values: pa.Array = pa.array([], pa.float64())

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-odds, falling back to its stem's and then to 0."""
        keys = self.keys.to_numpy()
        values = self.values.to_numpy()
        result = np.zeros(len(tokens))
        if len(keys):
            for lookup_keys in _stem_and_token_keys(tokens):
                indices = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
                result = np.where(keys[indices] == lookup_keys, values[indices], result)
        return result


def entry_key(token: Column, is_stem: Column) -> Column:
    """Return a 64-bit hash key that distinguishes a stem from a token with the same spelling."""
    return when(is_stem, bitwise_not(xxhash64(token))).otherwise(xxhash64(token))


def collect_if_small(entries: DataFrame) -> LogOdds | DataFrame:
    """Collect stored ``key``/``value`` rows for ``with_log_odds_lookup``, or return them unchanged if too many."""
    if entries.count() > LOG_ODDS_ENTRIES.get(entries.sparkSession):
        return entries
    table = entries.toArrow().sort_by("key")
    return LogOdds(table["key"].combine_chunks(), table["value"].combine_chunks())


def with_log_odds_lookup(
    docs: DataFrame,
    log_odds: LogOdds | DataFrame,
    transform: Callable[[pa.Array, LogOdds], pa.Array],
    result_type: str,
) -> DataFrame:
    """Add the fields that ``transform`` computes from a batch of texts and all log-odds entries for their tokens."""
    if isinstance(log_odds, LogOdds):
        broadcast = docs.sparkSession.sparkContext.broadcast(log_odds)
        return with_struct_fields(
            docs,
            map_texts(
                text_or_empty(),
                lambda texts: transform(texts, broadcast.value),
                result_type,
            ),
        )

    @arrow_udf(result_type)
    def transform_rows(texts: pa.Array, keys: pa.Array, values: pa.Array) -> pa.Array:
        lookups = (
            LogOdds(row_keys.values, row_values.values)
            for row_keys, row_values in zip(keys, values, strict=True)
        )
        return pa.concat_arrays(
            [transform(texts.slice(i, 1), lookup) for i, lookup in enumerate(lookups)]
        )

    joined, match_col = left_join_as_struct(
        docs, _entries_by_text(docs, log_odds), text_key=text_key()
    )
    keys, values = (
        coalesce(col(match_col)["entries"][field], array())
        for field in ("key", "value")
    )
    return with_struct_fields(
        joined, transform_rows.asNondeterministic()(text_or_empty(), keys, values)
    ).drop(match_col)


def lowercase_texts(texts: pa.Array) -> Iterator[str]:
    """Lowercase texts, preserving character offsets. Only the dotted capital I would expand, so it is replaced first."""
    return (
        text.decode(errors="replace").replace("İ", "i").lower()
        for text in as_bytes(texts)
    )


def dictionary_encode_tokens(texts: Iterable[str]) -> tuple[pa.Array, list[np.ndarray]]:
    """Tokenize texts and return the distinct tokens, plus each text as an array of indices into them."""
    token_arrays = [
        pa.array(TOKEN_PATTERN.findall(text), pa.string()) for text in texts
    ]
    encoded = pa.concat_arrays(token_arrays).dictionary_encode()
    return encoded.dictionary, np.split(
        encoded.indices.to_numpy(), np.cumsum(list(map(len, token_arrays)))[:-1]
    )


def _entries_by_text(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the sorted token and stem ``entries`` for each ``text_key``. Duplicate texts are looked up once."""

    def extract_keys(texts: pa.Array) -> pa.Array:
        tokens, encoded_texts = dictionary_encode_tokens(lowercase_texts(texts))
        keys = _stem_and_token_keys(tokens)
        return pa.array(
            [np.unique(keys[:, token_ids]) for token_ids in encoded_texts],
            pa.list_(pa.int64()),
        )

    texts = docs.select(text_or_empty().alias("text")).distinct()
    keyed = texts.select(
        text_key().alias("text_key"),
        map_texts(text_or_empty(), extract_keys, "array<long>").alias("all"),
    )
    matched = keyed.select("text_key", explode("all").alias("key")).join(
        entries.hint("merge"), "key"
    )
    sorted_entries = sort_array(collect_list(struct("key", "value")))
    return (
        matched.groupBy("text_key").agg(sorted_entries.alias("entries")).hint("merge")
    )


def _stem_and_token_keys(tokens: pa.Array) -> np.ndarray:
    """Return a two-row array of ``entry_key`` values, with stems in the first row and full tokens in the second."""

    def hash_strings(values: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(xxh64_intdigest, as_bytes(values), repeat(_SPARK_SEED)),
            np.uint64,
            len(values),
        )

    return np.stack(
        [
            ~hash_strings(pc.utf8_slice_codeunits(tokens, 0, STEM_LENGTH)),
            hash_strings(tokens),
        ]
    ).view(np.int64)
