"""Exact token counts using a two-tier map-side lookup.

Each text is split into pre-tokens. Tokens never cross a pre-token boundary, so a text's token count is the sum over its
pre-tokens. Counts for frequent pre-tokens come from a compact broadcast hash table. The rest are encoded locally and
cached for the lifetime of the worker. Pre-tokens are never shuffled.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from quoteloom.llm.arrays import iter_chunk_slices, hash_values, map_texts
from quoteloom.llm.columns import text_or_empty
from quoteloom.llm.encoders import Encoder, encoder_factory
from quoteloom.llm.worker_cache import HashCache, get_or_create_cached

_SAMPLE_TASKS = 4


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return Path(folder, name)


def with_token_count(
    docs: DataFrame,
    model_path: str | Path,
    table_size: int = 262_144,
    sample_docs: int = 10_000,
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full encoded text, excluding BOS and EOS tokens.

    Null or empty text has zero tokens. The count depends only on the text, so duplicate rows and null ids need no
    special handling. The model must not normalize text, and must be either a SentencePiece BPE with byte fallback or a
    byte-level BPE in a ``.json`` file; other models are rejected. Executors do not need access to the model file.

    The lookup table holds the ``table_size`` most frequent pre-tokens, at most, from about ``sample_docs`` documents.
    It only avoids repeated encoding, so neither parameter affects the counts.
    """
    make_encoder = encoder_factory(model_path)
    table = _build_hash_table(
        *_sample_frequent_lengths(docs, make_encoder, table_size, sample_docs)
    )
    shared = docs.sparkSession.sparkContext.broadcast(
        {"make_encoder": make_encoder, "table": table}
    )
    return docs.withColumn(
        "n_tokens", map_texts(text_or_empty(), partial(_count_tokens, shared), "long")
    )


def _count_tokens(shared: Broadcast, texts: pa.Array) -> pa.Array:
    encoder = get_or_create_cached(shared, "encoder", shared.value["make_encoder"])
    cache = get_or_create_cached(shared, "cache", HashCache)
    pre_tokens, offsets = encoder.pre_tokens(texts)
    hashes = hash_values(pre_tokens.dictionary)
    lengths = _probe_hash_table(*shared.value["table"], hashes)
    lengths[lengths == 0] = cache.get(hashes[lengths == 0])
    missing = np.flatnonzero(lengths == 0)
    lengths[missing] = encoder.lengths(pre_tokens.dictionary.take(missing))
    cache.put(hashes[missing], lengths[missing])
    counts = np.diff(
        np.append(0, lengths[pre_tokens.indices.to_numpy()]).cumsum()[offsets]
    )
    return pa.array(np.where(pc.binary_length(texts).to_numpy() > 0, counts, 0))


def _sample_frequent_lengths(
    docs: DataFrame, make_encoder: Callable[[], Encoder], k: int, sample_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and encoded lengths of a sample's top ``k`` pre-tokens. Each task emits at most ``k`` rows."""

    def partition_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder()
        top_k = pa.schema({"key": pa.binary(), "count": pa.int64()}).empty_table()
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                pre_tokens, _ = encoder.pre_tokens(batch["text"][chunk])
                chunk_counts = pa.table(
                    {
                        "key": pre_tokens.dictionary,
                        "count": np.bincount(pre_tokens.indices),
                    }
                )
                top_k = _top_k_by_count(
                    pa.concat_tables([top_k, chunk_counts]), ["key"], k
                )
        top_k = top_k.filter(pc.greater(top_k["count"], 1))
        keys = top_k["key"].combine_chunks()
        lengths = encoder.lengths(keys)
        counts = top_k["count"].to_numpy()
        yield pa.record_batch(
            {
                "hash": hash_values(keys).view(np.int64),
                "length": lengths,
                "count": counts,
            }
        )

    texts = docs.select(text_or_empty().alias("text"))
    sample = texts.sample(
        min(1.0, sample_docs / max(texts.count(), 1)), seed=0
    ).repartition(_SAMPLE_TASKS)
    partials = (
        sample.mapInArrow(partition_top_k, "hash long, length long, count long")
        .filter("length < 256")
        .toArrow()
    )
    top_k = _top_k_by_count(partials, ["hash", "length"], k)
    return top_k["hash"].to_numpy().view(np.uint64), top_k["length"].to_numpy()


def _top_k_by_count(counts: pa.Table, keys: list[str], k: int) -> pa.Table:
    totals = counts.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return (
        totals.rename_columns({"count_sum": "count"})
        .sort_by([("count", "descending")])
        .slice(0, k)
    )


def _build_hash_table(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build an open-addressing hash table (9 bytes per slot, load factor below 0.5). Length 0 marks an empty slot."""
    size = 2 * len(hashes) + 1
    keys, values, slots = (
        np.zeros(size, np.uint64),
        np.zeros(size, np.uint8),
        hashes % size,
    )
    while len(hashes):
        _, first_indices = np.unique(slots, return_index=True)
        inserted = first_indices[values[slots[first_indices]] == 0]
        keys[slots[inserted]], values[slots[inserted]] = (
            hashes[inserted],
            lengths[inserted],
        )
        hashes, lengths, slots = (
            np.delete(column, inserted)
            for column in (hashes, lengths, (slots + 1) % size)
        )
    return keys, values


def _probe_hash_table(
    keys: np.ndarray, values: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the stored length for each hash, or 0 if the hash is not in the table."""
    lengths = np.zeros(len(hashes), np.int64)
    pending = np.arange(len(hashes))
    slots = hashes % len(keys)
    while len(pending):
        is_hit = keys[slots] == hashes[pending]
        lengths[pending[is_hit]] = values[slots[is_hit]]
        is_collision = ~is_hit & (values[slots] > 0)
        pending = pending[is_collision]
        slots = (slots[is_collision] + 1) % len(keys)
    return lengths
