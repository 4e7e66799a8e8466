"""A log-frequency Bloom filter (Talbot and Osborne, 2007) that stores approximate counts in about 1.5 bytes per key.

Each count is quantized to a *level* on a logarithmic scale, and its key is inserted once per level up to that one.
A lookup probes levels 1, 2, ... until the first miss, so it can overestimate a level but never underestimates it.
Keys are sharded by value. Each shard is built by a single task and sized exactly for its contents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, octet_length, pmod, sequence

from quoteloom.llm.arrays import flatten_bytes, concat_ranges, mix_bits
from quoteloom.llm.staging import FILTER_BYTES, StagedTable, stage
from quoteloom.llm.worker_cache import HashCache, get_or_create_cached

PARTIAL_COUNTS_SCHEMA = "shard long, keys array<long>, counts array<int>"
REQUESTS_SCHEMA = "bundle long, shard long, keys binary"

# An insertion sets 5 bits in one 64-bit word. At 10 bits per insertion, the false positive rate is about 1 in 60.
_BITS_PER_INSERTION = 10
_NUM_HASHES = 5
_PATTERN_BITS = 13

# Probe keys in batches that fit in the CPU cache.
_KEY_BATCH_SIZE = 32_768

# Keys at or above this level need many probes and are likely to recur, so workers cache their levels.
_CACHED_LEVEL = 8

# Each level starts 25% above the previous one, so counts up to 4 are exact and the relative error is at most 1/8.
_LEVEL_RATIO = 1.25
_NUM_LEVELS = 160


def _build_level_lower_bounds() -> np.ndarray:
    lower_bounds = [0, 1]
    while len(lower_bounds) < _NUM_LEVELS + 2:
        lower_bounds.append(ceil(lower_bounds[-1] * _LEVEL_RATIO))
    return np.array(lower_bounds)


def _build_bit_patterns() -> np.ndarray:
    bit_positions = (
        mix_bits(np.arange(_NUM_HASHES << _PATTERN_BITS, dtype=np.uint64)) & 63
    )
    return np.bitwise_or.reduce(np.uint64(1) << bit_positions.reshape(_NUM_HASHES, -1))


_LEVEL_LOWER_BOUNDS = _build_level_lower_bounds()
_BIT_PATTERNS = _build_bit_patterns()

# Keys are already hashes, so one odd multiplier per level is enough to rehash them.
_MULTIPLIERS = mix_bits(np.arange(_NUM_LEVELS + 1, dtype=np.uint64)) | 1


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_LOWER_BOUNDS[:-1], counts, side="right") - 1


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return (_LEVEL_LOWER_BOUNDS[levels] + _LEVEL_LOWER_BOUNDS[levels + 1] - 1) / 2


def compute_partial_counts(keys: np.ndarray, shards: int) -> pa.RecordBatch:
    """Count occurrences in a batch of unsigned keys, returning one row per shard that has any of the keys."""
    distinct_keys, counts = np.unique(keys, return_counts=True)
    order, shard_ids, offsets = _group_by_shard(distinct_keys, shards)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "keys": pa.ListArray.from_arrays(
                offsets, distinct_keys[order].view(np.int64)
            ),
            "counts": pa.ListArray.from_arrays(offsets, counts[order].astype(np.int32)),
        }
    )


def build_level_requests(bundle_id: int, keys: np.ndarray, shards: int) -> pa.Table:
    """Build lookup requests for a bundle's distinct unsigned keys, with one row per shard that has any of the keys."""
    # return_counts makes NumPy deduplicate by sorting, which is faster here than its hash table.
    distinct_keys, _ = np.unique(keys, return_counts=True)
    order, shard_ids, offsets = _group_by_shard(distinct_keys, shards)
    packed_keys = _pack_as_binary(distinct_keys[order], offsets)
    return pa.table(
        {
            "bundle": np.full(len(shard_ids), bundle_id, np.int64),
            "shard": shard_ids,
            "keys": packed_keys,
        }
    )


def answered_levels(answers: pa.Table, shards: int, keys: np.ndarray) -> np.ndarray:
    """Return each key's level from a bundle's responses. ``keys`` must be all its distinct keys, in any order."""
    key_order = np.argsort(keys)
    shard_order, _, _ = _group_by_shard(keys[key_order], shards)
    levels = np.empty(len(keys), np.int64)
    levels[key_order[shard_order]], _ = flatten_bytes(
        answers.sort_by("shard")["levels"].combine_chunks()
    )
    return levels


@dataclass(frozen=True)
class LogBloomFilter:
    """A sharded filter stored as a table of ``shard`` and ``bits``. The table's size is measured in bytes."""

    table: StagedTable
    shards: int
    shard_keys: int

    @classmethod
    def build(
        cls, partials: DataFrame, shards: int, shard_keys: int
    ) -> "LogBloomFilter":
        """Build a filter by aggregating ``compute_partial_counts`` rows, with about ``shard_keys`` keys per shard."""
        shard_bits = partials.groupBy("shard").applyInArrow(
            _build_shard, "shard long, bits binary"
        )
        return cls(stage(shard_bits, size=octet_length("bits")), shards, shard_keys)

    def can_broadcast(self) -> bool:
        return self.table.size <= FILTER_BYTES.get(self.table.rows.sparkSession)

    def broadcast(self) -> Broadcast:
        """Broadcast all shards as one buffer for ``broadcast_levels``. Empty shards share the buffer's first word."""
        bits = bytearray(8)
        starts = np.zeros(self.shards, np.uint64)
        sizes = np.ones(self.shards, np.uint64)
        for shard, shard_bits in self.table.rows.toLocalIterator(
            prefetchPartitions=True
        ):
            starts[shard], sizes[shard] = len(bits) // 8, len(shard_bits) // 8
            bits += shard_bits
        return self.table.rows.sparkSession.sparkContext.broadcast(
            {"bits": bits, "starts": starts, "sizes": sizes}
        )

    def levels(self, requests: DataFrame, max_keys: int) -> DataFrame:
        """Return ``bundle``, ``shard`` and ``levels`` (one byte per key) for each ``build_level_requests`` row.

        Use this when the filter is too large to broadcast. Shards are replicated as needed to serve ``max_keys`` keys.
        """
        num_replicas = max(1, ceil(max_keys / (self.shards * self.shard_keys)))
        salted = requests.withColumn("copy", pmod(F.hash("bundle"), lit(num_replicas)))
        replicated = self.table.rows.withColumn(
            "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        cogrouped = salted.groupBy("shard", "copy").cogroup(
            replicated.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(
            _probe_shard, "bundle long, shard long, levels binary"
        )


def broadcast_levels(shared: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Look up the level of each unsigned key in a broadcast filter, returning 0 for absent keys."""
    words = np.frombuffer(shared.value["bits"], np.uint64)
    starts = shared.value["starts"]
    sizes = shared.value["sizes"]
    cache = get_or_create_cached(shared, "cache", HashCache)
    levels = cache.get(keys)
    cache_misses = np.flatnonzero(levels == 0)
    shard_ids = _shard_ids(keys[cache_misses], len(starts))
    levels[cache_misses] = _probe_levels(
        words, starts[shard_ids], sizes[shard_ids], keys[cache_misses]
    )
    cacheable = cache_misses[levels[cache_misses] >= _CACHED_LEVEL]
    cache.put(keys[cacheable], levels[cacheable])
    return levels


def _shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    return keys.view(np.int64) % shards


def _group_by_shard(
    keys: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that stably sort keys by shard, the distinct shard ids, and the offsets of their groups."""
    # NumPy uses a linear-time radix sort for narrow integer types.
    shard_ids = _shard_ids(keys, shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    distinct_shards, starts = np.unique(shard_ids[order], return_index=True)
    return (
        order,
        distinct_shards.astype(np.int64),
        np.append(starts, len(order)).astype(np.int32),
    )


def _pack_as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one byte string."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _word_indexes_and_masks(
    keys: np.ndarray, levels: np.ndarray | int, sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within its shard and the bit mask for each key at the given level."""
    hashes = keys * _MULTIPLIERS[levels]
    return (hashes >> 32) * sizes >> 32, _BIT_PATTERNS.take(
        (hashes << 32 >> 64 - _PATTERN_BITS).view(np.int64)
    )


def _probe_levels(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    levels = np.zeros(len(keys), np.int64)
    for batch_start in range(0, len(keys), _KEY_BATCH_SIZE):
        active = np.arange(batch_start, min(batch_start + _KEY_BATCH_SIZE, len(keys)))
        level = 0
        while len(active) and level < _NUM_LEVELS:
            level += 1
            word_indexes, masks = _word_indexes_and_masks(
                keys.take(active), level, sizes.take(active)
            )
            active = active[
                words.take((word_indexes + starts.take(active)).view(np.int64)) & masks
                == masks
            ]
            levels[active] = level
    return levels


def _build_shard(
    shard: tuple[pa.Scalar, ...], partials: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, counts = np.empty(0, np.int64), np.empty(0)
    for batch in partials:
        keys, inverse = np.unique(
            np.append(keys, batch["keys"].flatten()), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, batch["counts"].flatten()))
    levels = quantize_counts(counts)
    words = np.zeros(ceil(levels.sum() * _BITS_PER_INSERTION / 64), np.uint64)
    insert_levels = concat_ranges(np.ones_like(levels), levels)
    np.bitwise_or.at(
        words,
        *_word_indexes_and_masks(
            np.repeat(keys.view(np.uint64), levels), insert_levels, len(words)
        ),
    )
    yield pa.record_batch({"shard": [shard[0].as_py()], "bits": [words.tobytes()]})


def _probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
    packed_keys, offsets = flatten_bytes(requests["keys"].combine_chunks())
    keys = packed_keys.view(np.uint64)
    # Deduplicate first, since every bundle requests the frequent keys and those need the most probes.
    encoded = pc.dictionary_encode(keys)
    distinct = encoded.dictionary.to_numpy()
    words = np.frombuffer(
        shard["bits"][0].as_py() if len(shard) else bytes(8), np.uint64
    )
    levels = _probe_levels(
        words, np.zeros_like(distinct), np.full_like(distinct, len(words)), distinct
    ).astype(np.uint8)
    packed_levels = _pack_as_binary(
        levels[encoded.indices.to_numpy()], offsets // keys.itemsize
    )
    return pa.table(
        {
            "bundle": requests["bundle"],
            "shard": requests["shard"],
            "levels": packed_levels,
        }
    )
