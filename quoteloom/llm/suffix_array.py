"""Suffix array construction for one shard's bytes, using bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading eight bytes, and each stores a *pointer* to the end of its bucket. Suffixes
that share their first d bytes sort in the same order as the suffixes at offset d, so a bucket is refined by sorting on
the pointers at that offset. Pointers are updated in place, so they are visible to later buckets in the same round and
to the next round, which refines the remaining ties at twice the offset.
"""

import numpy as np

GRAM_BYTES = 8

# Approximate number of suffixes per refinement batch. A bucket is never split across batches.
_SUFFIXES_AT_ONCE = 32_768


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the suffixes of ``data``, sorted by at least their first ``depth`` bytes."""
    prefix_keys = _prefix_sort_keys(data)
    order = np.argsort(prefix_keys)
    pointers = np.zeros(len(data) + depth, np.int64)
    tied = _split_buckets(order, pointers, np.arange(len(data)), prefix_keys[order])
    offset = GRAM_BYTES
    while offset < depth and len(tied):
        bucket_ends = np.unique(
            pointers[order[tied[_SUFFIXES_AT_ONCE::_SUFFIXES_AT_ONCE]]]
        )
        batches = np.split(tied, np.searchsorted(tied, bucket_ends))
        tied = np.concatenate(
            [
                _refine_buckets(order, pointers, slots, offset)
                for slots in batches
                if len(slots)
            ]
        )
        offset *= 2
    return order


def find_adjacent_prefix_matches(
    data: np.ndarray, order: np.ndarray, length: int
) -> np.ndarray:
    """Return each index ``i`` where suffixes ``order[i]`` and ``order[i + 1]`` share their first ``length`` bytes."""
    prefix_keys = _prefix_sort_keys(data)
    matches = np.arange(len(order) - 1)
    for offset in (length - GRAM_BYTES, *range(0, length - GRAM_BYTES, GRAM_BYTES)):
        matches = matches[
            prefix_keys[order[matches] + offset]
            == prefix_keys[order[matches + 1] + offset]
        ]
    return matches


def _prefix_sort_keys(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes starting at each position into an integer that preserves lexicographic order."""
    padded = np.append(data, np.zeros(GRAM_BYTES, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def _refine_buckets(
    order: np.ndarray, pointers: np.ndarray, slots: np.ndarray, offset: int
) -> np.ndarray:
    suffixes = order[slots]
    keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
    sort_indices = np.argsort(keys)
    order[slots] = suffixes[sort_indices]
    return _split_buckets(order, pointers, slots, keys[sort_indices])


def _split_buckets(
    order: np.ndarray, pointers: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Assign each run of equal keys to its own bucket and return the slots that are still tied."""
    run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    run_lengths = np.diff(run_ends, prepend=-1)
    pointers[order[slots]] = np.repeat(slots[run_ends] + 1, run_lengths)
    return slots[np.repeat(run_lengths > 1, run_lengths)]
