"""Split byte strings into fragments so that identical windows always fall in fragments with the same anchor.

A window's *anchor* is its minimizer: the minimum hash over its fixed-length substrings, which depends only on the
window's bytes. A *fragment* covers a run of consecutive windows that share an anchor. Every window belongs to
exactly one fragment, so fragments can be partitioned by anchor without losing a match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
)

from quoteloom.llm.arrays import iter_chunk_slices, flatten_bytes, mix_bits
from quoteloom.llm.columns import bind_once

# Long strings are first split into overlapping blocks to bound both per-task array size and fragment length.
_WINDOWS_PER_BLOCK = 32_768
_CHUNK_BYTES = 65_536

_HASH_BASE = 0x9E3779B97F4A7C15

_FRAGMENT_SCHEMA = (
    "key binary, copies long, start long, end long, anchor long, recurs boolean"
)


def split_into_fragments(
    strings: DataFrame, window: int, anchor_bytes: int, with_bytes: bool
) -> DataFrame:
    """Split rows of ``key``, ``copies``, ``start`` and ``bytes`` into fragments.

    The input ``start`` is the offset of ``bytes`` in the text identified by ``key``. Each fragment inherits ``key``
    and ``copies``, and has its own ``start``, ``end``, ``anchor`` and, if ``with_bytes`` is set, ``bytes``.
    ``recurs`` is true if the anchor occurs more than once in the fragment, as it must if two of its windows are equal.
    """

    def build_blocks(data: Column) -> Column:
        def build_block(offset: Column) -> Column:
            block_bytes = substring(data, offset + 1, _WINDOWS_PER_BLOCK + window - 1)
            return struct(
                (col("start") + offset).alias("start"), block_bytes.alias("bytes")
            )

        return transform(
            sequence(lit(0), octet_length(data) - window, lit(_WINDOWS_PER_BLOCK)),
            build_block,
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["bytes"], _CHUNK_BYTES):
                yield _split_blocks(batch[chunk], window, anchor_bytes, with_bytes)

    eligible = strings.filter(octet_length("bytes") >= window)
    schema = f"{_FRAGMENT_SCHEMA}, bytes binary" if with_bytes else _FRAGMENT_SCHEMA
    return eligible.select(
        "key", "copies", inline(bind_once(col("bytes"), build_blocks))
    ).mapInArrow(split_batches, schema)


def _split_blocks(
    blocks: pa.RecordBatch, window: int, anchor_bytes: int, with_bytes: bool
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(blocks["bytes"])
    hashes = _substring_hashes(data, anchor_bytes)
    anchors = hashes
    for step in _doubling_steps(window - anchor_bytes + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])

    # A run ends where the anchor changes or after a block's last window. Runs that cross blocks are dropped.
    block_stops = offsets[1:] - window + 1
    run_bounds = np.unique(
        np.concatenate(
            [np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets[:-1], block_stops]
        )
    )
    block_ids = np.searchsorted(offsets, run_bounds[:-1], side="right") - 1
    in_block = run_bounds[:-1] < block_stops[block_ids]
    block_ids = block_ids[in_block]
    run_starts = run_bounds[:-1][in_block]
    run_stops = run_bounds[1:][in_block]

    # If a window starts with its anchor and the next window has the same anchor, that anchor must occur again later.
    anchor_positions = np.flatnonzero(hashes[: len(anchors)] == anchors)
    fragment_starts = (
        blocks["start"].to_numpy()[block_ids] + run_starts - offsets[block_ids]
    )
    columns = {
        "key": blocks["key"].take(block_ids),
        "copies": blocks["copies"].take(block_ids),
        "start": fragment_starts,
        "end": fragment_starts + run_stops - run_starts + window - 1,
        "anchor": anchors[run_starts].view(np.int64),
        "recurs": np.searchsorted(anchor_positions, run_stops - 1)
        > np.searchsorted(anchor_positions, run_starts),
    }
    if with_bytes:
        raw_bytes = data.tobytes()
        spans = zip(run_starts.tolist(), (run_stops + window - 1).tolist(), strict=True)
        columns["bytes"] = pa.array(
            [raw_bytes[start:end] for start, end in spans], pa.binary()
        )
    return pa.record_batch(columns)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(length):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 2**64)) + hashes[step:]
        )
    return mix_bits(hashes)


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to exactly ``length`` when merged with a shifted copy at each step."""
    span = 1
    while span < length:
        yield (step := min(span, length - span))
        span += step
