"""Helpers for the NumPy and Arrow code that runs inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

# Intermediate arrays are many times larger than the input text, so tasks process it in chunks of about this size.
_CHUNK_BYTES = 2 * 1024 * 1024


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each about ``chunk_bytes`` in size excluding its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    chunk_starts = np.flatnonzero(np.diff(end_offsets // chunk_bytes, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)]))


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must map a chunk of non-null texts to one result per text."""

    @arrow_udf(result_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        # Python workers are reused, so Arrow's pool would otherwise retain the peak memory of earlier batches.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    # Marked nondeterministic only to stop Spark from duplicating this expensive call in a downstream filter.
    return map_chunks.asNondeterministic()(text)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the ``len(values) + 1`` offsets that delimit them."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, as_bytes(values)), np.uint64, len(values))


def as_bytes(values: pa.Array) -> np.ndarray:
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values, so every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
