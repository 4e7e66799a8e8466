"""A fixed-size cache that lives as long as a Python worker holds the broadcast variable."""

from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark import Broadcast

# Each entry takes 12 bytes.
_CACHE_ENTRIES = 1_500_000


def get_or_create_cached(
    broadcast: Broadcast, name: str, factory: Callable[[], Any]
) -> Any:
    """Return the object cached as ``name``, calling ``factory`` once per worker. The broadcast value must be a dict."""
    if name not in broadcast.value:
        broadcast.value[name] = factory()
    return broadcast.value[name]


class HashCache:
    """A direct-mapped cache from 64-bit hashes to positive integers. A collision evicts the existing entry."""

    def __init__(self):
        self._slots = np.zeros(
            _CACHE_ENTRIES, [("hash", np.uint64), ("value", np.uint32)]
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cached value for each hash, or 0 on a cache miss."""
        entries = self._slots.take((hashes % len(self._slots)).view(np.int64))
        return np.where(entries["hash"] == hashes, entries["value"], 0).astype(np.int64)

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        self._slots[hashes % len(self._slots)] = np.rec.fromarrays(
            [hashes, values], self._slots.dtype
        )
