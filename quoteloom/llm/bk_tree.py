"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored as flat arrays that fit in a table row.

Each parent-child edge is keyed by the Hamming distance between the two nodes. By the triangle inequality, a query at
distance d from a node can only have matches within radius r in the subtrees under edges d - r to d + r.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quoteloom.llm.arrays import concat_ranges

_NUM_DISTANCES = 65

# Queries traverse the tree in batches, sized so that the frontier never exceeds this many (query, node) pairs.
_MAX_VISITS_PER_BATCH = 1 << 21


class BKTree(NamedTuple):
    """Node 0 is the root. ``edges`` is sorted; ``edges[i]`` is ``65 * parent + distance`` and leads to node ``i + 1``."""

    nodes: np.ndarray
    edges: np.ndarray


def build_tree(fingerprints: np.ndarray) -> BKTree:
    """Build a tree level by level from a non-empty array of distinct fingerprints."""
    nodes = fingerprints[:1]
    edges = np.empty(0, np.int64)
    pending = fingerprints[1:]
    parents = np.zeros(len(fingerprints) - 1, np.int64)
    while len(pending):
        edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
            pending, nodes[parents]
        )
        new_edges, inserted_idx, edge_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents = np.delete(len(nodes) + edge_idx, inserted_idx)
        nodes = np.append(nodes, pending[inserted_idx])
        edges = np.append(edges, new_edges)
        pending = np.delete(pending, inserted_idx)
    return BKTree(nodes, edges)


def search_tree(
    tree: BKTree, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, node indices) for all pairs within Hamming distance ``radius``."""
    batch_size = max(1, _MAX_VISITS_PER_BATCH // len(tree.nodes))
    for start in range(0, len(queries), batch_size):
        query_idx = np.arange(start, min(start + batch_size, len(queries)))
        node_idx = np.zeros_like(query_idx)
        while len(query_idx):
            distance = _hamming_distance(queries[query_idx], tree.nodes[node_idx])
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            low = np.searchsorted(
                tree.edges, node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                tree.edges,
                node_idx * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            query_idx = np.repeat(query_idx, high - low)
            node_idx = concat_ranges(low + 1, high - low)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
