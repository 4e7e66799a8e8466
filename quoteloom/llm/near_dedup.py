"""Near-duplicate detection using SimHash fingerprints and broadcast BK-trees.

1. Compute a 64-bit fingerprint for each text and deduplicate identical fingerprints.
2. Split the bits into ``max_distance + 2`` blocks. Near-duplicates must match on two whole blocks, so each pair of
   blocks defines a *bucket* key. A fingerprint that shares no bucket with another has no near-duplicate.
3. Assign buckets with multiple fingerprints to shards and build a BK-tree per shard. An oversized bucket gets a
   dedicated shard, which can hold several trees.
4. Broadcast the trees if their measured size allows, otherwise use a shuffle join. Each fingerprint queries every
   tree in its shards. A search emits one edge per fingerprint to preserve connectivity, rather than all matching pairs.
5. Compute the connected components of those edges to get the duplicate groups.
"""

from functools import partial
from itertools import combinations, islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from quoteloom.llm.arrays import as_bytes, map_texts
from quoteloom.llm.bk_tree import BKTree, build_tree, search_tree
from quoteloom.llm.bloom import BloomFilter
from quoteloom.llm.columns import (
    doc_id_sort_keys,
    first_row_per_group,
    text_key,
    text_or_empty,
    left_join_as_struct,
    with_temp_column,
)
from quoteloom.llm.components import find_component_roots, merge_labels
from quoteloom.llm.staging import StagedTable, stage, stage_with_cleanup

_SHINGLE_SEED = 42
_VOTE_BATCH_SIZE = 65_536

# Small trees are cheapest to search, but an oversized bucket's trees are compared pairwise, so allow larger ones there.
_OVERSIZED_TREE_FACTOR = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 1_024,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Fingerprints within Hamming distance ``max_distance`` are grouped transitively. Shingles are word n-grams with
    ASCII letters lowercased; a text shorter than ``shingle_words`` is a single shingle. Null or blank text has
    fingerprint 0 and is matched like any other. Duplicate rows are preserved, and ``component_id`` is null only if
    every id in the group is null. ``tree_size`` is the target node count per tree and does not affect the result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = fingerprints.join(
        _stage_groups(fingerprints, max_distance, tree_size).lookup(),
        "fingerprint",
        "left",
    )
    return grouped.select(
        "doc_id", "fingerprint", coalesce("least_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 1_024,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest ``doc_id``, per group from ``find_near_duplicate_groups``.

    A Bloom filter lets nearly all documents without duplicates bypass the shuffle, regardless of the number of
    groups.
    """

    def find_group_members() -> DataFrame:
        fingerprints = _compute_fingerprints(docs, shingle_words)
        grouped = fingerprints.join(
            _stage_groups(fingerprints, max_distance, tree_size).lookup(), "fingerprint"
        )
        return grouped.select("text_key", "root").distinct()

    members = stage_with_cleanup(docs.sparkSession, find_group_members)
    keyed, key_col = with_temp_column(docs, "text_key", text_key())
    unique_docs, candidates = BloomFilter.of_values(members.rows, "text_key").split(
        keyed, key_col
    )
    joined, match_col = left_join_as_struct(
        candidates, members.lookup(), text_key=col(key_col)
    )
    root = col(match_col)["root"]
    # An unmatched candidate is a Bloom filter false positive. Its text is unique, so it forms a singleton group.
    group_key = struct(root, when(root.isNull(), col(key_col)))
    return unique_docs.union(
        first_row_per_group(
            joined, group_key, struct(*doc_id_sort_keys(), key_col)
        ).drop(match_col)
    ).drop(key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return (``left``, ``right``) edges between distinct fingerprints, with the connectivity of all matching pairs."""
    trees = _build_trees(fingerprints, max_distance, tree_size)
    queries = trees.rows.select(
        "shard", col("part").alias("query_part"), col("nodes").alias("queries")
    )
    tree_pairs = queries.join(trees.lookup(), "shard").filter(
        col("query_part") <= col("part")
    )

    @arrow_udf("array<struct<left long, right long>>")
    def search_udf(
        nodes_batch: pa.Array, edges_batch: pa.Array, queries_batch: pa.Array
    ) -> pa.Array:
        edge_lists = [
            _spanning_edges(BKTree(nodes, edges), queries, max_distance)
            for nodes, edges, queries in zip(
                *map(_to_numpy_arrays, (nodes_batch, edges_batch, queries_batch)),
                strict=True,
            )
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, edge_lists)], dtype=np.int32),
            pa.concat_arrays(edge_lists),
        )

    return tree_pairs.select(inline(search_udf("nodes", "edges", "queries")))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    fingerprint = map_texts(text_or_empty(), simhash_batch, "long")
    return stage(
        docs.select(
            "doc_id", text_key().alias("text_key"), fingerprint.alias("fingerprint")
        )
    ).rows


def _simhash(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SHINGLE_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _stage_groups(prints: DataFrame, max_distance: int, tree_size: int) -> StagedTable:
    """Stage each ``fingerprint`` in a multi-row group, with the group's ``root`` and minimum id (``least_id``)."""
    return stage_with_cleanup(
        prints.sparkSession, partial(_find_groups, prints, max_distance, tree_size)
    )


def _find_groups(prints: DataFrame, max_distance: int, tree_size: int) -> DataFrame:
    distinct = stage(
        prints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    roots = find_component_roots(
        find_near_duplicate_edges(distinct.rows, max_distance, tree_size)
    )
    components = stage(
        roots.union(roots.select("root", "root").distinct()).toDF("fingerprint", "root")
    )
    duplicates = distinct.rows.join(components.lookup(), "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    members = duplicates.select(
        "fingerprint", "doc_id", coalesce("root", "fingerprint").alias("root")
    )
    min_ids = stage(members.groupBy("root").agg(F.min("doc_id").alias("least_id")))
    return members.join(min_ids.lookup(), "root").drop("doc_id")


def _build_trees(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> StagedTable:
    """Stage one row per BK-tree: ``shard``, ``part``, ``nodes`` and ``edges``. Table size is measured in nodes."""
    fingerprint = col("fingerprint")
    bucket_size = col("count")
    bucket_keys = (
        xxhash64(lit(mask), fingerprint.bitwiseAND(mask))
        for mask in _bucket_masks(max_distance)
    )
    bucketed = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    shared_buckets = stage(
        bucketed.groupBy("bucket").count().filter(bucket_size > 1), bucket_size
    )
    n_shards = max(1, ceil(shared_buckets.size / tree_size))
    shard = when(bucket_size > tree_size, col("bucket")).otherwise(
        pmod("bucket", lit(n_shards))
    )
    part = pmod(
        xxhash64(fingerprint),
        F.ceil(bucket_size / (tree_size * _OVERSIZED_TREE_FACTOR)),
    )
    grouped = bucketed.join(shared_buckets.lookup(), "bucket").groupBy(
        shard.alias("shard"), part.alias("part")
    )

    @arrow_udf("nodes array<long>, edges array<long>")
    def build_tree_udf(groups: pa.Array) -> pa.Array:
        nodes, edges = zip(
            *(build_tree(np.sort(group)) for group in _to_numpy_arrays(groups)),
            strict=True,
        )
        return pa.StructArray.from_arrays(
            [pa.array(nodes), pa.array(edges)], BKTree._fields
        )

    trees = grouped.agg(collect_set(fingerprint).alias("members")).withColumn(
        "tree", build_tree_udf("members")
    )
    return stage(trees.select("shard", "part", "tree.*"), size("nodes"))


def _bucket_masks(max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each pair of bit blocks."""
    if not 0 <= max_distance <= 62:
        raise ValueError(f"max_distance must be from 0 to 62, not {max_distance}")
    n_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(offset, 64, n_blocks))
        for offset in range(n_blocks)
    ]
    return [
        (mask := left | right) - (mask >> 63 << 64)
        for left, right in combinations(blocks, 2)
    ]


def _spanning_edges(tree: BKTree, queries: np.ndarray, radius: int) -> pa.StructArray:
    """Return an edge from each matched fingerprint to the minimum of its connected component within this search."""
    values, inverse = np.unique(np.append(queries, tree.nodes), return_inverse=True)
    labels = np.arange(len(values))
    for query_idx, node_idx in search_tree(tree, queries, radius):
        labels = merge_labels(
            labels, inverse[query_idx], inverse[len(queries) + node_idx]
        )
    is_non_root = labels != np.arange(len(values))
    return pa.StructArray.from_arrays(
        [values[is_non_root], values[labels[is_non_root]]], ["left", "right"]
    )


def _to_numpy_arrays(lists: pa.Array) -> np.ndarray:
    return lists.to_numpy(zero_copy_only=False)
