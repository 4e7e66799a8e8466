from collections.abc import Iterable
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from quoteloom.llm import bloom
from quoteloom.llm.bk_tree import build_tree, search_tree
from quoteloom.llm.components import find_component_roots
from quoteloom.llm.near_dedup import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from quoteloom.tables import Table
from tests.builders import make_single_column_df, make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    encode_utf8,
)

EDGES = Table("links", ("left bigint", "right bigint"))


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def simhash(text: str | None) -> int:
    words = encode_utf8(text).lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in the edge list to the smallest node in its connected component."""
    components: dict[int, set] = {}
    for left, right in edges:
        component = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(component, component))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Return edge-case rows plus a chain of one-word edits whose first and last versions are not direct near-duplicates."""
    rng, edited_rows = Random(5), []
    words = generate_text(rng, 900).split()
    for doc_id in rng.sample(range(100, 200), 40):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        edited_rows.append({"doc_id": doc_id, "text": " ".join(words)})
    rows = [
        {**row, "print": simhash(row["text"])}
        for row in make_edge_case_rows(70_000) + edited_rows
    ]
    fingerprints = {row["print"] for row in rows}
    roots = find_connected_components(
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 3
    )
    assert max(hamming_distance(*pair) for pair in roots.items()) > 3
    return [{**row, "root": roots.get(row["print"], row["print"])} for row in rows]


def get_min_doc_id(rows: list[dict], root: int) -> int | None:
    return min(
        (
            row["doc_id"]
            for row in rows
            if row["root"] == root and row["doc_id"] is not None
        ),
        default=None,
    )


@given(
    st.sets(st.integers(-300, 300), min_size=1),
    st.lists(st.integers(-300, 300)),
    st.integers(0, 64),
)
def test_bk_tree_search_finds_exactly_the_pairs_within_radius(nodes, queries, radius):
    tree = build_tree(np.array(list(nodes)))
    batches = search_tree(tree, np.array(queries, np.int64), radius)
    actual = sorted(
        (query, tree.nodes[node])
        for batch in batches
        for query, node in zip(*batch, strict=True)
    )
    expected = [
        (i, node)
        for i, query in enumerate(queries)
        for node in nodes
        if hamming_distance(query, node) <= radius
    ]
    assert actual == sorted(expected)


def test_groups_match_brute_force_comparison(spark, rows):
    expected = [
        (row["doc_id"], row["print"], get_min_doc_id(rows, row["root"])) for row in rows
    ]
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize(
    "block_bits", [32_768, 1], ids=["sparse_filter", "full_filter"]
)
def test_keeps_lowest_doc_id_in_each_group(
    spark, rows, beyond_broadcast, monkeypatch, block_bits
):
    monkeypatch.setattr(bloom, "_BLOCK_BITS", block_bits)
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs, tree_size=4)
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(get_min_doc_id(rows, root),) for root in {row["root"] for row in rows}],
    )
    assert deduplicated_df.dtypes == docs.dtypes
    assert_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("radius", [1, 3])
def test_skewed_buckets_preserve_connectivity_without_emitting_all_pairs(
    spark, either_way, radius
):
    rng = Random(radius)
    clustered = {rng.getrandbits(9) for _ in range(400)}
    uniform = [rng.getrandbits(64) for _ in range(200)]
    flipped = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for value in uniform
    ]
    fingerprints = {
        to_signed_int64(value) for value in (*clustered, *uniform, *flipped)
    }
    edges = collect_rows(
        find_near_duplicate_edges(
            make_single_column_df(spark, "bigint", fingerprints).toDF("fingerprint"),
            radius,
            tree_size=1,
        )
    )
    brute_force_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert find_connected_components(edges) == find_connected_components(
        brute_force_edges
    )
    assert len(edges) < 20 * len(fingerprints)


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = Random(8)
    chain_edges = pairwise(rng.sample(range(300), 300))
    random_edges = (rng.sample(range(400, 500), 2) for _ in range(70))
    edges = [*chain_edges, *random_edges, *((leaf, 900) for leaf in range(600, 700))]
    edges_df = make_df(
        spark,
        EDGES,
        [{"left": left, "right": right} for left, right in [*edges, (999, 999)]],
    )
    assert_same_rows(
        find_component_roots(edges_df),
        [
            (node, root)
            for node, root in find_connected_components(edges).items()
            if node != root
        ],
    )
