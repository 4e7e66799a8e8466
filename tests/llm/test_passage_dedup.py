from collections import Counter
from itertools import groupby
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quoteloom.llm import passage_dedup, suffix_array
from quoteloom.llm.passage_dedup import with_duplicate_passages_removed
from tests.compare import collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    encode_utf8,
)


def assert_matches_reference(spark, rows: list[dict], window: int, **options) -> None:
    """Assert that passage deduplication matches a brute-force count of every byte window in every text."""
    texts = [encode_utf8(row["text"]) for row in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    deduplicated_df = with_duplicate_passages_removed(
        make_documents_df(spark, rows), window, **options
    )
    actual = collect_rows(deduplicated_df, "text", "removed", "kept_bytes")
    assert sorted(encode_utf8(text) for text, _, _ in actual) == sorted(texts)
    for text, removed_spans, kept_bytes in actual:
        data, duplicate_mask = encode_utf8(text), bytearray(len(encode_utf8(text)))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        assert removed_spans == [{"start": run[0], "end": run[-1] + 1} for run in runs]
        assert kept_bytes == bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
    assert_columns_preserved(deduplicated_df, "removed")


@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"a" * 20]), min_size=1
    ),
    st.integers(1, 90),
)
def test_suffix_array_is_sorted_up_to_given_depth(parts, depth):
    data = b"".join(parts) + b"$"
    with patch.object(suffix_array, "_SUFFIXES_AT_ONCE", 5):
        order = suffix_array.build_suffix_array(np.frombuffer(data, np.uint8), depth)
    assert [data[i : i + depth] for i in order] == sorted(
        data[i : i + depth] for i in range(len(data))
    )


def test_removes_duplicate_passages_of_at_least_window_length(spark, either_way):
    rng = Random(11)
    rows = make_edge_case_rows(20_000)
    longest_text = max((row["text"] or "" for row in rows), key=len)
    passages = [rng.randbytes(500).hex()[:length] for length in (199, 200, 201, 900)]
    texts = [
        f"{generate_text(rng, 30)}{delimiter}{passage}{delimiter}{generate_text(rng, 9)}"
        for passage in passages
        for delimiter in "éè-"
    ]
    repeated_text = generate_text(rng, 60)
    split_text = rng.randbytes(150).hex()
    texts += [
        f"{repeated_text}|{repeated_text}",
        split_text[:150],
        split_text[150:],
        split_text,
        "x" * 200,
        "y" * 201,
        "abc" * 30_000,
    ]
    texts += [longest_text[i : i + 300] for i in range(28_000, 34_000, 301)]
    assert_matches_reference(
        spark, rows + make_document_rows(texts), 200, shard_bytes=20_000
    )


@pytest.mark.parametrize("window", [8, 21])
def test_finds_all_duplicate_passages_in_random_text(spark, window):
    rng = Random(window)
    alphabet = "abcd" if window < 10 else "ab"
    assert_matches_reference(
        spark,
        make_document_rows(
            "".join(rng.choices(alphabet, k=rng.randrange(150))) for _ in range(300)
        ),
        window,
    )


def test_skewed_anchor_is_split_without_missing_duplicates(spark, monkeypatch):
    rng = Random(12)
    original_find_repeats = passage_dedup._repeats_in_shard

    def find_repeats_with_size_check(fragments, window):
        assert fragments["bytes"].nbytes < 10_000
        return original_find_repeats(fragments, window)

    monkeypatch.setattr(
        passage_dedup, "_repeats_in_shard", find_repeats_with_size_check
    )
    shared_line = rng.randbytes(18).hex()
    texts = [
        f"{rng.getrandbits(40):x}{shared_line}{rng.getrandbits(40):x}"
        for _ in range(900)
    ]
    assert_matches_reference(
        spark,
        make_document_rows(texts + [generate_text(rng, 40)] * 400),
        40,
        shard_bytes=2_000,
    )
