from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from quoteloom.llm.bloom import BloomFilter
from quoteloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from quoteloom.llm.staging import FILTER_BYTES
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    uses_python_udf,
    count_shuffles,
    encode_utf8,
)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    text_variants = {
        103: "a b",
        102: "a\tb",
        None: "ab ",
        101: "ab",
        104: "A b",
        105: "a\u00a0b",
        106: "😀 é",
        107: "😀é\n\n",
    }
    hot_key_rows = [
        {"doc_id": doc_id, "text": "hot" + " " * (doc_id % 7)}
        for doc_id in range(200, 500)
    ]
    return (
        make_edge_case_rows()
        + [{"doc_id": doc_id, "text": text} for doc_id, text in text_variants.items()]
        + hot_key_rows
    )


def group_by_hash(rows: list[dict]) -> dict[str, list[dict]]:
    """Group rows by text hash, with the row that deduplication keeps first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            -len(row["text"] or ""),
            row["doc_id"] is None,
            row["doc_id"] or 0,
        ),
    ):
        groups[sha256(b"".join(encode_utf8(row["text"]).split())).hexdigest()].append(
            row
        )
    return groups


def test_duplicate_groups_match_reference(spark, rows, either_way):
    expected = [
        (row["doc_id"], group[0]["doc_id"], len(group), row == group[0], digest)
        for digest, group in group_by_hash(rows).items()
        for row in group
    ]
    groups_df = find_exact_duplicate_groups(make_documents_df(spark, rows))
    assert_same_rows(groups_df, expected)
    assert not uses_python_udf(groups_df)


def test_dedup_keeps_one_complete_row_per_group(spark, rows, either_way):
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    expected = [
        (group[0]["doc_id"], group[0]["text"]) for group in group_by_hash(rows).values()
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert (
        deduplicated_df.dtypes == docs_df.dtypes
        and count_shuffles(deduplicated_df) == 1
        and not uses_python_udf(deduplicated_df)
    )
    assert_columns_preserved(deduplicated_df)


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    hashes_df = spark.range(20_000).select(
        "id", sha2((col("id") % 19_500).cast("string"), 256).alias("text_sha256")
    )
    unique_df, candidates_df = BloomFilter.of_repeats(hashes_df, "text_sha256").split(
        hashes_df, "text_sha256"
    )
    candidate_ids = {row_id for (row_id,) in collect_rows(candidates_df, "id")}
    assert {*range(500), *range(19_500, 20_000)} <= candidate_ids and len(
        candidate_ids
    ) < 1_200
    assert (
        unique_df.count() == 20_000 - len(candidate_ids)
        and count_shuffles(unique_df) == 0
    )


def test_unique_rows_do_not_saturate_size_limited_bloom_filter(spark, configure):
    configure(FILTER_BYTES, 4_096)
    values_df = spark.range(100_000).select((col("id") % 99_500).alias("value"))
    _, candidates_df = BloomFilter.of_repeats(values_df, "value").split(
        values_df, "value"
    )
    assert 1_000 <= candidates_df.count() < 1_200


def test_bloom_filter_size_scales_with_value_count(spark):
    bloom_filter = BloomFilter.of_values(spark.range(10_000), "id")
    absent_df, candidates_df = bloom_filter.split(spark.range(50_000), "id")
    assert (
        bloom_filter.blocks == 5
        and absent_df.agg(F.min("id")).first()[0] >= 10_000
        and candidates_df.count() < 10_400
    )
