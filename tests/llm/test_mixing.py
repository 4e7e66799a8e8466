from collections import Counter
from math import ceil, floor
from random import Random

import pytest

from quoteloom.llm.columns import text_or_empty, word_count
from quoteloom.llm.mixing import (
    select_best_seeds,
    resample_documents,
    resample_to_weights,
    compute_sampling_rates,
    with_copy_counts,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
)


def make_sized_documents(spark, sizes: dict):
    rows = [
        {"doc_id": i, "source": source, "text": "w " * size}
        for i, (source, size) in enumerate(sizes.items())
    ]
    return make_documents_df(spark, rows)


def compute_source_rates(docs, weights, **options):
    return compute_sampling_rates(docs, word_count(text_or_empty()), weights, **options)


def allocate_with_cap(sizes: dict, weights: dict) -> dict:
    """Allocate targets by weight, capping each source at three times its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= over_cap


def test_excess_of_capped_source_is_redistributed(spark):
    # In code point order the weights are 5, 2, 1, 5. "B" is capped first, and "a" only after receiving its share of the excess.
    rates = compute_source_rates(
        make_sized_documents(spark, {"a": 60, "B": 10, "é": 630, None: 300}), [5, 2, 1]
    )
    expected = [
        ("B", 30.0, 3.0),
        ("a", 180.0, 3.0),
        ("é", 790 / 6, 790 / 6 / 630),
        (None, 3_950 / 6, 3_950 / 6 / 300),
    ]
    assert_same_rows(rates.rows.select("source", "target", "rate"), expected)


def test_targets_for_many_sources_match_iterative_allocation(spark, either_size):
    rng = Random(7)
    sizes = {
        source: int(rng.paretovariate(1)) - 1
        for source in [*sorted(map(str, range(150))), "😀", None]
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sizes)}
    rates = compute_source_rates(make_sized_documents(spark, sizes), [5, 2, 1])
    assert_same_rows(
        rates.rows.select("source", "target"), allocate_with_cap(sizes, weights).items()
    )


def test_named_weights_exclude_unlisted_sources_and_can_all_reach_cap(spark):
    docs = make_sized_documents(spark, {"a": 10, "b": 30, None: 20, "other": 40})
    weights = {"a": 1, "b": 1, None: 2}
    half_share_targets = {"a": 12.5, "b": 12.5, None: 25.0, "other": 0.0}
    assert_same_rows(
        compute_source_rates(docs, weights, share=0.5).rows.select("source", "target"),
        half_share_targets.items(),
    )
    capped_targets = {"a": 10.0, "b": 30.0, None: 20.0, "other": 0.0}
    assert_same_rows(
        compute_source_rates(docs, weights, max_repeats=1).rows.select(
            "source", "target"
        ),
        capped_targets.items(),
    )


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark, either_way):
    rows = [
        {"doc_id": i, "source": ("hot", "hot", "hot", "a", None)[i % 5], "text": "x y"}
        for i in range(10_000)
    ]
    docs = make_documents_df(spark, rows)
    rates = compute_source_rates(docs, [5, 2, 1])
    copy_counts = collect_rows(
        with_copy_counts(docs, rates), "doc_id", "source", "copies"
    )
    for source, rate, target in collect_rows(rates.rows, "source", "rate", "target"):
        copies = [count for _, doc_source, count in copy_counts if doc_source == source]
        assert set(copies) == {floor(rate), ceil(rate)} and 2 * sum(
            copies
        ) == pytest.approx(target, rel=0.05)
    resampled_counts = Counter(
        doc_id
        for (doc_id,) in collect_rows(
            resample_documents(docs.repartition(3), rates), "doc_id"
        )
    )
    assert resampled_counts == {
        doc_id: count for doc_id, _, count in copy_counts if count
    }
    reseeded_df = with_copy_counts(docs, compute_source_rates(docs, [5, 2, 1], seed=1))
    assert set(collect_rows(reseeded_df, "doc_id", "source", "copies")) != set(
        copy_counts
    )


def test_seed_selection_keeps_small_sources_close_to_target(spark, either_way):
    rng, sources = Random(9), [*"abcdefghijk", None]
    texts = [f"{i} " * rng.randint(1, 400) for i in range(600)]
    rows = [
        {"doc_id": i if i % 7 else None, "source": sources[i % 12], "text": texts[i]}
        for i in range(600)
    ]
    docs = make_documents_df(spark, rows)
    rates = compute_source_rates(docs, [5, 2, 1])
    expected = {
        source: (target, rate)
        for source, target, rate in collect_rows(rates.rows, "source", "target", "rate")
    }

    def compute_relative_errors(resampled_df) -> list[float]:
        copies = Counter(text for (text,) in collect_rows(resampled_df, "text"))
        sampled_words = Counter()
        for row in rows:
            assert abs(copies[row["text"]] - expected[row["source"]][1]) < 1
            sampled_words[row["source"]] += copies[row["text"]] * len(
                row["text"].split()
            )
        return [
            abs(sampled_words[source] / target - 1)
            for source, (target, _) in expected.items()
        ]

    baseline_errors = compute_relative_errors(resample_documents(docs, rates))
    best_seed_errors = compute_relative_errors(
        resample_to_weights(docs, word_count(text_or_empty()), [5, 2, 1])
    )
    assert max(best_seed_errors) < 0.03 < max(baseline_errors)
    assert all(
        best <= baseline
        for best, baseline in zip(best_seed_errors, baseline_errors, strict=True)
    )


def test_seed_selection_with_one_try_keeps_given_seed(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    rates = compute_source_rates(docs, [5, 2, 1], seed=4)
    assert_same_rows(
        select_best_seeds(docs, word_count(text_or_empty()), rates, tries=1).rows,
        collect_rows(rates.rows),
    )


def test_resampling_preserves_edge_case_rows(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    resampled_df = resample_documents(
        docs, compute_source_rates(docs, [1], share=2, max_repeats=2)
    )
    assert_same_rows(resampled_df, collect_rows(docs) * 2)
    assert_columns_preserved(
        with_copy_counts(docs, compute_source_rates(docs, [1])), "target", "copies"
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        compute_source_rates(make_documents_df(spark, []), [1, -1])
