from collections import Counter
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quoteloom.llm import log_bloom
from quoteloom.llm.arrays import mix_bits
from quoteloom.llm.language_model import (
    Smoothing,
    train_language_model,
    with_model_score,
)
from quoteloom.llm.staging import BUNDLE_BYTES, FILTER_BYTES, LOOKUP_ENTRIES
from quoteloom.llm.vocabulary import build_vocabulary, with_unigram_score
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    count_shuffles,
    encode_utf8,
)
from tests.llm.disk import measure_peak_disk_bytes


def tokens(text: str | None) -> list[bytes]:
    return [*encode_utf8(text).lower().split(), b""]


def extract_ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    padded = [b"", *tokens(text)]
    ends = range(2, len(padded) + 1)
    return [
        [tuple(padded[end - length : end]) for length in range(1, min(order, end) + 1)]
        for end in ends
    ]


def compute_reference_score(
    text: str | None, counts: Counter, smoothing: Smoothing
) -> float:
    total = 0.0
    for unigram, *higher_order_ngrams in extract_ngrams(text, smoothing.order):
        probability = (counts[unigram] + 1) / smoothing.unigram_total
        for ngram in higher_order_ngrams:
            backoff_mass = (
                smoothing.novelty * max(counts[ngram[:-1]], 1) ** smoothing.growth
            )
            probability = (counts[ngram] + backoff_mass * probability) / (
                counts[ngram[:-1]] + backoff_mass
            )
        total += log10(probability)
    return total


def test_log_bloom_filter_never_underestimates_and_rarely_overestimates_levels(spark):
    keys = mix_bits(np.arange(1, 20_001, dtype=np.uint64))
    counts = 20_000 // np.arange(1, 20_001) // 2
    halves = np.array_split(
        np.random.default_rng(0).permutation(np.repeat(keys, counts)), 2
    )
    partial_counts = pa.Table.from_batches(
        [log_bloom.compute_partial_counts(half, 7) for half in halves]
    )
    bloom_filter = log_bloom.LogBloomFilter.build(
        spark.createDataFrame(partial_counts), shards=7, shard_keys=1_000
    )
    level_errors = log_bloom.broadcast_levels(
        bloom_filter.broadcast(), keys
    ) - log_bloom.quantize_counts(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.03
    assert bloom_filter.table.size < 4 * np.count_nonzero(counts)


def test_quantization_relative_error_is_at_most_one_eighth():
    counts = np.unique(np.geomspace(1, 1e14, 2_000).astype(np.int64))
    assert (
        np.abs(
            log_bloom.dequantize_levels(log_bloom.quantize_counts(counts)) / counts - 1
        ).max()
        <= 0.125
    )
    assert log_bloom.dequantize_levels(
        log_bloom.quantize_counts(np.arange(5))
    ).tolist() == [0, 1, 2, 3, 4]


def test_unigram_scores_are_exact(spark, either_way):
    rows = make_edge_case_rows()
    counts = Counter(token for row in rows[::2] for token in tokens(row["text"]))
    vocabulary = build_vocabulary(make_documents_df(spark, rows[::2]))
    assert (vocabulary.tokens, vocabulary.distinct) == (counts.total(), len(counts))

    def compute_expected_row(row: dict) -> tuple:
        token_counts = [counts[token] for token in tokens(row["text"])]
        score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return row["doc_id"], len(token_counts), sum(map(bool, token_counts)), score

    scored_df = with_unigram_score(make_documents_df(spark, rows), vocabulary)
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"),
        map(compute_expected_row, rows),
    )
    assert_columns_preserved(scored_df, "n_tokens")


@pytest.mark.parametrize("order", [1, 3])
def test_scores_approximate_exact_count_reference(spark, order):
    random = Random(2)
    training_rows = make_edge_case_rows(3_000) + make_document_rows(
        generate_text(random, 80) for _ in range(100)
    )
    counts = Counter(
        ngram
        for row in training_rows
        for token_ngrams in extract_ngrams(row["text"], order)
        for ngram in token_ngrams
    )
    model = train_language_model(
        make_documents_df(spark, training_rows), order, shard_keys=2_000
    )
    scored_df = with_model_score(
        make_documents_df(
            spark,
            make_edge_case_rows() + make_document_rows([generate_text(random, 200)]),
        ),
        model,
    )
    for text, score in collect_rows(scored_df, "text", "score"):
        assert score == pytest.approx(
            compute_reference_score(text, counts, model.smoothing), rel=0.04, abs=0.7
        )
    assert model.counts.shards > 3 and count_shuffles(scored_df) == 0
    assert_columns_preserved(scored_df, "score")


def test_sharded_scoring_matches_broadcast_scoring(spark, configure):
    docs_df = make_documents_df(spark, make_edge_case_rows(3_000))
    model = train_language_model(docs_df.filter("doc_id > 9"), order=3, shard_keys=200)
    expected = collect_rows(with_model_score(docs_df, model), "doc_id", "text", "score")
    configure(FILTER_BYTES, 1)
    assert_same_rows(
        with_model_score(docs_df, model).select("doc_id", "text", "score"), expected
    )


@pytest.mark.parametrize(
    "order, training", [(1, "doc_id > 9"), (2, "doc_id = 5"), (3, "doc_id > 9")]
)
def test_scores_do_not_depend_on_bundle_size(spark, configure, order, training):
    random = Random(3)
    rows = make_edge_case_rows(1_000) + make_document_rows(
        [generate_text(random, 20) for _ in range(60)]
        + [generate_text(random, 5)] * 100
    )
    docs_df = make_documents_df(spark, rows)
    model = train_language_model(docs_df.filter(training), order, shard_keys=200)
    expected = collect_rows(with_model_score(docs_df, model), "doc_id", "text", "score")
    configure(FILTER_BYTES, 1)
    configure(LOOKUP_ENTRIES, 1)
    configure(BUNDLE_BYTES, 500)
    scored_df = with_model_score(docs_df, model)
    assert Counter(collect_rows(scored_df, "doc_id", "text", "score")) == Counter(
        expected
    )
    assert_columns_preserved(scored_df, "score")


def test_sharded_scoring_disk_usage_is_under_twice_the_text_size(spark, configure):
    # Draw synthetic words from a large vocabulary so that most n-grams are rare, as in real text.
    random = Random(4)
    texts = [
        " ".join(f"{random.getrandbits(20):x}" for _ in range(200))
        for _ in range(1_000)
    ]
    docs_df = make_documents_df(spark, make_document_rows(texts))
    model = train_language_model(docs_df, shard_keys=50_000)
    configure(FILTER_BYTES, 1)
    configure(BUNDLE_BYTES, 50_000)
    assert measure_peak_disk_bytes(
        spark, lambda: collect_rows(with_model_score(docs_df, model), "score")
    ) < 2 * sum(map(len, texts))


def test_model_trained_on_empty_corpus_scores_zero(spark, either_way):
    model = train_language_model(make_documents_df(spark, []))
    assert collect_rows(
        with_model_score(
            make_documents_df(spark, make_document_rows(["a b", None])), model
        ),
        "score",
    ) == [(0.0,), (0.0,)]
