import re
from collections import Counter
from random import Random

import pytest

from quoteloom.llm.quality import (
    train_quality_model,
    with_quality_decision,
    with_text_statistics,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    count_shuffles,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def compute_text_stats(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_noisy_text(rng: Random, num_words: int) -> str:
    """Generate low-quality text by inserting symbols between words."""
    return generate_text(rng, num_words).replace(
        " ", rng.choice([" | ", "$$$ ", "!! "])
    )


def make_distinct_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_text_statistics_match_python_reference(spark):
    rng = Random(13)
    parts = ["a ", "a ", "a ", "b\t", "\n", " \n", "\r\n", "#é<"]
    random_texts = (
        "".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(300)
    )
    rows = make_edge_case_rows() + make_document_rows(
        [*random_texts, "a " * 8, "a " * 9, "x y " * 20_000, "#*$%&|<>\\"]
    )
    stats_df = with_text_statistics(make_documents_df(spark, rows))
    expected = [compute_text_stats(row["text"] or "") for row in rows]
    assert sum(0 < row[4] < row[0] for row in expected) > 20
    assert (
        collect_rows(
            stats_df,
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        == expected
    )


def test_base_rule_thresholds_are_strict_and_model_without_trusted_text_rejects_nothing(
    spark,
):
    repeated_prefix = (
        f"{make_distinct_words(9, 'r')} stop {make_distinct_words(9, 'r')} "
    )
    cases = {
        None: True,
        "": True,
        make_distinct_words(19): True,
        make_distinct_words(20): False,
    }
    cases |= {
        repeated_prefix + make_distinct_words(40): True,
        repeated_prefix + make_distinct_words(41): False,
    }
    docs = make_documents_df(spark, make_document_rows(cases))
    decisions_df = with_quality_decision(docs, train_quality_model(docs, docs.limit(0)))
    assert collect_rows(decisions_df, "base_failed", "kept", "quality_score") == [
        (failed, not failed, 0) for failed in cases.values()
    ]


def test_keeps_clean_and_rejects_noisy_held_out_text_at_any_length(spark):
    rng = Random(14)
    trusted_rows = make_document_rows(generate_text(rng, 300) for _ in range(150))
    raw_rows = make_document_rows(
        [
            *(generate_text(rng, 300) for _ in range(200)),
            *(generate_noisy_text(rng, 300) for _ in range(60)),
        ]
    ) + make_edge_case_rows(50)
    log_ratios = train_quality_model(
        make_documents_df(spark, raw_rows),
        make_documents_df(spark, trusted_rows),
        buckets=1_024,
    )

    lengths = [25, 100, 1_000, 20_000] * 5
    texts = [
        *(generate_text(rng, length) for length in lengths),
        *(generate_noisy_text(rng, length) for length in lengths),
    ]
    decisions_df = with_quality_decision(
        make_documents_df(spark, make_document_rows([*texts, f"{texts[-2]} " * 5])),
        log_ratios,
    )
    *decisions, (_, repeated_text_score) = collect_rows(
        decisions_df, "kept", "quality_score"
    )
    assert [kept for kept, _ in decisions] == [True] * 20 + [False] * 20
    assert repeated_text_score == pytest.approx(decisions[-2][1], abs=0.01)
    assert not uses_python_udf(decisions_df) and count_shuffles(decisions_df) == 0
    assert_columns_preserved(decisions_df, "n_words", "kept")
