"""Tests for toxicity scoring and filtering. All insults used here are made-up words."""

from math import exp
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quoteloom.llm.segments import ExtremeValueLaw, find_maximal_segments
from quoteloom.llm.tables import LABELS
from quoteloom.llm.toxicity import (
    _sample_examples,
    drop_toxic,
    train_toxicity_model,
    with_toxicity,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    count_shuffles,
)

INSULTS = ["Grumblik", "snarf", "blighto", "blighta"]
RARE_WORDS = " ".join(f"rare{i}" for i in range(60))


def generate_toxic_text(rng: Random, num_words: int) -> str:
    return " ".join(
        f"{generate_text(rng, num_words // 2)} {rng.choice(INSULTS)}{punctuation}"
        for punctuation in ",!"
    )


def make_unique_words(suffix: str, count: int) -> str:
    return " ".join(f"{i}{suffix}" for i in range(count))


def make_labelled_documents(spark, texts: list[str | None], toxic: int = 0) -> tuple:
    """Return documents and labels DataFrames, with the first ``toxic`` texts labelled as toxic."""
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id < toxic)} for doc_id in range(len(texts))
    ]
    return make_documents_df(spark, make_document_rows(texts)), make_df(
        spark, LABELS, labels
    )


def collect_training_texts(spark, texts: list[str | None]) -> list[str]:
    return sorted(
        " ".join(row.tokens)
        for row in _sample_examples(
            *make_labelled_documents(spark, texts), len(texts)
        ).collect()
    )


def find_max_scoring_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    """Find maximal segments by brute force: take the highest-scoring one (shortest on ties) and recurse on both sides."""
    spans = [
        (low, high) for low in range(start, stop) for high in range(low + 1, stop + 1)
    ]
    low, high = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[low:high]) <= 0:
        return []
    return [
        *find_max_scoring_segments(scores, start, low),
        (low, high, sum(scores[low:high])),
        *find_max_scoring_segments(scores, high, stop),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(15)
    near_duplicates = [f"{RARE_WORDS} snarf {i}" for i in range(200)]
    texts = [
        *(generate_toxic_text(rng, 80) for _ in range(80)),
        *near_duplicates,
        *(generate_text(rng, 80) for _ in range(500)),
        None,
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id < 280)} for doc_id in range(len(texts))
    ]
    labels += [
        {"doc_id": 0, "toxic": 0},
        {"doc_id": None, "toxic": 1},
        {"doc_id": 300},
        {"doc_id": 9_999, "toxic": 1},
    ]
    return train_toxicity_model(
        make_documents_df(spark, make_document_rows(texts) * 2),
        make_df(spark, LABELS, labels),
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_max_scoring_segments(
        scores, 0, len(scores)
    )


def test_extreme_value_p_values_are_calibrated_at_any_length():
    rng = np.random.default_rng(16)
    scores = [
        segment.score
        for segment in find_maximal_segments(rng.exponential(1, 200_000) - 4)
    ]
    distribution = ExtremeValueLaw.fit(200_000, len(scores), sum(scores))
    for length in (50, 1_000):
        trials = (
            find_maximal_segments(rng.exponential(1, length) - 4) for _ in range(2_000)
        )
        p_values = [
            exp(
                -distribution.surprise(
                    max(segment.score for segment in segments), length
                )
            )
            for segments in trials
            if segments
        ]
        assert sum(p_value < 0.05 for p_value in p_values) == pytest.approx(100, abs=35)


def test_classifies_held_out_texts_at_any_length(spark, model):
    rng, lengths = Random(17), [4, 80, 2_000] * 20
    texts = [
        *(generate_toxic_text(rng, length) for length in lengths),
        *(generate_text(rng, length) for length in lengths),
    ]
    scored_df = with_toxicity(
        make_documents_df(spark, make_document_rows(texts)), model
    )
    assert [score >= 0.3 for (score,) in collect_rows(scored_df, "score")] == [
        True
    ] * 60 + [False] * 60
    assert count_shuffles(scored_df) == 0
    assert_columns_preserved(scored_df, "score", "passages")


def test_locates_every_toxic_passage_in_long_text(spark, model):
    rng = Random(18)
    passages = ["SNARF, grumblik kalo snarf", "blightissimo snarf"]
    text = f"İ😀 {generate_text(rng, 20_000)} {passages[0]} {generate_text(rng, 20_000)} {passages[1]}."
    ((score, detected_passages),) = collect_rows(
        with_toxicity(make_documents_df(spark, make_document_rows([text])), model),
        "score",
        "passages",
    )
    assert (
        score > 0.9
        and [text[passage["start"] : passage["end"]] for passage in detected_passages]
        == passages
    )


def test_keeps_edge_case_rows_and_benign_words_from_duplicated_toxic_examples(
    spark, model
):
    clean_df = make_documents_df(
        spark, make_edge_case_rows() + make_document_rows([RARE_WORDS])
    )
    filtered_df = drop_toxic(
        clean_df.union(make_documents_df(spark, make_document_rows(["you snarf"]))),
        model,
        threshold=0.3,
    )
    assert filtered_df.dtypes == clean_df.dtypes
    assert_same_rows(filtered_df, collect_rows(clean_df))


@pytest.mark.parametrize("toxic", [0, 1])
def test_single_class_labels_give_zero_toxicity(spark, toxic):
    docs = make_documents_df(spark, make_document_rows(["snarf", None]))
    model = train_toxicity_model(
        docs, make_df(spark, LABELS, [{"doc_id": 0, "toxic": toxic}])
    )
    assert (
        collect_rows(with_toxicity(docs, model), "score", "passages") == [(0.0, [])] * 2
    )


def test_keeps_distinct_training_examples_that_share_a_passage(spark, either_way):
    texts = [
        f"{make_unique_words('shared', 60)} {make_unique_words(f'of{i}', 20)}"
        for i in range(30)
    ]
    assert collect_training_texts(spark, [*texts, *map(str.upper, texts)]) == sorted(
        texts
    )


def test_deduplicates_training_examples_with_at_least_80_percent_shingle_overlap(spark):
    # The full text has 100 shingles; the two excerpts contain its first 80 and its last 79.
    words = make_unique_words("word", 104).split()
    full_text, at_threshold, below_threshold = map(
        " ".join, (words, words[:84], words[-83:])
    )
    texts = [
        full_text,
        at_threshold,
        below_threshold,
        "you snarf",
        "You, snarf!",
        "snarf you",
        None,
        "",
    ]
    assert collect_training_texts(spark, texts) == sorted(
        [full_text, below_threshold, "you snarf", "snarf you", ""]
    )


def test_learns_every_word_of_large_vocabulary(spark):
    texts = [
        " ".join(f"{word_id:05x}" for word_id in range(start, start + 1_000))
        for start in range(0, 210_000, 1_000)
    ]
    docs, labels = make_labelled_documents(spark, texts, toxic=105)
    # A word that occurs once gets log-odds of about 0.35, which is only detectable with a low drift.
    scored_df = with_toxicity(
        docs, train_toxicity_model(docs, labels, drift=0.1)
    ).orderBy("doc_id")
    spans = [
        [(passage["start"], passage["end"]) for passage in passages]
        for (passages,) in collect_rows(scored_df, "passages")
    ]
    assert spans == [[(0, len(texts[0]))]] * 105 + [[]] * 105


def test_model_too_large_to_broadcast_gives_same_results(spark, request):
    rng = Random(20)
    texts = [
        *(generate_toxic_text(rng, 40) for _ in range(30)),
        *(generate_text(rng, 40) for _ in range(150)),
        None,
    ]
    docs = make_documents_df(
        spark,
        make_edge_case_rows(2_000)
        + make_document_rows(
            ["you snarf", "you snarf", "Blightissimo, grumblik!", "unseen"]
        ),
    )
    broadcast_df = with_toxicity(
        docs, train_toxicity_model(*make_labelled_documents(spark, texts, toxic=30))
    )
    request.getfixturevalue("beyond_broadcast")
    joined_df = with_toxicity(
        docs, train_toxicity_model(*make_labelled_documents(spark, texts, toxic=30))
    )
    assert count_shuffles(broadcast_df) == 0 < count_shuffles(joined_df)
    assert joined_df.dtypes == broadcast_df.dtypes
    joined_rows = sorted(joined_df.collect(), key=repr)
    assert joined_rows == sorted(broadcast_df.collect(), key=repr) and any(
        row.passages for row in joined_rows
    )
