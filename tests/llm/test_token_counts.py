from random import Random
from types import SimpleNamespace

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quoteloom.llm import encoders, worker_cache
from quoteloom.llm.recipe import TOKENIZER
from quoteloom.llm.token_counts import tokenizer_path, with_token_count
from tests.compare import collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    count_shuffles,
)

# Synthetic text fragments that could trigger an incorrect pre-tokenization split.
WHITESPACE_EDGE_CASES = [" ", "  ", " " * 17, "\n", "\r\n", "\t", "▁"]
WHITESPACE_EDGE_CASES += [
    "<s>",
    "</s>",
    "<unk>",
    "<0x0A>",
    "a",
    "the",
    ");",
    "7",
    "語",
    "😀",
]


@pytest.mark.parametrize(
    ("table_size", "sample_docs"), [(0, 0), (20, 50), (100_000, 100_000)]
)
def test_counts_match_sentencepiece_for_any_lookup_table_size(
    spark, monkeypatch, table_size, sample_docs
):
    monkeypatch.setattr(worker_cache, "_CACHE_ENTRIES", 50)
    rng, path = Random(4), tokenizer_path(TOKENIZER)
    random_texts = (
        "".join(rng.choices(WHITESPACE_EDGE_CASES, k=rng.randint(1, 12)))
        for _ in range(2_000)
    )
    rows = make_edge_case_rows() + make_document_rows(
        [*random_texts, "x7" * 5_000, "x7" * 5_000]
    )
    token_counts_df = with_token_count(
        make_documents_df(spark, rows), path, table_size, sample_docs
    )
    encoded = SentencePieceProcessor(model_file=str(path)).encode(
        [row["text"] or "" for row in rows]
    )
    assert collect_rows(token_counts_df, "n_tokens") == [(len(ids),) for ids in encoded]
    assert count_shuffles(token_counts_df) == 0
    assert_columns_preserved(token_counts_df, "n_tokens")


@pytest.mark.parametrize(("piece", "normalize"), [("of▁the", str), ("the", str.strip)])
def test_rejects_tokenizer_with_non_additive_counts(
    spark, monkeypatch, piece, normalize
):
    stub_model = SimpleNamespace(
        vocab_size=lambda: 2,
        id_to_piece=lambda _: [piece, "<0x0A>"],
        normalize=normalize,
    )
    monkeypatch.setattr(
        encoders, "SentencePieceProcessor", lambda model_proto: stub_model
    )
    with pytest.raises(ValueError, match="this model"):
        with_token_count(make_documents_df(spark, []), tokenizer_path(TOKENIZER))


@pytest.mark.parametrize("table_size", [0, 100_000])
def test_byte_level_counts_match_tokenizers_library(spark, table_size):
    rng = Random(5)
    path = tokenizer_path("byte_bpe_50k.json")
    parts = [
        *WHITESPACE_EDGE_CASES,
        "<|endoftext|>",
        "'s",
        "'",
        "à",
        "я",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
    ]
    rows = make_edge_case_rows(5_000) + make_document_rows(
        "".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3_000)
    )
    reference_tokenizer = Tokenizer.from_file(str(path))
    expected = [
        (len(reference_tokenizer.encode(row["text"] or "", add_special_tokens=False)),)
        for row in rows
    ]
    assert (
        collect_rows(
            with_token_count(make_documents_df(spark, rows), path, table_size),
            "n_tokens",
        )
        == expected
    )


def test_null_and_empty_texts_have_zero_tokens(spark):
    token_counts_df = with_token_count(
        make_documents_df(spark, make_document_rows([None, ""])),
        tokenizer_path("byte_bpe_50k.json"),
    )
    assert collect_rows(token_counts_df, "n_tokens") == [(0,), (0,)]


def test_rejects_json_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="this model"):
        with_token_count(
            make_documents_df(spark, []), tokenizer_path("word_bpe_49k.json")
        )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokenizer_path(TOKENIZER)
