"""End-to-end tests of the corpus pipeline and of each operator with its production parameters."""

from hashlib import sha256
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from xxhash import xxh64_hexdigest

import corpus_pipeline
from quoteloom.llm import queries
from quoteloom.llm.staging import stage
from quoteloom.llm.tables import DOCUMENTS, LABELS, PAGES, read_labels, read_pages
from tests.builders import write_data_dir
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

EXPECTED_COLUMNS = {
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.url_verdicts: "page_id host path rule verdict block_probability",
    queries.exact_copies: "doc_id keep_id group_size kept text_sha256",
    queries.near_copies: "doc_id fingerprint component_id",
    queries.token_counts: "doc_id n_bytes n_tokens over_limit",
    queries.packed_sequences: "doc_id copy token_start n_tokens sequence_id sequence_length position",
    queries.source_mix: "doc_id size source_size target taken source copies",
    queries.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.quality_verdicts: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept quality_score"
    ),
    queries.toxicity_scores: "doc_id held_out score predicted n_passages",
}


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("no_rows"), {DOCUMENTS: [], LABELS: [], PAGES: []}
    )


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_columns(spark, no_rows_dir, query):
    result = query(spark, no_rows_dir)
    assert (
        result.columns == EXPECTED_COLUMNS[query].split() and collect_rows(result) == []
    )
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def test_queries_report_sizes_and_digests(spark, tmp_path):
    # Each digit is one token, and the leading space adds one more.
    texts = [None, "Én Two", "é" + "7" * 4_096, "8" * 4_095]
    data_dir = write_data_dir(tmp_path, {DOCUMENTS: make_document_rows(texts)})
    token_counts_df = queries.token_counts(spark, data_dir).filter("doc_id != 1")
    assert_same_rows(
        token_counts_df,
        [(0, 0, 0, False), (2, 4_098, 4_097, True), (3, 4_095, 4_096, False)],
    )

    kept_digests = [
        sha256(text.encode()).hexdigest() for text in ("", "Én Two", "é", "")
    ]
    expected_removals = [
        (0, 0, 0, 0),
        (1, 7, 0, 0),
        (2, 4_098, 4_096, 1),
        (3, 4_095, 4_095, 1),
    ]
    assert_same_rows(
        queries.repeated_passages(spark, data_dir),
        [(*row, kept_digests[row[0]]) for row in expected_removals],
    )

    expected_fingerprints = [
        (0, "0" * 16, 0),
        (1, xxh64_hexdigest("Én two".encode(), 42), 1),
    ]
    assert_same_rows(
        queries.near_copies(spark, data_dir).filter("doc_id < 2"), expected_fingerprints
    )
    expected_mix = [
        (doc_id, size, 4, 4.0, size, None, 1)
        for doc_id, size in enumerate([0, 2, 1, 1])
    ]
    assert_same_rows(queries.source_mix(spark, data_dir), expected_mix)


def test_exact_duplicates_match_reference_sql(spark, export_dir):
    assert_same_rows(
        queries.exact_copies(spark, export_dir),
        run_sql(export_dir, queries.EXACT_DUPLICATES_SQL)[1],
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, export_dir):
    scored_rows = collect_rows(
        queries.language_model_scores(spark, export_dir),
        "doc_id",
        "held_out",
        "base_score",
        "score",
    )
    assert all(
        held_out == (crc32(b"%d" % doc_id) % 7 == 2)
        for doc_id, held_out, *_ in scored_rows
    )
    gains = [
        score - base_score for _, held_out, base_score, score in scored_rows if held_out
    ]
    assert sum(gains) > 0 and sum(gain > 0 for gain in gains) > 0.8 * len(gains)


def test_sampled_size_of_each_source_is_close_to_target(spark, export_dir):
    source_totals_df = (
        queries.source_mix(spark, export_dir)
        .groupBy("source", "target")
        .agg(F.sum("taken"))
    )
    assert (
        max(
            abs(sampled_size / target - 1)
            for _, target, sampled_size in collect_rows(source_totals_df)
        )
        < 0.1
    )


def test_every_page_gets_a_verdict(spark, export_dir):
    verdict_rows = collect_rows(
        queries.url_verdicts(spark, export_dir), "rule", "verdict"
    )
    assert len(verdict_rows) == read_pages(spark, export_dir).count()
    assert {verdict for rule, verdict in verdict_rows if rule is None} == {
        "allow",
        "block",
    }


def test_quality_verdicts_agree_with_labels(spark, export_dir):
    labelled_df = queries.quality_verdicts(spark, export_dir).join(
        read_labels(spark, export_dir), "doc_id"
    )
    keep_rates = dict(
        collect_rows(
            labelled_df.filter("NOT base_failed")
            .groupBy("quality")
            .agg(avg(col("kept").cast("int")))
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_toxicity_f1_score_on_held_out_documents(spark, export_dir):
    scored_df = (
        queries.toxicity_scores(spark, export_dir)
        .filter("held_out")
        .join(read_labels(spark, export_dir), "doc_id")
    )
    label_prediction_pairs = collect_rows(scored_df, "toxic", "predicted")
    assert (
        2 * label_prediction_pairs.count((1, 1)) / sum(map(sum, label_prediction_pairs))
        > 0.7
    )


def test_pipeline_runs_on_empty_tables(spark, no_rows_dir):
    assert collect_rows(corpus_pipeline.run(spark, no_rows_dir)) == []


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # "snarf" is a made-up insult.
    rng = Random(19)
    texts = {
        doc_id: generate_text(rng, 60) + " snarf" * (doc_id < 140)
        for doc_id in range(100, 400)
    }
    texts |= {400: f"{texts[200]}\n", 401: texts[201].replace("k", "K")}
    rows = [
        {"doc_id": doc_id, "text": text, "source": "ab"[doc_id % 2]}
        for doc_id, text in texts.items()
    ]
    rows += make_edge_case_rows(9_000)
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id < 140)} for doc_id in range(110, 300)
    ]
    data_dir = write_data_dir(tmp_path, {DOCUMENTS: rows, LABELS: labels})

    docs, ids_by_stage = make_documents_df(spark, rows), {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == make_documents_df(spark, []).dtypes
        docs = stage(transform(spark, docs, data_dir)).rows
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_rows(docs, "doc_id")]

    assert len(ids_by_stage["toxicity"]) == len(
        rows
    ) - 40 and texts.keys() - ids_by_stage["toxicity"] == {*range(100, 140)}
    assert texts.keys() - ids_by_stage["exact_dedup"] == {*range(100, 140), 200}
    assert texts.keys() - ids_by_stage["simhash_near_dedup"] == {
        *range(100, 140),
        200,
        401,
    }
    assert set(ids_by_stage["source_mixing"]) < set(ids_by_stage["simhash_near_dedup"])
    assert len(set(ids_by_stage["source_mixing"])) < len(ids_by_stage["source_mixing"])
    assert_same_rows(
        docs.filter("token_start = 0").select("doc_id"),
        [(doc_id,) for doc_id in ids_by_stage["source_mixing"]],
    )
