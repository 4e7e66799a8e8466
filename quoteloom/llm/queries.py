"""Full-table queries that run each corpus operator with production parameters. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, lpad, octet_length, sha2

from quoteloom.llm import recipe
from quoteloom.llm.columns import text_or_empty, word_count
from quoteloom.llm.exact_dedup import find_exact_duplicate_groups
from quoteloom.llm.language_model import train_language_model, with_model_score
from quoteloom.llm.mixing import (
    select_best_seeds,
    compute_sampling_rates,
    with_copy_counts,
)
from quoteloom.llm.near_dedup import find_near_duplicate_groups
from quoteloom.llm.packing import pack_sequences
from quoteloom.llm.passage_dedup import with_duplicate_passages_removed
from quoteloom.llm.quality import train_quality_model, with_quality_decision
from quoteloom.llm.staging import stage
from quoteloom.llm.tables import read_documents, read_labels, read_pages
from quoteloom.llm.token_counts import tokenizer_path, with_token_count
from quoteloom.llm.toxicity import with_toxicity
from quoteloom.llm.url_filter import label_urls, train_url_model, with_url_decision
from quoteloom.llm.vocabulary import with_unigram_score

# DuckDB SQL equivalent of ``exact_copies``.
EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM hashed
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under bigram and unigram models trained on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", recipe.is_held_out(recipe.LANGUAGE_MODEL_FOLDS)
    )
    model = train_language_model(
        docs.filter("NOT held_out"), recipe.LANGUAGE_MODEL_ORDER
    )
    scored = with_unigram_score(with_model_score(docs, model), model.vocabulary)
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    # Staging scores the texts in small batches, which leaves enough worker memory for the filter.
    return stage(
        scored.select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            train_tokens,
            "base_score",
            "score",
        )
    ).rows


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model trained on URLs labelled by rules and keywords."""
    pages = read_pages(spark, data_dir)
    model = train_url_model(
        label_urls(pages, recipe.URL_RULES, recipe.BLOCKED_HOST_KEYWORDS)
    )
    classified = with_url_decision(pages, model, recipe.URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which document in it is kept."""
    return find_exact_duplicate_groups(read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir),
        recipe.SHINGLE_WORDS,
        recipe.MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length limit."""
    with_counts = with_token_count(
        read_documents(spark, data_dir), tokenizer_path(recipe.TOKENIZER, tokenizer_dir)
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return with_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > recipe.TOKEN_LIMIT).alias("over_limit"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of the allowed lengths and return the placement of each piece."""
    with_counts = with_token_count(
        read_documents(spark, data_dir), tokenizer_path(recipe.TOKENIZER, tokenizer_dir)
    )
    return pack_sequences(with_counts, recipe.SEQUENCE_COSTS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's actual and target sizes, and its word count after sampling."""
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = stage(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    ).rows
    rates = compute_sampling_rates(
        doc_sizes, col("size"), recipe.SOURCE_WEIGHTS, max_repeats=recipe.MAX_REPEATS
    )
    sampled = with_copy_counts(
        doc_sizes, select_best_seeds(doc_sizes, col("size"), rates)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and the SHA-256 of its deduplicated text."""
    deduplicated = with_duplicate_passages_removed(
        read_documents(spark, data_dir), recipe.REPEAT_WINDOW_BYTES
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality decision, using high-quality documents as trusted text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    trusted_ids = stage(
        read_labels(spark, data_dir).filter("quality = 1").select("doc_id")
    )
    log_ratios = train_quality_model(
        docs, docs.join(trusted_ids.lookup(), "doc_id", "left_semi")
    )
    return with_quality_decision(docs, log_ratios).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and passage count, from a model trained on 3/4 of the labels."""
    scored = with_toxicity(
        read_documents(spark, data_dir), recipe.build_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        recipe.is_held_out(recipe.TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )
