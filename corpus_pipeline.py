"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last returns the ``documents`` schema; the last returns the position of every token in a sequence.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm import recipe
from quoteloom.llm.columns import text_or_empty, word_count
from quoteloom.llm.exact_dedup import drop_exact_duplicates
from quoteloom.llm.mixing import resample_to_weights
from quoteloom.llm.near_dedup import drop_near_duplicates
from quoteloom.llm.packing import pack_sequences
from quoteloom.llm.staging import stage_with_cleanup
from quoteloom.llm.tables import read_documents
from quoteloom.llm.token_counts import tokenizer_path, with_token_count
from quoteloom.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the folder's labels. Keep all rows if either class is missing."""
    return drop_toxic(
        docs, recipe.build_toxicity_model(spark, sf_dir), recipe.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Null and blank texts are all treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of similar fingerprints; null ids sort last."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share of words. Upsampled rows keep their id."""
    return resample_to_weights(
        docs,
        word_count(text_or_empty()),
        recipe.SOURCE_WEIGHTS,
        max_repeats=recipe.MAX_REPEATS,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including repeats, into sequences. Null or empty texts get a row but no position."""
    return pack_sequences(
        with_token_count(docs, tokenizer_path(recipe.TOKENIZER)), recipe.SEQUENCE_COSTS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder's documents, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_with_cleanup(spark, partial(stage_fn, spark, docs, sf_dir)).rows
    return docs
