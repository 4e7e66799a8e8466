"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token, which also serves as the context
of the first word. Every n-gram in the training texts is counted, with no pruning.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from quoteloom.llm.arrays import (
    iter_chunk_slices,
    hash_values,
    map_texts,
    concat_ranges,
    mix_bits,
)
from quoteloom.llm.columns import text_key, text_or_empty, left_join_as_struct
from quoteloom.llm.log_bloom import (
    PARTIAL_COUNTS_SCHEMA,
    REQUESTS_SCHEMA,
    LogBloomFilter,
    answered_levels,
    broadcast_levels,
    dequantize_levels,
    build_level_requests,
    compute_partial_counts,
)
from quoteloom.llm.staging import BUNDLE_BYTES, stage, stage_with_cleanup
from quoteloom.llm.vocabulary import Vocabulary, build_vocabulary, tokenize
from quoteloom.sources.scratch import compute_metrics

LevelLookup = Callable[[np.ndarray], np.ndarray]

# Each n-gram order adds keys about the size of the text, so add this many passes per order to keep shuffles small.
_PASSES_PER_ORDER = 2


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating each n-gram order with the next lower one, down to add-one smoothed unigrams.

    ``P(w | h) = (c(hw) + m P(w | shorter h)) / (c(h) + m)``. Witten-Bell smoothing sets ``m`` to the number of
    distinct words that follow ``h``. Here it is approximated by Heaps' law as ``m = novelty * c(h) ** growth``, so
    the filter only needs to store n-gram counts.
    """

    order: int
    unigram_total: int
    novelty: float = 16.0
    growth: float = 0.7


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    counts: LogBloomFilter
    smoothing: Smoothing


def train_language_model(
    docs: DataFrame, order: int = 2, shard_keys: int = 2_000_000
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens. Duplicate rows are counted each time.

    The filter has one shard per ``shard_keys`` occurrences, so it scales with the corpus while task size stays bounded.
    Counts are pre-aggregated map-side, so a frequent n-gram is shuffled once per chunk rather than once per occurrence.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    vocabulary = build_vocabulary(docs)
    num_shards = max(1, ceil(order * vocabulary.tokens / shard_keys))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                keys, valid_mask, _ = _ngram_keys(batch["text"][chunk], order)
                yield compute_partial_counts(keys[valid_mask], num_shards)

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_ngrams, PARTIAL_COUNTS_SCHEMA
    )
    count_filter = LogBloomFilter.build(partial_counts, num_shards, shard_keys)
    return LanguageModel(
        vocabulary, count_filter, Smoothing(order, vocabulary.smoothed_total)
    )


def with_model_score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, the log10 probability of the whole text including its end-of-text token.

    A null or empty text gets the probability of that token alone, and a model trained on no texts scores every text 0.
    The score depends only on the text, so duplicate rows and rows with a null id are scored like any other.

    A filter that fits in ``FILTER_BYTES`` is broadcast, avoiding a shuffle. Otherwise the n-grams are shuffled to its
    shards in several passes, each of which scans ``docs``. Both paths make the same probes and give the same scores.
    """
    smoothing = model.smoothing
    if not model.counts.can_broadcast():
        return _score_with_sharded_filter(docs, model.counts, smoothing)
    lookup = partial(broadcast_levels, model.counts.broadcast())
    score = map_texts(
        text_or_empty(),
        lambda texts: _log_probabilities(texts, lookup, smoothing),
        "double",
    )
    return docs.withColumn("score", score)


def _ngram_keys(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram keys by order and last token, a mask of the n-grams that fit their text, and the text offsets."""
    tokens, offsets = tokenize(texts)
    unigrams = hash_values(tokens.dictionary)[tokens.indices.to_numpy()]
    keys = [unigrams]
    while len(keys) < order:
        keys.append(mix_bits(mix_bits(np.roll(keys[-1], 1)) + unigrams))
    positions = concat_ranges(np.zeros(len(texts), np.int64), np.diff(offsets))
    return np.array(keys), positions + 1 >= np.arange(order)[:, None], offsets


def _log_probabilities(
    texts: pa.Array, lookup: LevelLookup, smoothing: Smoothing
) -> pa.Array:
    keys, valid_mask, offsets = _ngram_keys(texts, smoothing.order)
    encoded = pc.dictionary_encode(keys.ravel())
    counts = dequantize_levels(lookup(encoded.dictionary.to_numpy()))[
        encoded.indices.to_numpy()
    ].reshape(keys.shape)
    capped_count = counts[0]
    probability = np.minimum((capped_count + 1) / smoothing.unigram_total, 1)
    for count, is_valid in zip(counts[1:], valid_mask[1:], strict=True):
        context_count = np.roll(capped_count, 1) * is_valid
        # An n-gram cannot be more frequent than its prefix or suffix, so capping removes most filter false positives.
        capped_count = np.minimum(count, np.minimum(context_count, capped_count))
        backoff_weight = (
            smoothing.novelty * np.maximum(context_count, 1) ** smoothing.growth
        )
        probability = (capped_count + backoff_weight * probability) / (
            context_count + backoff_weight
        )
    return pa.array(np.add.reduceat(np.log10(probability), offsets[:-1]))


def _score_with_sharded_filter(
    docs: DataFrame, count_filter: LogBloomFilter, smoothing: Smoothing
) -> DataFrame:
    scores = stage_with_cleanup(
        docs.sparkSession, lambda: _scores_by_text(docs, count_filter, smoothing)
    )
    joined, match_col = left_join_as_struct(docs, scores.lookup(), text_key=text_key())
    return joined.withColumn("score", col(match_col)["score"]).drop(match_col)


def _scores_by_text(
    docs: DataFrame, count_filter: LogBloomFilter, smoothing: Smoothing
) -> DataFrame:
    """Return the ``text_key`` and ``score`` of each distinct text.

    Texts are hash-partitioned into bundles of about ``BUNDLE_BYTES``, which are processed in several passes. Each
    pass retains only its scores, so only one pass's shuffle files are on disk at a time.
    """
    texts = docs.select(text_or_empty().alias("text"))
    # A word and its space take at least two bytes, so adding three for the end token bounds tokens by half the size.
    total_bytes = compute_metrics(
        texts, size=zeroifnull(F.sum(octet_length("text") + 3))
    )["size"]
    num_bundles = max(1, ceil(total_bytes / BUNDLE_BYTES.get(docs.sparkSession)))
    num_passes = min(num_bundles, _PASSES_PER_ORDER * smoothing.order)
    max_keys = ceil(smoothing.order * total_bytes / 2 / num_passes)
    bundled = texts.withColumn("bundle", pmod(xxhash64("text"), lit(num_bundles)))
    splits = (
        bundled.filter(col("bundle") % num_passes == pass_index)
        for pass_index in range(num_passes)
    )
    return reduce(
        DataFrame.union,
        [
            stage(_score_bundles(split, count_filter, smoothing, max_keys)).rows
            for split in splits
        ],
    )


def _score_bundles(
    texts: DataFrame, count_filter: LogBloomFilter, smoothing: Smoothing, max_keys: int
) -> DataFrame:
    """Score each bundle by sending its distinct keys to their shards. Responses are a byte per key, matched by order."""
    num_shards = count_filter.shards

    def build_requests(bundle: pa.Table) -> pa.Table:
        keys, _, _ = _ngram_keys(bundle["text"].combine_chunks(), smoothing.order)
        return build_level_requests(bundle["bundle"][0].as_py(), keys, num_shards)

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        lookup = partial(answered_levels, responses, num_shards)
        scores = _log_probabilities(bundle["text"].combine_chunks(), lookup, smoothing)
        return pa.table({"text_key": bundle["text_key"], "score": scores})

    # Duplicates are dropped map-side before the shuffle, so a heavily repeated text does not skew its bundle.
    distinct_texts = texts.distinct().repartition("bundle")
    responses = count_filter.levels(
        distinct_texts.groupBy("bundle").applyInArrow(build_requests, REQUESTS_SCHEMA),
        max_keys,
    )
    cogrouped = (
        distinct_texts.withColumn("text_key", text_key())
        .groupBy("bundle")
        .cogroup(responses.groupBy("bundle"))
    )
    return cogrouped.applyInArrow(score_bundle, "text_key binary, score double")
