"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each token is scored by its log-odds of coming from toxic text, minus a drift term that makes ordinary text score
negative. A single scan finds all maximal segments in a document. An extreme-value distribution fitted to clean texts
gives each segment's surprisal (negative log p-value) for the document's length. Significant segments are reported as
passages, and their total surprisal is calibrated to a probability. As a result, a short insult is not diluted by a
long text, and a long clean text is not flagged just because it has more chances to score high.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import islice
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    size,
    stack,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from quoteloom.llm.arrays import hash_values, map_texts, mix_bits
from quoteloom.llm.columns import text_or_empty, with_struct_fields
from quoteloom.llm.log_odds import (
    STEM_LENGTH,
    TOKEN_PATTERN,
    LogOdds,
    entry_key,
    collect_if_small,
    lowercase_texts,
    dictionary_encode_tokens,
    with_log_odds_lookup,
)
from quoteloom.llm.logistic import fit_platt_scaling, sigmoid
from quoteloom.llm.segments import ExtremeValueLaw, Segment, find_maximal_segments
from quoteloom.llm.staging import stage
from quoteloom.sources.scratch import create_scratch_folder, scratch_scope

_NUM_SIGNATURES = 4

# Two texts are near-duplicates if the Jaccard similarity of their shingles (token n-grams) reaches the threshold.
_SHINGLE_TOKENS = 5
_NEAR_DUPLICATE_THRESHOLD = 0.8

_PARSED_TYPE = "tokens array<string>, n_shingles long, signatures array<long>"
_PREDICTION_TYPE = (
    "score double, passages array<struct<start long, end long, p_value double>>"
)
_PASSAGE_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "p_value": pa.float64()}
)
_PREDICTION_ARROW_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_ARROW_TYPE)}
)
_SCAN_TYPE = "length long, scores array<double>"
_SCAN_ARROW_TYPE = pa.struct({"length": pa.int64(), "scores": pa.list_(pa.float64())})


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds, scan parameters, and the calibration curve that maps total surprisal to a probability."""

    log_odds: LogOdds | DataFrame = field(default_factory=LogOdds)
    drift: float = 1.0
    significance: float = 0.01
    law: ExtremeValueLaw = field(default_factory=ExtremeValueLaw)
    slope: float = 0.0
    intercept: float = float("-inf")

    def evidence(self, scores: list[float], n_tokens: int) -> float:
        """Return ``log1p`` of the significant segments' total surprisal, or of the highest if none is significant."""
        surprisals = [self.law.surprise(score, n_tokens) for score in scores]
        return log1p(
            sum(filter(self.is_significant, surprisals)) or max(surprisals, default=0.0)
        )

    def is_significant(self, surprisal: float) -> bool:
        return surprisal >= -log(self.significance)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    prior: float = 10.0,
    drift: float = 1.0,
    significance: float = 0.01,
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 (toxic) or 0 (clean).

    Up to ``max_examples`` labels are sampled by hash, and every token and stem in those examples is kept.
    A Dirichlet prior with a pseudo-count of ``prior`` shrinks rare stems towards zero log-odds and rare tokens towards
    their stem. Calibration scores each example with leave-one-out counts.

    Null ids and labels are ignored. Rows with the same id become one example with the maximum text and label. Exact and
    near-duplicates count once, so a heavily duplicated text cannot bias all of its tokens; texts that only share a
    passage are all kept. If either class has no examples, the model scores every text as 0.

    Log-odds that are too large to broadcast stay in a scratch table, which lives until the caller's
    ``scratch_scope`` exits, or until the application ends if there is no scope.
    """
    model = ToxicityModel(drift=drift, significance=significance)
    path = f"{create_scratch_folder(docs.sparkSession, 'toxicity')}/log_odds"
    with scratch_scope():
        examples = _sample_examples(docs, labels, max_examples)
        counts = stage(_count_document_frequencies(examples)).rows
        n_toxic, n_clean = (
            counts.filter("NOT is_stem").agg(F.sum("toxic"), F.sum("clean")).first()
        )
        if not n_toxic or not n_clean:
            return model
        _compute_log_odds(counts, n_toxic / (n_toxic + n_clean), prior).write.parquet(
            path
        )
        table = docs.sparkSession.read.parquet(path)
        full, *leave_one_out = (
            collect_if_small(table.select("key", table.odds[i].alias("value")))
            for i in range(3)
        )
        return _calibrate(replace(model, log_odds=full), examples, leave_one_out)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its significant ``passages``.

    Each passage has character offsets ``start`` and ``end`` (exclusive), and the ``p_value`` of its score in clean text
    of the same length. Null or empty text gets no passages and the zero-evidence score. Results depend only on the
    text, so duplicate rows and null ids need no special handling. No shuffle is needed unless the model is too large
    to broadcast, and the results are the same either way.
    """
    params = replace(model, log_odds=LogOdds())

    def predict(texts: pa.Array, log_odds: LogOdds) -> pa.Array:
        return pa.array(
            [
                _score_text(*scan, params)
                for scan in _scan_texts(texts, log_odds, params.drift)
            ],
            _PREDICTION_ARROW_TYPE,
        )

    return with_log_odds_lookup(docs, model.log_odds, predict, _PREDICTION_TYPE)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    scored = with_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _scan_texts(
    texts: pa.Array, log_odds: LogOdds, drift: float
) -> Iterator[tuple[str, int, list[Segment]]]:
    """Yield each lowercased text with its token count and maximal segments."""
    lowercased = list(lowercase_texts(texts))
    tokens, encoded_texts = dictionary_encode_tokens(lowercased)
    scores_by_id = log_odds.of(tokens) - drift
    for text, token_ids in zip(lowercased, encoded_texts, strict=True):
        scores = scores_by_id[token_ids]
        # Consecutive repeats of a token add no further evidence of toxicity.
        scores[1:][(scores[1:] > 0) & (token_ids[1:] == token_ids[:-1])] = 0
        yield text, len(token_ids), find_maximal_segments(scores)


def _score_text(
    text: str, n_tokens: int, segments: list[Segment], model: ToxicityModel
) -> tuple[float, list[tuple]]:
    surprisals = [
        (segment, model.law.surprise(segment.score, n_tokens)) for segment in segments
    ]
    significant = [
        (segment, surprisal)
        for segment, surprisal in surprisals
        if model.is_significant(surprisal)
    ]
    spans = _token_spans(
        text, {index for seg, _ in significant for index in (seg.start, seg.stop - 1)}
    )
    passages = [
        (spans[seg.start][0], spans[seg.stop - 1][1], exp(-surprisal))
        for seg, surprisal in significant
    ]
    evidence = model.evidence([segment.score for segment in segments], n_tokens)
    return float(sigmoid(model.slope * evidence + model.intercept)), passages


def _token_spans(text: str, token_indices: set[int]) -> dict[int, tuple[int, int]]:
    """Return character offsets for the given tokens only; offsets for all would use far more memory than the text."""
    matches = TOKEN_PATTERN.finditer(text)
    spans = {}
    consumed = 0
    for index in sorted(token_indices):
        spans[index], consumed = (
            next(islice(matches, index - consumed, None)).span(),
            index + 1,
        )
    return spans


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts as ``is_toxic`` and ``tokens``, dropping exact and near-duplicates of earlier examples."""
    grouped_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = grouped_labels.agg(
        F.max(col("toxic").cast("int") == 1).alias("is_toxic")
    )
    sample = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    parsed = map_texts(text_or_empty(), _tokens_and_signatures, _PARSED_TYPE)
    texts = docs.select("doc_id", "text").join(sample, "doc_id").groupBy("doc_id")
    unique_docs = texts.agg(
        F.max("is_toxic").alias("is_toxic"), F.max("text").alias("text")
    )
    examples = stage(with_struct_fields(unique_docs, parsed).drop("text")).rows
    return examples.join(
        stage(_find_duplicate_ids(examples)).lookup(), "doc_id", "left_anti"
    ).select("is_toxic", "tokens")


def _find_duplicate_ids(examples: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that Jaccard similarity confirms as an exact or near-duplicate of an earlier example."""
    pairs = stage(_find_candidate_pairs(examples)).lookup()
    starts = sequence(lit(1), greatest(size("tokens") - _SHINGLE_TOKENS + 1, lit(1)))
    shingles = array_distinct(
        transform(starts, lambda pos: xxhash64(F.slice("tokens", pos, _SHINGLE_TOKENS)))
    )
    candidates = examples.join(pairs, "doc_id").select(
        "doc_id", "first_id", shingles.alias("own")
    )
    originals = examples.withColumnRenamed("doc_id", "first_id").join(
        pairs, "first_id", "left_semi"
    )
    joined = candidates.join(
        originals.select("first_id", shingles.alias("of_first")).hint("merge"),
        "first_id",
    )
    jaccard = size(array_intersect("own", "of_first")) / size(
        array_union("own", "of_first")
    )
    return (
        joined.filter(jaccard >= _NEAR_DUPLICATE_THRESHOLD).select("doc_id").distinct()
    )


def _find_candidate_pairs(examples: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the lowest id (``first_id``) for each of its signatures.

    Pairs whose shingle counts differ too much to be near-duplicates are pruned.
    """
    signatures = examples.select(
        "doc_id", "n_shingles", explode("signatures").alias("signature")
    )
    first_doc_aggs = F.min("doc_id").alias("first_id"), min_by(
        "n_shingles", "doc_id"
    ).alias("n_of_first")
    pairs = signatures.join(
        stage(signatures.groupBy("signature").agg(*first_doc_aggs)).lookup(),
        "signature",
    )
    may_match = (
        least("n_shingles", "n_of_first") / greatest("n_shingles", "n_of_first")
        >= _NEAR_DUPLICATE_THRESHOLD
    )
    return (
        pairs.filter((col("first_id") < col("doc_id")) & may_match)
        .select("doc_id", "first_id")
        .distinct()
    )


def _tokens_and_signatures(texts: pa.Array) -> pa.Array:
    """Return each text's tokens, distinct shingle count, and MinHash signatures under several seeds.

    An unrelated text can have the lowest id for any single MinHash value. Two extra signatures, one over all MinHash
    values and one over all shingles, ensure that duplicates are still paired in that case.
    """
    tokens = pa.array(
        [TOKEN_PATTERN.findall(text) for text in lowercase_texts(texts)],
        pa.list_(pa.string()),
    )
    encoded = tokens.flatten().dictionary_encode()
    seeds = mix_bits(np.arange(1, _NUM_SIGNATURES + 1, dtype=np.uint64))[:, None]
    all_hashes = hash_values(encoded.dictionary)[encoded.indices.to_numpy()]
    shingle_counts = []
    signatures = []
    for hashes in np.split(all_hashes, tokens.offsets[1:-1].to_numpy()):
        hashes = np.append(
            hashes, np.zeros(max(0, _SHINGLE_TOKENS - len(hashes)), np.uint64)
        )
        hashes_by_position = sliding_window_view(hashes, _SHINGLE_TOKENS).T
        shingles = np.unique(
            reduce(lambda acc, x: mix_bits(acc) + x, hashes_by_position)
        )
        min_hashes = mix_bits(shingles ^ seeds).min(axis=1)
        shingle_counts.append(len(shingles))
        signatures.append(
            np.append(min_hashes, [min_hashes.sum(), mix_bits(shingles).sum()]).view(
                np.int64
            )
        )
    fields = {
        "tokens": tokens,
        "n_shingles": pa.array(shingle_counts),
        "signatures": pa.array(signatures),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each token and each stem."""
    tokens = examples.select("is_toxic", array_distinct("tokens").alias("tokens"))
    stems = array_distinct(
        transform("tokens", lambda token: substring(token, 1, STEM_LENGTH))
    )
    stacked = stack(lit(2), lit(False), "tokens", lit(True), stems).alias(
        "is_stem", "all"
    )
    terms = tokens.select("is_toxic", stacked)
    occurrences = terms.select(
        "is_toxic", "is_stem", explode("all").alias("token")
    ).groupBy("is_stem", "token")
    return occurrences.agg(
        count_if("is_toxic").alias("toxic"), count_if(~col("is_toxic")).alias("clean")
    )


def _compute_log_odds(counts: DataFrame, base_rate: float, prior: float) -> DataFrame:
    """Compute three ``odds`` per ``key``: from all counts, leaving out one clean occurrence, and one toxic one."""
    counts = counts.select("is_stem", "token", struct("toxic", "clean").alias("own"))
    stems = counts.filter("is_stem").select(
        col("token").alias("stem"), col("own").alias("of_stem")
    )
    joined = counts.join(stems, substring("token", 1, STEM_LENGTH) == col("stem"))

    def log_odds(held_out_toxic: int, held_out_clean: int) -> Column:
        def posterior(observed: Column, prior_mean: Column) -> Column:
            toxic = greatest(observed.toxic - held_out_toxic, lit(0))
            clean = greatest(observed.clean - held_out_clean, lit(0))
            return (toxic + prior * prior_mean) / (toxic + clean + prior)

        stem_rate = posterior(col("of_stem"), lit(base_rate))
        toxic_rate = when(col("is_stem"), stem_rate).otherwise(
            posterior(col("own"), stem_rate)
        )
        return F.log(toxic_rate / (1 - toxic_rate)) - log(base_rate / (1 - base_rate))

    key = entry_key(col("token"), col("is_stem"))
    return joined.select(
        key.alias("key"),
        array(log_odds(0, 0), log_odds(0, 1), log_odds(1, 0)).alias("odds"),
    )


def _calibrate(
    model: ToxicityModel, examples: DataFrame, leave_one_out: list[LogOdds | DataFrame]
) -> ToxicityModel:
    """Fit the extreme-value distribution and the Platt scaling curve.

    ``leave_one_out`` holds the log-odds with one clean occurrence left out, then with one toxic occurrence left out.
    The number of segments grows with text length, so they stay on the cluster and only one value per example is
    collected to the driver.
    """
    drift = model.drift

    def segment_scores(texts: pa.Array, log_odds: LogOdds) -> pa.Array:
        results = _scan_texts(texts, log_odds, drift)
        return pa.array(
            [
                (length, [segment.score for segment in segments])
                for _, length, segments in results
            ],
            _SCAN_ARROW_TYPE,
        )

    def scan_class(is_toxic: bool) -> DataFrame:
        texts = examples.filter(col("is_toxic") == is_toxic).withColumn(
            "text", array_join("tokens", " ")
        )
        return with_log_odds_lookup(
            texts.drop("tokens"), leave_one_out[is_toxic], segment_scores, _SCAN_TYPE
        ).drop("text")

    scans = stage(scan_class(False).union(scan_class(True))).rows
    # Sum as decimal so the result does not depend on task completion order.
    total = aggregate("scores", lit(0.0), lambda acc, score: acc + score).cast(
        "decimal(24,9)"
    )
    clean_stats = (
        scans.filter("NOT is_toxic")
        .agg(F.sum("length"), F.sum(size("scores")), F.sum(total))
        .first()
    )
    params = replace(
        model, log_odds=LogOdds(), law=ExtremeValueLaw.fit(*map(float, clean_stats))
    )

    @arrow_udf("double")
    def evidence(scores: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array(
            map(params.evidence, scores.to_pylist(), lengths.to_pylist()), pa.float64()
        )

    points = np.array(
        sorted(scans.select(evidence("scores", "length"), "is_toxic").collect()), float
    )
    slope, intercept = fit_platt_scaling(*points.T)
    return replace(model, law=params.law, slope=slope, intercept=intercept)
