"""Quality filtering using length and repetition heuristics, followed by a likelihood ratio against trusted text.

Trusted text and the raw corpus are each modelled as a multinomial over hashed unigrams and bigrams (as in Xie et al.,
2023). A document's score is the mean log-likelihood ratio of its n-grams, so it is independent of length and can be
compared with a fixed threshold. Everything is a Spark SQL expression. Training shuffles one row per bucket per task,
and scoring needs no shuffle.
"""

from collections.abc import Callable, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from quoteloom.llm.columns import (
    WORD_PATTERN,
    constant_array,
    bind_once,
    text_or_empty,
    with_struct_fields,
    split_words,
)

_SYMBOL_PATTERN = "[#*$%&|<>]+"

# Match alphanumeric runs and symbol runs separately, so noise attached to a word becomes its own token.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"


def train_quality_model(
    raw_docs: DataFrame,
    trusted_docs: DataFrame,
    buckets: int = 16_384,
    prior_ngrams: float = 10_000.0,
) -> list[float]:
    """Return the log ratio of each hash bucket's probability in ``trusted_docs`` to that in ``raw_docs``.

    All rows are counted, including duplicates. Trusted counts are smoothed with ``prior_ngrams`` pseudo-counts that
    follow the raw distribution, so without trusted text every log ratio is 0 and nothing is rejected on score.
    """
    raw_counts = _bucket_counts(raw_docs, buckets)
    trusted_counts = _bucket_counts(trusted_docs, buckets)
    raw_total = sum(raw_counts) + buckets
    trusted_total = sum(trusted_counts) + prior_ngrams
    return [
        log(
            (trusted_count * raw_total / (raw_count + 1) + prior_ngrams) / trusted_total
        )
        for raw_count, trusted_count in zip(raw_counts, trusted_counts, strict=True)
    ]


def with_text_statistics(docs: DataFrame, window: int = 8) -> DataFrame:
    """Add five count columns, all 0 for null or empty text.

    The columns are ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters from ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a
    repeated n-gram of ``window`` words).
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(
                concat_ws("", regexp_extract_all(text, lit(_SYMBOL_PATTERN), 0))
            ),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": _repeated_words(words, window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return with_struct_fields(docs, bind_once(split_words(text), compute_statistics))


def with_quality_decision(
    docs: DataFrame,
    log_ratios: Sequence[float],
    threshold: float = -0.3,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add the ``with_text_statistics`` columns, plus ``base_failed``, ``quality_score`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of them are
    repeated. It is kept if it passes those rules and its score, in nats per n-gram, is at least ``threshold``. Trusted
    text scores slightly above 0, so the default allows for noise in short texts. Null or empty text scores 0 and fails
    the base rules. The result depends only on each row's text, so duplicates get the same result and ids are ignored.
    """
    weights = constant_array(log_ratios)
    n_words = col("n_words")

    def mean_log_ratio(tokens: Column) -> Column:
        def score_token(token: Column, i: Column) -> Column:
            unigram, bigram = _ngram_buckets(token, get(tokens, i + 1), len(log_ratios))
            return weights[unigram] + weights[bigram]

        total = aggregate(
            transform(tokens, score_token), lit(0.0), lambda acc, ratio: acc + ratio
        )
        return total / greatest(2 * size(tokens), lit(1))

    def build_decision(score: Column) -> Column:
        base_failed = (n_words < min_words) | (
            100 * col("n_repeat_words") > max_repeat_percent * n_words
        )
        is_kept = ~base_failed & (score >= threshold)
        return struct(
            base_failed.alias("base_failed"),
            is_kept.alias("kept"),
            score.alias("quality_score"),
        )

    return with_struct_fields(
        with_text_statistics(docs),
        bind_once(bind_once(_extract_tokens(), mean_log_ratio), build_decision),
    )


def _extract_tokens() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0)


def _ngram_buckets(token: Column, next_token: Column, buckets: int) -> list[Column]:
    """Return the hash buckets of the unigram and bigram starting at a token. ``next_token`` is null for the last."""
    return [
        pmod(ngram_hash, lit(buckets))
        for ngram_hash in (F.hash(token), F.hash(token, next_token, lit(2)))
    ]


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    tokenized = with_struct_fields(
        docs.select("text"), struct(_extract_tokens().alias("tokens"))
    )
    tokens = tokenized.select("tokens", posexplode("tokens").alias("at", "token"))
    bucket_ids = array(
        *_ngram_buckets(col("token"), get("tokens", col("at") + 1), buckets)
    )
    counts = dict(
        tokens.select(explode(bucket_ids).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _zip_with_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one ``offset`` later (null past the end), without per-element index arithmetic."""
    return bind_once(
        values, lambda arr: zip_with(arr, F.slice(arr, offset + 1, size(arr)), combine)
    )


def _matching_neighbours(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort the array and return both elements of every adjacent pair that satisfies ``is_match``."""
    pairs = _zip_with_offset(
        sort_array(values),
        1,
        lambda left, right: when(is_match(left, right), array(left, right)),
    )
    return flatten(F.filter(pairs, lambda pair: pair.isNotNull()))


def _repeated_words(words: Column, window: int) -> Column:
    """Count words in repeated windows. Hashing rules out most windows and texts; the rest are compared exactly."""
    hashes, span = words, 1
    while span < window:
        step = min(span, window - span)
        hashes = _zip_with_offset(hashes, step, lambda left, right: F.hash(left, right))
        span = span + step

    def find_candidate_starts(window_hashes: Column) -> Column:
        indexed_hashes = transform(
            window_hashes,
            lambda value, i: shiftleft(F.hash(value).cast("long"), 32).bitwiseOR(i),
        )
        matches = array_distinct(
            _matching_neighbours(
                indexed_hashes,
                lambda left, right: shiftright(left.bitwiseXOR(right), 32) == 0,
            )
        )
        return when(
            _count_duplicates(window_hashes) > 0,
            transform(matches, lambda value: pmod(value, 2**32).cast("int")),
        )

    def extract_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, window)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(window))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    # Trailing windows are each truncated to a different length, so they never match another window.
    repeated = _matching_neighbours(
        transform(bind_once(hashes, find_candidate_starts), extract_window),
        lambda left, right: left["text"] == right["text"],
    )
    return zeroifnull(bind_once(sort_array(repeated["start"]), count_covered_words))
