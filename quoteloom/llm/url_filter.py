"""Allow or block pages by URL, using explicit rules first and a character n-gram classifier as the fallback.

Parsing, rule matching, feature extraction and scoring are all Spark SQL expressions, so classification needs no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from quoteloom.llm.columns import constant_array, bind_once, with_struct_fields
from quoteloom.llm.logistic import fit_sparse_logistic

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NGRAM_LENGTHS = (3, 4, 5)
_MAX_EXAMPLES = 4_000


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression coefficients: one weight per hash bucket, plus the intercept."""

    weights: tuple[float, ...]
    intercept: float


def with_url_rule(pages: DataFrame, rules: Sequence[UrlRule] = ()) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the matching ``rule`` and ``verdict`` (null if none matches).

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``. The longest matching rule takes precedence, with ties broken by list order.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    lower_host = translate(host, _UPPER_CASE, _UPPER_CASE.lower())
    parsed = with_struct_fields(
        pages, struct(lower_host.alias("host"), path.alias("path"))
    )
    rule_matches = (
        when(
            rule.fits(col("host"), col("path")),
            _rule_match_struct(rule.name, rule.verdict),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return with_struct_fields(
        parsed, coalesce(*rule_matches, _rule_match_struct(None, None))
    )


def label_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = (),
    most: int = _MAX_EXAMPLES,
) -> DataFrame:
    """Build a small, weakly labelled training set of ``url`` and ``blocked`` for when there are no manual labels.

    Up to ``most`` pages are sampled by a hash of ``page_id`` and ``url``. A URL is labelled as blocked if a rule blocks
    it or its host contains one of ``blocked_words`` delimited by dots or hyphens. All others are presumed allowed.
    """
    has_blocked_word = lit(False)
    if blocked_words:
        has_blocked_word = col("host").rlike(
            rf"(^|[.-])({'|'.join(map(re.escape, blocked_words))})([.-]|$)"
        )
    sample = (
        pages.select("page_id", "url")
        .orderBy(xxhash64("page_id", "url"), "url")
        .limit(most)
    )
    blocked = has_blocked_word | col("verdict").eqNullSafe("block")
    return with_url_rule(sample, rules).select("url", blocked.alias("blocked"))


def train_url_model(
    labelled: DataFrame,
    max_examples: int = _MAX_EXAMPLES,
    num_buckets: int = 16_384,
    penalty: float = 1e-4,
) -> UrlModel:
    """Fit a logistic regression to a table of ``url`` and ``blocked``.

    Up to ``max_examples`` distinct rows are sampled by hash, and only their feature indices and labels are collected.
    Unlabelled rows are ignored. With no training rows, every URL scores 0.5 and is therefore allowed.
    """
    valid_df = (
        labelled.select("url", col("blocked").cast("boolean"))
        .dropna(subset="blocked")
        .distinct()
    )
    sample = valid_df.orderBy(xxhash64("url"), "url", "blocked").limit(max_examples)
    examples = sorted(
        with_url_rule(sample)
        .select(_hashed_ngram_features(num_buckets), "blocked")
        .collect()
    )
    weights, intercept = fit_sparse_logistic(
        [row[0] for row in examples], [row[1] for row in examples], num_buckets, penalty
    )
    return UrlModel(tuple(weights.tolist()), intercept)


def with_url_decision(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Apply ``with_url_rule``, add the model's ``block_probability``, and fill in a ``verdict`` for every row.

    If no rule matches, a URL is blocked when its probability is strictly above ``threshold``. Each row is scored
    independently on its full URL, so duplicate rows agree. Null or malformed URLs get the model's base rate.
    """
    weights = constant_array(model.weights)

    def margin(features: Column) -> Column:
        total = aggregate(
            features, lit(0.0), lambda acc, feature: acc + weights[feature]
        )
        return total / sqrt(greatest(size(features), lit(1))) + model.intercept

    def decision_struct(probability: Column) -> Column:
        model_verdict = when(probability > threshold, "block").otherwise("allow")
        return struct(
            coalesce("verdict", model_verdict).alias("verdict"),
            probability.alias("block_probability"),
        )

    probability = 1 / (
        1 + exp(-bind_once(_hashed_ngram_features(len(model.weights)), margin))
    )
    return with_struct_fields(
        with_url_rule(pages, rules), bind_once(probability, decision_struct)
    )


def _rule_match_struct(rule: str | None, verdict: str | None) -> Column:
    return struct(
        lit(rule).cast("string").alias("rule"),
        lit(verdict).cast("string").alias("verdict"),
    )


def _hashed_ngram_features(num_buckets: int) -> Column:
    """Return the distinct hash buckets of the character n-grams of ``host`` and ``path``, with boundary markers."""

    def hash_ngrams(col_name: str, n: int) -> Column:
        padded = concat(lit("^"), col_name, lit("$"))
        # A lookahead finds overlapping n-grams in one pass, whereas each substring call would rescan from the start.
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"), 1)
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(col_name), ngram), lit(num_buckets))
        )

    return array_distinct(
        concat(
            *(
                hash_ngrams(col_name, n)
                for col_name in ("host", "path")
                for n in _NGRAM_LENGTHS
            )
        )
    )
