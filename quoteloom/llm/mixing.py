"""Mix sources to target weights by upsampling and downsampling their documents.

Document sizes are summed per source to derive its target size and sampling rate. Each document is then emitted
``floor(rate)`` times, plus once more with probability equal to the rate's fractional part. Sampling is hash-based, so
it is deterministic across reruns and task retries. A small source can miss its target widely by chance, so each
source can try several seeds and keep the best one.
The source table is never collected to the driver, since sources can be as fine-grained as web domains.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    floor,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quoteloom.llm.columns import with_struct_fields, left_join_as_struct
from quoteloom.llm.staging import StagedTable, stage
from quoteloom.operators.slices import with_row_number

type Weights = Mapping[str | None, float] | Sequence[float]


def resample_to_weights(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Run ``compute_sampling_rates``, ``select_best_seeds`` and ``resample_documents``, evaluating ``size`` once."""
    doc_sizes = stage(
        docs.select(_sampling_key().alias("doc_id"), "source", size.alias("size"))
    ).rows
    rates = compute_sampling_rates(
        doc_sizes, col("size"), weights, share, max_repeats, seed
    )
    return resample_documents(docs, select_best_seeds(doc_sizes, col("size"), rates))


def compute_sampling_rates(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> StagedTable:
    """Return each ``source`` with its ``source_size``, ``weight``, ``target``, ``rate`` and sampling ``seed``.

    A budget of ``share`` times the total size is allocated to sources by weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed among the other sources. ``weights`` is
    either a mapping, where missing sources get weight 0, or a sequence assigned round-robin to the sources in code
    point order. Null is treated as a separate source and sorts last. A null size counts as 0, and a source of size 0
    gets a target and rate of 0.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share, max_repeats) < 0:
        raise ValueError(
            "at least one weight is needed, and no weight, share or repeat limit may be negative"
        )
    doc_sizes = docs.select("source", zeroifnull(size).cast("long").alias("size"))
    totals = stage(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        col("source_size"),
    )
    sources = stage(_with_weight(totals.rows, weights))
    max_target = col("source_size") * float(max_repeats)
    target = least(
        col("weight") * _size_per_weight(sources.rows, share * totals.size, max_target),
        max_target,
    )
    rate = least(zeroifnull(try_divide(target, "source_size")), lit(float(max_repeats)))
    rates = sources.rows.withColumns(
        {"target": target, "rate": rate, "seed": lit(seed).cast("long")}
    )
    return StagedTable(rates, sources.count, sources.size)


def select_best_seeds(
    docs: DataFrame, size: Column, rates: StagedTable, tries: int = 32
) -> StagedTable:
    """Return ``rates`` with the seed, out of ``tries`` candidates, that brings each source closest to its target.

    This is rerandomization (Morgan and Rubin, 2012). The existing seed is tried first and wins ties, so no source
    gets worse. A document's probability of an extra copy remains the rate's fractional part, unless the document is
    large enough to dominate the source's total. All seeds are evaluated in one pass, which shuffles one row per source
    per task.
    """
    if tries < 1:
        raise ValueError(f"at least one seed must be tried, not {tries}")
    doc_sizes = docs.select(
        "doc_id", "source", zeroifnull(size).cast("long").alias("size")
    )
    joined, match_col = left_join_as_struct(
        doc_sizes, rates.lookup(), source=col("source")
    )
    matched = joined.filter(col(match_col).isNotNull()).select(
        "doc_id", "size", f"{match_col}.*"
    )
    seeds = [
        col("seed"),
        *(xxhash64("seed", lit(attempt)) for attempt in range(1, tries)),
    ]
    sampled_sizes = array(
        *(F.sum(col("size") * _sample_copy_count(col("rate"), seed)) for seed in seeds)
    )
    abs_errors = transform(sampled_sizes, lambda total: F.abs(total - col("target")))
    source_errors = matched.groupBy(*rates.rows.columns).agg(abs_errors.alias("misses"))
    best_index = array_position("misses", array_min("misses")).cast("int")
    return stage(
        source_errors.withColumn("seed", element_at(array(*seeds), best_index)).drop(
            "misses"
        )
    )


def with_copy_counts(docs: DataFrame, rates: StagedTable) -> DataFrame:
    """Add the ``source_size`` and ``target`` of each document's source, and the number of ``copies`` to emit.

    Sampling hashes the source's seed and ``doc_id``, so rows of a source that share an id, including a null id, get
    the same count. Documents whose source has no rate get 0 copies.
    """
    joined, match_col = left_join_as_struct(docs, rates.lookup(), source=col("source"))
    source = col(match_col)
    copies = _sample_copy_count(zeroifnull(source["rate"]), source["seed"]).alias(
        "copies"
    )
    fields = struct(
        source["source_size"].alias("source_size"),
        source["target"].alias("target"),
        copies,
    )
    return with_struct_fields(joined, fields).drop(match_col)


def resample_documents(docs: DataFrame, rates: StagedTable) -> DataFrame:
    """Emit each row the number of times given by ``with_copy_counts``, preserving the input columns.

    Duplicate rows are each emitted that many times. Rows with a null id are sampled by a hash of their text.
    """
    keyed = docs.select(
        _sampling_key().alias("doc_id"), "source", struct("*").alias("row")
    )
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return with_copy_counts(keyed, rates).select("row", exploded_copies).select("row.*")


def _sampling_key() -> Column:
    return coalesce("doc_id", xxhash64("text"))


def _sample_copy_count(rate: Column, seed: Column) -> Column:
    has_extra_copy = shiftrightunsigned(
        xxhash64(seed, "doc_id"), 11
    ) / 2.0**53 < rate - floor(rate)
    return floor(rate) + has_extra_copy.cast("long")


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = with_row_number(
        sources.withColumn("is_null", isnull("source")), [], ["is_null", "source"]
    )
    round_robin_weight = lit([float(weight) for weight in weights])[
        ((col("position") - 1) % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, round_robin_weight.alias("weight"))


def _size_per_weight(sources: DataFrame, budget: float, max_target: Column) -> float:
    """Return the size per unit of weight for uncapped sources, raised until no more hit their cap (water-filling)."""
    unit_size, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * unit_size >= max_target
        num_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_target).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return unit_size
        unit_size = max(unit_size, (budget - capped_size) / uncapped_weight)
        prev_num_capped = num_capped
