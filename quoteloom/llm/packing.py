"""Pack documents into variable-length training sequences using best-fit bin packing.

Only documents longer than the maximum sequence length are split. Pieces are partitioned into fixed-size shards that
are packed independently, so the only cost of parallelism is the padding in each shard's last few sequences.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quoteloom.llm.staging import stage

_PIECE_COLUMNS = ["copy", "token_start", "n_tokens"]
_PLACEMENT_COLUMNS = ["sequence_id", "sequence_length", "position"]


def attention_costs(
    lengths: Iterable[int], overhead: int = 128, doubling_length: int = 32_768
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: fixed overhead, a linear term and quadratic attention.

    The attention term equals the linear term at ``doubling_length``.
    """
    return {
        length: overhead + length + length**2 / doubling_length for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float],
    shard_pieces: int = 10_000,
    key: str = "doc_id",
) -> DataFrame:
    """Pack documents into sequences by ``n_tokens``. The keys of ``costs`` are the allowed sequence lengths.

    Returns one row per piece: ``n_tokens`` tokens of document ``doc_id`` starting at ``token_start``, placed at
    ``position`` in sequence ``sequence_id`` of length ``sequence_length``. Duplicate rows are all packed, in separate
    sequences where possible, and ``copy`` numbers them from 0. Null ids are treated like any other id. A document with
    a null or non-positive token count yields one row with zero tokens and a null sequence. Other columns are ignored,
    and ties are broken by smallest id. ``key`` can name a numeric, string or binary column to use instead of ``doc_id``.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    costs, max_length = dict(sorted(costs.items())), max(costs)
    total = col("total")
    copies = col("count")
    salt = col("lane")
    n_tokens = greatest(col("n_tokens").cast("long"), lit(0))
    doc_sizes = docs.select(col(key).alias("id"), n_tokens.alias("total"))
    distinct = stage(
        doc_sizes.groupBy("id", "total").count(),
        copies * greatest(F.ceil(total / max_length), lit(1)),
    )
    n_shards = lit(max(1, ceil(distinct.size / shard_pieces))).cast("long")

    # Distribute duplicate rows round-robin across shards. Copies in the same shard are only exploded after the shuffle.
    starts = sequence(lit(0).cast("long"), greatest(total - 1, lit(0)), lit(max_length))
    sharded = (
        distinct.rows.withColumn("token_start", explode(starts))
        .withColumn(
            "lane", explode(sequence(lit(0).cast("long"), least(copies, n_shards) - 1))
        )
        .withColumn(
            "shard",
            (pmod(xxhash64("id", total, "token_start"), n_shards) + salt) % n_shards,
        )
        .repartition("shard")
    )
    pieces = sharded.withColumn("copy", explode(sequence(salt, copies - 1, n_shards)))
    pieces = pieces.withColumn(
        "n_tokens", least(total - col("token_start"), lit(max_length))
    )
    long_fields = ", ".join(
        f"{name} long" for name in _PIECE_COLUMNS + _PLACEMENT_COLUMNS
    )
    schema = f"id {doc_sizes.schema['id'].dataType.simpleString()}, {long_fields}"
    packed = pieces.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, costs), schema
    )
    return packed.withColumnRenamed("id", key)


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack positive sizes in input order and return each piece's bin, its offset in that bin, and the bin lengths.

    Each piece goes into the open bin with the least free space that fits it. If none fits, a new bin is opened at the
    length with the lowest cost per token that the remaining pieces could fill. Finally, each bin is shrunk to the
    cheapest length that holds its contents.
    """
    bins, positions, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining = sum(sizes)
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            _, free_space = min(
                (cost / min(length, remaining), length)
                for length, cost in costs.items()
                if length >= size
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        positions.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    lengths = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in bin_loads
    ]
    return bins, positions, lengths


def _pack_shard(shard: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("copy", "id", "total", "token_start")
    ]
    pieces = shard.sort_by([("n_tokens", "descending"), *tiebreakers])
    sizes = pieces["n_tokens"].to_numpy()
    bins, positions, lengths = (
        np.array(values, np.int64)
        for values in pack_best_fit(sizes[sizes > 0].tolist(), costs)
    )
    null_padding = pa.nulls(len(sizes) - len(bins), pa.int64())
    placements = ((shard["shard"][0].as_py() << 32) + bins, lengths[bins], positions)
    placement_arrays = (
        pa.concat_arrays([pa.array(values), null_padding]) for values in placements
    )
    piece_table = pieces.select(["id", *_PIECE_COLUMNS])
    return pa.table(
        [*piece_table.columns, *placement_arrays],
        piece_table.column_names + _PLACEMENT_COLUMNS,
    )
