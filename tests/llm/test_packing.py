from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from quoteloom.llm.packing import attention_costs, pack_best_fit, pack_sequences
from quoteloom.tables import Table
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows

DOCUMENT_SIZES = Table(
    "sized",
    ("doc_id bigint", "n_tokens bigint", "shard string", "copy string", "count string"),
)
COSTS = attention_costs([16, 32, 64, 128], overhead=8, doubling_length=512)


def make_sizes_df(spark, doc_sizes):
    return make_df(
        spark,
        DOCUMENT_SIZES,
        [{"doc_id": doc_id, "n_tokens": count} for doc_id, count in doc_sizes],
    )


def test_best_fit_picks_tightest_bin_across_all_lengths():
    # 14 needs a long bin; 6 and 5 each open a cheaper short bin. 3 is an exact fit only after 5, and 2 is a tie.
    assert pack_best_fit([14, 6, 5, 3, 2], {8: 8.0, 16: 20.0}) == (
        [0, 1, 2, 2, 0],
        [0, 0, 0, 5, 14],
        [16, 8, 8],
    )


def test_new_bin_uses_length_with_lowest_cost_per_token():
    assert pack_best_fit([4] * 8, {4: 5.0, 8: 8.0, 16: 20.0})[2] == [8] * 4
    assert pack_best_fit([4] * 9, {4: 5.0, 8: 8.0, 16: 12.0})[2] == [16, 16, 4]


def test_bin_shrinks_to_smallest_length_that_fits():
    assert pack_best_fit([9, 9, 9, 9], {10: 11.0, 16: 16.0})[2] == [10] * 4


def test_packs_every_token_once_with_little_padding(spark):
    rng = Random(9)
    doc_sizes = [(doc_id, int(rng.lognormvariate(3, 1)) + 1) for doc_id in range(2_000)]
    doc_sizes += [(-1, 20)] * 1_000 + [
        (-2, 128 * 50),
        (-3, 129),
        (-3, 7),
        (None, 5),
        (None, 5),
    ]
    doc_sizes += [(-4, 0), (-5, None), (-6, -9)]
    packed_df = pack_sequences(make_sizes_df(spark, doc_sizes), COSTS, shard_pieces=800)
    rows = collect_rows(packed_df)

    expected = [
        (doc_id, copy, start, min(total - start, 128))
        for (doc_id, total), copies in Counter(
            (doc_id, max(count or 0, 0)) for doc_id, count in doc_sizes
        ).items()
        for copy in range(copies)
        for start in range(0, max(total, 1), 128)
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    sequences = defaultdict(list)
    for _, _, _, count, sequence_id, length, position in rows:
        sequences[sequence_id, length].append((position, count))
    assert sequences.pop((None, None)) == [(None, 0)] * 3
    assert len(sequences) == len({sequence_id for sequence_id, _ in sequences})
    for (_, length), pieces in sequences.items():
        positions, counts = zip(*sorted(pieces), strict=True)
        assert list(positions) == [0, *accumulate(counts[:-1])]
        assert length == min(
            allowed_length for allowed_length in COSTS if allowed_length >= sum(counts)
        )
    assert sum(row[3] for row in rows) / sum(length for _, length in sequences) > 0.97
    assert max(Counter(row[4] >> 32 for row in rows if row[3]).values()) < 900
    assert_same_rows(
        pack_sequences(
            make_sizes_df(spark, doc_sizes[::-1]).repartition(3),
            COSTS,
            shard_pieces=800,
        ),
        rows,
    )


@pytest.mark.parametrize("costs", [{}, {0: 1.0}])
def test_rejects_invalid_sequence_lengths(spark, costs):
    with pytest.raises(ValueError, match="sequence length"):
        pack_sequences(make_sizes_df(spark, []), costs)
