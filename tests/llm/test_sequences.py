from collections import Counter
from itertools import accumulate, pairwise
from random import Random

from sentencepiece import SentencePieceProcessor

from quoteloom.llm.packing import attention_costs
from quoteloom.llm.recipe import TOKENIZER
from quoteloom.llm.sequences import build_token_sequences
from quoteloom.llm.token_counts import tokenizer_path
from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

COSTS = attention_costs([32, 64, 128], overhead=8, doubling_length=512)


def test_unpacking_recovers_every_token_of_every_row(spark):
    rng, path = Random(6), tokenizer_path(TOKENIZER)
    rows = make_edge_case_rows(2_000) + make_document_rows(
        [*(generate_text(rng, rng.randint(1, 50)) for _ in range(200)), *["hot"] * 250]
    )
    encoded = SentencePieceProcessor(model_file=str(path)).encode(
        [row["text"] or "" for row in rows]
    )
    expected = Counter(
        tuple(ids[start : start + 128])
        for ids in encoded
        for start in range(0, len(ids), 128)
    )

    sequences = build_token_sequences(
        make_documents_df(spark, rows), path, COSTS, pad_id=-1, shard_pieces=100
    ).collect()
    unpacked = Counter()
    for _, ids, lengths in sequences:
        assert len(ids) in COSTS and set(ids[sum(lengths) :]) <= {-1}
        unpacked.update(
            tuple(ids[start:end])
            for start, end in pairwise(accumulate(lengths, initial=0))
        )
    assert unpacked == expected
    assert len({row.sequence_id for row in sequences}) == len(sequences)


def test_empty_input_returns_no_sequences(spark):
    sequences_df = build_token_sequences(
        make_documents_df(spark, []), tokenizer_path(TOKENIZER), COSTS
    )
    assert (
        sequences_df.columns == ["sequence_id", "input_ids", "piece_lengths"]
        and collect_rows(sequences_df) == []
    )
