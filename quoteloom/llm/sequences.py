"""Build packed training sequences as padded rows of token ids, ready for a training job to read."""

from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    flatten,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from quoteloom.llm.arrays import map_texts
from quoteloom.llm.columns import text_key, text_or_empty
from quoteloom.llm.encoders import encoder_factory
from quoteloom.llm.packing import pack_sequences
from quoteloom.llm.token_counts import with_token_count
from quoteloom.llm.worker_cache import get_or_create_cached


def build_token_sequences(
    docs: DataFrame,
    model_path: str | Path,
    costs: Mapping[int, float],
    pad_id: int = 0,
    shard_pieces: int = 10_000,
) -> DataFrame:
    """Tokenize the texts, pack them with ``pack_sequences`` and return one row per sequence.

    Each row has a ``sequence_id``, ``input_ids`` padded to an allowed length, and the ``piece_lengths`` of the
    documents or document pieces it contains, which can be used to mask attention across pieces and padding.
    Only the text column is used: duplicate rows are all packed, and ids may be duplicated or null.
    Null or empty texts are skipped, and texts over the maximum length are split across sequences.
    """
    texts = docs.select(text_key().alias("text_key"), text_or_empty().alias("text"))
    placements = pack_sequences(
        with_token_count(texts, model_path), costs, shard_pieces, key="text_key"
    )
    max_length = max(costs)

    # Encode each distinct text once. Salt the join with "lane" so heavily duplicated texts do not create hot keys.
    distinct = texts.groupBy("text_key").agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    indexed_pieces = posexplode(
        _encode_into_pieces(docs.sparkSession, model_path, max_length)
    ).alias("number", "ids")
    salt = explode(
        sequence(lit(0).cast("long"), floor((col("copies") - 1) / shard_pieces))
    )
    pieces = distinct.select("text_key", "copies", indexed_pieces).select(
        "text_key",
        (col("number").cast("long") * max_length).alias("token_start"),
        "ids",
        salt.alias("lane"),
    )
    salted_placements = placements.withColumn("lane", floor(col("copy") / shard_pieces))
    joined = salted_placements.join(
        pieces.hint("merge"), ["text_key", "token_start", "lane"]
    )

    sorted_pieces = sort_array(collect_list(struct("position", "ids")))["ids"].alias(
        "pieces"
    )
    padding = (
        (first("sequence_length") - F.sum("n_tokens")).cast("int").alias("padding")
    )
    sequences = joined.groupBy("sequence_id").agg(sorted_pieces, padding)
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces"), array_repeat(lit(pad_id), col("padding"))).alias(
            "input_ids"
        ),
        transform("pieces", lambda ids: size(ids)).alias("piece_lengths"),
    )


def _encode_into_pieces(
    spark: SparkSession, model_path: str | Path, max_length: int
) -> Column:
    """Tokenize the text and split its token ids into pieces of ``max_length``. The last piece may be shorter."""
    factory_broadcast = spark.sparkContext.broadcast(
        {"make_encoder": encoder_factory(model_path)}
    )

    def encode(texts: pa.Array) -> pa.Array:
        encoded = get_or_create_cached(
            factory_broadcast, "encoder", factory_broadcast.value["make_encoder"]
        ).encode(texts)
        pieces = [
            [
                ids[start : start + max_length]
                for start in range(0, len(ids), max_length)
            ]
            for ids in encoded
        ]
        return pa.array(pieces, pa.list_(pa.list_(pa.int32())))

    return map_texts(col("text"), encode, "array<array<int>>")
