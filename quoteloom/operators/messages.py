"""Decode and validate messages from the tick topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from quoteloom.functions.evaluation import with_columns_evaluated_once
from quoteloom.functions.json_text import json_number, json_string, with_json_object
from quoteloom.functions.times import parse_timestamp, shift_time
from quoteloom.market import CRYPTO_QUOTE, TICK_SOURCE

DECODED_COLUMNS = ["coin", "pair", "price_usd", "event_time", "source"]


def decode_ticks(messages: DataFrame, accept_legacy: bool = False) -> DataFrame:
    """Parse each ``payload`` into typed columns, which are null if the field is missing or has the wrong type.

    ``is_object`` indicates whether the payload is a single JSON object, ``is_complete`` whether it has every
    required key, and ``has_source`` whether it has the optional ``source`` key.
    """
    tick = col("tick")
    parsed_df = with_json_object(
        messages,
        "payload",
        "tick",
        ["coin", "price_usd", "pair", "timestamp", "source"],
    )
    has_required_keys = (
        tick["coin"].isNotNull()
        & tick["price_usd"].isNotNull()
        & tick["timestamp"].isNotNull()
    )
    has_pair = tick["pair"].isNotNull()
    string_fields = {
        key: json_string(tick[key]) for key in ("coin", "pair", "timestamp", "source")
    }
    if accept_legacy:
        string_fields["pair"] = when(has_pair, string_fields["pair"]).otherwise(
            concat(string_fields["coin"], lit(f"/{CRYPTO_QUOTE}"))
        )
    decoded_df = with_columns_evaluated_once(
        parsed_df,
        is_object=tick.isNotNull(),
        is_complete=has_required_keys & (has_pair | lit(accept_legacy)),
        has_source=tick["source"].isNotNull(),
        price_usd=json_number(tick["price_usd"]),
        **string_fields,
    )
    return with_columns_evaluated_once(
        decoded_df.drop("tick"), event_time=parse_timestamp(col("timestamp"))
    )


def validate_ticks(
    messages: DataFrame,
    listed_coins: DataFrame,
    max_ahead: timedelta | None = None,
    accept_legacy: bool = False,
) -> DataFrame:
    """Add the decoded tick fields to valid messages and the first applicable ``reject_reason`` to invalid ones.

    ``source`` is defaulted only when the key is missing; an explicit null is preserved. With ``max_ahead``, ticks
    whose event time exceeds ``received_at`` by more than that are also rejected. With ``accept_legacy``, a missing
    ``pair`` key defaults to the coin's USD pair. Supports batch and streaming input.
    """
    price = col("price_usd")
    reject_reason = (
        when(~col("is_object"), "malformed")
        .when(~col("is_complete") | col("pair").isNull(), "missing_fields")
        .when(price.isNull(), "bad_price")
        .when(price <= 0, "non_positive_price")
        .when(col("is_listed").isNull(), "unknown_coin")
        .when(col("event_time").isNull(), "bad_timestamp")
    )
    if max_ahead is not None:
        reject_reason = reject_reason.when(
            col("event_time") > shift_time("received_at", max_ahead), "future_timestamp"
        )
    coin_lookup_df = listed_coins.select("coin", lit(True).alias("is_listed"))
    decoded_df = decode_ticks(messages, accept_legacy).join(
        coin_lookup_df, "coin", "left"
    )
    source = when(col("has_source"), col("source")).otherwise(TICK_SOURCE)
    decoded_df = decoded_df.withColumns(
        {"reject_reason": reject_reason, "source": source}
    )
    tick_columns = (
        when(col("reject_reason").isNull(), col(name)).alias(name)
        for name in DECODED_COLUMNS
    )
    return decoded_df.select(*messages.columns, "reject_reason", *tick_columns)


def select_valid_ticks(validated_messages: DataFrame) -> DataFrame:
    """Return the valid ticks, using the message's ``seq`` as ``id``."""
    valid_df = validated_messages.filter(col("reject_reason").isNull())
    return valid_df.select(col("seq").alias("id"), *DECODED_COLUMNS, "received_at")


def drop_valid_payloads(validated_messages: DataFrame) -> DataFrame:
    """Set ``payload`` to null for valid messages, since it makes up most of their size and is unused downstream."""
    return validated_messages.withColumn(
        "payload", when(col("reject_reason").isNotNull(), col("payload"))
    )
