"""Transform captured price-service responses into daily snapshot documents and tick messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from quoteloom.functions.json_text import (
    json_lenient_number,
    json_object_as_map,
    json_field,
    with_json_object,
)
from quoteloom.functions.times import format_iso_timestamp, utc_date
from quoteloom.market import CRYPTO_QUOTE, CRYPTO_SOURCE, FOREX_SOURCE, TICK_SOURCE
from quoteloom.operators.grouping import get_last_row_per_key

DAILY_POLLER = "daily"
STREAM_POLLER = "stream"
LEGACY_POLLER = "legacy"

_OUTCOME_COLUMNS = ("answered", "timeouts", "http_errors", "bad_bodies")
_FETCH_ORDER = ["fetched_at", "response_id"]
_DOCUMENT_KEY = ["feed_id", "snapshot_date"]


def stamp_forex_snapshots(responses: DataFrame) -> DataFrame:
    """Add ingestion metadata to the latest successful response with a ``rates`` object for each feed and day."""
    latest = get_last_row_per_key(
        _filter_valid_responses(responses, "rates").drop("answer"),
        _DOCUMENT_KEY,
        _FETCH_ORDER,
    )
    return _build_documents(
        latest, FOREX_SOURCE, unclosed=regexp_replace("body", r"\}\s*\z", "")
    )


def assemble_crypto_snapshots(
    responses: DataFrame, feed_symbols: DataFrame
) -> DataFrame:
    """Build one document per feed and day from each coin's latest valid response, skipping incomplete snapshots."""
    valid_responses = _filter_valid_responses(
        responses.filter(col("poller") == DAILY_POLLER), "data"
    )
    valid_responses = valid_responses.select(
        *_DOCUMENT_KEY, "coin", *_FETCH_ORDER, "answer.data"
    )
    latest = get_last_row_per_key(
        valid_responses, [*_DOCUMENT_KEY, "coin"], _FETCH_ORDER
    )

    coins = feed_symbols.filter(col("source") == CRYPTO_SOURCE).select(
        "feed_id", col("symbol").alias("coin")
    )
    # The collected list is bounded: it holds at most one entry per coin in the feed.
    snapshots = (
        latest.join(coins, ["feed_id", "coin"], "left_semi")
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(to_json(create_map("coin", "data")))).alias(
                "entries"
            ),
            F.max("fetched_at").alias("fetched_at"),
        )
    )
    complete = snapshots.join(coins.groupBy("feed_id").count(), "feed_id").filter(
        size("entries") == col("count")
    )
    json_members = array_join(
        transform("entries", lambda entry: substring(entry, 2, length(entry) - 2)), ","
    )
    unclosed = concat(
        lit('{"rates":{'), json_members, lit(f'}},"base":"{CRYPTO_QUOTE}"')
    )
    return _build_documents(complete, CRYPTO_SOURCE, unclosed)


def spot_to_ticks(responses: DataFrame) -> DataFrame:
    """Build a tick message for each stream or legacy response. ``payload`` is null if the response has no price.

    Legacy producers send no key, pair, source or time zone.
    """
    tick_responses = responses.filter(col("poller").isin(STREAM_POLLER, LEGACY_POLLER))
    price = when(
        _is_successful(), json_lenient_number(json_field(col("answer.data"), "amount"))
    )
    priced = with_json_object(tick_responses, "body", "answer", ["data"]).withColumn(
        "price_usd", price
    )
    is_stream_poller = col("poller") == STREAM_POLLER
    tick = struct(
        "coin",
        "price_usd",
        when(is_stream_poller, concat("coin", lit(f"/{CRYPTO_QUOTE}"))).alias("pair"),
        concat(
            format_iso_timestamp("fetched_at"),
            when(is_stream_poller, "+00:00").otherwise(""),
        ).alias("timestamp"),
        when(is_stream_poller, TICK_SOURCE).alias("source"),
    )
    return priced.select(
        "response_id",
        when(is_stream_poller, col("coin")).alias("msg_key"),
        when(
            col("price_usd").isNotNull(), to_json(tick, {"ignoreNullFields": "true"})
        ).alias("payload"),
        col("fetched_at").alias("received_at"),
    )


def fetch_reliability(forex: DataFrame, spot: DataFrame) -> DataFrame:
    """Count request outcomes by source, poller and day, deduplicating responses captured more than once."""

    def classify_responses(responses: DataFrame, source: str, key: str) -> DataFrame:
        outcome = (
            when(col("http_status").isNull(), "timeouts")
            .when(~_is_successful(), "http_errors")
            .when(json_object_as_map(col("answer")[key]).isNull(), "bad_bodies")
            .otherwise("answered")
        )
        derived_columns = {
            "source": lit(source),
            "fetch_date": utc_date("fetched_at"),
            "outcome": outcome,
        }
        parsed = with_json_object(responses, "body", "answer", [key])
        return parsed.withColumns(derived_columns).select(
            "response_id", "poller", *derived_columns
        )

    daily_forex = classify_responses(
        forex.withColumn("poller", lit(DAILY_POLLER)), FOREX_SOURCE, "rates"
    )
    requests = daily_forex.union(
        classify_responses(spot, CRYPTO_SOURCE, "data")
    ).distinct()
    counts = (
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in _OUTCOME_COLUMNS
    )
    return requests.groupBy("source", "poller", "fetch_date").agg(
        count("*").alias("requests"), *counts
    )


def _is_successful() -> Column:
    return col("http_status") < 400


def _filter_valid_responses(responses: DataFrame, key: str) -> DataFrame:
    """Keep successful responses with a JSON object under ``key``, adding the fetch date as ``snapshot_date``."""
    parsed = with_json_object(
        responses.filter(_is_successful()), "body", "answer", [key]
    )
    has_object = json_object_as_map(col("answer")[key]).isNotNull()
    return parsed.filter(has_object).withColumn("snapshot_date", utc_date("fetched_at"))


def _build_documents(df: DataFrame, source: str, unclosed: Column) -> DataFrame:
    """Append ``_ingested_at``, ``_source`` and the closing brace to ``unclosed`` JSON, preserving its values."""
    metadata_suffix = [
        lit(',"_ingested_at":"'),
        format_iso_timestamp("fetched_at"),
        lit(f'","_source":"{source}"}}'),
    ]
    return df.select(
        concat(concat_ws("/", lit(source), *_DOCUMENT_KEY), lit(".json")).alias(
            "object_key"
        ),
        lit(source).alias("source"),
        *_DOCUMENT_KEY,
        concat(unclosed, *metadata_suffix).alias("body"),
    )
