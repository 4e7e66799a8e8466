"""Parse landed daily documents into rate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, lit, sequence, when

from quoteloom.functions.evaluation import with_columns_evaluated_once
from quoteloom.functions.json_text import (
    json_lenient_number,
    json_object_as_map,
    json_field,
    json_string,
    with_json_object,
)
from quoteloom.functions.times import parse_date, parse_timestamp, to_utc_ntz
from quoteloom.market import CRYPTO_QUOTE, CRYPTO_SOURCE, FOREX_BASE, FOREX_SOURCE
from quoteloom.operators.grouping import scalar_aggregate

DOCUMENT_COLUMNS = ["object_key", "feed_id", "snapshot_date"]
RATE_COLUMNS = [
    "currency_pair",
    "base",
    "quote",
    "rate",
    "rate_date",
    "source",
    "ingested_at",
]


def explode_document_rates(documents: DataFrame) -> DataFrame:
    """Explode each document's ``rates`` object into one row per entry, including invalid entries.

    ``amount`` is null unless the entry is a finite number. A forex document with a ``date`` key takes its
    ``rate_date`` from that key, so an invalid value yields null. All other documents use ``snapshot_date``.
    """
    is_crypto = col("source") == CRYPTO_SOURCE
    document_date = col("document.date")
    rate_date = when(is_crypto | document_date.isNull(), col("snapshot_date"))
    parsed_df = with_json_object(
        documents, "body", "document", ["rates", "date", "_ingested_at"]
    )
    dated_df = with_columns_evaluated_once(
        parsed_df.select(*DOCUMENT_COLUMNS, "source", "document"),
        rate_date=rate_date.otherwise(parse_date(json_string(document_date))),
        ingested_at=to_utc_ntz(
            parse_timestamp(json_string(col("document._ingested_at")))
        ),
    )
    raw_amount = when(is_crypto, json_field(col("entry"), "amount")).otherwise(
        col("entry")
    )
    entries_df = dated_df.select(
        "*", explode(json_object_as_map(col("document.rates"))).alias("symbol", "entry")
    )
    return with_columns_evaluated_once(
        entries_df.drop("document"), amount=json_lenient_number(raw_amount)
    ).drop("entry")


def clean_rates(
    documents: DataFrame, forex_base: str = FOREX_BASE, crypto_quote: str = CRYPTO_QUOTE
) -> DataFrame:
    """Extract finite, positive rates with a valid date from forex and crypto documents, without rounding.

    Forex pairs are ``forex_base/x`` and crypto pairs ``x/crypto_quote``, regardless of the document's own base.
    """
    is_crypto = col("source") == CRYPTO_SOURCE
    base = when(is_crypto, col("symbol")).otherwise(forex_base)
    quote = when(is_crypto, crypto_quote).otherwise(col("symbol"))
    return (
        explode_document_rates(
            documents.filter(col("source").isin(FOREX_SOURCE, CRYPTO_SOURCE))
        )
        .filter((col("amount") > 0) & col("rate_date").isNotNull())
        .withColumns(
            {
                "currency_pair": concat(base, lit("/"), quote),
                "base": base,
                "quote": quote,
            }
        )
        .withColumnRenamed("amount", "rate")
        .select(*DOCUMENT_COLUMNS, *RATE_COLUMNS)
    )


def clean_forex(documents: DataFrame) -> DataFrame:
    """Apply ``clean_rates`` to the forex documents only."""
    return clean_rates(documents.filter(col("source") == FOREX_SOURCE))


def clean_crypto(documents: DataFrame) -> DataFrame:
    """Apply ``clean_rates`` to the crypto documents only."""
    return clean_rates(documents.filter(col("source") == CRYPTO_SOURCE))


def snapshot_coverage(documents: DataFrame, feed_symbols: DataFrame) -> DataFrame:
    """Compare delivered and expected symbol counts for each feed and day in the archive's date range."""
    feed_keys = ["source", "feed_id"]
    snapshot_keys = ["source", "feed_id", "snapshot_date"]
    date_range = scalar_aggregate(
        documents, sequence(F.min("snapshot_date"), F.max("snapshot_date"))
    )
    expected_df = feed_symbols.groupBy(*feed_keys).agg(count("*").alias("expected"))
    expected_df = expected_df.withColumn("snapshot_date", explode(date_range))

    valid_df = (
        explode_document_rates(documents)
        .filter(col("amount") > 0)
        .select(*snapshot_keys, "symbol")
    )
    flagged_df = valid_df.join(
        feed_symbols.withColumn("is_expected", lit(True)),
        [*feed_keys, "symbol"],
        "left",
    )
    # Add a null-symbol row per document so that documents with no valid rates still count as present.
    actual_df = (
        flagged_df.unionByName(
            documents.select(snapshot_keys), allowMissingColumns=True
        )
        .groupBy(*snapshot_keys)
        .agg(
            count("is_expected").alias("delivered"),
            (count("symbol") - count("is_expected")).alias("unexpected"),
        )
    )
    status = (
        when(col("delivered").isNull(), "missing")
        .when(col("delivered") == 0, "unusable")
        .when(col("delivered") < col("expected"), "partial")
        .otherwise("complete")
    )
    return (
        expected_df.join(actual_df, snapshot_keys, "left")
        .withColumn("status", status)
        .fillna(0, ["delivered", "unexpected"])
    )


def find_missing_documents(documents: DataFrame, feed_symbols: DataFrame) -> DataFrame:
    """Return the ``feed_id`` and ``source`` of each expected document missing from one day's ``documents``."""
    feeds_df = (
        feed_symbols.select("feed_id").union(documents.select("feed_id")).distinct()
    )
    expected_df = feeds_df.withColumn(
        "source", explode(lit([FOREX_SOURCE, CRYPTO_SOURCE]))
    )
    return expected_df.join(
        documents.select("feed_id", "source"), ["feed_id", "source"], "left_anti"
    )
