"""Ingest captured responses into the landing zone as one document per source, feed and day."""

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quoteloom.functions.times import DAY, timestamp_literal, utc_date
from quoteloom.market import CRYPTO_SOURCE, FOREX_SOURCE
from quoteloom.operators.responses import (
    DAILY_POLLER,
    assemble_crypto_snapshots,
    stamp_forex_snapshots,
)
from quoteloom.session import run_concurrently
from quoteloom.sources.landing import LandingZone, land_source
from quoteloom.sources.store import Transaction, collect_distinct_days


def land_forex(
    landing: LandingZone, responses: DataFrame, day: date | None = None
) -> None:
    """Land the forex documents for ``day``, or for all days if it is omitted."""
    with landing.store.change() as txn:
        _land_forex(txn, responses, day)


def land_crypto(
    landing: LandingZone,
    responses: DataFrame,
    feed_symbols: DataFrame,
    day: date | None = None,
) -> None:
    """Land the crypto documents for ``day``, or for all days if it is omitted."""
    with landing.store.change() as txn:
        _land_crypto(txn, responses, feed_symbols, day)


def ingest(
    landing: LandingZone,
    forex_responses: DataFrame,
    spot_responses: DataFrame,
    feed_symbols: DataFrame,
    day: date | None = None,
) -> None:
    """Land both sources in a single commit. Re-ingesting a day overwrites only that day's documents."""
    with landing.store.change() as txn:
        tasks = partial(_land_forex, txn, forex_responses, day), partial(
            _land_crypto, txn, spot_responses, feed_symbols, day
        )
        run_concurrently(landing.store.spark, *tasks)


def _land_forex(change: Transaction, responses: DataFrame, day: date | None) -> None:
    land_source(
        change,
        FOREX_SOURCE,
        stamp_forex_snapshots(_filter_by_fetch_date(responses, day)),
        _days(responses, day),
    )


def _land_crypto(
    change: Transaction, responses: DataFrame, feed_symbols: DataFrame, day: date | None
) -> None:
    daily_responses = _filter_by_fetch_date(responses, day).filter(
        col("poller") == DAILY_POLLER
    )
    land_source(
        change,
        CRYPTO_SOURCE,
        assemble_crypto_snapshots(daily_responses, feed_symbols),
        _days(daily_responses, day),
    )


def _days(responses: DataFrame, day: date | None) -> list[date]:
    """Return the dates to overwrite: ``day`` if given, otherwise every date with a fetch, successful or not."""
    if day:
        return [day]
    return list(
        map(
            date.fromisoformat,
            collect_distinct_days(
                responses.withColumn("day", utc_date("fetched_at")), "day"
            ),
        )
    )


def _filter_by_fetch_date(responses: DataFrame, day: date | None) -> DataFrame:
    if day is None:
        return responses
    day_start = datetime.combine(day, time())
    return responses.filter(
        (col("fetched_at") >= timestamp_literal(day_start))
        & (col("fetched_at") < timestamp_literal(day_start + DAY))
    )
