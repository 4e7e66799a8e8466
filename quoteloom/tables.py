"""Schemas and storage layouts of the input tables and of the tables shared by several jobs."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A table definition: its name, its ``"column type"`` fields and its file layout in a store.

    ``day`` names the date partition column; a store derives it from the timestamp column ``dated_by``,
    if set. ``file_by`` distributes a partition's rows across files and ``sort_by`` sorts each file, so
    that filters on those columns skip most of the partition.

    A table with a ``fold`` function is stored as partial aggregates: a stream appends only the aggregate of each
    batch, and ``fold`` combines the partial aggregates when they are read or compacted.
    """

    name: str
    fields: tuple[str, ...]
    day: str | None = None
    dated_by: str | None = None
    file_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def schema(self) -> str:
        return ", ".join(self.fields)

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.fields]

    def split_by(self, day: str, of: str, **layout: tuple[str, ...]) -> Self:
        """Return a copy partitioned by a new column ``day``, the UTC date of the timestamp column ``of``."""
        return replace(
            self, fields=(*self.fields, f"{day} date"), day=day, dated_by=of, **layout
        )


LISTED_COINS = Table("listed_coins", ("coin string",))

FEED_SYMBOLS = Table(
    "feed_symbols", ("symbol string", "source string", "feed_id bigint")
)

CROSS_FORMULAS = Table(
    "cross_formulas",
    (
        "currency_pair string",
        "base string",
        "quote string",
        "numerator_pair string",
        "denominator_pair string",
        "feed_id bigint",
    ),
)

FOREX_RESPONSES = Table(
    "forex_responses",
    (
        "response_id bigint",
        "fetched_at timestamp",
        "feed_id bigint",
        "http_status int",
        "body string",
    ),
)

SPOT_RESPONSES = Table(
    "spot_responses", (*FOREX_RESPONSES.fields, "poller string", "coin string")
)

RAW_SNAPSHOTS = Table(
    "raw_snapshots",
    (
        "object_key string",
        "source string",
        "feed_id bigint",
        "snapshot_date date",
        "body string",
    ),
)

TICK_MESSAGES = Table(
    "tick_messages",
    ("seq bigint", "msg_key string", "payload string", "received_at timestamp"),
)

RATE_IMPORTS = Table(
    "rate_imports",
    (
        "line_id bigint",
        "currency_pair string",
        "base string",
        "quote string",
        "rate string",
        "prev_rate string",
        "pct_change string",
        "rate_date string",
        "source string",
    ),
)

RATES = Table(
    "unified_rates",
    (
        "id bigint",
        "currency_pair string",
        "base string",
        "quote string",
        "rate decimal(18,6)",
        "prev_rate double",
        "pct_change double",
        "rate_date date",
        "source string",
        "ingested_at timestamp_ntz",
        "transformed_at timestamp_ntz",
    ),
    day="rate_date",
    sort_by=("currency_pair",),
)

# Weekends and reruns produce duplicate keys. Among duplicates, the row that sorts last is the current one.
RATE_KEY = ["currency_pair", "rate_date", "source"]
LOAD_ORDER = ["transformed_at", "id"]
RECENCY_ORDER = ["rate_date", *LOAD_ORDER]

# Natural key of a tick. Ids and write times are excluded because they differ across tables and duplicates.
TICK_KEY = ["coin", "pair", "price_usd", "event_time"]

TICK_FIELDS = (
    "id bigint",
    "coin string",
    "pair string",
    "price_usd decimal(18,6)",
    "event_time timestamp",
)

RAW_TICKS = Table(
    "raw_crypto_stream", (*TICK_FIELDS, "source string", "ingested_at timestamp")
)

PROCESSED_TICKS = Table("processed_ticks", (*TICK_FIELDS, "processed_at timestamp"))

# Storage layout of the two tick tables written by the consumer.
_COIN_LAYOUT = {"file_by": ("coin",), "sort_by": ("coin", "event_time")}

STORED_RAW_TICKS = RAW_TICKS.split_by("event_date", of="event_time", **_COIN_LAYOUT)

ENRICHED_TICKS = Table(
    "crypto_stream_enriched",
    (
        *TICK_FIELDS,
        "vwap_1min decimal(18,6)",
        "pct_from_vwap decimal(10,4)",
        "processed_at timestamp",
    ),
).split_by("event_date", of="event_time", **_COIN_LAYOUT)
