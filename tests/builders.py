"""Builders for test rows and DataFrames. All prices, symbols and documents are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom.tables import CROSS_FORMULAS, LISTED_COINS, Table

START_TIME = datetime(2024, 1, 15, 8)
START_DATE = START_TIME.date()
NAN = float("nan")
INF = float("inf")
ABSENT = object()


def time_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def date_at(days: int) -> date:
    return START_DATE + timedelta(days=days)


def exact(number) -> Decimal | None:
    return None if number is None else Decimal(str(number))


def round_to_decimal(number: Fraction, places: int) -> Decimal:
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    return context.divide(number.numerator, number.denominator).quantize(
        Decimal(1).scaleb(-places), context=context
    )


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from the rows. Naive timestamps are treated as UTC and missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), StructType.fromDDL(table.schema)
    )


def make_single_column_df(
    spark: SparkSession, data_type: str, values: Iterable
) -> DataFrame:
    """Build a DataFrame with the values in a single column named ``value``."""
    return make_df(
        spark,
        Table("values", (f"value {data_type}",)),
        ({"value": value} for value in values),
    )


def write_data_dir(data_dir: Path, tables: dict[Table, list[dict]]) -> str:
    data_dir.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def append_stream_file(data_dir: Path, table: Table, rows: list[dict]) -> None:
    """Atomically add one Parquet file to a table that a stream is reading."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def make_tick(id: int, seconds: float, price, coin: str = "BTC", **overrides) -> dict:
    row = {
        "id": id,
        "coin": coin,
        "pair": f"{coin}/USD",
        "price_usd": exact(price),
        "event_time": time_at(seconds),
    }
    return {**row, **overrides}


def rate(id: int, pair: str, day: date | None, value, **overrides) -> dict:
    base, _, quote = pair.partition("/")
    row = {
        "id": id,
        "currency_pair": pair,
        "base": base,
        "quote": quote,
        "rate": exact(value),
        "rate_date": day,
    }
    return {**row, "source": "frankfurter", **overrides}


def make_formula(pair: str, feed_id: int = 1) -> dict:
    base, quote = pair.split("/")
    legs = {"numerator_pair": f"EUR/{quote}", "denominator_pair": f"EUR/{base}"}
    return {
        "currency_pair": pair,
        "base": base,
        "quote": quote,
        "feed_id": feed_id,
        **legs,
    }


def formulas(spark: SparkSession) -> DataFrame:
    return make_df(
        spark, CROSS_FORMULAS, [make_formula("GBP/USD"), make_formula("USD/JPY")]
    )


def coins(spark: SparkSession) -> DataFrame:
    return make_df(
        spark, LISTED_COINS, [{"coin": coin} for coin in ("BTC", "ETH", "SOL")]
    )


def make_json(**fields) -> str:
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    )


def make_document(source: str, day: date, body: str, feed_id: int = 1) -> dict:
    key = f"{source}/{feed_id}/{day}.json"
    return {
        "object_key": key,
        "source": source,
        "feed_id": feed_id,
        "snapshot_date": day,
        "body": body,
    }


def make_forex_document(day: date, rates, feed_id: int = 1, **overrides) -> dict:
    body = make_json(
        **{
            "base": "EUR",
            "date": str(day),
            "rates": rates,
            "_ingested_at": f"{day}T08:00:00",
            **overrides,
        }
    )
    return make_document("frankfurter", day, body, feed_id)


def make_crypto_document(
    day: date, amounts: dict, feed_id: int = 1, **overrides
) -> dict:
    rates = {coin: {"amount": amount} for coin, amount in amounts.items()}
    body = make_json(**{"rates": rates, "_ingested_at": f"{day}T08:00:00", **overrides})
    return make_document("coinbase", day, body, feed_id)


def make_payload(seconds: float = 0, price=100.0, **overrides) -> str:
    defaults = {
        "coin": "BTC",
        "price_usd": price,
        "pair": "BTC/USD",
        "timestamp": f"{time_at(seconds).isoformat()}+00:00",
    }
    return make_json(**{**defaults, "source": "test", **overrides})


def make_message(seq: int, text: str | None, **overrides) -> dict:
    return {
        "seq": seq,
        "msg_key": "BTC",
        "payload": text,
        "received_at": time_at(seq),
        **overrides,
    }
