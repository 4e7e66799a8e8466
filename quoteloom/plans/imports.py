"""Import an export of another rates table in which every column is a string."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quoteloom.operators.imports import (
    select_valid_lines,
    validate_import_lines,
    plan_merge,
)
from quoteloom.plans.rate_table import conform_to_rates_schema, assign_ids_and_timestamp
from quoteloom.sources.store import Transaction, Store, collect_distinct_days
from quoteloom.tables import RATE_IMPORTS, RATE_KEY, RATES, Table

TYPED_IMPORTS = Table(
    "typed_imports",
    (
        "line_id bigint",
        "currency_pair string",
        "base string",
        "quote string",
        "rate decimal(18,6)",
        "prev_rate decimal(18,6)",
        "pct_change decimal(10,4)",
        "rate_date date",
        "source string",
    ),
)

REJECTED_IMPORTS = Table(
    "rejected_imports", (*RATE_IMPORTS.fields, "reject_reason string")
)


def conform_imports(store: Store, lines: DataFrame) -> None:
    """Store the latest import as a typed table, quarantining invalid lines with their raw text and reject reason."""
    with store.change() as txn:
        _write_conformed_imports(txn, lines)


def merge_imports(
    store: Store, lines: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Atomically insert missing rates and replace invalid ones from an import; return each key's line and ``action``."""
    with store.change() as txn:
        _write_conformed_imports(txn, lines)
        valid_df = txn.read(TYPED_IMPORTS)
        existing_df = txn.read(RATES, collect_distinct_days(valid_df, "rate_date"))
        merge_plan_df, _ = assign_ids_and_timestamp(
            txn, plan_merge(valid_df, existing_df), now
        )
        upserts_df = merge_plan_df.filter(col("action") != "skipped").withColumn(
            "ingested_at", lit(None).cast("timestamp_ntz")
        )
        txn.upsert(RATES, conform_to_rates_schema(upserts_df), RATE_KEY)
    return merge_plan_df


def _write_conformed_imports(txn: Transaction, lines: DataFrame) -> None:
    validated_df = validate_import_lines(lines)
    txn.overwrite(TYPED_IMPORTS, select_valid_lines(validated_df))
    txn.overwrite(
        REJECTED_IMPORTS, validated_df.filter(col("reject_reason").isNotNull())
    )
