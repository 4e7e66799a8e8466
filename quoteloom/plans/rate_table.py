"""Bootstrap the rates table and assign ids to the rows that jobs add to it."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from quoteloom.functions.times import timestamp_literal, to_utc_ntz
from quoteloom.sources.scratch import stage_measured
from quoteloom.sources.store import Transaction, Snapshot, Store
from quoteloom.tables import RATES

_LAST_ID_KEY = "last_rate_id"


def get_last_rate_id(snapshot: Snapshot) -> int:
    """Return the id high-water mark: no stored id exceeds it, and all future ids will."""
    return snapshot.notes.get(_LAST_ID_KEY, 0)


def bootstrap_rates_table(store: Store, rates: DataFrame) -> None:
    """Initialize the store's rates table from an existing one, preserving its ids."""
    with store.change() as txn:
        if txn.has(RATES):
            raise FileExistsError(f"{store.path(RATES)} exists already")
        txn.notes[_LAST_ID_KEY] = max(
            txn.append(RATES, rates, last_id=F.max("id")).seen["last_id"] or 0, 0
        )


def assign_ids_and_timestamp(
    txn: Transaction,
    df: DataFrame,
    now: datetime | None = None,
    run_index: Column | None = None,
    **metric_exprs: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Assign unique ids above the high-water mark and a shared ``transformed_at`` timestamp.

    Returns the rows and their metrics, like ``stage_measured``. Rows with a higher zero-based ``run_index`` get
    higher ids. Otherwise the ids depend on partitioning, so they are materialized before anything reads them.
    """
    run_index = (lit(0) if run_index is None else run_index).cast("long")
    indexed_df = df.withColumn("id", monotonically_increasing_id())
    indexed_df, metrics = stage_measured(
        indexed_df,
        ids_per_turn=F.max("id") + 1,
        turns=F.max(run_index) + 1,
        **metric_exprs,
    )
    first_id = get_last_rate_id(txn) + 1
    ids_per_run = metrics["ids_per_turn"] or 0
    if metrics["count"]:
        txn.notes[_LAST_ID_KEY] = first_id + metrics["turns"] * ids_per_run - 1
    generated_columns = {
        "id": first_id + run_index * ids_per_run + col("id"),
        "transformed_at": to_utc_ntz(timestamp_literal(now or datetime.now(UTC))),
    }
    return indexed_df.withColumns(generated_columns), metrics


def conform_to_rates_schema(df: DataFrame) -> DataFrame:
    """Cast and select columns to match the rates schema. Rows must already have ``id`` and ``transformed_at``."""
    double_casts = {
        name: col(name).cast("double") for name in ("prev_rate", "pct_change")
    }
    return df.withColumns(double_casts).select(RATES.columns)
