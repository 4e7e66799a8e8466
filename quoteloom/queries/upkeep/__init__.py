"""Data quality checks, repairs and imports for the stored rates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from quoteloom.operators import cross_rates, imports, rate_quality, rate_views
from quoteloom.plans.imports import (
    REJECTED_IMPORTS,
    TYPED_IMPORTS,
    conform_imports,
    merge_imports,
)
from quoteloom.plans.repair import compact_rates, rebuild_changes, repair_rates
from quoteloom.queries.defaults import TODAY
from quoteloom.queries.workspace import (
    create_scratch_store,
    rates_copy,
    read,
    read_repartitioned,
    existing_rate_id,
)
from quoteloom.tables import CROSS_FORMULAS, RATE_IMPORTS, RATE_KEY, RATES


def rates_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates table after clearing NaN and backfilling cross rates. New rows have a null ``stored_id``."""
    store = rates_copy(spark, data_dir)
    stored_id_col = existing_rate_id(store)
    repair_rates(store, read(spark, data_dir, CROSS_FORMULAS))
    return store.read(RATES).select(stored_id_col, *cross_rates.SERVED_COLUMNS)


def rates_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load check: return the watchlist pairs on the latest date, with that date's NaN counts."""
    return rate_quality.verify_latest_load(read(spark, data_dir, RATES))


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored previous rates and changes for the watchlist pairs, ranked newest first."""
    return rate_views.watchlist_history(read(spark, data_dir, RATES))


def nan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rates that contain NaN, overall and on the latest date."""
    return rate_quality.audit_nan_counts(read(spark, data_dir, RATES))


def rate_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rows whose percent change is missing, unexpected or incorrect."""
    return rate_quality.audit_changes(read(spark, data_dir, RATES))


def rate_change_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates table after recomputing every previous rate and daily change."""
    store = rates_copy(spark, data_dir)
    rebuild_changes(store)
    return store.read(RATES).select("id", *RATE_KEY, "rate", "prev_rate", "pct_change")


def cross_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored cross rates that are inconsistent with their two legs on the same date."""
    return rate_quality.cross_rate_drift(
        read(spark, data_dir, RATES), read(spark, data_dir, CROSS_FORMULAS)
    )


def rate_gap_report(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return every date range in which a pair has no valid rate."""
    return rate_quality.find_rate_gaps(read(spark, data_dir, RATES), today)


def rate_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rates table, with the original row count for each retained row."""
    store = rates_copy(spark, data_dir)
    counts_df = compact_rates(store).select("id", "copies", "distinct_rates")
    return store.read(RATES).select("id", *RATE_KEY, "rate").join(counts_df, "id")


def coerce_numeric(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = tuple(imports.NUMERIC_COLUMN_TYPES),
) -> DataFrame:
    """Cast the numeric import columns to double and count the unparseable values in each line."""
    coerced_df = imports.coerce_numeric(
        read_repartitioned(spark, data_dir, RATE_IMPORTS), columns
    )
    return coerced_df.select(
        "line_id",
        *(name for name in columns if name in coerced_df.columns),
        "bad_values"
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every imported line, either cast to the rates schema or with its rejection reason."""
    store = create_scratch_store(spark)
    conform_imports(store, read_repartitioned(spark, data_dir, RATE_IMPORTS))
    rejected_df = store.read(REJECTED_IMPORTS).select("line_id", "reject_reason")
    return rejected_df.unionByName(store.read(TYPED_IMPORTS), allowMissingColumns=True)


def rate_import_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge action for each imported key, with its stored row counts before and after the merge."""
    store = rates_copy(spark, data_dir)
    merge_plan_df = merge_imports(
        store, read_repartitioned(spark, data_dir, RATE_IMPORTS)
    )
    counts_after_df = (
        store.read(RATES).groupBy(*RATE_KEY).agg(count("*").alias("rows_after"))
    )
    report_df = merge_plan_df.select(
        *RATE_KEY, "line_id", col("rate").alias("import_rate"), "stored_rows", "action"
    )
    return report_df.join(counts_after_df, RATE_KEY, "left")
