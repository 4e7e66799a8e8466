"""Helpers for comparing a DataFrame with expected rows and running a query's SQL in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def plain(value):
    """Convert aware timestamps to naive UTC, so comparisons do not depend on the system or session time zone."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows in order, as tuples of the given columns (all columns by default)."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        tuple(map(plain, row))
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows match: doubles within a tolerance, and everything else, including NaN and null, exactly."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected_rows = [tuple(map(plain, row)) for row in expected]
    if not ordered:
        actual_rows, expected_rows = sorted(actual_rows, key=_sort_key), sorted(
            expected_rows, key=_sort_key
        )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _rows_equal(left, right)
    ]
    summary = f"{len(actual_rows)} rows for {len(expected_rows)}; {len(mismatches)} differ: {mismatches[:3]}"
    assert not mismatches and len(actual_rows) == len(expected_rows), summary


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a query in DuckDB over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (value is None, "" if isinstance(value, float) else _to_normalized_str(value))
        for value in row
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _to_normalized_str(value) -> str:
    return f"{value.normalize():f}" if hasattr(value, "normalize") else str(value)


def _rows_equal(left: Sequence, right: Sequence) -> bool:
    return len(left) == len(right) and all(map(_values_equal, left, right))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
