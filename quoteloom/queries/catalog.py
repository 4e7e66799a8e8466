"""Look up queries and their SQL by name."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quoteloom.queries import (
    daily,
    dashboard,
    forecasts,
    live,
    monitoring,
    rates,
    steps,
    ticks,
    upkeep,
)

QUERY_MODULES = (
    daily,
    upkeep,
    live,
    dashboard,
    monitoring,
    rates,
    ticks,
    forecasts,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def render_sql(name: str) -> str:
    """Return executable DuckDB SQL, recursively inlining each ``{{other}}`` file reference as a subquery."""
    template = list_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
