"""Check queries against their reference SQL."""

from pathlib import Path

import pytest

from quoteloom.plans.daily_load import MissingSourceError
from quoteloom.queries.catalog import all_queries, list_sql_files, render_sql
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_files()]
DAILY_LOADS = ["daily_rates_load", "daily_batch_run", "daily_rates_rerun"]
ORDERED_QUERIES = {
    "stream_timeseries",
    "latest_date_snapshot",
    "latest_date_watchlist",
    "rate_series",
    "ops_timeline",
}
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_query_matches_sql(spark, data_dir: str, query_name: str) -> None:
    columns, expected = run_sql(data_dir, render_sql(query_name))
    actual_df = QUERIES[query_name](spark, data_dir)
    assert expected, "the data gives this query nothing to do"
    assert actual_df.columns == columns
    assert_same_rows(actual_df, expected, ordered=query_name in ORDERED_QUERIES)
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", DAILY_LOADS)
def test_daily_load_raises_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(MissingSourceError):
        QUERIES[name](spark, empty_dir)


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or f"`{name}`" not in docs_text
    ] == []


def test_every_sql_file_is_a_query_or_included_fragment():
    all_sql = "".join(path.read_text() for path in list_sql_files().values())
    assert [
        name
        for name in list_sql_files()
        if name not in QUERIES and f"{{{{{name}}}}}" not in all_sql
    ] == []
