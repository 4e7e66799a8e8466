"""End-to-end tests of the CLI commands, run in the order a scheduler would run them."""

import pytest

from quoteloom.cli import main
from quoteloom.plans.dashboard import read_view
from quoteloom.plans.warehouse import MONTHLY_RATES, TICK_ARCHIVE
from quoteloom.queries.catalog import render_sql
from quoteloom.sources.store import Store
from quoteloom.streaming.summaries import LIVE_QUOTES
from quoteloom.tables import RATES
from tests.awkward import COIN_BASE_PRICES
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a CLI runner that expands ``@data`` to the input directory and any other ``@name`` to ``tmp_path/name``."""

    def run_command(command: str) -> int:
        return main(
            command.replace("@data", awkward_dir).replace("@", f"{tmp_path}/").split()
        )

    return run_command


def test_daily_batch_commands(spark, run, tmp_path):
    assert run("adopt --source @data --rates @rates") == 0
    assert (
        run("load --data @data --landing @landing --rates @rates --day 2025-03-13") == 1
    )
    for command in (
        "daily --data @data --landing @landing --rates @rates --day 2025-03-13 --retry-delay 0",
        "ingest --data @data --landing @landing --day 2025-03-14",
        "catch-up --data @data --landing @landing --rates @rates --first-day 2025-03-01 --last-day 2025-03-31",
        "upsert --data @data --landing @landing --rates @rates",
        "import --data @data --rates @rates",
        "repair --data @data --rates @rates",
        "compact --rates @rates",
        "restate --rates @rates",
        "autoload --landing @landing --target @current",
        "summarise --rates @rates --target @warehouse",
    ):
        assert run(command) == 0
    rates_store = Store(spark, tmp_path / "rates")
    assert rates_store.snapshot().notes["loaded_days"] == ["2025-03-13", "2025-03-14"]
    keys_df = (
        rates_store.read(RATES).select("currency_pair", "rate_date", "source").dropna()
    )
    assert keys_df.count() == keys_df.distinct().count()
    assert (
        rates_store.read(RATES).select("id").distinct().count()
        == rates_store.read(RATES).count()
    )
    assert Store(spark, tmp_path / "warehouse").read(MONTHLY_RATES).count() > 0


def test_streaming_commands(spark, run, awkward_dir, tmp_path):
    assert run("monitor --ticks @ticks") == 1
    for command in (
        "publish --data @data --topic @topic --target @producer",
        "consume --data @data --topic @topic --ticks @ticks --window 60",
        "monitor --ticks @ticks",
        "refresh --data @data --rates @rates --ticks @ticks --target @serving",
        "archive --ticks @ticks --target @warehouse",
        "follow --data @data --job quotes --target @warehouse",
    ):
        assert run(command) == 0
    reference_sql = f"SELECT coin, price_usd, vwap_1min FROM ({render_sql('spot_to_live_board')}) WHERE price_usd NOTNULL"
    columns, expected = run_sql(awkward_dir, reference_sql)
    serving_df = read_view(
        Store(spark, tmp_path / "serving").snapshot(), "stream_snapshot"
    )
    assert_same_rows(serving_df.select(columns), expected)
    assert Store(spark, tmp_path / "warehouse").read(TICK_ARCHIVE).count() > 0
    assert Store(spark, tmp_path / "warehouse").read(LIVE_QUOTES).count() == len(
        COIN_BASE_PRICES
    )


def test_unused_command_lists_only_replaced_directories(run, capsys):
    for day, expected_count in [
        ("2025-03-13", 0),
        ("2025-03-14", 0),
        ("2025-03-13", 2),
    ]:
        assert (
            run(f"ingest --data @data --landing @landing --day {day}")
            == run("unused --target @landing")
            == 0
        )
        unused_dirs = capsys.readouterr().out.split()
        assert len(unused_dirs) == expected_count and all(
            path.endswith(day) for path in unused_dirs
        )


def test_query_command_prints_or_writes_results(spark, run, tmp_path, capsys):
    assert run("query --data @data --name latest_rate_date") == 0
    assert "2025-03-12" in capsys.readouterr().out
    assert run("query --data @data --name nan_audit --output @audit") == 0
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 1
    with pytest.raises(SystemExit):
        run("query --data @data --name no_such_query")
