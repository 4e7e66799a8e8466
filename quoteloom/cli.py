"""Command-line entry points for running the jobs from a scheduler: ``python -m quoteloom COMMAND --help``.

Each ``@command`` function defines a subcommand, and its parameters become the subcommand's options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quoteloom.market import MEAN_WINDOW
from quoteloom.plans import (
    daily_load,
    daily_run,
    dashboard,
    imports,
    monitor,
    rate_table,
    repair,
    warehouse,
)
from quoteloom.plans.ingest import ingest
from quoteloom.plans.recovery import recover_legacy_ticks
from quoteloom.plans.views import VIEWS, Views
from quoteloom.queries.catalog import all_queries
from quoteloom.session import build_session
from quoteloom.sources.database import Database
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.landing import LandingZone
from quoteloom.sources.store import Store
from quoteloom.sources.stored import StoredTicks
from quoteloom.sources.topic import FolderTopic, KafkaTopic, Topic
from quoteloom.streaming.consumer import bootstrap_tick_tables, start_consumer
from quoteloom.streaming.followers import DOWNSTREAM_JOBS
from quoteloom.streaming.producer import start_producer
from quoteloom.streaming.summaries import start_current_rates_from_landing
from quoteloom.tables import (
    CROSS_FORMULAS,
    FEED_SYMBOLS,
    FOREX_RESPONSES,
    LISTED_COINS,
    PROCESSED_TICKS,
    RATE_IMPORTS,
    RATES,
    RAW_TICKS,
    SPOT_RESPONSES,
    STORED_RAW_TICKS,
    TICK_MESSAGES,
)

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable[..., None]] = {}


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def open_tables(spark: SparkSession, address: str) -> DataFolder | Database:
    return (
        Database(spark, address)
        if address.startswith("jdbc:")
        else DataFolder(spark, address)
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open ``kafka://host:port/name`` as a Kafka topic, and any other address as a folder-backed topic."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(spark, address)


# Options that take a path or URL, mapped to (factory, help text).
PATH_OPTIONS = {
    "data": (DataFolder, "folder of input tables"),
    "source": (open_tables, "folder of exported tables, or a jdbc: address"),
    "landing": (LandingZone, "folder of landed daily documents"),
    "rates": (Store, "store of the rates table"),
    "ticks": (Store, "store of the raw and enriched tick tables"),
    "target": (Store, "store that the command works on"),
    "topic": (open_topic, "tick topic: a folder, or kafka://host:port/name"),
}

# All other options, mapped to (parser, help text).
VALUE_OPTIONS = {
    "day": (date.fromisoformat, "a UTC date"),
    "first_day": (date.fromisoformat, "first date to load"),
    "last_day": (date.fromisoformat, "last date to load"),
    "as_of": (
        datetime.fromisoformat,
        "the moment to describe, in UTC unless it has a zone; default now",
    ),
    "window": (seconds, "seconds that the rolling mean looks back; default 60"),
    "every": (
        seconds,
        "keep running, and poll at this many seconds; by default stop when caught up",
    ),
    "max_ahead": (
        seconds,
        "reject ticks stamped more than this many seconds after their arrival",
    ),
    "retry_delay": (
        seconds,
        "seconds before a failed stage is tried again; default 300",
    ),
    "job": (str, f"one of {', '.join(DOWNSTREAM_JOBS)}"),
    "view": (str, f"one of {', '.join(VIEWS)}"),
    "coin": (str, "one coin; by default all"),
    "pair": (str, "one pair; by default all"),
    "lookback": (int, "how far back a series goes: minutes of ticks, or days of rates"),
    "limit": (int, "the most rows of a snapshot or of the tape"),
    "name": (str, "a query's name"),
    "output": (
        str,
        "new Parquet folder for the result; by default its first rows are shown",
    ),
}

OPTION_CHOICES = {
    "job": list(DOWNSTREAM_JOBS),
    "view": VIEWS,
    "name": sorted(all_queries()),
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.removeprefix("run_").replace("_", "-")] = function
    return function


@command
def run_adopt(
    source: DataFolder | Database,
    rates: Store | None = None,
    ticks: Store | None = None,
) -> None:
    """Bootstrap new stores from existing rates and ticks."""
    if rates:
        rate_table.bootstrap_rates_table(rates, source.read(RATES))
    if ticks:
        processed_df = (
            source.read(PROCESSED_TICKS) if source.has(PROCESSED_TICKS) else None
        )
        bootstrap_tick_tables(ticks, source.read(RAW_TICKS), processed=processed_df)


@command
def run_ingest(data: DataFolder, landing: LandingZone, day: date | None = None) -> None:
    """Ingest captured responses into the landing zone for one day, or for all days."""
    ingest(
        landing,
        data.read(FOREX_RESPONSES),
        data.read(SPOT_RESPONSES),
        data.read(FEED_SYMBOLS),
        day,
    )


@command
def run_load(
    data: DataFolder, landing: LandingZone, rates: Store, day: date | None = None
) -> None:
    """Load one day (default: today) from the landing zone into the rates table."""
    daily_load.load_day(
        landing, rates, data.read(CROSS_FORMULAS), day or datetime.now(UTC).date()
    )


@command
def run_daily(
    data: DataFolder,
    landing: LandingZone,
    rates: Store,
    day: date | None = None,
    retry_delay: timedelta = daily_run.RETRY_DELAY,
) -> None:
    """Ingest and load one day (default: today), retrying a failed stage up to twice."""
    daily_run.run_day(
        data, landing, rates, day or datetime.now(UTC).date(), retry_delay=retry_delay
    )


@command
def run_catch_up(
    data: DataFolder,
    landing: LandingZone,
    rates: Store,
    first_day: date,
    last_day: date,
) -> None:
    """Backfill a date range from the landing zone, skipping days that are already loaded."""
    daily_load.backfill_daily_loads(
        landing, rates, data.read(CROSS_FORMULAS), first_day, last_day
    )


@command
def run_upsert(
    data: DataFolder, landing: LandingZone, rates: Store, day: date | None = None
) -> None:
    """Upsert one day, or all days, from the landing zone into the rates table, keyed by pair, date and source."""
    daily_load.upsert_archive(
        rates, landing.read([day] if day else None), data.read(CROSS_FORMULAS)
    )


@command
def run_repair(data: DataFolder, rates: Store) -> None:
    """Clear NaN values from the rates table and backfill missing cross rates."""
    repair.repair_rates(rates, data.read(CROSS_FORMULAS))


@command
def run_restate(rates: Store) -> None:
    """Recompute the previous rate and daily change of every stored row."""
    repair.rebuild_changes(rates)


@command
def run_compact(rates: Store) -> None:
    """Remove duplicate rows caused by weekends and reruns from the rates table."""
    repair.compact_rates(rates)


@command
def run_import(data: DataFolder, rates: Store) -> None:
    """Fill gaps and correct invalid rates from an export whose columns are all strings."""
    imports.merge_imports(rates, data.read(RATE_IMPORTS))


@command
def run_summarise(rates: Store, target: Store, day: date | None = None) -> None:
    """Rebuild the monthly rate summary for the month containing the given day, or for all months."""
    warehouse.rebuild_monthly_summary(target, rates.read(RATES), day)


@command
def run_archive(ticks: Store, target: Store, day: date | None = None) -> None:
    """Merge the raw ticks for one event date, or for all dates, into the tick archive."""
    warehouse.archive_ticks(
        target, ticks.read(STORED_RAW_TICKS, [day] if day else None)
    )


@command
def run_publish(
    data: DataFolder, topic: Topic, target: Store, every: timedelta | None = None
) -> None:
    """Publish captured spot responses as tick messages. Progress is checkpointed in the target store."""
    start_producer(
        data.arrivals(SPOT_RESPONSES), topic, target, every
    ).awaitTermination()


@command
def run_consume(
    data: DataFolder,
    topic: Topic,
    ticks: Store,
    window: timedelta = MEAN_WINDOW,
    every: timedelta | None = None,
    max_ahead: timedelta | None = None,
) -> None:
    """Validate and enrich tick messages, and write the raw and enriched tick tables."""
    start_consumer(
        topic.stream(), data.read(LISTED_COINS), ticks, window, every, max_ahead
    ).awaitTermination()


@command
def run_recover(
    data: DataFolder,
    ticks: Store,
    window: timedelta = MEAN_WINDOW,
    max_ahead: timedelta | None = None,
) -> None:
    """Recover legacy ticks dropped by the consumer, using an export of its messages."""
    recover_legacy_ticks(
        ticks, data.read(TICK_MESSAGES), data.read(LISTED_COINS), window, max_ahead
    )


@command
def run_autoload(
    landing: LandingZone, target: Store, every: timedelta | None = None
) -> None:
    """Incrementally update each pair's current rate as documents arrive in the landing zone."""
    start_current_rates_from_landing(landing, target, every).awaitTermination()


@command
def run_follow(
    data: DataFolder, job: str, target: Store, every: timedelta | None = None
) -> None:
    """Run a downstream job of the tick stream on files as they arrive in a data folder."""
    DOWNSTREAM_JOBS[job].follow(data, target, every).awaitTermination()


@command
def run_monitor(ticks: Store, as_of: datetime | None = None) -> None:
    """Exit with an error unless ticks are arriving and being enriched."""
    monitor.require_healthy(StoredTicks.in_store(ticks), as_of)


@command
def run_refresh(
    data: DataFolder,
    rates: Store,
    ticks: Store,
    target: Store,
    as_of: datetime | None = None,
) -> None:
    """Rewrite the dashboard's serving tables."""
    dashboard.refresh_dashboard(
        target, Views.of_stores(ticks, rates, data.read(CROSS_FORMULAS)), as_of
    )


@command
def run_view(
    data: DataFolder,
    rates: Store,
    ticks: Store,
    view: str,
    coin: str | None = None,
    pair: str | None = None,
    lookback: int | None = None,
    limit: int | None = None,
    as_of: datetime | None = None,
    output: str | None = None,
) -> None:
    """Serve one of the dashboard's views from the live stores."""
    views = Views.of_stores(ticks, rates, data.read_or_empty(CROSS_FORMULAS))
    write_or_show(views.serve(view, coin, pair, lookback, limit, as_of), output)


@command
def run_unused(target: Store) -> None:
    """List a store's orphaned folders, which no table references. Nothing is deleted."""
    for folder in target.unused_folders():
        print(folder)


@command
def run_query(data: DataFolder, name: str, output: str | None = None) -> None:
    """Run a named query over a data folder."""
    write_or_show(all_queries()[name](data.spark, data.root), output)


def write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quoteloom", description="Spark jobs for currency rates and crypto ticks."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for key, parameter in inspect.signature(function).parameters.items():
            arg_type, help_text = (
                (str, PATH_OPTIONS[key][1])
                if key in PATH_OPTIONS
                else VALUE_OPTIONS[key]
            )
            subparser.add_argument(
                f"--{key.replace('_', '-')}",
                type=arg_type,
                help=help_text,
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                choices=OPTION_CHOICES.get(key),
                metavar=key.upper(),
            )
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("quoteloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"quoteloom {name}")
    kwargs = {
        key: PATH_OPTIONS[key][0](spark, value) if key in PATH_OPTIONS else value
        for key, value in options.items()
    }
    try:
        COMMANDS[name](**kwargs)
    except (
        daily_load.MissingSourceError,
        monitor.StreamUnhealthyError,
        FileExistsError,
    ) as exc:
        log.error("%s: %s", name, exc)
        return 1
    return 0
