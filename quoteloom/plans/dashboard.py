"""Materialize the dashboard views as serving tables so that page loads never scan the full history."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from quoteloom.functions.times import to_utc
from quoteloom.operators import boards
from quoteloom.plans.views import VIEWS, Views
from quoteloom.session import run_concurrently
from quoteloom.sources.scratch import scratch_scope
from quoteloom.sources.store import Transaction, Snapshot, Store
from quoteloom.tables import Table

_VIEWS_KEY = "dashboard_views"
_AS_OF_KEY = "dashboard_as_of"


def refresh_dashboard(
    store: Store, views: Views, as_of: datetime | None = None, coin: str = "BTC"
) -> None:
    """Write all eight views as of one timestamp in a single commit, using ``coin`` for the live chart.

    If any view fails, the previous views stay in place.
    """
    as_of = to_utc(as_of or datetime.now(UTC))
    builders = {
        name: partial(views.serve, name, as_of=as_of)
        for name in VIEWS
        if name != "dashboard_overview"
    }
    builders["stream_timeseries"] = partial(builders["stream_timeseries"], coin=coin)
    with scratch_scope(), store.change() as txn:
        txn.notes.update({_VIEWS_KEY: {}, _AS_OF_KEY: as_of.isoformat()})
        run_concurrently(
            store.spark,
            *(
                partial(_write_view, txn, name, build)
                for name, build in builders.items()
            ),
        )
        snapshot_views = read_view(txn, "stream_snapshot"), read_view(
            txn, "rate_snapshot"
        )
        _write_view(
            txn, "dashboard_overview", partial(boards.overview, *snapshot_views)
        )


def list_view_names(snapshot: Snapshot) -> list[str]:
    return sorted(snapshot.notes.get(_VIEWS_KEY, {}))


def get_refresh_time(snapshot: Snapshot) -> datetime:
    """Return the as-of timestamp of the snapshot's views."""
    return datetime.fromisoformat(snapshot.notes[_AS_OF_KEY])


def read_view(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a serving table. Views read from the same snapshot come from the same refresh."""
    return snapshot.read(Table(name, tuple(snapshot.notes[_VIEWS_KEY][name])))


def _write_view(change: Transaction, name: str, build: Callable[[], DataFrame]) -> None:
    view_df = build()
    fields = [f"{column} {dtype}" for column, dtype in view_df.dtypes]
    change.overwrite(Table(name, tuple(fields)), view_df)
    change.notes[_VIEWS_KEY][name] = fields
