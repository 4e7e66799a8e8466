"""Compute the eight dashboard views on demand from the tables written by the consumer and the daily load."""

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quoteloom.functions.times import MINUTE, to_utc
from quoteloom.operators import boards, health, rate_views, tick_views
from quoteloom.sources.store import NULL_PARTITION, Store
from quoteloom.sources.stored import StoredTicks
from quoteloom.tables import RATES

VIEWS = (
    "health_status",
    "ops_timeline",
    "stream_snapshot",
    "stream_timeseries",
    "recent_events",
    "rate_snapshot",
    "rate_series_or_derived",
    "dashboard_overview",
)

# Minutes for the two tick views, days for the rate view.
_DEFAULT_LOOKBACKS = {
    "ops_timeline": 120,
    "stream_timeseries": 180,
    "rate_series_or_derived": 30,
}
_RECENT_EVENTS_LIMIT = 30


@dataclass(frozen=True)
class Views:
    """Source tables for the dashboard views. Setting ``last_rate_day`` lets the health panel skip a full rates scan."""

    ticks: StoredTicks
    rates: DataFrame
    formulas: DataFrame
    last_rate_day: str | None = None

    @classmethod
    def of_stores(
        cls, tick_store: Store, rate_store: Store, formulas: DataFrame
    ) -> Self:
        """Read the live tables as of each store's latest commit, excluding uncommitted writes."""
        snapshot = rate_store.snapshot()
        latest_partition = max(
            set(snapshot.days(RATES)) - {NULL_PARTITION}, default=None
        )
        return cls(
            StoredTicks.in_store(tick_store),
            snapshot.read(RATES),
            formulas,
            latest_partition,
        )

    def serve(
        self,
        view_name: str,
        coin: str | None = None,
        pair: str | None = None,
        lookback: int | None = None,
        limit: int | None = None,
        as_of: datetime | None = None,
        ordered: bool = True,
    ) -> DataFrame:
        """Return one of ``VIEWS`` without modifying any table. ``as_of`` defaults to the current time.

        Omit ``coin`` or ``pair`` to include all of them in a series. An unknown value or missing table yields no rows.
        ``lookback`` is in minutes for ticks and days for rates. Options that do not apply to the view are ignored.
        Passing ``ordered=False`` avoids a second scan and a shuffle for the tick series.
        """
        ticks = self.ticks
        as_of = to_utc(as_of or datetime.now(UTC))
        lookback = _DEFAULT_LOOKBACKS.get(view_name) if lookback is None else lookback
        match view_name:
            case "health_status":
                recent_ticks = ticks.written_since(as_of - health.PANEL_LOOKBACK)
                return health.health_status(
                    *recent_ticks, self._rates_for_panel(as_of), as_of
                )
            case "ops_timeline":
                _, processed_ticks = ticks.written_since(as_of - lookback * MINUTE)
                return health.ops_timeline(processed_ticks, as_of, lookback)
            case "stream_snapshot":
                return tick_views.stream_snapshot(ticks.latest_of_each_coin(), limit)
            case "stream_timeseries":
                recent_ticks = ticks.happened_since(as_of - lookback * MINUTE)
                return tick_views.stream_timeseries(
                    recent_ticks, as_of, coin, lookback, ordered
                )
            case "recent_events":
                row_limit = _RECENT_EVENTS_LIMIT if limit is None else limit
                return tick_views.recent_events(
                    ticks.newest(row_limit, coin), row_limit, coin
                )
            case "rate_snapshot":
                return rate_views.rate_snapshot(self.rates, self.formulas, limit)
            case "rate_series_or_derived":
                return rate_views.rate_series_or_derived(
                    self.rates, self.formulas, as_of.date(), lookback, pair
                )
            case "dashboard_overview":
                snapshots = (
                    self.serve(name, limit=limit)
                    for name in ("stream_snapshot", "rate_snapshot")
                )
                return boards.overview(*snapshots)
        raise ValueError(f"{view_name} is not one of {', '.join(VIEWS)}")

    def _rates_for_panel(self, as_of: datetime) -> DataFrame:
        if self.last_rate_day is None:
            return self.rates
        return self.rates.filter(
            col("rate_date").isin(as_of.date(), lit(self.last_rate_day).cast("date"))
        )
