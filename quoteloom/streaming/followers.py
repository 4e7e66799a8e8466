"""Registry of downstream streaming jobs, each of which consumes files as they arrive in a data folder."""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from quoteloom.sources.folder import DataFolder
from quoteloom.sources.store import Store
from quoteloom.streaming import (
    alerts,
    candles,
    consumer,
    dedup,
    quarantine,
    sessions,
    summaries,
    write_match,
)
from quoteloom.tables import (
    LISTED_COINS,
    PROCESSED_TICKS,
    RAW_SNAPSHOTS,
    RAW_TICKS,
    TICK_MESSAGES,
    Table,
)


class DownstreamJob(NamedTuple):
    """A job's start function and its inputs, in argument order: streaming tables, then static lookup tables."""

    start: Callable[..., StreamingQuery]
    streams: tuple[Table, ...]
    lookups: tuple[Table, ...] = ()
    needs_order: bool = False

    def follow(
        self,
        folder: DataFolder,
        store: Store,
        every: timedelta | None = None,
        **options
    ) -> StreamingQuery:
        read_stream = folder.arrivals if self.needs_order else folder.stream
        inputs = [*map(read_stream, self.streams), *map(folder.read, self.lookups)]
        return self.start(*inputs, store, every=every, **options)


DOWNSTREAM_JOBS = {
    "dedup": DownstreamJob(dedup.start_dedup, (TICK_MESSAGES,), needs_order=True),
    "quarantine": DownstreamJob(
        quarantine.start_quarantine, (TICK_MESSAGES,), (LISTED_COINS,)
    ),
    "candles": DownstreamJob(candles.start_candles, (TICK_MESSAGES,), (LISTED_COINS,)),
    "means": DownstreamJob(consumer.start_mean_replay, (RAW_TICKS,), needs_order=True),
    "jump-alerts": DownstreamJob(
        alerts.start_jump_alerts, (RAW_TICKS,), needs_order=True
    ),
    "quotes": DownstreamJob(summaries.start_live_quotes, (RAW_TICKS,)),
    "sessions": DownstreamJob(sessions.start_sessions, (RAW_TICKS,)),
    "timeline": DownstreamJob(summaries.start_timeline, (PROCESSED_TICKS,)),
    "sliding-stats": DownstreamJob(summaries.start_sliding_stats, (PROCESSED_TICKS,)),
    "write-match": DownstreamJob(
        write_match.start_write_match, (RAW_TICKS, PROCESSED_TICKS)
    ),
    "current-rates": DownstreamJob(summaries.start_current_rates, (RAW_SNAPSHOTS,)),
}
