"""Stream health check, meant to be run every few minutes by a scheduler that alerts on failure."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from quoteloom.functions.times import to_utc
from quoteloom.operators.health import (
    ENRICHED_LOOKBACK,
    HEALTHY,
    RAW_LOOKBACK,
    enriched_recent_stats,
    evaluate_stream_health,
)
from quoteloom.sources.stored import StoredTicks

log = logging.getLogger(__name__)


class StreamUnhealthyError(RuntimeError):
    """Raised when the stream's status is not ``healthy``."""


@dataclass(frozen=True)
class MonitorReport:
    """The single-row health status, and the tick count and mean price of each recently processed coin."""

    verdict: DataFrame
    coins: DataFrame


def check_stream(ticks: StoredTicks, as_of: datetime | None = None) -> MonitorReport:
    """Check whether the raw table exists, ticks are arriving and the consumer is enriching them."""
    as_of = to_utc(as_of or datetime.now(UTC))
    raw_df, processed_df = ticks.written_since(
        as_of - max(RAW_LOOKBACK, ENRICHED_LOOKBACK)
    )
    health_df = evaluate_stream_health(raw_df, processed_df, as_of, ticks.raw_exists)
    return MonitorReport(health_df, enriched_recent_stats(processed_df, as_of))


def require_healthy(ticks: StoredTicks, as_of: datetime | None = None) -> MonitorReport:
    """Log per-coin statistics and return the report, raising ``StreamUnhealthyError`` if the stream is unhealthy."""
    report = check_stream(ticks, as_of)
    for coin_stats in report.coins.orderBy("coin").toLocalIterator():
        log.info(
            "%s had %d ticks at a mean price of %s",
            coin_stats.coin,
            coin_stats.ticks,
            coin_stats.avg_price,
        )
    health = report.verdict.first()
    if health.status != HEALTHY:
        raise StreamUnhealthyError(
            ", ".join(f"{name}={value}" for name, value in health.asDict().items())
        )
    return report
