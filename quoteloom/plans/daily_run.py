"""The scheduled daily run: land both sources, then load the rates table."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quoteloom.operators.documents import find_missing_documents
from quoteloom.plans.daily_load import LoadReport, load_day
from quoteloom.plans.ingest import land_crypto, land_forex
from quoteloom.sources.folder import DataFolder
from quoteloom.sources.landing import LandingZone
from quoteloom.sources.store import Store
from quoteloom.tables import (
    CROSS_FORMULAS,
    FEED_SYMBOLS,
    FOREX_RESPONSES,
    SPOT_RESPONSES,
    Table,
)

log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=5)

MISSING_DOCUMENTS = Table(
    "missing_documents",
    ("feed_id bigint", "source string", "snapshot_date date"),
    day="snapshot_date",
)


@dataclass(frozen=True)
class RunReport:
    """Result of a daily run: the load report, and the ``feed_id`` and ``source`` of each missing document."""

    load: LoadReport
    missing: DataFrame


def run_day(
    inputs: DataFolder,
    landing: LandingZone,
    store: Store,
    run_date: date,
    max_retries: int = 2,
    retry_delay: timedelta = RETRY_DELAY,
) -> RunReport:
    """Run every stage for one date. Feeds that are missing either document are excluded from the load.

    Each stage commits atomically, so a failed stage can be retried without rerunning completed ones.
    """

    def run_with_retries[Result](
        stage_name: str, stage_fn: Callable[[], Result]
    ) -> Result:
        for attempt in range(1, max_retries + 1):
            try:
                return stage_fn()
            except Exception:
                log.exception(
                    "%s for %s failed; retry %d of %d follows",
                    stage_name,
                    run_date,
                    attempt,
                    max_retries,
                )
                time.sleep(retry_delay.total_seconds())
        return stage_fn()

    feed_symbols = inputs.read(FEED_SYMBOLS)
    run_with_retries(
        "landing forex",
        lambda: land_forex(landing, inputs.read(FOREX_RESPONSES), run_date),
    )
    run_with_retries(
        "landing crypto",
        lambda: land_crypto(
            landing, inputs.read(SPOT_RESPONSES), feed_symbols, run_date
        ),
    )
    missing_df = run_with_retries(
        "checking feeds",
        lambda: _record_missing_documents(landing, feed_symbols, run_date),
    )
    load_report = run_with_retries(
        "loading",
        lambda: load_day(
            landing, store, inputs.read(CROSS_FORMULAS), run_date, missing_df
        ),
    )
    return RunReport(load_report, missing_df)


def _record_missing_documents(
    landing: LandingZone, feed_symbols: DataFrame, day: date
) -> DataFrame:
    """Record the day's missing documents in the landing zone's store and return them."""
    with landing.store.change() as txn:
        missing_df = find_missing_documents(landing.read([day]), feed_symbols)
        txn.replace_days(
            MISSING_DOCUMENTS, [day], missing_df.withColumn("snapshot_date", lit(day))
        )
    recorded_df = landing.store.read(MISSING_DOCUMENTS, [day])
    if missing_count := recorded_df.count():
        log.warning(
            "%d documents of %s are missing; see %s",
            missing_count,
            day,
            landing.store.path(MISSING_DOCUMENTS),
        )
    return recorded_df
