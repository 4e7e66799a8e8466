"""Default dates and timestamps for query parameters."""

from datetime import UTC, date, datetime

AS_OF = datetime(2025, 3, 12, 12, tzinfo=UTC)
TODAY = AS_OF.date()
NEXT_RUN = date(2025, 3, 13)

# All messages in the tick topic have arrived by this time.
LIVE_AS_OF = datetime(2025, 3, 14, 12, tzinfo=UTC)

# Data before these cutoffs is used for the initial archive load and for model training.
TICK_CUTOFF = datetime(2025, 3, 11, tzinfo=UTC)
RATE_CUTOFF = date(2025, 2, 20)
