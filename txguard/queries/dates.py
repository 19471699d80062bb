"""Default timestamps for the named queries."""

from datetime import datetime, timezone

AS_OF = datetime(2025, 3, 17, 9, 0, 40, tzinfo=timezone.utc)
LAST_CYCLE = datetime(2025, 3, 17, 9, 1, tzinfo=timezone.utc)
LAST_LOAD_START = datetime(2025, 3, 17, tzinfo=timezone.utc)
HOLDOUT_START = datetime(2025, 3, 13, tzinfo=timezone.utc)
ROLLOVER = datetime(2025, 3, 10, tzinfo=timezone.utc)
