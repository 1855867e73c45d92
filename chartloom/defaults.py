"""Default dates. Jobs take these as arguments and never read the system clock, so runs are reproducible."""

from datetime import date

# The snapshot's as-of date. Ages, policy status and "next week" are relative to it.
AS_OF = date(2026, 7, 1)

# The scheduling horizon, inclusive of both dates.
SCHEDULE_START = date(2026, 4, 8)
SCHEDULE_END = date(2026, 10, 8)

# Encounters before this date are historical (training data, initial load); the rest are recent.
HISTORY_CUTOFF = date(2026, 1, 1)
