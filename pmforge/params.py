"""Parameters of the planning reports.

The dates below are the planning calendar the reports were designed around:
occurrences are counted from an anchor, generated up to a horizon, and
labour history is read from a cut-off. The run date (``as_of``) is never
taken from the clock; every report that needs it takes it as an argument.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Calendar of the occurrence forecast: counting anchor, exclusive horizon,
# start of the labour history that feeds the actual-hours averages.
ANCHOR = dt.date(2025, 1, 1)
HORIZON_END = dt.date(2030, 1, 1)
ACTUALS_SINCE = dt.date(2024, 1, 1)

# Locations that never carry forecast work, and location statuses that mean
# a site is not (or no longer) in service.
EXCLUDED_LOCATIONS = ("TWESLOC",)
OUT_OF_SERVICE_STATUSES = ("PLANNED", "REMOVED", "SOLD")

# Workshop look-ahead: a one-year window, and the code list whose entries
# name the work groups that count as workshops.
WINDOW_START = dt.date(2026, 9, 2)
WINDOW_END = dt.date(2027, 9, 2)
WORKSHOP_DOMAIN = "NEWORG"
WORKSHOP_KEYWORD = "workshops"

# The ten plant work groups covered by the schedule register.
REGISTER_WORKGROUPS = (
    "WTP-NORTH",
    "WTP-CENTRAL",
    "WTP-SOUTH",
    "WTP-FARNORTH",
    "WTP-RIV",
    "WTP-MMURRAY",
    "WTP-LMURRAY",
    "WWTP-SOUTH",
    "WWTP-CENTRAL",
    "WWTP-NORTH",
)

# Run date used by the packaged jobs, so that repeated runs are reproducible.
DEFAULT_AS_OF = dt.date(2026, 7, 1)

# A booking entered more than this many seconds after the work is "late".
LATE_ENTRY_SECONDS = 7 * 24 * 3600


@dataclass(frozen=True)
class ForecastParams:
    """Everything the occurrence forecast depends on besides its tables."""

    as_of: dt.date = DEFAULT_AS_OF
    anchor: dt.date = ANCHOR
    horizon_end: dt.date = HORIZON_END
    actuals_since: dt.date = ACTUALS_SINCE
    excluded_locations: tuple[str, ...] = field(default=EXCLUDED_LOCATIONS)
