"""Calendar arithmetic of recurring schedules.

A schedule recurs every ``frequency`` units of ``frequnit`` (DAYS, WEEKS,
MONTHS or YEARS). Distances between dates are counted in *calendar
boundaries crossed*, not whole elapsed units: 31 January to 1 February is one
month, and Saturday to Sunday is one week, because weeks start on Sunday.
Adding months or years clamps to the end of a shorter month and keeps the
time of day. Any other unit has no calendar and yields NULL throughout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

KNOWN_UNITS = ("DAYS", "WEEKS", "MONTHS", "YEARS")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_bound(value: dt.date | dt.datetime | str) -> Column:
    """A date literal compared as a midnight timestamp without time zone."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def boundary_index(unit: str | Column, ts: str | Column) -> Column:
    """Position of ``ts``'s date on the calendar of ``unit``.

    DAYS counts days since 1970-01-01; WEEKS counts Sunday-started weeks
    (1970-01-01 was a Thursday, hence the shift of 4); MONTHS is
    ``12 * year + month``; YEARS is the year. The difference of two indexes is
    the number of boundaries crossed between the dates.
    """
    u, t = _col(unit), _col(ts)
    d = F.to_date(t)
    days = F.unix_date(d)
    return (
        F.when(u == "DAYS", days)
        .when(u == "WEEKS", F.floor((days + 4) / 7).cast("int"))
        .when(u == "MONTHS", F.year(d) * 12 + F.month(d))
        .when(u == "YEARS", F.year(d))
    )


def boundary_diff(unit: str | Column, start: str | Column, end: str | Column) -> Column:
    """Calendar boundaries of ``unit`` crossed from ``start`` to ``end`` (signed)."""
    return boundary_index(unit, end) - boundary_index(unit, start)


def ceil_div(numerator: Column, denominator: Column) -> Column:
    """Ceiling of a true division, as int; NULL when the divisor is 0 or NULL."""
    return F.ceil(F.try_divide(numerator, denominator)).cast("int")


def add_periods(unit: str | Column, n: str | Column, ts: str | Column) -> Column:
    """``ts`` moved by ``n`` units, keeping the time of day.

    Months and years clamp to the last day of a shorter target month
    (31 August minus 18 months is 28 February).
    """
    u, k, t = _col(unit), _col(n), _col(ts)
    return (
        F.when(u == "DAYS", F.timestamp_add("DAY", k, t))
        .when(u == "WEEKS", F.timestamp_add("WEEK", k, t))
        .when(u == "MONTHS", F.timestamp_add("MONTH", k, t))
        .when(u == "YEARS", F.timestamp_add("YEAR", k, t))
    )


def weekday_enabled(ts: str | Column, flags: list[str | Column]) -> Column:
    """True when the weekday flag of ``ts``'s weekday equals 1.

    ``flags`` are the seven flag columns from Sunday to Saturday; a NULL flag
    counts as off.
    """
    arr = F.array(*[_col(f) for f in flags])
    return F.coalesce(F.element_at(arr, F.dayofweek(_col(ts))) == 1, F.lit(False))


def week_start_monday(ts: str | Column) -> Column:
    """The Monday on or before ``ts``'s date."""
    return F.date_trunc("week", _col(ts)).cast("date")
