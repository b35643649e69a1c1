"""Occurrence expansion against a plain-Python walk of the same calendar rules.

The schedules are built here and cover the edges: all four units, due dates
before and after the counting anchor, a month-end date that is clamped, a
daily schedule with some weekdays off, a first-start date, a missing
counter, a non-positive frequency and an unknown unit.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math

from pyspark.sql import functions as F

from pmforge.operators import recurrence
from pmforge.sources.tables import SCHEMAS

ANCHOR = dt.date(2025, 1, 1)
HORIZON = dt.date(2030, 1, 1)
AS_OF = dt.date(2026, 7, 1)

DAYS = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")


def _index(unit: str, d: dt.date) -> int:
    if unit == "DAYS":
        return d.toordinal()
    if unit == "WEEKS":
        # Weeks start on Sunday; ordinal 7 (0001-01-07) is a Sunday.
        return d.toordinal() // 7
    if unit == "MONTHS":
        return d.year * 12 + d.month - 1
    return d.year


def _add(unit: str, n: int, ts: dt.datetime) -> dt.datetime:
    if unit == "DAYS":
        return ts + dt.timedelta(days=n)
    if unit == "WEEKS":
        return ts + dt.timedelta(weeks=n)
    months = n if unit == "MONTHS" else 12 * n
    m = ts.month - 1 + months
    y, m = ts.year + m // 12, m % 12 + 1
    day = min(ts.day, calendar.monthrange(y, m)[1])
    return ts.replace(year=y, month=m, day=day)


def brute_force(row: dict) -> list[tuple]:
    unit, f, nxt = row["frequnit"], row["frequency"], row["nextdate"]
    if nxt is None or f is None or f <= 0 or unit not in ("DAYS", "WEEKS", "MONTHS", "YEARS"):
        return []
    offset = math.ceil((_index(unit, ANCHOR) - _index(unit, nxt.date())) / f)
    first = _add(unit, f * offset, nxt)
    n_max = math.ceil((_index(unit, HORIZON) - _index(unit, first.date())) / f)
    out = []
    for n in range(1, n_max + 1):
        d = _add(unit, f * (n - 1), first)
        if not (dt.datetime.combine(AS_OF, dt.time()) <= d < dt.datetime.combine(HORIZON, dt.time())):
            continue
        if row["firstdate"] is not None and d < row["firstdate"]:
            continue
        if unit == "DAYS" and row[DAYS[(d.weekday() + 1) % 7]] != 1:
            continue
        counter = None if row["pmcounter"] is None else row["pmcounter"] + offset + n
        out.append((row["pmnum"], counter, d))
    return out


def _schedule(pmnum, unit, f, nextdate, counter=5, firstdate=None, weekdays=(1,) * 7):
    row = {c: None for c in SCHEMAS["pm"].fieldNames()}
    row.update(pmnum=pmnum, frequnit=unit, frequency=f, nextdate=nextdate, pmcounter=counter,
               firstdate=firstdate, jpnum="JP", estdur=None)
    row.update(dict(zip(DAYS, weekdays)))
    return row


ROWS = [
    _schedule("M3", "MONTHS", 3, dt.datetime(2026, 8, 15, 7, 30), counter=10),
    _schedule("MEND", "MONTHS", 6, dt.datetime(2023, 8, 31, 8, 0)),
    _schedule("MLATE", "MONTHS", 1, dt.datetime(2027, 3, 31, 0, 0)),
    _schedule("W2", "WEEKS", 2, dt.datetime(2024, 12, 28, 9, 0)),
    _schedule("WFUT", "WEEKS", 13, dt.datetime(2028, 1, 2, 0, 0)),
    _schedule("WSAT", "WEEKS", 3, dt.datetime(2024, 12, 28, 23, 0)),
    _schedule("WSUN", "WEEKS", 4, dt.datetime(2024, 12, 29, 0, 0)),
    _schedule("D1", "DAYS", 1, dt.datetime(2026, 6, 20, 6, 0), weekdays=(0, 1, 1, None, 1, 1, 0)),
    _schedule("D3", "DAYS", 3, dt.datetime(2024, 2, 29, 0, 0), firstdate=dt.datetime(2027, 1, 1)),
    _schedule("Y1", "YEARS", 1, dt.datetime(2020, 2, 29, 12, 0), counter=None),
    _schedule("Y2", "YEARS", 2, dt.datetime(2031, 5, 5, 0, 0), counter=-3),
    _schedule("ZERO", "WEEKS", 0, dt.datetime(2026, 1, 1)),
    _schedule("UNIT", "HOURS", 4, dt.datetime(2026, 1, 1)),
    _schedule("NODATE", "MONTHS", 1, None),
]


def test_expansion_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMAS["pm"])
    got = recurrence.expand_occurrences(df, AS_OF).select("pmnum", "counter", "occurrence_date")
    actual = sorted(tuple(r) for r in got.collect())
    expected = sorted(o for r in ROWS for o in brute_force(r))
    assert actual == expected
    assert any(p == "MEND" for p, _, _ in actual)


def test_worked_example_quarterly(spark):
    df = spark.createDataFrame([ROWS[0]], SCHEMAS["pm"])
    got = recurrence.expand_occurrences(df, AS_OF).orderBy("occurrence_date").collect()
    assert (got[0]["counter"], got[0]["occurrence_date"]) == (11, dt.datetime(2026, 8, 15, 7, 30))
    assert (got[-1]["counter"], got[-1]["occurrence_date"]) == (24, dt.datetime(2029, 11, 15, 7, 30))


def test_later_run_date_gives_subset(spark):
    df = spark.createDataFrame(ROWS, SCHEMAS["pm"])
    early = recurrence.expand_occurrences(df, AS_OF).select("pmnum", "counter", "occurrence_date")
    late = recurrence.expand_occurrences(df, dt.date(2028, 3, 1)).select(
        "pmnum", "counter", "occurrence_date"
    )
    missing = late.exceptAll(early.where(F.col("occurrence_date") >= F.lit(dt.datetime(2028, 3, 1))))
    assert missing.count() == 0


def test_dates_are_worked_out_once(spark):
    schedules = spark.createDataFrame([], SCHEMAS["pm"])
    plan = recurrence.expand(schedules, AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    by_weekday = [line for line in plan.splitlines() if "dayofweek" in line]
    assert by_weekday and not any("timestampadd" in line.lower() for line in by_weekday)
