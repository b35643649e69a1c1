"""Backtests, budget series, finish weeks and breakdowns, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from test_forecast_cases import PLAN, SITE, schedule
from pmforge.params import ForecastParams
from pmforge.plans.capacity import finish_weeks
from pmforge.plans.comparison import forecast_backtest, monthly_hours

D = Decimal
START, END = dt.date(2025, 1, 1), dt.date(2026, 1, 1)
MONDAY = dt.date(2026, 6, 29)
WEEK = dt.timedelta(days=7)


def at(text):
    return dt.datetime.fromisoformat(text)


def order(wonum, finished, **more):
    return {
        "wonum": wonum, "pmnum": "P", "status": "COMP", "worktype": "PM", "location": "SITE", "reportdate": at(finished),
        "actfinish": at(finished),
    } | more


def booking(i, refwo, day, hours, entered=None):
    return {
        "labtransid": i, "refwo": refwo, "transtype": "WORK", "transdate": at(day), "enterdate": at(entered or day),
        "regularhrs": D(hours), "ot15": D(0), "ot20": D(0), "ot25": D(0),
    }


def history(tables, **more):
    return tables(
        pm=[schedule(3, "MONTHS", "2026-08-15", rcglsegment="RC1")], locations=[SITE], jobplan=[PLAN],
        workorder=[
            order("A", "2024-05-01"), order("B", "2024-06-01"), order("C", "2025-03-01"), order("D", "2025-04-01"),
            order("E", "2025-05-01", pmnum="GONE"),
        ],
        labtrans=[
            booking(1, "A", "2024-05-01", 4), booking(2, "B", "2024-06-01", 2), booking(3, "B", "2024-06-02", 7, "2025-01-01"),
            booking(4, "C", "2025-03-01", 5), booking(5, "C", "2025-03-02", 1), booking(6, None, "2025-03-02", 9),
        ],
    )


def test_backtest_sees_only_what_was_known(tables):
    got = {r.pmnum: tuple(r)[1:] for r in forecast_backtest(history(tables), START, END).collect()}
    # Due every three months from mid-February; orders A and B took (4 + 2) / 2 hours as far as was known.
    assert got == {"P": (4, 2, D(12), D(6), D(6)), "GONE": (0, 1, D(0), D(0), D(0))}


def test_series_changes_from_worked_to_forecast_on_the_run_date(tables):
    p = ForecastParams(as_of=dt.date(2025, 3, 2))
    rows = monthly_hours(history(tables), p).collect()
    assert {r.pm_rc for r in rows} == {"RC1"}
    worked = {r.month.isoformat(): r.pm_hours for r in rows if r.type == "actual"}
    assert worked == {"2024-05-01": 4, "2024-06-01": 9, "2025-03-01": 5}
    planned = sorted((r.month, r.pm_hours) for r in rows if r.type == "forecast")
    # Averages of orders A, B and C: 4, 9 and 6 hours.
    assert len(planned) == 19 and planned[0] == (dt.date(2025, 5, 1), D("6.33"))


def simulate(items, available):
    """Works off one craft's items week by week."""
    left = {key: hours for key, hours in items}
    finished = {}
    week = MONDAY
    while week < dt.date(2027, 1, 1):
        hours = max(D(0), available.get(week, D(0)))
        for key in sorted(left, key=lambda k: (k[1], k[0])):
            if key[1].date() >= week + WEEK or not hours:
                break
            spent = min(hours, left[key])
            hours -= spent
            left[key] -= spent
            if not left[key]:
                finished[key] = week
                del left[key]
        week += WEEK
    return finished


@pytest.mark.parametrize("load", [4, 12])
def test_finish_weeks_match_working_week_by_week(spark, load):
    rng = random.Random(load)
    items, roster, expected = [], [], {}
    for craft in ("ELEC", None):
        mine = [
            ((f"P{i}", dt.datetime(2026, 7, 1) + dt.timedelta(hours=8 * rng.randrange(300))), D(rng.randrange(1, 4 * load)) / 4)
            for i in range(80)
        ]
        weeks = {MONDAY + i * WEEK: D(rng.randrange(-8, 80)) / 2 for i in range(20) if rng.random() < 0.8}
        items += [(*key, craft, hours) for key, hours in mine]
        roster += [(week, craft, hours) for week, hours in weeks.items()]
        expected |= {(craft, *key): simulate(mine, weeks).get(key) for key, _ in mine}
    got = finish_weeks(
        spark.createDataFrame(items, "pmnum string, occurrence_date timestamp_ntz, craft string, hours decimal(28,4)"),
        spark.createDataFrame(roster, "week_start date, craft string, available decimal(28,4)"),
    ).collect()
    assert {(r.craft, r.pmnum, r.occurrence_date): r.finish_week for r in got} == expected
    assert len(got) == len(items) and len({r.finish_week for r in got}) > 5
    for r in got:
        assert r.due_week == r.occurrence_date.date() - dt.timedelta(days=r.occurrence_date.weekday())
        assert r.weeks_late == (r.finish_week and (r.finish_week - r.due_week).days // 7)
