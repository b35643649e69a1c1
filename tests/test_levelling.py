"""Workload levelling on occurrences made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from pmforge.plans.levelling import lead_craft_items, level_workload, settle_flows, slack_days

AS_OF, HORIZON = dt.date(2027, 3, 1), dt.date(2027, 4, 5)
MONDAY = dt.datetime(2027, 3, 8, 9, 0)
SCHEMA = (
    "pmnum string, counter int, occurrence_date timestamp_ntz, firstdate timestamp_ntz, slack_days int, "
    "craft string, hours double"
)


def level(spark, rows):
    found = level_workload(lead_craft_items(spark.createDataFrame(rows, SCHEMA)), AS_OF, HORIZON).collect()
    assert len(found) == len({(r[0], r[1], r[2]) for r in rows})
    for r in found:
        assert abs(r.shift_days) <= r.slack_days
        assert r.levelled_date == r.occurrence_date + dt.timedelta(days=r.shift_days)
        assert AS_OF <= r.levelled_date.date() < HORIZON
    return found


def squares(rows, column):
    demand = defaultdict(float)
    for r in rows:
        monday = r[column].date() - dt.timedelta(days=r[column].weekday())
        demand[r.craft, monday] += r.hours
    return sum(hours**2 for hours in demand.values())


def test_slack_is_a_quarter_of_the_period(spark):
    df = spark.createDataFrame(
        [(1, "DAYS"), (28, "DAYS"), (1, "WEEKS"), (2, "WEEKS"), (1, "MONTHS"), (1, "YEARS"), (None, "WEEKS"), (3, "HOURS")],
        "frequency int, frequnit string",
    )
    assert [r[0] for r in df.select(slack_days()).collect()] == [0, 0, 1, 3, 7, 7, 0, 0]


def test_a_heavy_week_spreads_to_its_neighbours(spark):
    rows = [(f"PM{i}", 1, MONDAY + dt.timedelta(days=2), None, 7, "ELEC", 4.0) for i in range(120)]
    found = level(spark, rows)
    assert squares(found, "levelled_date") < 0.5 * squares(found, "occurrence_date")
    assert {r.levelled_date.weekday() for r in found} == {2}
    assert sorted(map(tuple, found)) == sorted(map(tuple, level(spark, rows[::-1])))


def test_short_slack_lands_on_a_working_day(spark):
    friday, monday = MONDAY + dt.timedelta(days=4), MONDAY
    rows = [(f"F{i}", 1, friday, None, 3, "ELEC", 4.0) for i in range(40)]
    rows += [(f"M{i}", 1, monday, None, 3, "ELEC", 4.0) for i in range(40)]
    found = level(spark, rows)
    assert {(r.occurrence_date.weekday(), r.levelled_date.weekday()) for r in found} == {(4, 4), (4, 0), (0, 0), (0, 4)}


@pytest.mark.parametrize("day", [dt.datetime(2027, 3, 2), dt.datetime(2027, 4, 1, 23)])
def test_first_and_last_week_stay_inside(spark, day):
    level(spark, [(f"PM{i}", 1, day, None, 7, "ELEC", 4.0) for i in range(60)])


def test_occurrences_that_cannot_move(spark):
    first = MONDAY - dt.timedelta(days=1)
    rows = [(f"A{i}", 1, MONDAY, None, 7, None, None) for i in range(20)]
    rows += [(f"B{i}", 1, MONDAY, None, 0, "MECH", 8.0) for i in range(20)]
    rows += [(f"C{i}", 1, MONDAY, first, 7, "CIVIL", 8.0) for i in range(20)]
    found = level(spark, rows)
    assert all(r.shift_days == 0 for r in found if r.pmnum[0] in "AB")
    assert {r.shift_days for r in found if r.pmnum[0] == "C"} == {0, 7}


def test_lead_craft_has_most_hours(spark):
    rows = [("P", 1, MONDAY, None, 0, c, h) for c, h in (("A", 1.0), ("B", 2.0), ("C", 2.0), (None, 9.0), ("A", None))]
    (found,) = lead_craft_items(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (found.craft, found.hours) == ("B", 2.0)


def test_flows_settle_at_the_least_squares():
    hours = np.array([0.0, 90.0, 0.0, 0.0])
    free = np.full(4, 1e9)
    flow = settle_flows(hours, free, free)
    assert np.allclose(hours - np.append(flow, 0) + np.append(0, flow), 22.5, atol=0.1)
    assert np.allclose(settle_flows(hours, hours * 0.1, hours * 0.2), [-9, 18, 0])
