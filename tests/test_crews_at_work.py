"""Workers assigned to occurrences, and the backlog of open orders, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from test_forecast_cases import schedule

from pmforge.plans.backlog import open_work_backlog
from pmforge.plans.capacity import crew_assignments, finish_weeks

D = Decimal
MONDAY = dt.date(2026, 6, 29)
WEEK = dt.timedelta(days=7)


def assigned(items, workers):
    """Hands out hours week by week, worker by worker; ``items`` are (pmnum, due, hours) in order."""
    left, given = {item[:2]: item[2] for item in items}, {}
    for week in sorted(workers):
        open_items = [key for key in left if left[key] and key[1].date() < week + WEEK]
        budget = max(D(0), sum(workers[week].values()))
        for worker, hours in sorted(workers[week].items()):
            hours = min(max(D(0), hours), budget)
            budget -= hours
            while hours and open_items:
                spent = min(hours, left[open_items[0]])
                given[week, *open_items[0], worker] = spent
                hours -= spent
                left[open_items[0]] -= spent
                if not left[open_items[0]]:
                    open_items.pop(0)
    return given


def test_workers_take_items_one_after_the_other(spark):
    rng = random.Random(0)
    items, roster, expected = [], [], {}
    for craft in ("ELEC", None):
        mine = sorted(
            ((f"P{i}", dt.datetime(2026, 7, 1) + dt.timedelta(hours=8 * rng.randrange(200)), D(rng.randrange(1, 60)) / 4) for i in range(60)),
            key=lambda item: (item[1], item[0]),
        )
        weeks = {MONDAY + i * WEEK: {f"W{w}": D(rng.randrange(0, 50)) / 2 for w in range(4) if rng.random() < 0.8} for i in range(14)}
        items += [(pm, due, craft, hours) for pm, due, hours in mine]
        roster += [(week, craft, w, hours / 2) for week, crew in weeks.items() for w, hours in crew.items() for _ in range(2)]
        expected |= {(key[0], craft, *key[1:]): hours for key, hours in assigned(mine, weeks).items()}
    items = spark.createDataFrame(items, "pmnum string, occurrence_date timestamp_ntz, craft string, hours decimal(28,4)")
    workers = spark.createDataFrame(roster, "week_start date, craft string, worker string, hours decimal(18,4)")
    got = crew_assignments(items, workers).collect()
    assert len(got) == len(expected) > 150
    assert {tuple(r)[:5]: r.hours for r in got} == expected

    finished = finish_weeks(items, workers.groupBy("week_start", "craft").agg({"hours": "sum"}).toDF("week_start", "craft", "available"))
    total = defaultdict(Decimal)
    for r in got:
        total[r.craft, r.pmnum, r.occurrence_date] += r.hours
    assert all(total[r.craft, r.pmnum, r.occurrence_date] == r.hours for r in finished.collect() if r.finish_week)


def test_items_are_moved_once(spark):
    items = spark.createDataFrame(
        [("P1", dt.datetime(2026, 7, 1), "ELEC", D(5))], "pmnum string, occurrence_date timestamp_ntz, craft string, hours decimal(28,4)"
    )
    workers = spark.createDataFrame([(MONDAY, "ELEC", "W", D(8))], "week_start date, craft string, worker string, hours decimal(18,4)")
    plan = crew_assignments(items, workers)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Scan ExistingRDD[pmnum")[0].count("Exchange") == 1


def test_items_are_moved_with_four_columns_and_nothing_has_to_be_broadcast(spark):
    items = spark.createDataFrame(
        [("P1", dt.datetime(2026, 7, 1, 8), None, D(5))], "pmnum string, occurrence_date timestamp_ntz, craft string, hours decimal(28,4)"
    )
    workers = spark.createDataFrame([(MONDAY, None, "W", D(8))], "week_start date, craft string, worker string, hours decimal(18,4)")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = crew_assignments(items, workers)
        plan = found._jdf.queryExecution().executedPlan()
        assert [tuple(r) for r in found.collect()] == [(MONDAY, None, "P1", dt.datetime(2026, 7, 1, 8), "W", D(5))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Broadcast" not in plan.toString()
    moved = plan.toString().split("Union")[1].splitlines()[1]
    assert [name for name in ("craft", "occurrence_date", "pmnum", "hours", "_name", "_day") if f"{name}#" in moved] == [
        "craft", "occurrence_date", "pmnum", "hours"
    ]


def test_backlog_takes_off_what_was_booked(tables):
    day, later = dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1)
    order = lambda wonum, pmnum, status, worktype="PM", reported=day: {
        "wonum": wonum, "pmnum": pmnum, "status": status, "worktype": worktype, "reportdate": reported
    }
    booking = lambda i, refwo, hours, worked=day: {
        "labtransid": i, "refwo": refwo, "transtype": "WORK", "transdate": worked, "enterdate": worked,
        "regularhrs": D(hours), "ot15": D(0), "ot20": D(0), "ot25": D(0),
    }
    t = tables(
        pm=[schedule(1, "YEARS", "2027-01-01", craft="ELEC"), schedule(1, "YEARS", "2027-01-01", pmnum="NEW", craft="MECH")],
        jobplan=[{"jobplanid": 1, "jpnum": "BASE", "status": "ACTIVE"}], joblabor=[{"jobplanid": 1, "craft": "X", "quantity": D(2)}],
        workorder=[
            order("A", "P", "COMP"), order("B", "P", "CLOSE"), order("C", "P", "INPRG"), order("D", "P", "APPR"), order("E", "NEW", "APPR"),
            order("F", None, "WAPPR", "CM"), order("G", "GONE", "WAPPR", "EM"), order("H", None, "COMP", "CM"), order("I", "P", "CAN"),
            order("J", "P", "APPR", reported=later),
        ],
        labtrans=[booking(1, "A", 6), booking(2, "B", 3), booking(3, "C", 1), booking(4, "D", 9), booking(5, "H", 7), booking(6, "C", 2, later)],
        crewroster=[{"laborcode": "w", "craft": "elec ", "startdate": dt.datetime(2026, 1, 1), "weeklyhours": D(7)}],
    )
    got = {r.craft: tuple(r)[1:] for r in open_work_backlog(t, t["crewroster"], later.date()).collect()}
    # Orders of P take 4.5 hours: C has 3.5 left, D none. NEW is planned with 2 people for 2.5 hours. F takes 7 like H.
    assert got == {"ELEC": (2, D("3.5"), D(7), 0.5), "MECH": (1, D(5), D(0), None), None: (2, D(7), D(0), None)}
