"""Forecast and register on small tables made up for the tests, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pmforge.operators import recurrence, schedules
from pmforge.operators.crews import crew_profile
from pmforge.params import ForecastParams
from pmforge.plans import forecast
from pmforge.plans.register import schedule_register
from pmforge.sources.tables import WEEKDAYS

PARAMS = ForecastParams()
SITE = {"location": "SITE", "status": "OPERATING", "description": "Main site"}
PLAN = {"jobplanid": 1, "jpnum": "BASE", "status": "ACTIVE", "description": "Base plan"}


def schedule(frequency, unit, due, **more):
    return {
        "pmnum": "P", "status": "ACTIVE", "worktype": "PM", "location": "SITE", "jpnum": "BASE", "pmcounter": 0,
        "frequency": frequency, "frequnit": unit, "nextdate": dt.datetime.fromisoformat(due), "estdur": Decimal("2.5"),
    } | more


MONDAYS = {day: int(day == "monday") for day in WEEKDAYS}
# Schedule; then offset, first date and number generated; then number kept, first and last (date, counter).
CALENDAR = {
    "quarterly": (
        schedule(3, "MONTHS", "2026-08-15", pmcounter=10), (-6, "2025-02-15", 20),
        (14, ("2026-08-15", 11), ("2029-11-15", 24)),
    ),
    "month end drifts": (
        schedule(6, "MONTHS", "2026-08-31"), (-3, "2025-02-28", 10), (7, ("2026-08-28", 1), ("2029-08-28", 7)),
    ),
    "overdue": (
        schedule(2, "YEARS", "2022-03-10", pmcounter=4), (2, "2026-03-10", 2), (1, ("2028-03-10", 8), ("2028-03-10", 8)),
    ),
    "before the next due date": (
        schedule(1, "YEARS", "2028-09-01"), (-3, "2025-09-01", 5), (4, ("2026-09-01", -1), ("2029-09-01", 2)),
    ),
    "weekly": (
        schedule(1, "WEEKS", "2026-07-06"), (-79, "2024-12-30", 261), (182, ("2026-07-06", 1), ("2029-12-24", 182)),
    ),
    "weekday mask": (
        schedule(1, "DAYS", "2026-07-01", **MONDAYS), (-546, "2025-01-01", 1826),
        (183, ("2026-07-06", 6), ("2029-12-31", 1280)),
    ),
    "empty mask": (schedule(1, "DAYS", "2026-07-01"), (-546, "2025-01-01", 1826), (0, None, None)),
    "start gate": (
        schedule(3, "MONTHS", "2026-08-15", pmcounter=10, firstdate=dt.datetime(2028, 1, 1)), (-6, "2025-02-15", 20),
        (8, ("2028-02-15", 17), ("2029-11-15", 24)),
    ),
    "time of day": (
        schedule(3, "MONTHS", "2026-08-15T08:30", pmcounter=10), (-6, "2025-02-15T08:30", 20),
        (14, ("2026-08-15T08:30", 11), ("2029-11-15T08:30", 24)),
    ),
}


@pytest.mark.parametrize("case", CALENDAR)
def test_calendar(tables, case):
    pm, (offset, first, generated), (kept, *ends) = CALENDAR[case]
    t = tables(pm=[pm], locations=[SITE], jobplan=[PLAN])
    rebased = recurrence.rebase_schedule(t["pm"]).first()
    assert (rebased.offset, rebased.first_date) == (offset, dt.datetime.fromisoformat(first))
    assert recurrence.occurrence_count(t["pm"]).first().n_max == generated
    found = sorted((r.occurrence_date, r.counter) for r in forecast.effective_job_plan(t, PARAMS).collect())
    assert len(found) == kept
    if kept:
        assert [found[0], found[-1]] == [(dt.datetime.fromisoformat(day), counter) for day, counter in ends]


def test_hours_are_no_calendar_unit(tables):
    t = tables(pm=[schedule(500, "HOURS", "2026-08-15")], locations=[SITE], jobplan=[PLAN])
    assert forecast.forecast_rows(t, PARAMS).count() == 0


def test_occurrences_stay_with_their_schedule(spark, tables):
    plans = ["BASE", *(f"RULE{n}" for n in range(2, 12))]
    t = tables(
        pm=[schedule(1, "WEEKS", "2026-07-06", pmnum=f"P{i}") for i in range(6)], locations=[SITE],
        pmsequence=[{"pmnum": f"P{i}", "interval": n, "jpnum": f"RULE{n}"} for i in range(6) for n in range(2, 12)],
        jobplan=[{"jobplanid": i, "jpnum": jpnum, "status": "ACTIVE"} for i, jpnum in enumerate(plans)],
        joblabor=[{"jobplanid": i, "craft": "FITTER", "quantity": Decimal(1)} for i in range(len(plans))],
    )
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        rows = forecast.craft_hours(t, PARAMS).select("pmnum", "hours", F.spark_partition_id().alias("part")).collect()
    finally:
        for key in conf:
            spark.conf.unset(key)
    assert len(rows) == 6 * 182 and all(r.hours == 2.5 for r in rows)
    assert len({(r.pmnum, r.part) for r in rows}) == 6


def test_largest_firing_rule_gives_the_plan(tables):
    rules = [{"pmnum": "P", "interval": n, "jpnum": plan} for n, plan in ((4, "MINOR"), (13, "MAJOR"), (5, None))]
    t = tables(pm=[schedule(1, "WEEKS", "2026-07-06")], locations=[SITE], jobplan=[PLAN], pmsequence=rules)
    plans = {r.counter: (r.sequence_interval, r.effective_jp) for r in forecast.effective_job_plan(t, PARAMS).collect()}
    assert plans[3] == (None, "BASE")
    assert plans[8] == (4, "MINOR")
    assert plans[52] == (13, "MAJOR")
    assert plans[20] == (5, "BASE")
    labels = {r.sequence_interval: r.effective_pm_schedule for r in forecast.forecast_rows(t, PARAMS).collect()}
    assert labels == {None: "1 WEEKS", 4: "4 WEEKS", 5: "5 WEEKS", 13: "13 WEEKS"}


def labor(plan, *lines):
    return [{"jobplanid": plan, "craft": craft, "quantity": Decimal(str(n))} for craft, n in lines]


def test_crews(tables):
    plans = [PLAN, PLAN | {"jobplanid": 2, "status": "REVISED"}, PLAN | {"jobplanid": 3, "jpnum": "ODD"}]
    lines = labor(1, ("ELEC", 1), ("ELEC", 1), ("MECH", 1.5), (None, 0.5)) + labor(2, ("MECH", 9))
    t = tables(jobplan=plans, joblabor=lines + labor(3, (None, 3), ("MECH", 1)))
    crews = {r.jpnum: (r.labor_qty, r.primary_craft, r.crafts_required) for r in crew_profile(t["jobplan"], t["joblabor"]).collect()}
    assert crews == {"BASE": (4, "ELEC", "ELEC | MECH | UNSPECIFIED"), "ODD": (4, None, "UNSPECIFIED | MECH")}


@pytest.mark.parametrize(
    ("plan", "duration", "crew", "hours"),
    [("BASE", "2.5", 4, "10.00"), ("BASE", None, 4, "0.00"), ("BASE", "3", 0, "0.00"),
     (None, "23.75", 0, "23.75"), (None, "24", 0, "0.00"), (None, "0", 0, "0.00"), (None, None, 0, "0.00")],
)
def test_planned_hours(tables, plan, duration, crew, hours):
    pm = schedule(1, "YEARS", "2026-08-15", jpnum=plan, estdur=duration and Decimal(duration))
    t = tables(pm=[pm], locations=[SITE], jobplan=[PLAN], joblabor=labor(1, ("ELEC", crew)) if crew else [])
    assert {r.scheduled_hrs for r in forecast.scheduled_hours(t, PARAMS).collect()} == {Decimal(hours)}


def test_hours_from_history(tables):
    orders = [{"wonum": w, "pmnum": "P", "status": "COMP", "worktype": "PM"} for w in ("W1", "W2", "W3", "W4")]
    bookings = [
        ("W1", 2025, 4, 1), ("W1", 2025, 2, None), ("W2", 2025, 2, 0), ("W2", 2023, 8, 0), ("W3", 2025, 9, None),
    ]
    booked = [
        {"labtransid": i, "refwo": w, "transtype": "WORK", "transdate": dt.datetime(year, 5, 1), "regularhrs": Decimal(hours),
         "ot15": None if extra is None else Decimal(extra), "ot20": Decimal(0), "ot25": Decimal(0)}
        for i, (w, year, hours, extra) in enumerate(bookings)
    ]
    t = tables(pm=[schedule(1, "YEARS", "2026-08-15")], locations=[SITE], jobplan=[PLAN], workorder=orders, labtrans=booked)
    found = forecast.forecast_rows(t, PARAMS).collect()
    assert {(r.avg_actual_hrs_per_occurrence, r.forecast_avg_actual_hrs) for r in found} == {(Decimal("3.5"), Decimal("3.5"))}


def test_only_schedules_in_service_are_forecast(tables):
    pms = [
        schedule(1, "YEARS", "2026-08-15", pmnum=name, **change) for name, change in {
            "ok": {}, "closed site": {"location": "OLD"}, "unknown site": {"location": "?"}, "inactive": {"status": "DRAFT"},
        }.items()
    ]
    t = tables(pm=pms, locations=[SITE, SITE | {"location": "OLD", "status": "SOLD"}], jobplan=[PLAN])
    found = schedules.forecastable_schedules(t["pm"], t["locations"], t["jobplan"])
    assert [r.pmnum for r in found.collect()] == ["ok"]


def test_register_rates(tables):
    five = {day: int(day not in ("saturday", "sunday")) for day in WEEKDAYS}
    rates = {(2, "WEEKS"): 26.071429, (1, "MONTHS"): 12.166667, (5, "YEARS"): 0.2, (1, "DAYS"): 260.714285, (30, "DAYS"): 260.714285, (500, "HOURS"): 500}
    pms = [schedule(n, unit, "2026-08-15", pmnum=f"{n} {unit}", pmownergroup="WTP-NORTH", workgroup="WTP-NORTH", **five) for n, unit in rates]
    t = tables(pm=pms, locations=[SITE], jobplan=[PLAN])
    found = {r[0]: r.per_year for r in schedules.annualised_frequency(t["pm"]).collect()}
    assert {name: float(rate) for name, rate in found.items()} == pytest.approx({f"{n} {u}": r for (n, u), r in rates.items()}, abs=1e-6)
    assert schedule_register(t).count() == len(rates)
