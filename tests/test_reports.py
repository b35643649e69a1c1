"""Published reports and crew capacity, on rows made up for the tests and on the odd tables."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from pmforge import jobs
from pmforge.params import ForecastParams
from pmforge.plans import forecast
from pmforge.plans.capacity import rostered_hours
from pmforge.sources.reports import publish_in_place, publish_report, read_report, report_path
from pmforge.sources.tables import SCHEMAS

FIRST, SECOND = dt.date(2026, 7, 1), dt.date(2027, 7, 1)


def test_a_new_result_replaces_that_run_date_only(spark):
    name = f"test-{uuid.uuid4().hex}"
    rows = spark.range(3).selectExpr("id", "id % 2 AS month")
    publish_report(rows, name, FIRST, partition_by=("month",))
    publish_report(rows.where("id = 0"), name, SECOND)
    assert publish_report(rows.where("id = 2"), name, FIRST).columns == ["id", "month"]
    assert [r.id for r in read_report(spark, name, FIRST).collect()] == [2]
    assert [r.id for r in read_report(spark, name, SECOND).collect()] == [0]
    publish_report(rows.limit(0), name, FIRST, partition_by=("month",))
    assert read_report(spark, name, FIRST).count() == 0
    assert sorted(read_report(spark, name, FIRST).columns) == ["id", "month"]
    assert [r.id for r in read_report(spark, name, SECOND).collect()] == [0]


def test_a_failed_run_leaves_the_earlier_result(spark):
    name = f"test-{uuid.uuid4().hex}"
    publish_report(spark.range(3), name, FIRST)
    with pytest.raises(Exception, match="no more"):
        publish_report(spark.range(2).selectExpr("if(id = 1, raise_error('no more'), id) AS id"), name, FIRST)
    assert read_report(spark, name, FIRST).count() == 3


def test_stored_rows_keep_their_order(spark):
    name = f"test-{uuid.uuid4().hex}"
    rows = spark.range(5_000).selectExpr("id", "hash(id) AS k", "repeat('x', int(id % 50)) AS filler").repartition(4)
    in_order = lambda df: df.repartitionByRange(6, "k").sortWithinPartitions("k").select("id", "filler")
    publish_report(rows, name, FIRST, in_order=in_order)
    expected = [r.id for r in rows.orderBy("k").collect()]
    assert [r.id for r in read_report(spark, name, FIRST, ordered=True).collect()] == expected


def test_rows_written_in_place_replace_that_run_date_only(spark):
    name = f"test-{uuid.uuid4().hex}"
    rows = spark.range(5_000).selectExpr("id", "hash(id) AS k").repartitionByRange(6, "k").sortWithinPartitions("k")
    stored = lambda day: [r.id for r in read_report(spark, name, day, ordered=True).collect()]
    publish_report(spark.range(3), name, FIRST)
    publish_in_place(rows.where("id < 9"), name, SECOND)
    returned = publish_in_place(rows, name, FIRST)
    expected = [r.id for r in rows.orderBy("k").collect()]
    assert stored(FIRST) == expected and read_report(spark, name, FIRST).columns == ["id", "k"]
    with pytest.raises(Exception, match="no more"):
        publish_in_place(rows.selectExpr("if(id = 4999, raise_error('no more'), id) AS id", "k"), name, FIRST)
    assert stored(FIRST) == expected
    for none in (rows.where("k = id + 0.5"), rows.where("false"), rows.join(rows.where("id < 0").select("id"), "id")):
        publish_in_place(rows, name, FIRST)
        publish_in_place(none, name, FIRST)
        assert stored(FIRST) == [] and len(stored(SECOND)) == 9
    assert [r.id for r in returned.collect()] == expected


def test_reports_share_one_forecast(spark, tmp_path, tables, monkeypatch):
    calls, forecast_rows = [], forecast.forecast_rows
    monkeypatch.setattr(forecast, "forecast_rows", lambda *a, **k: calls.append(a) or forecast_rows(*a, **k))
    quarterly = {
        "pmnum": "P", "status": "ACTIVE", "worktype": "PM", "location": "SITE", "pmcounter": 0, "frequency": 3,
        "frequnit": "MONTHS", "nextdate": dt.datetime(2026, 8, 15), "estdur": Decimal("2.5"),
    }
    day = dt.date(2026, 8, 1)
    for schedules, expected in (([quarterly], (14, 35)), ([], (0, 0))):  # the second replaces the first
        folder = f"{tmp_path}/{len(schedules)}"
        for name, table in tables(pm=schedules, locations=[{"location": "SITE", "status": "OPERATING"}]).items():
            table.write.parquet(f"{folder}/{name}.parquet")
        found = {r.report: r for r in jobs.publish_reports(spark, folder, day).collect()}
        forecasted, by_month = found["occurrence_forecast"], found["forecast_hours_by_cost_centre"]
        assert (forecasted.row_count, forecasted.hours) == (by_month.row_count, by_month.hours) == expected
    assert len(calls) == 2


def test_forecast_is_put_in_order_without_moving_occurrences(spark, tables):
    plan = forecast.forecast_rows(tables(), ForecastParams(), in_order=True)._jdf.queryExecution().executedPlan().toString()
    after_last_shuffle = plan.split("Exchange")[0]
    assert "Sort [pm_rc" in after_last_shuffle and "explode(" in after_last_shuffle


def test_published_reports_agree(spark, data_root):
    tables = f"{data_root}/odd"
    found = {r.report: r for r in jobs.publish_reports(spark, tables).collect()}
    assert set(found) == {
        "occurrence_forecast", "forecast_hours_by_cost_centre", "workshop_lookahead", "schedule_register"
    }
    assert found["occurrence_forecast"].hours == found["forecast_hours_by_cost_centre"].hours > 0
    assert found["workshop_lookahead"].hours is None
    again = jobs.publish_reports(spark, tables).collect()
    assert {r.report: r for r in again} == found
    for name, row in found.items():
        assert spark.read.parquet(report_path(spark, name, FIRST)).count() == row.row_count


@pytest.mark.parametrize("report", [jobs.occurrence_forecast, jobs.workshop_lookahead])
def test_stored_reports_are_what_the_job_returns(spark, data_root, report):
    returned = report(spark, f"{data_root}/odd")
    stored = read_report(spark, report.__name__, FIRST, ordered=True)
    assert stored.dtypes == returned.dtypes
    assert stored.collect() == returned.collect()


def test_forecast_keeps_its_order_and_run_date(spark, data_root):
    rows = jobs.occurrence_forecast(spark, f"{data_root}/odd", SECOND).collect()
    keys = [(r.pm_rc or "", r.pm_number or "", r.occurrence_date) for r in rows]
    assert keys == sorted(keys) and min(r.occurrence_date for r in rows).date() >= SECOND


def test_assignments_count_on_mondays_they_cover(spark):
    day = lambda text: text and dt.datetime.fromisoformat(text)
    rows = [
        ("a", "elec ", "2026-07-07", "2026-07-20", 38), ("a", "elec ", "2026-07-07", "2026-07-20", 38),
        ("A ", "ELEC", "2026-07-13T10:00", "2026-07-13", 2), ("b", None, "2026-07-20", None, None),
        ("c", "MECH", "2026-07-21", "2026-07-26", 38), ("d", "MECH", "2026-07-20", "2026-07-13", 38),
    ]
    roster = spark.createDataFrame(
        [(w, c, day(a), day(b), None if h is None else Decimal(h)) for w, c, a, b, h in rows], SCHEMAS["crewroster"]
    )
    found = rostered_hours(roster, FIRST, dt.date(2026, 8, 1)).collect()
    assert {(r.week_start.isoformat(), r.craft, r.workers, r.available) for r in found} == {
        ("2026-07-13", "ELEC", 1, 40), ("2026-07-20", "ELEC", 1, 38), ("2026-07-20", None, 1, 0), ("2026-07-27", None, 1, 0),
    }


def test_gap_has_the_demand_of_the_weekly_report(spark, data_root):
    tables = f"{data_root}/odd"
    gap = {(r.week_start, r.craft): r for r in jobs.crew_capacity_gap(spark, tables).collect()}
    demand = jobs.craft_demand_by_week(spark, tables).collect()
    assert all(abs(float(gap[r.week_start, r.craft].demand_hours) - (r.hours or 0)) < 0.001 for r in demand)
    assert sum(r.demand_hours for r in gap.values()) > 0 and any(r.workers for r in gap.values())
    assert all(r.gap_hours == r.demand_hours - r.available_hours for r in gap.values())
