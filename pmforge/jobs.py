"""Runnable jobs: each reads the tables under a folder and returns its result.

Every function here takes ``(spark, tables_dir)``, scans the tables it needs
(codes in canonical form), and returns a lazy DataFrame. Jobs that depend on
a run date use :data:`pmforge.params.DEFAULT_AS_OF`, so repeated runs give the
same rows; the functions they call take the run date as an argument.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmforge import params, streaming
from pmforge.operators import (
    actuals,
    bookings,
    changes,
    crews,
    estimates,
    hierarchy,
    history,
    models,
    recurrence,
    schedules,
    sequences,
    similarity,
    status,
    validation,
)
from pmforge.plans import (
    adherence,
    backlog,
    capacity,
    comparison,
    forecast,
    levelling,
    lookahead,
    ranges,
    register,
    visits,
)
from pmforge.session import scratch_folder
from pmforge.sources.reports import publish_in_place, publish_report, read_report
from pmforge.sources.sinks import read_upserted, write_table
from pmforge.sources.streams import stream_table
from pmforge.sources.tables import SCHEMAS, load_tables, normalise_codes, read_table

_P = params.ForecastParams()


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return load_tables(spark, tables_dir, names)


# -- schedules and locations -------------------------------------------------


def normalise_schedule_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All schedules with every code column in canonical form."""
    return normalise_codes(read_table(spark, tables_dir, "pm"), "pm")


def in_service_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations that may carry forecast work."""
    return schedules.in_service_locations(_tables(spark, tables_dir, "locations")["locations"])


def forecastable_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedules eligible for forecasting, once per qualifying plan revision."""
    t = _tables(spark, tables_dir, "pm", "locations", "jobplan")
    return schedules.forecastable_schedules(t["pm"], t["locations"], t["jobplan"])


def top_level_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active top-level schedules of the register's work groups."""
    pm = normalise_codes(read_table(spark, tables_dir, "pm"), "pm", ("pmnum", "workgroup", "status"))
    return schedules.top_level_schedules(pm).select(
        "pmnum", "workgroup", "status", "description", "location", "jpnum"
    )


def annualised_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate yearly rate of every schedule."""
    return schedules.annualised_frequency(_tables(spark, tables_dir, "pm")["pm"])


def schedule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency labels and short names of every schedule."""
    return schedules.schedule_labels(_tables(spark, tables_dir, "pm")["pm"])


def plan_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of each schedule's default plan."""
    t = _tables(spark, tables_dir, "pm", "jobplan")
    return schedules.plan_eligibility(t["pm"], t["jobplan"])


def overdue_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active schedules already past due on the run date."""
    return schedules.overdue_schedules(_tables(spark, tables_dir, "pm")["pm"], params.DEFAULT_AS_OF)


def schedules_at_unknown_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedules that drop out of the forecast for want of a known location."""
    pm = read_table(spark, tables_dir, "pm")
    return schedules.schedules_at_unknown_locations(
        pm, _tables(spark, tables_dir, "locations")["locations"]
    )


def workgroup_annual_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nominal yearly occurrences and hours per work group."""
    return schedules.workgroup_annual_load(_tables(spark, tables_dir, "pm")["pm"])


# -- calendar ------------------------------------------------------------------


def anchor_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods from each schedule's next due date to the anchor."""
    return recurrence.anchor_offset(_tables(spark, tables_dir, "pm")["pm"])


def rebase_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First occurrence date and counter of each schedule at the anchor."""
    return recurrence.rebase_schedule(_tables(spark, tables_dir, "pm")["pm"])


def occurrence_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences each schedule generates up to the horizon."""
    return recurrence.occurrence_count(_tables(spark, tables_dir, "pm")["pm"])


def expand_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated occurrences of every forecastable schedule from the run date."""
    t = _tables(spark, tables_dir, "pm", "locations", "jobplan")
    sched = schedules.forecastable_schedules(t["pm"], t["locations"], t["jobplan"])
    sched = sched.repartition(forecast._expansion_partitions(sched, None), "pmnum")
    return recurrence.expand_occurrences(sched, params.DEFAULT_AS_OF)


def redundant_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedules that largely repeat another one at the same location."""
    t = _tables(spark, tables_dir, "pm", "jobplan", "joblabor")
    items = similarity.schedule_items(t["pm"], t["jobplan"], t["joblabor"])
    return similarity.redundant_schedules(write_table(items, scratch_folder(spark, "schedule-items")))


def plan_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job plans whose text fits each work order that belongs to no schedule."""
    workorder = normalise_codes(read_table(spark, tables_dir, "workorder"), "workorder", ("pmnum",))
    return similarity.plan_suggestions(workorder, _tables(spark, tables_dir, "jobplan")["jobplan"])


# -- crews and sequence rules ---------------------------------------------------


def labor_by_craft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labour quantity per revision and craft."""
    return crews.labor_by_craft(_tables(spark, tables_dir, "joblabor")["joblabor"])


def rank_crafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crafts of each revision ranked by quantity."""
    return crews.rank_crafts(_tables(spark, tables_dir, "joblabor")["joblabor"])


def crew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, lead craft and craft list of each plan."""
    t = _tables(spark, tables_dir, "jobplan", "joblabor")
    return crews.crew_profile(t["jobplan"], t["joblabor"])


def crew_tie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions whose lead craft is a tie."""
    return crews.crew_tie_report(_tables(spark, tables_dir, "joblabor")["joblabor"])


def jobplan_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision counts by state per plan."""
    t = _tables(spark, tables_dir, "jobplan", "joblabor")
    return crews.jobplan_revision_audit(t["jobplan"], t["joblabor"])


def sequence_rule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedules with repeated, unusable or ambiguous sequence rules."""
    return sequences.sequence_rule_conflicts(_tables(spark, tables_dir, "pmsequence")["pmsequence"])


def _occurrence_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "pm", "locations", "jobplan", "pmsequence")
    sched = schedules.forecastable_schedules(t["pm"], t["locations"], t["jobplan"])
    sched = sequences.attach_rules(sched, t["pmsequence"])
    sched = sched.repartition(forecast._expansion_partitions(sched, None), "pmnum")
    occ = recurrence.expand(sched, params.DEFAULT_AS_OF)
    return occ.where(F.col("counter").isNotNull()).select(
        "pmnum", "counter", sequences.RULES
    ).dropDuplicates(["pmnum", "counter"])


def sequence_rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule that fires on each forecast occurrence."""
    return sequences.sequence_rule_matches(_occurrence_keys(spark, tables_dir))


def best_sequence_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest firing interval of each forecast occurrence."""
    keys = _occurrence_keys(spark, tables_dir)
    best = keys.select(
        "pmnum", "counter", sequences.best_interval(F.col("counter")).alias("best_interval")
    )
    return best.where(F.col("best_interval").isNotNull())


def _forecast_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return _tables(spark, tables_dir, *forecast.FORECAST_INPUTS)


def effective_job_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan each occurrence actually uses."""
    return forecast.effective_job_plan(_forecast_tables(spark, tables_dir), _P)


def scheduled_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned labour hours of each occurrence."""
    return forecast.scheduled_hours(_forecast_tables(spark, tables_dir), _P)


def blended_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast hours per occurrence, history first."""
    return forecast.blended_hours(_forecast_tables(spark, tables_dir), _P)


# -- labour history --------------------------------------------------------------


def work_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings that count toward actual hours."""
    return actuals.work_bookings(_tables(spark, tables_dir, "labtrans")["labtrans"])


def completed_work_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished preventive work orders of schedules."""
    return actuals.completed_work_orders(_tables(spark, tables_dir, "workorder")["workorder"])


def work_order_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked work hours per work order since the cut-off."""
    return actuals.work_order_hours(_tables(spark, tables_dir, "labtrans")["labtrans"])


def average_actual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean actual hours per completed work order per schedule."""
    t = _tables(spark, tables_dir, "labtrans", "workorder")
    return actuals.average_actual_hours(t["labtrans"], t["workorder"])


def voided_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work order, bookings voided by a missing hour column."""
    return bookings.voided_bookings(_tables(spark, tables_dir, "labtrans")["labtrans"])


def hot_work_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty work orders with the most booked work hours."""
    return bookings.hot_work_orders(_tables(spark, tables_dir, "labtrans")["labtrans"])


def top_schedules_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty schedules with the most completed work orders."""
    return bookings.top_schedules_by_orders(_tables(spark, tables_dir, "workorder")["workorder"])


def monthly_actual_hours_by_craft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work hours per craft and calendar month."""
    return bookings.monthly_actual_hours_by_craft(_tables(spark, tables_dir, "labtrans")["labtrans"])


def overtime_share_by_craft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of overtime hours per craft."""
    return bookings.overtime_share_by_craft(_tables(spark, tables_dir, "labtrans")["labtrans"])


def labour_by_worker_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours, work orders and late entries per worker and month."""
    return bookings.labour_by_worker_month(_tables(spark, tables_dir, "labtrans")["labtrans"])


def orphan_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings that name a work order that does not exist."""
    return bookings.orphan_bookings(
        read_table(spark, tables_dir, "labtrans"), _tables(spark, tables_dir, "workorder")["workorder"]
    )


def duplicate_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings loaded more than once."""
    return bookings.duplicate_bookings(read_table(spark, tables_dir, "labtrans"))


def late_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings entered more than a week after the work."""
    return bookings.late_bookings(read_table(spark, tables_dir, "labtrans"))


# -- status history --------------------------------------------------------------


def schedule_status_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each schedule's status at the run date."""
    return status.schedule_status_asof(
        _tables(spark, tables_dir, "pmstatus")["pmstatus"], params.DEFAULT_AS_OF
    )


def status_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes per year and resulting status."""
    return status.status_change_counts(read_table(spark, tables_dir, "pmstatus"))


def active_schedules_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of schedules active and in draft on every day of the status history."""
    return status.active_schedules_by_day(_tables(spark, tables_dir, "pmstatus")["pmstatus"])


# -- reports -------------------------------------------------------------------------


def occurrence_forecast(
    spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF
) -> DataFrame:
    """The occurrence forecast for a run date in report order, written as a report."""
    p = params.ForecastParams(as_of=as_of)
    rows = forecast.forecast_rows(_forecast_tables(spark, tables_dir), p, in_order=True)
    return publish_in_place(rows, "occurrence_forecast", as_of)


def forecast_hours_by_cost_centre(
    spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF, rows: DataFrame | None = None
) -> DataFrame:
    """Monthly forecast hours per cost centre, written as a report with a partition for each month.

    ``rows`` is the occurrence forecast for that run date, if it is at hand; else it is worked out.
    """
    if rows is None:
        rows = forecast.forecast_rows(_forecast_tables(spark, tables_dir), params.ForecastParams(as_of=as_of))
    hours = forecast.forecast_hours_by_cost_centre(rows)
    return publish_report(hours, "forecast_hours_by_cost_centre", as_of, partition_by=("month",))


def location_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast load per location and year."""
    return forecast.location_workload(_forecast_tables(spark, tables_dir), _P)


def craft_demand_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast hours per craft and week."""
    return forecast.craft_demand_by_week(_forecast_tables(spark, tables_dir), _P)


def workload_levelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast occurrences moved within their slack to flatten weekly craft demand."""
    hours = forecast.craft_hours(_forecast_tables(spark, tables_dir), _P)
    contributions = hours.select(
        "pmnum", "counter", "occurrence_date", "firstdate", levelling.slack_days().alias("slack_days"),
        "craft", "hours",
    )
    return levelling.level_workload(levelling.lead_craft_items(contributions), _P.as_of, _P.horizon_end)


def daily_crew_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast headcount per craft and day."""
    return forecast.daily_crew_requirements(_forecast_tables(spark, tables_dir), _P)


def workshop_lookahead(
    spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF
) -> DataFrame:
    """Stored occurrences of workshop groups over the coming year, written as a report."""
    t = _tables(spark, tables_dir, "pm", "pmforecast", "pmforecastjp", "locations", "alndomain")
    return publish_report(
        lookahead.lookahead_rows(t), "workshop_lookahead", as_of, in_order=lookahead.in_report_order
    )


def stored_forecast_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored occurrences inside the look-ahead window."""
    return lookahead.stored_forecast_window(_tables(spark, tables_dir, "pmforecast")["pmforecast"])


def domain_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work groups whose code-list description mentions workshops."""
    return lookahead.domain_values(_tables(spark, tables_dir, "alndomain")["alndomain"])


def root_forecast_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored occurrences with the root schedule's own plan row."""
    t = _tables(spark, tables_dir, "pmforecast", "pmforecastjp")
    return lookahead.root_forecast_plans(t["pmforecast"], t["pmforecastjp"])


def facility_lookahead_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly stored occurrences per facility."""
    return lookahead.facility_lookahead_calendar(_tables(spark, tables_dir, "pm", "pmforecast"))


def stored_vs_computed_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation of the stored and recomputed calendars."""
    t = _tables(spark, tables_dir, "pm", "locations", "jobplan", "pmforecast")
    return lookahead.stored_vs_computed_forecast(t)


def schedule_register(
    spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF
) -> DataFrame:
    """Register of top-level schedules of the plant groups, written as a report."""
    rows = register.schedule_register(_tables(spark, tables_dir, "pm", "locations", "jobplan"))
    return publish_report(rows, "schedule_register", as_of)


def publish_reports(
    spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF
) -> DataFrame:
    """Writes the four planning reports for a run date and lists their rows and hours."""
    occurrence_forecast(spark, tables_dir, as_of)
    forecast_hours_by_cost_centre(
        spark, tables_dir, as_of, rows=read_report(spark, "occurrence_forecast", as_of)
    )
    workshop_lookahead(spark, tables_dir, as_of)
    schedule_register(spark, tables_dir, as_of)
    reports = {
        "occurrence_forecast": "forecast_avg_actual_hrs",
        "forecast_hours_by_cost_centre": "blended_hrs",
        "workshop_lookahead": None,
        "schedule_register": None,
    }
    written = []
    for report, hours in reports.items():
        total = F.coalesce(F.sum(hours), F.lit(0)) if hours else F.lit(None)
        written.append(
            read_report(spark, report, as_of).agg(
                F.lit(report).alias("report"),
                F.lit(as_of).alias("as_of"),
                F.count(F.lit(1)).alias("row_count"),
                total.cast("decimal(38,2)").alias("hours"),
            )
        )
    return reduce(DataFrame.union, written)


def visit_bundles(spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF) -> DataFrame:
    """Forecast occurrences at one location within a week, merged into visits."""
    rows = forecast.forecast_rows(_forecast_tables(spark, tables_dir), params.ForecastParams(as_of=as_of))
    work = write_table(visits.daily_work(rows), scratch_folder(spark, "daily-work"))
    return visits.visit_bundles(work)


def forecast_totals(spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF) -> DataFrame:
    """Forecast hours by location, facility and cost centre, and in total."""
    p = params.ForecastParams(as_of=as_of)
    return forecast.forecast_totals(forecast.forecast_rows(_forecast_tables(spark, tables_dir), p))


def forecast_ranges(spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF) -> DataFrame:
    """Likely range of forecast hours per cost centre and month."""
    t = _forecast_tables(spark, tables_dir)
    rows = forecast.forecast_rows(t, params.ForecastParams(as_of=as_of))
    orders = actuals.completed_work_orders(t["workorder"]).select("wonum", "pmnum")
    past = ranges.order_hours(actuals.work_order_hours(t["labtrans"]), orders)
    return ranges.forecast_ranges(rows, past)


def crew_capacity_gap(
    spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF
) -> DataFrame:
    """Weekly forecast hours per craft against the hours of its rostered crews."""
    t = _tables(spark, tables_dir, "pm", "locations", "jobplan", "joblabor", "pmsequence")
    roster = read_table(spark, tables_dir, "crewroster")
    return capacity.crew_capacity_gap(t, roster, params.ForecastParams(as_of=as_of))


def capacity_limited_schedule(
    spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF
) -> DataFrame:
    """The week in which each forecast occurrence can be finished with the crews on the roster."""
    p = params.ForecastParams(as_of=as_of)
    t = _tables(spark, tables_dir, "pm", "locations", "jobplan", "joblabor", "pmsequence")
    roster = capacity.rostered_hours(read_table(spark, tables_dir, "crewroster"), p.as_of, p.horizon_end)
    items = write_table(capacity.work_items(t, p), scratch_folder(spark, "work-items"))
    return capacity.finish_weeks(items, roster)


def crew_assignments(spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF) -> DataFrame:
    """Which rostered worker spends how many hours on which forecast occurrence, week by week."""
    p = params.ForecastParams(as_of=as_of)
    t = _tables(spark, tables_dir, "pm", "locations", "jobplan", "joblabor", "pmsequence")
    workers = capacity.worker_weeks(read_table(spark, tables_dir, "crewroster"), p.as_of, p.horizon_end)
    items = write_table(capacity.work_items(t, p), scratch_folder(spark, "work-items"))
    return capacity.crew_assignments(items, workers)


def open_work_backlog(spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF) -> DataFrame:
    """Hours still needed for all open work orders per craft, and the weeks its crews need for them."""
    t = _tables(spark, tables_dir, "workorder", "labtrans", "pm", "jobplan", "joblabor")
    return backlog.open_work_backlog(t, read_table(spark, tables_dir, "crewroster"), as_of)


def forecast_backtest(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """A past period forecast from what was known at its start, against the work done in it."""
    return comparison.forecast_backtest(_forecast_tables(spark, tables_dir), start, end)


def work_order_hours_forecast(
    spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF
) -> DataFrame:
    """Monthly hours per cost centre, worked until the run date and forecast after it."""
    return comparison.monthly_hours(_forecast_tables(spark, tables_dir), params.ForecastParams(as_of=as_of))


# -- hierarchies and history comparisons -------------------------------------------


def hierarchy_root_ancestor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root schedule, depth and chain status of every schedule."""
    return hierarchy.root_ancestors(_tables(spark, tables_dir, "pm")["pm"])


def hierarchy_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecast hierarchy against the computed root ancestors."""
    t = _tables(spark, tables_dir, "pm", "pmforecastjp")
    return hierarchy.hierarchy_consistency(t["pm"], t["pmforecastjp"])


def hierarchy_hours_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durations and yearly hours rolled up to each root schedule."""
    return hierarchy.hierarchy_hours_rollup(_tables(spark, tables_dir, "pm")["pm"])


def _averages(t: dict[str, DataFrame]) -> DataFrame:
    return actuals.average_actual_hours(t["labtrans"], t["workorder"])


def plan_vs_actual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned hours per occurrence of active schedules against their history."""
    t = _tables(spark, tables_dir, "pm", "jobplan", "joblabor", "labtrans", "workorder")
    return history.plan_vs_actual_hours(t["pm"], t["jobplan"], t["joblabor"], _averages(t))


def schedules_without_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active preventive schedules with no completed-work average."""
    t = _tables(spark, tables_dir, "pm", "labtrans", "workorder")
    return history.schedules_without_history(t["pm"], _averages(t))


def pm_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work orders raised and completed per schedule and year against the yearly rate."""
    t = _tables(spark, tables_dir, "workorder", "pm")
    return history.pm_compliance(t["workorder"], t["pm"])


def failures_since_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breakdowns after each schedule's services at the same location, and how soon they came."""
    return history.failures_since_service(_tables(spark, tables_dir, "workorder")["workorder"])


def time_to_failure_curves(
    spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF
) -> DataFrame:
    """Share of services not yet followed by a breakdown, by days since the service, per job plan."""
    t = _tables(spark, tables_dir, "workorder", "pm")
    return history.time_to_failure_curves(t["workorder"], t["pm"], as_of)


def service_adherence(spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF) -> DataFrame:
    """Every past due date with the order that served it, and how late that was."""
    return adherence.service_adherence(_tables(spark, tables_dir, "pm", "locations", "jobplan", "workorder"), as_of)


def hours_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady monthly hours for each craft."""
    return changes.hours_change_points(monthly_actual_hours_by_craft(spark, tables_dir))


# -- input checks ------------------------------------------------------------------

VALIDATED_TABLES = ("pm", "locations", "jobplan", "joblabor", "pmsequence", "workorder", "labtrans")


def input_validation_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rows failing each integrity check, written as a table and read back.

    The report is written to ``output_dir``, or to a fresh folder under the
    session's shared checkpoint folder when none is given.
    """
    raw = {name: read_table(spark, tables_dir, name) for name in VALIDATED_TABLES}
    report = validation.input_validation_report(raw)
    target = output_dir or scratch_folder(spark, "input_validation_report")
    return write_table(report, target)


# -- streams ---------------------------------------------------------------------
#
# Each job below runs its streaming query over the files present now (a
# trigger that works off everything available and stops) into a fresh folder
# under the shared checkpoint folder, then returns a scan of the result
# table. A deployment runs the same functions of pmforge.streaming with
# fixed folders and a continuous trigger.


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_folder(spark, f"streams/{name}")
    return f"{root}/table", f"{root}/checkpoint"


def streaming_bookings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each streamed booking appended once to a clean booking table."""
    table, checkpoint = _stream_folders(spark, "bookings_dedup")
    stream = stream_table(spark, tables_dir, "labtrans")
    streaming.run_available(streaming.clean_bookings(stream, table, checkpoint))
    return spark.read.schema(SCHEMAS["labtrans"]).parquet(table)


def streaming_late_booking_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per streamed booking entered more than a week after the work."""
    table, checkpoint = _stream_folders(spark, "late_booking_alerts")
    stream = stream_table(spark, tables_dir, "labtrans")
    streaming.run_available(streaming.booking_alerts(stream, table, checkpoint))
    return spark.read.parquet(table)


def streaming_work_order_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-work-order booked hours kept current from the booking stream."""
    table, checkpoint = _stream_folders(spark, "work_order_hours")
    stream = stream_table(spark, tables_dir, "labtrans")
    streaming.run_available(streaming.work_order_hours(stream, table, checkpoint))
    return read_upserted(spark, table, ("refwo",))


def streaming_schedule_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-schedule average actual hours kept current from the booking stream."""
    table, checkpoint = _stream_folders(spark, "schedule_actuals")
    totals = table + "_work_orders"
    stream = stream_table(spark, tables_dir, "labtrans")
    workorder = _tables(spark, tables_dir, "workorder")["workorder"]
    streaming.run_available(
        streaming.schedule_actuals(stream, workorder, totals, table, checkpoint)
    )
    return read_upserted(spark, table, ("pmnum",))


def streaming_daily_hours_by_craft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily work hours per craft from the booking stream, late bookings included."""
    table, checkpoint = _stream_folders(spark, "daily_hours_by_craft")
    stream = stream_table(spark, tables_dir, "labtrans")
    streaming.run_available(streaming.daily_hours_by_craft(stream, table, checkpoint))
    return read_upserted(spark, table, ("day", "craft"))


def streaming_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every schedule's latest status from the stream of status changes."""
    table, checkpoint = _stream_folders(spark, "latest_status")
    stream = stream_table(spark, tables_dir, "pmstatus")
    streaming.run_available(streaming.latest_status(stream, table, checkpoint))
    return read_upserted(spark, table, ("pmnum",))


def missed_service_alerts(spark: SparkSession, tables_dir: str, as_of: dt.date = params.DEFAULT_AS_OF) -> DataFrame:
    """One alert per due service without a booking within two weeks, from the booking stream."""
    table, checkpoint = _stream_folders(spark, "missed_services")
    t = _tables(spark, tables_dir, "pm", "locations", "jobplan", "workorder")
    due = adherence.past_due_dates(t, as_of).select("pmnum", F.explode("due_dates").alias("due_date"))
    due = write_table(due, table + "_due_dates")
    stream = stream_table(spark, tables_dir, "labtrans")
    streaming.run_available(streaming.missed_services(stream, t["workorder"], due, table, checkpoint))
    return streaming.missed_service_alerts(spark, table, as_of)


# -- estimates and timesheet review ----------------------------------------------


def approx_distinct_workers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct workers booking work time, per month."""
    return estimates.approx_distinct_workers_by_month(_tables(spark, tables_dir, "labtrans")["labtrans"])


def approx_booking_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate hour quantiles per booking, per craft."""
    return estimates.approx_booking_hours_quantiles(_tables(spark, tables_dir, "labtrans")["labtrans"])


def approx_top_work_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work orders drawing a large share of work bookings."""
    return estimates.approx_top_work_orders(_tables(spark, tables_dir, "labtrans")["labtrans"])


def sampled_hours_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly work hours estimated from a one-percent sample of bookings."""
    return estimates.sampled_hours_estimate(_tables(spark, tables_dir, "labtrans")["labtrans"])


def booking_hours_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings with hours far from what is usual for their craft."""
    return bookings.booking_hours_outliers(_tables(spark, tables_dir, "labtrans")["labtrans"])


# -- learned models --------------------------------------------------------------


def actual_hours_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted labour hours of completed orders raised after the training cut-off."""
    t = _tables(spark, tables_dir, "workorder", "labtrans", "pm", "jobplan", "joblabor")
    examples = models.hours_examples(
        t["workorder"],
        actuals.work_order_hours(t["labtrans"]),
        t["pm"],
        crews.crew_profile(t["jobplan"], t["joblabor"]),
    )
    return models.actual_hours_regression(examples)


def work_order_completion_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation probability of orders raised after the training cut-off."""
    t = _tables(spark, tables_dir, "workorder", "pm")
    return models.work_order_completion_classifier(
        models.cancellation_examples(t["workorder"], t["pm"])
    )


def schedule_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedules grouped by workload profile, to standardise plans and crews."""
    t = _tables(spark, tables_dir, "pm", "jobplan", "joblabor", "workorder", "labtrans")
    profiles = models.workload_profiles(
        t["pm"],
        crews.crew_profile(t["jobplan"], t["joblabor"]),
        actuals.average_actual_hours(t["labtrans"], t["workorder"]),
    )
    return models.schedule_clustering(profiles)
