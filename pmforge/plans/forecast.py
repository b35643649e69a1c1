"""The occurrence forecast and the reports built on it.

One row per future scheduled maintenance occurrence, with the job plan that
occurrence actually uses, its crew, planned hours and history-based hours.

Plan shape, chosen for large inputs:

* Everything that is per *schedule* (descriptive columns, the location's
  description, the historical average, the sequence-rule array) is joined
  while the data is still one row per schedule, before occurrences are
  generated. Those joins move schedules, not occurrences.
* What is per *plan* (revisions, crews, crafts) is gathered into one row per
  plan and joined to the schedules and their rules as well. An occurrence
  picks its plan's lines on its own row, so occurrences are never joined.
* Schedules are then hash-partitioned by ``pmnum`` and expanded in place.
  Expansion multiplies rows by up to a few hundred per schedule, so the number
  of partitions grows with the number of schedules, not with their bytes, and
  a task's share stays the same in larger tables.
* Reports first aggregate by schedule. That needs no shuffle, as a schedule's
  occurrences are together already; only those sums are moved.
* The forecast in report order deals out schedules by ranges of that order
  instead. Each task then sorts its own occurrences, and none are moved.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmforge import params
from pmforge.functions import rounded, strict_label, week_start_monday
from pmforge.operators.actuals import average_actual_hours
from pmforge.operators.crews import crew_profile, labor_by_craft
from pmforge.operators.recurrence import expand
from pmforge.operators.schedules import forecastable_schedules
from pmforge.operators.sequences import LINES, attach_rules, with_effective_plan

FORECAST_INPUTS = ("pm", "locations", "jobplan", "joblabor", "pmsequence", "workorder", "labtrans")

DETAIL_COLUMNS = ("rcglsegment", "description", "location", "facility", "worktype")

FORECAST_COLUMNS = (
    "pm_number", "pm_rc", "pm_description", "pm_location", "facility",
    "pm_location_description", "pm_work_type", "pm_schedule", "pm_est_duration_hrs",
    "occurrence_date", "jp_labor_qty", "jp_number", "jp_has_job_plan",
    "jp_primary_craft", "jp_crafts_required", "effective_jp_number",
    "effective_jp_description", "sequence_interval", "effective_pm_schedule",
    "forecast_scheduled_hrs", "avg_actual_hrs_per_occurrence", "forecast_avg_actual_hrs",
)


# Schedules expanded by one task at most, on average.
SCHEDULES_PER_TASK = 5_000


def _expansion_partitions(pm: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    usual = int(pm.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # Never the usual number itself: Spark would take the join before for the same partitioning, leave this one
    # out, and merge the join's partitions by their few bytes.
    return max(usual, math.ceil(pm.count() / SCHEDULES_PER_TASK)) + 1


def effective_occurrences(
    t: Mapping[str, DataFrame],
    p: params.ForecastParams,
    details: bool = False,
    with_actuals: bool = False,
    until: dt.date | None = None,
    partitions: int | None = None,
    plans: DataFrame | None = None,
    how: str = "left",
    ranges_of: tuple[str, ...] = (),
) -> DataFrame:
    """Rows of the effective-plan stage: one per occurrence and winning rule row.

    Columns: ``pmnum``, ``counter``, ``occurrence_date``, ``default_jp``,
    ``estdur``, ``sequence_interval``, ``effective_jp``, plus ``frequency`` and
    ``frequnit``; with ``details`` the pm descriptive columns and
    ``location_description``; with ``with_actuals`` ``avg_actual_hrs``.

    With ``plans``, each row is joined to the rows of its ``effective_jp`` there;
    ``how`` is ``left`` or ``inner``. A schedule's rows are all in one partition.
    With ``ranges_of``, partitions follow each other in the order of those schedule columns.
    """
    extra = DETAIL_COLUMNS if details else ()
    sched = forecastable_schedules(
        t["pm"], t["locations"], t["jobplan"], p.horizon_end, p.excluded_locations, extra
    ).withColumnRenamed("jpnum", "default_jp")
    if with_actuals:
        avg = average_actual_hours(t["labtrans"], t["workorder"], p.actuals_since)
        sched = sched.join(avg.select("pmnum", "avg_actual_hrs"), "pmnum", "left")
    lines = None
    if plans is not None:
        columns = [c for c in plans.columns if c != "effective_jp"]
        lines = plans.groupBy(F.col("effective_jp").alias("jpnum")).agg(F.collect_list(F.struct(*columns)).alias(LINES))
    sched = attach_rules(sched, t["pmsequence"], lines)
    partitions = _expansion_partitions(t["pm"], partitions)
    if ranges_of:
        sched = sched.repartitionByRange(partitions, *[F.col(c).asc_nulls_first() for c in ranges_of])
    else:
        sched = sched.repartition(partitions, "pmnum")
    occ = with_effective_plan(expand(sched, p.as_of, p.anchor, p.horizon_end, until=until))
    if plans is None:
        return occ
    each = F.explode(LINES) if how == "inner" else F.explode_outer(LINES)
    return occ.withColumn("_line", each).select("*", "_line.*").drop("_line", LINES)


def effective_job_plan(t: Mapping[str, DataFrame], p: params.ForecastParams) -> DataFrame:
    """The plan each occurrence uses: the largest firing rule's plan, else the default."""
    return effective_occurrences(t, p).select(
        "pmnum", "counter", "occurrence_date", "default_jp", "estdur",
        "sequence_interval", "effective_jp",
    )


def _crews_by_effective_plan(t: Mapping[str, DataFrame]) -> DataFrame:
    return crew_profile(t["jobplan"], t["joblabor"]).withColumnRenamed("jpnum", "effective_jp")


def scheduled_hours_column() -> F.Column:
    """Planned hours of an occurrence, unrounded (decimal with 8 places).

    Headcount of the effective plan times the schedule's duration; without a
    headcount, a plan-less schedule's own duration when it is between 0 and
    24 hours; otherwise 0. The headcount is narrowed to decimal(19,4) so the
    product with the duration is exact.
    """
    qty = F.col("labor_qty")
    est = F.col("estdur")
    exact = qty.cast("decimal(19,4)") * F.coalesce(est, F.lit(0).cast("decimal(18,4)"))
    return (
        F.when(qty.isNotNull(), exact)
        .when(F.col("default_jp").isNull() & (est > 0) & (est < 24), est)
        .otherwise(F.lit(0))
        .cast("decimal(38,8)")
    )


def scheduled_hours(t: Mapping[str, DataFrame], p: params.ForecastParams) -> DataFrame:
    """Planned labour hours of each occurrence, rounded to 2 places."""
    occ = effective_occurrences(t, p, plans=_crews_by_effective_plan(t).select("effective_jp", "labor_qty"))
    return occ.select(
        "pmnum", "counter", "occurrence_date", "default_jp", "effective_jp",
        "sequence_interval", "labor_qty",
        rounded(scheduled_hours_column(), 2).alias("scheduled_hrs"),
    )


def blended_hours_column(scheduled: F.Column | None = None) -> F.Column:
    """The schedule's average actual hours where it has one, else planned hours, ``scheduled`` if at hand."""
    if scheduled is None:
        scheduled = scheduled_hours_column()
    return rounded(F.coalesce(F.col("avg_actual_hrs").cast("decimal(38,8)"), scheduled), 2)


def blended_hours(t: Mapping[str, DataFrame], p: params.ForecastParams) -> DataFrame:
    """Forecast hours per occurrence, preferring the historical average."""
    crews = _crews_by_effective_plan(t).select("effective_jp", "labor_qty")
    occ = effective_occurrences(t, p, with_actuals=True, plans=crews)
    return occ.select(
        "pmnum", "counter", "occurrence_date",
        rounded(scheduled_hours_column(), 2).alias("scheduled_hrs"),
        "avg_actual_hrs",
        blended_hours_column().alias("blended_hrs"),
    )


def forecast_rows(
    t: Mapping[str, DataFrame],
    p: params.ForecastParams,
    partitions: int | None = None,
    until: dt.date | None = None,
    in_order: bool = False,
) -> DataFrame:
    """The occurrence forecast; with ``until``, only occurrences before that date.

    With ``in_order``, rows come by cost centre, schedule and date. Rows alike in these follow their other
    columns, so that every run gives the same order.
    """
    active = (
        t["jobplan"]
        .where(F.col("status") == "ACTIVE")
        .select(
            F.col("jpnum").alias("effective_jp"),
            F.col("description").alias("effective_jp_description"),
        )
    )
    plans = active.join(_crews_by_effective_plan(t), "effective_jp", "left")
    joined = effective_occurrences(
        t, p, details=True, with_actuals=True, until=until, partitions=partitions, plans=plans,
        ranges_of=("rcglsegment", "pmnum") if in_order else (),
    ).withColumn("_scheduled", F.explode(F.array(scheduled_hours_column())))  # worked out once, used twice
    rows = joined.select(
        F.col("pmnum").alias("pm_number"),
        F.col("rcglsegment").alias("pm_rc"),
        F.col("description").alias("pm_description"),
        F.col("location").alias("pm_location"),
        "facility",
        F.col("location_description").alias("pm_location_description"),
        F.col("worktype").alias("pm_work_type"),
        strict_label("frequency", "frequnit").alias("pm_schedule"),
        F.col("estdur").alias("pm_est_duration_hrs"),
        "occurrence_date",
        F.col("labor_qty").alias("jp_labor_qty"),
        F.col("default_jp").alias("jp_number"),
        F.when(F.col("default_jp").isNotNull(), "Yes").otherwise("No").alias("jp_has_job_plan"),
        F.col("primary_craft").alias("jp_primary_craft"),
        F.col("crafts_required").alias("jp_crafts_required"),
        F.col("effective_jp").alias("effective_jp_number"),
        "effective_jp_description",
        "sequence_interval",
        strict_label(
            F.col("frequency") * F.coalesce(F.col("sequence_interval"), F.lit(1)), F.col("frequnit")
        ).alias("effective_pm_schedule"),
        rounded("_scheduled", 2).alias("forecast_scheduled_hrs"),
        F.col("avg_actual_hrs").alias("avg_actual_hrs_per_occurrence"),
        blended_hours_column(F.col("_scheduled")).alias("forecast_avg_actual_hrs"),
    )
    if not in_order:
        return rows
    keys = ("pm_rc", "pm_number", "occurrence_date")
    others = [c for c in FORECAST_COLUMNS if c not in keys]
    return rows.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in (*keys, *others)])


def forecast_hours_by_cost_centre(rows: DataFrame) -> DataFrame:
    """Monthly occurrences and hours per cost centre in the ``rows`` of :func:`forecast_rows`."""
    return rows.groupBy("pm_rc", F.trunc(F.to_date("occurrence_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sum("forecast_scheduled_hrs").cast("decimal(28,2)").alias("scheduled_hrs"),
        F.sum("forecast_avg_actual_hrs").cast("decimal(28,2)").alias("blended_hrs"),
    )


def location_workload(t: Mapping[str, DataFrame], p: params.ForecastParams) -> DataFrame:
    """Forecast occurrences and hours per location and year."""
    by_schedule = forecast_rows(t, p).groupBy(
        "pm_number", "pm_location", "pm_location_description", F.year("occurrence_date").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sum("forecast_scheduled_hrs").alias("scheduled_hrs"),
        F.sum("forecast_avg_actual_hrs").alias("blended_hrs"),
    )
    return by_schedule.groupBy("pm_location", "year").agg(
        F.max("pm_location_description").alias("location_description"),
        F.sum("occurrences").alias("occurrences"),
        F.countDistinct("pm_number").alias("schedules"),
        F.sum("scheduled_hrs").cast("decimal(28,2)").alias("scheduled_hrs"),
        F.sum("blended_hrs").cast("decimal(28,2)").alias("blended_hrs"),
    ).select(
        "pm_location", "year", "location_description", "occurrences", "schedules",
        "scheduled_hrs", "blended_hrs",
    )


def forecast_totals(rows: DataFrame) -> DataFrame:
    """Forecast occurrences and hours of each location, facility and cost centre, and of all together.

    ``level`` says what a row adds up; the columns below that level are null. One pass over the ``rows`` of
    :func:`forecast_rows` gives all levels: rows are summed by location before the higher levels are formed.
    """
    keys = ("pm_rc", "facility", "pm_location")
    by_location = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sum("forecast_scheduled_hrs").alias("scheduled_hrs"),
        F.sum("forecast_avg_actual_hrs").alias("blended_hrs"),
    )
    level = F.when(F.grouping("pm_location") == 0, "location").when(F.grouping("facility") == 0, "facility").when(
        F.grouping("pm_rc") == 0, "cost centre"
    ).otherwise("total")
    totals = by_location.rollup(*keys).agg(
        level.alias("level"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("scheduled_hrs").cast("decimal(38,2)").alias("scheduled_hrs"),
        F.sum("blended_hrs").cast("decimal(38,2)").alias("blended_hrs"),
    )
    return totals.where(F.col("occurrences") > 0).select("level", *keys, "occurrences", "scheduled_hrs", "blended_hrs")


def craft_contributions(
    t: Mapping[str, DataFrame], p: params.ForecastParams, how: str = "inner"
) -> DataFrame:
    """Occurrence rows times the crafts of every active revision of their plan.

    With ``how="left"``, occurrences whose plan has no crafts stay, with nulls.
    """
    active = t["jobplan"].where(F.col("status") == "ACTIVE").select("jobplanid", "jpnum")
    plan_crafts = (
        labor_by_craft(t["joblabor"])
        .join(active, "jobplanid")
        .select(F.col("jpnum").alias("effective_jp"), "craft", "total_qty")
    )
    return effective_occurrences(t, p, plans=plan_crafts, how=how)


def craft_hours(t: Mapping[str, DataFrame], p: params.ForecastParams) -> DataFrame:
    """Planned hours of every occurrence per craft line of its effective plan.

    Columns: ``pmnum``, ``counter``, ``occurrence_date``, ``firstdate``,
    ``frequency``, ``frequnit``, ``craft``, ``hours``; the last two are null
    for an occurrence whose plan has no crafts.
    """
    hours = (F.col("total_qty") * F.coalesce(F.col("estdur"), F.lit(0))).cast("double")
    return craft_contributions(t, p, "left").select(
        "pmnum", "counter", "occurrence_date", "firstdate", "frequency", "frequnit", "craft", hours.alias("hours")
    )


def craft_demand_by_week(t: Mapping[str, DataFrame], p: params.ForecastParams) -> DataFrame:
    """Forecast labour hours per craft per week (weeks start on Monday)."""
    hours = (F.col("total_qty") * F.coalesce(F.col("estdur"), F.lit(0))).cast("double")
    by_occurrence = craft_contributions(t, p).groupBy("pmnum", "counter", "occurrence_date", "craft").agg(
        F.sum(hours).alias("hours")
    )
    return by_occurrence.groupBy(week_start_monday("occurrence_date").alias("week_start"), "craft").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("hours").alias("hours")
    )


def daily_crew_requirements(t: Mapping[str, DataFrame], p: params.ForecastParams) -> DataFrame:
    """Headcount needed per craft on each forecast day."""
    by_occurrence = craft_contributions(t, p).groupBy(
        "pmnum", "counter", F.to_date("occurrence_date").alias("day"), "craft"
    ).agg(F.sum("total_qty").alias("total_qty"))
    return by_occurrence.groupBy("day", "craft").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("total_qty").cast("decimal(38,4)").alias("headcount")
    )
