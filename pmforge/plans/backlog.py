"""Labour hours still needed to finish all open work orders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmforge.functions import date_bound, rounded
from pmforge.functions.numeric import exact_mean
from pmforge.operators.actuals import COMPLETED_STATUSES, average_actual_hours_from_totals, work_order_hours
from pmforge.operators.crews import crew_profile
from pmforge.operators.history import CANCELLED_STATUS
from pmforge.plans.capacity import HOURS, rostered_hours
from pmforge.plans.forecast import scheduled_hours_column


def open_work_backlog(t: Mapping[str, DataFrame], crewroster: DataFrame, as_of: dt.date) -> DataFrame:
    """Open orders per craft, the hours they still need, and how many weeks the crews need for them.

    An order needs the average hours of its schedule's past orders; without any, the schedule's planned
    hours; without a schedule, the average of finished orders of its work type. What was booked on it until
    ``as_of`` is taken off.
    """
    run = date_bound(as_of)
    totals = work_order_hours(t["labtrans"].where(F.col("transdate") < run)).select("refwo", "total_hrs")
    averages = average_actual_hours_from_totals(totals, t["workorder"]).select("pmnum", "avg_actual_hrs")
    crews = crew_profile(t["jobplan"], t["joblabor"]).select("jpnum", "labor_qty")
    schedules = (
        t["pm"].select("pmnum", "craft", "estdur", "jpnum").join(crews, "jpnum", "left")
        .withColumn("default_jp", F.col("jpnum"))
        .select("pmnum", "craft", rounded(scheduled_hours_column(), 2).alias("planned"))
        .join(averages, "pmnum", "left")
        .select("pmnum", "craft", F.coalesce("avg_actual_hrs", "planned").alias("need"))
    )
    booked = t["workorder"].join(totals, F.col("wonum") == F.col("refwo"), "left")
    by_type = (
        booked.where(F.col("status").isin(*COMPLETED_STATUSES))
        .groupBy(F.col("worktype").alias("_type")).agg(F.sum("total_hrs").alias("_sum"), F.count("total_hrs").alias("_n"))
        .select("_type", exact_mean("_sum", "_n", 4).alias("usual"))
    )
    still_open = booked.where((F.col("reportdate") < run) & ~F.col("status").isin(*COMPLETED_STATUSES, CANCELLED_STATUS))
    needed = (
        still_open.select("pmnum", "worktype", "total_hrs").join(schedules, "pmnum", "left")
        .join(by_type, F.col("worktype").eqNullSafe(F.col("_type")), "left")
    )
    left = F.greatest(
        F.coalesce("need", "usual", F.lit(0)) - F.coalesce("total_hrs", F.lit(0)), F.lit(0)
    )
    backlog = needed.groupBy("craft").agg(
        F.count(F.lit(1)).alias("open_orders"), F.sum(left).cast(HOURS).alias("remaining_hrs")
    )
    this_week = rostered_hours(crewroster, as_of, as_of + dt.timedelta(days=1)).where(F.col("week_start") <= F.lit(as_of))
    crews_now = this_week.select(F.col("craft").alias("_craft"), "available")
    available = F.coalesce("available", F.lit(0)).cast(HOURS)
    return backlog.join(crews_now, F.col("craft").eqNullSafe(F.col("_craft")), "left").select(
        "craft", "open_orders", "remaining_hrs", available.alias("available_hours"),
        F.when(available > 0, F.col("remaining_hrs").cast("double") / available.cast("double")).alias("backlog_weeks"),
    )
