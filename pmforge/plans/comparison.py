"""Forecast hours next to the hours that were worked: backtests and budget series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmforge import params
from pmforge.functions import date_bound, hours_sum
from pmforge.operators.actuals import completed_work_orders, work_bookings, work_order_hours
from pmforge.plans.forecast import forecast_hours_by_cost_centre, forecast_rows

HOURS = "decimal(38,4)"


def forecast_backtest(
    t: Mapping[str, DataFrame], start: dt.date, end: dt.date, p: params.ForecastParams = params.ForecastParams()
) -> DataFrame:
    """Each schedule's forecast from ``start`` until ``end`` against the work then done.

    The forecast sees only orders finished and bookings entered before
    ``start``. Schedules and plans are taken as they are now, as their history
    isn't kept.
    """
    since, until = date_bound(start), date_bound(end)
    known = {
        **t,
        "workorder": t["workorder"].where(F.col("actfinish") < since),
        "labtrans": t["labtrans"].where(F.col("enterdate") < since),
    }
    forecast = forecast_rows(known, replace(p, as_of=start), until=end).groupBy(F.col("pm_number").alias("pmnum")).agg(
        F.countDistinct("occurrence_date").alias("occurrences"), F.sum("forecast_avg_actual_hrs").alias("forecast")
    )
    finished = completed_work_orders(t["workorder"]).where((F.col("actfinish") >= since) & (F.col("actfinish") < until))
    hours = work_order_hours(t["labtrans"], p.actuals_since).select(F.col("refwo").alias("wonum"), "total_hrs")
    actual = finished.join(hours, "wonum", "left").groupBy("pmnum").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_hrs").alias("actual")
    )
    either = forecast.join(actual, "pmnum", "full").fillna(0, ["occurrences", "orders"])
    zero = F.lit(0)
    return either.select(
        "pmnum",
        F.col("occurrences").alias("forecast_occurrences"),
        F.col("orders").alias("completed_orders"),
        F.coalesce("forecast", zero).cast("decimal(38,2)").alias("forecast_hrs"),
        F.coalesce("actual", zero).cast(HOURS).alias("actual_hrs"),
    ).withColumn("error_hrs", (F.col("forecast_hrs") - F.col("actual_hrs")).cast(HOURS))


def monthly_hours(t: Mapping[str, DataFrame], p: params.ForecastParams) -> DataFrame:
    """Hours per cost centre and month: worked before the run date, forecast from it on.

    Bookings are summed per order and month before they meet their orders, so
    a standing order with many bookings is one row a month there.
    """
    worked = (
        work_bookings(t["labtrans"], p.actuals_since)
        .where((F.col("transdate") < date_bound(p.as_of)) & hours_sum().isNotNull())
        .groupBy(F.col("refwo").alias("wonum"), F.trunc(F.to_date("transdate"), "month").alias("month"))
        .agg(F.sum(hours_sum()).alias("hours"))
    )
    orders = completed_work_orders(t["workorder"]).groupBy("wonum").agg(F.min("pmnum").alias("pmnum"))
    centres = t["pm"].groupBy("pmnum").agg(F.min("rcglsegment").alias("pm_rc"))
    actual = worked.join(orders, "wonum").join(centres, "pmnum", "left")
    forecast = forecast_hours_by_cost_centre(forecast_rows(t, p))
    series = actual.select("pm_rc", "month", F.lit("actual").alias("type"), "hours").union(
        forecast.select("pm_rc", "month", F.lit("forecast").alias("type"), "blended_hrs")
    )
    return series.groupBy("pm_rc", "month", "type").agg(F.sum("hours").cast(HOURS).alias("pm_hours"))
