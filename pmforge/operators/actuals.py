"""Actual labour history: bookings, work-order totals and schedule averages.

Bookings are the largest table. Every aggregate here is a plain ``groupBy``
whose partial aggregation runs before the shuffle, so a standing work order
that holds a tenth of all bookings is collapsed map-side and never lands in
one task as raw rows. The history cut-off is a comparison on the bare
``transdate`` column, which Spark pushes into the parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmforge import params
from pmforge.functions import date_bound, hours_sum
from pmforge.functions.numeric import exact_mean

COMPLETED_STATUSES = ("COMP", "CLOSE", "WCLOSE")
PLANNED_WORK_TYPES = ("PM", "OP")


def work_bookings(labtrans: DataFrame, since: dt.date = params.ACTUALS_SINCE) -> DataFrame:
    """Work-time bookings on or after the history cut-off; repeats kept."""
    return labtrans.where(
        (F.col("transdate") >= date_bound(since)) & (F.col("transtype") == "WORK")
    )


def completed_work_orders(workorder: DataFrame, *carry: str) -> DataFrame:
    """Finished preventive and operational orders raised by a schedule, with ``carry`` columns."""
    return workorder.where(
        F.col("pmnum").isNotNull()
        & F.col("status").isin(*COMPLETED_STATUSES)
        & F.col("worktype").isin(*PLANNED_WORK_TYPES)
    ).select("wonum", "pmnum", "status", "worktype", "actfinish", *carry)


def work_order_hours(labtrans: DataFrame, since: dt.date = params.ACTUALS_SINCE) -> DataFrame:
    """Booked hours per work order since the cut-off.

    A booking's hours are regular plus three overtime columns; one NULL column
    voids the booking (its hours are NULL and the sum skips it).
    """
    return (
        work_bookings(labtrans, since)
        .groupBy("refwo")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum(hours_sum()).cast("decimal(38,4)").alias("total_hrs"),
        )
    )


def average_actual_hours_from_totals(totals: DataFrame, workorder: DataFrame) -> DataFrame:
    """Mean work-order total per schedule, rounded half away from zero to 4 places."""
    return average_hours_per_order(totals, completed_work_orders(workorder).select("wonum", "pmnum"))


def average_hours_per_order(totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean of the work-order totals of each schedule's ``(wonum, pmnum)`` orders."""
    joined = totals.join(orders, totals["refwo"] == orders["wonum"])
    agg = joined.groupBy("pmnum").agg(
        F.count("total_hrs").alias("orders"),
        F.sum("total_hrs").alias("_sum"),
    )
    return agg.select("pmnum", "orders", exact_mean("_sum", "orders", 4).alias("avg_actual_hrs"))


def average_actual_hours(
    labtrans: DataFrame, workorder: DataFrame, since: dt.date = params.ACTUALS_SINCE
) -> DataFrame:
    """Mean actual hours per completed work order for each schedule."""
    return average_actual_hours_from_totals(work_order_hours(labtrans, since), workorder)
