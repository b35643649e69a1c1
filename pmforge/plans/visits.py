"""Forecast occurrences at one location, merged into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmforge.session import partitions_for

WINDOW_DAYS = 7


def daily_work(forecast: DataFrame) -> DataFrame:
    """Forecast rows and hours of each schedule per location and day."""
    return forecast.groupBy("pm_location", F.to_date("occurrence_date").alias("day"), "pm_number").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("forecast_avg_actual_hrs").alias("hours")
    )


def visit_bundles(work: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Visits that do the ``work`` of :func:`daily_work` in fewer trips.

    A visit starts on the earliest day that no visit of the location has taken in yet, and takes in all
    work there until ``window_days`` days, at most 63, from its start. Only the distinct days of a location, a bounded
    calendar, are gone through one after the other; its work is aggregated in parallel.

    Counted from a location's first day, each period of ``window_days`` days has one start at most. ``_starts`` has
    an entry for each period, null without a start, so the visit of a day is found in its period or the one before.
    """
    def period(day, first):
        return F.floor(F.date_diff(day, first) / window_days).cast("int")

    def add(starts, day):
        open_until = F.date_add(F.get(starts, F.size(starts) - 1), window_days - 1)
        without = F.array_repeat(F.lit(None).cast("date"), period(day, F.get(starts, F.lit(0))) - F.size(starts))
        return F.when(day <= open_until, starts).otherwise(F.concat(starts, F.coalesce(without, F.array()), F.array(day)))

    partitions = partitions_for(work)
    days = work.select("pm_location", "day").repartition(partitions, "pm_location")
    starts = days.groupBy("pm_location").agg(F.sort_array(F.collect_set("day")).alias("_days")).select(
        "pm_location", F.aggregate("_days", F.array().cast("array<date>"), add).alias("_starts")
    )
    own = period(F.col("day"), F.get("_starts", F.lit(0)))
    start = F.when(F.get("_starts", own) <= F.col("day"), F.get("_starts", own)).otherwise(F.get("_starts", own - 1))
    # One bit for each day of a visit: days are counted without collecting them.
    day_bit = F.expr("shiftleft(1L, date_diff(day, first_day))")
    return (
        work.repartition(partitions, "pm_location").join(starts, "pm_location")
        .withColumn("first_day", start)
        .groupBy("pm_location", "first_day", "pm_number")
        .agg(
            F.bit_or(day_bit).alias("days"), F.max("day").alias("last_day"),
            F.sum("occurrences").alias("occurrences"), F.sum("hours").alias("hours"),
        )
        .groupBy("pm_location", "first_day")
        .agg(
            F.max("last_day").alias("last_day"),
            F.count(F.lit(1)).alias("schedules"),
            F.sum("occurrences").alias("occurrences"),
            F.sum("hours").cast("decimal(38,2)").alias("hours"),
            (F.bit_count(F.bit_or("days")) - 1).alias("trips_saved"),
        )
    )
