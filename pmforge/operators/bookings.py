"""Labour-booking analytics: voids, hot orders, monthly hours, late and repeated loads.

Bookings arrive with repeated loads (identical rows sharing a
``labtransid``). Where a measure must count each booking once, the rows are
first reduced per ``(group keys, labtransid)`` and only then per group. The
first reduction shuffles on a key that includes the booking id, so even a
work order or craft that holds a large share of all bookings is spread
over every partition, and partial aggregation folds copies before they
travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pmforge import params
from pmforge.functions import hours_sum_nulls_as_zero
from pmforge.functions.numeric import HOUR_COLUMNS
from pmforge.operators.actuals import completed_work_orders, work_bookings
from pmforge.session import scratch_folder
from pmforge.sources.sinks import write_table
from pmforge.sources.tables import code

LATE_MICROS = params.LATE_ENTRY_SECONDS * 1_000_000


def work_time(labtrans: DataFrame) -> DataFrame:
    """Bookings of work time, any date."""
    return labtrans.where(F.col("transtype") == "WORK")


def entry_delay_micros() -> Column:
    """Microseconds from the work (``transdate``) to its entry (``enterdate``)."""
    return F.timestamp_diff("MICROSECOND", F.col("transdate"), F.col("enterdate"))


def per_booking(bookings: DataFrame, keys: Sequence[str | Column], values: dict[str, Column]) -> DataFrame:
    """One row per group key and booking id, with per-booking values.

    Copies of a booking are identical, so any of their values stands for the
    booking; ``max`` is used because it aggregates partially.
    """
    return bookings.groupBy(*keys, "labtransid").agg(
        *[F.max(v).alias(name) for name, v in values.items()]
    )


def voided_bookings(labtrans: DataFrame, since=params.ACTUALS_SINCE) -> DataFrame:
    """Per work order, bookings voided by a NULL hour column and the hours lost."""
    voided = work_bookings(labtrans, since).where(
        F.greatest(*[F.col(c).isNull() for c in HOUR_COLUMNS])
    )
    return voided.groupBy("refwo").agg(
        F.count(F.lit(1)).alias("voided"),
        F.sum(hours_sum_nulls_as_zero()).cast("decimal(38,4)").alias("lost_hrs"),
    )


def hot_work_orders(labtrans: DataFrame, top: int = 20) -> DataFrame:
    """The work orders with the most booked work hours (each booking once)."""
    b = work_time(labtrans).where(F.col("refwo").isNotNull())
    per = per_booking(b, ["refwo"], {"hours": hours_sum_nulls_as_zero()})
    totals = per.groupBy("refwo").agg(
        F.sum("hours").cast("decimal(38,4)").alias("hours"),
        F.count(F.lit(1)).alias("bookings"),
    )
    best = totals.orderBy(F.col("hours").desc(), F.col("refwo").asc()).limit(top)
    w = Window.orderBy(F.col("hours").desc(), F.col("refwo").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "refwo", "hours", "bookings")


def top_schedules_by_orders(workorder: DataFrame, top: int = 50) -> DataFrame:
    """The schedules that generated the most completed work orders."""
    counts = completed_work_orders(workorder).groupBy("pmnum").agg(
        F.count(F.lit(1)).alias("orders")
    )
    best = counts.orderBy(F.col("orders").desc(), F.col("pmnum").asc()).limit(top)
    w = Window.orderBy(F.col("orders").desc(), F.col("pmnum").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "pmnum", "orders")


def month_of(c: str) -> Column:
    return F.trunc(F.to_date(F.col(c)), "month")


def monthly_actual_hours_by_craft(labtrans: DataFrame) -> DataFrame:
    """Work hours and bookings per craft and calendar month, each booking once."""
    per = per_booking(
        work_time(labtrans),
        [month_of("transdate").alias("month"), "craft"],
        {"hours": hours_sum_nulls_as_zero()},
    )
    return per.groupBy("month", "craft").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("hours").cast("decimal(38,4)").alias("hours"),
    )


def overtime_share_by_craft(labtrans: DataFrame) -> DataFrame:
    """Share of booked work hours paid at overtime rates, per craft."""
    zero = F.lit(0)
    per = per_booking(
        work_time(labtrans),
        ["craft"],
        {
            "regular": F.coalesce(F.col("regularhrs"), zero),
            "overtime": F.coalesce(F.col("ot15"), zero)
            + F.coalesce(F.col("ot20"), zero)
            + F.coalesce(F.col("ot25"), zero),
        },
    )
    agg = per.groupBy("craft").agg(
        F.sum("regular").cast("decimal(38,4)").alias("regular_hrs"),
        F.sum("overtime").cast("decimal(38,4)").alias("overtime_hrs"),
    )
    total = F.col("regular_hrs") + F.col("overtime_hrs")
    return agg.withColumn(
        "overtime_share",
        F.when(total != 0, F.col("overtime_hrs").cast("double") / total.cast("double")),
    )


def labour_by_worker_month(labtrans: DataFrame) -> DataFrame:
    """Hours, work orders and late entries per worker and month, each booking once."""
    per = per_booking(
        work_time(labtrans),
        ["laborcode", month_of("transdate").alias("month")],
        {
            "hours": hours_sum_nulls_as_zero(),
            "refwo": F.col("refwo"),
            "late": (entry_delay_micros() > LATE_MICROS).cast("int"),
        },
    )
    return per.groupBy("laborcode", "month").agg(
        F.sum("hours").cast("decimal(38,4)").alias("hours"),
        F.countDistinct("refwo").alias("work_orders"),
        F.sum("late").cast("bigint").alias("late_bookings"),
    )


def orphan_bookings(labtrans_raw: DataFrame, workorder: DataFrame) -> DataFrame:
    """Bookings whose work order does not exist (refwo shown as stored)."""
    keyed = labtrans_raw.where(F.col("refwo").isNotNull()).withColumn("_wo", code("refwo"))
    known = workorder.select(F.col("wonum").alias("_wo"))
    # The few orders that don't exist are found first, so the bookings need no shuffle to meet them.
    unknown = keyed.select("_wo").distinct().join(known, "_wo", "left_anti")
    missing = keyed.join(unknown, "_wo", "left_semi")
    return missing.groupBy("labtransid").agg(
        F.max("refwo").alias("refwo"),
        F.max("transdate").alias("transdate"),
        F.max("regularhrs").alias("regularhrs"),
    )


def duplicate_bookings(labtrans_raw: DataFrame) -> DataFrame:
    """Bookings loaded more than once, with the number of copies."""
    return (
        labtrans_raw.groupBy("labtransid")
        .agg(
            F.max("refwo").alias("refwo"),
            F.max("transdate").alias("transdate"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
    )


def late_bookings(labtrans_raw: DataFrame) -> DataFrame:
    """Bookings entered more than a week after the work, each booking once."""
    late = labtrans_raw.where(entry_delay_micros() > LATE_MICROS)
    per = late.groupBy("labtransid").agg(
        F.max("laborcode").alias("laborcode"),
        F.max("refwo").alias("refwo"),
        F.max("transdate").alias("transdate"),
        F.max("enterdate").alias("enterdate"),
    )
    days = F.floor(entry_delay_micros() / F.lit(86_400_000_000)).cast("int")
    return per.select("labtransid", "laborcode", "refwo", "transdate", "enterdate", days.alias("days_late"))


MEDIAN_BUCKETS = 256


def lower_median(
    values: DataFrame, group: str, value: str, name: str, count: str, buckets: int = MEDIAN_BUCKETS
) -> DataFrame:
    """Per ``group``, the value at position ceil(n / 2) in ascending order (exact).

    Each row of ``values`` stands for ``count`` equal ones; rows are first
    summed per distinct ``(group, value)``. A quantile sketch
    of each group's distinct values then cuts them into ``buckets`` ranges of
    about equal size; the running count walks the bucket totals of a group
    (at most ``buckets`` rows) and then the values inside one bucket, so no
    window ever holds a whole group, however many rows or distinct values a
    craft has.
    """
    counts = values.groupBy(group, value).agg(F.sum(count).alias("_c"))
    cuts = counts.groupBy(F.col(group).alias("_g")).agg(
        F.percentile_approx(value, [i / buckets for i in range(1, buckets)], 10 * buckets).alias("_cuts"),
        F.sum("_c").alias("_n"),
    )
    c = counts.join(cuts, counts[group].eqNullSafe(cuts["_g"])).select(
        "_g", value, "_c", "_n",
        F.size(F.filter("_cuts", lambda cut: cut < F.col(value))).alias("_b"),
    )
    totals = c.groupBy("_g", "_b").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("_g").alias("_sg"), F.col("_b").alias("_sb"),
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_start"),
    )
    c = c.join(starts, c["_g"].eqNullSafe(starts["_sg"]) & (c["_b"] == starts["_sb"]))
    within = Window.partitionBy("_g", "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    walked = c.withColumn("_cum", F.col("_start") + F.sum("_c").over(within))
    return (
        walked.where(F.col("_cum") >= F.ceil(F.col("_n") / 2))
        .groupBy(F.col("_g").alias(group))
        .agg(F.min(value).alias(name))
    )


def booking_hours_outliers(labtrans: DataFrame, spread: int = 5) -> DataFrame:
    """Bookings whose hours lie more than ``spread`` median absolute deviations from
    the craft's median (each booking once; crafts with no deviation are skipped).

    Medians and deviations come from a stored table that counts the bookings of
    each craft and number of hours; the bookings are then read once more to
    compare them with their craft's two figures.
    """
    per = per_booking(
        work_time(labtrans), ["craft"], {"hours": hours_sum_nulls_as_zero()}
    ).withColumn("hours", F.col("hours").cast("decimal(38,4)"))
    spark = labtrans.sparkSession
    counted = write_table(
        per.groupBy("craft", "hours").agg(F.count(F.lit(1)).alias("bookings")),
        scratch_folder(spark, "booking-hours"),
    )
    same_craft = F.col("craft").eqNullSafe(F.col("_k"))
    medians = lower_median(counted, "craft", "hours", "median", "bookings")
    medians = medians.withColumnRenamed("craft", "_k")
    deviations = counted.join(medians, same_craft).select(
        "craft", "median", "bookings", F.abs(F.col("hours") - F.col("median")).alias("_dev")
    )
    mads = lower_median(deviations, "craft", "_dev", "mad", "bookings")
    usual = write_table(
        mads.where("mad > 0").join(medians, same_craft).select(
            "_k",
            F.col("median").cast("decimal(38,4)").alias("median"),
            F.col("mad").cast("decimal(38,4)").alias("mad"),
        ),
        scratch_folder(spark, "usual-hours"),
    )
    far = F.abs(F.col("hours") - F.col("median")) > spread * F.col("mad")
    return per.join(usual, same_craft & far).select("labtransid", "craft", "hours", "median", "mad")
