"""Likely range of forecast hours, from the hours that past orders of each schedule took."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmforge.session import scratch_folder
from pmforge.sources.sinks import write_table

# Times that all occurrences are drawn. The share of draws below a quantile then errs by 0.005 as a rule.
DRAWS = 2_000
LOW, HIGH = 0.05, 0.95
# Rows of a cost centre and month that are drawn in one task.
BLOCK = 5_000
UNIT = 10_000  # hours are drawn as whole numbers of their last decimal, so sums don't depend on their order


def order_hours(totals: DataFrame, orders: DataFrame) -> DataFrame:
    """How often a schedule's completed orders took how many hours: ``pmnum``, ``hours`` and ``n``, two arrays."""
    counted = (
        totals.where(F.col("total_hrs").isNotNull()).withColumnRenamed("refwo", "wonum").join(orders, "wonum")
        .groupBy("pmnum", (F.col("total_hrs") * UNIT).cast("long").alias("hours")).agg(F.count(F.lit(1)).alias("n"))
    )
    lists = counted.groupBy("pmnum").agg(F.sort_array(F.collect_list(F.struct("hours", "n"))).alias("_l"))
    return lists.select("pmnum", F.col("_l.hours").alias("hours"), F.col("_l.n").alias("n"))


def _drawn_totals(month: pd.Series, *schedules: pd.Series) -> pd.Series:
    """Total hours in each draw, of the schedules listed for each month."""
    drawn = []
    for day, *lists in zip(month, *schedules):
        total = np.zeros(DRAWS, np.int64)
        for pm_number, occurrences, hours, n in zip(*lists):
            if len(hours) == 1:
                total += occurrences * hours[0]
            else:
                rng = np.random.default_rng([zlib.crc32(pm_number.encode()), day.toordinal()])
                shares = np.cumsum(n)
                for _ in range(occurrences):
                    total += hours[np.searchsorted(shares, rng.integers(0, shares[-1], DRAWS), side="right")]
        drawn.append(total)
    return pd.Series(drawn)


def _range(blocks: pd.Series) -> pd.Series:
    """Low and high total of all blocks together."""
    totals = [np.sort(np.sum(np.stack(drawn), 0)) for drawn in blocks]
    return pd.Series([total[[math.ceil(share * DRAWS) - 1 for share in (LOW, HIGH)]] for total in totals])


def forecast_ranges(forecast: DataFrame, past: DataFrame) -> DataFrame:
    """Mean and likely range of forecast hours per cost centre and month.

    Every occurrence of ``forecast`` takes as long as one of its schedule's past orders, each equally likely, or
    its planned hours without any; ``past`` is from :func:`order_hours`. All of them are drawn many times over
    and added up. One time in twenty the hours lie below ``low_hrs``, and one in twenty above ``high_hrs``.

    The draws of a schedule depend on its number and month only, so the same tables give the same ranges.
    A cost centre with many schedules is drawn in blocks, each of which leaves one total for each draw.
    """
    planned = F.when(F.col("avg_actual_hrs_per_occurrence").isNull(), F.col("forecast_scheduled_hrs"))
    month = F.trunc(F.to_date("occurrence_date"), "month")
    counts = forecast.groupBy("pm_rc", month.alias("month"), "pm_number", planned.alias("planned")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    occurrences = write_table(counts, scratch_folder(forecast.sparkSession, "monthly-occurrences"))
    fixed = (F.col("planned") * UNIT).cast("long")
    drawn = occurrences.join(past.withColumnRenamed("pmnum", "pm_number"), "pm_number", "left").select(
        "pm_rc", "month", "pm_number", "occurrences",
        F.when(F.col("planned").isNotNull(), F.array(fixed)).otherwise(F.col("hours")).alias("hours"),
        F.when(F.col("planned").isNotNull(), F.array(F.lit(1).cast("long"))).otherwise(F.col("n")).alias("n"),
    )
    sum_of = lambda name: F.aggregate(name, F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x).cast("decimal(38,0)"))
    weighted = F.zip_with("hours", "n", lambda h, n: h.cast("decimal(19,0)") * n.cast("decimal(19,0)"))
    mean = sum_of(weighted).cast("double") / sum_of("n").cast("double") / UNIT
    groups = drawn.groupBy("pm_rc", "month").agg(
        F.sum(mean * F.col("occurrences")).alias("expected_hrs"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")
    )
    sized = groups.select(F.col("pm_rc").alias("_rc"), F.col("month").alias("_month"), "blocks")
    lists = [F.collect_list(c).alias(c) for c in ("pm_number", "occurrences", "hours", "n")]
    totals = F.pandas_udf(_drawn_totals, "array<long>")("month", "pm_number", "occurrences", "hours", "n")
    drawn_range = F.pandas_udf(_range, "array<long>")
    ranges = (
        drawn.join(sized, F.col("pm_rc").eqNullSafe(F.col("_rc")) & (F.col("month") == F.col("_month")))
        .groupBy("_rc", "_month", "month", F.pmod(F.xxhash64("pm_number"), "blocks").alias("block")).agg(*lists)
        .select("_rc", "_month", totals.alias("totals"))
        .groupBy("_rc", "_month").agg(F.collect_list("totals").alias("totals"))
        .select("_rc", "_month", drawn_range("totals").alias("range"))
    )
    hours = lambda i: (F.get("range", F.lit(i)).cast("decimal(30,0)") / UNIT).cast("decimal(38,4)")
    return groups.join(ranges, F.col("pm_rc").eqNullSafe(F.col("_rc")) & (F.col("month") == F.col("_month"))).select(
        "pm_rc", "month", "expected_hrs", hours(0).alias("low_hrs"), hours(1).alias("high_hrs")
    )
