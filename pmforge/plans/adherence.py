"""Which completed order served which due date of a schedule, and which due dates were missed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pmforge import params
from pmforge.functions import date_bound
from pmforge.operators.actuals import completed_work_orders
from pmforge.operators.recurrence import expand
from pmforge.operators.schedules import forecastable_schedules

DAY_MICROS = 86_400_000_000
# What serves a due date: nothing, the order finished at that very moment, the last one before it (or
# another of the same moment, if the due date before took that one), or the first one after it.
MISSED, ON_TIME, LAST_BEFORE, OTHER_BEFORE, FIRST_AFTER = range(5)


def past_due_dates(t: Mapping[str, DataFrame], until: dt.date, since: dt.date = params.ANCHOR) -> DataFrame:
    """Distinct due dates of each forecastable schedule from ``since`` until ``until``.

    One row per schedule with its dates in ascending order in ``due_dates``: at most one for each day.
    """
    sched = forecastable_schedules(t["pm"], t["locations"], t["jobplan"])
    partitions = int(sched.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    due = expand(sched.repartition(partitions, "pmnum"), since, until=until)
    return due.groupBy("pmnum").agg(F.sort_array(F.collect_set("occurrence_date")).alias("due_dates"))


def pair_orders(due: Sequence[int], orders: Sequence[int], first: Sequence[int], last: Sequence[int]) -> list[int]:
    """What serves each due date, so that most are served and the time between them and the finishes is least.

    ``orders``, ``first`` and ``last`` describe the places along the time line: the gap before the first due
    date, that date itself, the gap after it, and so on. They hold how many orders finished there and when
    the first and last did. An order can only serve the due dates next to it, so two due dates compete
    for one order at most: that of a gap with a single one. Ties go to the earlier finish.
    """
    served = 1 << 62  # outweighs any time
    # Best value of all later due dates, if the gap before them has lost no order, or one.
    later = (0, 0)
    chosen = []
    for i in range(len(due) - 1, -1, -1):
        before, after = 2 * i, 2 * i + 2
        values, kinds = [], []
        for taken in (0, 1):
            options = [(later[0], MISSED)]
            if orders[after]:
                options.append((served - (first[after] - due[i]) + later[1], FIRST_AFTER))
            if orders[before] > taken:
                other = taken and first[before] == last[before]
                options.append((served - (due[i] - last[before]) + later[0], OTHER_BEFORE if other else LAST_BEFORE))
            if orders[before + 1]:
                options.append((served + later[0], ON_TIME))
            best = max(value for value, _ in options)
            values.append(best)
            kinds.append(next(kind for value, kind in reversed(options) if value == best))
        later = tuple(values)
        chosen.append(kinds)
    taken, result = 0, []
    for kinds in reversed(chosen):
        result.append(kinds[taken])
        taken = int(result[-1] == FIRST_AFTER)
    return result


def _micros(moment: str | Column) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, moment)


def service_adherence(t: Mapping[str, DataFrame], as_of: dt.date, since: dt.date = params.ANCHOR) -> DataFrame:
    """Every due date before ``as_of`` with the completed order that served it, and how late that was.

    An order can serve a due date if it finished after the one before and before the one after it. Each
    serves one due date at most; as many as possible are served, with the least total delay.

    All that can matter of the orders between two due dates is when the first and the last finished,
    so these are aggregated first, and a schedule is paired on a few numbers for each due date.
    """
    due = past_due_dates(t, as_of, since)
    orders = completed_work_orders(t["workorder"]).where(
        (F.col("actfinish") >= date_bound(since)) & (F.col("actfinish") < date_bound(as_of))
    )
    # Of orders finished at one moment, two can serve at most.
    same_moment = Window.partitionBy("pmnum", "actfinish").orderBy("wonum")
    orders = orders.withColumn("_n", F.row_number().over(same_moment)).where(F.col("_n") <= 2)
    finish = F.col("actfinish")
    earlier = F.size(F.filter("due_dates", lambda d: d < finish))
    order = F.struct(_micros("actfinish").alias("finish"), "wonum", "actfinish")
    places = (
        orders.join(due, "pmnum")
        .select("pmnum", (2 * earlier + F.array_contains("due_dates", finish).cast("int")).alias("place"), order.alias("order"))
        .groupBy("pmnum", "place")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("order").alias("first"),
            F.max("order").alias("other"),
            F.min_by("order", F.struct(-F.col("order.finish"), F.col("order.wonum"))).alias("last"),
        )
        .groupBy("pmnum")
        .agg(F.map_from_entries(F.collect_list(F.struct("place", F.struct("n", "first", "other", "last")))).alias("_places"))
    )

    @F.pandas_udf("array<int>")
    def paired(due: pd.Series, orders: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([pair_orders(*(a.tolist() for a in row)) for row in zip(due, orders, first, last)])

    along = F.transform(F.sequence(F.lit(0), 2 * F.size("due_dates")), lambda i: F.try_element_at("_places", i))
    number = lambda field: F.transform("_along", lambda place: F.coalesce(field(place), F.lit(0)).cast("long"))
    choices = paired(
        F.transform("due_dates", _micros), number(lambda p: p.n), number(lambda p: p.first.finish),
        number(lambda p: p.last.finish),
    )
    rows = (
        due.join(places, "pmnum", "left")
        .withColumn("_along", along)
        .withColumn("_choices", choices)
        .select("pmnum", "_along", "_choices", F.posexplode("due_dates").alias("_i", "due_date"))
    )
    kind = F.get("_choices", F.col("_i"))
    place = lambda offset: F.get("_along", 2 * F.col("_i") + offset)
    serving = (
        F.when(kind == ON_TIME, place(1).getField("first"))
        .when(kind == LAST_BEFORE, place(0).getField("last"))
        .when(kind == OTHER_BEFORE, place(0).getField("other"))
        .when(kind == FIRST_AFTER, place(2).getField("first"))
    )
    return rows.withColumn("_order", serving).select(
        "pmnum", "due_date", F.col("_order.wonum").alias("wonum"), F.col("_order.actfinish").alias("actfinish"),
        ((F.col("_order.finish") - _micros("due_date")) / DAY_MICROS).alias("days_late"),
    )
