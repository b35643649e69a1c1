"""Forecast labour hours of each craft against the hours its rostered crews have, and when they get done."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pmforge import params
from pmforge.functions.calendar import week_start_monday
from pmforge.plans.forecast import craft_contributions
from pmforge.session import partitions_for
from pmforge.sources.tables import code

HOURS = "decimal(38,4)"


def worker_weeks(crewroster: DataFrame, first_day: dt.date, end: dt.date) -> DataFrame:
    """Hours that each worker's assignments give per craft and week, from the week of ``first_day`` until ``end``.

    An assignment counts in every week whose Monday it covers; without an end
    date it never ends. Rows entered twice count once.
    """
    monday = first_day - dt.timedelta(days=first_day.weekday())
    start = F.to_date("startdate")
    on_or_after = F.date_add(week_start_monday(F.date_add(start, -1)), 7)
    first = F.greatest(on_or_after, F.lit(monday))
    last = F.least(F.coalesce(F.to_date("enddate"), F.lit(end)), F.date_add(F.lit(end), -1))
    weeks = F.when(first <= last, F.sequence(first, last, F.expr("interval 7 days")))
    return crewroster.distinct().select(
        F.explode(weeks).alias("week_start"), code("craft").alias("craft"),
        code("laborcode").alias("worker"), F.coalesce("weeklyhours", F.lit(0)).alias("hours"),
    )


def rostered_hours(crewroster: DataFrame, first_day: dt.date, end: dt.date) -> DataFrame:
    """Workers and hours available per craft and week, from the week of ``first_day`` until ``end``."""
    return worker_weeks(crewroster, first_day, end).groupBy("week_start", "craft").agg(
        F.countDistinct("worker").alias("workers"), F.sum("hours").alias("available")
    )


def _needed_hours() -> Column:
    """Hours of a craft line in one occurrence, exact."""
    needed = F.col("total_qty").cast("decimal(19,4)") * F.coalesce("estdur", F.lit(0).cast("decimal(18,4)"))
    return needed.cast("decimal(28,8)")


def crew_capacity_gap(t: Mapping[str, DataFrame], crewroster: DataFrame, p: params.ForecastParams) -> DataFrame:
    """Demand, available hours and their difference per week and craft, where there is either.

    A positive gap is a shortage. Work and crews without a craft form a group of their own.
    """
    demand = craft_contributions(t, p).select(
        week_start_monday("occurrence_date").alias("week_start"), "craft",
        _needed_hours().alias("demand"), F.lit(0).alias("workers"), F.lit(0).alias("available"),
    )
    rostered = rostered_hours(crewroster, p.as_of, p.horizon_end).select(
        "week_start", "craft", F.lit(0).alias("demand"), "workers", "available"
    )

    def total(name: str) -> Column:
        return F.round(F.coalesce(F.sum(name), F.lit(0)), 4).cast(HOURS)

    sums = demand.union(rostered).groupBy("week_start", "craft").agg(
        total("demand").alias("demand_hours"),
        F.sum("workers").cast("long").alias("workers"),
        total("available").alias("available_hours"),
    )
    return sums.withColumn("gap_hours", (F.col("demand_hours") - F.col("available_hours")).cast(HOURS))


def work_items(t: Mapping[str, DataFrame], p: params.ForecastParams) -> DataFrame:
    """Hours that each craft has to work for each occurrence, where there are any."""
    return (
        craft_contributions(t, p)
        .groupBy("pmnum", "occurrence_date", "craft")
        .agg(F.round(F.sum(_needed_hours()), 4).cast("decimal(28,4)").alias("hours"))
        .where(F.col("hours") > 0)
    )


DAY = ("_name", "_unnamed", "_day")


def _named_craft() -> tuple[Column, Column]:
    """The craft as two keys that are never null."""
    return F.coalesce("craft", F.lit("")).alias("_name"), F.col("craft").isNull().alias("_unnamed")


def _with_day(items: DataFrame) -> DataFrame:
    """Items with the day and craft of their queue. Work without a craft has a queue too; these keys are never null."""
    return items.select("*", *_named_craft(), F.to_date("occurrence_date").alias("_day"))


def _queued_days(queue: DataFrame, rostered: DataFrame) -> DataFrame:
    """Each day's place in the queue of a craft, in hours, and the ``_weeks`` in which its items may come up.

    ``queue`` is from :func:`_with_day`, ``rostered`` from :func:`rostered_hours`. Crews don't
    start an item before the week it is due in, so hours without work lapse. What a craft has done
    by the end of a week is therefore all its hours so far, less the most that lapsed by then: the
    greatest lead of hours over work due at any earlier week's end: ``done``, and ``done_before`` that week.
    """
    so_far = Window.partitionBy("craft").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        queue.groupBy("craft", "_day").agg(F.sum("hours").alias("_hours"))
        .select(
            F.col("craft").alias("_craft"), F.col("_day").alias("_date"),
            F.coalesce(F.sum("_hours").over(so_far), F.lit(0)).alias("_before"), "_hours",
        )
    )
    by_now = Window.partitionBy("craft").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weeks = (
        queue.select("craft", week_start_monday("occurrence_date").alias("week"), "hours", F.lit(0).alias("available"))
        .union(rostered.select("craft", "week_start", F.lit(0), F.greatest("available", F.lit(0))))
        .groupBy("craft", "week").agg(F.sum("hours").alias("due"), F.sum("available").alias("available"))
        .withColumn("_offered", F.sum("available").over(by_now))
        .withColumn("_lead", F.col("_offered") - F.sum("due").over(by_now))
        .withColumn("done", F.col("_offered") - F.greatest(F.lit(0), F.max("_lead").over(by_now)))
        .where(F.col("available") > 0)
        .withColumn("done_before", F.lag("done", 1, 0).over(Window.partitionBy("craft").orderBy("week")))
        .groupBy("craft")
        .agg(F.sort_array(F.collect_list(F.struct("week", "done", "done_before"))).alias("_all_weeks"))
    )
    # The items of a day are finished in few weeks; only these are searched for each item.
    possible = F.filter(
        "_all_weeks", lambda w: (w.done >= F.col("_before")) & (w.done_before < F.col("_before") + F.col("_hours"))
    )
    return days.join(weeks, F.col("_craft").eqNullSafe(F.col("craft")), "left").select(
        F.coalesce("_craft", F.lit("")).alias("_name"), F.col("_craft").isNull().alias("_unnamed"),
        F.col("_date").alias("_day"), "_before", "_hours", possible.alias("_weeks"),
    )


def _hours_in_day(day: tuple[str, ...]) -> Column:
    """Hours of a craft's items of one ``day``, up to and with each of them."""
    in_order = Window.partitionBy(*day).orderBy("occurrence_date", "pmnum")
    return F.sum("hours").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _in_queue(items: DataFrame, rostered: DataFrame) -> DataFrame:
    """Items with their ``place`` in the queue of their craft, in hours, and the ``weeks`` in which it may come up.

    Places are summed by day and then within the day, so no task holds all items of a craft.
    """
    queue = _with_day(items)
    return (
        queue.withColumn("due_week", week_start_monday("occurrence_date")).withColumn("_in_day", _hours_in_day(DAY))
        .join(_queued_days(queue, rostered), list(DAY))
        .select(*items.columns, "due_week", (F.col("_before") + F.col("_in_day")).alias("place"), F.col("_weeks").alias("weeks"))
    )


def finish_weeks(items: DataFrame, rostered: DataFrame) -> DataFrame:
    """In which week each item is finished, if every craft works off its items in order of date.

    That is the first week in which the hours that the craft has done reach the item's place in its queue.
    """
    reached = F.filter("weeks", lambda week: week.done >= F.col("place"))
    return _in_queue(items, rostered).withColumn("finish_week", F.get(reached, F.lit(0)).getField("week")).select(
        "pmnum", "occurrence_date", "craft", F.col("hours").cast(HOURS).alias("hours"), "due_week", "finish_week",
        (F.date_diff("finish_week", "due_week") / 7).cast("int").alias("weeks_late"),
    )


def crew_assignments(items: DataFrame, workers: DataFrame) -> DataFrame:
    """Hours that each worker spends on each item in each week, with ``workers`` from :func:`worker_weeks`.

    Items come in the order of :func:`finish_weeks`, workers by their code; each takes up where the one before
    left off. So both cut the hours of a craft's day in the queue into pieces. Going along the hours once pairs the
    pieces that lie over each other. Workers are first dealt to the days they work on, so items are moved only once.
    """
    partitions = partitions_for(items)
    available = workers.groupBy("week_start", "craft").agg(F.sum("hours").alias("available"))
    worked = _queued_days(_with_day(items), available).select(*DAY, "_before", "_hours", F.explode("_weeks").alias("w")).select(
        F.col("w.week").alias("week_start"), *DAY, "_hours",
        (F.col("w.done_before") - F.col("_before")).alias("_from"), (F.col("w.done") - F.col("_before")).alias("_to"),
    )
    crew = ["week_start", "_name", "_unnamed"]
    by_code = Window.partitionBy(*crew).orderBy("worker").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offered = (
        workers.select("week_start", *_named_craft(), "worker", "hours").repartition(partitions, *crew)
        .groupBy(*crew, "worker").agg(F.greatest(F.sum("hours"), F.lit(0)).alias("hours"))
        .where(F.col("hours") > 0)
        .withColumn("until", F.sum("hours").over(by_code))
        .select(*crew, (F.col("until") - F.col("hours")).alias("since"), "until", "worker")
    )
    # Hours count from the start of the day's items. A shift lasts until the next one; only a week's last has an end.
    start = F.greatest(F.col("_from") + F.col("since"), F.lit(0))
    # The hint keeps Spark from broadcasting the workers' weeks, which it takes for as small as the roster.
    shifts = offered.join(worked.hint("merge"), crew).where(start < F.least(F.col("_from") + F.col("until"), "_to", "_hours")).select(
        F.when(~F.col("_unnamed"), F.col("_name")).alias("craft"), F.col("_day").cast("timestamp_ntz").alias("occurrence_date"),
        "week_start", "worker", start.alias("start"),
        F.when(F.col("_from") + F.col("until") >= F.col("_to"), F.col("_to")).alias("end"),
    )
    # Items and shifts are moved with no more than they need; the day follows from the date.
    day = ("craft", "_day")
    along = Window.partitionBy(*day).orderBy("start")
    piece = lambda name: F.last(F.when(F.col(name).isNotNull(), F.struct(name, "end")), ignorenulls=True).over(
        along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_item = F.col("week_start").isNull()
    return (
        items.select("craft", "occurrence_date", "pmnum", "hours")
        .unionByName(shifts, allowMissingColumns=True)
        .repartition(partitions, "craft", F.to_date("occurrence_date"))
        .withColumn("_day", F.to_date("occurrence_date"))
        .withColumn("_in_day", _hours_in_day(day))
        .select(
            *day, F.when(is_item, F.struct("pmnum", "occurrence_date")).alias("item"),
            F.when(~is_item, F.struct("week_start", "worker")).alias("shift"),
            F.when(is_item, F.col("_in_day") - F.col("hours")).otherwise(F.col("start")).alias("start"),
            F.when(is_item, F.col("_in_day")).otherwise(F.col("end")).alias("end"),
        )
        .select(*day, "start", F.lead("start").over(along).alias("next"), piece("item").alias("i"), piece("shift").alias("s"))
        .where(F.col("i").isNotNull() & F.col("s").isNotNull())
        .select(
            "s.shift.week_start", "craft", "i.item.pmnum", "i.item.occurrence_date", F.col("s.shift.worker").alias("laborcode"),
            (F.least("next", "i.end", "s.end") - F.col("start")).cast(HOURS).alias("hours"),
        )
        .where(F.col("hours") > 0)
    )
