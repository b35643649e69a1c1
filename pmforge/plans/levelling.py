"""Workload levelling: move occurrences within their slack to flatten weekly craft demand.

Every forecast occurrence may move by at most its slack: a quarter of its
period, never more than a week. It may land in the week before or after its
own, but never before the run date or the schedule's first allowed date, nor
on or after the horizon. It keeps its weekday if the slack allows a whole week,
and otherwise lands on the nearest Friday before or Monday after. Schedules
counted in days stay where they are, as their weekday flags fix their dates.
Each occurrence is levelled on its lead craft, the craft carrying most of its
hours; one without crafts never moves.

Only totals are needed to decide how much moves: the hours of each craft and
week, and how many of them could go back or ahead. That is one short series per
craft, as long as the horizon has weeks. Hours flow between neighbouring weeks
of the series until no flow lowers the sum of squares any more. The result, a
share of movable hours per week and direction, is joined to the occurrences
once; a hash of each decides whether it belongs to the share that moves. As
whole occurrences only come close to the wanted hours, a craft whose sum of
squares did not fall keeps its original dates.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmforge.functions.calendar import date_bound, week_start_monday
from pmforge.session import scratch_folder
from pmforge.sources.sinks import write_table

MAX_SLACK_DAYS = 7
PERIOD_DAYS = {"WEEKS": 7, "MONTHS": 30, "YEARS": 365}
# Flows are settled once none changes by more than this share of a week's mean hours.
SETTLED = 1e-4
_OCCURRENCE = ("pmnum", "counter", "occurrence_date", "firstdate", "slack_days")


def slack_days(frequency: str = "frequency", frequnit: str = "frequnit") -> Column:
    """Days an occurrence may move: a quarter of its period, at most a week; 0 if unknown or in days."""
    unit_days = F.coalesce(*[F.when(F.col(frequnit) == unit, days) for unit, days in PERIOD_DAYS.items()])
    quarter = F.floor(F.col(frequency).cast("bigint") * unit_days / 4)
    return F.greatest(F.lit(0), F.least(F.coalesce(quarter, F.lit(0)), F.lit(MAX_SLACK_DAYS))).cast("int")


def lead_craft_items(contributions: DataFrame) -> DataFrame:
    """One row per occurrence with its lead craft and that craft's hours.

    ``contributions`` has a row per occurrence and craft line, with ``craft``
    and ``hours``; an occurrence without crafts has one row with nulls. Ties
    between crafts go to the craft that sorts first.
    """
    hours = F.sum(F.coalesce("hours", F.lit(0.0))).cast("double")
    per = contributions.groupBy(*_OCCURRENCE, "craft").agg(hours.alias("hours"))
    lead = F.min_by(F.struct("craft", "hours"), F.struct(F.col("craft").isNull(), F.negative("hours"), "craft"))
    return per.groupBy(*_OCCURRENCE).agg(lead.alias("_l")).select(*_OCCURRENCE, "_l.craft", "_l.hours")


def _with_direction(items: DataFrame, as_of: dt.date, horizon_end: dt.date) -> DataFrame:
    """Add ``week`` and ``shift``, the one move that an occurrence may make (0: none).

    Where both directions are open, a hash picks one.
    """
    weekday = F.weekday("occurrence_date")  # Monday is 0
    whole_week = F.col("slack_days") >= 7
    back = F.when(whole_week, -7).otherwise(-(weekday + 3))
    ahead = F.when(whole_week, 7).otherwise(7 - weekday)

    def possible(shift: Column) -> Column:
        day = F.timestamp_add("DAY", shift, F.col("occurrence_date"))
        inside = (day >= date_bound(as_of)) & (day < date_bound(horizon_end))
        started = F.col("firstdate").isNull() | (day >= F.col("firstdate"))
        return inside & started & (F.abs(shift) <= F.col("slack_days"))

    heads = F.pmod(F.xxhash64(F.lit("direction"), "pmnum", "counter"), F.lit(2)) == 0
    shift = (
        F.when(F.col("craft").isNull() | (F.col("hours") <= 0), 0)
        .when(possible(back) & (heads | ~possible(ahead)), back)
        .when(possible(ahead), ahead)
        .otherwise(0)
    )
    return items.withColumns({"week": week_start_monday("occurrence_date"), "shift": shift.cast("int")})


def settle_flows(hours: np.ndarray, back: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Hours to carry from each week to the next (negative: the other way) so that squares are least.

    ``back`` and ``ahead`` are the hours of each week that may leave it either
    way. Evening out two neighbours as far as these allow never raises the sum
    of squares, which is convex, so the flows settle at its minimum.
    """
    flow = np.zeros(len(hours) - 1)
    level = hours.astype(float)
    while True:
        largest = 0.0
        for first in (0, 1):  # every other pair, so that pairs don't interfere
            left = slice(first, len(level) - 1, 2)
            right = slice(first + 1, len(level), 2)
            wanted = flow[first::2] + (level[left] - level[right]) / 2
            change = np.clip(wanted, -back[right], ahead[left]) - flow[first::2]
            flow[first::2] += change
            level[left] -= change
            level[right] += change
            largest = max(largest, np.abs(change).max(initial=0.0))
        if largest <= SETTLED * hours.mean():
            return flow


def _moving_shares(weeks: pd.DataFrame) -> pd.DataFrame:
    """Shares of the movable hours of one craft's weeks that go back and ahead."""
    by_week = weeks.assign(week=pd.to_datetime(weeks["week"])).set_index("week").sort_index()
    every = pd.date_range(by_week.index[0] - pd.Timedelta(weeks=1), by_week.index[-1] + pd.Timedelta(weeks=1), freq="7D")
    by_week = by_week[["hours", "back", "ahead"]].reindex(every, fill_value=0.0)
    back, ahead = by_week["back"].to_numpy(), by_week["ahead"].to_numpy()
    flow = settle_flows(by_week["hours"].to_numpy(), back, ahead)
    gone_back, gone_ahead = np.append(0, np.maximum(-flow, 0)), np.append(np.maximum(flow, 0), 0)
    return pd.DataFrame({
        "craft": weeks["craft"].iloc[0],
        "week": every.date,
        "share_back": gone_back / np.maximum(back, 1e-9),
        "share_ahead": gone_ahead / np.maximum(ahead, 1e-9),
    })


def level_workload(items: DataFrame, as_of: dt.date, horizon_end: dt.date) -> DataFrame:
    """Levelled dates of the occurrences in ``items`` (see :func:`lead_craft_items`).

    Returns one row per occurrence: ``pmnum``, ``counter``, ``craft``,
    ``hours``, ``occurrence_date``, ``levelled_date``, ``shift_days`` and
    ``slack_days``. The same items always give the same dates.
    """
    spark = items.sparkSession
    placed = write_table(_with_direction(items, as_of, horizon_end), scratch_folder(spark, "occurrences-to-level"))
    hours_if = lambda condition: F.sum(F.when(condition, F.col("hours")).otherwise(0.0))
    weeks = placed.where(F.col("craft").isNotNull()).groupBy("craft", "week").agg(
        F.sum("hours").alias("hours"),
        hours_if(F.col("shift") < 0).alias("back"),
        hours_if(F.col("shift") > 0).alias("ahead"),
    )
    shares = weeks.groupBy("craft").applyInPandas(
        _moving_shares, "craft string, week date, share_back double, share_ahead double"
    )
    # Written out, so that Spark knows how small the table is.
    shares = write_table(shares, scratch_folder(spark, "levelling-shares"))
    draw = F.pmod(F.xxhash64(F.lit("share"), "pmnum", "counter"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("shift") < 0, F.col("share_back")).otherwise(F.col("share_ahead"))
    moved = placed.join(shares, ["craft", "week"], "left").withColumn(
        "shift", F.when(draw < share, F.col("shift")).otherwise(0)
    )
    new_week = F.date_add("week", 7 * F.signum("shift").cast("int"))
    both = F.explode(F.array(
        F.struct(F.col("week"), F.col("hours").alias("before"), F.lit(0.0).alias("after")),
        F.struct(new_week.alias("week"), F.lit(0.0).alias("before"), F.col("hours").alias("after")),
    )).alias("at")
    squares = lambda column: F.sum(F.col(column) * F.col(column))
    better = (
        moved.select("craft", both)
        .groupBy("craft", "at.week").agg(F.sum("at.before").alias("before"), F.sum("at.after").alias("after"))
        .groupBy("craft").agg((squares("after") < squares("before")).alias("better"))
    )
    better = write_table(better, scratch_folder(spark, "levelled-crafts"))
    shift = F.when(F.col("better"), F.col("shift")).otherwise(0).cast("int")
    return moved.join(better, "craft", "left").select(
        "pmnum", "counter", "craft", "hours", "occurrence_date",
        F.timestamp_add("DAY", shift, F.col("occurrence_date")).alias("levelled_date"),
        shift.alias("shift_days"),
        "slack_days",
    )
