"""Expanding recurring schedules into dated occurrences.

A schedule is due at ``nextdate`` and then every ``frequency`` units, with an
occurrence counter that grows by one per period. The forecast counts periods
from a fixed anchor: it first moves each schedule to its first occurrence on
or after the anchor's day, week, month or year (the *anchor offset*), then
generates occurrences from there up to the horizon, and finally keeps those
between the run date and the horizon.

The two moves are separate on purpose. A month-end due date that is clamped
in the first move (31 August back to 28 February) keeps the smaller day for
every later occurrence, so the anchor affects the dates.

Row generation is a per-row ``explode(sequence(lo, hi))``: no join against a
numbers table, no nested-loop plan. Candidates before the run date are
skipped arithmetically (they would be dropped anyway), and each schedule's
occurrences are generated in the partition that holds the schedule, so the
expansion adds no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmforge import params
from pmforge.functions import (
    KNOWN_UNITS,
    add_periods,
    boundary_diff,
    ceil_div,
    date_bound,
    weekday_enabled,
)
from pmforge.sources.tables import WEEKDAYS


def _calendar_rows(pm: DataFrame) -> DataFrame:
    return pm.where(
        F.col("nextdate").isNotNull()
        & (F.col("frequency") > 0)
        & F.col("frequnit").isin(*KNOWN_UNITS)
    )


def offset_column(anchor: dt.date) -> Column:
    """Signed periods from ``nextdate`` to the first occurrence in the anchor's period."""
    return ceil_div(
        boundary_diff(F.col("frequnit"), F.col("nextdate"), date_bound(anchor)),
        F.col("frequency"),
    )


def with_rebase(df: DataFrame, anchor: dt.date) -> DataFrame:
    """Adds ``offset``, ``first_date`` and ``base_counter`` to schedule rows."""
    return (
        df.withColumn("offset", offset_column(anchor))
        .withColumn(
            "first_date",
            add_periods(F.col("frequnit"), F.col("frequency") * F.col("offset"), F.col("nextdate")),
        )
        .withColumn("base_counter", F.col("pmcounter") + F.col("offset"))
    )


def n_max_column(horizon_end: dt.date) -> Column:
    """Occurrences generated from ``first_date`` up to the horizon (may be <= 0)."""
    return ceil_div(
        boundary_diff(F.col("frequnit"), F.col("first_date"), date_bound(horizon_end)),
        F.col("frequency"),
    )


def anchor_offset(pm: DataFrame, anchor: dt.date = params.ANCHOR) -> DataFrame:
    """Periods from each schedule's next due date to the anchor's period."""
    return _calendar_rows(pm).select(
        "pmnum", "frequnit", "frequency", "nextdate", offset_column(anchor).alias("offset")
    )


def rebase_schedule(pm: DataFrame, anchor: dt.date = params.ANCHOR) -> DataFrame:
    """First occurrence date and counter of each schedule in the anchor's period."""
    return with_rebase(_calendar_rows(pm), anchor).select(
        "pmnum", "frequnit", "frequency", "nextdate", "offset", "first_date",
        F.col("base_counter").cast("int").alias("base_counter"),
    )


def occurrence_count(
    pm: DataFrame, anchor: dt.date = params.ANCHOR, horizon_end: dt.date = params.HORIZON_END
) -> DataFrame:
    """Number of occurrences each rebased schedule generates before the horizon."""
    return with_rebase(_calendar_rows(pm), anchor).select(
        "pmnum", "frequnit", "frequency", "first_date", n_max_column(horizon_end).alias("n_max")
    )


def expand(
    schedules: DataFrame,
    as_of: dt.date,
    anchor: dt.date = params.ANCHOR,
    horizon_end: dt.date = params.HORIZON_END,
    until: dt.date | None = None,
) -> DataFrame:
    """Occurrences of schedule rows between ``as_of`` and the horizon.

    ``schedules`` carries the scheduling columns (``frequency``, ``frequnit``,
    ``nextdate``, ``pmcounter``, ``firstdate`` and the weekday flags) and any
    other per-schedule columns, which are kept on every occurrence. Adds
    ``counter`` and ``occurrence_date``; drops nothing else.

    Candidate ``n`` lies at ``frequency * (n - 1)`` units after ``first_date``.
    Its calendar index is ``index(first_date) + frequency * (n - 1)``, so no
    candidate below ``floor(diff(first_date, as_of) / frequency)`` can reach
    the run date, and generation starts there instead of at 1. With
    ``until``, occurrences on or after that date are not wanted, and
    generation also stops at the last candidate that can fall before it.
    """
    run = date_bound(as_of)
    horizon = date_bound(horizon_end)
    f = F.col("frequency")
    unit = F.col("frequnit")
    rebased = with_rebase(
        schedules.where(F.col("nextdate").isNotNull() & (f > 0) & unit.isin(*KNOWN_UNITS)),
        anchor,
    ).where(F.col("first_date").isNotNull())
    n_hi = n_max_column(horizon_end)
    if until is not None:
        last = F.floor(
            F.try_divide(boundary_diff(unit, F.col("first_date"), date_bound(until)), f)
        ).cast("int")
        n_hi = F.least(n_hi, last + 1)
    n_lo = F.greatest(
        F.lit(1), F.floor(F.try_divide(boundary_diff(unit, F.col("first_date"), run), f)).cast("int")
    )
    generated = rebased.withColumn("_n_lo", n_lo).withColumn("_n_hi", n_hi).withColumn(
        "_n",
        F.explode(
            F.when(
                F.col("_n_hi") >= F.col("_n_lo"), F.sequence(F.col("_n_lo"), F.col("_n_hi"))
            )
        ),
    )
    # Exploding the date as an array of one has it worked out once. As a plain column, every use of it below
    # would repeat the calendar arithmetic.
    dated = generated.withColumn(
        "occurrence_date",
        F.explode(F.array(add_periods(unit, f * (F.col("_n") - 1), F.col("first_date")))),
    ).withColumn("counter", (F.col("base_counter") + F.col("_n")).cast("int"))
    d = F.col("occurrence_date")
    end = horizon if until is None else F.least(horizon, date_bound(until))
    kept = dated.where(
        (d >= run)
        & (d < end)
        & (F.col("firstdate").isNull() | (d >= F.col("firstdate")))
        & ((unit != "DAYS") | weekday_enabled(d, list(WEEKDAYS)))
    )
    return kept.drop("_n_lo", "_n_hi", "_n", "offset", "first_date", "base_counter")


def expand_occurrences(
    schedules: DataFrame,
    as_of: dt.date,
    anchor: dt.date = params.ANCHOR,
    horizon_end: dt.date = params.HORIZON_END,
) -> DataFrame:
    """Dated occurrences of forecastable schedule rows, one per kept candidate."""
    return expand(schedules, as_of, anchor, horizon_end).select(
        "pmnum", "counter", "occurrence_date", F.col("jpnum").alias("default_jp"), "estdur"
    )
