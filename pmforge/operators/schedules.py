"""Schedule and location filters, plan eligibility, labels and yearly rates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmforge import params
from pmforge.functions import (
    KNOWN_UNITS,
    add_periods,
    boundary_diff,
    date_bound,
    lenient_label,
    short_description,
    strict_label,
)
from pmforge.sources.tables import WEEKDAYS, code

SCHEDULING_COLUMNS = (
    "pmnum", "jpnum", "pmcounter", "frequency", "frequnit", "nextdate",
    "firstdate", "estdur", *WEEKDAYS,
)

# Yearly rate of a daily schedule per enabled weekday: 365 / 7 to six places.
DAILY_RATE_PER_WEEKDAY = 52.142857


def in_service_locations(
    locations: DataFrame, excluded: Sequence[str] = params.EXCLUDED_LOCATIONS
) -> DataFrame:
    """Locations that may carry forecast work.

    Drops the excluded sites and every location whose status is NULL or one of
    the out-of-service statuses (planned, removed, sold).
    """
    return locations.where(
        ~F.col("location").isin(*excluded)
        & F.col("status").isNotNull()
        & ~F.col("status").isin(*params.OUT_OF_SERVICE_STATUSES)
    ).select("location", "description", "status", "address2")


def plan_revision_stats(jobplan: DataFrame) -> DataFrame:
    """One row per plan: revision counts by state (all, active, NULL status)."""
    return jobplan.groupBy("jpnum").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count(F.when(F.col("status") == "ACTIVE", 1)).alias("active_revisions"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("null_revisions"),
    )


def forecastable_schedules(
    pm: DataFrame,
    locations: DataFrame,
    jobplan: DataFrame,
    horizon_end: dt.date = params.HORIZON_END,
    excluded_locations: Sequence[str] = params.EXCLUDED_LOCATIONS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Schedules eligible for forecasting, once per qualifying plan revision.

    A schedule qualifies when it is active (or a draft with a start date), is
    preventive or operational work, has a next due date and a positive
    frequency, may start before the horizon's last day, and sits at an
    in-service location. Its default plan then decides how often it appears:
    once per revision whose status is ACTIVE or NULL, once when the plan is
    NULL or unknown, and never when every revision has another status.

    The plan side is reduced to one row per plan before the join, so the join
    has a unique build side whatever the skew of plans across schedules.
    ``extra_columns`` names further pm columns to carry along; the location's
    description is available as ``location_description``.
    """
    last_start = horizon_end - dt.timedelta(days=1)
    s = pm.where(
        F.col("status").isin("ACTIVE", "DRAFT")
        & F.col("worktype").isin("PM", "OP")
        & F.col("nextdate").isNotNull()
        & (F.col("frequency") > 0)
        & ((F.col("status") == "ACTIVE") | F.col("firstdate").isNotNull())
        & (F.col("firstdate").isNull() | (F.col("firstdate") <= date_bound(last_start)))
    ).select(*dict.fromkeys([*SCHEDULING_COLUMNS, "location", *extra_columns]))

    sites = in_service_locations(locations, excluded_locations).select(
        "location", F.col("description").alias("location_description")
    )
    plans = jobplan.groupBy("jpnum").agg(
        F.count(F.lit(1)).alias("_revisions"),
        F.count(F.when(F.col("status").isNull() | (F.col("status") == "ACTIVE"), 1)).alias(
            "_qualifying"
        ),
    )
    copies = F.when(F.col("_revisions").isNull(), F.lit(1)).otherwise(F.col("_qualifying"))
    keep = [*SCHEDULING_COLUMNS, *extra_columns]
    if extra_columns:
        keep.append("location_description")
    return (
        s.join(sites, "location")
        .join(plans, "jpnum", "left")
        .withColumn("_copies", copies.cast("int"))
        .where(F.col("_copies") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*dict.fromkeys(keep))
    )


def top_level_schedules(
    pm: DataFrame, workgroups: Sequence[str] = params.REGISTER_WORKGROUPS
) -> DataFrame:
    """Active schedules without a parent in the given work groups."""
    return pm.where(
        F.col("parent").isNull()
        & (F.col("status") == "ACTIVE")
        & F.col("workgroup").isin(*workgroups)
    )


def enabled_weekdays() -> F.Column:
    """Number of weekday flags equal to 1 (NULL counts as off)."""
    total = F.lit(0)
    for d in WEEKDAYS:
        total = total + F.when(F.col(d) == 1, 1).otherwise(0)
    return total


def per_year() -> F.Column:
    """Approximate occurrences per year by the register's fixed rule.

    A week is 7 days, a month 30 and a year 365. Daily schedules count their
    enabled weekdays times 52.142857, whatever their frequency. Any other unit
    reports the frequency itself. Rounded to six places.
    """
    f = F.col("frequency")
    unit = F.col("frequnit")
    rate = (
        F.when(unit == "WEEKS", F.try_divide(F.lit(365.0), f * 7.0))
        .when(unit == "MONTHS", F.try_divide(F.lit(365.0), f * 30.0))
        .when(unit == "YEARS", F.try_divide(F.lit(365.0), f * 365.0))
        .when(unit == "DAYS", enabled_weekdays() * F.lit(DAILY_RATE_PER_WEEKDAY))
        .otherwise(f.cast("double"))
    )
    return F.round(rate, 6)


def annualised_frequency(pm: DataFrame) -> DataFrame:
    """Yearly rate of every schedule, with its count of enabled weekdays."""
    return pm.select(
        "pmnum",
        "frequency",
        "frequnit",
        enabled_weekdays().alias("enabled_weekdays"),
        per_year().alias("per_year"),
    )


def schedule_labels(pm: DataFrame) -> DataFrame:
    """Strict and lenient frequency labels and the short name of each schedule."""
    return pm.select(
        "pmnum",
        strict_label("frequency", "frequnit").alias("strict_label"),
        lenient_label("frequency", "frequnit").alias("lenient_label"),
        short_description("description").alias("short_description"),
    )


def plan_eligibility(pm: DataFrame, jobplan: DataFrame) -> DataFrame:
    """Why each schedule's default plan lets it into the forecast, or not."""
    stats = plan_revision_stats(jobplan)
    joined = pm.select("pmnum", "jpnum").join(stats, "jpnum", "left")
    revisions = F.coalesce(F.col("revisions"), F.lit(0))
    active = F.coalesce(F.col("active_revisions"), F.lit(0))
    nulls = F.coalesce(F.col("null_revisions"), F.lit(0))
    state = (
        F.when(F.col("jpnum").isNull(), "NO_PLAN")
        .when(revisions == 0, "UNKNOWN_PLAN")
        .when(active > 0, "ACTIVE")
        .when(nulls > 0, "NULL_STATUS")
        .otherwise("INACTIVE_ONLY")
    )
    return joined.select(
        "pmnum",
        "jpnum",
        state.alias("plan_state"),
        revisions.cast("bigint").alias("revisions"),
        active.cast("bigint").alias("active_revisions"),
        nulls.cast("bigint").alias("null_revisions"),
    )


def overdue_schedules(pm: DataFrame, as_of: dt.date) -> DataFrame:
    """Active schedules whose next due date is already past on the run date.

    ``periods_missed`` counts the due dates after ``nextdate`` that also fell
    before the run date. It is found in closed form: ``k`` periods move the
    calendar index by exactly ``k * frequency``, so only the last candidate
    needs a date comparison.
    """
    run = date_bound(as_of)
    f = F.col("frequency")
    unit = F.col("frequnit")
    k_hi = F.floor(F.try_divide(boundary_diff(unit, F.col("nextdate"), run), f)).cast("int")
    last = add_periods(unit, k_hi * f, F.col("nextdate"))
    missed = F.greatest(F.lit(0), k_hi - F.when(last >= run, 1).otherwise(0))
    known = unit.isin(*KNOWN_UNITS) & (f > 0)
    return pm.where(
        (F.col("status") == "ACTIVE")
        & F.col("nextdate").isNotNull()
        & (F.to_date("nextdate") < F.lit(as_of))
    ).select(
        "pmnum",
        "workgroup",
        "nextdate",
        F.datediff(F.lit(as_of), F.to_date("nextdate")).alias("days_overdue"),
        F.when(known, missed).cast("int").alias("periods_missed"),
    )


def schedules_at_unknown_locations(pm_raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Schedules whose location is NULL or names no location row.

    ``pm_raw`` keeps its codes as stored (the report shows them that way);
    ``locations`` has canonical codes.
    """
    keyed = pm_raw.withColumn("_loc", code("location"))
    known = locations.select(F.col("location").alias("_loc")).distinct()
    missing = keyed.join(known, "_loc", "left_anti")
    return missing.select(
        code("pmnum").alias("pmnum"), "location", code("status").alias("status")
    )


def workgroup_annual_load(pm: DataFrame) -> DataFrame:
    """Nominal yearly occurrences and hours per work group of top-level schedules."""
    rated = pm.where(F.col("parent").isNull() & (F.col("status") == "ACTIVE")).select(
        "workgroup", "estdur", per_year().alias("per_year")
    )
    return rated.groupBy("workgroup").agg(
        F.count(F.lit(1)).alias("schedules"),
        F.sum("per_year").cast("double").alias("occurrences_per_year"),
        F.sum(F.col("per_year") * F.col("estdur").cast("double")).cast("double").alias(
            "hours_per_year"
        ),
    )
