"""Integrity checks on the maintenance inputs, counted before the reports run.

Each table is scanned once: the lookups a check needs (known locations,
plans, schedules, work orders) are reduced to distinct keys and left-joined
as flags, and every check of the table becomes one conditional count in a
single aggregation. Checks for repeated rows group the table by all its
columns, with partial aggregation before the shuffle. The counts are then
turned into one row per (table, check).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmforge import params
from pmforge.functions.numeric import HOUR_COLUMNS
from pmforge.sources.tables import code

UNITS = ("DAYS", "WEEKS", "MONTHS", "YEARS")
LATE_MICROS = params.LATE_ENTRY_SECONDS * 1_000_000


def _flag_known(df: DataFrame, key: Column, keys: DataFrame, flag: str) -> DataFrame:
    """Left-join distinct ``keys`` (one column) onto ``df`` as boolean ``flag``."""
    k = keys.distinct().withColumnRenamed(keys.columns[0], f"_{flag}_key").withColumn(flag, F.lit(True))
    return df.join(k, key == F.col(f"_{flag}_key"), "left").drop(f"_{flag}_key")


def _counts(table: str, df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """One row per check of ``table`` with the number of rows failing it."""
    agg = df.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {pairs}) as (check, failing)"),
    )


def _repeats(df: DataFrame) -> DataFrame:
    """Rows beyond the first of identical rows, as a one-row count."""
    return df.groupBy(*df.columns).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("failing")
    )


def input_validation_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows failing each integrity check, from the raw tables as stored."""
    pm, loc, jp = raw["pm"], raw["locations"], raw["jobplan"]
    jl, seq, wo, lt = raw["joblabor"], raw["pmsequence"], raw["workorder"], raw["labtrans"]

    pm_k = pm.select(
        code("pmnum").alias("pmnum"), code("location").alias("location"),
        code("jpnum").alias("jpnum"), code("parent").alias("parent"),
        "frequency", code("frequnit").alias("frequnit"), "nextdate",
    )
    pm_k = _flag_known(pm_k, F.col("location"), loc.select(code("location")), "_loc")
    pm_k = _flag_known(pm_k, F.col("jpnum"), jp.select(code("jpnum")), "_jp")
    pm_k = _flag_known(pm_k, F.col("parent"), pm.select(code("pmnum")), "_par")
    pm_counts = _counts("pm", pm_k, {
        "unknown_location": F.col("location").isNotNull() & F.col("_loc").isNull(),
        "unknown_plan": F.col("jpnum").isNotNull() & F.col("_jp").isNull(),
        "unknown_parent": F.col("parent").isNotNull() & F.col("_par").isNull(),
        "bad_frequency": F.col("frequency").isNull() | (F.col("frequency") <= 0),
        "unknown_unit": F.col("frequnit").isNull() | ~F.col("frequnit").isin(*UNITS),
        "no_nextdate": F.col("nextdate").isNull(),
    })

    jl_k = _flag_known(jl.select("jobplanid"), F.col("jobplanid"), jp.select("jobplanid"), "_rev")
    jl_counts = _counts("joblabor", jl_k, {"unknown_revision": F.col("_rev").isNull()})

    seq_counts = _counts("pmsequence", seq, {
        "bad_interval": F.col("interval").isNull() | (F.col("interval") <= 0),
    }).unionByName(
        _repeats(seq).select(F.lit("pmsequence").alias("table_name"),
                             F.lit("repeated_rule").alias("check"), "failing")
    )

    wo_k = _flag_known(wo.select(code("pmnum").alias("pmnum")), F.col("pmnum"),
                       pm.select(code("pmnum")), "_pm")
    wo_counts = _counts("workorder", wo_k, {
        "unknown_schedule": F.col("pmnum").isNotNull() & F.col("_pm").isNull(),
    })

    # One row per work order before the join, as a standing order can hold much of the bookings.
    booked = lt.where(F.col("refwo").isNotNull()).groupBy(code("refwo").alias("refwo")).agg(F.count("*").alias("n"))
    unknown = booked.join(wo.select(code("wonum").alias("refwo")), "refwo", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("failing")
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("transdate"), F.col("enterdate"))
    any_null_hours = F.lit(False)
    for c in HOUR_COLUMNS:
        any_null_hours = any_null_hours | F.col(c).isNull()
    lt_counts = _counts("labtrans", lt, {
        "null_refwo": F.col("refwo").isNull(),
        "null_hours": any_null_hours,
        "negative_hours": F.col("regularhrs") < 0,
        "late_entry": delay > LATE_MICROS,
    }).unionByName(
        _repeats(lt.select("labtransid")).select(F.lit("labtrans").alias("table_name"),
                                                 F.lit("repeated_row").alias("check"), "failing")
    ).unionByName(
        unknown.select(F.lit("labtrans").alias("table_name"),
                       F.lit("unknown_work_order").alias("check"), "failing")
    )

    report = pm_counts.unionByName(jl_counts).unionByName(seq_counts)
    report = report.unionByName(wo_counts).unionByName(lt_counts)
    return report.select("table_name", "check", F.col("failing").cast("bigint").alias("failing"))
