"""Sequence rules: "every Nth occurrence uses this job plan".

A rule fires on an occurrence when its interval divides the occurrence
counter. The largest firing interval wins; all rules with that interval
apply (repeated rules repeat the occurrence), and a winning rule without a
plan falls back to the schedule's default plan, not to the runner-up.

Rules are small per schedule, so they are grouped once into an array per
schedule and joined to the *schedules* before their occurrences are
generated. Each occurrence then finds its winner with array functions on
its own row: the large occurrence table is never shuffled or self-joined.
Repeated rules are grouped under one interval entry, so the array holds one
entry per distinct interval of the schedule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmforge.functions import divides

RULES = "_rules"
LINES = "_lines"


def usable_rules(pmsequence: DataFrame) -> DataFrame:
    """Rules that can fire: a non-NULL, non-zero interval."""
    return pmsequence.where(F.col("interval").isNotNull() & (F.col("interval") != 0))


def schedule_rules(pmsequence: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """One row per schedule: its rules as ``array<struct<interval, plans>>``.

    ``plans`` lists the plan of every rule row with that interval, repeats
    and NULL plans included (wrapped in a struct so NULL survives). With
    ``lines``, one row per ``jpnum``, each plan carries its ``_lines``.
    """
    rules, plan = usable_rules(pmsequence), ["jpnum"]
    if lines is not None:
        rules, plan = rules.join(lines, "jpnum", "left"), ["jpnum", LINES]
    per_interval = rules.groupBy("pmnum", "interval").agg(F.collect_list(F.struct(*plan)).alias("plans"))
    return per_interval.groupBy("pmnum").agg(
        F.collect_list(F.struct("interval", "plans")).alias(RULES)
    )


def attach_rules(df: DataFrame, pmsequence: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Adds the schedule's rule array (NULL when it has none) to each row.

    With ``lines``, those of the schedule's ``default_jp`` are added too.
    """
    if lines is not None:
        df = df.join(lines.withColumnRenamed("jpnum", "default_jp"), "default_jp", "left")
    return df.join(schedule_rules(pmsequence, lines), "pmnum", "left")


def firing_rules(counter: Column) -> Column:
    """The rule entries whose interval divides ``counter``."""
    return F.filter(F.col(RULES), lambda r: divides(counter, r["interval"]))


def best_interval(counter: Column) -> Column:
    """Largest interval that divides ``counter``; NULL when none does."""
    return F.array_max(F.transform(firing_rules(counter), lambda r: r["interval"]))


def with_effective_plan(occ: DataFrame) -> DataFrame:
    """Adds ``sequence_interval`` and ``effective_jp`` to occurrences.

    ``occ`` has ``counter``, ``default_jp`` and the rule array. Occurrences
    whose winning interval has several rule rows are repeated once per row.
    If the rules were attached with plan lines, ``_lines`` are those of the
    effective plan.
    """
    best = occ.withColumn("sequence_interval", best_interval(F.col("counter")))
    winners = F.try_element_at(
        F.filter(F.col(RULES), lambda r: r["interval"] == F.col("sequence_interval")), F.lit(1)
    )["plans"]
    planned = best.withColumn("_plan", F.explode_outer(winners))
    if LINES in occ.columns:
        own = F.col("_plan.jpnum").isNotNull()
        planned = planned.withColumn(LINES, F.when(own, F.col(f"_plan.{LINES}")).otherwise(F.col(LINES)))
    return planned.withColumn("effective_jp", F.coalesce(F.col("_plan.jpnum"), F.col("default_jp"))).drop("_plan", RULES)


def sequence_rule_matches(occ_keys: DataFrame) -> DataFrame:
    """Every rule row that fires on each ``(pmnum, counter)`` with the rule array."""
    fired = occ_keys.withColumn("_rule", F.explode(firing_rules(F.col("counter"))))
    return fired.select(
        "pmnum",
        "counter",
        F.col("_rule.interval").alias("interval"),
        F.explode(F.col("_rule.plans")).alias("_plan"),
    ).select("pmnum", "counter", "interval", F.col("_plan.jpnum").alias("rule_jp"))


def sequence_rule_conflicts(pmsequence: DataFrame) -> DataFrame:
    """Schedules whose rules are repeated, unusable, plan-less or ambiguous."""
    per_rule = pmsequence.groupBy("pmnum", "interval", "jpnum").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_interval = per_rule.groupBy("pmnum", "interval").agg(
        F.count(F.lit(1)).alias("_plans"),
        F.sum("_n").alias("_rows"),
        F.sum(F.col("_n") - 1).alias("_repeated"),
        F.sum(F.when(F.col("jpnum").isNull(), F.col("_n")).otherwise(0)).alias("_no_plan"),
    )
    unusable = F.col("interval").isNull() | (F.col("interval") <= 0)
    out = per_interval.groupBy("pmnum").agg(
        F.sum("_rows").cast("bigint").alias("rules"),
        F.sum("_repeated").cast("bigint").alias("repeated"),
        F.sum(F.when(unusable, F.col("_rows")).otherwise(0)).cast("bigint").alias("unusable"),
        F.sum("_no_plan").cast("bigint").alias("no_plan"),
        F.count(F.when(F.col("_plans") >= 2, 1)).cast("bigint").alias("ambiguous_intervals"),
    )
    return out.where(
        (F.col("repeated") > 0)
        | (F.col("unusable") > 0)
        | (F.col("no_plan") > 0)
        | (F.col("ambiguous_intervals") > 0)
    )
