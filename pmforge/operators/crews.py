"""Crews of job plans: labour per craft, lead craft, headcount, craft list.

A job plan (``jpnum``) has revisions (``jobplanid``); labour lines hang off
revisions. Only ACTIVE revisions count towards a plan's crew, so old
revisions never inflate headcount. A plan with two active revisions adds
both up, which the reports keep as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CRAFT_SEPARATOR = " | "
UNSPECIFIED_CRAFT = "UNSPECIFIED"


def labor_by_craft(joblabor: DataFrame) -> DataFrame:
    """Total quantity per revision and craft; repeated lines add up."""
    return joblabor.groupBy("jobplanid", "craft").agg(F.sum("quantity").alias("total_qty"))


def craft_order() -> list:
    """Order of crafts within a plan: larger total first, then craft name."""
    return [F.col("total_qty").desc_nulls_last(), F.col("craft").asc_nulls_last()]


def rank_crafts(joblabor: DataFrame) -> DataFrame:
    """Numbers the crafts of each revision from 1 (the lead craft).

    The window is partitioned by revision, and a revision has only a handful
    of crafts after :func:`labor_by_craft`, so no window partition is large.
    """
    w = Window.partitionBy("jobplanid").orderBy(*craft_order())
    return labor_by_craft(joblabor).withColumn("rn", F.row_number().over(w).cast("int"))


def crew_profile(jobplan: DataFrame, joblabor: DataFrame) -> DataFrame:
    """Headcount, lead craft and ordered craft list of each plan.

    Built from the crafts of the plan's ACTIVE revisions; plans without any
    such craft have no row. The craft list is an ordered ``listagg``, so the
    order is part of the aggregate rather than of a collected array.
    """
    active = jobplan.where(F.col("status") == "ACTIVE").select("jobplanid", "jpnum")
    crafts = rank_crafts(joblabor).join(active, "jobplanid")
    crafts_required = F.expr(
        f"listagg(coalesce(craft, '{UNSPECIFIED_CRAFT}'), '{CRAFT_SEPARATOR}') "
        "WITHIN GROUP (ORDER BY total_qty DESC NULLS LAST, craft ASC NULLS LAST)"
    )
    return crafts.groupBy("jpnum").agg(
        F.sum("total_qty").cast("decimal(38,4)").alias("labor_qty"),
        F.max(F.when(F.col("rn") == 1, F.col("craft"))).alias("primary_craft"),
        crafts_required.alias("crafts_required"),
    )


def crew_tie_report(joblabor: DataFrame) -> DataFrame:
    """Revisions whose largest craft total is shared by two or more crafts."""
    by_craft = labor_by_craft(joblabor).where(F.col("total_qty").isNotNull())
    top = by_craft.groupBy("jobplanid").agg(F.max("total_qty").alias("top_qty"))
    tied = by_craft.join(top, "jobplanid").where(F.col("total_qty") == F.col("top_qty"))
    names = F.expr(
        f"listagg(coalesce(craft, '{UNSPECIFIED_CRAFT}'), '{CRAFT_SEPARATOR}') "
        "WITHIN GROUP (ORDER BY craft ASC NULLS LAST)"
    )
    return (
        tied.groupBy("jobplanid", "top_qty")
        .agg(F.count(F.lit(1)).alias("tied"), names.alias("tied_crafts"))
        .where(F.col("tied") >= 2)
        .select("jobplanid", "top_qty", "tied", "tied_crafts")
    )


def jobplan_revision_audit(jobplan: DataFrame, joblabor: DataFrame) -> DataFrame:
    """Per plan, revision counts by state and active revisions without labour."""
    with_labour = joblabor.select("jobplanid").distinct().withColumn("_has_labour", F.lit(True))
    revs = jobplan.join(with_labour, "jobplanid", "left")
    active = F.col("status") == "ACTIVE"
    out = revs.groupBy("jpnum").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count(F.when(active, 1)).alias("active_revisions"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("null_status"),
        F.count(F.when(active & F.col("_has_labour").isNull(), 1)).alias("active_without_labour"),
    )
    return out.withColumns(
        {
            "multiple_active": F.col("active_revisions") > 1,
            "no_active": F.col("active_revisions") == 0,
        }
    )
