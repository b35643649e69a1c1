"""Schedule register: active top-level schedules of the plant work groups.

One row per schedule and distinct duration of its plan's active revisions,
with the location and facility names, labels and the yearly rate. The
active-revision side is reduced to distinct ``(jpnum, jpduration)`` before
the join, so a plan with many active revisions of equal duration does not
fan rows out only for the final ``distinct`` to fold them again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmforge import params
from pmforge.functions import lenient_label, short_description
from pmforge.operators.schedules import per_year, top_level_schedules
from pmforge.sources.tables import WEEKDAYS

REGISTER_COLUMNS = (
    "pmnum", "parent", "workgroup", "pm_desc", "facility", "facility_name", "location",
    "loc_desc", "frequency", "frequnit", "frequency_label", "pm_status", "pmownergroup",
    "priority", "jpnum", "sawtraining", "nextdate", *WEEKDAYS, "estdur", "jpduration",
    "pm_desc_short", "per_year",
)


def schedule_register(
    t: Mapping[str, DataFrame], workgroups: Sequence[str] = params.REGISTER_WORKGROUPS
) -> DataFrame:
    """The register rows, distinct over all columns and unordered."""
    top = top_level_schedules(t["pm"], workgroups)
    loc = t["locations"].select("location", F.col("description").alias("loc_desc"))
    fac = t["locations"].select(
        F.col("location").alias("facility"), F.col("description").alias("facility_name")
    )
    durations = (
        t["jobplan"].where(F.col("status") == "ACTIVE").select("jpnum", "jpduration").distinct()
    )
    rows = top.join(loc, "location", "left").join(fac, "facility", "left").join(
        durations, "jpnum", "left"
    )
    return rows.select(
        "pmnum",
        "parent",
        "workgroup",
        F.col("description").alias("pm_desc"),
        "facility",
        "facility_name",
        "location",
        "loc_desc",
        "frequency",
        "frequnit",
        lenient_label("frequency", "frequnit").alias("frequency_label"),
        F.col("status").alias("pm_status"),
        "pmownergroup",
        "priority",
        "jpnum",
        "sawtraining",
        "nextdate",
        *WEEKDAYS,
        "estdur",
        "jpduration",
        short_description("description").alias("pm_desc_short"),
        per_year().alias("per_year"),
    ).distinct()
