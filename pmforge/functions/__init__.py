"""Column expressions shared by the jobs: calendar, text and numeric rules.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage code generation on the
executors; none of them needs a Python UDF.
"""

from pmforge.functions.calendar import (
    KNOWN_UNITS,
    add_periods,
    boundary_diff,
    boundary_index,
    ceil_div,
    date_bound,
    week_start_monday,
    weekday_enabled,
)
from pmforge.functions.numeric import divides, hours_sum, hours_sum_nulls_as_zero, rounded
from pmforge.functions.text import (
    contains_text,
    format_day_first,
    lenient_label,
    short_description,
    strict_label,
)

__all__ = [
    "KNOWN_UNITS",
    "add_periods",
    "boundary_diff",
    "boundary_index",
    "ceil_div",
    "contains_text",
    "date_bound",
    "divides",
    "format_day_first",
    "hours_sum",
    "hours_sum_nulls_as_zero",
    "lenient_label",
    "rounded",
    "short_description",
    "strict_label",
    "week_start_monday",
    "weekday_enabled",
]
