"""Every job with reference SQL returns the same rows as that SQL on DuckDB.

The odd tables carry nulls, repeated rows, repeated keys and codes in mixed
case with trailing blanks; the sf0.01 tables carry realistic volume.
"""

from __future__ import annotations

import pytest
from oracle import compare

from pmforge import jobs
from pmforge.reference_sql import reference_queries

SQL = reference_queries()

# Job functions whose names differ from the name of their result.
RENAMED = {"normalise_codes": jobs.normalise_schedule_codes}

ORDERED = {
    "occurrence_forecast": ["pm_rc", "pm_number", "occurrence_date"],
    "workshop_lookahead": ["workgroup", "facility", "craft"],
}

LARGER = ("occurrence_forecast", "schedule_register", "average_actual_hours", "hot_work_orders")


def _job(name):
    return RENAMED.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_tables(spark, data_root, name):
    tables = f"{data_root}/odd"
    compare(_job(name)(spark, tables), SQL[name], tables, ORDERED.get(name))


@pytest.mark.parametrize("name", [n for n in LARGER if n in SQL])
def test_matches_reference_sql_at_sf001(spark, data_root, name):
    tables = f"{data_root}/sf0.01"
    compare(_job(name)(spark, tables), SQL[name], tables, ORDERED.get(name))
