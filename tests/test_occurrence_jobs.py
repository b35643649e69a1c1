"""Jobs over the forecast occurrences, run on stored tables made up for the tests, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from test_forecast_cases import PLAN, SITE, schedule

from pmforge import jobs

D = Decimal
RULES = [(2, "J2"), (4, "j4 "), (4, "J4"), (5, None), (0, "J0"), (None, "J0"), (30, "J30")]


@pytest.fixture
def run(tables):
    """Stores the tables and returns the rows of a job over them as tuples."""

    def run(job, **given):
        folder = tempfile.mkdtemp(prefix="tables-")
        for name, df in tables(**given).items():
            df.write.parquet(f"{folder}/{name}.parquet")
        spark = df.sparkSession
        return sorted((tuple(r) for r in job(spark, folder).collect()), key=str)

    return run


@pytest.fixture
def quarterly():
    """A schedule due every third month from 15 August 2026 on, with counters from 11 to 24, and one due in February."""
    return {
        "pm": [
            schedule(3, "MONTHS", "2026-08-15", pmcounter=10),
            schedule(1, "YEARS", "2027-02-15", pmnum="Q", pmcounter=0, estdur=D(1)),
        ],
        "locations": [SITE],
        "jobplan": [PLAN],
        "joblabor": [{"jobplanid": 1, "craft": "ELEC", "quantity": D(q)} for q in (1, 1)] + [{"jobplanid": 1, "craft": "MECH", "quantity": D(1)}],
    }


def test_rules_fire_on_multiples_of_their_interval(run, quarterly):
    rules = [{"pmnum": "p ", "interval": n, "jpnum": jp} for n, jp in RULES]
    expected = [
        ("P", counter, n, jp and jp.strip().upper()) for counter in range(11, 25) for n, jp in RULES if n and counter % n == 0
    ]
    assert run(jobs.sequence_rule_matches, **quarterly, pmsequence=rules) == sorted(expected, key=str)
    best = {}
    for _, counter, n, _ in expected:
        best[counter] = max(n, best.get(counter, 0))
    assert run(jobs.best_sequence_interval, **quarterly, pmsequence=rules) == sorted((("P", c, n) for c, n in best.items()), key=str)


def test_workload_per_location_and_year(run, quarterly):
    # Three people for 2.5 hours each quarter, and for an hour each February.
    assert run(jobs.location_workload, **quarterly) == [
        ("SITE", 2026, "Main site", 2, 1, D("15.00"), D("15.00")),
        *(("SITE", year, "Main site", 5, 2, D("33.00"), D("33.00")) for year in (2027, 2028, 2029)),
    ]


def test_totals_at_every_level(run, quarterly):
    quarterly["pm"][0] |= {"rcglsegment": "RC", "facility": "F1"}
    quarterly["pm"][1] |= {"rcglsegment": "RC"}
    # 14 quarterly occurrences of 7.5 hours, and three yearly ones of 3 hours without a facility.
    first, second = (14, D("105.00"), D("105.00")), (3, D("9.00"), D("9.00"))
    every = (17, D("114.00"), D("114.00"))
    assert run(jobs.forecast_totals, **quarterly) == sorted(
        [
            ("location", "RC", "F1", "SITE", *first), ("location", "RC", None, "SITE", *second),
            ("facility", "RC", "F1", None, *first), ("facility", "RC", None, None, *second),
            ("cost centre", "RC", None, None, *every), ("total", None, None, None, *every),
        ],
        key=str,
    )


def test_headcount_per_day_and_craft(run, quarterly):
    got = {(day, craft): (n, people) for day, craft, n, people in run(jobs.daily_crew_requirements, **quarterly)}
    assert len(got) == 2 * 14
    assert got[dt.date(2026, 8, 15), "ELEC"] == (1, 2) and got[dt.date(2026, 8, 15), "MECH"] == (1, 1)
    assert got[dt.date(2027, 2, 15), "ELEC"] == (2, 4) and got[dt.date(2027, 2, 15), "MECH"] == (2, 2)


def test_stored_and_computed_days(run, quarterly):
    stored = ["2026-09-01", "2026-11-15T10:00", "2026-12-01", "2026-12-01", "2027-02-15", "2027-09-02"]
    rows = [{"pmnum": "P ", "forecastseqno": i, "forecastdate": dt.datetime.fromisoformat(d)} for i, d in enumerate(stored)]
    assert run(jobs.stored_vs_computed_forecast, **quarterly, pmforecast=rows) == sorted(
        [
            ("P", dt.date(2026, 11, 15), "BOTH"), ("P", dt.date(2026, 12, 1), "STORED_ONLY"), ("P", dt.date(2027, 2, 15), "BOTH"),
            ("P", dt.date(2027, 5, 15), "COMPUTED_ONLY"), ("P", dt.date(2027, 8, 15), "COMPUTED_ONLY"),
            ("Q", dt.date(2027, 2, 15), "COMPUTED_ONLY"),
        ],
        key=str,
    )


def test_an_average_is_rounded_twice(run, quarterly):
    done = [{"wonum": f"W{i}", "pmnum": "P", "status": "COMP", "worktype": "PM"} for i in range(25)]
    worked = dt.datetime(2025, 3, 1)
    bookings = [
        {"labtransid": i, "refwo": f"W{i}", "transtype": "WORK", "transdate": worked, "enterdate": worked,
         "regularhrs": D("0" if i else "25.124"), "ot15": D(0), "ot20": D(0), "ot25": D(0)}
        for i in range(25)
    ]
    rows = run(jobs.blended_hours, **quarterly, workorder=done, labtrans=bookings)
    # 25.124 hours in 25 orders are 1.00496, then 1.0050, then 1.01.
    assert {r[3:] for r in rows if r[0] == "P"} == {(D("7.50"), D("1.0050"), D("1.01"))}
