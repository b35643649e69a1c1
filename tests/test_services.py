"""Services against their due dates and the breakdowns after them, compared with plain Python. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from test_forecast_cases import PLAN, SITE, schedule

from pmforge import session
from pmforge.plans.adherence import past_due_dates, service_adherence
from pmforge.plans.visits import visit_bundles

DAY = dt.timedelta(days=1)
AS_OF = dt.date(2025, 6, 20)


def at(text):
    return dt.datetime.fromisoformat(text)


def best_pairing(due, orders):
    """All one-to-one pairings that the rule allows, and the best of them."""
    def options(i):
        low, high = (due[i - 1] if i else dt.datetime.min), (due[i + 1] if i + 1 < len(due) else dt.datetime.max)
        return [None, *(o for o in orders if low < o[0] < high)]

    def cost(pairing):
        late = sum((abs(o[0] - d) for d, o in zip(due, pairing) if o), dt.timedelta())
        return -sum(o is not None for o in pairing), late, [(o is None, o or ()) for o in pairing]

    possible = itertools.product(*(options(i) for i in range(len(due))))
    return min((p for p in possible if max(Counter(o for o in p if o).values(), default=0) < 2), key=cost)


def test_orders_serve_due_dates_in_the_best_pairing(tables):
    rng = random.Random(1)
    pm = [schedule(1, "MONTHS", "2026-08-15", pmnum=f"P{i}") for i in range(60)]
    orders = [
        {
            "wonum": f"W{rng.randrange(10**6)}-{i}-{n}", "pmnum": f"P{i}", "status": "COMP", "worktype": "PM",
            "actfinish": at("2025-01-15") + rng.choice([2, 8, 8, 15.5]) * rng.randrange(-1, 10) * DAY,
        }
        for i in range(60) for n in range(rng.randrange(7))
    ]
    t = tables(pm=pm, locations=[SITE], jobplan=[PLAN, PLAN | {"jobplanid": 2}], workorder=orders)
    got = service_adherence(t, AS_OF).orderBy("pmnum", "due_date").collect()
    due = [at(f"2025-0{month}-15") for month in range(1, 7)]
    for i in range(60):
        mine = [(o["actfinish"], o["wonum"]) for o in orders if o["pmnum"] == f"P{i}" and at("2025-01-01") <= o["actfinish"] < at("2025-06-20")]
        rows = [r for r in got if r.pmnum == f"P{i}"]
        assert [r.due_date for r in rows] == due
        expected = best_pairing(due, mine)
        assert [r.wonum for r in rows] == [o and o[1] for o in expected], (mine, expected)
        assert [r.days_late for r in rows] == [o and (o[0] - d) / DAY for d, o in zip(due, expected)]


def test_two_late_services_serve_the_last_two_due_dates(tables):
    done = [{"wonum": w, "pmnum": "P", "status": "CLOSE", "worktype": "OP", "actfinish": at(f"2025-03-{w}")} for w in ("09", "10")]
    t = tables(pm=[schedule(1, "WEEKS", "2025-03-01", firstdate=at("2025-03-01"))], locations=[SITE], jobplan=[PLAN], workorder=done)
    got = service_adherence(t, dt.date(2025, 3, 16)).orderBy("due_date").collect()
    assert [(r.due_date.day, r.days_late) for r in got] == [(1, None), (8, 1.0), (15, -5.0)]


def test_visits_take_in_a_week_from_their_first_day(spark):
    rng = random.Random(3)
    first = dt.date(2026, 7, 1)
    days = [("EXAMPLE", first + (n - 1) * DAY, f"P{n % 2}", 1, Decimal(n)) for n in (1, 3, 8, 9, 20)]
    days += [(f"L{i % 4}", first + rng.randrange(120) * DAY, f"P{i}", 2, Decimal("0.25")) for i in range(150)]
    expected = {}
    for place in {d[0] for d in days}:
        start = None
        for _, day, pm, n, hours in sorted(d for d in days if d[0] == place):
            if start is None or day >= start + 7 * DAY:
                start = day
            expected.setdefault((place, start), []).append((day, pm, n, hours))
    schema = "pm_location string, day date, pm_number string, occurrences long, hours decimal(18,2)"
    got = visit_bundles(spark.createDataFrame(days, schema)).collect()
    assert sorted((r.first_day - first).days + 1 for r in got if r.pm_location == "EXAMPLE") == [1, 8, 20]
    assert {(r.pm_location, r.first_day): tuple(r)[2:] for r in got} == {
        key: (
            max(d for d, *_ in work), len({p for _, p, *_ in work}), sum(n for *_, n, _ in work),
            sum(h for *_, h in work), len({d for d, *_ in work}) - 1,
        )
        for key, work in expected.items()
    }


def test_visits_of_more_work_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50, raising=False)
    work = spark.range(2_000).selectExpr(
        "concat('L', id % 300) AS pm_location", "date_add(DATE'2026-07-01', int(id % 90)) AS day", "concat('P', id) AS pm_number",
        "1L AS occurrences", "CAST(1 AS decimal(18,2)) AS hours",
    )
    assert visit_bundles(work).rdd.getNumPartitions() == 40


def splits(n, start=0):
    """Every way to cut ``n`` months into periods of three or more."""
    yield [(start, n)]
    for cut in range(start + 3, n - 2):
        yield from ([(start, cut), *rest] for rest in splits(n, cut))
