"""Sketch and sample estimates stay within their stated error of the exact answers.

Exact answers are computed by DuckDB over the same tables.
"""

from __future__ import annotations

import math

import pytest
from oracle import duckdb_rows

from pmforge import jobs

BOOKINGS = """
  SELECT DISTINCT labtransid, upper(rtrim(craft)) AS craft, upper(rtrim(refwo)) AS refwo,
         CAST(transdate AS DATE) AS day, laborcode,
         CAST(coalesce(regularhrs, 0) + coalesce(ot15, 0) + coalesce(ot20, 0) + coalesce(ot25, 0) AS DOUBLE) AS hours
  FROM labtrans WHERE upper(rtrim(transtype)) = 'WORK'
"""


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_workers_within_five_percent(spark, tables):
    _, exact = duckdb_rows(
        f"SELECT CAST(date_trunc('month', day) AS DATE) AS m, count(DISTINCT laborcode) FROM ({BOOKINGS}) GROUP BY 1",
        tables,
    )
    got = {r.month: r.workers for r in jobs.approx_distinct_workers_by_month(spark, tables).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def _exact_quantile(values, q):
    values = sorted(values)
    return values[math.ceil(q * len(values)) - 1]


def test_booking_hours_quantiles_within_ten_percent(spark, tables):
    _, rows = duckdb_rows(f"SELECT craft, hours FROM ({BOOKINGS})", tables)
    by_craft: dict = {}
    for craft, hours in rows:
        by_craft.setdefault(craft, []).append(hours)
    got = {r.craft: r for r in jobs.approx_booking_hours_quantiles(spark, tables).collect()}
    assert set(got) == set(by_craft)
    for craft, values in by_craft.items():
        assert got[craft].bookings == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = _exact_quantile(values, q)
            assert abs(got[craft][name] - exact) <= 0.1 * abs(exact), (craft, name, exact)


def test_top_work_orders_bounds(spark, tables):
    _, rows = duckdb_rows(
        f"SELECT refwo, count(*) * 1.0 / sum(count(*)) OVER () FROM ({BOOKINGS}) "
        "WHERE refwo IS NOT NULL GROUP BY 1",
        tables,
    )
    exact = dict(rows)
    got = {r.refwo: r.share for r in jobs.approx_top_work_orders(spark, tables).collect()}
    assert {w for w, s in exact.items() if s >= 0.01} <= set(got)
    for refwo, share in got.items():
        assert exact[refwo] >= 0.005
        assert abs(share - exact[refwo]) <= 0.001


def test_sampled_hours_estimate_is_a_one_percent_sample(spark, tables):
    _, rows = duckdb_rows(
        f"SELECT year(day), count(*), sum(hours) FROM ({BOOKINGS}) GROUP BY 1", tables
    )
    exact = {y: (n, h) for y, n, h in rows}
    got = jobs.sampled_hours_estimate(spark, tables).collect()
    assert {r.year for r in got} <= set(exact)
    kept = sum(r.sampled for r in got)
    total = sum(n for n, _ in exact.values())
    # A binomial count stays within five standard deviations of its mean.
    assert abs(kept - 0.01 * total) <= 5 * math.sqrt(total * 0.01 * 0.99)
    for r in got:
        assert math.isfinite(r.est_hours)
        if exact[r.year][0] >= 100_000:
            assert abs(r.est_hours - exact[r.year][1]) <= 0.05 * abs(exact[r.year][1])
