"""Learned models beat or match their naive baselines on held-out orders.

Baselines are computed by DuckDB over the same tables: the hours model is
compared with predicting each schedule's mean training label, the
cancellation model with the constant training cancellation rate.
"""

from __future__ import annotations

import math

import pytest
from oracle import duckdb_rows

from pmforge import jobs

EXAMPLES = """
WITH t AS (
  SELECT upper(rtrim(refwo)) AS refwo, CAST(sum(regularhrs + ot15 + ot20 + ot25) AS DOUBLE) AS y
  FROM labtrans
  WHERE upper(rtrim(transtype)) = 'WORK' AND transdate >= TIMESTAMP '2024-01-01 00:00:00'
  GROUP BY 1
)
SELECT upper(rtrim(w.wonum)) AS wonum, upper(rtrim(w.pmnum)) AS pmnum,
       w.reportdate < TIMESTAMP '2026-01-01 00:00:00' AS train, t.y
FROM workorder w JOIN t ON t.refwo = upper(rtrim(w.wonum))
WHERE w.pmnum IS NOT NULL AND upper(rtrim(w.status)) IN ('COMP', 'CLOSE', 'WCLOSE')
  AND upper(rtrim(w.worktype)) IN ('PM', 'OP') AND t.y IS NOT NULL
"""

CANCEL = """
SELECT upper(rtrim(wonum)) AS wonum, reportdate < TIMESTAMP '2026-01-01 00:00:00' AS train,
       CASE WHEN upper(trim(status)) = 'CAN' THEN 1 ELSE 0 END AS label
FROM workorder
WHERE pmnum IS NOT NULL AND upper(trim(status)) IN ('COMP', 'CLOSE', 'WCLOSE', 'CAN')
"""


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_hours_regression_beats_schedule_means(spark, tables):
    _, rows = duckdb_rows(EXAMPLES, tables)
    train = [r for r in rows if r[2]]
    held_out = {r[0]: r for r in rows if not r[2]}
    overall = sum(r[3] for r in train) / len(train)
    by_schedule: dict = {}
    for _, pmnum, _, y in train:
        by_schedule.setdefault(pmnum, []).append(y)
    baseline = {w: sum(v) / len(v) for w, v in by_schedule.items()}

    got = {r.wonum: r.predicted_hrs for r in jobs.actual_hours_regression(spark, tables).collect()}
    assert set(got) == set(held_out)
    assert all(math.isfinite(p) for p in got.values())
    model_mae = sum(abs(held_out[w][3] - p) for w, p in got.items()) / len(got)
    base_mae = sum(abs(r[3] - baseline.get(r[1], overall)) for r in held_out.values()) / len(got)
    assert model_mae <= base_mae


def test_cancellation_scores_are_calibrated(spark, tables):
    _, rows = duckdb_rows(CANCEL, tables)
    train = [r for r in rows if r[1]]
    held_out = {r[0]: r[2] for r in rows if not r[1]}
    rate = sum(r[2] for r in train) / len(train)

    def log_loss(label, p):
        return -(label * math.log(p) + (1 - label) * math.log(1 - p))

    got = {r.wonum: r.p_cancel for r in jobs.work_order_completion_classifier(spark, tables).collect()}
    assert set(got) == set(held_out)
    assert all(0.0 <= p <= 1.0 for p in got.values())
    model = sum(log_loss(held_out[w], p) for w, p in got.items()) / len(got)
    constant = sum(log_loss(y, rate) for y in held_out.values()) / len(held_out)
    assert model <= constant + 0.01


def test_schedule_clustering_assigns_every_schedule_once(spark, tables):
    _, schedules = duckdb_rows("SELECT DISTINCT upper(rtrim(pmnum)) FROM pm", tables)
    out = jobs.schedule_clustering(spark, tables).collect()
    assert sorted(r.pmnum for r in out) == sorted(p for (p,) in schedules)
    sizes: dict = {}
    for r in out:
        assert 0 <= r.cluster < 8
        sizes[r.cluster] = r.cluster_size
    assert sum(sizes.values()) == len(out)
