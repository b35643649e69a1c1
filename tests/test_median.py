"""The exact lower median equals a brute-force sort, for any number of distinct values."""

from __future__ import annotations

import math
import random

from pmforge.operators.bookings import lower_median


def _brute(rows):
    groups: dict = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    return {g: sorted(v)[math.ceil(len(v) / 2) - 1] for g, v in groups.items()}


def test_lower_median_matches_sorting(spark):
    rng = random.Random(11)
    rows = [("A", rng.random() * 100) for _ in range(3000)]  # many distinct values
    rows += [("B", float(rng.randint(0, 3))) for _ in range(500)]  # few, repeated values
    rows += [(None, float(v)) for v in (5, 1, 3, 3)]  # a NULL group, even count
    rows += [("C", 7.0)]  # a single row
    counted = [(g, v, 1) for g, v in rows] + [("D", 1.0, 2), ("D", 2.0, 1), ("D", 3.0, 4)]
    rows += [("D", v) for v in (1.0, 1.0, 2.0, 3.0, 3.0, 3.0, 3.0)]
    df = spark.createDataFrame(counted, "g string, v double, n int")
    got = {r.g: r.m for r in lower_median(df, "g", "v", "m", "n", buckets=16).collect()}
    assert got == _brute(rows)
