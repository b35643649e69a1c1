"""Decimal rounding of means: half away from zero, exact at the half."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from pmforge.functions.numeric import exact_mean


def test_exact_mean_rounds_half_away_from_zero(spark):
    rows = [
        (Decimal("0.0001"), 2),   # 0.00005 -> 0.0001
        (Decimal("-0.0001"), 2),  # -0.00005 -> -0.0001
        (Decimal("0.0002"), 3),   # 0.0000666 -> 0.0001
        (Decimal("10.0000"), 4),
        (Decimal("1.0000"), 0),   # no orders -> null
    ]
    df = spark.createDataFrame(rows, "total decimal(38,4), n long")
    got = [r[0] for r in df.select(exact_mean(F.col("total"), F.col("n"))).collect()]
    assert got == [Decimal("0.0001"), Decimal("-0.0001"), Decimal("0.0001"), Decimal("2.5000"), None]
