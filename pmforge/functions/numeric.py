"""Numeric rules: divisibility, hour sums and decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_COLUMNS = ("regularhrs", "ot15", "ot20", "ot25")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def divides(counter: str | Column, interval: str | Column) -> Column:
    """True when ``interval`` divides ``counter`` exactly.

    Zero and negative multiples count; an interval of 0 or NULL never divides.
    """
    return F.try_mod(_col(counter), _col(interval)) == 0


def hours_sum(prefix: str = "") -> Column:
    """Regular plus the three overtime columns; NULL if any of them is NULL."""
    cols = [F.col(prefix + c) for c in HOUR_COLUMNS]
    return cols[0] + cols[1] + cols[2] + cols[3]


def hours_sum_nulls_as_zero(prefix: str = "") -> Column:
    """Regular plus overtime hours, reading a NULL column as 0."""
    cols = [F.coalesce(F.col(prefix + c), F.lit(0)) for c in HOUR_COLUMNS]
    return cols[0] + cols[1] + cols[2] + cols[3]


def rounded(x: str | Column, scale: int, precision: int = 18) -> Column:
    """Decimal rounding half away from zero, as ``decimal(precision, scale)``."""
    return _col(x).cast(f"decimal({precision},{scale})")


def exact_mean(total: str | Column, count: str | Column, scale: int = 4) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` is a decimal sum whose scale is at most ``scale``. The quotient
    is formed on integers (units of ``10**-scale``), so no intermediate
    rounding can push a value across a half-way point.
    """
    unit = 10**scale
    units = (_col(total) * unit).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    magnitude = F.floor((F.abs(units) * 2 + n) / (n * 2))
    signed = F.when(units < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / unit).cast(f"decimal(18,{scale})"))
