"""Display text: frequency labels, short names, keyword tests, date formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_label(frequency: str | Column, unit: str | Column) -> Column:
    """``"3 MONTHS"``; NULL when either part is NULL."""
    return F.concat(_col(frequency).cast("string"), F.lit(" "), _col(unit))


def lenient_label(frequency: str | Column, unit: str | Column) -> Column:
    """Like :func:`strict_label`, but a NULL part reads as empty text."""
    return F.concat(
        F.coalesce(_col(frequency).cast("string"), F.lit("")),
        F.lit(" "),
        F.coalesce(_col(unit), F.lit("")),
    )


def short_description(text: str | Column) -> Column:
    """Text before the first ``;``; NULL when there is no ``;``."""
    t = _col(text)
    return F.when(F.instr(t, ";") > 0, F.substring_index(t, ";", 1))


def contains_text(text: str | Column, keyword: str) -> Column:
    """True when ``text`` contains ``keyword``, ignoring letter case."""
    return F.lower(_col(text)).contains(keyword.lower())


def format_day_first(ts: str | Column) -> Column:
    """``dd/MM/yyyy`` text of a timestamp."""
    return F.date_format(_col(ts), "dd/MM/yyyy")
