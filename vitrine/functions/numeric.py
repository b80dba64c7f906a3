"""Exact shares for quality reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded to two places, halves away from zero,
    as ``decimal(5,2)``; NULL when ``whole`` is zero or either side is NULL.

    Counts are non-negative, so the rounding is done in integer arithmetic:
    ``(20000 * part + whole) div (2 * whole)`` hundredths. Nothing is rounded
    twice and no double is involved (``23 / 160`` gives 14.38, where a double
    would give 14.37).
    """
    part = (F.col(part) if isinstance(part, str) else part).cast("decimal(38,0)")
    whole = (F.col(whole) if isinstance(whole, str) else whole).cast("decimal(38,0)")
    hundredths = F.call_function("div", part * F.lit(20000) + whole, whole * F.lit(2))
    return F.when(whole != 0, (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(5,2)"))
