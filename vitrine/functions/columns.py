"""Text normalisation, recoding and null tests as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces
    stay. NULL stays NULL."""
    return F.btrim(_col(c), F.lit(" "))


def recode(c: Column | str, mapping: Mapping[str, str], default: Column | str | None = None) -> Column:
    """Map exact values through ``mapping``; anything else, NULL included,
    becomes ``default`` (a literal, a Column, or NULL when omitted)."""
    c = _col(c)
    expr = None
    for source, target in mapping.items():
        expr = F.when(c == F.lit(source), F.lit(target)) if expr is None else expr.when(c == F.lit(source), F.lit(target))
    fallback = default if isinstance(default, Column) else F.lit(default)
    if expr is None:
        return fallback
    return expr.otherwise(fallback)


def classify(c: Column | str, groups: Mapping[str, Iterable[str]]) -> Column:
    """Label a value by the group whose member list contains it exactly;
    NULL when no group does."""
    c = _col(c)
    expr = None
    for label, members in groups.items():
        test = c.isin(list(members))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def any_null(cols: Iterable[Column | str]) -> Column:
    """True when at least one column is NULL (never NULL itself)."""
    return reduce(lambda a, b: a | b, (_col(c).isNull() for c in cols))


def all_null(cols: Iterable[Column | str]) -> Column:
    """True when every column is NULL (never NULL itself)."""
    return reduce(lambda a, b: a & b, (_col(c).isNull() for c in cols))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_timestamp(value) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock datetime.

    Built from its text, so neither the machine's nor the session's time
    zone can shift it (a Python datetime literal would pass through both).
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
