"""Column-expression building blocks. Everything here returns a Spark Column,
so callers stay inside whole-stage code generation."""

from vitrine.functions.columns import (
    all_null,
    any_null,
    classify,
    local_timestamp,
    recode,
    strip_spaces,
)
from vitrine.functions.numeric import exact_percent
from vitrine.functions.ordering import nulls_last_key

__all__ = [
    "all_null",
    "any_null",
    "classify",
    "exact_percent",
    "local_timestamp",
    "nulls_last_key",
    "recode",
    "strip_spaces",
]
