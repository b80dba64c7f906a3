"""Generic cleaning operators: load stamps, first row per key, most frequent
row per key.

Both reductions are aggregates (``min`` of a sort-key struct), not windows:
Spark combines rows map-side before the shuffle, so a key holding a large
share of the rows is reduced in every input task instead of being sorted in a
single one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import local_timestamp

from vitrine.functions.ordering import nulls_last_key

DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
LOAD_TIME_COLUMN = "dwh_data_hora_criacao"


def load_time(as_of: dt.datetime | None) -> Column:
    """The load stamp as a ``timestamp_ntz`` literal, fixed once per load."""
    return local_timestamp(as_of or DEFAULT_AS_OF)


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the first by ``order`` ascending, NULLs last.

    Rows equal on every ``order`` column are interchangeable for the caller
    (the remaining columns are appended to the sort key, so the pick is still
    deterministic). NULL keys form one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.min(nulls_last_key(list(order) + rest)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first._k{i}").alias(c) for i, c in enumerate(list(order) + rest)]).select(
        df.columns
    )


def most_frequent(df: DataFrame, key: str, tie_break: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row value that occurs most often among the
    key's rows (identical rows counted together, NULLs equal), ties going to
    the smallest ``tie_break`` values ascending with NULLs last.

    Two aggregates: rows are counted per distinct value (combined map-side),
    then the winner per key is a ``min`` over ``(-count, tie_break...)``.
    """
    value_cols = [c for c in df.columns if c != key]
    counted = df.groupBy(key, *value_cols).agg(F.count(F.lit(1)).alias("_n"))
    order = [(-F.col("_n")).alias("_neg_n")] + [F.col(c) for c in tie_break]
    rest = [c for c in value_cols if c not in tie_break]
    sort_key = nulls_last_key(order + [F.col(c) for c in rest])
    picked = counted.groupBy(key).agg(F.min(sort_key).alias("_first"))
    named = ["_neg_n"] + list(tie_break) + rest
    return picked.select(key, *[F.col(f"_first._k{i}").alias(c) for i, c in enumerate(named)]).select(df.columns)
