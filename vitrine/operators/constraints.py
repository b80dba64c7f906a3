"""Key and rule validation jobs.

Spark tables carry no enforced constraints, so each declared constraint is a
job that returns its violations; an empty result means the constraint holds.
Each job aggregates first, so a hot key costs one partial-aggregate row per
task, not a skewed shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import any_null


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values with a NULL part or carried by more than one row, with the
    number of rows carrying them (``row_count``). NULL parts group together."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where((F.col("row_count") > 1) | any_null(keys))


def suspected_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hashes of key values that may violate the primary key; none means that it holds.

    A hash takes a third of the room of a text id in a shuffle. Different values can share one, so what is found here
    needs :func:`primary_key_violations`. NULL stands for all keys with a NULL part."""
    hashed = F.when(~any_null(keys), F.xxhash64(*keys)).alias("key_hash")
    counted = df.groupBy(hashed).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where((F.col("row_count") > 1) | F.col("key_hash").isNull())


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child references with no parent row, one row per value with
    the number of child rows carrying it. A NULL reference never violates.

    The child is counted per value before the anti join, and both sides are
    then hash-partitioned on the key, so the join needs no further shuffle.
    """
    refs = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_column).alias("key_value")).where(F.col("key_value").isNotNull())
    return refs.join(parents, "key_value", "left_anti")


def check_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Rows where ``rule`` is false. A NULL outcome passes, as in a CHECK."""
    return df.where(~F.coalesce(rule, F.lit(True)))
