"""Running totals over time for keys of any size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Total:
    """How values add up: over many rows, and for two totals of which either may be null."""

    of: Callable[[Column], Column]
    both: Callable[[Column, Column], Column]


SUM = Total(F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
GREATEST = Total(F.max, F.greatest)
LEAST = Total(F.min, F.least)


def elsewhere_in_time(
    rows: DataFrame, key: str, at: str, time: Column, value: str, total: Total, name: str, later: bool = False,
) -> DataFrame:
    """``key, at, value, name``: per key and moment ``at`` the total there and, as ``name``, that of all earlier moments.

    With ``later`` it is that of all later ones. ``at`` can be ordered and ``time``, by which it is ordered first, says when
    it is. A key's rows are added up month by month and the months among themselves, so that no task sorts all rows of a
    key. Null keys are one key.
    """
    moments = rows.withColumn("_month", F.date_trunc("month", time)).groupBy(key, "_month", at).agg(total.of(F.col(value)).alias(value))
    frame = (1, Window.unboundedFollowing) if later else (Window.unboundedPreceding, -1)
    months = moments.groupBy(F.col(key).alias("_key"), F.col("_month").alias("_of")).agg(total.of(F.col(value)).alias("_total"))
    other_months = total.of(F.col("_total")).over(Window.partitionBy("_key").orderBy("_of").rowsBetween(*frame))
    months = months.select("_key", "_of", other_months.alias("_others"))
    same_month = total.of(F.col(value)).over(Window.partitionBy(key, "_month").orderBy(at).rowsBetween(*frame))
    found = moments.withColumn("_same", same_month).join(
        months, F.col(key).eqNullSafe(F.col("_key")) & F.col("_month").eqNullSafe(F.col("_of"))
    )
    return found.select(key, at, value, total.both(F.col("_same"), F.col("_others")).alias(name))
