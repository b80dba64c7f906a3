"""The next row of a table in the order of a key, without sorting the table in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_PARTITION = 16
MOST_BUCKETS = 1 << 14  # bounds what the session holds; larger tables have larger buckets, sorted on disk


def with_next(table: DataFrame, key: str, value: Column, own: str, following: str) -> DataFrame:
    """``table`` with ``own``, the row's ``value``, and ``following``, that of the row with the next larger ``key``.

    The last row is followed by the first. ``value`` is computed once per row. Null keys come first; rows with equal keys follow in the order of their values. ``key`` is a whole number.

    Rows are dealt into ranges of the key of about equal size. The first row of each range is also sent to the range
    before it, so each range finds all its neighbours alone.
    """
    spark = table.sparkSession
    wanted = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = min(wanted, MOST_BUCKETS).bit_length()
    fractions = ",".join(str(k / 2**steps) for k in range(1, 2**steps))
    cuts = table.select(F.expr(f"approx_percentile(`{key}`, array({fractions}), 100000)")).first()[0]
    ranged = table.withColumn("_range", _range(F.col(key), cuts, steps))
    firsts = sorted(map(tuple, ranged.groupBy("_range").agg(F.min(F.struct(key))[key]).collect()))
    guests = [(home[0], first[1]) for home, first in zip(firsts, firsts[1:] + firsts[:1], strict=True)]
    small = spark.createDataFrame(guests, f"_home int, _first {table.schema[key].dataType.simpleString()}")
    visiting = ranged.join(F.broadcast(small), F.col(key).eqNullSafe(F.col("_first"))).drop("_range", "_first")
    both = ranged.withColumn("_guest", F.lit(False)).unionByName(
        visiting.withColumnRenamed("_home", "_range").withColumn("_guest", F.lit(True))
    )
    order = Window.partitionBy("_range").orderBy("_guest", key, own)
    found = both.withColumn(own, value).withColumn(following, F.lead(own).over(order))
    return found.where(~F.col("_guest")).drop("_range", "_guest")


def _range(key: Column, cuts: list[int] | None, steps: int) -> Column:
    """How many cuts a key isn't below, by halving."""
    if not cuts:
        return F.lit(0)
    listed = F.expr(f"array({','.join(f'{c}L' for c in cuts)})")
    strides = F.lit([1 << k for k in reversed(range(steps))])
    return F.aggregate(
        strides, F.lit(0), lambda at, n: F.when(F.element_at(listed, at + n) <= key, at + n).otherwise(at)
    )
