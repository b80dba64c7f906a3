"""A reproducible shuffle of a table into shards, computed from row numbers alone.

Every row has a number: its position in its Parquet file plus the rows of all files before it. A keyed permutation of
the numbers 0 to n - 1 gives each row its place in the shuffled order; place ``p`` is slot ``p / shards`` of shard
``p mod shards``. Nothing is sorted or shuffled to find out where a row goes, and the row at any shard and slot can be
computed as well (:func:`row_at`), so a reader can resume anywhere.

The permutation is a Feistel network over a grid of ``a x b`` cells that is just larger than n. A result beyond n is
permuted again until it falls below n (cycle walking), which keeps the mapping one to one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 4
MOST_SENT = 20_000  # files whose offsets, a few MB, travel to all tasks; beyond that a shuffle joins them


def shuffled_shards(spark: SparkSession, path: str, shards: int, seed: int = 0) -> DataFrame:
    """The rows of the Parquet table at ``path`` with ``row_number``, ``shard`` and ``slot``.

    Shard sizes differ by one row at most and slots have no gaps. The same files, number of shards and seed give the
    same result on any cluster. Equal rows are separate rows; nulls and empty or long values make no difference. An
    empty table gives no rows. A column of the table that has one of the three names is replaced.
    """
    table = spark.read.parquet(path)
    numbered = table.withColumns({
        "_file": table.metadataColumn("_metadata").getField("file_path"),
        "row_number": table.metadataColumn("_metadata").getField("row_index"),
    })
    # One row per file, which is what the session has listed to plan the scan.
    files = sorted(map(tuple, numbered.groupBy("_file").agg(F.count(F.lit(1))).collect()))
    before, total = [], 0
    for file, rows in files:
        before.append((file, total))
        total += rows
    offsets = spark.createDataFrame(before, "_file string, _before long")
    if len(before) <= MOST_SENT:
        offsets = F.broadcast(offsets)
    numbered = numbered.join(offsets, "_file").withColumn("row_number", F.col("row_number") + F.col("_before"))
    place = permuted(F.col("row_number"), total, seed)
    return (
        numbered.drop("_file", "_before")
        .withColumn("_place", place)
        .withColumns({"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards)})
        .drop("_place")
    )


def row_at(shard: Column, slot: Column, shards: int, total: int, seed: int = 0) -> Column:
    """The number of the row that :func:`shuffled_shards` puts at a shard and slot of a table of ``total`` rows."""
    return permuted(slot * shards + shard, total, seed, back=True)


def permuted(number: Column, total: int, seed: int = 0, back: bool = False) -> Column:
    """The place of a row number in a shuffle of 0 to ``total - 1``, or with ``back`` the number at a place."""
    width = max(1, math.isqrt(max(total - 1, 0)) + 1)
    height = max(1, -(-total // width))
    beyond = width * height - total  # cells that are no row, fewer than ``width``

    def step(value: Column) -> Column:
        return _feistel(value, width, height, seed, back)

    first = step(number)
    if not beyond:
        return first
    # A walk leaves those cells after ``beyond`` steps at the latest. Few rows enter them, and the others skip this.
    steps = F.when(first >= total, F.sequence(F.lit(1), F.lit(beyond))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, first, lambda value, _: F.when(value >= total, step(value)).otherwise(value))


def _feistel(value: Column, width: int, height: int, seed: int, back: bool) -> Column:
    """One pass of the network: in turn, each half of the cell is moved by a hash of the other."""
    x, y, sign = value % width, F.floor(value / width), -1 if back else 1
    for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
        if k % 2:
            y = F.pmod(y + sign * F.pmod(F.xxhash64(x, F.lit(seed + k)), F.lit(height)), F.lit(height))
        else:
            x = F.pmod(x + sign * F.pmod(F.xxhash64(y, F.lit(seed + k)), F.lit(width)), F.lit(width))
    return x + y * width
