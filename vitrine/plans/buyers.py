"""How many different people bought in any range of days, answered from stored summaries.

A summary has one sketch of the buyers per day and arrival. Sketches of days can be merged, and a person in several of them
counts once, so ranges never need the orders again. Days are also merged into blocks of 2, 4, 8 and more, so that a long
range is put together from a few blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources import layers

SKETCH_BITS = 13  # 8,192 registers: an error of about 1 percent
LENGTHS = (7, 30, 365)
_TABLE = "daily_buyers"


def daily_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``day, orders, people`` per day with an order of a known person; ``people`` is a sketch."""
    known = customers.where("id_unico_cliente IS NOT NULL").select("id_cliente", "id_unico_cliente")
    return orders.select("id_cliente", F.to_date("data_hora_compra").alias("day")).where("day IS NOT NULL").join(
        known, "id_cliente"
    ).groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("id_unico_cliente", SKETCH_BITS).alias("people")
    )


def add_orders(spark: SparkSession, root: str, arrival: str, orders: DataFrame, customers: DataFrame) -> None:
    """Add the days of newly arrived ``orders`` to the summaries at ``root``; stored ones aren't read.

    Orders may also be late ones of days that are there. An arrival is known by its name: adding it again changes nothing.
    """
    if layers.run_of_arrival(spark, root, arrival):
        return
    current = layers.current_run(spark, root)
    earlier = layers.run_parts(spark, root, current, [_TABLE])[_TABLE] if current else []
    run_id, run_dir = layers.new_run(root)
    layers.write_tables({_TABLE: daily_buyers(orders, customers)}, run_dir)
    layers.publish(spark, root, run_id, [_TABLE], {_TABLE: [*earlier, run_id]}, arrival)


def read_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    """The summaries of all arrivals, one row per day."""
    return _merged(layers.read_current(spark, root, [_TABLE])[_TABLE], "day")


def _merged(summaries: DataFrame, *by: str) -> DataFrame:
    return summaries.groupBy(*by).agg(F.sum("orders").alias("orders"), F.hll_union_agg("people").alias("people"))


def buyers_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (``first_day``, ``last_day`` and any other columns) with their ``orders`` and estimated ``buyers``.

    Ranges without orders are left out; equal ones count as one. Each range is cut into the largest blocks that fit, at most
    two of each size.
    """
    levels = 16  # blocks of up to 2^15 days; longer ranges take more of the largest ones
    number = F.unix_date("day")
    blocks = summaries.select(number.cast("long").alias("_block"), F.lit(0).alias("_level"), "orders", "people")
    merged = blocks
    for level in range(1, levels):
        blocks = blocks.select(F.shiftright("_block", 1).alias("_block"), F.lit(level).alias("_level"), "orders", "people")
        merged = merged.unionByName(blocks)
    merged = _merged(merged, "_level", "_block")
    first, last = F.unix_date("first_day").cast("long"), F.unix_date("last_day").cast("long")
    parts = F.flatten(F.array(*[_blocks_of_level(first, last, level, level == levels - 1) for level in range(levels)]))
    wanted = ranges.select("*", F.explode(parts).alias("_part")).select(
        *ranges.columns, F.col("_part._level").alias("_level"), F.col("_part._block").alias("_block")
    )
    return _merged(wanted.join(merged, ["_level", "_block"]), *ranges.columns).select(
        *ranges.columns, "orders", F.hll_sketch_estimate("people").alias("buyers")
    )


def _blocks_of_level(first: Column, last: Column, level: int, largest: bool) -> Column:
    """The blocks of 2^level days that lie in the range while the next larger block around them doesn't."""
    low = F.shiftright(first + (1 << level) - 1, level)
    high = F.shiftright(last + 1, level) - 1
    within = F.when(low <= high, F.sequence(low, high) if largest else F.array_distinct(F.array(low, high)))
    if not largest:
        # An odd block at the beginning and an even one at the end have their other half outside.
        within = F.filter(within, lambda b: ((b == low) & (F.pmod(b, F.lit(2)) == 1)) | ((b == high) & (F.pmod(b, F.lit(2)) == 0)))
    block = F.transform(within, lambda b: F.struct(F.lit(level).alias("_level"), b.alias("_block")))
    return F.coalesce(block, F.array().cast("array<struct<_level:int,_block:bigint>>"))


def distinct_buyers(summaries: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """``last_day, days, orders, buyers`` for each day with orders and the ranges of so many days that end with it.

    ``orders`` is exact. ``buyers`` is an estimate of how many different people placed them, within a few percent.
    """
    days = F.explode(F.array(*map(F.lit, lengths)))
    ranges = summaries.select(F.col("day").alias("last_day"), days.alias("days")).withColumn(
        "first_day", F.date_sub("last_day", F.col("days") - 1)
    )
    return buyers_in_ranges(summaries, ranges).select("last_day", "days", "orders", "buyers")
