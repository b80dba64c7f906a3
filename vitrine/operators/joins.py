"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution can split a skewed sort-merge join only when both inputs
are plain shuffles and no later operator relies on the join's partitioning.
For the joins where that does not hold (a chain of joins on one key, a join
against an aggregate), :func:`skew_join` spreads each hot key explicitly:

* the large side's rows per key are counted (a partial aggregate);
* a key with at least ``hot_rows`` rows is hot and gets
  ``ceil(rows / hot_rows)`` salts; the hot-key table therefore has at most
  ``rows(large) / hot_rows`` entries, which bounds its broadcast;
* each large-side row of a hot key takes the salt given by a hash of its
  contents, so a retried task sends every row to the same place;
* each small-side row of a hot key is copied once per salt.

The join then runs on ``(key, salt)``: no task receives more than about
``hot_rows`` large-side rows of one key. Results equal the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with at least this many rows on the large side is split.
HOT_KEY_ROWS = 1_000_000
# Rows without a key are dealt to so many places.
NULL_SALTS = 4096


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL key value, as ``key, _rows``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))


def hot_keys(counts: DataFrame, key: str, hot_rows: int | None = None) -> DataFrame:
    """Hot keys with their number of salts, as ``key, _salts``."""
    hot_rows = hot_rows or HOT_KEY_ROWS
    return counts.where(F.col("_rows") >= hot_rows).select(
        key, F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias("_salts")
    )


def skew_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """``large.join(small, key, how)`` with hot keys of ``large`` spread over
    several tasks. ``how`` is one of inner, left, left_semi, left_anti, for
    which copying small-side rows per salt does not change the result.
    ``counts`` may pass precomputed ``key, _rows`` counts of ``large``.

    Rows of ``large`` that are exact copies share a salt; callers with long
    runs of copies collapse them first.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    hot = F.broadcast(hot_keys(counts if counts is not None else key_counts(large, key), key, hot_rows))
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    spread = F.when(F.col(key).isNull(), NULL_SALTS).otherwise(salts)  # a NULL key matches nothing, wherever it goes
    salted_large = large.join(hot, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), spread.cast("long")).cast("int")
    ).drop("_salts")
    salted_small = small.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts - 1))
    ).drop("_salts")
    joined = salted_large.join(salted_small, [key, "_salt"], how)
    return joined.drop("_salt")
