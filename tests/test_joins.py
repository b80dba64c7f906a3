"""The skew-splitting join equals the plain join, hot keys included."""

from collections import Counter
from decimal import Decimal

import pytest

from vitrine.operators.joins import hot_keys, key_counts, skew_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    large = spark.createDataFrame(
        [("hot", i, f"v{i}") for i in range(40)] + [("warm", i, "w") for i in range(3)] + [("cold", 1, "c"), (None, 2, "n")],
        "k string, i int, v string",
    )
    small = spark.createDataFrame([("hot", "H1"), ("hot", "H2"), ("cold", "C"), ("other", "O"), (None, "N")],
                                  "k string, s string")
    plain = Counter(tuple(r) for r in large.join(small, "k", how).collect())
    split = skew_join(large, small, "k", how, hot_rows=7)
    assert Counter(tuple(r) for r in split.collect()) == plain
    assert split.columns == large.join(small, "k", how).columns


def test_hot_keys_get_enough_salts(spark):
    large = spark.createDataFrame([("hot", i) for i in range(40)] + [("cold", 1)], "k string, i int")
    hot = {r.k: r._salts for r in hot_keys(key_counts(large, "k"), "k", hot_rows=7).collect()}
    assert hot == {"hot": 6}


def test_hot_key_rows_reach_several_tasks(spark):
    """With shuffled joins, the rows of a hot key are split over several
    tasks (about rows / hot_rows salts) instead of one."""
    from pyspark.sql import functions as F

    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        large = spark.createDataFrame([("hot", i) for i in range(400)] + [("cold", 1)], "k string, i int")
        small = spark.createDataFrame([("hot", "H"), ("cold", "C")], "k string, s string")
        split = skew_join(large, small, "k", hot_rows=50).where("k = 'hot'")
        spread = split.select(F.spark_partition_id().alias("p")).distinct().count()
        assert spread > 1 and split.count() == 400
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
