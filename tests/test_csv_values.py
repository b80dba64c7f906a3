"""Values of CSV exports: line breaks stay, and what doesn't parse fails the load in any session."""

import pytest

from vitrine.sources.files import read_csv
from vitrine.sources.schemas import MULTILINE_TABLES, RAW_SCHEMAS


def test_a_city_with_a_line_break_is_kept(spark, scratch):
    path = f"{scratch}/customers.csv"
    with open(path, "w") as f:  # made up for the test
        f.write('customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\nc1,u1,01001,"sao\npaulo",SP\n')
    rows = read_csv(spark, path, RAW_SCHEMAS["customers"], multi_line="customers" in MULTILINE_TABLES).collect()
    assert [r.customer_city for r in rows] == ["sao\npaulo"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_bad_timestamp_fails_with_and_without_ansi_casts(spark, scratch, ansi):
    path = f"{scratch}/items.csv"
    with open(path, "w") as f:  # deliberately corrupted for the test
        f.write("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\no1,1,p1,s1,someday,1.00,1.00\n")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="someday"):
            read_csv(spark, path, RAW_SCHEMAS["order_items"], multi_line=True).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
