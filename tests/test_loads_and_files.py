"""CSV scans, all-or-nothing loads and CSV round trips."""

import os
from decimal import Decimal

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from helpers import customer, order, raw, review
from vitrine.plans import loads
from vitrine.sources import layers
from vitrine.sources.files import export_csv, read_csv, read_exported_csv
from vitrine.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_fields_nulls_and_line_breaks(spark, scratch):
    write(f"{scratch}/a/part.csv", 'a,b\n01001,\n"",x\n"line\nbreak",""\n')
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    rows = [tuple(r) for r in read_csv(spark, f"{scratch}/a", schema, multi_line=True).collect()]
    assert rows == [("01001", None), ("", "x"), ("line\nbreak", "")]


def test_csv_date_and_coordinate_parsing(spark, scratch):
    header = ",".join(RAW_SCHEMAS["geolocation"].fieldNames())
    write(f"{scratch}/g/part.csv", f"{header}\n01001,-23.5456215,-46.6,são paulo,SP\n")
    r = read_csv(spark, f"{scratch}/g", RAW_SCHEMAS["geolocation"]).first()
    assert r.geolocation_lat == Decimal("-23.545622") and r.geolocation_zip_code_prefix == "01001"
    header = ",".join(RAW_SCHEMAS["order_reviews"].fieldNames())
    write(f"{scratch}/r/part.csv", f"{header}\nr1,o1,5,,,2018-01-10 00:00:00,2018-01-11 10:00:00\n")
    r = read_csv(spark, f"{scratch}/r", RAW_SCHEMAS["order_reviews"]).first()
    assert str(r.review_creation_date) == "2018-01-10" and str(r.review_answer_timestamp) == "2018-01-11 10:00:00"


def _csv_sources(scratch, bad_value=None):
    sources = {}
    for name in RAW_TABLES:
        header = ",".join(RAW_SCHEMAS[name].fieldNames())
        body = ""
        if name == "products":
            body = f"p1,utilidades,{bad_value or 10},100,1,100,10,10,10\n"
        if name == "order_reviews":
            body = 'r1,o1,5,,"bom, ""sim""\nchegou",2018-01-10,2018-01-11 10:00:00\n'
        write(f"{scratch}/{name}/part.csv", header + "\n" + body)
        sources[name] = f"{scratch}/{name}"
    return sources


def test_load_bronze_from_csv_then_failed_load_keeps_previous(spark, scratch):
    root = f"{scratch}/warehouse/bronze"
    counts = {r.table_name: r.row_count for r in loads.load_bronze(spark, _csv_sources(f"{scratch}/good"), root).collect()}
    assert counts["products"] == 1 and counts["order_reviews"] == 1 and counts["customers"] == 0
    first = layers.current_run(spark, root)
    comment = loads.read_bronze(spark, root)["order_reviews"].first().review_comment_message
    assert comment == 'bom, "sim"\nchegou'
    with pytest.raises(Exception):
        loads.load_bronze(spark, _csv_sources(f"{scratch}/bad", bad_value="abc"), root)
    assert layers.current_run(spark, root) == first
    assert loads.read_bronze(spark, root)["products"].count() == 1


def test_load_silver_refuses_to_publish_violations(spark, scratch):
    root = f"{scratch}/warehouse/silver"
    good = raw(spark, customers=[customer("c1")], customer_orders=[order("o1", cid="c1")])
    loads.load_silver(spark, good, root)
    first = layers.current_run(spark, root)
    bad = raw(spark, customers=[customer("c1"), customer("c1")], customer_orders=[order("o1", cid="c1")],
              order_reviews=[review("r1", "o1", score=6)])
    with pytest.raises(loads.ConstraintViolation):
        loads.load_silver(spark, bad, root)
    assert layers.current_run(spark, root) == first
    assert loads.read_silver(spark, root)["clientes"].count() == 1


def test_load_silver_is_repeatable(spark, scratch):
    tables = raw(spark, customers=[customer("c1"), customer("c2")], customer_orders=[order("o1", cid="c1")])
    a = loads.load_silver(spark, tables, f"{scratch}/one").collect()
    b = loads.load_silver(spark, tables, f"{scratch}/two").collect()
    assert sorted(a) == sorted(b)
    one = loads.read_silver(spark, f"{scratch}/one")["clientes"].collect()
    two = loads.read_silver(spark, f"{scratch}/two")["clientes"].collect()
    assert sorted(one) == sorted(two)


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up review text with quotes, commas, line breaks, padding and emptiness.
    texts = [None, "", " padded ", 'a "quoted", text', "two\nlines", "crlf\r\nline", "emoji 👍", "\u0001x"]
    rows = [review(f"r{i}", message=t) for i, t in enumerate(texts)]
    df = raw(spark, order_reviews=rows)["order_reviews"]
    export_csv(df, f"{scratch}/out")
    back = read_exported_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(back.collect(), key=lambda r: r.review_id) == sorted(df.collect(), key=lambda r: r.review_id)


def test_publish_gold_exports_writes_six_views(spark, scratch):
    tables = raw(spark, customers=[customer("c1")], customer_orders=[order("o1", cid="c1")])
    loads.load_silver(spark, tables, f"{scratch}/silver")
    counts = loads.publish_gold_exports(spark, loads.read_silver(spark, f"{scratch}/silver"), f"{scratch}/gold")
    assert {r.view_name: r.row_count for r in counts.collect()} == {
        "fato_vendas": 0, "fato_pagamentos": 0, "dim_clientes": 1, "dim_vendedores": 0, "dim_produtos": 0,
        "dim_geolocalizacao": 0,
    }
    assert spark.table("dim_clientes").count() == 1
    with open(next(os.path.join(f"{scratch}/gold/dim_clientes", f) for f in os.listdir(f"{scratch}/gold/dim_clientes")
                   if f.endswith(".csv"))) as f:
        assert f.readline().strip() == "id_unico_cliente,id_cliente,prefixo_cep_cliente,cidade_cliente,estado_cliente,regiao_cliente"


def test_parquet_source_missing_a_column_fails_the_load(spark, scratch):
    from vitrine.sources.tables import read_raw_source

    folder = f"{scratch}/src"
    tables = raw(spark, customers=[customer("c1")])
    for name, df in tables.items():
        (df.drop("customer_state") if name == "customers" else df).write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(Exception):
        sources = {name: read_raw_source(spark, folder, name) for name in RAW_TABLES}
        loads.load_bronze(spark, sources, f"{scratch}/bronze")
    assert layers.current_run(spark, f"{scratch}/bronze") is None


def test_compressed_export_keeps_every_value(spark, scratch):
    rows = [("a", 'line "one"\nline two'), ("b", ""), ("c", None), ("d", " x ")]
    table = spark.createDataFrame(rows, "id string, text string")
    export_csv(table, f"{scratch}/export", compression="gzip")
    files = [name for name in os.listdir(f"{scratch}/export") if name.startswith("part-")]
    assert files and all(name.endswith(".csv.gz") for name in files)
    assert sorted(map(tuple, read_exported_csv(spark, f"{scratch}/export", table.schema).collect())) == rows
