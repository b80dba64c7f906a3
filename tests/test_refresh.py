"""Named warehouses: refreshed from CSV files, added to, and readable after a failed load."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import customer, item, order, payment, product, raw, review

from vitrine.operators.cleaning import LOAD_TIME_COLUMN
from vitrine.plans import loads, silver
from vitrine.plans.arrivals import add_arrival
from vitrine.refresh import read_exports, refresh
from vitrine.sources import layers
from vitrine.sources.files import export_csv

FIRST, SECOND = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)


def test_refresh_from_csv_and_failed_second_load(spark, scratch):
    tables = raw(
        spark, customers=[customer("c1", city='rio "de"\njaneiro')], customer_orders=[order("o1")], products=[product("p1")],
        sellers=[("s1", "01001", "", "SP")], order_items=[item("o1")], order_payments=[payment("o1")],
    )
    sources = {name: f"{scratch}/csv/{name}.csv" for name in tables}
    for name, path in sources.items():
        export_csv(tables[name], path)
    home, out = f"{scratch}/home", f"{scratch}/out"
    found = {(r.stage, r.name): r.figure for r in refresh(spark, home, sources, out, FIRST).collect()}
    assert found["bronze", "customers"] == found["silver", "clientes"] == found["gold", "fato_vendas"] == 1
    assert found["bronze_quality", "customers_null_city"] == 0
    twice = {**sources, "customers": tables["customers"].union(tables["customers"])}
    with pytest.raises(loads.ConstraintViolation):
        refresh(spark, home, twice, out, SECOND)
    assert loads.read_silver(spark, f"{home}/silver")["clientes"].first().cidade_cliente == 'RIO "DE"\nJANEIRO'
    assert read_exports(spark, home, out)["fato_vendas"].count() == 1


def rows(layer, name):
    return {tuple(r) for r in layer[name].collect()}


def test_arrival_gives_the_layer_of_a_full_load(spark, scratch):
    point = ("01001", 1, 1, "SAO PAULO", "SP")
    places = [("01001", 2, 2, "SAO PAULO", "SP"), ("02002", 3, 3, "SANTOS", "SP")]
    first = raw(
        spark, customers=[customer("c1")], customer_orders=[order("o1")], order_payments=[payment("o1")],
        order_reviews=[review("r1", created="2018-02-01"), review("r2")], geolocation=[_point(*point)],
    )
    second = raw(
        spark, customers=[customer("c2")], customer_orders=[order("o2", "c2")], order_payments=[payment("o2"), payment("o2")],
        order_reviews=[review("r1", "o2", 1, created="2018-01-01"), review("r2", answered="2018-03-01 00:00:00"), review("r3", "o2")],
        geolocation=[_point(*places[0]), _point(*places[0]), _point(*places[1])],
    )
    loads.load_silver(spark, first, scratch, FIRST)
    counts = {r.table_name: tuple(r)[1:] for r in add_arrival(spark, first, second, scratch, "week 2", SECOND).collect()}
    assert counts["pedidos_avaliacoes"] == (2, 1, 1, 3)
    assert counts["geolocalizacao"] == (1, 1, 1, 2)
    assert counts["pedidos_pagamentos"] == (1, 2, 0, 3)
    assert counts["vendedores"] == (0, 0, 0, 0)
    layer = loads.read_silver(spark, scratch)
    whole = silver.build_silver({name: first[name].union(second[name]) for name in first})
    for name, table in whole.items():
        assert sorted(map(str, table.drop(LOAD_TIME_COLUMN).collect())) == sorted(
            map(str, layer[name].drop(LOAD_TIME_COLUMN).collect())
        )
    stamps = {r.id_avaliacao: r[LOAD_TIME_COLUMN] for r in layer["pedidos_avaliacoes"].collect()}
    assert stamps == {"r1": SECOND, "r2": FIRST, "r3": SECOND}
    # The same arrival again changes nothing; one that breaks a key isn't published.
    again = {r.table_name: tuple(r)[1:] for r in add_arrival(spark, first, second, scratch, "week 2", SECOND).collect()}
    assert again == counts
    with pytest.raises(loads.ConstraintViolation):
        add_arrival(spark, first, second, scratch, "week 3", SECOND)
    assert rows(loads.read_silver(spark, scratch), "pedidos") == rows(layer, "pedidos")


def test_arrival_leaves_files_of_unchanged_reviews(spark, scratch):
    first = raw(spark, customers=[customer("c1")], customer_orders=[order("o1")], order_reviews=[review("r1"), review("r2")])
    later = review("r1", answered="2018-03-01 00:00:00")
    second = raw(spark, order_payments=[payment("o1")], order_reviews=[later, review("r3")])
    loads.load_silver(spark, first, scratch, FIRST)
    full = layers.current_run(spark, scratch)
    counts = {r.table_name: tuple(r)[1:] for r in add_arrival(spark, first, second, scratch, "week 2", SECOND).collect()}
    assert counts["pedidos_avaliacoes"] == (2, 1, 0, 3)
    run = layers.current_run(spark, scratch)
    assert layers.run_parts(spark, scratch, run, ["pedidos_avaliacoes"]) == {"pedidos_avaliacoes": [full, run]}
    unknown = raw(spark, order_payments=[payment("o8"), payment("o8"), payment("o9"), payment("o1")])
    with pytest.raises(loads.ConstraintViolation, match="'primary_key': 0, 'foreign_key': 2"):
        add_arrival(spark, first, unknown, scratch, "week 3", SECOND)


def _point(prefix, latitude, longitude, city, state):
    from decimal import Decimal

    return (prefix, Decimal(latitude), Decimal(longitude), city, state)
