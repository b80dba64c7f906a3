"""Reports on baskets, returning people, city names and delivery risk."""

from __future__ import annotations

import pytest
from helpers import customer, item, order, raw
from oracle import diff
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import cities, delivery_risk, shopping, silver
from vitrine.sources.tables import read_raw_tables

REPORTS = {
    "products_bought_together": shopping.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_cohort_retention": shopping.CUSTOMER_COHORT_RETENTION_SQL,
    "freight_by_distance": shopping.FREIGHT_BY_DISTANCE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, data_dir, name, folder):
    assert diff(getattr(jobs, name)(spark, f"{data_dir}/{folder}"), REPORTS[name], f"{data_dir}/{folder}") is None


def test_repeated_lines_count_once(spark):
    items = [item("o1", 1, "a"), item("o1", 2, "a"), item("o1", 3, "b"), item("o2", 1, "b"), item("o2", 2, None), item("o3", 1, "c")]
    found = shopping.products_bought_together(silver.clean_items(raw(spark, order_items=items)["order_items"])).collect()
    assert [tuple(r) for r in found] == [("a", "b", 1, 1, 2, 1.0, 0.5, 1.5)]


def test_large_orders_are_paired_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(shopping, "PAIRED_AT_ONCE", 3)
    items = [item("big", k, f"p{k:02}") for k in range(20)] + [item("o2", 1, "p01"), item("o2", 2, "p02"), item("o3", 1, "z")]
    found = shopping.products_bought_together(silver.clean_items(raw(spark, order_items=items)["order_items"])).collect()
    expected = {(f"p{a:02}", f"p{b:02}"): 1 for b in range(20) for a in range(b)} | {("p01", "p02"): 2}
    assert len(found) == len(expected) and {(r.product_a, r.product_b): r.orders_together for r in found} == expected


def test_cohorts(spark):
    rows = raw(
        spark, customers=[customer("c1", unique="u"), customer("c2", unique="u"), customer("c3"), ("c4", None, None, None, None)],
        customer_orders=[
            order("o1", "c1"), order("o2", "c2", purchase="2018-03-31 23:59:59"), order("o3", "c3"), order("o4", "c4"),
        ],
    )
    found = shopping.customer_cohort_retention(
        silver.clean_orders(rows["customer_orders"]), silver.clean_customers(rows["customers"])
    ).collect()
    assert sorted((r.months_since, r.cohort_people, r.active_people, r.orders, str(r.retention_pct)) for r in found) == [
        (0, 2, 2, 2, "100.00"), (2, 2, 1, 1, "50.00")
    ]


def test_spellings_of_a_city_get_one_name(spark):
    names = [("São  Paulo", "SP")] * 2 + [("sao paulo - sp", "SP"), ("São Paulo\t", "SP"), ("sao paulo", "RJ"), ("x", None), (None, "SP")]
    rows = raw(spark, customers=[customer(f"c{k}", city=city, state=state) for k, (city, state) in enumerate(names)])
    clean = {silver.CLEAN_NAMES[n]: silver.CLEANERS[n](t) for n, t in rows.items()}
    found = cities.city_name_reconciliation(clean["clientes"], clean["vendedores"], clean["geolocalizacao"]).collect()
    assert {(r.state, r.city): (r.row_count, r.standard_city) for r in found} == {
        ("SP", "SÃO  PAULO"): (2, "SÃO PAULO"), ("SP", "SAO PAULO - SP"): (1, "SÃO PAULO"),
        ("SP", "SÃO PAULO\t"): (1, "SÃO PAULO"), ("RJ", "SAO PAULO"): (1, "SAO PAULO"), (None, "X"): (1, "X"),
    }


def test_delivery_risk_ranks_late_orders_first_and_ignores_what_comes_later(spark, data_dir):
    tables = read_raw_tables(spark, f"{data_dir}/sf0.01", ["customer_orders", "order_items", "customers", "sellers"])
    orders, *others = (silver.CLEANERS[n](t) for n, t in tables.items())
    scored = delivery_risk.late_delivery_risk(orders, *others).toPandas().set_index("id_pedido")
    known = scored.dropna()
    ranks, late = known.late_risk.rank(), known.was_late == 1
    pairs = late.sum() * (~late).sum()
    assert (ranks[late].sum() - late.sum() * (late.sum() + 1) / 2) / pairs > 0.84
    assert abs(known.late_risk.mean() - late.mean()) < 0.05
    changed = orders.selectExpr(
        "* except (data_hora_entrega, status_pedido)", "'CRIADO' AS status_pedido",
        f"if(data_hora_compra < timestamp_ntz'{delivery_risk.SPLIT}', data_hora_entrega, null) AS data_hora_entrega",
    )
    other = delivery_risk.late_delivery_risk(changed, *others).toPandas().set_index("id_pedido")
    assert other.was_late.isna().all()
    assert (other.late_risk - scored.late_risk).abs().max() < 1e-9


def test_delivery_risk_without_a_past(spark):
    rows = raw(spark, customer_orders=[order("o1", purchase="2019-08-01 00:00:00")])
    clean = {n: silver.CLEANERS[n](t) for n, t in rows.items()}
    found = delivery_risk.late_delivery_risk(*(clean[n] for n in ("customer_orders", "order_items", "customers", "sellers")))
    assert [tuple(r) for r in found.collect()] == [("o1", 0.5, None)]


def test_city_names_are_in_normal_form(spark):
    # Spellings with several accents on a letter, in an order that composing has to change, and a sign for a letter.
    odd = ["E\u0302\u0323", "A\u0301\u0316", "\u212b", "e\u0301vora \t- SP", None]
    table = spark.createDataFrame([("SP", x) for x in odd], "state string, city string").select(cities.tidy_city(F.col("city"), F.col("state")))
    assert [r[0] for r in table.collect()] == ["\u1ec6", "\u00c1\u0316", "\u00c5", "\u00e9vora", None]
