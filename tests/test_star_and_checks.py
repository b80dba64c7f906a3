"""Star schema, constraints and quality checks on hand-made rows."""

import datetime as dt

from helpers import customer, item, order, payment, product, raw, review
from vitrine.plans import bronze_quality as bq
from vitrine.plans import silver, validation
from vitrine.plans import silver_quality as sq


def clean(tables):
    return silver.build_silver(tables)


def test_constraints(spark):
    t = raw(
        spark,
        customers=[customer("c1"), customer("c1 "), customer("c2")],
        customer_orders=[order("o1", cid=None), order("o2", cid="c9"), order("o3", cid="c2")],
        order_reviews=[review(f"r{s}", "o1", score=s) for s in (0, 1, 5, 6)] + [review("rn", "o1", score=None)],
        order_items=[item("o1", 1), item("o1", 1), item("o1", None)],
        products=[product("p1")],
        sellers=[("s1", "01001", "x", "SP")],
    )
    s = clean(t)
    pk = {(r.table_name, r.key_1, r.key_2): r.row_count for r in validation.primary_key_violations(s).collect()}
    assert pk == {("clientes", "c1", None): 2, ("pedidos_itens", "o1", "1"): 2, ("pedidos_itens", "o1", None): 1}
    fk = {(r.child_table, r.child_column, r.key_value): r.row_count for r in validation.foreign_key_violations(s).collect()}
    assert fk == {("pedidos", "id_cliente", "c9"): 1}
    scores = sorted(r.nota for r in validation.review_score_violations(s["pedidos_avaliacoes"]).collect())
    assert scores == [0, 6]
    assert sq.silver_orders_without_customer_count(s).first()["count"] == 2


def test_duplicates_and_orphans(spark):
    t = raw(
        spark,
        customers=[customer(k) for k in ("a", "a", "a", "b")] + [(None, "u", "01001", "x", "SP")] * 2,
        order_reviews=[review("a", "o1"), review("a", "o1"), review("a", "o2"), review("b")]
        + [review(None)] * 2,
        customer_orders=[order("o1", cid=None), order("o2", cid="a"), order("o3", cid=" a")],
    )
    assert bq.customer_id_duplicates(t).first().diferenca == 2
    dup = bq.duplicate_review_rows(t).collect()
    assert [r.review_id for r in dup] == ["a", "a", "a"]
    assert bq.orders_without_customer_count(t).first()["count"] == 2


def test_prefix_lengths_and_domain(spark):
    t = raw(
        spark,
        customers=[customer("c1", zip_code=" 01001"), customer("c2", zip_code=""), customer("c3", zip_code=None)]
        + [customer(f"s{i}", state=s) for i, s in enumerate(["SP", "sp", "XX", "XX", None, "SP "])],
        sellers=[("s1", " 01001", "x", "SP"), ("s2", "01001", None, "SP"), ("s3", None, "x", "SP")],
    )
    assert [r.customer_id for r in bq.customer_prefix_bad_length(t).collect()] == ["c2"]
    assert [r.seller_id for r in bq.seller_prefix_bad_length(t).collect()] == ["s1"]
    assert sorted(r.customer_state for r in bq.customer_states_out_of_domain(t).collect()) == ["SP ", "XX", "sp"]
    assert [r.seller_id for r in bq.sellers_null_place(t).collect()] == ["s2"]


def test_frequency_share_is_exact(spark):
    t = raw(spark, customer_orders=[order(f"a{i}", status="delivered") for i in range(137)]
            + [order(f"b{i}", status=None) for i in range(23)])
    rows = bq.order_status_frequency(t).collect()
    assert [(r.order_status, r.contagem, str(r.percentual)) for r in rows] == [
        ("delivered", 137, "85.63"), (None, 23, "14.38")
    ]


def test_out_of_sequence_skips_null_pairs(spark):
    t = raw(spark, customer_orders=[
        order("o1", purchase="2018-01-05 00:00:00", approved=None, carrier="2018-01-01 00:00:00",
              delivered="2018-01-02 00:00:00"),
        order("o2", purchase="2018-01-05 00:00:00", approved="2018-01-04 00:00:00"),
        order("o3", purchase="2018-01-05 00:00:00", approved="2018-01-05 00:00:00"),
    ])
    assert [r.order_id for r in bq.orders_out_of_sequence(t).collect()] == ["o2"]
    rate = bq.orders_out_of_sequence_rate(t).first()
    assert (rate.total, rate.inconsistentes, str(rate.percentual)) == (3, 1, "33.33")


def test_future_purchases(spark):
    t = raw(spark, customer_orders=[order("o1", purchase="2030-01-01 00:00:00"), order("o2")])
    assert [r.order_id for r in bq.orders_future_purchase(t).collect()] == ["o1"]
    assert bq.orders_future_purchase(t, dt.datetime(2040, 1, 1)).count() == 0


def test_unpaid_delivered_orders(spark):
    t = raw(
        spark,
        customer_orders=[order(o, status="delivered") for o in ("o1", "o2", "o3", "o4")]
        + [order("o5", status=" delivered")],
        order_payments=[payment("o1", value="0.00"), payment("o2", value="5.00"), payment("o2", 2, value="-5.00"),
                        payment("o3", value=None), payment("o5", value="0.00")],
    )
    assert sorted(r.order_id for r in bq.unpaid_delivered_orders(t).collect()) == ["o1", "o2"]
    assert sorted(r.id_pedido for r in sq.silver_unpaid_delivered_orders(clean(t)).collect()) == ["o1", "o2", "o5"]


def test_reconciliation_tolerance_and_null_freight(spark):
    t = raw(
        spark,
        order_items=[item(o, price="100.00", freight="0.00") for o in ("o1", "o2", "o3")]
        + [item("o4", 1, price="10.00", freight=None), item("o4", 2, price="5.00", freight="1.00")],
        order_payments=[payment("o1", value="100.01"), payment("o2", value="100.02"), payment("o3", value="99.98"),
                        payment("o4", value="6.00"), payment("o9", value="1.00")],
    )
    out = {r.order_id: str(r.diferenca) for r in bq.payment_reconciliation(t).collect()}
    assert out == {"o2": "0.02", "o3": "-0.02"}
    rate = bq.payment_reconciliation_rate(t).first()
    assert (rate.total_pedidos, rate.total_pedidos_valor_inconsistente, str(rate.percentual_inconsistente)) == (
        4, 2, "50.00")


def test_rates_on_empty_tables(spark):
    t = raw(spark)
    r = bq.orders_out_of_sequence_rate(t).first()
    assert (r.total, r.inconsistentes, r.percentual) == (0, None, None)
    r = bq.payment_reconciliation_rate(t).first()
    assert (r.total_pedidos, r.total_pedidos_valor_inconsistente, r.percentual_inconsistente) == (0, 0, None)


def test_sales_of_products_without_metadata_counts_pairs(spark):
    bare = ("p1", None, None, None, 3, None, None, None, None)
    t = raw(spark, products=[bare, bare, product("p2")],
            order_items=[item("o1", 1, pid="p1"), item("o1", 2, pid="p1"), item("o2", 1, pid=" p1"),
                         item("o3", 1, pid="p2")])
    assert bq.sales_of_products_without_metadata(t).first().total_vendas == 4


def test_silver_invalid_items_leaves_null_number_to_key_check(spark):
    t = raw(spark, order_items=[item("o1", None), item("o2", 0), item("o3", 1, sid=None), item("o4", 1)])
    assert sorted(r.id_pedido for r in sq.silver_invalid_items(clean(t)).collect()) == ["o2", "o3"]
    assert bq.items_bad_item_number_count(t).first()["count"] == 2


def test_suites_report_every_check(spark):
    t = raw(spark, customers=[customer("c1"), customer("c1")], customer_orders=[order("o1", cid="c1")])
    bronze = {r.check_name: r.findings for r in bq.quality_suite(t).collect()}
    assert set(bronze) == set(bq.SUITE_CHECKS) and bronze["customer_id_duplicates"] == 1
    clean_suite = {r.check_name: r.findings for r in sq.quality_suite(t, clean(t)).collect()}
    assert set(clean_suite) == set(sq.SUITE_CHECKS) and clean_suite["layer_row_counts"] == 0
