"""Cleaning rules on hand-made rows."""

from helpers import D, day, order, payment, raw, review, ts
from vitrine.plans import silver


def test_customer_prefix_and_place(spark):
    rows = [
        ("c1", "u1", " 01001", " são paulo ", "sp"),
        ("c2", "u2", "1234", "a\t", "S P"),
        ("c3", "u3", "ABCDE", "", None),
        ("c4 ", " u4", None, None, "xx"),
    ]
    out = {r.id_cliente: r for r in silver.clean_customers(raw(spark, customers=rows)["customers"]).collect()}
    assert [out[k].prefixo_cep_cliente for k in ("c1", "c2", "c3", "c4")] == ["01001", None, "ABCDE", None]
    assert out["c1"].cidade_cliente == "SÃO PAULO"
    assert out["c2"].cidade_cliente == "A\t"  # tabs are not trimmed
    assert out["c3"].cidade_cliente == "" and out["c3"].estado_cliente is None
    assert out["c4"].id_unico_cliente == "u4" and out["c4"].estado_cliente == "XX"
    assert out["c1"].dwh_data_hora_criacao == ts("2025-01-01 00:00:00")


def test_seller_prefix_has_no_length_rule(spark):
    rows = [("s1", "1234", " são paulo", "sp")]
    r = silver.clean_sellers(raw(spark, sellers=rows)["sellers"]).first()
    assert (r.prefixo_cep_vendedor, r.cidade_vendedor, r.estado_vendedor) == ("1234", "SÃO PAULO", "SP")


def test_product_categories(spark):
    cats = ["la cuisine", "la_cuisine", " cool_stuff", None, "", "LA CUISINE "]
    rows = [(f"p{i}", c, 1, 1, 1, 1, 1, 1, 1) for i, c in enumerate(cats)]
    out = {r.id_produto: r.categoria for r in silver.clean_products(raw(spark, products=rows)["products"]).collect()}
    assert [out[f"p{i}"] for i in range(len(cats))] == [
        "COZINHA", "LA_CUISINE", "MISCELÂNEA", "NÃO INFORMADO", "", "COZINHA"
    ]


def test_order_status_recoding(spark):
    statuses = [" Delivered", "cancelled", None, "", "shipped", "DELIVERED "]
    rows = [order(f"o{i}", status=s) for i, s in enumerate(statuses)]
    out = {r.id_pedido: r.status_pedido for r in silver.clean_orders(raw(spark, customer_orders=rows)["customer_orders"]).collect()}
    assert [out[f"o{i}"] for i in range(len(statuses))] == [
        "ENTREGUE", "INVÁLIDO", "INVÁLIDO", "INVÁLIDO", "DESPACHADO", "ENTREGUE"
    ]


def test_payment_type_recoding_keeps_untrimmed_boleto(spark):
    kinds = [" credit_card", " boleto", "pix", None, "voucher ", "Debit_Card"]
    rows = [payment(f"o{i}", kind=k) for i, k in enumerate(kinds)]
    out = {r.id_pedido: r.forma_pagamento for r in silver.clean_payments(raw(spark, order_payments=rows)["order_payments"]).collect()}
    assert [out[f"o{i}"] for i in range(len(kinds))] == ["CREDITO", " BOLETO", "INVÁLIDO", "INVÁLIDO", "VOUCHER ", "DEBITO"]


def test_payment_order_id_is_not_trimmed(spark):
    r = silver.clean_payments(raw(spark, order_payments=[payment(" o1")])["order_payments"]).first()
    assert r.id_pedido == " o1"


def test_geolocation_most_frequent_row(spark):
    a = (" 01001", D("-23.500000"), D("-46.600000"), "são paulo", "sp")
    b = ("01001", D("-23.400000"), D("-46.600000"), "sao paulo", "SP")
    tie1 = ("02000", D("1.000000"), None, "x", "SP")
    tie2 = ("02000", D("1.000000"), D("2.000000"), "x", "SP")
    nulls = (None, None, None, None, None)
    rows = [a, a, b, tie1, tie2, nulls, nulls]
    out = {r.prefixo_cep: r for r in silver.clean_geolocation(raw(spark, geolocation=rows)["geolocation"]).collect()}
    assert (out["01001"].latitude, out["01001"].cidade, out["01001"].estado) == (D("-23.500000"), "SÃO PAULO", "SP")
    assert out["02000"].longitude == D("2.000000")  # NULL sorts last in ties
    assert None in out and len(out) == 3


def test_geolocation_ignores_input_order(spark):
    rows = [("01001", D(f"{i % 3}.000000"), D("1.000000"), "c", "s") for i in range(30)]
    forward = silver.clean_geolocation(raw(spark, geolocation=rows)["geolocation"]).collect()
    backward = silver.clean_geolocation(raw(spark, geolocation=rows[::-1])["geolocation"]).collect()
    assert forward == backward and forward[0].latitude == D("0.000000")


def test_reviews_keep_earliest_and_label_missing_text(spark):
    rows = [
        review("r1", created="2018-01-03", message="later"),
        review("r1", created="2018-01-02", title=None, message=""),
        review("r1", created=None, message="no date"),
        review("r2", oid="o2", created="2018-01-02", answered="2018-01-05 00:00:00", score=3),
        review("r2", oid="o1", created="2018-01-02", answered="2018-01-05 00:00:00", score=4),
        review("r3", created="2018-01-02"),
        review("r3", created="2018-01-02"),
    ]
    out = {r.id_avaliacao: r for r in silver.clean_reviews(raw(spark, order_reviews=rows)["order_reviews"]).collect()}
    assert out["r1"].data_envio_formulario == day("2018-01-02")
    assert (out["r1"].titulo, out["r1"].comentario) == ("N/SA", "")
    assert out["r2"].id_pedido == "o1"  # shared id survives on the smallest order id
    assert len(out) == 3


def test_row_preserving_cleaners_keep_every_row(spark):
    tables = raw(
        spark,
        customer_orders=[order("o1"), order("o1"), order(" o1")],
        order_payments=[payment("o1"), payment("o1"), payment(None, seq=None, kind=None, value=None)],
    )
    assert silver.clean_orders(tables["customer_orders"]).count() == 3
    assert silver.clean_payments(tables["order_payments"]).count() == 3


def test_load_time_ignores_time_zones(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        r = silver.clean_orders(raw(spark, customer_orders=[order("o1")])["customer_orders"]).first()
        assert r.dwh_data_hora_criacao == ts("2025-01-01 00:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
