"""Reports and joined views on small rows whose results are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from helpers import customer, item, order, payment, raw
from vitrine.plans import bronze_quality, reports, silver


def clean(spark, **tables):
    rows = raw(spark, **tables)
    return {silver.CLEAN_NAMES[n]: silver.CLEANERS[n](rows[n]) for n in rows}


def seller(sid, state="SP"):
    return (sid, "01001", "sao paulo", state)


def test_unknown_people_are_no_repeat_buyers(spark):
    unknown = [(f"c{k}", None, "01001", "sao paulo", "SP") for k in (1, 2)]
    c = clean(
        spark, customers=[*unknown, customer("c3", unique="u"), customer("c4", unique="u")],
        customer_orders=[order(f"o{k}", f"c{k}") for k in (1, 2, 3, 4)], order_payments=[payment("o3"), payment("o4")],
    )
    got = reports.customer_repeat_purchases(c["pedidos"], c["clientes"], c["pedidos_pagamentos"]).collect()
    assert [(r.id_unico_cliente, r.n_pedidos, r.total_pago, r.comprador_recorrente) for r in got] == [
        ("u", 2, Decimal("22.00"), 1)
    ]


def test_payments_are_reconciled_to_the_cent(spark):
    rows = raw(
        spark, order_items=[item(f"o{k}") for k in (1, 2, 3)],
        order_payments=[payment("o1"), payment("o2", value="11.01"), payment("o3", value="11.02"), payment("o4")],
    )
    found = bronze_quality.payment_reconciliation(rows).collect()
    assert [(r.order_id, r.total_itens, r.total_pago, r.diferenca) for r in found] == [
        ("o3", Decimal("11.00"), Decimal("11.02"), Decimal("0.02"))
    ]
    rate = bronze_quality.payment_reconciliation_rate(rows).first()
    assert tuple(rate) == (3, 1, Decimal("33.33"))
