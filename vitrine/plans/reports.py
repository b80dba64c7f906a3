"""Business reports over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numeric import exact_percent
from vitrine.operators.joins import skew_join
from vitrine.plans import gold
from vitrine.plans.silver import with_clean_tables


def sales_by_region_month(items: DataFrame, orders: DataFrame, customers_dim: DataFrame,
                          sellers_dim: DataFrame) -> DataFrame:
    """Monthly sales per buyer region and seller region.

    Grain: purchase month (first day), buyer region, seller region; a NULL
    region is its own group. Counted at item level, from items joined to
    their orders (not from the sales fact, whose rows repeat per review):
    ``n_pedidos`` distinct orders, ``n_itens`` items, ``valor_itens`` and
    ``valor_frete`` sums of non-NULL amounts, ``itens_atrasados`` items of
    late orders and ``percentual_atraso`` their exact share of the items.
    """
    orders_plus = orders.select(
        "id_pedido",
        F.trunc(F.to_date("data_hora_compra"), "month").alias("mes"),
        gold.late_flag().alias("flag_atraso"),
        "id_cliente",
    ).join(customers_dim.select("id_cliente", "regiao_cliente"), "id_cliente", "left")
    items_plus = items.select("id_pedido", "id_vendedor", "preco", "valor_frete").join(
        sellers_dim.select("id_vendedor", "regiao_vendedor"), "id_vendedor", "left"
    )
    rows = items_plus.join(orders_plus, "id_pedido", "inner")
    summary = rows.groupBy("mes", "regiao_cliente", "regiao_vendedor").agg(
        F.count_distinct("id_pedido").alias("n_pedidos"),
        F.count(F.lit(1)).alias("n_itens"),
        F.sum("preco").cast("decimal(20,2)").alias("valor_itens"),
        F.sum("valor_frete").cast("decimal(20,2)").alias("valor_frete"),
        F.sum("flag_atraso").cast("long").alias("itens_atrasados"),
    )
    return summary.select("*", exact_percent("itens_atrasados", "n_itens").alias("percentual_atraso"))


# Reference SQL (DuckDB) over the raw tables registered under their names.
def seller_delivery_performance(items: DataFrame, orders: DataFrame, sellers_dim: DataFrame) -> DataFrame:
    """Delivery scorecard per seller (a NULL seller id is its own row).

    From clean items joined to their orders: ``n_pedidos`` distinct orders,
    ``n_itens`` items, ``itens_entregues`` items of delivered orders,
    ``itens_atrasados`` items delivered after the promised date,
    ``percentual_atraso`` their exact share of the delivered items,
    ``dias_entrega_total`` the summed calendar days from hand-off to
    delivery and ``entregas_medidas`` the items for which both dates are
    known (the mean transit time is their ratio). The seller's region comes
    from the seller dimension. Items are first counted per order and seller, so
    a bulk order is one row in the join. Every figure is aggregated per seller before
    any join, so a seller with a large share of the items costs one partial
    aggregate row per task.
    """
    rows = skew_join(
        items.groupBy("id_pedido", "id_vendedor").agg(F.count(F.lit(1)).alias("_itens")),
        orders.select(
            "id_pedido",
            F.col("data_hora_entrega").isNotNull().alias("_entregue"),
            gold.late_flag().alias("_atraso"),
            gold.delivery_days().alias("_dias"),
        ),
        "id_pedido",
        "inner",
    )
    per_seller = rows.groupBy("id_vendedor").agg(
        F.count(F.lit(1)).alias("n_pedidos"),
        F.sum("_itens").alias("n_itens"),
        F.sum(F.when(F.col("_entregue"), F.col("_itens")).otherwise(0)).alias("itens_entregues"),
        F.sum(F.col("_atraso") * F.col("_itens")).cast("long").alias("itens_atrasados"),
        F.coalesce(F.sum(F.col("_dias") * F.col("_itens")), F.lit(0)).cast("long").alias("dias_entrega_total"),
        F.sum(F.when(F.col("_dias").isNotNull(), F.col("_itens")).otherwise(0)).alias("entregas_medidas"),
    )
    return per_seller.join(sellers_dim.select("id_vendedor", "regiao_vendedor"), "id_vendedor", "left").select(
        "id_vendedor",
        "regiao_vendedor",
        "n_pedidos",
        "n_itens",
        "itens_entregues",
        "itens_atrasados",
        exact_percent("itens_atrasados", "itens_entregues").alias("percentual_atraso"),
        "dias_entrega_total",
        "entregas_medidas",
    )


def customer_repeat_purchases(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Repeat-buyer profile per person (``id_unico_cliente``).

    Customer ids are issued per order; the person behind them is
    ``id_unico_cliente``. From clean orders whose customer id matches a clean
    customer: ``n_pedidos`` distinct orders, ``primeira_compra`` and
    ``ultima_compra`` purchase times, ``total_pago`` the sum of those orders'
    payment totals (NULL when none was paid) and ``comprador_recorrente`` 1
    for more than one order. Orders of customers whose person is unknown belong
    to nobody and are left out. Payments are totalled per order first and every
    figure is a partial aggregate, so a person with a large share of the
    orders costs one row per task.
    """
    people = customers.select("id_cliente", "id_unico_cliente").where(F.col("id_unico_cliente").isNotNull())
    per_order = orders.select("id_pedido", "id_cliente", "data_hora_compra").join(people, "id_cliente", "inner").join(
        gold.payment_totals(payments).select("id_pedido", "total_pago"), "id_pedido", "left"
    )
    per_person = per_order.groupBy("id_unico_cliente").agg(
        F.count_distinct("id_pedido").alias("n_pedidos"),
        F.min("data_hora_compra").alias("primeira_compra"),
        F.max("data_hora_compra").alias("ultima_compra"),
        F.sum("total_pago").alias("total_pago"),
    )
    return per_person.select("*", (F.col("n_pedidos") > 1).cast("int").alias("comprador_recorrente"))


CUSTOMER_REPEAT_PURCHASES_SQL = with_clean_tables("pedidos", "clientes", "pedidos_pagamentos") + f"""
, totals AS ({gold.PAYMENT_TOTALS_ROWS_SQL}),
per_order AS (
    SELECT o.id_pedido, o.data_hora_compra, c.id_unico_cliente, t.total_pago
    FROM pedidos o JOIN clientes c ON o.id_cliente = c.id_cliente AND c.id_unico_cliente IS NOT NULL
    LEFT JOIN totals t ON o.id_pedido = t.id_pedido)
SELECT id_unico_cliente, CAST(count(DISTINCT id_pedido) AS BIGINT) AS n_pedidos,
       min(data_hora_compra) AS primeira_compra, max(data_hora_compra) AS ultima_compra,
       CAST(sum(total_pago) AS DECIMAL(30,2)) AS total_pago,
       CASE WHEN count(DISTINCT id_pedido) > 1 THEN 1 ELSE 0 END AS comprador_recorrente
FROM per_order GROUP BY id_unico_cliente
"""
