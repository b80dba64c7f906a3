"""The clean layer: standardise, recode and deduplicate the raw tables.

Six tables keep every raw row (narrow projections, no shuffle). Geolocation is
reduced to its most frequent point per postal prefix and reviews to their
earliest answer per review id; both reductions are partial aggregates.
Every clean row carries the load time ``dwh_data_hora_criacao``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import recode, strip_spaces
from vitrine.operators.cleaning import keep_first, load_time, most_frequent
from vitrine.plans.codes import (
    CATEGORY_RECODES,
    INVALID_LABEL,
    MISSING_TEXT,
    ORDER_STATUS_LABELS,
    PAYMENT_TYPE_LABELS,
    PAYMENT_TYPES_KEPT,
    UNINFORMED_CATEGORY,
)

# Raw table -> clean table.
CLEAN_NAMES = {
    "customers": "clientes",
    "sellers": "vendedores",
    "products": "produtos",
    "customer_orders": "pedidos",
    "order_payments": "pedidos_pagamentos",
    "order_items": "pedidos_itens",
    "order_reviews": "pedidos_avaliacoes",
    "geolocation": "geolocalizacao",
}


def clean_customers(customers: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Trimmed ids; the trimmed postal prefix only when exactly 5 characters;
    trimmed, upper-cased city and state."""
    prefix = strip_spaces("customer_zip_code_prefix")
    return customers.select(
        strip_spaces("customer_id").alias("id_cliente"),
        strip_spaces("customer_unique_id").alias("id_unico_cliente"),
        F.when(F.length(prefix) == 5, prefix).alias("prefixo_cep_cliente"),
        F.upper(strip_spaces("customer_city")).alias("cidade_cliente"),
        F.upper(strip_spaces("customer_state")).alias("estado_cliente"),
        load_time(as_of).alias("dwh_data_hora_criacao"),
    )


def clean_sellers(sellers: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Trimmed id and prefix (any length); trimmed, upper-cased city and state."""
    return sellers.select(
        strip_spaces("seller_id").alias("id_vendedor"),
        strip_spaces("seller_zip_code_prefix").alias("prefixo_cep_vendedor"),
        F.upper(strip_spaces("seller_city")).alias("cidade_vendedor"),
        F.upper(strip_spaces("seller_state")).alias("estado_vendedor"),
        load_time(as_of).alias("dwh_data_hora_criacao"),
    )


def clean_products(products: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Trimmed id; upper-cased trimmed category with the recodings applied
    and a missing category labelled; numeric attributes unchanged."""
    category = F.upper(strip_spaces("product_category_name"))
    return products.select(
        strip_spaces("product_id").alias("id_produto"),
        F.when(F.col("product_category_name").isNull(), F.lit(UNINFORMED_CATEGORY))
        .otherwise(recode(category, CATEGORY_RECODES, default=category))
        .alias("categoria"),
        F.col("product_name_lenght").alias("qtde_caracteres_nome"),
        F.col("product_description_lenght").alias("qtde_caracteres_descricao"),
        F.col("product_photos_qty").alias("qtde_fotos"),
        F.col("product_weight_g").alias("peso_g"),
        F.col("product_length_cm").alias("comprimento_cm"),
        F.col("product_height_cm").alias("altura_cm"),
        F.col("product_width_cm").alias("largura_cm"),
        load_time(as_of).alias("dwh_data_hora_criacao"),
    )


def clean_orders(orders: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Trimmed ids and the status recoded to the Portuguese label set;
    milestones unchanged, out-of-order and future times included."""
    status = F.upper(strip_spaces("order_status"))
    return orders.select(
        strip_spaces("order_id").alias("id_pedido"),
        strip_spaces("customer_id").alias("id_cliente"),
        recode(status, ORDER_STATUS_LABELS, default=INVALID_LABEL).alias("status_pedido"),
        F.col("order_purchase_timestamp").alias("data_hora_compra"),
        F.col("order_approved_at").alias("data_hora_aprovacao"),
        F.col("order_delivered_carrier_date").alias("data_hora_envio"),
        F.col("order_delivered_customer_date").alias("data_hora_entrega"),
        F.col("order_estimated_delivery_date").alias("previsao_entrega"),
        load_time(as_of).alias("dwh_data_hora_criacao"),
    )


def clean_payments(payments: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The payment type recoded; the order id is kept exactly as given."""
    upper = F.upper("payment_type")
    kind = strip_spaces(upper)
    label = recode(kind, PAYMENT_TYPE_LABELS, default=F.when(kind.isin(list(PAYMENT_TYPES_KEPT)), upper).otherwise(
        F.lit(INVALID_LABEL)
    ))
    return payments.select(
        F.col("order_id").alias("id_pedido"),
        F.col("payment_sequential").alias("n_pagamento_sequencial"),
        label.alias("forma_pagamento"),
        F.col("payment_installment").alias("parcelas"),
        F.col("payment_value").alias("valor_pagamento"),
        load_time(as_of).alias("dwh_data_hora_criacao"),
    )


def clean_items(items: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The order, product and seller ids trimmed; everything else unchanged."""
    return items.select(
        strip_spaces("order_id").alias("id_pedido"),
        F.col("order_item_id").alias("id_item_pedido"),
        strip_spaces("product_id").alias("id_produto"),
        strip_spaces("seller_id").alias("id_vendedor"),
        F.col("shipping_limit_date").alias("data_hora_limite_envio"),
        F.col("price").alias("preco"),
        F.col("freight_value").alias("valor_frete"),
        load_time(as_of).alias("dwh_data_hora_criacao"),
    )


def clean_geolocation(geolocation: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per trimmed postal prefix (NULL is one group): the cleaned
    point that occurs most often, ties to the smallest latitude, longitude,
    city, state (ascending, NULLs last). City and state are upper-cased but
    not trimmed."""
    cleaned = geolocation.select(
        strip_spaces("geolocation_zip_code_prefix").alias("prefixo_cep"),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
        F.upper("geolocation_city").alias("cidade"),
        F.upper("geolocation_state").alias("estado"),
    )
    picked = most_frequent(cleaned, "prefixo_cep", ["latitude", "longitude", "cidade", "estado"])
    return picked.select("*", load_time(as_of).alias("dwh_data_hora_criacao"))


# Order that decides which raw review row survives for a review id.
REVIEW_ORDER = (
    "review_creation_date",
    "review_answer_timestamp",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
)


def first_reviews(reviews: DataFrame) -> DataFrame:
    """The raw review row kept per review id: earliest creation date, then
    earliest answer, then smallest order id, score, title, comment
    (ascending, NULLs last). Exact repeats collapse."""
    return keep_first(reviews, "review_id", REVIEW_ORDER)


def review_scores(reviews: DataFrame) -> DataFrame:
    """``id_avaliacao, id_pedido, nota`` of the row :func:`clean_reviews`
    keeps per review id, without reading the text columns.

    Rows tied on creation date, answer time, order id and score agree on the
    order id and score, so the first four order columns alone decide both
    values; the title and comment only break ties between rows that give the
    same answer here.
    """
    leading = REVIEW_ORDER[:4]
    kept = keep_first(reviews.select("review_id", *leading), "review_id", leading)
    return kept.select(
        F.col("review_id").alias("id_avaliacao"), F.col("order_id").alias("id_pedido"),
        F.col("review_score").alias("nota"),
    )


def label_reviews(kept: DataFrame) -> DataFrame:
    """Clean review columns from kept raw rows (no load-time column)."""
    return kept.select(
        F.col("review_id").alias("id_avaliacao"),
        F.col("order_id").alias("id_pedido"),
        F.col("review_score").alias("nota"),
        F.coalesce("review_comment_title", F.lit(MISSING_TEXT)).alias("titulo"),
        F.coalesce("review_comment_message", F.lit(MISSING_TEXT)).alias("comentario"),
        F.col("review_creation_date").alias("data_envio_formulario"),
        F.col("review_answer_timestamp").alias("data_hora_resposta_formulario"),
    )


def clean_reviews(reviews: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per review id (see :func:`first_reviews`), with a missing
    title or comment labelled. Ids are not trimmed."""
    return label_reviews(first_reviews(reviews)).select("*", load_time(as_of).alias("dwh_data_hora_criacao"))


CLEANERS = {
    "customers": clean_customers,
    "sellers": clean_sellers,
    "products": clean_products,
    "customer_orders": clean_orders,
    "order_payments": clean_payments,
    "order_items": clean_items,
    "order_reviews": clean_reviews,
    "geolocation": clean_geolocation,
}


def build_silver(raw: Mapping[str, DataFrame], as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All eight clean tables, keyed by clean name, from the raw tables."""
    return {CLEAN_NAMES[name]: clean(raw[name], as_of) for name, clean in CLEANERS.items()}


# Reference SQL (DuckDB) for the clean tables over the raw tables registered
# as views under their own names. The load time is the default as_of.
_AS_OF_SQL = "TIMESTAMP '2025-01-01 00:00:00'"

CLEAN_CUSTOMERS_SQL = f"""
SELECT trim(customer_id, ' ') AS id_cliente,
       trim(customer_unique_id, ' ') AS id_unico_cliente,
       CASE WHEN length(trim(customer_zip_code_prefix, ' ')) = 5 THEN trim(customer_zip_code_prefix, ' ') END
           AS prefixo_cep_cliente,
       upper(trim(customer_city, ' ')) AS cidade_cliente,
       upper(trim(customer_state, ' ')) AS estado_cliente,
       {_AS_OF_SQL} AS dwh_data_hora_criacao
FROM customers
"""

CLEAN_SELLERS_SQL = f"""
SELECT trim(seller_id, ' ') AS id_vendedor,
       trim(seller_zip_code_prefix, ' ') AS prefixo_cep_vendedor,
       upper(trim(seller_city, ' ')) AS cidade_vendedor,
       upper(trim(seller_state, ' ')) AS estado_vendedor,
       {_AS_OF_SQL} AS dwh_data_hora_criacao
FROM sellers
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT trim(product_id, ' ') AS id_produto,
       CASE WHEN product_category_name IS NULL THEN 'NÃO INFORMADO'
            WHEN upper(trim(product_category_name, ' ')) = 'LA CUISINE' THEN 'COZINHA'
            WHEN upper(trim(product_category_name, ' ')) = 'COOL_STUFF' THEN 'MISCELÂNEA'
            ELSE upper(trim(product_category_name, ' ')) END AS categoria,
       product_name_lenght AS qtde_caracteres_nome,
       product_description_lenght AS qtde_caracteres_descricao,
       product_photos_qty AS qtde_fotos,
       product_weight_g AS peso_g,
       product_length_cm AS comprimento_cm,
       product_height_cm AS altura_cm,
       product_width_cm AS largura_cm,
       {_AS_OF_SQL} AS dwh_data_hora_criacao
FROM products
"""

CLEAN_ORDERS_SQL = f"""
SELECT trim(order_id, ' ') AS id_pedido,
       trim(customer_id, ' ') AS id_cliente,
       CASE upper(trim(order_status, ' '))
            WHEN 'UNAVAILABLE' THEN 'INDISPONÍVEL' WHEN 'SHIPPED' THEN 'DESPACHADO'
            WHEN 'INVOICED' THEN 'PROCESSADO' WHEN 'CREATED' THEN 'CRIADO'
            WHEN 'APPROVED' THEN 'APROVADO' WHEN 'PROCESSING' THEN 'EM PROCESSAMENTO'
            WHEN 'DELIVERED' THEN 'ENTREGUE' WHEN 'CANCELED' THEN 'CANCELADO'
            ELSE 'INVÁLIDO' END AS status_pedido,
       order_purchase_timestamp AS data_hora_compra,
       order_approved_at AS data_hora_aprovacao,
       order_delivered_carrier_date AS data_hora_envio,
       order_delivered_customer_date AS data_hora_entrega,
       order_estimated_delivery_date AS previsao_entrega,
       {_AS_OF_SQL} AS dwh_data_hora_criacao
FROM customer_orders
"""

CLEAN_PAYMENTS_SQL = f"""
SELECT order_id AS id_pedido,
       payment_sequential AS n_pagamento_sequencial,
       CASE trim(upper(payment_type), ' ')
            WHEN 'NOT_DEFINED' THEN 'INDEFINIDO' WHEN 'DEBIT_CARD' THEN 'DEBITO'
            WHEN 'CREDIT_CARD' THEN 'CREDITO'
            WHEN 'BOLETO' THEN upper(payment_type) WHEN 'VOUCHER' THEN upper(payment_type)
            ELSE 'INVÁLIDO' END AS forma_pagamento,
       payment_installment AS parcelas,
       payment_value AS valor_pagamento,
       {_AS_OF_SQL} AS dwh_data_hora_criacao
FROM order_payments
"""

CLEAN_ITEMS_SQL = f"""
SELECT trim(order_id, ' ') AS id_pedido,
       order_item_id AS id_item_pedido,
       trim(product_id, ' ') AS id_produto,
       trim(seller_id, ' ') AS id_vendedor,
       shipping_limit_date AS data_hora_limite_envio,
       price AS preco,
       freight_value AS valor_frete,
       {_AS_OF_SQL} AS dwh_data_hora_criacao
FROM order_items
"""

CLEAN_GEOLOCATION_SQL = f"""
WITH cleaned AS (
    SELECT trim(geolocation_zip_code_prefix, ' ') AS prefixo_cep, geolocation_lat AS latitude,
           geolocation_lng AS longitude, upper(geolocation_city) AS cidade, upper(geolocation_state) AS estado
    FROM geolocation),
counted AS (
    SELECT prefixo_cep, latitude, longitude, cidade, estado, count(*) AS n
    FROM cleaned GROUP BY prefixo_cep, latitude, longitude, cidade, estado),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY prefixo_cep ORDER BY n DESC, latitude ASC NULLS LAST,
           longitude ASC NULLS LAST, cidade ASC NULLS LAST, estado ASC NULLS LAST) AS rn
    FROM counted)
SELECT prefixo_cep, latitude, longitude, cidade, estado, {_AS_OF_SQL} AS dwh_data_hora_criacao
FROM ranked WHERE rn = 1
"""

CLEAN_REVIEWS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_creation_date ASC NULLS LAST,
           review_answer_timestamp ASC NULLS LAST, order_id ASC NULLS LAST, review_score ASC NULLS LAST,
           review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST) AS rn
    FROM order_reviews)
SELECT review_id AS id_avaliacao, order_id AS id_pedido, review_score AS nota,
       coalesce(review_comment_title, 'N/SA') AS titulo, coalesce(review_comment_message, 'N/SA') AS comentario,
       review_creation_date AS data_envio_formulario, review_answer_timestamp AS data_hora_resposta_formulario,
       {_AS_OF_SQL} AS dwh_data_hora_criacao
FROM ranked WHERE rn = 1
"""

# Clean tables as DuckDB common table expressions, by clean name.
CLEAN_TABLES_SQL = {
    "clientes": CLEAN_CUSTOMERS_SQL,
    "vendedores": CLEAN_SELLERS_SQL,
    "produtos": CLEAN_PRODUCTS_SQL,
    "pedidos": CLEAN_ORDERS_SQL,
    "pedidos_pagamentos": CLEAN_PAYMENTS_SQL,
    "pedidos_itens": CLEAN_ITEMS_SQL,
    "pedidos_avaliacoes": CLEAN_REVIEWS_SQL,
    "geolocalizacao": CLEAN_GEOLOCATION_SQL,
}


def with_clean_tables(*names: str) -> str:
    """A ``WITH`` prefix defining the named clean tables for a reference query."""
    return "WITH " + ",\n".join(f"{n} AS ({CLEAN_TABLES_SQL[n]})" for n in names) + "\n"
