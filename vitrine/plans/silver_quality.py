"""Quality checks on the clean layer, run after a clean load.

The same operators as the raw checks, bound to clean names and labels. Some
checks are empty by construction after cleaning (prefix length, repeated
review ids); they stay in the suite as regression guards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import any_null, local_timestamp, strip_spaces
from vitrine.operators import quality
from vitrine.operators.cleaning import DEFAULT_AS_OF
from vitrine.plans.bronze_quality import percent_sql, suite_sql, row_count_finding, rule_findings, union_all
from vitrine.plans.codes import DELIVERED_LABEL, UNINFORMED_CATEGORY
from vitrine.plans.gold import PRODUCT_ATTRIBUTES
from vitrine.plans.silver import CLEAN_NAMES, with_clean_tables
from vitrine.sources.layers import row_counts

Silver = Mapping[str, DataFrame]

ORDER_STEPS = ("data_hora_compra", "data_hora_aprovacao", "data_hora_envio", "data_hora_entrega")
ITEM_REQUIRED = ("id_produto", "id_vendedor", "preco", "valor_frete")


def _row_rules(as_of: dt.datetime) -> dict[str, tuple[str, Column]]:
    return {
        "silver_customer_prefix_bad_length": (
            "clientes",
            F.length(strip_spaces("prefixo_cep_cliente")) != 5,
        ),
        "silver_customers_null_place": ("clientes", any_null(["cidade_cliente", "estado_cliente"])),
        "silver_orders_out_of_sequence": ("pedidos", quality.out_of_order_flag(ORDER_STEPS)),
        "silver_orders_future_purchase": (
            "pedidos",
            F.col("data_hora_compra") > local_timestamp(as_of),
        ),
        "silver_products_missing_metadata": ("produtos", any_null(PRODUCT_ATTRIBUTES)),
        "silver_invalid_items": (
            "pedidos_itens",
            any_null(ITEM_REQUIRED) | (F.col("id_item_pedido") < 1),
        ),
        "silver_products_uninformed_category_count": (
            "produtos",
            F.col("categoria") == F.lit(UNINFORMED_CATEGORY),
        ),
    }


def _rows(silver: Silver, check: str, as_of: dt.datetime | None = None) -> DataFrame:
    table, condition = _row_rules(as_of or DEFAULT_AS_OF)[check]
    return silver[table].where(condition)


def silver_customer_id_duplicates(silver: Silver) -> DataFrame:
    """One row: surplus repeats of id_cliente."""
    return quality.duplicate_count(silver["clientes"], "id_cliente")


def silver_customer_prefix_bad_length(silver: Silver) -> DataFrame:
    """Clean customers whose stripped prefix is not 5 characters (empty by
    construction)."""
    return _rows(silver, "silver_customer_prefix_bad_length")


def silver_customers_null_place(silver: Silver) -> DataFrame:
    """Clean customers with no city or no state."""
    return _rows(silver, "silver_customers_null_place")


def silver_orders_out_of_sequence(silver: Silver) -> DataFrame:
    """Clean orders whose adjacent milestones run backwards."""
    return _rows(silver, "silver_orders_out_of_sequence")


def silver_orders_out_of_sequence_rate(silver: Silver) -> DataFrame:
    """One row: clean orders, those out of sequence, and their share."""
    return quality.out_of_order_rate(silver["pedidos"], ORDER_STEPS, bad="total_datas_inconsistentes")


def silver_orders_future_purchase(silver: Silver, as_of: dt.datetime | None = None) -> DataFrame:
    """Clean orders purchased after ``as_of``."""
    return _rows(silver, "silver_orders_future_purchase", as_of)


def silver_products_missing_metadata(silver: Silver) -> DataFrame:
    """Clean products missing any of the seven numeric attributes."""
    return _rows(silver, "silver_products_missing_metadata")


def silver_products_uninformed_category_count(silver: Silver) -> DataFrame:
    """One row: clean products labelled as having no category."""
    return quality.value_count(silver["produtos"], "categoria", UNINFORMED_CATEGORY)


def silver_unpaid_delivered_orders(silver: Silver) -> DataFrame:
    """Delivered clean orders whose clean payments sum to <= 0."""
    return quality.unpaid_orders(
        silver["pedidos_pagamentos"], "id_pedido", "valor_pagamento", silver["pedidos"], "id_pedido", "status_pedido",
        DELIVERED_LABEL,
    )


def silver_invalid_items(silver: Silver) -> DataFrame:
    """Clean items numbered below 1 or missing product, seller or amounts."""
    return quality.invalid_rows(silver["pedidos_itens"], ITEM_REQUIRED, {"id_item_pedido": 1})


def silver_duplicate_reviews(silver: Silver) -> DataFrame:
    """Clean review rows whose id occurs more than once (empty by
    construction)."""
    return quality.duplicate_rows(silver["pedidos_avaliacoes"], "id_avaliacao", sort=False)


def silver_orders_without_customer_count(silver: Silver) -> DataFrame:
    """One row: clean orders whose customer matches no clean customer."""
    return quality.orphan_count(silver["pedidos"], "id_cliente", silver["clientes"], "id_cliente")


def silver_items_without_order_count(silver: Silver) -> DataFrame:
    """One row: clean items whose order matches no clean order."""
    return quality.orphan_count(silver["pedidos_itens"], "id_pedido", silver["pedidos"], "id_pedido")


def silver_items_without_product_count(silver: Silver) -> DataFrame:
    """One row: clean items whose product matches no clean product."""
    return quality.orphan_count(silver["pedidos_itens"], "id_produto", silver["produtos"], "id_produto")


def layer_row_counts(raw: Mapping[str, DataFrame], silver: Silver) -> DataFrame:
    """Per raw table: its rows, its clean table's rows and the difference."""
    bronze = row_counts(raw).withColumnRenamed("row_count", "bronze_rows")
    clean = row_counts({name: silver[CLEAN_NAMES[name]] for name in raw}).withColumnRenamed("row_count", "silver_rows")
    return bronze.join(clean, "table_name", "inner").select(
        "table_name",
        "bronze_rows",
        "silver_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("difference"),
    )


_VALUE_CHECKS: dict[str, tuple[Callable[[Silver], DataFrame], str]] = {
    "silver_duplicate_reviews": (
        lambda silver: quality.duplicate_row_count(silver["pedidos_avaliacoes"], "id_avaliacao"), "count",
    ),
    "silver_customer_id_duplicates": (silver_customer_id_duplicates, "diferenca"),
    "silver_orders_out_of_sequence_rate": (silver_orders_out_of_sequence_rate, "total_datas_inconsistentes"),
    "silver_orders_without_customer_count": (silver_orders_without_customer_count, "count"),
    "silver_items_without_order_count": (silver_items_without_order_count, "count"),
    "silver_items_without_product_count": (silver_items_without_product_count, "count"),
}

_LISTING_CHECKS: dict[str, Callable[[Silver], DataFrame]] = {
    "silver_unpaid_delivered_orders": silver_unpaid_delivered_orders,
}

SUITE_CHECKS = (
    "silver_customer_id_duplicates",
    "silver_customer_prefix_bad_length",
    "silver_customers_null_place",
    "silver_orders_out_of_sequence",
    "silver_orders_out_of_sequence_rate",
    "silver_orders_future_purchase",
    "silver_products_missing_metadata",
    "silver_products_uninformed_category_count",
    "silver_unpaid_delivered_orders",
    "silver_invalid_items",
    "silver_duplicate_reviews",
    "silver_orders_without_customer_count",
    "silver_items_without_order_count",
    "silver_items_without_product_count",
    "layer_row_counts",
)


def quality_suite(raw: Mapping[str, DataFrame], silver: Silver, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per clean-layer check: ``check_name, findings`` (for the row
    count comparison, the sum of its differences)."""
    parts = rule_findings(silver, _row_rules(as_of or DEFAULT_AS_OF))
    for check, (job, column) in _VALUE_CHECKS.items():
        parts.append(job(silver).select(F.lit(check).alias("check_name"), F.col(column).cast("long").alias("findings")))
    for check, job in _LISTING_CHECKS.items():
        parts.append(row_count_finding(job(silver), check))
    parts.append(
        layer_row_counts(raw, silver).agg(F.sum("difference").cast("long").alias("findings")).select(
            F.lit("layer_row_counts").alias("check_name"), "findings"
        )
    )
    return union_all(parts)


# Reference SQL (DuckDB) over the raw tables registered under their names.
_OUT_OF_SEQUENCE_SQL = (
    "coalesce(data_hora_compra > data_hora_aprovacao, false) "
    "OR coalesce(data_hora_aprovacao > data_hora_envio, false) "
    "OR coalesce(data_hora_envio > data_hora_entrega, false)"
)

SILVER_CUSTOMER_ID_DUPLICATES_SQL = with_clean_tables("clientes") + (
    "SELECT CAST(count(id_cliente) - count(DISTINCT id_cliente) AS BIGINT) AS diferenca FROM clientes"
)
SILVER_CUSTOMER_PREFIX_BAD_LENGTH_SQL = with_clean_tables("clientes") + (
    "SELECT * FROM clientes WHERE length(trim(prefixo_cep_cliente, ' ')) <> 5"
)
SILVER_CUSTOMERS_NULL_PLACE_SQL = with_clean_tables("clientes") + (
    "SELECT * FROM clientes WHERE cidade_cliente IS NULL OR estado_cliente IS NULL"
)
SILVER_ORDERS_OUT_OF_SEQUENCE_SQL = with_clean_tables("pedidos") + f"SELECT * FROM pedidos WHERE {_OUT_OF_SEQUENCE_SQL}"
SILVER_ORDERS_OUT_OF_SEQUENCE_RATE_SQL = with_clean_tables("pedidos") + f"""
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(sum(CASE WHEN {_OUT_OF_SEQUENCE_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS total_datas_inconsistentes,
       {percent_sql(f"sum(CASE WHEN {_OUT_OF_SEQUENCE_SQL} THEN 1 ELSE 0 END)", "count(*)")} AS percentual
FROM pedidos
"""
SILVER_ORDERS_FUTURE_PURCHASE_SQL = with_clean_tables("pedidos") + (
    "SELECT * FROM pedidos WHERE data_hora_compra > TIMESTAMP '2025-01-01 00:00:00'"
)
SILVER_PRODUCTS_MISSING_METADATA_SQL = with_clean_tables("produtos") + """
SELECT * FROM produtos
WHERE qtde_caracteres_nome IS NULL OR qtde_caracteres_descricao IS NULL OR qtde_fotos IS NULL OR peso_g IS NULL
   OR comprimento_cm IS NULL OR altura_cm IS NULL OR largura_cm IS NULL
"""
SILVER_PRODUCTS_UNINFORMED_CATEGORY_COUNT_SQL = with_clean_tables("produtos") + (
    "SELECT CAST(count(*) AS BIGINT) AS count FROM produtos WHERE categoria = 'NÃO INFORMADO'"
)
SILVER_UNPAID_DELIVERED_ORDERS_SQL = with_clean_tables("pedidos", "pedidos_pagamentos") + """
SELECT p.id_pedido FROM pedidos_pagamentos p
WHERE p.id_pedido IN (SELECT id_pedido FROM pedidos WHERE status_pedido = 'ENTREGUE')
GROUP BY p.id_pedido HAVING sum(p.valor_pagamento) <= 0
"""
SILVER_INVALID_ITEMS_SQL = with_clean_tables("pedidos_itens") + """
SELECT * FROM pedidos_itens
WHERE id_item_pedido < 1 OR id_produto IS NULL OR id_vendedor IS NULL OR preco IS NULL OR valor_frete IS NULL
"""
SILVER_DUPLICATE_REVIEWS_SQL = with_clean_tables("pedidos_avaliacoes") + """
SELECT * FROM pedidos_avaliacoes
WHERE id_avaliacao IN (SELECT id_avaliacao FROM pedidos_avaliacoes GROUP BY id_avaliacao HAVING count(*) > 1)
"""
SILVER_ORDERS_WITHOUT_CUSTOMER_COUNT_SQL = with_clean_tables("pedidos", "clientes") + """
SELECT CAST(count(*) AS BIGINT) AS count FROM pedidos o
WHERE NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id_cliente = o.id_cliente)
"""
SILVER_ITEMS_WITHOUT_ORDER_COUNT_SQL = with_clean_tables("pedidos_itens", "pedidos") + """
SELECT CAST(count(*) AS BIGINT) AS count FROM pedidos_itens i
WHERE NOT EXISTS (SELECT 1 FROM pedidos o WHERE o.id_pedido = i.id_pedido)
"""
SILVER_ITEMS_WITHOUT_PRODUCT_COUNT_SQL = with_clean_tables("pedidos_itens", "produtos") + """
SELECT CAST(count(*) AS BIGINT) AS count FROM pedidos_itens i
WHERE NOT EXISTS (SELECT 1 FROM produtos p WHERE p.id_produto = i.id_produto)
"""
LAYER_ROW_COUNTS_SQL = with_clean_tables(*CLEAN_NAMES.values()) + "\nUNION ALL\n".join(
    f"""SELECT '{raw_name}' AS table_name, CAST((SELECT count(*) FROM {raw_name}) AS BIGINT) AS bronze_rows,
       CAST((SELECT count(*) FROM {clean}) AS BIGINT) AS silver_rows,
       CAST((SELECT count(*) FROM {raw_name}) - (SELECT count(*) FROM {clean}) AS BIGINT) AS difference"""
    for raw_name, clean in CLEAN_NAMES.items()
)

_SUITE_VALUE_COLUMNS = {
    "silver_customer_id_duplicates": "diferenca",
    "silver_orders_out_of_sequence_rate": "total_datas_inconsistentes",
    "silver_products_uninformed_category_count": "count",
    "silver_orders_without_customer_count": "count",
    "silver_items_without_order_count": "count",
    "silver_items_without_product_count": "count",
    "layer_row_counts": "sum(difference)",
}

SILVER_QUALITY_SUITE_SQL = suite_sql(
    {n: globals()[n.upper() + "_SQL"] for n in SUITE_CHECKS if n not in _SUITE_VALUE_COLUMNS},
    {n: (globals()[n.upper() + "_SQL"], c) for n, c in _SUITE_VALUE_COLUMNS.items()},
)
