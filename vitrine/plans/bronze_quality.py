"""Quality checks on the raw layer.

Every check reads raw values: no trimming or case folding unless stated.
Each public function returns the check's own result; :func:`quality_suite`
runs all of them and reports one finding figure per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import all_null, any_null, local_timestamp, strip_spaces
from vitrine.operators import quality
from vitrine.operators.cleaning import DEFAULT_AS_OF
from vitrine.plans.codes import DELIVERED_RAW_STATUS, STATE_CODES

Raw = Mapping[str, DataFrame]

ORDER_STEPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
PRODUCT_TEXT_ATTRIBUTES = ("product_name_lenght", "product_description_lenght", "product_photos_qty")
PRODUCT_DIMENSIONS = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
# What a product lacks when it has no metadata at all (the photo count is not tested).
PRODUCT_ALL_METADATA = (
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    *PRODUCT_DIMENSIONS,
)
ITEM_REQUIRED = ("product_id", "seller_id", "price", "freight_value")


# Row rules: a check that lists the rows of one table meeting a condition.
# Its finding figure is the number of such rows.
def _row_rules(as_of: dt.datetime) -> dict[str, tuple[str, Column]]:
    return {
        "customer_prefix_bad_length": (
            "customers",
            F.length(strip_spaces("customer_zip_code_prefix")) != 5,
        ),
        "customers_null_state": ("customers", F.col("customer_state").isNull()),
        "customers_null_city": ("customers", F.col("customer_city").isNull()),
        "orders_out_of_sequence": ("customer_orders", quality.out_of_order_flag(ORDER_STEPS)),
        "orders_future_purchase": (
            "customer_orders",
            F.col("order_purchase_timestamp") > local_timestamp(as_of),
        ),
        "products_dimension_any_null_rows": ("products", any_null(PRODUCT_DIMENSIONS)),
        "items_missing_fields": ("order_items", any_null(ITEM_REQUIRED)),
        "sellers_null_place": ("sellers", any_null(["seller_city", "seller_state"])),
        "seller_prefix_bad_length": (
            "sellers",
            F.length("seller_zip_code_prefix") != 5,
        ),
    }


# Count rules: a check that returns one count of the rows meeting a condition.
def _count_rules() -> dict[str, tuple[str, Column]]:
    return {
        "products_text_attributes_all_null_count": ("products", all_null(PRODUCT_TEXT_ATTRIBUTES)),
        "products_dimension_any_null_count": ("products", any_null(PRODUCT_DIMENSIONS)),
        "payments_null_order_count": ("order_payments", F.col("order_id").isNull()),
        "payments_null_sequential_count": ("order_payments", F.col("payment_sequential").isNull()),
        "payments_null_installment_count": ("order_payments", F.col("payment_installment").isNull()),
        "payments_null_or_negative_value_count": (
            "order_payments",
            F.col("payment_value").isNull() | (F.col("payment_value") < 0),
        ),
        "items_bad_item_number_count": (
            "order_items",
            F.col("order_item_id").isNull() | (F.col("order_item_id") < 1),
        ),
        "sellers_null_id_count": ("sellers", F.col("seller_id").isNull()),
    }


def _rows(raw: Raw, check: str, as_of: dt.datetime | None = None) -> DataFrame:
    table, condition = _row_rules(as_of or DEFAULT_AS_OF)[check]
    return raw[table].where(condition)


def _count(raw: Raw, check: str) -> DataFrame:
    table, condition = _count_rules()[check]
    return quality.count_where(raw[table], condition)


def customer_id_duplicates(raw: Raw) -> DataFrame:
    """One row: surplus repeats of customer_id (non-NULL minus distinct)."""
    return quality.duplicate_count(raw["customers"], "customer_id")


def customer_prefix_bad_length(raw: Raw) -> DataFrame:
    """Customers whose space-stripped postal prefix is not 5 characters."""
    return _rows(raw, "customer_prefix_bad_length")


def customers_null_state(raw: Raw) -> DataFrame:
    """Customers with no state."""
    return _rows(raw, "customers_null_state")


def customers_null_city(raw: Raw) -> DataFrame:
    """Customers with no city."""
    return _rows(raw, "customers_null_city")


def customer_states_out_of_domain(raw: Raw) -> DataFrame:
    """Distinct non-NULL customer states that are not one of the 27 codes."""
    return quality.out_of_domain(raw["customers"], "customer_state", STATE_CODES)


def order_status_frequency(raw: Raw) -> DataFrame:
    """Orders per raw status with its exact share, largest first."""
    return quality.frequency(raw["customer_orders"], "order_status")


def orders_out_of_sequence(raw: Raw) -> DataFrame:
    """Orders whose adjacent milestones run backwards."""
    return _rows(raw, "orders_out_of_sequence")


def orders_out_of_sequence_rate(raw: Raw) -> DataFrame:
    """One row: orders, orders out of sequence, and their share."""
    return quality.out_of_order_rate(raw["customer_orders"], ORDER_STEPS)


def orders_future_purchase(raw: Raw, as_of: dt.datetime | None = None) -> DataFrame:
    """Orders purchased after ``as_of``."""
    return _rows(raw, "orders_future_purchase", as_of)


def product_id_duplicates(raw: Raw) -> DataFrame:
    """One row: surplus repeats of product_id."""
    return quality.duplicate_count(raw["products"], "product_id")


def product_category_frequency(raw: Raw) -> DataFrame:
    """Products per raw category with its exact share, largest first."""
    return quality.frequency(raw["products"], "product_category_name")


def products_text_attributes_all_null_count(raw: Raw) -> DataFrame:
    """One row: products missing name length, description length and photos."""
    return _count(raw, "products_text_attributes_all_null_count")


def products_dimension_any_null_count(raw: Raw) -> DataFrame:
    """One row: products missing any of weight, length, height, width."""
    return _count(raw, "products_dimension_any_null_count")


def products_dimension_any_null_rows(raw: Raw) -> DataFrame:
    """Products missing any of weight, length, height, width."""
    return _rows(raw, "products_dimension_any_null_rows")


def sales_of_products_without_metadata(raw: Raw) -> DataFrame:
    """One row: item-product pairs (exact id match) whose product has no
    category, text lengths, weight or dimensions at all."""
    return quality.impact_count(
        raw["order_items"], "product_id", raw["products"], "product_id", all_null(PRODUCT_ALL_METADATA), "total_vendas"
    )


def payments_null_order_count(raw: Raw) -> DataFrame:
    """One row: payment rows with no order id."""
    return _count(raw, "payments_null_order_count")


def payments_null_sequential_count(raw: Raw) -> DataFrame:
    """One row: payment rows with no sequence number."""
    return _count(raw, "payments_null_sequential_count")


def payments_null_installment_count(raw: Raw) -> DataFrame:
    """One row: payment rows with no instalment count."""
    return _count(raw, "payments_null_installment_count")


def payments_null_or_negative_value_count(raw: Raw) -> DataFrame:
    """One row: payment rows whose value is NULL or negative."""
    return _count(raw, "payments_null_or_negative_value_count")


def payment_type_values(raw: Raw) -> DataFrame:
    """Distinct raw payment types, NULL included."""
    return quality.distinct_values(raw["order_payments"], "payment_type")


def unpaid_delivered_orders(raw: Raw) -> DataFrame:
    """Orders with status exactly 'delivered' whose payments sum to <= 0."""
    return quality.unpaid_orders(
        raw["order_payments"], "order_id", "payment_value", raw["customer_orders"], "order_id", "order_status",
        DELIVERED_RAW_STATUS,
    )


def payment_reconciliation(raw: Raw) -> DataFrame:
    """Orders whose payments differ from items' price + freight by > 0.01."""
    return quality.reconcile(raw["order_items"], raw["order_payments"], "order_id", "price", "freight_value",
                             "payment_value")


def payment_reconciliation_rate(raw: Raw) -> DataFrame:
    """One row: orders on both sides, mismatched ones, and their share."""
    return quality.reconcile_rate(raw["order_items"], raw["order_payments"], "order_id", "price", "freight_value",
                                  "payment_value")


def items_bad_item_number_count(raw: Raw) -> DataFrame:
    """One row: items whose number is NULL or below 1."""
    return _count(raw, "items_bad_item_number_count")


def items_missing_fields(raw: Raw) -> DataFrame:
    """Items missing the product, seller, price or freight."""
    return _rows(raw, "items_missing_fields")


def sellers_null_id_count(raw: Raw) -> DataFrame:
    """One row: sellers with no id."""
    return _count(raw, "sellers_null_id_count")


def sellers_null_place(raw: Raw) -> DataFrame:
    """Sellers with no city or no state."""
    return _rows(raw, "sellers_null_place")


def seller_prefix_bad_length(raw: Raw) -> DataFrame:
    """Sellers whose untrimmed postal prefix is not 5 characters."""
    return _rows(raw, "seller_prefix_bad_length")


def duplicate_review_rows(raw: Raw) -> DataFrame:
    """Every review row whose review id occurs more than once, by id."""
    return quality.duplicate_rows(raw["order_reviews"], "review_id", sort=True)


def orders_without_customer_count(raw: Raw) -> DataFrame:
    """One row: orders whose customer id matches no customer (NULL counts)."""
    return quality.orphan_count(raw["customer_orders"], "customer_id", raw["customers"], "customer_id")


def items_without_order_count(raw: Raw) -> DataFrame:
    """One row: items whose order id matches no order (NULL counts)."""
    return quality.orphan_count(raw["order_items"], "order_id", raw["customer_orders"], "order_id")


def items_without_product_count(raw: Raw) -> DataFrame:
    """One row: items whose product id matches no product (NULL counts)."""
    return quality.orphan_count(raw["order_items"], "product_id", raw["products"], "product_id")


# Checks whose finding is the single figure in one of their columns.
_VALUE_CHECKS: dict[str, tuple[Callable[[Raw], DataFrame], str]] = {
    "duplicate_review_rows": (lambda raw: quality.duplicate_row_count(raw["order_reviews"], "review_id"), "count"),
    "customer_id_duplicates": (customer_id_duplicates, "diferenca"),
    "product_id_duplicates": (product_id_duplicates, "diferenca"),
    "orders_out_of_sequence_rate": (orders_out_of_sequence_rate, "inconsistentes"),
    "sales_of_products_without_metadata": (sales_of_products_without_metadata, "total_vendas"),
    "payment_reconciliation_rate": (payment_reconciliation_rate, "total_pedidos_valor_inconsistente"),
    "orders_without_customer_count": (orders_without_customer_count, "count"),
    "items_without_order_count": (items_without_order_count, "count"),
    "items_without_product_count": (items_without_product_count, "count"),
}

# Checks whose finding is the number of rows they return.
_LISTING_CHECKS: dict[str, Callable[[Raw], DataFrame]] = {
    "customer_states_out_of_domain": customer_states_out_of_domain,
    "order_status_frequency": order_status_frequency,
    "product_category_frequency": product_category_frequency,
    "payment_type_values": payment_type_values,
    "unpaid_delivered_orders": unpaid_delivered_orders,
    "payment_reconciliation": payment_reconciliation,
}

SUITE_CHECKS = (
    "customer_id_duplicates",
    "customer_prefix_bad_length",
    "customers_null_state",
    "customers_null_city",
    "customer_states_out_of_domain",
    "order_status_frequency",
    "orders_out_of_sequence",
    "orders_out_of_sequence_rate",
    "orders_future_purchase",
    "product_id_duplicates",
    "product_category_frequency",
    "products_text_attributes_all_null_count",
    "products_dimension_any_null_count",
    "products_dimension_any_null_rows",
    "sales_of_products_without_metadata",
    "payments_null_order_count",
    "payments_null_sequential_count",
    "payments_null_installment_count",
    "payments_null_or_negative_value_count",
    "payment_type_values",
    "unpaid_delivered_orders",
    "payment_reconciliation",
    "payment_reconciliation_rate",
    "items_bad_item_number_count",
    "items_missing_fields",
    "sellers_null_id_count",
    "sellers_null_place",
    "seller_prefix_bad_length",
    "duplicate_review_rows",
    "orders_without_customer_count",
    "items_without_order_count",
    "items_without_product_count",
)


def quality_suite(raw: Raw, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per raw-layer check: ``check_name, findings``.

    Row and count rules are folded into one aggregate per table, so each
    table is scanned once for all of them; the other checks run as their own
    plans. Everything is one DataFrame, evaluated by one action.
    """
    rules = {**_row_rules(as_of or DEFAULT_AS_OF), **_count_rules()}
    parts = rule_findings(raw, rules)
    for check, (job, column) in _VALUE_CHECKS.items():
        parts.append(job(raw).select(F.lit(check).alias("check_name"), F.col(column).cast("long").alias("findings")))
    for check, job in _LISTING_CHECKS.items():
        parts.append(row_count_finding(job(raw), check))
    return union_all(parts)


def rule_findings(tables: Mapping[str, DataFrame], rules: Mapping[str, tuple[str, Column]]) -> list[DataFrame]:
    """Per table, one aggregate counting the rows meeting each rule, turned
    into ``check_name, findings`` rows."""
    per_table: dict[str, list[str]] = {}
    for check, (table, _) in rules.items():
        per_table.setdefault(table, []).append(check)
    parts = []
    for table, checks in per_table.items():
        counts = tables[table].agg(
            *[F.count_if(F.coalesce(rules[c][1], F.lit(False))).cast("long").alias(c) for c in checks]
        )
        parts.append(counts.unpivot([], checks, "check_name", "findings"))
    return parts


def row_count_finding(df: DataFrame, check: str) -> DataFrame:
    """``check_name, findings`` with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("findings")).select(F.lit(check).alias("check_name"), "findings")


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) over the raw tables registered under their names.
# Shares are computed in integers: (20000 * n + d) // (2 * d) hundredths.
def percent_sql(n: str, d: str) -> str:
    return f"CAST(CASE WHEN {d} <> 0 THEN (({n}) * 20000 + ({d})) // (2 * ({d})) * 0.01 END AS DECIMAL(5,2))"


_OUT_OF_SEQUENCE_SQL = (
    "coalesce(order_purchase_timestamp > order_approved_at, false) "
    "OR coalesce(order_approved_at > order_delivered_carrier_date, false) "
    "OR coalesce(order_delivered_carrier_date > order_delivered_customer_date, false)"
)

CUSTOMER_ID_DUPLICATES_SQL = (
    "SELECT CAST(count(customer_id) - count(DISTINCT customer_id) AS BIGINT) AS diferenca FROM customers"
)
CUSTOMER_PREFIX_BAD_LENGTH_SQL = "SELECT * FROM customers WHERE length(trim(customer_zip_code_prefix, ' ')) <> 5"
CUSTOMERS_NULL_STATE_SQL = "SELECT * FROM customers WHERE customer_state IS NULL"
CUSTOMERS_NULL_CITY_SQL = "SELECT * FROM customers WHERE customer_city IS NULL"
CUSTOMER_STATES_OUT_OF_DOMAIN_SQL = (
    "SELECT DISTINCT customer_state FROM customers WHERE customer_state NOT IN ("
    + ", ".join(f"'{s}'" for s in STATE_CODES)
    + ")"
)
ORDER_STATUS_FREQUENCY_SQL = f"""
SELECT order_status, CAST(count(*) AS BIGINT) AS contagem,
       {percent_sql("count(*)", "(SELECT count(*) FROM customer_orders)")} AS percentual
FROM customer_orders GROUP BY order_status ORDER BY contagem DESC
"""
ORDERS_OUT_OF_SEQUENCE_SQL = f"SELECT * FROM customer_orders WHERE {_OUT_OF_SEQUENCE_SQL}"
ORDERS_OUT_OF_SEQUENCE_RATE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(sum(CASE WHEN {_OUT_OF_SEQUENCE_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS inconsistentes,
       {percent_sql(f"sum(CASE WHEN {_OUT_OF_SEQUENCE_SQL} THEN 1 ELSE 0 END)", "count(*)")} AS percentual
FROM customer_orders
"""
ORDERS_FUTURE_PURCHASE_SQL = (
    "SELECT * FROM customer_orders WHERE order_purchase_timestamp > TIMESTAMP '2025-01-01 00:00:00'"
)
PRODUCT_ID_DUPLICATES_SQL = (
    "SELECT CAST(count(product_id) - count(DISTINCT product_id) AS BIGINT) AS diferenca FROM products"
)
PRODUCT_CATEGORY_FREQUENCY_SQL = f"""
SELECT product_category_name, CAST(count(*) AS BIGINT) AS contagem,
       {percent_sql("count(*)", "(SELECT count(*) FROM products)")} AS percentual
FROM products GROUP BY product_category_name ORDER BY contagem DESC
"""
PRODUCTS_TEXT_ATTRIBUTES_ALL_NULL_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS count FROM products
WHERE product_name_lenght IS NULL AND product_description_lenght IS NULL AND product_photos_qty IS NULL
"""
_DIMENSION_NULL_SQL = (
    "product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL"
)
PRODUCTS_DIMENSION_ANY_NULL_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS count FROM products WHERE {_DIMENSION_NULL_SQL}"
PRODUCTS_DIMENSION_ANY_NULL_ROWS_SQL = f"SELECT * FROM products WHERE {_DIMENSION_NULL_SQL}"
SALES_OF_PRODUCTS_WITHOUT_METADATA_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_vendas
FROM order_items i JOIN products p ON i.product_id = p.product_id
WHERE p.product_category_name IS NULL AND p.product_name_lenght IS NULL AND p.product_description_lenght IS NULL
  AND p.product_weight_g IS NULL AND p.product_length_cm IS NULL AND p.product_height_cm IS NULL
  AND p.product_width_cm IS NULL
"""
PAYMENTS_NULL_ORDER_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS count FROM order_payments WHERE order_id IS NULL"
PAYMENTS_NULL_SEQUENTIAL_COUNT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS count FROM order_payments WHERE payment_sequential IS NULL"
)
PAYMENTS_NULL_INSTALLMENT_COUNT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS count FROM order_payments WHERE payment_installment IS NULL"
)
PAYMENTS_NULL_OR_NEGATIVE_VALUE_COUNT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS count FROM order_payments WHERE payment_value IS NULL OR payment_value < 0"
)
PAYMENT_TYPE_VALUES_SQL = "SELECT DISTINCT payment_type FROM order_payments"
UNPAID_DELIVERED_ORDERS_SQL = """
SELECT p.order_id FROM order_payments p
WHERE p.order_id IN (SELECT order_id FROM customer_orders WHERE order_status = 'delivered')
GROUP BY p.order_id HAVING sum(p.payment_value) <= 0
"""
ITEMS_BAD_ITEM_NUMBER_COUNT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS count FROM order_items WHERE order_item_id IS NULL OR order_item_id < 1"
)
ITEMS_MISSING_FIELDS_SQL = """
SELECT * FROM order_items
WHERE product_id IS NULL OR seller_id IS NULL OR price IS NULL OR freight_value IS NULL
"""
SELLERS_NULL_ID_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS count FROM sellers WHERE seller_id IS NULL"
SELLERS_NULL_PLACE_SQL = "SELECT * FROM sellers WHERE seller_city IS NULL OR seller_state IS NULL"
SELLER_PREFIX_BAD_LENGTH_SQL = "SELECT * FROM sellers WHERE length(seller_zip_code_prefix) <> 5"
DUPLICATE_REVIEW_ROWS_SQL = """
SELECT * FROM order_reviews
WHERE review_id IN (SELECT review_id FROM order_reviews GROUP BY review_id HAVING count(*) > 1)
ORDER BY review_id
"""
ORDERS_WITHOUT_CUSTOMER_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS count FROM customer_orders o
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""
ITEMS_WITHOUT_ORDER_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS count FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = i.order_id)
"""
ITEMS_WITHOUT_PRODUCT_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS count FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""


def suite_sql(listing: dict[str, str], values: dict[str, tuple[str, str]]) -> str:
    parts = [
        f"SELECT '{name}' AS check_name, CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS findings"
        for name, sql in listing.items()
    ] + [
        f"SELECT '{name}' AS check_name, CAST((SELECT {column} FROM ({sql})) AS BIGINT) AS findings"
        for name, (sql, column) in values.items()
    ]
    return "\nUNION ALL\n".join(parts)
