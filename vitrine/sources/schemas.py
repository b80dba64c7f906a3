"""Declared schemas of the raw layer, in export column order.

CSV fields bind to these columns by position; Parquet and other typed
sources are conformed to them by name.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
TIMESTAMP = TimestampNTZType()
DATE = DateType()
MONEY = DecimalType(10, 2)
COORDINATE = DecimalType(9, 6)

RAW_SCHEMAS: dict[str, StructType] = {
    "customers": StructType(
        [
            StructField("customer_id", STRING),
            StructField("customer_unique_id", STRING),
            StructField("customer_zip_code_prefix", STRING),
            StructField("customer_city", STRING),
            StructField("customer_state", STRING),
        ]
    ),
    "sellers": StructType(
        [
            StructField("seller_id", STRING),
            StructField("seller_zip_code_prefix", STRING),
            StructField("seller_city", STRING),
            StructField("seller_state", STRING),
        ]
    ),
    "products": StructType(
        [
            StructField("product_id", STRING),
            StructField("product_category_name", STRING),
            StructField("product_name_lenght", INT),
            StructField("product_description_lenght", INT),
            StructField("product_photos_qty", INT),
            StructField("product_weight_g", INT),
            StructField("product_length_cm", INT),
            StructField("product_height_cm", INT),
            StructField("product_width_cm", INT),
        ]
    ),
    "customer_orders": StructType(
        [
            StructField("order_id", STRING),
            StructField("customer_id", STRING),
            StructField("order_status", STRING),
            StructField("order_purchase_timestamp", TIMESTAMP),
            StructField("order_approved_at", TIMESTAMP),
            StructField("order_delivered_carrier_date", TIMESTAMP),
            StructField("order_delivered_customer_date", TIMESTAMP),
            StructField("order_estimated_delivery_date", DATE),
        ]
    ),
    "order_items": StructType(
        [
            StructField("order_id", STRING),
            StructField("order_item_id", INT),
            StructField("product_id", STRING),
            StructField("seller_id", STRING),
            StructField("shipping_limit_date", TIMESTAMP),
            StructField("price", MONEY),
            StructField("freight_value", MONEY),
        ]
    ),
    "order_payments": StructType(
        [
            StructField("order_id", STRING),
            StructField("payment_sequential", INT),
            StructField("payment_type", STRING),
            StructField("payment_installment", INT),
            StructField("payment_value", MONEY),
        ]
    ),
    "order_reviews": StructType(
        [
            StructField("review_id", STRING),
            StructField("order_id", STRING),
            StructField("review_score", INT),
            StructField("review_comment_title", STRING),
            StructField("review_comment_message", STRING),
            StructField("review_creation_date", DATE),
            StructField("review_answer_timestamp", TIMESTAMP),
        ]
    ),
    "geolocation": StructType(
        [
            StructField("geolocation_zip_code_prefix", STRING),
            StructField("geolocation_lat", COORDINATE),
            StructField("geolocation_lng", COORDINATE),
            StructField("geolocation_city", STRING),
            StructField("geolocation_state", STRING),
        ]
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Tables whose text may hold quoted line breaks. Their CSV exports are parsed a file at a time, so large ones should
# come as many files. Every table has text columns, so all are treated alike.
MULTILINE_TABLES = frozenset(RAW_TABLES)
