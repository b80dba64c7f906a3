"""Runnable jobs: each takes a Spark session and the folder holding the raw
tables (one Parquet table per raw table name) and returns a DataFrame.

These are the entry points a scheduler calls. Jobs that write (loads,
exports, streams) put their output in a new folder below the cluster's
shared folder (``spark.checkpoint.dir``) and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import bronze_quality as bq
from vitrine.plans import (
    addresses, buyers, cities, delivery_risk, gold, histories, loads, places, reports, shopping, silver, validation,
)
from vitrine.plans import silver_quality as sq
from vitrine.session import new_work_dir
from vitrine.sources.schemas import RAW_TABLES
from vitrine.sources.tables import raw_table_path, read_raw_source, read_raw_table, read_raw_tables
from vitrine.streaming.ingest import ingest_files, read_ingested
from vitrine.streaming.reviews import keep_reviews_current, read_current_reviews
from vitrine.streaming.sessions import keep_sessions, read_sessions


def _raw(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, folder, names or RAW_TABLES)


def _clean(spark: SparkSession, folder: str, *raw_names: str) -> dict[str, DataFrame]:
    """Clean tables (unwritten) for the named raw tables, by clean name."""
    raw = _raw(spark, folder, *raw_names)
    return {silver.CLEAN_NAMES[n]: silver.CLEANERS[n](raw[n]) for n in raw}


# Clean layer.
def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customers: trimmed ids, five-character prefixes, upper-cased place."""
    return silver.clean_customers(read_raw_table(spark, folder, "customers"))


def clean_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sellers: trimmed id and prefix, upper-cased place."""
    return silver.clean_sellers(read_raw_table(spark, folder, "sellers"))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean products: trimmed id, recoded and labelled category."""
    return silver.clean_products(read_raw_table(spark, folder, "products"))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders: trimmed ids, status recoded to the Portuguese labels."""
    return silver.clean_orders(read_raw_table(spark, folder, "customer_orders"))


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Clean payments: payment type recoded, ids kept as given."""
    return silver.clean_payments(read_raw_table(spark, folder, "order_payments"))


def clean_items(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order items: the three ids trimmed."""
    return silver.clean_items(read_raw_table(spark, folder, "order_items"))


def clean_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Clean geolocation: the most frequent point per postal prefix."""
    return silver.clean_geolocation(read_raw_table(spark, folder, "geolocation"))


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reviews: the earliest answer per review id, missing text labelled."""
    return silver.clean_reviews(read_raw_table(spark, folder, "order_reviews"))


# Constraints of the clean layer.
def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Key values of the clean tables that break a primary key."""
    return validation.primary_key_violations(
        _clean(spark, folder, "customers", "sellers", "products", "customer_orders", "order_items", "order_reviews",
               "geolocation")
    )


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean references with no parent row, per relationship."""
    return validation.foreign_key_violations(
        _clean(spark, folder, "customers", "sellers", "products", "customer_orders", "order_items", "order_payments",
               "order_reviews")
    )


def review_score_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reviews whose score lies outside 1..5."""
    return validation.review_score_violations(clean_reviews(spark, folder))


# Star schema.
def order_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total paid and distinct payment sequences per order."""
    return gold.payment_totals(clean_payments(spark, folder))


def order_delivery_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Transit days and late flag per clean order."""
    return gold.delivery_metrics(clean_orders(spark, folder))


def _review_scores(spark: SparkSession, folder: str) -> DataFrame:
    return silver.review_scores(read_raw_table(spark, folder, "order_reviews"))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact."""
    s = _clean(spark, folder, "order_items", "customer_orders", "order_payments")
    return gold.fact_sales(s["pedidos_itens"], s["pedidos"], _review_scores(spark, folder), s["pedidos_pagamentos"])


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The payments fact."""
    return gold.fact_payments(clean_payments(spark, folder))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension with regions."""
    return gold.dim_customers(clean_customers(spark, folder))


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The seller dimension with regions."""
    return gold.dim_sellers(clean_sellers(spark, folder))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension with the missing-metadata flag."""
    return gold.dim_products(clean_products(spark, folder))


def dim_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """The geolocation dimension."""
    return gold.dim_geolocation(clean_geolocation(spark, folder))


def fact_sales_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact with buyer and seller regions and product attributes."""
    s = _clean(spark, folder, "order_items", "customer_orders", "order_payments", "customers", "sellers", "products")
    return gold.fact_sales_with_dimensions(
        s["pedidos_itens"], s["pedidos"], _review_scores(spark, folder), s["pedidos_pagamentos"],
        gold.dim_customers(s["clientes"]), gold.dim_sellers(s["vendedores"]), gold.dim_products(s["produtos"]),
    )


def customer_geolocation_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer with the point, city and state of its postal prefix."""
    return gold.customer_geolocation_enrichment(dim_customers(spark, folder), dim_geolocation(spark, folder))


def sales_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per buyer region and seller region."""
    s = _clean(spark, folder, "order_items", "customer_orders", "customers", "sellers")
    return reports.sales_by_region_month(
        s["pedidos_itens"], s["pedidos"], gold.dim_customers(s["clientes"]), gold.dim_sellers(s["vendedores"])
    )


def seller_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery scorecard per seller."""
    s = _clean(spark, folder, "order_items", "customer_orders", "sellers")
    return reports.seller_delivery_performance(s["pedidos_itens"], s["pedidos"], gold.dim_sellers(s["vendedores"]))


def customer_repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat-buyer profile per person."""
    s = _clean(spark, folder, "customer_orders", "customers", "order_payments")
    return reports.customer_repeat_purchases(s["pedidos"], s["clientes"], s["pedidos_pagamentos"])


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that orders contain together, with confidence and lift."""
    return shopping.products_bought_together(clean_items(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """People ordering again per month of first purchase and later month."""
    return shopping.customer_cohort_retention(clean_orders(spark, folder), clean_customers(spark, folder))


def freight_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Freight and transit days per 100 km between seller and buyer."""
    return shopping.freight_by_distance(
        clean_items(spark, folder), clean_orders(spark, folder), dim_customers(spark, folder), dim_sellers(spark, folder),
        dim_geolocation(spark, folder),
    )


def price_before_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Every item sold with the product's price at its previous sale."""
    return histories.price_before_sale(clean_items(spark, folder), clean_orders(spark, folder))


def seller_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's open orders whenever a new one came in."""
    return histories.seller_backlog(clean_items(spark, folder), clean_orders(spark, folder))


def time_to_next_order(spark: SparkSession, folder: str) -> DataFrame:
    """The share of people per region who order again within a number of days."""
    return histories.time_to_next_order(clean_orders(spark, folder), dim_customers(spark, folder))


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Where each person lived when, by the prefixes of their orders, from a stored history."""
    root = new_work_dir(spark, "addresses")
    addresses.add_orders(spark, root, clean_orders(spark, folder), clean_customers(spark, folder))
    return addresses.read_history(spark, root)


def nearest_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The five sellers nearest to every postal prefix."""
    return places.nearest_sellers(dim_geolocation(spark, folder), dim_sellers(spark, folder))


def distinct_buyers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and different buyers in the 7, 30 and 365 days up to each day, from stored daily summaries."""
    root = new_work_dir(spark, "daily_buyers")
    buyers.add_orders(spark, root, "all", clean_orders(spark, folder), clean_customers(spark, folder))
    return buyers.distinct_buyers(buyers.read_daily_buyers(spark, root))


def city_name_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a city with the city's standard name."""
    return cities.city_name_reconciliation(
        clean_customers(spark, folder), clean_sellers(spark, folder), clean_geolocation(spark, folder)
    )


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of late delivery of every order since July 2019, learned from earlier ones."""
    return delivery_risk.late_delivery_risk(
        clean_orders(spark, folder), clean_items(spark, folder), clean_customers(spark, folder), clean_sellers(spark, folder)
    )


# Raw-layer quality checks.
def _bronze_check(check):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return check(_raw(spark, folder))

    job.__name__ = check.__name__
    job.__doc__ = check.__doc__
    return job


customer_id_duplicates = _bronze_check(bq.customer_id_duplicates)
customer_prefix_bad_length = _bronze_check(bq.customer_prefix_bad_length)
customers_null_state = _bronze_check(bq.customers_null_state)
customers_null_city = _bronze_check(bq.customers_null_city)
customer_states_out_of_domain = _bronze_check(bq.customer_states_out_of_domain)
order_status_frequency = _bronze_check(bq.order_status_frequency)
orders_out_of_sequence = _bronze_check(bq.orders_out_of_sequence)
orders_out_of_sequence_rate = _bronze_check(bq.orders_out_of_sequence_rate)
orders_future_purchase = _bronze_check(bq.orders_future_purchase)
product_id_duplicates = _bronze_check(bq.product_id_duplicates)
product_category_frequency = _bronze_check(bq.product_category_frequency)
products_text_attributes_all_null_count = _bronze_check(bq.products_text_attributes_all_null_count)
products_dimension_any_null_count = _bronze_check(bq.products_dimension_any_null_count)
products_dimension_any_null_rows = _bronze_check(bq.products_dimension_any_null_rows)
sales_of_products_without_metadata = _bronze_check(bq.sales_of_products_without_metadata)
payments_null_order_count = _bronze_check(bq.payments_null_order_count)
payments_null_sequential_count = _bronze_check(bq.payments_null_sequential_count)
payments_null_installment_count = _bronze_check(bq.payments_null_installment_count)
payments_null_or_negative_value_count = _bronze_check(bq.payments_null_or_negative_value_count)
payment_type_values = _bronze_check(bq.payment_type_values)
unpaid_delivered_orders = _bronze_check(bq.unpaid_delivered_orders)
payment_reconciliation = _bronze_check(bq.payment_reconciliation)
payment_reconciliation_rate = _bronze_check(bq.payment_reconciliation_rate)
items_bad_item_number_count = _bronze_check(bq.items_bad_item_number_count)
items_missing_fields = _bronze_check(bq.items_missing_fields)
sellers_null_id_count = _bronze_check(bq.sellers_null_id_count)
sellers_null_place = _bronze_check(bq.sellers_null_place)
seller_prefix_bad_length = _bronze_check(bq.seller_prefix_bad_length)
duplicate_review_rows = _bronze_check(bq.duplicate_review_rows)
orders_without_customer_count = _bronze_check(bq.orders_without_customer_count)
items_without_order_count = _bronze_check(bq.items_without_order_count)
items_without_product_count = _bronze_check(bq.items_without_product_count)
bronze_quality_suite = _bronze_check(bq.quality_suite)


# Clean-layer quality checks, over the clean tables built from the raw ones.
def _silver_check(check):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return check(_clean(spark, folder))

    job.__name__ = check.__name__
    job.__doc__ = check.__doc__
    return job


silver_customer_id_duplicates = _silver_check(sq.silver_customer_id_duplicates)
silver_customer_prefix_bad_length = _silver_check(sq.silver_customer_prefix_bad_length)
silver_customers_null_place = _silver_check(sq.silver_customers_null_place)
silver_orders_out_of_sequence = _silver_check(sq.silver_orders_out_of_sequence)
silver_orders_out_of_sequence_rate = _silver_check(sq.silver_orders_out_of_sequence_rate)
silver_orders_future_purchase = _silver_check(sq.silver_orders_future_purchase)
silver_products_missing_metadata = _silver_check(sq.silver_products_missing_metadata)
silver_products_uninformed_category_count = _silver_check(sq.silver_products_uninformed_category_count)
silver_unpaid_delivered_orders = _silver_check(sq.silver_unpaid_delivered_orders)
silver_invalid_items = _silver_check(sq.silver_invalid_items)
silver_duplicate_reviews = _silver_check(sq.silver_duplicate_reviews)
silver_orders_without_customer_count = _silver_check(sq.silver_orders_without_customer_count)
silver_items_without_order_count = _silver_check(sq.silver_items_without_order_count)
silver_items_without_product_count = _silver_check(sq.silver_items_without_product_count)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw versus clean row counts per table after a clean load."""
    raw = _raw(spark, folder)
    root = new_work_dir(spark, "warehouse")
    loads.load_silver(spark, raw, f"{root}/silver")
    return sq.layer_row_counts(raw, loads.read_silver(spark, f"{root}/silver"))


def silver_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean-layer check after a clean load, one finding per check."""
    raw = _raw(spark, folder)
    root = new_work_dir(spark, "warehouse")
    loads.load_silver(spark, raw, f"{root}/silver")
    return sq.quality_suite(raw, loads.read_silver(spark, f"{root}/silver"))


# Loads and exports.
def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the given raw tables as a new raw-layer run."""
    root = new_work_dir(spark, "warehouse")
    sources = {name: read_raw_source(spark, folder, name) for name in RAW_TABLES}
    return loads.load_bronze(spark, sources, f"{root}/bronze")


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, validate and publish a new clean-layer run."""
    root = new_work_dir(spark, "warehouse")
    return loads.load_silver(spark, _raw(spark, folder), f"{root}/silver")


def publish_gold_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Clean load, then the six star-schema views registered and exported."""
    root = new_work_dir(spark, "warehouse")
    loads.load_silver(spark, _raw(spark, folder), f"{root}/silver")
    return loads.publish_gold_exports(spark, loads.read_silver(spark, f"{root}/silver"), f"{root}/gold")


def export_fact_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact written as CSV and read back with its types."""
    return loads.export_round_trip(spark, fact_sales(spark, folder), new_work_dir(spark, "export") + "/fato_vendas")


# Streams.
def _stream_path(folder: str, name: str) -> str:
    """The table's path as a pattern: a stream can't be given a single file by name, which a small table may be."""
    path = raw_table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_ingest_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the order-item files in ``folder`` as a stream into a new raw
    items table, then return the table."""
    work = new_work_dir(spark, "stream_items")
    ingest_files(spark, "order_items", _stream_path(folder, "order_items"), f"{work}/table", f"{work}/checkpoint")
    return read_ingested(spark, "order_items", f"{work}/table")


def stream_dedup_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a clean reviews table current from the review files in ``folder``
    as a stream, then return the table."""
    work = new_work_dir(spark, "stream_reviews")
    keep_reviews_current(spark, _stream_path(folder, "order_reviews"), f"{work}/table", f"{work}/checkpoint")
    return read_current_reviews(spark, f"{work}/table")


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of all users from the event files in ``folder`` as a stream, those still open included."""
    work = new_work_dir(spark, "stream_sessions")
    keep_sessions(spark, _stream_path(folder, "events"), f"{work}/table", f"{work}/checkpoint")
    return read_sessions(spark, f"{work}/table")
