"""Reports on what people buy together, whether they return, and what distance costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numeric import exact_percent
from vitrine.operators.joins import hot_keys, key_counts
from vitrine.plans import gold
from vitrine.plans.silver import with_clean_tables

EARTH_RADIUS_KM = 6371
BAND_KM = 100
PAIRED_AT_ONCE = 1000  # products of an order; larger orders are paired part by part


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that some order contains, with how often and how much more often than by chance.

    Repeated lines count once; items without an order or a product are left out. ``product_a`` is the smaller id.
    ``confidence_ab`` is the share of ``product_a``'s orders that also have ``product_b``. ``lift`` compares the orders
    with both to what independent purchases would give. An order's lines are counted once before pairs are made,
    and pairs are added up in every task before they move. A very large order is cut into parts, and every two parts are
    paired in a place of their own.
    """
    baskets = items.select("id_pedido", "id_produto").dropna().distinct()
    placed = in_parts(baskets, PAIRED_AT_ONCE)
    first, second = (
        placed.withColumnsRenamed({"id_produto": f"product_{side}", "_part": f"_part_{side}"}) for side in ("a", "b")
    )
    # Products of the same part also meet beside each other part, but count only where the part is alone.
    once = (F.col("_part_a") != F.col("_part_b")) | (F.col("_low") == F.col("_high"))
    pairs = first.join(second, ["id_pedido", "_low", "_high"]).where((F.col("product_a") < F.col("product_b")) & once)
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = baskets.groupBy("id_produto").agg(F.count(F.lit(1)).alias("_orders"))
    for side in ("a", "b"):
        counts = orders.select(F.col("id_produto").alias(f"product_{side}"), F.col("_orders").alias(f"orders_{side}"))
        pairs = pairs.join(counts, f"product_{side}")
    total = baskets.select(F.count_distinct("id_pedido").cast("double")).scalar()
    together = F.col("orders_together")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together / F.col("orders_a")).alias("confidence_ab"), (together / F.col("orders_b")).alias("confidence_ba"),
        (together * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def in_parts(baskets: DataFrame, size: int) -> DataFrame:
    """Each product of an order with its ``_part`` and once for each pair of parts, ``_low`` and ``_high``, that it is in.

    Orders of fewer than ``size`` products are one part. There is at most one larger order for ``size`` rows.
    """
    large = F.broadcast(hot_keys(key_counts(baskets, "id_pedido"), "id_pedido", size))
    parts = F.coalesce("_salts", F.lit(1))
    dealt = baskets.join(large, "id_pedido", "left").withColumn("_part", F.pmod(F.xxhash64("id_produto"), parts).cast("int"))
    other = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return other.select(
        "id_pedido", "id_produto", "_part", F.least("_part", "_other").alias("_low"), F.greatest("_part", "_other").alias("_high")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = with_clean_tables("pedidos_itens") + """
, baskets AS (SELECT DISTINCT id_pedido, id_produto FROM pedidos_itens
              WHERE id_pedido IS NOT NULL AND id_produto IS NOT NULL),
sold AS (SELECT id_produto, count(*) AS n FROM baskets GROUP BY id_produto),
pairs AS (SELECT a.id_produto AS product_a, b.id_produto AS product_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.id_pedido = b.id_pedido AND a.id_produto < b.id_produto GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together / a.n AS confidence_ab, orders_together / b.n AS confidence_ba,
       orders_together::DOUBLE * (SELECT count(DISTINCT id_pedido) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sold a ON a.id_produto = product_a JOIN sold b ON b.id_produto = product_b
"""


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase, how many people order again in each later month.

    Orders of unknown people or without a purchase time are left out; months without orders have no row.
    ``months_since`` is 0 for the cohort's own month, in which everybody is active. Orders are first counted per person
    and month, so a person with very many orders moves as a few rows.
    """
    people = customers.select("id_cliente", "id_unico_cliente").where(F.col("id_unico_cliente").isNotNull())
    month = F.trunc(F.to_date("data_hora_compra"), "month").alias("month")
    dated = orders.select("id_cliente", month).where(F.col("month").isNotNull())
    active = dated.join(people, "id_cliente").groupBy("id_unico_cliente", "month").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("month").over(Window.partitionBy("id_unico_cliente")).alias("cohort_month")
    per_month = active.select("n", "month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_people"), F.sum("n").alias("orders")
    )
    own_month = F.when(F.col("month") == F.col("cohort_month"), F.col("active_people"))
    sized = per_month.withColumns({
        "months_since": F.months_between("month", "cohort_month").cast("int"),
        "cohort_people": F.max(own_month).over(Window.partitionBy("cohort_month")),
    })
    return sized.select(
        "cohort_month", "months_since", "cohort_people", "active_people", "orders",
        exact_percent("active_people", "cohort_people").alias("retention_pct"),
    )


CUSTOMER_COHORT_RETENTION_SQL = with_clean_tables("pedidos", "clientes") + """
, dated AS (SELECT id_unico_cliente AS person, CAST(date_trunc('month', data_hora_compra) AS DATE) AS purchased
            FROM pedidos JOIN clientes USING (id_cliente) WHERE id_unico_cliente IS NOT NULL),
cohorts AS (SELECT person, min(purchased) AS cohort_month FROM dated GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_people FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, purchased) AS INTEGER) AS months_since, cohort_people,
       count(DISTINCT person) AS active_people, count(*) AS orders,
       CAST(round(CAST(100 * count(DISTINCT person) AS DECIMAL(18, 0)) / cohort_people, 2) AS DECIMAL(5, 2)) AS retention_pct
FROM dated JOIN cohorts USING (person) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, purchased, cohort_people
"""


def distance_km(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Great-circle distance of two points in degrees; NULL if a coordinate is missing."""
    a, b = F.radians(latitude_a), F.radians(latitude_b)
    turn = F.radians(longitude_b) - F.radians(longitude_a)
    chord = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(turn / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def freight_by_distance(
    items: DataFrame, orders: DataFrame, customers_dim: DataFrame, sellers_dim: DataFrame, geolocation_dim: DataFrame
) -> DataFrame:
    """Freight and transit days of all items with an order, per 100 km between seller and buyer.

    ``distance_from_km`` is the band's lower end, and NULL where a prefix, its point or a coordinate is unknown. Sums
    and medians ignore NULLs. The exact medians keep a count per distinct amount or number of days, not the rows.
    """
    buyers = gold.customer_geolocation_enrichment(customers_dim, geolocation_dim).select(
        "id_cliente", F.col("latitude").alias("_buyer_lat"), F.col("longitude").alias("_buyer_lng")
    )
    points = geolocation_dim.select(
        F.col("prefixo_cep").alias("prefixo_cep_vendedor"), F.col("latitude").alias("_seller_lat"),
        F.col("longitude").alias("_seller_lng"),
    )
    sellers = sellers_dim.select("id_vendedor", "prefixo_cep_vendedor").join(points, "prefixo_cep_vendedor", "left")
    placed = orders.select("id_pedido", "id_cliente", gold.delivery_days().alias("_days")).join(buyers, "id_cliente", "left")
    sold = items.select("id_pedido", "id_vendedor", "valor_frete").join(sellers, "id_vendedor", "left")
    distance = distance_km(*map(F.col, ("_seller_lat", "_seller_lng", "_buyer_lat", "_buyer_lng")))
    band = (F.floor(distance / BAND_KM) * BAND_KM).cast("int").alias("distance_from_km")
    return sold.join(placed, "id_pedido").groupBy(band).agg(
        F.count(F.lit(1)).alias("items"), F.sum("valor_frete").cast("decimal(20,2)").alias("freight_total"),
        F.median(F.col("valor_frete").cast("double")).alias("freight_median"),
        F.median(F.col("_days").cast("double")).alias("transit_days_median"),
    )


FREIGHT_BY_DISTANCE_SQL = with_clean_tables("pedidos_itens", "pedidos", "clientes", "vendedores", "geolocalizacao") + """
, placed AS (
    SELECT i.valor_frete, CAST(p.data_hora_entrega AS DATE) - CAST(p.data_hora_envio AS DATE) AS days,
           radians(s.latitude) AS lat_a, radians(b.latitude) AS lat_b,
           radians(b.longitude) - radians(s.longitude) AS turn
    FROM pedidos_itens i JOIN pedidos p USING (id_pedido)
    LEFT JOIN clientes c ON c.id_cliente = p.id_cliente LEFT JOIN geolocalizacao b ON b.prefixo_cep = prefixo_cep_cliente
    LEFT JOIN vendedores v ON v.id_vendedor = i.id_vendedor
    LEFT JOIN geolocalizacao s ON s.prefixo_cep = prefixo_cep_vendedor)
SELECT CAST(floor(2 * 6371 * asin(sqrt(sin((lat_b - lat_a) / 2) ** 2 + cos(lat_a) * cos(lat_b) * sin(turn / 2) ** 2)) / 100)
            * 100 AS INTEGER) AS distance_from_km,
       count(*) AS items, CAST(sum(valor_frete) AS DECIMAL(20, 2)) AS freight_total,
       median(CAST(valor_frete AS DOUBLE)) AS freight_median, median(CAST(days AS DOUBLE)) AS transit_days_median
FROM placed GROUP BY 1
"""
