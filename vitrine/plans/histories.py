"""Reports that look back or ahead in time: earlier prices, open orders, and the time until people return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.timelines import GREATEST, LEAST, SUM, elsewhere_in_time

CANCELLED = ("CANCELADO", "INDISPONÍVEL")


def price_before_sale(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every item sold with the price of the same product at its previous sale, and the change since.

    The previous sale is the latest strictly earlier purchase time at which the product had a price, with any seller; of
    several prices at that time the highest counts. It is null for a product's first sale and for items without a product.
    Items without a matching order are left out.
    """
    sales = items.select("id_pedido", "id_item_pedido", "id_produto", "preco").join(
        orders.select("id_pedido", "data_hora_compra"), "id_pedido"
    )
    at = F.struct(F.col("data_hora_compra").alias("previous_sale"), F.col("preco").alias("previous_price"))
    prices = sales.where(F.col("id_produto").isNotNull()).withColumn("_price", F.when(F.col("preco").isNotNull(), at))
    before = elsewhere_in_time(
        prices, "id_produto", "data_hora_compra", F.col("data_hora_compra"), "_price", GREATEST, "_before"
    ).select("id_produto", "data_hora_compra", "_before")
    return sales.join(before, ["id_produto", "data_hora_compra"], "left").select(
        "id_pedido", "id_item_pedido", "id_produto", "preco", "data_hora_compra", "_before.previous_sale", "_before.previous_price",
        (F.col("preco") - F.col("_before.previous_price")).alias("price_change"),
    )


def seller_backlog(items: DataFrame, orders: DataFrame) -> DataFrame:
    """How many other orders each seller still had to hand over whenever an order came in.

    An order is open from its purchase until it is handed to the carrier or, if that isn't known, until it is delivered.
    Orders bought at the same moment don't count each other. Cancelled and unavailable orders are left out. The count comes
    from a sweep over purchases and hand-overs, not from comparing orders with each other.
    """
    status = F.col("status_pedido")
    running = orders.where(status.isNull() | ~status.isin(*CANCELLED)).select(
        "id_pedido", "data_hora_compra", F.coalesce("data_hora_envio", "data_hora_entrega").alias("_closed")
    )
    parts = items.where(F.col("id_vendedor").isNotNull()).select("id_vendedor", "id_pedido").distinct()
    sold = parts.join(running, "id_pedido")
    bought, closed = F.col("data_hora_compra"), F.col("_closed")
    ever_open = closed.isNull() | (closed > bought)
    changes = sold.select("id_vendedor", bought.alias("_at"), ever_open.cast("long").alias("_opened"), F.lit(0).cast("long").alias("_closed")).unionByName(
        sold.where(closed > bought).select("id_vendedor", closed.alias("_at"), F.lit(0).cast("long").alias("_opened"), F.lit(1).cast("long").alias("_closed"))
    )
    # An order that closes at the very moment of a purchase isn't open then, so closings count a moment earlier.
    changes = changes.groupBy("id_vendedor", "_at").agg(F.sum("_opened").alias("_opened"), F.sum("_closed").alias("_closed"))
    closed_now = changes.select("id_vendedor", "_at", F.col("_closed").alias("_closed_now"))
    changes = changes.select("id_vendedor", "_at", (F.col("_opened") - F.col("_closed")).alias("_change"))
    before = elsewhere_in_time(changes, "id_vendedor", "_at", F.col("_at"), "_change", SUM, "_open")
    open_orders = before.join(closed_now, ["id_vendedor", "_at"]).select(
        "id_vendedor", F.col("_at").alias("data_hora_compra"), (F.col("_open") - F.col("_closed_now")).alias("open_orders")
    )
    return sold.join(open_orders, ["id_vendedor", "data_hora_compra"]).select(
        "id_vendedor", "id_pedido", "data_hora_compra", "open_orders"
    )


def time_to_next_order(orders: DataFrame, customers: DataFrame, until: dt.datetime = dt.datetime(2020, 1, 1)) -> DataFrame:
    """Per region the share of people who order again within a number of days, by the Kaplan-Meier estimate.

    Every order before ``until`` starts a case that the person's next order closes. Cases that are still open at ``until``
    count as long as they were observed, so people who haven't had the time to return don't lower the share. There is a
    row for each number of days after which somebody returned; ``at_risk`` cases lasted at least that long.
    """
    people = customers.where(F.col("id_unico_cliente").isNotNull()).select("id_cliente", "id_unico_cliente", "regiao_cliente")
    end = F.lit(until).cast("timestamp_ntz")
    cases = orders.where(F.col("data_hora_compra") < end).join(people, "id_cliente").select(
        "id_unico_cliente", "regiao_cliente", F.struct("data_hora_compra", "id_pedido").alias("_order")
    ).withColumn("_next", F.col("_order"))
    following = elsewhere_in_time(
        cases, "id_unico_cliente", "_order", F.col("_order.data_hora_compra"), "_next", LEAST, "_after", later=True
    ).select("id_unico_cliente", "_order", "_after")
    returned_at = F.col("_after.data_hora_compra")
    days = F.datediff(F.coalesce(returned_at, end), F.col("_order.data_hora_compra"))
    lasted = cases.join(following, ["id_unico_cliente", "_order"]).groupBy("regiao_cliente", days.alias("days")).agg(
        F.count(F.lit(1)).alias("_cases"), F.count(returned_at).alias("returned")
    )
    # From here on there is at most one row per region and day.
    order = Window.partitionBy("regiao_cliente").orderBy("days")
    at_risk = lasted.withColumn("at_risk", F.sum("_cases").over(order.rowsBetween(0, Window.unboundedFollowing)))
    stays = 1 - F.col("returned") / F.col("at_risk")
    # A product of shares as a sum of logarithms; once nobody is left who hasn't returned, it stays 0.
    logs = F.sum(F.when(stays > 0, F.log(stays)).otherwise(0.0)).over(order)
    nobody = F.max(stays <= 0).over(order)
    share = F.when(nobody, 1.0).otherwise(1 - F.exp(logs))
    return at_risk.withColumn("returned_share", share).where("returned > 0").select(
        "regiao_cliente", "days", "at_risk", "returned", "returned_share"
    )
