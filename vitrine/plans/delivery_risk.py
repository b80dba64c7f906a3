"""The chance that a new order arrives after the promised date, learned from past deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import local_timestamp
from vitrine.plans import gold

SPLIT = dt.datetime(2019, 7, 1)
BENDS = (5, 10, 15, 20, 30, 45)  # days at which the effect of the promised time may change
LONGEST = 90  # longer promises count as this many days


def _features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Orders with what is known of them at purchase; missing values become 0."""
    sold = items.select("id_pedido", "id_vendedor", "valor_frete").join(
        sellers.select("id_vendedor", "estado_vendedor"), "id_vendedor", "left"
    )
    per_order = sold.groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("valor_frete").cast("double").alias("_freight"),
        F.min("estado_vendedor").alias("_from"),
    )
    buyers = customers.select("id_cliente", F.col("estado_cliente").alias("_to"))
    known = orders.join(buyers, "id_cliente", "left").join(per_order, "id_pedido", "left")
    promised = F.datediff("previsao_entrega", F.to_date("data_hora_compra"))
    days = F.when(promised < 0, 0).when(promised > LONGEST, LONGEST).otherwise(promised).cast("double")
    parts: dict[str, Column] = {
        "_days": days, "_lines": F.log1p("_items"), "_cost": F.log1p("_freight"),
        "_near": (F.col("_from") == F.col("_to")).cast("double"),
        **{f"_below{n}": F.when(days < n, n - days) for n in BENDS},
    }
    filled = known.withColumns({name: F.coalesce(value, F.lit(0.0)) for name, value in parts.items()})
    return VectorAssembler(inputCols=list(parts), outputCol="_features").transform(filled)


def late_delivery_risk(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, split: dt.datetime = SPLIT
) -> DataFrame:
    """``id_pedido, late_risk, was_late`` for every order purchased at ``split`` or later.

    A logistic regression learns from the orders that were due and delivered before ``split``, so nothing that
    happened later has an influence. Later orders are scored by what is known at purchase: the promised time, the
    number of items, the freight and whether seller and buyer share a state. ``was_late`` is NULL for an order without
    delivery. If the past has no late or no punctual delivery, every order gets the smoothed share of late ones.
    """
    moment = local_timestamp(split)
    known = _features(orders, items, customers, sellers).withColumn("_late", gold.late_flag().cast("double"))
    past = known.where(
        (F.col("data_hora_compra") < moment) & (F.col("data_hora_entrega") < moment)
        & (F.col("previsao_entrega").cast("timestamp_ntz") < moment)
    ).select("_features", "_late")
    seen, late = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("_late"), F.lit(0.0))).first()
    new = known.where(F.col("data_hora_compra") >= moment)
    if 0 < late < seen:
        model = LogisticRegression(featuresCol="_features", labelCol="_late", regParam=1e-4, probabilityCol="_chances")
        new = model.fit(past).transform(new)
        risk = vector_to_array("_chances")[1]
    else:
        risk = F.lit((late + 1) / (seen + 2))
    was_late = F.when(F.col("data_hora_entrega").isNotNull(), gold.late_flag())
    return new.select("id_pedido", risk.alias("late_risk"), was_late.alias("was_late"))
