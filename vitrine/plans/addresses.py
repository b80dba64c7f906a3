"""Where each person lived when, kept as a stored history that late orders can correct.

An arrival of orders is stored beside the earlier ones, and the periods of the people in it are worked out again from all
their orders. These periods replace the people's earlier ones when the history is read; nobody else's are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.timelines import GREATEST, LEAST, elsewhere_in_time
from vitrine.plans.silver import with_clean_tables
from vitrine.sources import layers

PERSON, PREFIX = "id_unico_cliente", "prefixo_cep_cliente"
_ORDERS, _PERIODS = "orders", "periods"
MOST_PARTS = 50  # a history in more parts is written anew, so that its files don't become many and small


def orders_with_address(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Different orders of known people with a known prefix and purchase time."""
    known = customers.select("id_cliente", PERSON, PREFIX).dropna()
    placed = orders.select("id_pedido", "id_cliente", "data_hora_compra").dropna()
    return placed.join(known, "id_cliente").select(PERSON, "data_hora_compra", "id_pedido", PREFIX).distinct()


def address_periods(placed: DataFrame) -> DataFrame:
    """Each person's longest periods with one prefix, from :func:`orders_with_address`.

    The latest order so far tells the address; of several at the same time, the one with the greatest id does. A period ends
    when the next begins, and the last has no end. People with very many orders are worked out month by month.
    """
    moment = F.struct("data_hora_compra", F.col(f"_last.{PREFIX}").alias(PREFIX), "_orders")
    moments = placed.groupBy(PERSON, "data_hora_compra").agg(
        F.max(F.struct("id_pedido", PREFIX)).alias("_last"), F.count(F.lit(1)).alias("_orders")
    ).select(PERSON, moment.alias("_at"), moment.alias("_here"))
    time = F.col("_at.data_hora_compra")
    moved = ~F.col(f"_before.{PREFIX}").eqNullSafe(F.col(f"_at.{PREFIX}"))
    begun = elsewhere_in_time(moments, PERSON, "_at", time, "_here", GREATEST, "_before").select(
        PERSON, "_at", F.when(moved, F.col("_at")).alias("_begins")
    )
    periods = elsewhere_in_time(begun, PERSON, "_at", time, "_begins", GREATEST, "_began").groupBy(
        PERSON, F.coalesce("_begins", "_began").alias("_first")
    ).agg(F.sum("_at._orders").alias("_orders"))
    period = F.struct("_first.data_hora_compra", f"_first.{PREFIX}", "_orders")
    periods = periods.select(PERSON, period.alias("_at"), period.alias("_here"))
    return elsewhere_in_time(periods, PERSON, "_at", time, "_here", LEAST, "_next", later=True).select(
        PERSON, f"_at.{PREFIX}", time.alias("valid_from"), F.col("_next.data_hora_compra").alias("valid_to"),
        F.col("_at._orders").alias("orders"),
    )


def add_orders(spark: SparkSession, root: str, orders: DataFrame, customers: DataFrame) -> None:
    """Add newly arrived orders to the history at ``root``, in any sequence. Orders that are there change nothing.

    ``customers`` must have the buyers of these orders; others aren't needed. Readers see the history before or after an
    arrival, never between. One arrival is added at a time.
    """
    names = [_ORDERS, _PERIODS]
    current = layers.current_run(spark, root)
    parts = layers.run_parts(spark, root, current, names) if current else {name: [] for name in names}
    run_id, run_dir = layers.new_run(root)
    new = orders_with_address(orders, customers)
    if current:
        stored = layers.read_parts(spark, root, parts)[_ORDERS]
        if len(parts[_ORDERS]) >= MOST_PARTS:
            new, parts = stored.unionByName(new).distinct(), {name: [] for name in names}
        else:
            new = new.join(stored, new.columns, "left_anti")
    layers.write_tables({_ORDERS: new}, run_dir)
    new = spark.read.schema(new.schema).parquet(layers.table_path(run_dir, _ORDERS))
    touched = new
    if parts[_ORDERS]:
        touched = stored.join(new.select(PERSON).distinct(), PERSON, "left_semi").unionByName(new)
    layers.write_tables({_PERIODS: address_periods(touched).withColumn("_run", F.lit(run_id))}, run_dir)
    layers.publish(spark, root, run_id, names, {name: [*runs, run_id] for name, runs in parts.items()})


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """``id_unico_cliente, prefixo_cep_cliente, valid_from, valid_to, orders``: the periods of all people as they are now."""
    parts = layers.run_parts(spark, root, layers.current_run(spark, root), [_PERIODS])
    periods = layers.read_parts(spark, root, parts)[_PERIODS]
    if len(parts[_PERIODS]) > 1:
        periods = periods.join(periods.groupBy(PERSON).agg(F.max("_run").alias("_run")), [PERSON, "_run"], "left_semi")
    return periods.select(PERSON, PREFIX, "valid_from", "valid_to", "orders")


CUSTOMER_ADDRESS_HISTORY_SQL = with_clean_tables("pedidos", "clientes") + """
, moments AS (
    SELECT id_unico_cliente, data_hora_compra AS bought, max_by(prefixo_cep_cliente, id_pedido) AS prefix, count(*) AS n
    FROM pedidos JOIN clientes USING (id_cliente)
    WHERE id_unico_cliente IS NOT NULL AND prefixo_cep_cliente IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, prefix IS DISTINCT FROM lag(prefix) OVER (PARTITION BY id_unico_cliente ORDER BY bought) AS moved FROM moments),
numbered AS (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY id_unico_cliente ORDER BY bought) AS period FROM marked)
SELECT id_unico_cliente, any_value(prefix) AS prefixo_cep_cliente, min(bought) AS valid_from,
       lead(min(bought)) OVER (PARTITION BY id_unico_cliente ORDER BY period) AS valid_to, CAST(sum(n) AS BIGINT) AS orders
FROM numbered GROUP BY id_unico_cliente, period
"""
