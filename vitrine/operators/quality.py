"""Reusable data-quality operators.

Each operator returns a DataFrame: either the offending rows, unchanged, or a
one-row summary. Counts are aggregates that combine map-side; joins are
preceded by per-key aggregation where the result only needs counts or sums,
so a key that holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import all_null, any_null, local_timestamp, strip_spaces
from vitrine.functions.numeric import exact_percent
from vitrine.operators.joins import key_counts
from vitrine.session import stored

# Rows per piece when a run of identical rows is spread over several sort
# partitions (see duplicate_rows).
COPIES_PER_PIECE = 10_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duplicate_count(df: DataFrame, key: str, name: str = "diferenca") -> DataFrame:
    """One row: non-NULL ``key`` values minus distinct non-NULL values."""
    return df.agg((F.count(key) - F.count_distinct(key)).cast("long").alias(name))


def count_where(df: DataFrame, condition: Column, name: str = "count") -> DataFrame:
    """One row: rows where ``condition`` is true."""
    return df.agg(F.count_if(F.coalesce(condition, F.lit(False))).cast("long").alias(name))


def value_count(df: DataFrame, column: str, value, name: str = "count") -> DataFrame:
    """One row: rows whose ``column`` equals ``value`` exactly."""
    return count_where(df, F.col(column) == F.lit(value), name)


def out_of_domain(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``allowed`` (exact)."""
    return df.where(~F.col(column).isin(list(allowed))).select(column).distinct()


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column``, NULL included."""
    return df.select(column).distinct()


def frequency(df: DataFrame, column: str, count_name: str = "contagem", share_name: str = "percentual") -> DataFrame:
    """Rows per value of ``column`` (NULL is a group) with the exact share of
    all rows, largest first.

    The total is a scalar subquery evaluated once, not a window over all
    groups, so any number of groups stays distributed.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.select(column, count_name, exact_percent(F.col(count_name), total).alias(share_name)).orderBy(
        F.col(count_name).desc()
    )


def out_of_order_flag(steps: Sequence[str]) -> Column:
    """True when some adjacent pair of ``steps`` is strictly reversed; a pair
    with a NULL side is skipped."""
    flag = F.lit(False)
    for a, b in zip(steps, steps[1:]):
        flag = flag | F.coalesce(F.col(a) > F.col(b), F.lit(False))
    return flag


def out_of_order_rate(
    df: DataFrame, steps: Sequence[str], total: str = "total", bad: str = "inconsistentes", share: str = "percentual"
) -> DataFrame:
    """One row: rows, rows out of order (NULL on empty input) and their share."""
    counts = df.agg(
        F.count(F.lit(1)).alias(total),
        F.sum(out_of_order_flag(steps).cast("long")).alias(bad),
    )
    return counts.select(total, bad, exact_percent(F.col(bad), F.col(total)).alias(share))


def invalid_rows(df: DataFrame, required: Sequence[str], minimums: Mapping[str, object]) -> DataFrame:
    """Rows with a NULL in ``required`` or a value below its minimum. A NULL
    in a minimum-checked column alone does not qualify."""
    test = any_null(required)
    for column, minimum in minimums.items():
        test = test | F.coalesce(F.col(column) < F.lit(minimum), F.lit(False))
    return df.where(test)


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str = "count") -> DataFrame:
    """One row: child rows whose ``column`` equals no parent value; a NULL
    reference counts as unmatched."""
    per_key = child.groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_column).alias("_key"))
    unmatched = per_key.join(parents, "_key", "left_anti")
    return unmatched.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias(name))


def unpaid_orders(
    payments: DataFrame,
    payment_key: str,
    value: str,
    orders: DataFrame,
    order_key: str,
    status: str,
    status_value: str,
) -> DataFrame:
    """Ids of orders with ``status == status_value`` whose payment values sum
    to zero or less. Orders with no payment row, or only NULL values, are not
    reported. Payments are summed per order before the join."""
    totals = payments.groupBy(payment_key).agg(F.sum(value).alias("_paid"))
    wanted = orders.where(F.col(status) == F.lit(status_value)).select(F.col(order_key).alias(payment_key))
    return totals.where(F.col("_paid") <= 0).join(wanted, payment_key, "left_semi").select(payment_key)


def _reconciled(items: DataFrame, payments: DataFrame, key: str, price: str, freight: str, value: str) -> DataFrame:
    item_totals = items.groupBy(key).agg(F.sum(F.col(price) + F.col(freight)).alias("total_itens"))
    paid = payments.groupBy(key).agg(F.sum(value).alias("total_pago"))
    joined = item_totals.join(paid, key, "inner")
    return joined.select(key, "total_itens", "total_pago", (F.col("total_pago") - F.col("total_itens")).alias("diferenca"))


def reconcile(
    items: DataFrame,
    payments: DataFrame,
    key: str,
    price: str,
    freight: str,
    value: str,
    tolerance: str = "0.01",
) -> DataFrame:
    """Orders on both sides whose paid total differs from the items' price
    plus freight by more than ``tolerance`` (exact decimals). An item with a
    NULL amount contributes nothing; a NULL total is never reported."""
    joined = _reconciled(items, payments, key, price, freight, value)
    return joined.where(F.abs("diferenca") > F.lit(tolerance).cast("decimal(10,2)"))


def reconcile_rate(
    items: DataFrame,
    payments: DataFrame,
    key: str,
    price: str,
    freight: str,
    value: str,
    tolerance: str = "0.01",
) -> DataFrame:
    """One row: orders on both sides, those :func:`reconcile` reports, and
    their share (``0, 0, NULL`` when no order is on both sides)."""
    joined = _reconciled(items, payments, key, price, freight, value)
    mismatch = F.abs("diferenca") > F.lit(tolerance).cast("decimal(10,2)")
    counts = joined.agg(
        F.count(F.lit(1)).alias("total_pedidos"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).cast("long").alias("total_pedidos_valor_inconsistente"),
    )
    return counts.select(
        "total_pedidos",
        "total_pedidos_valor_inconsistente",
        exact_percent("total_pedidos_valor_inconsistente", "total_pedidos").alias("percentual_inconsistente"),
    )


def impact_count(
    items: DataFrame, item_key: str, products: DataFrame, product_key: str, rule: Column, name: str
) -> DataFrame:
    """One row: pairs of an item and a product with the same key (inner-join
    multiplicity) where the product satisfies ``rule``.

    Both sides are counted per key first, so the join is key-to-key and the
    pair count is a sum of products of counts.
    """
    item_n = items.where(F.col(item_key).isNotNull()).groupBy(F.col(item_key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_items")
    )
    product_n = products.where(F.coalesce(rule, F.lit(False))).groupBy(F.col(product_key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_products")
    )
    pairs = item_n.join(product_n, "_key", "inner")
    return pairs.agg(F.coalesce(F.sum(F.col("_items") * F.col("_products")), F.lit(0)).cast("long").alias(name))


def duplicate_row_count(df: DataFrame, key: str) -> DataFrame:
    """One row, ``count``: how many rows :func:`duplicate_rows` lists."""
    repeated = key_counts(df, key).where(F.col("_rows") >= 2)
    return repeated.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("count"))


def duplicate_rows(df: DataFrame, key: str, sort: bool = True) -> DataFrame:
    """Every row whose non-NULL ``key`` occurs in two or more rows, exact
    repeats as often as they occur; sorted by ``key`` when ``sort``.

    The keys alone are counted first, so that only rows with a repeated key
    travel with all their columns. Identical rows are then collapsed into one
    row with a multiplicity, and large multiplicities are cut into pieces of
    ``COPIES_PER_PIECE``. The sort
    key is then the whole row plus the piece number, so the range partitioner
    can spread a hot key, or a long run of copies, over many tasks. The
    copies are restored after the sort, inside each task.
    """
    columns = df.columns
    repeated = stored(key_counts(df, key).where(F.col("_rows") >= 2).select(key), "repeated_keys")
    # A stored table's size is known: it is broadcast while it is small, and the rows are only shuffled beyond that.
    rows = df.join(repeated, key, "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    if not sort:
        return rows.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_copy")).select(columns)
    pieces = rows.select(
        *columns,
        "_n",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.call_function("div", F.col("_n") - 1, F.lit(COPIES_PER_PIECE).cast("long")))
        ).alias("_piece"),
    )
    pieces = pieces.select(
        *columns,
        "_piece",
        F.least(F.lit(COPIES_PER_PIECE).cast("long"), F.col("_n") - F.col("_piece") * COPIES_PER_PIECE).alias("_m"),
    )
    ordered = pieces.orderBy(*[F.col(c).asc_nulls_last() for c in [key] + [c for c in columns if c != key]], "_piece")
    return ordered.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_m"))).alias("_copy")).select(columns)
