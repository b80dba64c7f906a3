"""The clean layer's declared constraints, checked as jobs.

Seven primary keys, six foreign keys and the review score check. Each job
returns its violations; ``load_silver`` publishes only when all are empty.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import constraints
from vitrine.plans.silver import with_clean_tables
from vitrine.session import stored

# Clean table -> its primary key columns.
PRIMARY_KEYS = {
    "clientes": ("id_cliente",),
    "vendedores": ("id_vendedor",),
    "produtos": ("id_produto",),
    "pedidos": ("id_pedido",),
    "pedidos_avaliacoes": ("id_avaliacao",),
    "geolocalizacao": ("prefixo_cep",),
    "pedidos_itens": ("id_pedido", "id_item_pedido"),
}

# (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("pedidos", "id_cliente", "clientes", "id_cliente"),
    ("pedidos_pagamentos", "id_pedido", "pedidos", "id_pedido"),
    ("pedidos_avaliacoes", "id_pedido", "pedidos", "id_pedido"),
    ("pedidos_itens", "id_pedido", "pedidos", "id_pedido"),
    ("pedidos_itens", "id_produto", "produtos", "id_produto"),
    ("pedidos_itens", "id_vendedor", "vendedores", "id_vendedor"),
)

SCORE_RANGE = (1, 5)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_violations(silver: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and key value with a NULL part or more than one row:
    ``table_name, key_1, key_2, row_count`` (``key_2`` is the item number as
    text for items, NULL otherwise)."""
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        found = constraints.primary_key_violations(silver[table].select(*keys), keys)
        second = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
        parts.append(
            found.select(
                F.lit(table).alias("table_name"),
                F.col(keys[0]).cast("string").alias("key_1"),
                second.alias("key_2"),
                F.col("row_count").cast("long").alias("row_count"),
            )
        )
    return _union(parts)


def foreign_key_violations(silver: Mapping[str, DataFrame]) -> DataFrame:
    """One row per relationship and unmatched non-NULL value:
    ``child_table, child_column, key_value, row_count``."""
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        found = constraints.foreign_key_violations(silver[child], column, silver[parent], parent_column)
        parts.append(
            found.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.col("key_value").cast("string"),
                F.col("row_count").cast("long"),
            )
        )
    return _union(parts)


def review_score_violations(reviews: DataFrame) -> DataFrame:
    """Clean review rows whose score lies outside 1..5 (NULL passes)."""
    low, high = SCORE_RANGE
    return constraints.check_violations(reviews, F.col("nota").between(low, high))


def violation_counts(silver: Mapping[str, DataFrame]) -> dict[str, int]:
    """The number of violations of each kind, from one job over the tables."""
    violations, _ = violations_and_sizes(silver)
    return violations


def violations_and_sizes(silver: Mapping[str, DataFrame]) -> tuple[dict[str, int], dict[str, int]]:
    """Violation counts per kind and row counts per table, from one job if no key is suspected."""
    kinds = {
        "primary_key": _suspected_keys(silver),
        "foreign_key": foreign_key_violations(silver),
        "review_score": review_score_violations(silver["pedidos_avaliacoes"]),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit("violation").alias("what"), F.lit(kind).alias("name"), "n")
        for kind, df in kinds.items()
    ] + [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit("rows").alias("what"), F.lit(table).alias("name"), "n")
        for table, df in silver.items()
    ]
    found = _union(parts).collect()
    violations = {r["name"]: r["n"] for r in found if r["what"] == "violation"}
    sizes = {r["name"]: r["n"] for r in found if r["what"] == "rows"}
    if violations["primary_key"]:
        violations["primary_key"] = primary_key_violations(silver).count()
    return violations, sizes


def _suspected_keys(silver: Mapping[str, DataFrame]) -> DataFrame:
    return _union([constraints.suspected_keys(silver[table], keys) for table, keys in PRIMARY_KEYS.items()])


def arrival_violations(added: Mapping[str, DataFrame], combined: Mapping[str, DataFrame]) -> dict[str, int]:
    """Violation counts per kind of ``combined``, which had none before the rows ``added`` came.

    Only added rows can lack a parent or break the score check. Most refer to parents that came with them; the few
    other references are looked up among all parents.
    """
    children = {}
    for child, column, parent, parent_column in FOREIGN_KEYS:
        children.setdefault((parent, parent_column), []).append((child, column))
    missing = 0
    for (parent, parent_column), references in children.items():
        open_ones = stored(_union([
            constraints.foreign_key_violations(added[child], column, added[parent], parent_column)
            .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), "key_value")
            for child, column in references
        ]), "validation")
        parents = combined[parent].select(F.col(parent_column).alias("key_value"))
        known = parents.join(open_ones.select("key_value"), "key_value", "left_semi")
        missing += open_ones.join(known, "key_value", "left_anti").count()
    return {
        "primary_key": primary_key_violations(combined).count() if not _suspected_keys(combined).isEmpty() else 0,
        "foreign_key": missing,
        "review_score": review_score_violations(added["pedidos_avaliacoes"]).count(),
    }


# Reference SQL (DuckDB) over the raw tables registered under their names.
_ALL_CLEAN = ("clientes", "vendedores", "produtos", "pedidos", "pedidos_pagamentos", "pedidos_itens",
              "pedidos_avaliacoes", "geolocalizacao")

PRIMARY_KEY_VIOLATIONS_SQL = with_clean_tables(*_ALL_CLEAN) + "\n UNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, CAST({keys[0]} AS VARCHAR) AS key_1,
       {f"CAST({keys[1]} AS VARCHAR)" if len(keys) > 1 else "CAST(NULL AS VARCHAR)"} AS key_2,
       CAST(count(*) AS BIGINT) AS row_count
FROM {table} GROUP BY {", ".join(keys)}
HAVING count(*) > 1 OR {" OR ".join(f"{k} IS NULL" for k in keys)}"""
    for table, keys in PRIMARY_KEYS.items()
)

FOREIGN_KEY_VIOLATIONS_SQL = with_clean_tables(*_ALL_CLEAN) + "\n UNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, c.{column} AS key_value,
       CAST(count(*) AS BIGINT) AS row_count
FROM {child} c
WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})
GROUP BY c.{column}"""
    for child, column, parent, parent_column in FOREIGN_KEYS
)

REVIEW_SCORE_VIOLATIONS_SQL = with_clean_tables("pedidos_avaliacoes") + """
SELECT * FROM pedidos_avaliacoes WHERE nota < 1 OR nota > 5
"""
