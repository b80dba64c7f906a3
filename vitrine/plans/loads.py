"""Layer loads: raw exports -> raw layer -> clean layer -> star-schema exports.

Each load writes a complete new run of its layer and publishes it only at the
end, so a failed load (an unparsable value, a constraint violation, a lost
job) leaves the previous run current. Writing each layer also cuts lineage:
later jobs start from Parquet, not from the whole cleaning plan.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import gold
from vitrine.plans import silver as silver_sql
from vitrine.plans.silver import CLEAN_NAMES, build_silver
from vitrine.plans.validation import violations_and_sizes
from vitrine.sources import layers
from vitrine.sources.files import conform, export_csv, read_csv, read_exported_csv
from vitrine.sources.schemas import MULTILINE_TABLES, RAW_SCHEMAS, RAW_TABLES


class ConstraintViolation(RuntimeError):
    """A clean load found key or rule violations and published nothing."""


def load_bronze(spark: SparkSession, sources: Mapping[str, DataFrame | str], root: str) -> DataFrame:
    """Refresh all eight raw tables, all or nothing.

    ``sources`` maps each raw table to a CSV path (header row, fields bound
    by position to the declared schema) or to a typed DataFrame, which is
    conformed to the schema by name. Values are kept as read. Any value that
    does not parse as its type fails the load before anything is published.
    Returns ``table_name, row_count`` of the published tables.
    """
    tables = {}
    for name in RAW_TABLES:
        source = sources[name]
        if isinstance(source, str):
            tables[name] = read_csv(spark, source, RAW_SCHEMAS[name], multi_line=name in MULTILINE_TABLES)
        else:
            tables[name] = conform(source, RAW_SCHEMAS[name])
    run_id, run_dir = layers.new_run(root)
    layers.write_tables(tables, run_dir)
    layers.publish(spark, root, run_id, tables)
    return layers.row_counts(layers.read_current(spark, root, RAW_TABLES))


def read_bronze(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current raw layer."""
    return layers.read_current(spark, root, RAW_TABLES)


def load_silver(
    spark: SparkSession, raw: Mapping[str, DataFrame], root: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Clean the raw tables into a new clean run, validate keys and the score
    check on what was written, and publish only without violations.

    Raises :class:`ConstraintViolation` with the violation counts otherwise.
    Returns ``table_name, row_count`` of the published clean tables.
    """
    silver = build_silver(raw, as_of)
    run_id, run_dir = layers.new_run(root)
    layers.write_tables(silver, run_dir)
    written = {name: spark.read.parquet(layers.table_path(run_dir, name)) for name in silver}
    violations, sizes = violations_and_sizes(written)
    if any(violations.values()):
        raise ConstraintViolation(f"clean load {run_id} not published: violations {violations}")
    layers.publish(spark, root, run_id, silver)
    return _sizes_frame(spark, sizes, "table_name")


def _sizes_frame(spark: SparkSession, sizes: Mapping[str, int], name_column: str) -> DataFrame:
    """The row counts measured by a load's validation job, as a DataFrame."""
    return spark.createDataFrame(list(sizes.items()), f"{name_column} string, row_count bigint")


def read_silver(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current clean layer."""
    return layers.read_current(spark, root, CLEAN_NAMES.values())


# Gold view name -> how it is built from the clean layer.
GOLD_VIEWS = {
    "fato_vendas": lambda s: gold.fact_sales(s["pedidos_itens"], s["pedidos"], s["pedidos_avaliacoes"],
                                             s["pedidos_pagamentos"]),
    "fato_pagamentos": lambda s: gold.fact_payments(s["pedidos_pagamentos"]),
    "dim_clientes": lambda s: gold.dim_customers(s["clientes"]),
    "dim_vendedores": lambda s: gold.dim_sellers(s["vendedores"]),
    "dim_produtos": lambda s: gold.dim_products(s["produtos"]),
    "dim_geolocalizacao": lambda s: gold.dim_geolocation(s["geolocalizacao"]),
}


def gold_views(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The two facts and four dimensions over a clean layer."""
    return {name: build(silver) for name, build in GOLD_VIEWS.items()}


def register_views(views: Mapping[str, DataFrame], prefix: str = "") -> None:
    """Make each DataFrame scannable by name from SQL."""
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)


def publish_gold_exports(spark: SparkSession, silver: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Register the six star-schema views by name and export each as CSV with
    a header to ``out_dir/<view>``. Returns ``view_name, row_count`` counted
    from the written files."""
    views = gold_views(silver)
    register_views(views)
    with ThreadPoolExecutor(max_workers=4) as pool:
        for future in [pool.submit(export_csv, df, f"{out_dir}/{name}") for name, df in views.items()]:
            future.result()
    read_back = {name: read_exported_csv(spark, f"{out_dir}/{name}", df.schema) for name, df in views.items()}
    return layers.row_counts(read_back, name_column="view_name")


def export_round_trip(spark: SparkSession, df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` as CSV and read the files back with its declared types."""
    export_csv(df, out_dir)
    return read_exported_csv(spark, out_dir, df.schema).select(
        [F.col(f.name).cast(f.dataType) for f in df.schema.fields]
    )


# Reference SQL (DuckDB) over the raw tables registered under their names.
def _count_rows_sql(tables, name_column: str, names=None) -> str:
    names = names or tables
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS {name_column}, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t, n in zip(tables, names)
    )


LOAD_BRONZE_SQL = _count_rows_sql(RAW_TABLES, "table_name")

LOAD_SILVER_SQL = silver_sql.with_clean_tables(*CLEAN_NAMES.values()) + _count_rows_sql(
    list(CLEAN_NAMES.values()), "table_name"
)
