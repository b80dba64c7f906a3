"""Reading the raw tables from a folder of Parquet tables named by table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.files import conform
from vitrine.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def raw_table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table with its declared schema.

    The schema is given to the reader, so no file footer is read to plan the
    scan, and a column whose stored type does not match fails the read.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_table_path(folder, name))


def read_raw_tables(spark: SparkSession, folder: str, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """The named raw tables (all eight by default), keyed by table name."""
    return {name: read_raw_table(spark, folder, name) for name in names}


def read_raw_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw export stored as Parquet, checked against its declared schema.

    Unlike :func:`read_raw_table`, the stored schema is read and conformed by
    name: a missing column raises instead of reading as NULL, and a value
    that does not fit its declared type fails the cast. Loads use this.
    """
    return conform(spark.read.parquet(raw_table_path(folder, name)), RAW_SCHEMAS[name])
