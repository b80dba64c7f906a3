"""All-or-nothing publishing of a layer of tables.

A load writes every table of a layer into a new run folder, validates what it
wrote, and only then records the run in the layer's manifest. Readers open the
newest recorded run, so a failed or interrupted load is never visible and the
previous one stays readable. Parquet has no multi-table transaction; the
manifest entry is the commit point.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.files import write_table

_MANIFEST = "_published"
# ``parts`` names the runs whose files make up a table, where that isn't the run alone; ``arrival`` what a run added,
# and ``replaced`` how many earlier rows of a table it changed.
_ENTRY = "run_id string, tables array<string>, parts map<string,array<string>>, arrival string, replaced map<string,bigint>"


def new_run(layer_root: str) -> tuple[str, str]:
    """A fresh run id, ordered by creation time, and its folder."""
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    return run_id, f"{layer_root}/runs/{run_id}"


def table_path(run_dir: str, table: str) -> str:
    return f"{run_dir}/{table}"


def write_tables(tables: Mapping[str, DataFrame], run_dir: str, parallel_jobs: int = 4) -> None:
    """Write each table as Parquet under the new run folder (not yet visible).

    Tables are independent, so their write jobs are submitted concurrently
    and share the cluster; small tables no longer wait behind large ones. A
    failed write fails the whole call after the others finish or fail.
    """
    def write(item):
        name, df = item
        write_table(df, table_path(run_dir, name))

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for future in [pool.submit(write, item) for item in tables.items()]:
            future.result()


def publish(
    spark: SparkSession, layer_root: str, run_id: str, tables: Iterable[str],
    parts: Mapping[str, list[str]] | None = None, arrival: str | None = None, replaced: Mapping[str, int] | None = None,
) -> None:
    """Record a fully written run as the layer's current one.

    A run that adds to earlier ones names in ``parts`` the runs that hold each table's files, and may name its
    ``arrival``, by which :func:`run_of_arrival` finds it, and the number of rows ``replaced`` per table.
    """
    entry = spark.createDataFrame([(run_id, sorted(tables), dict(parts or {}), arrival, replaced)], _ENTRY)
    entry.coalesce(1).write.mode("errorifexists").json(f"{layer_root}/{_MANIFEST}/{run_id}")


def _manifest(spark: SparkSession, layer_root: str) -> DataFrame | None:
    """The layer's manifest entries, or None before the first publish."""
    try:
        return spark.read.schema(_ENTRY).json(f"{layer_root}/{_MANIFEST}/*")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def published_runs(spark: SparkSession, layer_root: str, since: str | None = None) -> list[str]:
    """Published run ids, oldest first; with ``since``, from the newest one whose id contains it."""
    manifest = _manifest(spark, layer_root)
    if manifest is None:
        return []
    if since:
        newest = manifest.where(F.col("run_id").contains(since)).agg(F.max("run_id")).first()[0]
        manifest = manifest.where(F.col("run_id") >= (newest or ""))
    return sorted(r["run_id"] for r in manifest.select("run_id").collect())


def current_run(spark: SparkSession, layer_root: str) -> str | None:
    """The newest published run id, or None when nothing was published."""
    manifest = _manifest(spark, layer_root)
    if manifest is None:
        return None
    row = manifest.agg(F.max("run_id").alias("run_id")).first()
    return row["run_id"] if row else None


def run_of_arrival(spark: SparkSession, layer_root: str, arrival: str) -> str | None:
    """The run that added the named arrival, or None."""
    manifest = _manifest(spark, layer_root)
    return manifest and manifest.where(F.col("arrival") == arrival).agg(F.min("run_id")).first()[0]


def run_before(spark: SparkSession, layer_root: str, run_id: str) -> str:
    """The run that was current when ``run_id`` was published."""
    return _manifest(spark, layer_root).where(F.col("run_id") < run_id).agg(F.max("run_id")).first()[0]


def run_parts(spark: SparkSession, layer_root: str, run_id: str, tables: Iterable[str]) -> dict[str, list[str]]:
    """Per table, the runs that hold its files."""
    parts = _manifest(spark, layer_root).where(F.col("run_id") == run_id).first()["parts"] or {}
    return {name: parts.get(name, [run_id]) for name in tables}


def replaced_rows(spark: SparkSession, layer_root: str, run_id: str) -> dict[str, int]:
    """Per table, how many earlier rows the run changed; tables without any may be left out."""
    return _manifest(spark, layer_root).where(F.col("run_id") == run_id).first()["replaced"] or {}


def read_parts(spark: SparkSession, layer_root: str, parts: Mapping[str, list[str]]) -> dict[str, DataFrame]:
    """The tables whose files the named runs hold."""
    return {
        name: spark.read.parquet(*[table_path(f"{layer_root}/runs/{run}", name) for run in runs])
        for name, runs in parts.items()
    }


def read_current(spark: SparkSession, layer_root: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """The tables of the newest published run."""
    run_id = current_run(spark, layer_root)
    if run_id is None:
        raise FileNotFoundError(f"no published run under {layer_root}")
    return read_parts(spark, layer_root, run_parts(spark, layer_root, run_id, tables))


def row_counts(tables: Mapping[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """One row per table with its row count, as a single DataFrame."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
