"""Refresh a named warehouse from CSV exports, or run single steps of it on the layers that it holds.

    python -m vitrine.refresh /warehouse --sources /exports --out /star --as-of "2025-01-01 00:00:00"
    python -m vitrine.refresh /warehouse --steps silver_quality gold --out /star

``--sources`` holds ``<table>.csv`` (a file or a folder of files) for each raw table. Each layer keeps its earlier
version until the new one is complete, and later jobs open it with ``loads.read_bronze``, ``loads.read_silver`` and
:func:`read_exports`.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import bronze_quality, loads, silver_quality
from vitrine.sources import layers
from vitrine.sources.files import read_exported_csv
from vitrine.sources.schemas import RAW_TABLES

STEPS = ("bronze", "bronze_quality", "silver", "silver_quality", "gold")


def refresh(
    spark: SparkSession, warehouse: str, sources: Mapping[str, DataFrame | str] | None = None, exports: str | None = None,
    as_of: dt.datetime | None = None, steps: Collection[str] = STEPS,
) -> DataFrame:
    """Run ``steps`` in their order; returns ``stage, name, figure``: rows per table or view, findings per check.

    ``bronze`` loads ``sources`` (CSV paths or DataFrames by raw table), ``silver`` cleans the raw layer, the quality
    steps check the layers as they are, and ``gold`` exports the six star-schema views below ``exports``. ``as_of`` is
    the load time of clean rows and the time of the checks. A load that fails raises and leaves the layer as it was.
    """
    bronze, silver = f"{warehouse.rstrip('/')}/bronze", f"{warehouse.rstrip('/')}/silver"
    found = []
    for step in (s for s in STEPS if s in steps):
        if step == "bronze":
            result = loads.load_bronze(spark, sources, bronze)
        elif step == "bronze_quality":
            result = bronze_quality.quality_suite(loads.read_bronze(spark, bronze), as_of)
        elif step == "silver":
            result = loads.load_silver(spark, loads.read_bronze(spark, bronze), silver, as_of)
        elif step == "silver_quality":
            layer = loads.read_silver(spark, silver)
            result = silver_quality.quality_suite(loads.read_bronze(spark, bronze), layer, as_of)
        else:
            run_id, folder = layers.new_run(exports)
            result = loads.publish_gold_exports(spark, loads.read_silver(spark, silver), folder)
            layers.publish(spark, exports, run_id, loads.GOLD_VIEWS)
        name, figure = result.columns
        found.append(result.select(F.lit(step).alias("stage"), F.col(name).alias("name"), F.col(figure).alias("figure")))
    return bronze_quality.union_all(found)


def read_exports(spark: SparkSession, warehouse: str, exports: str) -> dict[str, DataFrame]:
    """The newest exported views, with the types that they have over the clean layer."""
    views = loads.gold_views(loads.read_silver(spark, f"{warehouse.rstrip('/')}/silver"))
    folder = f"{exports}/runs/{layers.current_run(spark, exports)}"
    return {name: read_exported_csv(spark, layers.table_path(folder, name), view.schema) for name, view in views.items()}


def main(argv: list[str] | None = None) -> None:
    from vitrine.__main__ import configured_session

    parser = argparse.ArgumentParser(prog="vitrine.refresh", description="Refresh a warehouse from CSV exports.")
    parser.add_argument("warehouse", help="folder of the layers")
    parser.add_argument("--sources", help="folder holding <table>.csv for each raw table")
    parser.add_argument("--out", help="folder for the exported star schema")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="load time and time of the checks")
    parser.add_argument("--steps", nargs="+", choices=STEPS, default=STEPS)
    args = parser.parse_args(argv)
    if "bronze" in args.steps and not args.sources or "gold" in args.steps and not args.out:
        parser.error("step bronze needs --sources and step gold needs --out")
    sources = args.sources and {name: f"{args.sources.rstrip('/')}/{name}.csv" for name in RAW_TABLES}
    refresh(configured_session(), args.warehouse, sources, args.out, args.as_of, args.steps).show(200, truncate=False)


if __name__ == "__main__":
    main()
