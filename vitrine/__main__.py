"""Run one job from the command line and write or show its result.

    python -m vitrine fact_sales /data/raw --out /data/out/fato_vendas
    spark-submit --py-files vitrine.zip vitrine/__main__.py bronze_quality_suite /data/raw --show 50

The session is taken from the environment (spark-submit's master and
settings); outside spark-submit a local session is started.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark import SparkConf
from pyspark.sql import SparkSession

from vitrine import jobs
from vitrine.session import ADAPTIVE_SETTINGS, local_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == "vitrine.jobs"
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    )


def configured_session() -> SparkSession:
    """spark-submit's session when a master is configured, else a local one."""
    if SparkConf().contains("spark.master"):
        builder = SparkSession.builder.appName("vitrine")
        for key, value in ADAPTIVE_SETTINGS.items():
            builder = builder.config(key, value)
        return builder.getOrCreate()
    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitrine", description="Run a warehouse job over a folder of raw tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--out", help="write the result here as Parquet (the folder must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = configured_session()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
