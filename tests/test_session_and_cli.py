"""The shared work folder and the command-line runner."""

import os

from vitrine.__main__ import job_names, main
from vitrine.session import new_work_dir, shared_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")


def test_cli_lists_every_job_and_writes_results(spark, data_dir, scratch):
    names = job_names()
    assert "fact_sales" in names and "bronze_quality_suite" in names and "_raw" not in names
    out = f"{scratch}/out"
    main(["payment_type_values", f"{data_dir}/sf0.001", "--out", out])
    assert os.path.isdir(out) and spark.read.parquet(out).count() > 0
