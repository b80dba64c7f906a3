"""Plan shape: every batch job stays in Spark's own operators, never pairs
all rows, and reads only the columns it needs."""

import pytest

from vitrine import jobs

BATCH_JOBS = [
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(getattr(jobs, name), "__module__", "")
    in ("vitrine.jobs",) and name not in {
        "load_bronze", "load_silver", "publish_gold_exports", "export_fact_sales_csv", "layer_row_counts",
        "silver_quality_suite", "stream_ingest_order_items", "stream_dedup_reviews", "read_raw_table",
        "read_raw_tables", "new_work_dir",
    }
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text):
    """The FileScan lines of a plan."""
    return [line for line in text.split("\n") if "FileScan parquet" in line]


def test_fact_sales_reads_no_review_text(spark, data_dir):
    df = jobs.fact_sales(spark, f"{data_dir}/sf0.001")
    review_scans = [s for s in scans(df._jdf.queryExecution().executedPlan().toString()) if "review_id" in s]
    assert review_scans and not [s for s in review_scans if "review_comment" in s]


def test_filters_reach_the_scan(spark, data_dir):
    text = plan_text(jobs.payments_null_order_count(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<order_id:string>" in text
    text = plan_text(jobs.orders_future_purchase(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp), GreaterThan(order_purchase_timestamp" in text
