"""From raw documents to token ids for training, in stages that each work on what the one before has kept.

1. Documents with toxic sentences go.
2. One document of each group of near copies stays.
3. Documents that contain an item of the benchmark go.
4. Secrets that look live are replaced in the texts.
5. The texts are encoded.

``STAGES`` lists the stages in order. Each takes a session, the documents and the folder of the other tables. All but
the last return the documents' own columns. Nulls, empty and repeated rows are treated as the stage's operator says.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import without_leaks
from vitrine.llm.merge_encoding import encoded
from vitrine.llm.near_copies import near_copies
from vitrine.llm.secret_scans import redacted
from vitrine.llm.toxicity import fitted, without_toxic
from vitrine.session import return_freed_memory, show_package_to_workers, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return_freed_memory(spark)  # as near copies do, so that both stages share their workers
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return without_toxic(docs, fitted(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group stays, the one with the smallest id; ids may be missing or repeated."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "pipeline_rows")
    groups = near_copies(rows, id_column="_row").select("_row", "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redacted(docs, owner="source", repository="doc_id")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, pieces`` by the model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded(docs, model).select("doc_id", "pieces")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the folder's documents; each result is written before the next stage reads it."""
    show_package_to_workers(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
