"""Keep the clean reviews table current from a stream of survey answers.

State: a streaming aggregate holds, per review id, the first raw row under
the clean-reviews order (``min`` of a sort-key struct), so a late answer that
sorts earlier replaces the kept one and a late repeat changes nothing. Each
micro-batch emits only the review ids it touched (update mode).

Sink (merge on read): every batch appends its touched rows as a delta in a
new folder and records it in the table's manifest. Because the kept row is a
minimum, applying a batch twice changes nothing: a batch replayed after a
crash, or read again by a new checkpoint, is simply appended once more. The
current table is the first row per review id over the latest base and what
came after it. Entries are numbered in the order of their arrival.

After ``compact_every`` deltas these are merged into one. The base is only
rewritten once the merged rows reach a quarter of its own, so a batch costs
what it touched and not the size of the table. No existing file is rewritten.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.ordering import nulls_last_key
from vitrine.operators.cleaning import keep_first
from vitrine.plans.silver import REVIEW_ORDER, label_reviews
from vitrine.sources import layers
from vitrine.sources.schemas import RAW_SCHEMAS
from vitrine.streaming.ingest import raw_file_stream

# State holds one row per review id, so it is kept in RocksDB (spilling to
# local disk, checkpointed to the shared folder) instead of executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"

TABLE = "order_reviews"
_SCHEMA = RAW_SCHEMAS[TABLE]
_PAYLOAD = [c for c in _SCHEMA.fieldNames() if c != "review_id" and c not in REVIEW_ORDER]
COMPACT_EVERY = 20
BASE_SHARE = 0.25


def first_review_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the first raw row per review id so far."""
    cols = list(REVIEW_ORDER) + _PAYLOAD
    kept = stream.groupBy("review_id").agg(F.min(nulls_last_key(cols)).alias("_first"))
    return kept.select("review_id", *[F.col(f"_first._k{i}").alias(c) for i, c in enumerate(cols)]).select(
        _SCHEMA.fieldNames()
    )


class Entry(NamedTuple):
    """A recorded folder: a ``base`` replaces all before it, ``merged`` all deltas since the base."""

    number: int
    kind: str
    rows: int
    run_id: str


def _entries(spark: SparkSession, table_root: str) -> list[Entry]:
    """What the current table consists of, oldest first."""
    entries = []
    for run_id in layers.published_runs(spark, table_root, since="-base-"):
        number, kind, rows, _ = run_id.split("-", 3)
        entries.append(Entry(int(number), kind, int(rows), run_id))
    for kind in ("merged", "base"):
        last = max((e.number for e in entries if e.kind == kind), default=-1)
        entries = [e for e in entries if e.number >= last or kind == "merged" and e.kind == "base"]
    return entries


def _first_rows(spark: SparkSession, table_root: str, entries: list[Entry]) -> DataFrame | None:
    """The first raw row per review id over some entries."""
    if not entries:
        return None
    paths = [layers.table_path(f"{table_root}/written/{e.run_id.rsplit('-', 1)[1]}", TABLE) for e in entries]
    return keep_first(spark.read.schema(_SCHEMA).parquet(*paths), "review_id", REVIEW_ORDER)


def _record(spark: SparkSession, table_root: str, number: int, kind: str, rows: DataFrame) -> None:
    folder = uuid.uuid4().hex
    path = layers.table_path(f"{table_root}/written/{folder}", TABLE)
    rows.write.mode("errorifexists").parquet(path)
    written = spark.read.schema(_SCHEMA).parquet(path)
    run_id = f"{number:020d}-{kind}-{written.count()}-{folder}"
    layers.publish(spark, table_root, run_id, [TABLE])


def _merge_batch(spark: SparkSession, table_root: str, compact_every: int = COMPACT_EVERY):
    def merge(batch: DataFrame, batch_id: int) -> None:
        entries = _entries(spark, table_root)
        _record(spark, table_root, max((e.number for e in entries), default=-1) + 1, "delta", batch)
        if compact_every and sum(e.kind == "delta" for e in entries) + 1 >= compact_every:
            compact(spark, table_root, BASE_SHARE)

    return merge


def compact(spark: SparkSession, table_root: str, share: float = 0.0) -> None:
    """Merge what came after the base, with the base itself if it has at least ``share`` of the base's rows."""
    entries = _entries(spark, table_root)
    later = [e for e in entries if e.kind != "base"]
    if not later:
        return
    whole = sum(e.rows for e in later) >= share * sum(e.rows for e in entries if e.kind == "base")
    state = _first_rows(spark, table_root, entries if whole else later)
    _record(spark, table_root, entries[-1].number + 1, "base" if whole else "merged", state)


def keep_reviews_current(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
    compact_every: int = COMPACT_EVERY,
    state_store: str | None = ROCKSDB_STATE_STORE,
):
    """Run the review stream from files arriving in ``source_dir``.

    With ``until_caught_up`` it processes every file present and stops;
    otherwise it keeps running and the streaming query is returned.
    ``state_store`` names the state store provider for a new checkpoint
    (None keeps the session's).
    """
    stream = raw_file_stream(spark, TABLE, source_dir, file_format, file_glob, max_files_per_trigger)
    writer = (
        first_review_state(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_merge_batch(spark, table_root, compact_every))
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="10 seconds")
    query = start_with_state_store(spark, writer, state_store)
    if until_caught_up:
        query.awaitTermination()
        return None
    return query


def start_with_state_store(spark: SparkSession, writer, provider: str | None):
    """Start the query with ``provider`` as its state store, leaving the
    session's own setting as it was. A query snapshots session settings when
    it starts, and a restarted query keeps the provider recorded in its
    checkpoint."""
    if not provider:
        return writer.start()
    before = spark.conf.get(_STATE_STORE_KEY, None)
    spark.conf.set(_STATE_STORE_KEY, provider)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE_KEY)
        else:
            spark.conf.set(_STATE_STORE_KEY, before)


def read_current_reviews(spark: SparkSession, table_root: str) -> DataFrame:
    """The current clean reviews (without the load-time column)."""
    state = _first_rows(spark, table_root, _entries(spark, table_root))
    if state is None:
        return spark.createDataFrame([], label_reviews(spark.createDataFrame([], _SCHEMA)).schema)
    return label_reviews(state)


# Reference SQL (DuckDB): the final table equals the clean reviews without
# their load time.
STREAM_DEDUP_REVIEWS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_creation_date ASC NULLS LAST,
           review_answer_timestamp ASC NULLS LAST, order_id ASC NULLS LAST, review_score ASC NULLS LAST,
           review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST) AS rn
    FROM order_reviews)
SELECT review_id AS id_avaliacao, order_id AS id_pedido, review_score AS nota,
       coalesce(review_comment_title, 'N/SA') AS titulo, coalesce(review_comment_message, 'N/SA') AS comentario,
       review_creation_date AS data_envio_formulario, review_answer_timestamp AS data_hora_resposta_formulario
FROM ranked WHERE rn = 1
"""
