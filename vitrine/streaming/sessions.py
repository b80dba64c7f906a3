"""Visits of users from a stream of events.

The stream drops repeated events; its state forgets them once they are too old to arrive again. Each batch then joins its
events to the visits that were still open. Visits that no event can change any more are written once and for all; the
others are the next batch's open ones. A batch is recorded together with what it wrote, so one that is repeated after a
crash changes nothing, and a restart goes on where the stream stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources import layers
from vitrine.streaming.reviews import ROCKSDB_STATE_STORE, start_with_state_store

GAP_MINUTES = 30  # a later event begins a new visit
PURCHASE = "purchase"
_FINISHED, _OPEN = "finished", "open"
_SESSION = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, events long, purchases long"
_COLUMNS = ("user_id", "session_start", "session_end", "events", "purchases")


def _instant(time: Column) -> Column:
    """A zone-less time as the instant it is in UTC, whatever the session's time zone: a watermark needs instants."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time))


def merged_sessions(parts: DataFrame, *also_by: Column) -> DataFrame:
    """Sessions from parts of them (single events have the same start and end), where no gap is too long.

    ``also_by`` keeps apart what a later merge joins.
    """
    lasts = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) + GAP_MINUTES * 60_000_000
    window = F.session_window("session_start", F.concat(lasts.cast("string"), F.lit(" microseconds")))
    return parts.groupBy("user_id", window, *also_by).agg(
        F.min("session_start").alias("_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"),
    ).select("user_id", F.col("_start").alias("session_start"), "session_end", "events", "purchases")


def sessions(events: DataFrame) -> DataFrame:
    """``user_id, session_start, session_end, events, purchases`` of different events, all there at once.

    Each day is merged first, so that a user with very many events isn't one task's work.
    """
    single = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).cast("long").alias("events"),
        F.coalesce((F.col("event_type") == PURCHASE).cast("long"), F.lit(0)).alias("purchases"),
    )
    return merged_sessions(merged_sessions(single, F.to_date("session_start")))


def _add_batch(spark: SparkSession, table_root: str, max_delay_seconds: int):
    def add(batch: DataFrame, batch_id: int) -> None:
        runs = layers.published_runs(spark, table_root)
        number = f"{batch_id:020d}-"
        if any(run.startswith(number) for run in runs) or batch.isEmpty():
            return
        run = number + uuid.uuid4().hex
        found = sessions(batch)
        if runs:
            found = merged_sessions(found.unionByName(_read(spark, table_root, _OPEN, runs[-1:])))
        # Written first, so that both parts come from one computation.
        layers.write_tables({"all": found}, _folder(table_root, run))
        found = _read(spark, table_root, "all", [run])
        # The session with the latest event of all is always open, so no other record of that time is needed.
        latest = found.agg(F.max("session_end")).first()[0]
        wait = F.expr(f"INTERVAL {GAP_MINUTES * 60 + max_delay_seconds} SECONDS")
        finished = F.col("session_end") + wait < F.lit(latest).cast("timestamp_ntz")
        layers.write_tables({_FINISHED: found.where(finished), _OPEN: found.where(~finished)}, _folder(table_root, run))
        layers.publish(spark, table_root, run, [_FINISHED, _OPEN])

    return add


def _folder(table_root: str, run: str) -> str:
    return f"{table_root}/runs/{run}"


def _read(spark: SparkSession, table_root: str, part: str, runs: list[str]) -> DataFrame:
    return spark.read.schema(_SESSION).parquet(*[layers.table_path(_folder(table_root, run), part) for run in runs])


def keep_sessions(
    spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str, max_delay_seconds: int = 86_400,
    max_files_per_trigger: int | None = None, until_caught_up: bool = True, state_store: str | None = ROCKSDB_STATE_STORE,
):
    """Add the events of files that arrive in ``source_dir`` to the sessions in ``table_root``.

    An event counts if it arrives at most ``max_delay_seconds`` of event time after the latest one seen before its batch.
    Rows that are equal in every column are one event; those without a user or a time are ignored. A table belongs to one
    checkpoint. With ``until_caught_up`` the stream ends with the files that are there; else the running query is returned.
    """
    reader = spark.readStream.schema("event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = reader.parquet(source_dir).where("user_id IS NOT NULL AND ts IS NOT NULL").withColumn("at", _instant(F.col("ts")))
    writer = (
        events.withWatermark("at", f"{max_delay_seconds} seconds").dropDuplicates(events.columns)
        .writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_add_batch(spark, table_root, max_delay_seconds))
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="10 seconds")
    query = start_with_state_store(spark, writer, state_store)
    if until_caught_up:
        query.awaitTermination()
        return None
    return query


def read_sessions(spark: SparkSession, table_root: str) -> DataFrame:
    """All sessions so far: the finished ones, and those still open as they are now."""
    runs = layers.published_runs(spark, table_root)
    if not runs:
        return spark.createDataFrame([], _SESSION)
    return _read(spark, table_root, _FINISHED, runs).unionByName(_read(spark, table_root, _OPEN, runs[-1:])).select(*_COLUMNS)
