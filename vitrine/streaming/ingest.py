"""Continuous ingest of raw export files into a raw table.

A file-source stream with the declared raw schema (never inferred) appends
every arriving row, unchanged, to a Parquet table. The file sink's commit
log and the checkpoint make each file's rows land exactly once across stops
and restarts; readers of the table see only committed batches. A file with a
value that does not parse fails its batch before anything of it is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from vitrine.sources.files import CSV_READ_OPTIONS, conform, csv_text_schema
from vitrine.sources.schemas import MULTILINE_TABLES, RAW_SCHEMAS


def raw_file_stream(
    spark: SparkSession,
    table: str,
    source_dir: str,
    file_format: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of the files arriving in ``source_dir`` for a raw ``table``.

    CSV files follow the raw export conventions (header, fields by position,
    quoted empty field is an empty string); Parquet files are read with the
    declared schema. ``file_glob`` limits the stream to matching file names.
    """
    schema = RAW_SCHEMAS[table]
    reader = spark.readStream
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_format == "csv":
        stream = (
            reader.options(**CSV_READ_OPTIONS)
            .option("multiLine", str(table in MULTILINE_TABLES).lower())
            .schema(csv_text_schema(schema))
            .csv(source_dir)
        )
        return conform(stream, schema)
    return reader.schema(schema).format(file_format).load(source_dir)


def ingest_files(
    spark: SparkSession,
    table: str,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
):
    """Append arriving files of a raw table to ``table_dir``.

    With ``until_caught_up`` the stream processes every file present (in as
    many batches as ``max_files_per_trigger`` gives) and stops; otherwise it
    keeps running and the streaming query is returned.
    """
    stream = raw_file_stream(spark, table, source_dir, file_format, file_glob, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="10 seconds")
    query = writer.start(table_dir)
    if until_caught_up:
        query.awaitTermination()
        return None
    return query


def read_ingested(spark: SparkSession, table: str, table_dir: str) -> DataFrame:
    """The committed rows of a table written by :func:`ingest_files`."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_dir)


# Reference SQL (DuckDB): the ingested items equal the raw items as a bag.
STREAM_INGEST_ORDER_ITEMS_SQL = "SELECT * FROM order_items"
