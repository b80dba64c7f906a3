"""File sources and sinks: typed CSV scans, Parquet tables, CSV exports.

CSV conventions (both directions): comma separated, one header row, ``"``
quotes and escapes (``""`` inside a quoted field), an unquoted empty field is
NULL and a quoted empty field is the empty string, quoted line breaks stay in
the value, and spaces are never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

# A null marker that never occurs in data: with it, only an unquoted empty
# field reads as NULL and a quoted empty field stays an empty string.
_UNUSED_NULL_MARKER = "\u0001"

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": _UNUSED_NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}

_CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Typed CSV scan: fields bind to ``schema`` by position, a value that does
    not parse as its type fails the job.

    Timestamp columns are read as text and cast, so both ``2018-01-10
    10:00:00`` and a fractional ``10:00:00.5`` parse; with ANSI casts an
    unparsable timestamp raises. Dates use Spark's default parser, which
    also takes a date written with a midnight time. Files with quoted line breaks need
    ``multi_line``, which parses each file whole.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    return conform(reader.schema(csv_text_schema(schema)).csv(path), schema)


def csv_text_schema(schema: StructType) -> StructType:
    """``schema`` with timestamp columns read as text (cast afterwards)."""
    return StructType(
        [StructField(f.name, StringType() if _is_timestamp(f.dataType) else f.dataType) for f in schema.fields]
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows with ``schema``'s names, order and types (ANSI casts, so a value
    that does not fit raises instead of turning NULL)."""
    return df.select([
        df[f.name] if df.schema[f.name].dataType == f.dataType else _cast(df[f.name], f.dataType).alias(f.name)
        for f in schema.fields
    ])


def write_table(df: DataFrame, path: str) -> None:
    """Table sink: ``df`` as Parquet in a new folder (refusing an existing
    one). A full refresh writes a new run of the layer instead of replacing
    files in place; see :mod:`vitrine.sources.layers`. Zstandard halves ids of
    hexadecimal digits, which Spark's default leaves as they are."""
    df.write.mode("errorifexists").parquet(path, compression="zstd")


def export_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as CSV with a header, in column order; ``compression`` can be ``gzip``.

    Timestamps are written as Spark's text form (``2018-01-10 10:00:00``, a
    fraction only when there is one) and decimals keep their scale, so
    :func:`read_exported_csv` gives the same rows back.
    """
    out = df.select([_to_text(df[f.name], f.dataType).alias(f.name) for f in df.schema.fields])
    out.write.mode("errorifexists").options(**_CSV_WRITE_OPTIONS).csv(path, compression=compression)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`export_csv` back with their declared types."""
    return read_csv(spark, path, schema, multi_line=True)


def _is_timestamp(t) -> bool:
    return isinstance(t, (TimestampNTZType, TimestampType))


def _cast(c: Column, t) -> Column:
    """``c`` as ``t``; a value that doesn't fit fails the job, whatever the session's ANSI setting."""
    lost = F.raise_error(F.concat(F.lit(f"not a {t.simpleString()}: "), c.cast("string")))
    return F.when(c.isNotNull() & c.try_cast(t).isNull(), lost).otherwise(c.try_cast(t)).cast(t)


def _to_text(c: Column, t) -> Column:
    return c.cast("string") if _is_timestamp(t) else c
