"""Secrets in texts, and whether they look live or are examples that everybody copies.

Patterns find the candidates of each text: assignments such as ``password=...``, cloud access keys, long hexadecimal
strings, and other long strings of mixed letters and digits. How many owners a value appears with, over the whole
corpus, then tells them apart: a key from a tutorial stands in the texts of many owners, a live one with its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import stored


@dataclass(frozen=True)
class Kind:
    """``value`` is the pattern's group that holds the secret, which needs ``least`` characters."""

    name: str
    pattern: str
    value: int
    least: int


BASE_KINDS = (
    Kind(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 8,
    ),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", r"[0-9a-f]{32,}", 0, 32),
)
# A string that mixes capitals, small letters and digits. It is only reported while few owners have it.
MIXED = Kind(
    "mixed",
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{24,}",
    0, 24,
)
KINDS = (*BASE_KINDS, MIXED)

WIDELY_COPIED = 3  # a value that this many owners have is an example
WIDELY_SPREAD = 100  # and so is one that this many repositories have, even if they belong to one owner
CHUNK = 512  # matches that are placed one after the other
REDACTED = "[SECRET]"


def candidates(text: Column) -> Column:
    """All matches in a text as ``start, kind, end, value``, by start and then kind; positions are in code points.

    Matches of one kind don't overlap: each search goes on behind the last match. A null or empty text has none.
    """
    found = [_matches(text, number, kind) for number, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def _matches(text: Column, number: int, kind: Kind) -> Column:
    # \G keeps each search at the end of the last match, so that the text in between can be measured as group 1.
    pattern = F.lit(rf"\G(?s:(.*?))({kind.pattern})")
    between, whole, value = (F.regexp_extract_all(text, pattern, F.lit(k)) for k in (1, 2, 2 + kind.value))
    parts = F.arrays_zip(between.alias("between"), whole.alias("whole"), value.alias("value"))
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    def length(chunk: Column) -> Column:
        return F.aggregate(chunk, F.lit(0), lambda n, part: n + F.length(part["between"]) + F.length(part["whole"]))

    # A list that grows is copied for every match. In chunks, texts with very many matches take little longer for each.
    def in_chunks(parts: Column) -> Column:
        last = F.floor((F.size(parts) - 1) / CHUNK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(parts, k * CHUNK + 1, F.lit(CHUNK)))

    def starts(chunks: Column) -> Column:
        return F.aggregate(
            chunks, F.array(F.lit(0)), lambda done, chunk: F.concat(done, F.array(F.element_at(done, -1) + length(chunk)))
        )

    def placed(chunk: Column, first: Column) -> Column:
        return F.aggregate(chunk, nothing, lambda done, part: add(done, part, first))

    def add(done: Column, part: Column, first: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], first) + F.length(part["between"])
        end = start + F.length(part["whole"])
        match = F.struct(
            start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), part["value"].alias("value")
        )
        return F.concat(done, F.array(match))

    matches = _with(_with(parts, in_chunks), lambda chunks: F.flatten(
        F.zip_with(chunks, F.slice(starts(chunks), F.lit(1), F.size(chunks)), placed)
    ))
    found = F.filter(matches, lambda m: F.length(m["value"]) >= kind.least)
    return F.when(text.rlike(kind.pattern), found).otherwise(nothing)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where it is used inside a function over an array."""
    return F.transform(F.array(value), use)[0]


def secrets(
    documents: DataFrame, owner: str, repository: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Each row's ``keep`` columns with ``found``: its secrets as ``start, kind, end, value, owners, repositories, live``.

    ``owners`` and ``repositories`` count the distinct ones over the whole table whose texts have the value (nulls
    count as none). ``live`` is false if the value is widely copied. Widely copied values of kind ``mixed`` are left
    out. A row without secrets, a null or empty text included, has an empty list. Repeated rows are kept and don't
    change the counts. Columns that aren't named have no influence.
    """
    scanned = stored(
        documents.select(
            *[F.col(c).alias(f"_keep{k}") for k, c in enumerate(keep)], F.col(owner).alias("_owner"),
            F.col(repository).alias("_repository"), candidates(F.col(text)).alias("found"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "secret_scans",
    )
    resolved = _resolved(scanned)
    kept = [F.col(f"_keep{k}").alias(c) for k, c in enumerate(keep)]
    return scanned.join(resolved, "_row", "left").select(*kept, F.coalesce("_found", resolved_nothing()).alias("found"))


def resolved_nothing() -> Column:
    return F.array().cast(
        "array<struct<start:int,kind:int,end:int,value:string,owners:long,repositories:long,live:boolean>>"
    )


def _resolved(scanned: DataFrame) -> DataFrame:
    """``_row, _found`` for the rows of ``_row, _owner, _repository, found`` that have candidates."""
    each = scanned.where(F.size("found") > 0).select("_row", "_owner", "_repository", F.explode("found").alias("m"))
    each = each.withColumn("_value", F.sha2(F.col("m.value").cast("binary"), 256))
    # Partial counts are made where the rows are, so a value with many copies moves as a few rows.
    spread = each.groupBy("_value").agg(
        F.count_distinct("_owner").alias("owners"), F.count_distinct("_repository").alias("repositories")
    )
    judged = each.join(spread, "_value").withColumn(
        "live", (F.col("owners") < WIDELY_COPIED) & (F.col("repositories") < WIDELY_SPREAD)
    )
    judged = judged.where(F.col("live") | (F.col("m.kind") < len(BASE_KINDS)))
    return judged.groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("m.*", "owners", "repositories", "live"))).alias("_found")
    )


def redacted(documents: DataFrame, owner: str, repository: str, text: str = "text") -> DataFrame:
    """``documents`` with every live-looking secret in the text replaced; examples and all other columns stay."""
    names = documents.columns
    marked = documents.select(F.struct(*[F.col(c) for c in names]).alias("_all"), F.col(text).alias("_text"))
    suspicious = F.coalesce(F.col("_text").rlike("|".join(f"(?:{kind.pattern})" for kind in KINDS)), F.lit(False))
    held = stored(
        marked.where(suspicious).select(
            "_all", "_text", F.col(f"_all.{owner}").alias("_owner"), F.col(f"_all.{repository}").alias("_repository"),
            candidates(F.col("_text")).alias("found"), F.monotonically_increasing_id().alias("_row"),
        ),
        "secret_scans",
    )
    mended = held.join(_resolved(held), "_row", "left").select(
        "_all", _without(F.col("_text"), F.filter(F.coalesce("_found", resolved_nothing()), lambda m: m["live"])).alias("_text")
    )
    both = marked.where(~suspicious).select("_all", "_text").unionByName(mended)
    return both.select(*[F.col("_text").alias(c) if c == text else F.col(f"_all.{c}").alias(c) for c in names])


def _without(text: Column, spans: Column) -> Column:
    """``text`` with each span (by start; they may overlap) replaced once."""
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(new, F.concat(done["out"], gap, F.lit(REDACTED))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    return F.aggregate(
        spans, begin, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    )
