"""Lines that many documents repeat, such as licences and navigation, without moving the texts that hold them.

Only a hash, the document and the line number of each line are shuffled. They are dealt into ranges of the hash and, within
it, of the document, so that a line that half of the corpus repeats is spread over many tasks. Each task reads its range in
order and keeps the first document of every hash. What it finds comes back as one compressed bitmap per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.lines import line_keys
from vitrine.llm.words import WHOLE_LINES, word_blocks
from vitrine.session import stored

LEAST_LENGTH = 20
LEAST_DOCUMENTS = 3

_NO_ID = -(1 << 63)
_LINE_BITS = 32  # a place is the checksum of the text, then the number of the line
_LINES = "high long, low long, document long, place long"
_FOUND = f"{_LINES}, open boolean"
_COLUMNS = ("high", "low", "document", "place")


def line_bitmaps(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_length: int = LEAST_LENGTH,
    least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """``document, text_crc32, keep`` for every document that loses lines; ``keep`` is read by :func:`kept_lines`.

    A line counts without white space at its ends and with A-Z in lower case. If it then has ``least_length`` characters
    or more and occurs in ``least_documents`` documents or more, only the document with the largest id keeps it, there as
    often as it occurs. Ids are whole numbers; a missing one counts as the smallest. Rows with the same id are one document;
    their texts are told apart by checksum. Null texts have no lines to lose.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("document"),
        F.crc32(text.cast("binary")).alias("text_crc32"), text.alias("text"),
    )

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, checksums = (batch.column(k).to_numpy().astype(np.int64) for k in (0, 1))
            for block in word_blocks(batch.column(2), WHOLE_LINES):
                found = line_keys(block, least_length)
                row = found.text + block.first
                place = (checksums[row] << _LINE_BITS) | found.number
                yield pa.record_batch([pa.array(c) for c in (found.high, found.low, ids[row], place)], _COLUMNS)

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["high", "low", F.desc("document"), "place"]
    sorted_lines = texts.mapInArrow(places, _LINES).repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    found = stored(sorted_lines.mapInArrow(lambda rows: _later_documents(rows, least_documents), _FOUND), "lines")
    dropped = found.where("not open").select("document", "place")
    # A hash at the edge of a range may go on in the next one. There are at most two such hashes per range.
    at_edges = found.where("open")
    firsts = at_edges.groupBy("high", "low").agg(F.max("document").alias("first"), F.count_distinct("document").alias("documents"))
    firsts = firsts.where(F.col("documents") >= least_documents)
    dropped_at_edges = at_edges.join(F.broadcast(firsts), ["high", "low"]).where("document != first").select("document", "place")
    of_text = dropped.unionByName(dropped_at_edges).groupBy(
        "document", F.shiftrightunsigned("place", _LINE_BITS).alias("text_crc32")
    ).agg(F.collect_list(F.col("place").bitwiseAND((1 << _LINE_BITS) - 1)).alias("lines"))
    return of_text.mapInArrow(_bitmaps, "document long, text_crc32 long, keep binary")


def _later_documents(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """From sorted lines those to drop, and with ``open`` true those that depend on the ranges before and after.

    Only lines of a hash's first ``least`` documents wait for the hash to end; those of further documents are dropped at
    once.
    """
    waiting, is_first = np.zeros((4, 0), np.int64), True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([waiting, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        new_hash = np.ones(rows.shape[1], bool)
        new_hash[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        new_document = new_hash.copy()
        new_document[1:] |= rows[2, 1:] != rows[2, :-1]
        starts = np.flatnonzero(new_hash)
        group = np.cumsum(new_hash) - 1
        seen = np.cumsum(new_document)
        nth = seen - seen[starts][group]  # 0 for the first document of each hash
        documents = np.append(nth[starts[1:] - 1], nth[-1]) + 1
        last = group == group[-1]
        edge = (group == 0) & is_first
        drop = np.where(last | edge, nth >= least, (nth > 0) & (documents[group] >= least))
        yield _found(rows[:, drop], False)
        if len(starts) > 1:
            yield _found(rows[:, edge & (nth < least)], True)
            is_first = False
        waiting = rows[:, last & (nth < least)]
    yield _found(waiting, True)


def _found(rows: np.ndarray, is_open: bool) -> pa.RecordBatch:
    return pa.record_batch([*map(pa.array, rows), pa.array(np.full(rows.shape[1], is_open))], (*_COLUMNS, "open"))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for numbers in batch.column(2):
            dropped = numbers.values.to_numpy()
            keep = np.ones(int(dropped.max()) // 8 * 8 + 8, bool)  # whole bytes, so that no bit stands for nothing
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(maps, pa.binary())], ("document", "text_crc32", "keep"))


def kept_lines(count: int, keep: bytes | None) -> np.ndarray:
    """For each of a text's ``count`` lines whether it stays; those behind the end of the bitmap do."""
    stays = np.ones(count, bool)
    if keep is not None:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:count].astype(bool)
        stays[:len(bits)] = bits
    return stays


def without_repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_length: int = LEAST_LENGTH,
    least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """``id_column, text_column, n_lines, n_dropped``: all documents without the lines that :func:`line_bitmaps` drops.

    ``n_lines`` counts the lines before. Texts are split at ``\\n`` alone; a null or empty text has one empty line.
    """
    maps = line_bitmaps(documents, id_column, text_column, least_length, least_documents)
    own = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    own = own.withColumn("document", F.coalesce(F.col("id").cast("long"), F.lit(_NO_ID)))
    own = own.withColumn("text_crc32", F.crc32(F.col("text").cast("binary")))
    joined = own.join(stored(maps, "line_bitmaps"), ["document", "text_crc32"], "left").select("id", "text", "keep")
    id_type = documents.schema[id_column].dataType.simpleString()

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            n_lines = pc.add(pc.count_substring(texts, "\n"), 1).cast(pa.int64())
            kept, n_dropped = texts.to_pylist(), np.zeros(len(texts), np.int64)
            for k in np.flatnonzero(batch.column(2).is_valid()):
                parts = kept[k].split("\n")
                stays = kept_lines(len(parts), batch.column(2)[int(k)].as_py())
                kept[k] = "\n".join(part for part, stay in zip(parts, stays, strict=True) if stay)
                n_dropped[k] = len(parts) - stays.sum()
            columns = [batch.column(0), pa.array(kept, pa.string()), n_lines, pa.array(n_dropped)]
            yield pa.record_batch(columns, ("id", "text", "n_lines", "n_dropped"))

    found = joined.mapInArrow(applied, f"id {id_type}, text string, n_lines long, n_dropped long")
    return found.withColumnsRenamed({"id": id_column, "text": text_column})
