"""Ranked search for the documents that share the rarest terms with an item, over a stored index.

The index holds documents in groups of similar size. Each group has a signature: a Bloom filter of the terms of every
document, stored bit by bit, so that one row of bits tells for all documents of the group whether a bit is set. A term is
looked up by combining a few of these rows. That may find it where it isn't, but never misses it, so the weights of the terms
found bound a document's score from above. Further signatures, of the terms that occur more than once, tighten the bound.
Only documents whose bound reaches the results found so far are scored exactly, from the terms stored beside the signature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.top_rows import keep_best
from vitrine.llm.words import PLAIN, Words, word_blocks
from vitrine.session import changed_settings, stored

GROUP = 256  # documents that share a signature at most
BITS = 8  # of a signature for each term of the largest document; with two bits a term, 5 % of lookups are wrong at most
LEVELS = (1, 2, 4)  # a signature for the terms that occur so often or more
BLOCK_TERMS = 4096  # terms of the items that are searched together, about
TERMS_AT_ONCE = 1 << 19  # terms that are sent to all tasks at once, in some 10 MB
# A row of the index has up to some MB, so few of them are read together.
FEW_ROWS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16", "spark.sql.parquet.columnarReaderBatchSize": "64"}

_INDEX = "ids binary, n_terms binary, starts binary, terms binary, counts binary, signatures array<binary>, total long"
_TERMS = "block int, wanted binary"
_ITEMS = "block int, items binary, item_starts binary, item_terms binary, weights binary"


def lexical_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """An index of ``documents`` for :func:`ranked`: write it as a table; new documents are added as further rows.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in lower case. Documents
    without a term, or without an id, are left out. Ids are whole numbers; rows that repeat one count one by one. Terms are
    known by a 64-bit hash.
    """
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in word_blocks(batch.column(1), PLAIN):
                rows = list(_groups(ids[block.first:block.first + len(block.counts)], block))
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([
                        *((name, pa.binary()) for name in ("ids", "n_terms", "starts", "terms", "counts")),
                        ("signatures", pa.list_(pa.binary())), ("total", pa.int64()),
                    ]))

    texts = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column))
    return texts.mapInArrow(groups, _INDEX)


def _groups(ids: np.ndarray, block: Words) -> Iterator[dict]:
    text, term, count = _counted(block.hashes(), block.owner)
    distinct = np.bincount(text, minlength=len(ids))
    first = np.cumsum(distinct) - distinct
    by_size = np.argsort(distinct, kind="stable")
    by_size = by_size[distinct[by_size] > 0]
    sizes = np.frexp(distinct[by_size])[1]  # up to twice as many terms share a group
    starts = np.flatnonzero(np.diff(sizes, prepend=0))
    for start, end in zip(starts, [*starts[1:], len(by_size)], strict=True):
        for at in range(start, end, GROUP):
            chosen = by_size[at:min(at + GROUP, end)]
            chosen = chosen[np.argsort(ids[chosen], kind="stable")]
            sizes_here = distinct[chosen]
            bounds = np.concatenate([[0], np.cumsum(sizes_here)])
            rows = np.repeat(first[chosen] - bounds[:-1], sizes_here) + np.arange(bounds[-1])
            document = np.repeat(np.arange(len(chosen)), sizes_here)
            often = [count[rows] >= level for level in LEVELS]
            yield {
                "ids": ids[chosen].tobytes(), "n_terms": block.counts[chosen].astype(np.int64).tobytes(),
                "starts": bounds.astype(np.int64).tobytes(), "terms": term[rows].tobytes(),
                "counts": count[rows].astype(np.int32).tobytes(), "total": int(block.counts[chosen].sum()),
                "signatures": [_signature(term[rows][some], document[some], len(chosen)) for some in often],
            }


def _counted(terms: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms, with the number of times that each occurs."""
    order = np.argsort(terms)
    order = order[np.argsort(texts[order], kind="stable")]
    terms, texts = terms[order], texts[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(new)
    return texts[at], terms[at], np.diff(np.append(at, len(terms)))


def _signature(terms: np.ndarray, documents: np.ndarray, n_documents: int) -> bytes:
    """For every bit of the filter the documents that have it set, eight to a byte."""
    most = int(np.bincount(documents).max()) if len(documents) else 1
    bits = np.zeros((BITS << (most - 1).bit_length(), n_documents), bool)
    for place in _places(terms, len(bits)):
        bits[place, documents] = True
    return np.packbits(bits, axis=1).tobytes()


def _places(terms: np.ndarray, width: int) -> list[np.ndarray]:
    mask = np.uint64(width - 1)
    return [((terms >> np.uint64(shift)) & mask).astype(np.int64) for shift in (0, 32)]


def _maybe_in(signature: bytes, terms: np.ndarray, n_documents: int) -> np.ndarray:
    """A row per term with 1 for each document that may contain it."""
    rows = np.frombuffer(signature, np.uint8).reshape(-1, -(-n_documents // 8))
    first, second = _places(terms, len(rows))
    return np.unpackbits(rows[first] & rows[second], axis=1, count=n_documents)


def ranked(index: DataFrame, items: DataFrame, top: int = 10, item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item the ``top`` best documents of a stored ``index``, or all if fewer.

    Of N documents with L terms in all, df contain a term, which then weighs w = floor(1000 * ln((2N + 2) / (2df + 1))). A
    document with n terms scores the sum of w * (1000000000 * tf div (1000 * tf + 8 * m)) over the item's distinct terms,
    where tf is how often it contains the term and m = 10 + 90 * n * N div L. Only scores above 0 count; equal ones go by the
    smaller id. Items without a term, or none that a document has, have no result. Rows with the same item id are one item.
    """
    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), PLAIN):
                text, term, _ = _counted(block.hashes(), block.owner)
                yield pa.record_batch([batch.column(0).take(pa.array(text + block.first)), pa.array(term.view(np.int64))], ("item", "term"))

    item_type = items.schema[item_column].dataType.simpleString()
    wanted = items.select(item_column, text_column).mapInArrow(terms_of, f"item {item_type}, term long").distinct()
    wanted = stored(wanted, "search_terms")
    documents, total = index.agg(F.sum(F.octet_length("ids") / 8).cast("long"), F.sum("total")).first()
    if not documents:
        empty = f"{item_column} {item_type}, rank int, doc_id long, score long"
        return items.sparkSession.createDataFrame([], empty)

    terms = wanted.select("term").distinct()
    frequencies = _over(index.select("terms"), terms, "term", _term_block, _TERMS, _frequencies, "term long, documents long")
    frequencies = frequencies.groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("df") + 1)))
    weighted = wanted.join(frequencies.select("term", weight.alias("weight")), "term").where("weight > 0")
    weighted = stored(weighted.withColumn("key", F.xxhash64("item")), "search_weights")
    found = _over(
        index, weighted.select("key", "term", "weight"), "key", _item_block, _ITEMS,
        lambda pairs: _best(pairs, documents, total, top), "key long, doc_id long, score long",
    )
    order = Window.partitionBy("key").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = weighted.select("key", F.col("item").alias(item_column)).distinct()
    return best.join(names, "key").select(item_column, "rank", "doc_id", "score")


def _over(
    index: DataFrame, terms: DataFrame, key: str, pack: Callable[[pa.Table], pa.Table], packed: str,
    search: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], result: str,
) -> DataFrame:
    """``search`` over every group of the index with every block of ``terms``; terms with the same ``key`` share a block."""
    number = max(1, -(-terms.count() // BLOCK_TERMS))
    blocks = terms.withColumn("block", F.pmod(F.xxhash64(key), F.lit(number)).cast("int")).groupBy("block").applyInArrow(pack, packed)
    blocks = stored(blocks, "search_blocks")
    at_once, found = TERMS_AT_ONCE // BLOCK_TERMS, None
    for first in range(0, number, at_once):
        last = min(first + at_once, number) - 1
        some = F.broadcast(blocks.where(F.col("block").between(first, last)))
        pairs = index.withColumn("block", F.explode(F.sequence(F.lit(first), F.lit(last)))).join(some, "block")
        with changed_settings(index.sparkSession, FEW_ROWS):
            part = stored(pairs.mapInArrow(search, result), "search_results")
        found = part if found is None else found.unionByName(part)
    return found


def _term_block(rows: pa.Table) -> pa.Table:
    wanted = np.sort(rows["term"].to_numpy().view(np.uint64))
    return pa.table({"block": rows["block"][:1], "wanted": [wanted.tobytes()]})


def _item_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("key")
    keys, starts = np.unique(rows["key"].to_numpy(), return_index=True)
    arrays = (keys, starts, rows["term"].to_numpy(), rows["weight"].to_numpy())
    names = ("items", "item_starts", "item_terms", "weights")
    return pa.table({"block": rows["block"][:1], **{n: [a.astype(np.int64).tobytes()] for n, a in zip(names, arrays, strict=True)}})


def _frequencies(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the task's documents contain each wanted term."""
    found = {}
    for batch in pairs:
        for row in batch.to_struct_array():
            block = row["block"].as_py()
            wanted = np.frombuffer(row["wanted"].as_buffer(), np.uint64)
            count = found.setdefault(block, (wanted, np.zeros(len(wanted), np.int64)))[1]
            at, there = _looked_up(wanted, np.frombuffer(row["terms"].as_buffer(), np.uint64))
            count += np.bincount(at[there], minlength=len(wanted))
    for wanted, count in found.values():
        there = count > 0
        yield pa.record_batch([pa.array(wanted[there].view(np.int64)), pa.array(count[there])], ("term", "documents"))


def _looked_up(wanted: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each term in the sorted ``wanted``, and whether it is there."""
    at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
    return at, wanted[at] == terms


def _best(pairs: Iterator[pa.RecordBatch], documents: int, total: int, top: int) -> Iterator[pa.RecordBatch]:
    """The ``top`` best of the task's documents for each item."""
    found = {}
    for batch in pairs:
        for row in batch.to_struct_array():
            block = row["block"].as_py()
            items, starts, terms, weights = (
                np.frombuffer(row[name].as_buffer(), np.int64) for name in ("items", "item_starts", "item_terms", "weights")
            )
            _, best, best_ids = found.get(block) or (items, np.full((len(items), top), -np.inf), np.zeros((len(items), top), np.int64))
            found[block] = (items, *_searched(row, starts, terms.view(np.uint64), weights, best, best_ids, documents, total))
    for items, best, best_ids in found.values():
        item, place = np.nonzero(best > 0)
        columns = (items[item], best_ids[item, place], best[item, place].astype(np.int64))
        yield pa.record_batch(list(map(pa.array, columns)), ("key", "doc_id", "score"))


def _searched(
    row: pa.StructScalar, item_starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: np.ndarray,
    best_ids: np.ndarray, documents: int, total: int,
) -> tuple[np.ndarray, np.ndarray]:
    """``best`` and ``best_ids`` after a group of documents."""
    ids, n_terms, starts = (np.frombuffer(row[name].as_buffer(), np.int64) for name in ("ids", "n_terms", "starts"))
    damping = 8 * np.array([10 + 90 * int(n) * documents // total for n in n_terms])

    def share(times: np.ndarray, of: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times // (1000 * times + of)

    # How often a term occurs at most if the next level's signature lacks it.
    most = [share(times, damping) for times in (*(level - 1 for level in LEVELS[1:]), np.maximum(n_terms, LEVELS[-1]))]
    bound = np.zeros((len(item_starts), len(ids)))
    for signature, gain in zip(row["signatures"], np.diff(most, axis=0, prepend=0), strict=True):
        maybe = _maybe_in(signature.as_buffer(), terms, len(ids)) * weights[:, None].astype(np.float32)
        bound += np.add.reduceat(maybe, item_starts, axis=0) * gain

    wanted, of_term = np.unique(terms, return_inverse=True)
    at, there = _looked_up(wanted, np.frombuffer(row["terms"].as_buffer(), np.uint64))
    times = np.zeros((len(wanted), len(ids)), np.int64)
    document = np.repeat(np.arange(len(ids)), np.diff(starts))
    times[at[there], document[there]] = np.frombuffer(row["counts"].as_buffer(), np.int32)[there]
    item_sizes = np.diff(item_starts, append=len(terms))

    # The documents with the highest bounds come first, since their scores exclude most of the others.
    most_promising = -np.partition(-bound, min(best.shape[1], len(ids)) - 1, axis=1)[:, min(best.shape[1], len(ids)) - 1, None]
    scored = np.zeros(bound.shape, bool)
    for least in (most_promising, 1):
        item, at = np.nonzero((bound >= np.maximum(np.maximum(best[:, -1:], least), 1)) & ~scored)
        if not len(item):
            continue
        scored[item, at] = True
        sizes = item_sizes[item]
        first = np.cumsum(sizes) - sizes
        term = np.repeat(item_starts[item] - first, sizes) + np.arange(sizes.sum())
        places = np.repeat(at, sizes)
        shares = weights[term] * share(times[of_term[term], places], damping[places])
        scores = np.full(bound.shape, -np.inf)
        scores[item, at] = np.add.reduceat(shares, first)
        best, best_ids = keep_best(best, best_ids, scores, ids)
    return best, best_ids
