"""Groups of near copies: all texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The search is exact. If two sets are that similar, their rarest fifths (their prefixes, in one common order) share a
shingle. So:

1. Texts with equal sets are taken as one, known by a signature.
2. Shingles are dealt out by their hash. Those that only one text has are dropped there, which leaves a small part; the
   others return to their texts with the number of texts that have them.
3. Each text keeps its prefix, the rarest first. Texts with the same prefix and size form one group, and groups that
   share a prefix shingle belong to one family.
4. The pairs of each family are filtered by size and verified exactly, a bounded tile of texts at a time, and links
   leave a task as a tree, never as all pairs.

Shingles that a large part of a sample has are so common that no task could hold their texts. They take the last places
in the order without being counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.words import Words, mix, shingles, word_blocks
from vitrine.session import changed_settings, return_freed_memory, stored

PERCENT = 80  # similarity that links two texts
BUCKET = 1_000_000  # shingles that one task counts together
SENT_AT_ONCE = 500_000  # shingles gathered before they are dealt out
SAMPLE = 4000  # texts in which common shingles are looked for
COMMON = 0.01  # share of the sample that makes a shingle common: at most 100 times the mean size of a set
MANY = np.iinfo(np.int32).max  # stands for the count of a common shingle
TILE_SHINGLES, TILE_TEXTS = 250_000, 1000
STRIP = 256  # texts of a tile that are compared with all others at once
# Long texts would make batches of many MB, which Spark and the Python worker both hold.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
FEW_TILES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}  # a pair of tiles has some MB


def near_copies(documents: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id, n_shingles, component_id, n_links`` per row.

    ``component_id`` is the smallest id that can be reached by links, the row's own included, and ``n_links`` counts the
    different texts (by their sets) that this one is linked to; equal texts share a component without being counted.
    Words end at white space, and A-Z don't differ from a-z. A text with fewer than five words has its whole sequence as
    its only shingle. One without words, or null, has none and stays alone. Repeated rows are copies of each other; ids
    should be unique. Columns other than the id and the text aren't read.
    """
    return_freed_memory(documents.sparkSession)
    source = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    with changed_settings(source.sparkSession, SMALL_BATCHES):
        marks = stored(source.mapInArrow(_marks, f"id {id_type}, size long, signature long"), "near_copies")
        links = _links(source, marks)
    roots = components(links.select(F.col("signature").alias("a"), F.col("root").alias("b")))
    first = marks.where("size > 0").groupBy("signature").agg(F.min("id").alias("first"))
    rooted = first.join(roots.withColumnRenamed("node", "signature"), "signature", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "signature"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    degrees = links.groupBy("signature").agg(F.sum("links").alias("n_links"))
    known = rooted.join(smallest, "root").join(degrees, "signature", "left").select("signature", "component_id", "n_links")
    found = marks.where("size > 0").join(known, "signature")
    alone = marks.where("size = 0").withColumns({"component_id": F.col("id"), "n_links": F.lit(0).cast("long")})
    return found.unionByName(alone).select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "component_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _sets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by text, the text of each, and each text's number of them and signature."""
    found, owner = shingles(words)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    sizes = np.bincount(owner, minlength=len(words.counts))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    signatures = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
    return found, owner, sizes, signatures


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch.column(1)):
            _, _, sizes, signatures = _sets(words)
            ids = batch.column(0).slice(words.first, len(sizes))
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(signatures)], names=["id", "size", "signature"])


def _links(source: DataFrame, marks: DataFrame) -> DataFrame:
    """``signature, root, links``: how many texts a text is linked to in one tile, and one text they all reach."""
    total, texts = marks.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    buckets = max(1, -(-total // BUCKET))
    common = _common_shingles(source, texts)
    dealt = source.select("text").mapInArrow(
        _dealer(buckets, common), "bucket int, signatures binary, sizes binary, counts binary, shingles binary"
    )
    # Each bucket sends one row to each home of texts, whatever the number of texts in it.
    shared = dealt.groupBy("bucket").applyInArrow(
        _sharer(buckets), "home int, signatures binary, sizes binary, counts binary, shingles binary, holders binary"
    )
    prefixed = shared.groupBy("home").applyInArrow(_prefixes, "signature long, size int, shared binary, prefix array<long>")
    prefixed = stored(prefixed, "near_copies")

    # One group for all texts with the same prefix and size; it has the signature of one of them.
    grouped = prefixed.groupBy("size", F.xxhash64("prefix").alias("_prefix")).agg(
        F.min(F.struct("signature", "prefix")).alias("first")
    )
    tokens = grouped.select(F.col("first.signature").alias("a"), F.explode("first.prefix").alias("token"))
    hubs = tokens.groupBy("token").agg(F.min("a").alias("b"), F.max("a").alias("other")).where("b != other")
    families = components(tokens.join(hubs.select("token", "b"), "token").select("a", "b"))
    members = prefixed.withColumn("_prefix", F.xxhash64("prefix")).join(
        grouped.select("size", "_prefix", F.col("first.signature").alias("node")), ["size", "_prefix"]
    )
    members = members.join(families, "node", "left").withColumn("family", F.coalesce("root", "node"))
    weight = F.greatest(F.ceil(F.sum(F.length("shared") / 8) / TILE_SHINGLES), F.ceil(F.count(F.lit(1)) / TILE_TEXTS))
    tiles = members.groupBy("family").agg(weight.cast("int").alias("tiles"), F.count(F.lit(1)).alias("texts"))
    members = members.join(tiles.where("texts > 1"), "family")

    # Every pair of tiles meets once.
    own = F.pmod(F.xxhash64("signature"), F.col("tiles")).cast("int")
    spread = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    # A join on the family comes before. Without a shuffle of its own, each family's pairs would all stay in one task.
    pairs = spread.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).repartition("family", "low", "high")
    met = pairs.groupBy("family", "low", "high").agg(F.collect_list(F.struct("signature", "size", "shared", "own")).alias("texts"))
    with changed_settings(source.sparkSession, FEW_TILES):
        return stored(met.select("texts").mapInArrow(_verified, "signature long, root long, links long"), "near_copies")


def _common_shingles(source: DataFrame, texts: int) -> np.ndarray:
    every = max(1, texts // SAMPLE)
    sample = source.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(_sets(words)[0].view(np.int64))], names=["shingle"])

    least = max(20, int(COMMON * min(texts, SAMPLE)))
    counted = sample.mapInArrow(each, "shingle long").groupBy("shingle").count().where(F.col("count") >= least)
    return np.sort(np.array([row[0] for row in counted.select("shingle").collect()], np.int64).view(np.uint64))


def _dealer(buckets: int, common: np.ndarray):
    """Deals out the sets of a task's texts by shingle, each different text once."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        waiting: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for words in word_blocks(batch.column(0)):
                found, owner, sizes, signatures = _sets(words)
                new = np.zeros(len(sizes), bool)
                for k, signature in enumerate(signatures.tolist()):
                    if signature not in seen:
                        seen.add(signature)
                        new[k] = True
                there = new[owner]
                waiting.append((found[there], signatures[owner[there]], sizes[owner[there]].astype(np.int32)))
                if sum(len(x[0]) for x in waiting) >= SENT_AT_ONCE:
                    yield _packed(waiting, buckets, common)
                    waiting = []
        if waiting:
            yield _packed(waiting, buckets, common)

    return deal


def _packed(waiting: list[tuple[np.ndarray, ...]], buckets: int, common: np.ndarray) -> pa.RecordBatch:
    found, signature, size = (np.concatenate(x) for x in zip(*waiting, strict=True))
    bucket = (found % np.uint64(buckets)).astype(np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, found), len(common) - 1)
        # Common ones only pass through; a number below 0 spreads them by text.
        bucket = np.where(common[at] == found, -1 - signature % buckets, bucket)
    order = np.lexsort((signature, bucket))
    return pa.RecordBatch.from_pydict(_rows("bucket", bucket[order], signature[order], size[order], shingles=found[order]))


def _rows(place_name: str, place: np.ndarray, signature: np.ndarray, size: np.ndarray, **values: np.ndarray) -> dict:
    """One row per place from sorted values: its texts, how many values each has, and the values."""
    text = np.flatnonzero(_changes(place) | _changes(signature))
    per_text = np.diff(np.append(text, len(place))).astype(np.int32)
    first = np.flatnonzero(_changes(place))
    ends = np.append(first, len(place))
    texts = np.searchsorted(text, ends)

    def parts(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
        return pa.array([values[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())

    return {
        place_name: pa.array(place[first].astype(np.int32)), "signatures": parts(signature[text], texts),
        "sizes": parts(size[text], texts), "counts": parts(per_text, texts),
        **{name: parts(each, ends) for name, each in values.items()},
    }


def _unpacked(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles with the signature and size of their texts."""
    per_text = _joined(group["counts"], np.int32)
    signature = np.repeat(_joined(group["signatures"], np.int64), per_text)
    return _joined(group["shingles"], np.uint64), signature, np.repeat(_joined(group["sizes"], np.int32), per_text)


def _changes(values: np.ndarray) -> np.ndarray:
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _sharer(homes: int):
    """Finds the shingles of a bucket that several texts have, and sends them home with the number of texts."""

    def shared(group: pa.Table) -> pa.Table:
        found, signature, size = _unpacked(group)
        if len(found) and group["bucket"][0].as_py() < 0:
            holders = np.full(len(found), MANY, np.int32)
        else:
            order = np.lexsort((signature, found))
            found, signature, size = found[order], signature[order], size[order]
            once = _changes(found) | _changes(signature)  # several tasks may have sent equal texts
            found, signature, size = found[once], signature[once], size[once]
            holders = np.diff(np.append(np.flatnonzero(_changes(found)), len(found)))
            holders = np.repeat(holders, holders).astype(np.int32)
            found, signature, size, holders = (x[holders > 1] for x in (found, signature, size, holders))
        home = signature % homes
        order = np.lexsort((signature, home))
        return pa.table(
            _rows("home", home[order], signature[order], size[order], shingles=found[order], holders=holders[order])
        )

    return shared


def _prefixes(group: pa.Table) -> pa.Table:
    """Texts whose prefix has shared shingles, with that part of it; unshared ones come first in the order."""
    found, signature, size = _unpacked(group)
    holders = _joined(group["holders"], np.int32)
    order = np.lexsort((found, signature))
    found, signature, size, holders = found[order], signature[order], size[order], holders[order]
    once = _changes(found) | _changes(signature)  # several tasks may have sent a text's common shingles
    found, signature, size, holders = found[once], signature[once], size[once], holders[once]
    first = np.flatnonzero(_changes(signature))
    rows = []
    for i, j in zip(first, np.append(first[1:], len(found)), strict=True):
        whole = int(size[i])
        length = whole - -(-whole * PERCENT // 100) + 1 - (whole - int(j - i))
        if length > 0:
            prefix = found[i:j][np.lexsort((found[i:j], holders[i:j]))[:length]]
            rows.append((int(signature[i]), whole, found[i:j].tobytes(), prefix.view(np.int64)))
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
    return pa.table({
        name: pa.array(c, t) for name, c, t in zip(("signature", "size", "shared", "prefix"), columns, kinds, strict=True)
    })


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in batch.column(0):
            yield _tile_links(texts.values)


def _tile_links(texts: pa.StructArray) -> pa.RecordBatch:
    """Links between the texts of two tiles, or within one if all belong to it."""
    signature, size, shared, own = (texts.field(k) for k in range(4))
    signature, size, own = (x.to_numpy(zero_copy_only=False) for x in (signature, size, own))
    sets = [np.frombuffer(x, np.uint64) for x in shared.to_pylist()]
    both = _intersections(sets)
    size = size.astype(np.int64)
    linked = np.empty(both.shape, bool)
    for strip in _strips(len(size)):
        shared_here = both[strip].astype(np.int64)
        # No set can share more than the smaller one has, so this leaves out pairs of too different sizes as well.
        linked[strip] = 100 * shared_here >= PERCENT * (size[strip, None] + size[None, :] - shared_here)
    np.fill_diagonal(linked, False)
    if own.min() != own.max():
        linked &= own[:, None] != own[None, :]
    root = np.arange(len(signature))
    while True:  # the smallest position that each text reaches
        least = np.concatenate([
            np.where(linked[strip], root[None, :], len(root)).min(axis=1, initial=len(root)) for strip in _strips(len(root))
        ])
        new = np.minimum(root, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    links = linked.sum(axis=1)
    some = links > 0
    columns = [pa.array(signature[some]), pa.array(signature[root[some]]), pa.array(links[some])]
    return pa.RecordBatch.from_arrays(columns, names=["signature", "root", "links"])


def _strips(length: int) -> list[slice]:
    return [slice(at, at + STRIP) for at in range(0, length, STRIP)]


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    found = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(found, kind="stable")
    found, row = found[order], row[order]
    column = np.cumsum(_changes(found)) - 1
    shared = np.bincount(column) > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 1024
    for first in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[i:j], column[i:j] - first] = 1
        total += part @ part.T
    return total
