"""Finding benchmark items in documents, whole or slightly changed.

Texts are compared by the weighted Jaccard similarity of their shingles (runs of five words; each counts as often as it
occurs). Each item has a SimHash of its shingles, and a document is covered by windows as long as the item. Windows whose
SimHash differs from the item's in at most RADIUS bits are candidates. To find all of them without comparing every pair,
the bits are cut into blocks: within RADIUS, at least one block differs in two bits at most. An index by block holds each
item under its own value and all values one bit away, and windows look up theirs in the same way. Candidates are then
compared exactly, by the item's best window in the document.

A window that shares too few shingles with all items together can't be similar to one, so only the surroundings of shared
shingles are covered by windows. Items of fewer than five words must occur exactly.

Nothing is shuffled: the items travel to the documents, in blocks of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.words import PLAIN, Words, mix, shingles, word_blocks

SIMILARITY = 0.8
SHINGLE = 5
BLOCKS, BLOCK_BITS = 10, 12
RADIUS = 3 * BLOCKS - 1  # the most that leaves one block with two differing bits
ITEMS_AT_ONCE = 20_000  # items that travel together; more are searched in turn
WINDOWS_AT_ONCE = 256
ROWS_AT_ONCE = 500  # rows copied together when they are kept

_HALF = BLOCKS // 2 * BLOCK_BITS  # a SimHash is kept as two numbers of so many bits
_BITS = np.arange(_HALF, dtype=np.uint64)
_FLIPS = np.array([0, *(1 << b for b in range(BLOCK_BITS))])


@dataclass
class Items:
    """Benchmark items ready for search; sizes are in shingles."""

    ids: list
    bags: list[Counter]
    prints: np.ndarray  # a SimHash for each item
    known: np.ndarray  # every shingle of an item, sorted
    index: dict[int, tuple[np.ndarray, np.ndarray]]  # by size: sorted block values and the items they belong to
    short: dict[int, dict[int, list[int]]]  # items of fewer than SHINGLE words, by their length and hash

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Items:
        kept, bags, prints = [], [], []
        short: dict[int, dict[int, list[int]]] = {}
        for words in word_blocks(pa.array(texts, pa.string()), PLAIN):
            found, owner = shingles(words, SHINGLE)
            for k in np.flatnonzero(words.counts):
                own = found[slice(*np.searchsorted(owner, [k, k + 1]))]
                if words.counts[k] < SHINGLE:
                    short.setdefault(int(words.counts[k]), {}).setdefault(int(own[0]), []).append(len(kept))
                    own = own[:0]
                kept.append(ids[words.first + k])
                bags.append(Counter(own.tolist()))
                prints.append(simhashes(own, len(own))[0])
        sizes = np.array([bag.total() for bag in bags], np.int64)
        all_prints = np.array(prints, np.uint64).reshape(-1, 2)
        index = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            there = np.flatnonzero(sizes == size)
            values = near_blocks(all_prints[there])
            order = np.argsort(values, axis=None, kind="stable")
            index[size] = values.ravel()[order], np.repeat(there, values.shape[1])[order]
        known = np.unique(np.array([s for bag in bags for s in bag], np.uint64))
        return cls(kept, bags, all_prints, known, index, short)

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """``row, item, similarity, first word`` of the best window for each text and item that are similar."""
        for words in word_blocks(texts, PLAIN) if self.ids else ():
            yield from self._short_leaks(words)
            if not len(self.known):
                continue
            found, owner = shingles(words, SHINGLE)
            at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
            shared = np.flatnonzero(self.known[at] == found)
            for row in np.unique(owner[shared]).tolist():
                if words.counts[row] >= SHINGLE:
                    first, last = np.searchsorted(owner, [row, row + 1])
                    there = shared[slice(*np.searchsorted(shared, [first, last]))] - first
                    for item in sorted(self._candidates(found[first:last], there)):
                        best = best_window(found[first:last], self.bags[item])
                        if best:
                            yield words.first + row, item, *best

    def _candidates(self, found: np.ndarray, shared: np.ndarray) -> set[int]:
        """Items whose SimHash is within RADIUS of a window's."""
        near: set[int] = set()
        for size, (values, owners) in self.index.items():
            length = min(size, len(found))
            least = _least_shared(size, length)
            if least > min(length, len(shared)):
                continue
            for begin, end in _surroundings(shared, length, len(found), least):
                for first in range(begin, end - length + 1, WINDOWS_AT_ONCE):
                    prints = simhashes(found[first:min(end, first + WINDOWS_AT_ONCE + length - 1)], length)
                    wanted = near_blocks(prints)
                    low, high = np.searchsorted(values, wanted.ravel()), np.searchsorted(values, wanted.ravel(), "right")
                    counts = high - low
                    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - low, counts)
                    window = np.repeat(np.arange(wanted.size) // wanted.shape[1], counts)
                    pairs = np.unique(window * len(self.ids) + owners[at])
                    window, item = np.divmod(pairs, len(self.ids))
                    distance = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1)
                    near.update(item[distance <= RADIUS].tolist())
        return near

    def _short_leaks(self, words: Words) -> Iterator[tuple[int, int, float, int]]:
        """The first exact run of each short item."""
        for length, items in self.short.items():
            found, owner = shingles(words, length)
            there = np.flatnonzero(np.isin(found, np.fromiter(items, np.uint64, len(items))) & (words.counts[owner] >= length))
            seen = set()
            for k, row, run in zip(there.tolist(), owner[there].tolist(), found[there].tolist(), strict=True):
                if (row, run) not in seen:
                    seen.add((row, run))
                    start = k - int(np.searchsorted(owner, row))
                    yield from ((words.first + row, item, 1.0, start) for item in items[run])


def simhashes(found: np.ndarray, length: int) -> np.ndarray:
    """The SimHash of every window of ``length`` shingles, as two numbers each.

    Each occurrence of a shingle within a window votes as an element of its own. So the distance of two SimHashes follows
    the weighted similarity also where shingles repeat.
    """
    n = len(found)
    order = np.argsort(found, kind="stable")
    group = np.cumsum(np.concatenate([[0], np.diff(found[order]) != 0]))[:n]
    place = group * (n + 1) + order  # sorted by shingle and position
    up_to = np.searchsorted(place, group * (n + 1) + np.minimum(order + length, n))
    since = np.searchsorted(place, group * (n + 1) + np.maximum(order - length + 1, 0))
    entering, leaving = np.empty(n, np.uint64), np.empty(n, np.uint64)
    entering[order] = np.arange(n) - since + 1  # the occurrence that a shingle is to the window it ends
    leaving[order] = up_to - np.arange(n)  # and how many of it the window has that it begins
    prints = np.empty((n - length + 1, 2), np.uint64)
    for half in range(2):
        sums = []
        for occurrence in entering, leaving:
            hashes = mix(found + mix(occurrence * np.uint64(2) + np.uint64(half)))
            votes = (hashes[:, None] >> _BITS & np.uint64(1)).astype(np.int32) * 2 - 1
            sums.append(np.concatenate([np.zeros((1, _HALF), np.int32), np.cumsum(votes, axis=0, dtype=np.int32)]))
        prints[:, half] = ((sums[0][length:] - sums[1][:n - length + 1] > 0).astype(np.uint64) << _BITS).sum(axis=1)
    return prints


def near_blocks(prints: np.ndarray) -> np.ndarray:
    """All values at most one bit away from each block of each print, told apart by the block's number; a row per print."""
    shifts = np.arange(BLOCKS // 2, dtype=np.uint64) * np.uint64(BLOCK_BITS)
    blocks = (prints[:, :, None] >> shifts & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64).reshape(-1, BLOCKS)
    return ((blocks[:, :, None] ^ _FLIPS) | (np.arange(BLOCKS) << BLOCK_BITS)[:, None]).reshape(len(prints), -1)


def _least_shared(size: int, length: int) -> int:
    """So many shingles a similar window of ``length`` shares with an item of ``size``; 0 for any length."""
    # A window shorter than SIMILARITY times the item is never similar.
    return int(np.ceil(SIMILARITY * (size + max(length, SIMILARITY * size)) / (1 + SIMILARITY) - 1e-9))


def best_window(found: np.ndarray, bag: Counter) -> tuple[float, int] | None:
    """Similarity and start of the window most similar to an item, the first of equals, if it is similar enough."""
    size = bag.total()
    length = min(size, len(found))
    shared = np.flatnonzero(np.isin(found, np.fromiter(bag, np.uint64, len(bag))))
    best = 0, 0
    for begin, end in _surroundings(shared, length, len(found), _least_shared(size, length)):
        part = found[begin:end].tolist()
        held: Counter = Counter()
        both = 0
        for k, shingle in enumerate(part):
            if k >= length:
                held[part[k - length]] -= 1
                both -= held[part[k - length]] < bag[part[k - length]]
            both += held[shingle] < bag[shingle]
            held[shingle] += 1
            if k >= length - 1 and both > best[0]:
                best = both, begin + k - length + 1
    similarity = best[0] / (size + length - best[0])
    return (similarity, best[1]) if similarity >= SIMILARITY else None


def _surroundings(shared: np.ndarray, length: int, total: int, least: int) -> list[tuple[int, int]]:
    """Stretches of shingles whose windows hold at least ``least`` shared ones."""
    if len(shared) < least:
        return []
    near = shared[least - 1:] - shared[:len(shared) - least + 1] < length
    stretches: list[tuple[int, int]] = []
    for k in np.flatnonzero(near).tolist():
        begin, end = max(0, int(shared[k + least - 1]) - length + 1), min(total, int(shared[k]) + length)
        if stretches and begin <= stretches[-1][1] - length + 1:
            stretches[-1] = stretches[-1][0], max(end, stretches[-1][1])
        else:
            stretches.append((begin, end))
    return stretches


def _blocks_of(benchmark: DataFrame, item: str, text: str) -> Iterator[Items]:
    """The benchmark in blocks of ITEMS_AT_ONCE, fetched one partition at a time."""
    ids, texts = [], []
    for row in benchmark.select(F.col(item), F.col(text)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == ITEMS_AT_ONCE:
            yield Items.of(ids, texts)
            ids, texts = [], []
    yield Items.of(ids, texts)


def leaks(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", id_column: str = "doc_id", item: str = "item_id"
) -> DataFrame:
    """``id, item, similarity, first_word`` for each document and benchmark item that it contains.

    A document contains an item if a window of the item's length has a similarity of 0.8 or more; the best window
    counts, of equals the first. Case and punctuation make no difference. Null or empty texts contain nothing. Items of
    fewer than five words are found where all their words follow each other. Repeated rows and items are reported each.
    """
    source = documents.select(F.col(id_column), F.col(text).alias("_text"))
    schema = T.StructType([
        T.StructField(id_column, source.schema[0].dataType), T.StructField(item, benchmark.schema[item].dataType),
        T.StructField("similarity", T.DoubleType()), T.StructField("first_word", T.LongType()),
    ])
    item_type = T.StructType([schema[1]])

    def search(items: Items) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(items.leaks(batch.column(1)))
                rows, which, similarity, start = zip(*hits, strict=True) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())), pa.array([items.ids[k] for k in which], arrow_type),
                        pa.array(similarity, pa.float64()), pa.array(start, pa.int64()),
                    ],
                    names=schema.names,
                )

        return source.mapInArrow(found, schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_type = to_arrow_schema(item_type).field(0).type
    found: DataFrame | None = None
    for items in _blocks_of(benchmark, item, text):
        found = search(items) if found is None else found.unionByName(search(items))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """``documents`` without the rows whose text contains a benchmark item, as :func:`leaks` defines it."""
    at = documents.columns.index(text)

    def clean(items: Items, rest: DataFrame) -> DataFrame:
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, len(batch), ROWS_AT_ONCE):
                    part = batch.slice(first, ROWS_AT_ONCE)
                    keep = np.ones(len(part), bool)
                    keep[[row for row, *_ in items.leaks(part.column(at))]] = False
                    yield part.filter(pa.array(keep))

        return rest.mapInArrow(kept, rest.schema)

    for items in _blocks_of(benchmark, item, text):
        documents = clean(items, documents)
    return documents
