"""Words of a column of texts as arrays, without a Python object per word.

:func:`word_blocks` walks over an Arrow column in blocks of bounded size and finds the words of each block from its raw
UTF-8 bytes. A word is known by its position and a 64-bit hash, which is what counting, shingling and scoring need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20  # some 30 times that is in memory at once; a longer text makes a block of its own

_WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"


def _table(separators: bytes) -> np.ndarray:
    """Byte to lower-cased byte, A-Z only; separators become 0."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255  # no byte of UTF-8, so the character U+0000 can be part of a word
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


# Words end at white space only.
SPACED = _table(_WHITE)
# Words also end at ASCII punctuation, so "word," equals "word".
PLAIN = _table(bytes(b for b in range(128) if not chr(b).isalnum()))
# Only line breaks end a word, so the words are the lines that aren't empty.
WHOLE_LINES = _table(b"\n")

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the splitmix64 finalizer)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of texts ``first`` to ``first + len(counts) - 1`` of a column.

    ``start`` and ``end`` are byte positions in ``data``, the block's lower-cased bytes; ``text_starts`` are those of
    the texts, with the end of the last one added.
    """

    first: int
    counts: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Position of each text's first word, with the number of words added."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    @property
    def owner(self) -> np.ndarray:
        """The text, counted within the block, of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def head(self, length: int) -> np.ndarray:
        """The first ``length`` bytes (8 at most) of each word as a number."""
        return self._bytes(self.start) & _KEEP[np.minimum(self.end - self.start, length)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        length = self.end - self.start
        found = mix(self._bytes(self.start) & _KEEP[np.minimum(length, 8)])
        left, at = np.flatnonzero(length > 8), 8
        while len(left):
            more = self._bytes(self.start[left] + at) & _KEEP[np.minimum(length[left] - at, 8)]
            found[left] = mix(found[left] * np.uint64(31) + more)
            at += 8
            left = left[length[left] > at]
        return found

    def _bytes(self, at: np.ndarray) -> np.ndarray:
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return eights[at]


def word_blocks(texts: pa.Array, table: np.ndarray = SPACED, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of every text, in blocks; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield _block(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first, table)
        first = last


def _block(data: np.ndarray, starts: np.ndarray, first: int, table: np.ndarray) -> Words:
    size = len(data)
    lower = np.zeros(size + 8, np.uint8)
    np.take(table, data, out=lower[:size])
    edge = np.zeros(size + 1, bool)
    edge[starts] = True
    word = np.zeros(size + 2, bool)
    word[1:-1] = lower[:size] != 0
    start = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    end = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    return Words(first, np.diff(np.searchsorted(start, starts)), start, end, lower, starts)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words of each text, and the text (within the block) it belongs to.

    A text with fewer words has its whole sequence as the only one; without words it has none.
    """
    hashes, counts = words.hashes(), words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + words.bounds[owner]
    found = np.zeros(len(owner), np.uint64)
    length = np.minimum(counts[owner], size)
    for k in range(size):
        there = slice(None) if (length > k).all() else length > k
        found[there] = mix(found[there] * np.uint64(31) + hashes[at[there] + k])
    return found, owner
