"""SentencePiece encoding and decoding of whole texts, for BPE models.

BPE joins the best-scored neighbours again and again. The encoder here gets the same pieces without replaying those
merges on each text. It walks from left to right and takes the longest known piece at each position (found by an
Aho-Corasick automaton) that may stand behind the piece before it. Two pieces may be neighbours if merging their
characters by score never joins them across the seam. If no piece fits, the position is marked as failed, the last
piece is taken back and a shorter one is tried, so every position fails once at most.

No piece has a space behind another character, so a text falls into words that are encoded apart from each other, and
each task remembers the words it has met.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.recent import Recent

SPACE = "▁"  # how a piece writes a space
KEPT_WORDS = 400_000
KEPT_PAIRS = 200_000
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class MergeEncoder:
    """Exact encoder for a SentencePiece BPE model file that keeps its input's characters as they are."""

    def __init__(self, model_file: str):
        import ahocorasick
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        pieces = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not any(f(i) for f in special)}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the model has pieces that reach over a space")
        self.order = {piece: -model.get_score(i) for piece, i in pieces.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Every character of a piece can stand alone; one without a piece of its own is written as bytes.
        self.ids = {c: self._spelled(c, pieces) for piece in pieces for c in piece}
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in sorted(pieces, key=len):
            if len(piece) > 1 and (halves := self._last_merge(piece)):
                self.halves[piece] = halves
                self.ids[piece] = (pieces[piece],)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.shorter = {piece: self._next_shorter(piece) for piece in self.ids}
        self.compatible = Recent(self._compatible, KEPT_PAIRS)
        self.words = Recent(self._encode_word, KEPT_WORDS)

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without begin and end; none for an empty text."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        return list(chain.from_iterable(map(self.words.__getitem__, WORD.findall(text))))

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)

    def _spelled(self, character: str, pieces: dict[str, int]) -> tuple[int, ...]:
        if character in pieces:
            return (pieces[character],)
        return tuple(self.bytes[b] for b in character.encode())

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merging ``piece`` joins last; None if merging never makes it."""
        parts = list(piece)
        while len(parts) > 2:
            score, at = min((self.order.get(a + b, math.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == math.inf:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _next_shorter(self, piece: str) -> str | None:
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None)

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of ``piece`` as it is merged, smallest first, and the score that ends each state."""
        states = [(piece, math.inf)]
        while halves := self.halves.get(piece):
            states.append((halves[side], self.order[piece]))
            piece = halves[side]
        return states[::-1]

    def _compatible(self, pair: tuple[str, str]) -> bool:
        """Re-merge both pieces side by side: does any merge join them across the seam?"""
        left, right = self._edge(pair[0], 1), self._edge(pair[1], 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.order.get(a + b, math.inf)
            # Of equal scores the leftmost goes first: inside the left piece, then the seam, then the right piece.
            if across < a_ends and across <= b_ends and across < math.inf:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _encode_word(self, word: str) -> tuple[int, ...]:
        compatible, shorter = self.compatible, self.shorter
        longest = list(word)  # a character that no piece has stands alone
        for end, (back, piece) in self.automaton.iter(word):  # by end, so the longest piece of each start comes last
            longest[end - back] = piece
        taken: list[str] = []
        failed = at = 0  # failed: a bit for each position from which no piece leads on
        piece: str | None = longest[0]
        while True:
            while piece and (taken and not compatible[taken[-1], piece] or failed >> (at + len(piece)) & 1):
                piece = shorter.get(piece)
            if piece:
                taken.append(piece)
                at += len(piece)
                if at == len(word):
                    break
                piece = longest[at]
            else:
                failed |= 1 << at
                piece = taken.pop()
                at -= len(piece)
        ids = self.ids
        return tuple(chain.from_iterable(ids[x] if x in ids else self._spelled(x, {}) for x in taken))


_encoders: dict[str, MergeEncoder] = {}


def encoder(model_file: str) -> MergeEncoder:
    """One per Python worker."""
    if model_file not in _encoders:
        _encoders[model_file] = MergeEncoder(model_file)
    return _encoders[model_file]


def encoded(documents: DataFrame, model_file: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id, pieces, decoded`` per row: the ids of the whole text and the text that they decode to.

    A null or empty text has no pieces and decodes to an empty text. Repeated rows are encoded each. Columns other than
    the id and the text aren't read, whatever their names. ``model_file`` must be readable on every executor.
    """
    source = documents.select(F.col(id_column), F.col(text).alias("_text"))
    schema = T.StructType([
        T.StructField(id_column, source.schema[0].dataType),
        T.StructField("pieces", T.ArrayType(T.IntegerType(), False)), T.StructField("decoded", T.StringType()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(model_file)
        for batch in batches:
            for first in range(0, len(batch), 500):  # a few MB of ids at a time
                part = batch.slice(first, 500)
                ids = [tool.encode(x or "") for x in part.column(1).to_pylist()]
                sizes = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, sizes[-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(sizes, flat), pa.array(map(tool.decode, ids), pa.string())],
                    schema=pa.schema([
                        (id_column, part.schema[0].type), pa.field("pieces", pa.list_(pa.int32())), ("decoded", pa.string()),
                    ]),
                )

    return source.mapInArrow(encode, schema)
