"""Token counts of whole texts, for a byte-level BPE tokenizer file of the ``tokenizers`` library.

A tokenizer of this kind never joins a space to what stands before it, so a text may be cut in front of every single
space between two other characters without changing its tokens. The pieces repeat a lot: each task encodes a piece once
and keeps only its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.recent import Recent

# Cut before a space that has no white space on either side.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")
BATCH_BYTES = 1 << 20  # pieces are encoded in batches of about this size
KEPT_PIECES = 400_000  # lengths remembered per Python worker, and as many older ones


def token_counts(
    documents: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 1024, id_column: str = "doc_id"
) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` per row; ``over_limit`` says whether ``n_tokens`` exceeds ``limit``.

    A null text counts as empty: no bytes, no tokens. Begin, end and other added tokens aren't counted, but a special
    token's own string inside a text is one token, as the library has it. Repeated rows are counted each. Columns
    other than the id and the text aren't read, whatever their names. ``tokenizer_file`` must be readable on every
    executor.
    """
    source = documents.select(F.col(id_column), F.col(text).alias("_text"))
    id_type = source.schema[0].dataType
    schema = T.StructType([
        T.StructField(id_column, id_type), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
    ])

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_file)
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x.encode()) for x in texts], pa.int64()), pa.array(count(texts), pa.int64())],
                names=[id_column, "n_bytes", "n_tokens"],
            )

    return source.mapInArrow(lengths, schema).withColumn("over_limit", F.col("n_tokens") > limit)


_counters: dict[str, PieceCounter] = {}


def _counter(tokenizer_file: str) -> PieceCounter:
    """One per Python worker, so that tasks that follow find the pieces of earlier ones."""
    if tokenizer_file not in _counters:
        _counters[tokenizer_file] = PieceCounter(tokenizer_file)
    return _counters[tokenizer_file]


class PieceCounter:
    """Token counts of texts, by the lengths of their pieces."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known = Recent(self._length, KEPT_PIECES)
        self.long: dict[str, int] = {}  # lengths of the batch's pieces that are too long to be remembered

    def __call__(self, texts: list[str]) -> list[int]:
        counts, first, held = [], 0, 0
        for k, text in enumerate(texts):
            held += len(text)
            if held >= BATCH_BYTES or k == len(texts) - 1:
                cut = [SAFE_BOUNDARY.split(x) for x in texts[first:k + 1]]
                self._learn(set(chain.from_iterable(cut)))
                counts += [sum(map(self.known.__getitem__, pieces)) for pieces in cut]
                self.long.clear()
                first, held = k + 1, 0
        return counts

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces not met lately, in batches of like size."""
        batch, size = [], 0
        for piece in pieces - self.known.keys() - self.known.older.keys():
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        for piece, found in zip(batch, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False), strict=True):
            if len(piece) <= self.known.longest:
                self.known.put(piece, len(found))
            else:
                self.long[piece] = len(found)

    def _length(self, piece: str) -> int:
        return self.long[piece] if piece in self.long else len(self.tokenizer.encode(piece, add_special_tokens=False))
