"""Very long texts: harmless ones stay harmless, and many matches or long words cost no more than their share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vitrine.llm.recent import Recent
from vitrine.llm.secret_scans import CHUNK, candidates
from vitrine.llm.toxicity import MAX_BIAS, SentenceModel, _blocks, document_scores


def test_length_alone_makes_no_text_toxic():
    (words, _), = _blocks(pa.array(["nastyword"]))
    model = SentenceModel(words.hashes(), np.array([14.0]), MAX_BIAS)
    harmless = "A kind sentence. " * 100_000
    low, high = document_scores(model, pa.array([harmless, harmless + "A nastyword here."]))
    assert low < 0.01 and high > 0.9


def test_matches_keep_their_places_over_chunks(spark):
    # Invented hexadecimal strings, more than fit into one chunk, with letters of two bytes in between.
    values = [f"{k:032x}" for k in range(3 * CHUNK + 5)]
    text = " é ".join(values)
    table = spark.createDataFrame([(text,), ("",), (None,)], "text string")
    got, empty, null = (r[0] for r in table.coalesce(1).select(candidates(F.col("text"))).collect())
    assert [(m.start, m.end, m.value) for m in got] == [(35 * k, 35 * k + 32, v) for k, v in enumerate(values)]
    assert empty == null == []


def test_long_keys_are_not_remembered():
    known = Recent(len, size=10)
    assert [known["x" * n] for n in (3, 1000)] == [3, 1000]
    assert list(known) == ["xxx"]
