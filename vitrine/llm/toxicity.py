"""Toxicity of texts, learned from labels on whole documents.

A toxic document needs only one toxic sentence, and its label doesn't say which. So each sentence gets a probability,
and the document's is that at least one of its sentences is toxic (noisy-or): ``1 - product(1 - p)``. The sentence model
is a logistic regression on word beginnings and whole words, fitted so that the documents' probabilities match their
labels. It then also tells where the toxic sentences are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.words import PLAIN, Words, mix, word_blocks

MAX_LABELLED = 20_000  # labelled documents that the model is fitted on, picked by a hash of their id
MAX_FEATURES = 4096
HEADS = (4, 5, 6)  # word beginnings, in bytes
LEAST_LIFT = 3.0  # a feature's documents are toxic so much more often than others
LEAST_GAIN = 7.0  # log likelihood ratio below which a lift may be chance
STEPS, RATE, SHRINK = 400, 0.5, 1e-3
MAX_BIAS = -10.0  # a sentence without telling words is hardly ever toxic, else long texts would add up to it
LEAST_DOUBT = 0.01  # sentences less likely than this are harmless; thousands of them don't make a text toxic
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class SentenceModel:
    """``features`` are sorted; ``bias`` belongs to every sentence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, words: Words, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each sentence of a block, and the first word of each."""
        sums = np.zeros(len(words.start))
        if len(self.features):
            for found in _features(words):
                at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
                sums += np.where(self.features[at] == found, self.weights[at], 0.0)
        first = _sentence_starts(words, raw)
        return _sigmoid(np.add.reduceat(sums, first) + self.bias) if len(first) else np.zeros(0), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _features(words: Words) -> Iterator[np.ndarray]:
    """The beginnings of each word and the word itself, as numbers that don't meet by chance."""
    for length in HEADS:
        yield mix(words.head(length) + np.uint64(length))
    yield words.hashes()


def _sentence_starts(words: Words, raw: np.ndarray) -> np.ndarray:
    """First word of each sentence: a text begins or an end mark stands before it."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    marks = np.concatenate([[0], np.cumsum(SENTENCE_ENDS[raw])])[words.start]
    new = np.ones(len(marks), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (np.diff(words.owner) != 0)
    return np.flatnonzero(new)


def _blocks(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """Word blocks with their bytes as they are, where sentence ends can be seen."""
    texts = texts.fill_null("")
    data = np.frombuffer(texts.cast(pa.large_binary()).buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(texts.cast(pa.large_binary()).buffers()[1], np.int64)[texts.offset:]
    for words in word_blocks(texts, PLAIN):
        begin = offsets[words.first]
        yield words, data[begin:begin + words.text_starts[-1]]


def document_scores(model: SentenceModel, texts: pa.Array) -> np.ndarray:
    """Noisy-or of the sentences of each text, by how far each is above LEAST_DOUBT; 0 for a text without words."""
    scores = []
    for words, raw in _blocks(texts):
        sentence, first = model.sentence_scores(words, raw)
        sentence = np.maximum(sentence - LEAST_DOUBT, 0) / (1 - LEAST_DOUBT)
        safe = np.bincount(words.owner[first], np.log1p(-np.minimum(sentence, 1 - 1e-12)), len(words.counts))
        scores.append(-np.expm1(safe))
    return np.concatenate(scores) if scores else np.zeros(0)


def fitted(documents: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id", label: str = "toxic") -> SentenceModel:
    """The model for ``labels`` (``id_column`` and ``label``, 0 or 1; null labels are left out).

    Without toxic examples or words that tell them, every score is near 0. At most MAX_LABELLED documents are used, so
    what the session holds is bounded.
    """
    chosen = labels.select(F.col(id_column).alias("_id"), F.col(label).cast("double").alias("_label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(MAX_LABELLED)
    sample = documents.select(F.col(id_column).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    sample = sample.select("_label", "_text")

    counts = sample.mapInArrow(_feature_counts, "feature long, toxic double, clean double").groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    total = sample.agg(F.avg("_label"), F.count(F.lit(1))).first()
    if not total[1] or not total[0]:
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0), MAX_BIAS)
    lift = (F.col("toxic") + 0.1) / (F.col("toxic") + F.col("clean") + 1) / F.lit(total[0])
    gain = F.col("toxic") * F.log(lift)
    best = counts.where((lift >= LEAST_LIFT) & (gain >= LEAST_GAIN)).orderBy(gain.desc(), "feature").limit(MAX_FEATURES)
    features = np.sort(np.array([row[0] for row in best.collect()], np.int64).view(np.uint64))
    return _fit(features, sample)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature, the toxic and clean documents that have it."""
    for batch in batches:
        labels = batch.column(0).to_numpy(zero_copy_only=False)
        for words, _ in _blocks(batch.column(1)):
            owner = words.owner.astype(np.uint64)
            for found in _features(words):
                order = np.lexsort((owner, found))
                value, row = found[order], owner[order]
                new = np.ones(len(value), bool)
                new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
                value, toxic = value[new], labels[words.first + row[new].astype(np.int64)]
                first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else []
                if len(first):
                    bad, all_ = np.add.reduceat(toxic, first), np.diff(np.append(first, len(value)))
                    columns = [pa.array(value[first].view(np.int64)), pa.array(bad), pa.array(all_ - bad)]
                    yield pa.RecordBatch.from_arrays(columns, names=["feature", "toxic", "clean"])


def _fit(features: np.ndarray, sample: DataFrame) -> SentenceModel:
    """Gradient descent on the documents' log loss; a sentence without features only has the bias."""

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: label, number of sentences, and its telling words as sentence and feature numbers."""
        for batch in batches:
            for words, raw in _blocks(batch.column(1)):
                first = _sentence_starts(words, raw)
                sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words.start))))
                hits = []
                for found in _features(words) if len(features) else ():
                    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
                    there = np.flatnonzero(features[at] == found)
                    hits.append(np.stack([words.owner[there], sentence[there], at[there]], axis=1))
                found = np.concatenate(hits) if hits else np.zeros((0, 3), np.int64)
                found = found[np.argsort(found[:, 0], kind="stable")]
                ends = np.searchsorted(found[:, 0], np.arange(len(words.counts) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(found[:, k].astype(np.int32))) for k in (1, 2)]
                labels = batch.column(0).slice(words.first, len(words.counts))
                sentences = np.bincount(words.owner[first], minlength=len(words.counts))
                yield pa.RecordBatch.from_arrays([labels, pa.array(sentences), *lists], names=["label", "n", "s", "f"])

    table = sample.mapInArrow(telling, "label double, n long, s array<int>, f array<int>").toArrow()
    label, total = table["label"].to_numpy(), table["n"].to_numpy().astype(float)
    sizes = table["s"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    document = np.repeat(np.arange(len(label)), sizes)
    local, feature = (table[c].combine_chunks().flatten().to_numpy() for c in ("s", "f"))
    pairs, sentence = np.unique(np.stack([document, local], axis=1), axis=0, return_inverse=True)
    owner, sentence = pairs[:, 0], sentence.ravel()
    bare = total - np.bincount(owner, minlength=len(label))

    weights, bias = np.zeros(len(features)), MAX_BIAS
    speed, bias_speed = np.zeros(len(features)), 0.0
    for _ in range(STEPS):
        p = _sigmoid(np.bincount(sentence, weights[feature], len(owner)) + bias)
        plain = _sigmoid(np.array([bias]))[0]
        safe = np.exp(np.bincount(owner, np.log1p(-p * (1 - 1e-9)), len(label)) + bare * np.log1p(-plain))
        # d loss / d (sentence logit) = p * (1 - label / P(toxic)).
        pull = 1 - label / np.maximum(1 - safe, 1e-6)
        slope = np.bincount(feature, (p * pull[owner])[sentence], len(features)) / len(label) + SHRINK * weights / len(features)
        bias_slope = ((p * pull[owner]).sum() + (bare * plain * pull).sum()) / len(label)
        # Adagrad: every weight has its own pace.
        speed, bias_speed = speed + slope**2, bias_speed + bias_slope**2
        weights -= RATE * slope / np.sqrt(speed + 1e-12)
        bias = min(MAX_BIAS, bias - RATE * bias_slope / np.sqrt(bias_speed + 1e-12))
    return SentenceModel(features, weights, float(bias))


def scored(documents: DataFrame, model: SentenceModel, text: str = "text", id_column: str = "doc_id", least: float = 0.5) -> DataFrame:
    """``id, score, toxic_sentences`` per row: the document's probability and its sentences of ``least`` or more.

    Null and empty texts have a score of 0 and no sentences. Nothing but the text has an influence.
    """
    source = documents.select(F.col(id_column), F.col(text).alias("_text"))
    schema = T.StructType([
        T.StructField(id_column, source.schema[0].dataType), T.StructField("score", T.DoubleType()),
        T.StructField("toxic_sentences", T.ArrayType(T.StringType())),
    ])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            found: list[list[str]] = [[] for _ in range(len(batch))]
            for words, raw in _blocks(texts):
                sentence, first = model.sentence_scores(words, raw)
                last = np.append(first[1:], len(words.start)) - 1
                for k in np.flatnonzero(sentence >= least).tolist():
                    span = raw[words.start[first[k]]:words.end[last[k]]]
                    found[words.first + words.owner[first[k]]].append(span.tobytes().decode())
            columns = [batch.column(0), pa.array(document_scores(model, texts)), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(score, schema)


def without_toxic(documents: DataFrame, model: SentenceModel, text: str = "text", most: float = 0.3) -> DataFrame:
    """``documents`` without the rows whose text scores ``most`` or more."""
    at = documents.columns.index(text)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(document_scores(model, batch.column(at)) < most))

    return documents.mapInArrow(kept, documents.schema)
