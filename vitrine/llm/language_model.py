"""A hidden Markov language model: how likely is a text, given the corpus?

Each word comes from one of a few hidden states, such as languages or registers, that follow each other with fixed
probabilities. Words that occur often enough have a probability of their own in each state, so their number grows with
the corpus. All others belong to a class by their last two letters; the state gives the class, and the class gives the
word by its count in the corpus.

Baum-Welch trains the states: tasks compute expected counts over their texts, Spark adds them up, and the sums are the
next model. Every round reads all texts, so that rare languages get their share too. A text's likelihood is exact: the
forward recursion runs over the whole sequence, scaled every few steps so that it never underflows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Words, word_blocks
from vitrine.session import brief_shuffles, changed_settings, stored

STATES = 8
OWN_COUNT = 8  # words that occur so often have a probability of their own in each state, once per state on average
OWN_WORDS = 16_384  # at least so many words have one, whatever their counts
CLASSES = 256
SENT_WORDS = 600_000  # most frequent words, which travel to the tasks; what is known of the others is joined
ROUNDS = 7
SEGMENT = 256  # training reads texts in pieces of so many tokens
OVERLAP = 16  # tokens before and behind a piece that are read along, after which its states are those of the whole text
TASK_TOKENS = 1 << 25  # texts that one training task reads at least, if there are enough; each sends a row per word
BLOCK_BYTES = 2 << 20  # texts that are walked side by side; every step of the walk has a cost of its own
UNSCALED = 8  # steps between two scalings of a text's likelihood; a step takes some 20 powers of ten at most
SENT_ROWS = 20_000  # expected counts that leave a task together
# Expected counts are sent as whole numbers of such parts of a token. Most states hardly use a word, and small whole
# numbers take half the room of fractions in a shuffle.
PARTS = 1 << 16
ADDED = 0.1  # added to every count
PRIOR = 50.0  # tokens that each state borrows from the corpus as a whole
# A row of encoded texts has some MB, so few of them are read together.
FEW_BLOCKS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "4", "spark.sql.parquet.columnarReaderBatchSize": "16"}
END = 0  # the token behind the last word, as a word's hash

_STATES = [f"s{k}" for k in range(STATES)]
_SUMS = ", ".join(f"{s} long" for s in _STATES)


@dataclass(frozen=True)
class Vocabulary:
    """Word counts. ``words`` are the sorted hashes of the frequent ones, with ``counts`` and ``symbols``.

    The first ``own`` symbols are words with a probability of their own, the next CLASSES are classes.
    """

    tokens: int
    distinct: int
    own_count: int  # words that occur so often have a probability of their own
    sent_count: int  # words that occur so often are in ``words``
    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    own: int
    symbol_tokens: np.ndarray
    class_distinct: np.ndarray
    joined_tokens: int  # of the words with a probability of their own that aren't in ``words``
    joined_distinct: int


@dataclass(frozen=True)
class Model:
    """``start`` by state, ``steps`` from state to state, ``emits`` by symbol and state, ``tokens`` by state."""

    vocabulary: Vocabulary
    start: np.ndarray
    steps: np.ndarray
    emits: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class Block:
    """Encoded texts. ``token`` is a place among the block's different words, which have a ``symbol``, ``count`` and ``emits``.

    The words at the places ``at`` have a probability of their own but didn't travel; ``joined`` are their hashes.
    """

    sizes: np.ndarray
    token: np.ndarray
    symbol: np.ndarray
    count: np.ndarray
    emits: np.ndarray
    at: np.ndarray
    joined: np.ndarray


def emissions(vocabulary: Vocabulary, sums: np.ndarray, count: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Probabilities by state from expected counts, for words or classes that occur ``count`` times."""
    v = vocabulary
    weight = v.symbol_tokens.sum() + len(v.symbol_tokens) + v.joined_tokens + v.joined_distinct
    return ((sums + PRIOR * ((count + 1) / weight)[:, None]) / (tokens + PRIOR)).astype(np.float32)


def word_classes(words: Words) -> np.ndarray:
    """A class by the last two bytes of a word."""
    last = words.data[words.end - 1].astype(np.int64)
    before = np.where(words.end - words.start > 1, words.data[words.end - 2], 0)
    return (last * 31 + before) % CLASSES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch.column(0)):
            found, first, counts = np.unique(words.hashes(), return_index=True, return_counts=True)
            found, counts = np.append(found, np.uint64(END)), np.append(counts, len(words.counts))
            classes = np.append(word_classes(words)[first], -1)
            columns = [pa.array(found.view(np.int64)), pa.array(classes), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "class", "n"])


def counted(texts: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """``word, class, n`` for every word of ``texts`` (one text column), and the part of it that travels to tasks."""
    counts = texts.mapInArrow(_count_words, "word long, class long, n long").groupBy("word")
    counts = stored(counts.agg(F.first("class").alias("class"), F.sum("n").alias("n")), "language_model")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    own_count, sent_count = _thresholds(counts)
    frequent = counts.where(F.col("n") >= sent_count).toArrow()
    words = np.append(frequent["word"].to_numpy().view(np.uint64), np.uint64(END))
    words, first = np.unique(words, return_index=True)  # the end has a place even if there are no texts
    n = np.append(frequent["n"].to_numpy(), 0)[first]
    own = np.flatnonzero((n >= own_count) | (words == END))
    own = own[np.argsort(-n[own], kind="stable")]  # frequent words side by side are read faster
    symbols = len(own) + np.append(frequent["class"].to_numpy(), 0)[first]
    symbols[own] = np.arange(len(own))
    sums = np.zeros((2, CLASSES), np.int64)
    classed = counts.where((F.col("class") >= 0) & (F.col("n") < own_count))
    for place, total, kinds in classed.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        sums[:, place] = total, kinds
    joined = _joined(counts, own_count, sent_count).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    return counts, Vocabulary(
        int(tokens), int(distinct), own_count, sent_count, words, n, symbols, len(own), np.append(n[own], sums[0]), sums[1], *joined
    )


def _thresholds(counts: DataFrame) -> tuple[int, int]:
    """The least count of words with a probability of their own, and of words that travel."""
    # Counts above 10,000 are taken together, which bounds the rows; few words have them.
    by_count = counts.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    own, sent, held = 1, 10_001, 0
    for n, words in by_count:
        if held < OWN_WORDS:
            own = n
        held += words
        if held <= SENT_WORDS:
            sent = n
    return min(own, OWN_COUNT), sent


def _joined(counts: DataFrame, own_count: int, sent_count: int) -> DataFrame:
    """Words with a probability of their own that don't travel."""
    return counts.where((F.col("n") >= own_count) & (F.col("n") < sent_count))


def encoded(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rows of an id and a text as blocks of many texts, one row each.

    A token is a place among the block's different words. ``places`` has where these are in the vocabulary's words, or
    -1 for ``others``, whose hashes and classes follow in the same order.
    """
    known = vocabulary.words

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(1), block_bytes=BLOCK_BYTES):
                bounds = words.bounds[1:]
                found = np.insert(words.hashes(), bounds, np.uint64(END))
                different, first, tokens = np.unique(found, return_index=True, return_inverse=True)
                places = np.minimum(np.searchsorted(known, different), len(known) - 1)
                away = np.flatnonzero(known[places] != different)
                places[away] = -1
                others = different[away]
                classes = np.insert(word_classes(words), bounds, 0)[first[away]]
                ids = batch.column(0).slice(words.first, len(words.counts))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                        *(pa.array([a.astype(np.int32).tobytes()]) for a in (words.counts + 1, tokens, places, classes)),
                        pa.ListArray.from_arrays(pa.array([0, len(others)], pa.int32()), pa.array(others.view(np.int64))),
                    ],
                    names=["ids", "sizes", "tokens", "places", "classes", "others"],
                )

    id_type = texts.schema[0].dataType.simpleString()
    schema = f"ids array<{id_type}>, sizes binary, tokens binary, places binary, classes binary, others array<long>"
    return stored(texts.mapInArrow(encode, schema).withColumn("block", F.monotonically_increasing_id()), "language_model")


def _with_known(blocks: DataFrame, known: DataFrame) -> DataFrame:
    """``blocks`` with what ``known`` (``word, n`` and expected counts by state) has on their other words."""
    others = blocks.select("block", F.posexplode("others").alias("place", "word")).join(known, "word")
    found = others.groupBy("block").agg(F.collect_list(F.struct("place", "n", *_STATES)).alias("known"))
    return blocks.join(found, "block", "left")


def _opened(model: Model, batch: pa.RecordBatch) -> Iterator[Block]:
    v = model.vocabulary
    for k in range(len(batch)):
        sizes, tokens, places, classes = (
            np.frombuffer(batch[c][k].as_buffer(), np.int32) for c in ("sizes", "tokens", "places", "classes")
        )
        away = np.flatnonzero(places < 0)
        symbols, counts = v.symbols[places], v.counts[places]
        symbols[away], counts[away] = v.own + classes, 0
        emits, at, joined = model.emits[symbols], away[:0], np.zeros(0, np.int64)
        if "known" in batch.schema.names and batch["known"][k].is_valid:
            place, n, *sums = (c.to_numpy(zero_copy_only=False) for c in batch["known"][k].values.flatten())
            counts[away[place]] = n
            own = n >= v.own_count
            at, joined = away[place[own]], batch["others"][k].values.to_numpy()[place[own]]
            symbols[at] = len(model.emits)
            emits[at] = emissions(v, np.stack(sums, axis=1)[own].astype(float), n[own], model.tokens)
        yield Block(sizes.astype(np.int64), tokens, symbols, counts, emits, at, joined)


def trained(blocks: DataFrame, counts: DataFrame, vocabulary: Vocabulary, seed: int = 7) -> tuple[Model, DataFrame | None]:
    """The model for encoded texts, and the expected counts by state of words that don't travel, if there are any."""
    v = vocabulary
    random = np.random.default_rng(seed)
    sums = (v.symbol_tokens + 1.0)[:, None] * random.uniform(0.5, 1.5, (len(v.symbol_tokens), STATES))
    tokens = sums.sum(axis=0) + v.joined_tokens
    steps = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    model = Model(v, np.full(STATES, 1 / STATES), steps, emissions(v, sums, v.symbol_tokens, tokens), tokens)
    joined = None
    if v.joined_distinct:
        scattered = [F.col("n") * (0.5 + F.pmod(F.xxhash64("word", F.lit(seed + k)), F.lit(1000)) / 1000) for k in range(STATES)]
        joined = _joined(counts, v.own_count, v.sent_count).select(
            "word", "n", *(s.alias(name) for s, name in zip(scattered, _STATES, strict=True))
        )
    # Fewer, larger tasks send fewer partial sums.
    tasks = max(blocks.sparkSession.sparkContext.defaultParallelism, -(-v.tokens // TASK_TOKENS))
    blocks = blocks.coalesce(tasks)
    for _ in range(ROUNDS):
        model, joined = _next(model, blocks, joined)
    return model, joined


def _next(model: Model, blocks: DataFrame, joined: DataFrame | None) -> tuple[Model, DataFrame | None]:
    """One round of Baum-Welch over all ``blocks``."""
    v, symbols = model.vocabulary, len(model.emits)
    sent = blocks.sparkSession.sparkContext.broadcast(model)  # so that its copies can be dropped after the round

    def rows(words: np.ndarray, sums: np.ndarray, sent: bool) -> pa.RecordBatch:
        parts = np.rint(sums * PARTS).astype(np.int64)
        columns = [pa.array(words), pa.array(np.full(len(words), sent)), *(pa.array(parts[:, k]) for k in range(STATES))]
        return pa.RecordBatch.from_arrays(columns, names=["word", "sent", *_STATES])

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((symbols + STATES + 2, STATES))
        for batch in batches:
            for block in _opened(sent.value, batch):
                sums = _add_expected(sent.value, block, total)
                if len(block.joined):
                    yield rows(block.joined, sums, False)
        some = np.flatnonzero(total.any(axis=1))
        for first in range(0, len(some), SENT_ROWS):
            part = some[first:first + SENT_ROWS]
            yield rows(part, total[part], True)

    source = blocks.select("sizes", "tokens", "places", "classes") if joined is None else _with_known(blocks.drop("ids"), joined)
    sums = source.mapInArrow(expected, f"word long, sent boolean, {_SUMS}")
    sums = sums.groupBy("sent", "word").agg(*(F.sum(s).alias(s) for s in _STATES))
    with changed_settings(blocks.sparkSession, FEW_BLOCKS):
        sums = stored(sums, "language_model")  # collected from there, where batches are large again
    if joined is not None:
        # A word's expected counts add up to its count.
        joined = sums.where("!sent").select("word", *((F.col(s) / PARTS).alias(s) for s in _STATES))
        joined = joined.select("word", F.round(sum(F.col(s) for s in _STATES)).cast("long").alias("n"), *_STATES)
    total = np.zeros((symbols + STATES + 2, STATES))
    found = sums.where("sent").drop("sent").toArrow()
    sent.destroy()
    if len(found):
        total[found.column(0).to_numpy()] = np.stack([c.to_numpy() for c in found.columns[1:]], axis=1) / PARTS
    steps, start, tokens = total[symbols:-2] + 0.1, total[-2] + 0.1, total[-1]
    emits = emissions(v, total[:symbols], v.symbol_tokens, tokens)
    return Model(v, start / start.sum(), steps / steps.sum(axis=1, keepdims=True), emits, tokens), joined


def _add_expected(model: Model, block: Block, total: np.ndarray) -> np.ndarray:
    """Add a block's expected counts to ``total`` and return those of its joined words.

    Forward-backward runs over all pieces side by side; the longest come first, so that those still running are
    always the first ones. Each token, and the step to it, counts in one piece only.
    """
    token, sizes, emits = block.token, block.sizes, block.emits
    begin = np.cumsum(sizes) - sizes
    pieces = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.maximum(begin[owner] + number * SEGMENT - OVERLAP, begin[owner])
    end = begin[owner] + np.minimum((number + 1) * SEGMENT + OVERLAP, sizes[owner])
    order = np.argsort(first - end, kind="stable")
    first, length, opening = first[order], (end - first)[order], number[order] == 0
    own_first = np.where(opening, 0, OVERLAP)
    own_end = np.minimum(own_first + SEGMENT, length)
    running = np.searchsorted(-length, -np.arange(length[0]), "left")  # segments longer than t
    usual = np.linalg.matrix_power(model.steps, 64)[0]
    move = model.steps.astype(np.float32)
    back_move = np.ascontiguousarray(move.T)
    added = np.ones((STATES, STATES), np.float32)  # a product with it has the sum over all states in each column
    # Tokens are kept in the order of the walk, so that each step reads and writes one stretch.
    at = np.concatenate([[0], np.cumsum(running)])
    walk = np.concatenate([first[:n] + t for t, n in enumerate(running)])
    own = np.concatenate([(own_first[:n] <= t) & (t < own_end[:n]) for t, n in enumerate(running)]).astype(np.float32)[:, None]
    token = token[walk].astype(np.intp)
    seen = emits.take(token, axis=0)
    ahead = np.empty_like(seen)
    state = np.where(opening[:, None], model.start, usual).astype(np.float32)
    for t, n in enumerate(running):
        state = (state if t == 0 else state[:n] @ move) * seen[at[t]:at[t + 1]]
        state /= state @ added
        ahead[at[t]:at[t + 1]] = state
    back = np.ones((len(first), STATES), np.float32)
    steps = np.zeros((STATES, STATES))
    for t in range(len(running) - 2, -1, -1):
        m = running[t + 1]
        coming = seen[at[t + 1]:at[t + 2]] * back[:m]
        now = ahead[at[t]:at[t] + m]
        new = coming @ back_move
        scale = (now * new) @ added
        new /= scale
        steps += (now / scale).T @ (coming * own[at[t + 1]:at[t + 2]])
        back[:m] = new
        now *= new
    ahead *= own
    symbols, own_symbols = len(model.emits), model.vocabulary.own
    sums = np.stack([np.bincount(token, ahead[:, k], len(emits)) for k in range(STATES)], axis=1)
    # Only the block's words are added, since the vocabulary is many times larger. Several of them can share a class.
    owned = block.symbol < own_symbols
    total[block.symbol[owned]] += sums[owned]
    classed = ~owned & (block.symbol < symbols)
    place = block.symbol[classed] - own_symbols
    for k in range(STATES):
        total[own_symbols:symbols, k] += np.bincount(place, sums[classed, k], CLASSES)
    total[symbols:-2] += steps * model.steps
    total[-2] += ahead[:len(first)][opening].sum(axis=0)
    total[-1] += sums.sum(axis=0)
    return sums[block.at]


def sequence_scores(model: Model, block: Block) -> np.ndarray:
    """log10 of the exact likelihood of each text's sequence of symbols."""
    sizes, token = block.sizes, block.token
    order = np.argsort(-sizes, kind="stable")
    first, length = (np.cumsum(sizes) - sizes)[order], sizes[order]
    running = np.searchsorted(-length, -np.arange(length[0]), "left")
    logs = np.zeros(len(sizes))
    state = np.tile(model.start, (len(sizes), 1))
    for t, n in enumerate(running):
        now = state[:n]  # those of texts that have ended stay as they are
        if t:
            now[:] = now @ model.steps
        now *= block.emits.take(token[first[:n] + t], axis=0)
        if t % UNSCALED == UNSCALED - 1:
            scale = now.sum(axis=1)
            logs[:n] += np.log10(scale)
            now /= scale[:, None]
    logs += np.log10(state.sum(axis=1))
    scores = np.empty(len(sizes))
    scores[order] = logs
    return scores


def likelihoods(documents: DataFrame, training: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` per row of ``documents``.

    The model learns from ``training``, which has the same text column. ``score`` is log10 of the text's probability
    under the hidden Markov model and ``base_score`` under single word counts (each plus 0.1). Words end at white space,
    A-Z don't differ from a-z, and the end of the text counts as a token, so a null or empty text has one. ``n_known`` counts
    the tokens that ``training`` has. Repeated rows are scored each. Without training rows all words are equally unlikely.
    Columns other than the id and the text aren't read.
    """
    learned = training.select(text)
    with brief_shuffles(documents.sparkSession):
        counts, vocabulary = counted(learned)
        blocks = encoded(learned.select(F.lit(0), text), vocabulary)
        model, joined = trained(blocks, counts, vocabulary)
    # Words that didn't travel are looked up by a join. None of them is frequent.
    known = counts.where(F.col("n") < vocabulary.sent_count).select("word", "n")
    if joined is None:
        known = known.select("*", *(F.lit(0.0).alias(s) for s in _STATES))
    else:
        known = known.join(joined.drop("n"), "word", "left").fillna(0.0, _STATES)
    source = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    blocks = _with_known(encoded(source, vocabulary), known)
    with changed_settings(documents.sparkSession, FEW_BLOCKS):
        scores = stored(blocks.mapInArrow(
            _scorer(model), f"id {id_type}, n_tokens long, n_known long, base_score double, score double"
        ), "language_model")
    return scores.select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


def _scorer(model: Model):
    v = model.vocabulary
    base = np.log10(v.tokens + ADDED * (v.distinct + 1))
    within = np.log10(v.symbol_tokens[v.own:] + ADDED * (v.class_distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block in enumerate(_opened(model, batch)):
                begin = np.cumsum(block.sizes) - block.sizes
                count = np.log10(block.count + ADDED)
                place = block.symbol - v.own
                classed = (place >= 0) & (place < CLASSES)
                inside = np.where(classed, count - within[np.where(classed, place, 0)], 0.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["ids"][k].values, pa.array(block.sizes),
                        pa.array(np.add.reduceat((block.count > 0)[block.token], begin, dtype=np.int64)),
                        pa.array(np.add.reduceat((count - base)[block.token], begin)),
                        pa.array(np.add.reduceat(inside[block.token], begin) + sequence_scores(model, block)),
                    ],
                    names=["id", "n_tokens", "n_known", "base_score", "score"],
                )

    return score
