"""Runnable jobs over a folder of corpus tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import leaks
from vitrine.llm.fingerprints import fingerprint, likeness, written
from vitrine.llm.hard_negatives import hard_negatives
from vitrine.llm.language_model import likelihoods
from vitrine.llm.lexical_search import lexical_index, ranked
from vitrine.llm.merge_encoding import encoded
from vitrine.llm.near_copies import near_copies
from vitrine.llm.neighbours import with_next
from vitrine.llm.repeated_lines import without_repeated_lines
from vitrine.llm.secret_scans import BASE_KINDS, KINDS, secrets
from vitrine.llm.sharding import shuffled_shards
from vitrine.llm.token_counts import token_counts
from vitrine.llm.toxicity import fitted, scored
from vitrine.llm.url_filters import Rule, judged_urls
from vitrine.session import show_package_to_workers, stored

URL_RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    show_package_to_workers(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _hex(text: F.Column) -> F.Column:
    return F.sha2(text.cast("binary"), 256)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 16 shards of equal row counts, with each text's size and checksum."""
    rows = shuffled_shards(spark, f"{folder.rstrip('/')}/documents.parquet", shards=16)
    text = F.coalesce("text", F.lit(""))
    return rows.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded by the SentencePiece BPE model and decoded again, as counts and digests."""
    pieces = encoded(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return pieces.select(
        "doc_id", F.size("pieces").cast("long").alias("n_tokens"),
        _hex(F.array_join(F.col("pieces").cast("array<string>"), ",")).alias("ids_sha256"),
        _hex(F.col("decoded")).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE token counts of all documents, with a mark on those over 1024 tokens."""
    return token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), limit=1024)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL allowed or blocked by the listed rules, or by what URLs under these rules have in common."""
    return judged_urls(_table(spark, folder, "pages"), URL_RULES)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edit of each, whose second half comes from the next document."""
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    entry = F.struct("text", fingerprint(F.col("text")).alias("vector"))
    pairs = with_next(documents, "doc_id", entry, "entry", "next").drop("text")
    text, size = F.col("entry.text"), F.length("entry.text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), size - half), F.substring(F.col("next.text"), F.lit(1), half))
    pairs = pairs.withColumn("edited", edited).withColumn("edited_vector", fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id", size.cast("long").alias("n_chars"), _hex(F.col("edited")).alias("edited_sha256"),
        written(F.col("entry.vector")).alias("fingerprint"), written(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(F.col("entry.vector"), F.col("edited_vector")).alias("near_edited"),
        likeness(F.col("entry.vector"), F.col("next.vector")).alias("near_next"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents by kind and place, with the number that look live."""
    found = secrets(_table(spark, folder, "documents"), owner="source", repository="doc_id")
    names = F.lit([k.name for k in KINDS])
    base = F.filter("found", lambda m: m["kind"] < len(BASE_KINDS))

    def places(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", names[m["kind"]], m["start"], m["end"])), ",")

    def count(kind: int) -> F.Column:
        return F.size(F.filter("found", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind].name}")

    return found.select(
        "doc_id", *map(count, range(len(BASE_KINDS))), _hex(places(base)).alias("base_sha256"), places(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda m: m["live"])).cast("long").alias("n_live"),
    )


def _remainder(column: str, divisor: int) -> F.Column:
    """A fixed fold of a row: the checksum of its id, written as text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, by a model that never saw the labels of the held-out quarter."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fitted(documents, labels.where(_remainder("doc_id", 4) != 2))
    return scored(documents, model).select(
        "doc_id", F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic_sentences",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item where the document contains the item or a near copy of it."""
    return leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_copies(_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language model scores of all documents, learned from nine tenths of them."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(_remainder("doc_id", 10) == 0, F.lit(False))
    found = likelihoods(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines of 20 characters or more that three documents or more repeat, as digests."""
    kept = without_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _hex(F.col("text")).alias("kept_sha256"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of five positives of every fiftieth vector.

    One label in seven is moved on first, so that the most similar rows of other labels are like wrongly labelled data.
    Components are compared in steps of 1/256.
    """
    vectors = _table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    # A component that isn't finite must stay so, and floor would give it a whole number.
    steps = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 256).cast("double")).otherwise(x),
    )
    vectors = vectors.withColumn("label", moved).withColumn("embedding", steps)
    found = hard_negatives(vectors, F.col("vec_id") % 50 == 0)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by a stored index of all documents."""
    index = stored(lexical_index(_table(spark, folder, "documents")), "lexical_index")
    return ranked(index, _table(spark, folder, "benchmark"))
