"""Hard negatives, repeated lines and lexical search against plain versions, on small invented rows with odd ones."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from vitrine.llm import hard_negatives as mining
from vitrine.llm.lexical_search import lexical_index, ranked
from vitrine.llm.repeated_lines import line_bitmaps, without_repeated_lines

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_negatives(rows, is_anchor, positives=5, negatives=3):
    found = set()
    rows = sorted(rows)
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, own) for i, own, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:negatives]
            found |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return found


def test_hard_negatives_equal_full_scoring(spark, monkeypatch):
    monkeypatch.setattr(mining, "TREE_ROWS", 64)  # several trees, although there are few rows
    monkeypatch.setattr(mining, "BOX_ROWS", 8)
    draw = random.Random(3)
    same = [3.0, 1.0, 2.0]
    rows = [(i, i % 3, same if i % 3 == i % 5 else [float(draw.randint(-9, 9)) for _ in same]) for i in range(400)]
    odd = [(1000, None, same), (1050, 1, None), (1100, 1, [1.0, None, 2.0]), (1150, 1, [float("nan"), 1.0, 1.0]), (None, 1, same),
           (1200, 2, [float("inf"), 1.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("tree", F.lit("own"))
    found = mining.hard_negatives(table, F.col("vec_id") % 50 == 0)
    got = [(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in found.collect()]
    assert len(got) == len(set(got)) > 50
    assert set(got) == plain_negatives(rows, lambda i: i % 50 == 0)


def test_hard_negatives_of_nothing(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mining.hard_negatives(table, F.lit(True)).count() == 0


def test_hard_negatives_send_no_anchors_to_the_driver(spark):
    table = spark.range(200).select(F.col("id").alias("vec_id"), (F.col("id") % 3).alias("label"), F.array("id", F.lit(1)).alias("embedding"))
    text = mining.hard_negatives(table, F.col("vec_id") % 50 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in text and "Broadcast" not in text


def plain_lines(rows):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)

    def stays(i, line):
        return len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == i

    return {(i, text): "\n".join(line for line in (text or "").split("\n") if stays(i, line)) for i, text in rows}


def test_repeated_lines_equal_a_plain_version(spark):
    # The lines are made up for the test: a very frequent one, accents, U+0000 and white space at the ends.
    lines = ["All rights reserved here", "  ALL rights reserved here\t", "é" * 19, "é" * 20, "x" * 20 + "\0", "x" * 20, "", "\v ", "short",
             "a line of twenty-odd characters", "a line of twenty-odd characters "]
    draw = random.Random(5)
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(0, 12)) + lines[:i % 2])) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "\n"), (403, "\n".join(["x" * 20] * 70_000)), (5, lines[0] + "\nanother text with the id 5")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("document", F.lit("own")).repartition(5)
    expected = plain_lines(rows)
    got = without_repeated_lines(table).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted((i, expected[i, text]) for i, text in rows)
    counts = {r.doc_id: (r.n_lines, r.n_dropped) for r in got}
    assert counts[400] == counts[401] == (1, 0)
    assert counts[403] == (70_000, 0)


def test_a_line_with_many_holders_is_spread_over_tasks(spark):
    table = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("the same line in every document").alias("text"))
    maps = line_bitmaps(table)
    assert maps.count() == 19_999
    assert maps.where("document = 19999").count() == 0


def plain_search(documents, items, top=10):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    texts = {i: Counter(terms(text)) for i, text in documents if terms(text)}
    n_documents, total = len(texts), sum(sum(t.values()) for t in texts.values())
    found = set()
    for item, query in items:
        scores = []
        for i, times in texts.items():
            m, score = 10 + 90 * sum(times.values()) * n_documents // total, 0
            for term in set(terms(query)):
                df = sum(term in t for t in texts.values())
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * times[term] // (1000 * times[term] + 8 * m))
            scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1)}
    return found


def test_lexical_search_equals_full_scoring(spark):
    draw = random.Random(7)
    words = [f"w{k}" for k in range(200)] + ["É", "日本", "Word", "word,", "a-b"]
    weights = [1 / (k + 1) for k in range(len(words))]
    documents = [(i, " ".join(draw.choices(words, weights, k=draw.choice([1, 5, 40, 300])))) for i in range(500)]
    documents += [(500, None), (501, ""), (502, "--"), (503, documents[3][1]), (504, "w7 " * 30_000)]
    items = [(k, " ".join(draw.choices(words, k=draw.randint(1, 15)))) for k in range(20)] + [(20, None), (21, "unheard of"), (None, "w7 日本")]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("block", F.lit("own"))
    index = lexical_index(table.where("doc_id < 250")).unionByName(lexical_index(table.where("doc_id >= 250")))
    got = ranked(index, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in got} == plain_search(documents, items)
    assert len(got) > 150


def test_lexical_search_without_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert ranked(lexical_index(nothing), spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
