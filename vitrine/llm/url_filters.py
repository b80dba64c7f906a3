"""Filtering URLs by listed rules and by what those rules have in common.

A short list of rules settles some URLs. Their verdicts are labels: Spark's FP-growth finds combinations of URL parts
that go with one verdict nearly always, and these association rules judge the URLs that the list doesn't cover.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the URL's path starts with the rule's, as in ``example.com/de/``."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

MIN_SUPPORT = 0.01  # of the labelled URLs
MIN_CONFIDENCE = 0.9


def judged_urls(pages: DataFrame, rules: list[Rule], url: str = "url", id_column: str = "page_id") -> DataFrame:
    """``id, host, path, rule, verdict, confidence`` per row.

    ``rule`` is the longest listed rule that fits, else null. Without one, the verdict is that of the most confident
    association rule whose parts the URL has (of equals, the one with more support, then block), with its
    ``confidence``, and ``allow`` if there is none. A null URL or one without ``://`` has an empty host and path.
    Repeated rows are judged each. If no URL is labelled, nothing is learned. Other columns aren't read.
    """
    host, path = F.regexp_extract(url, PARTS, 1), F.regexp_extract(url, PARTS, 2)
    split = pages.select(
        F.col(id_column), F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
    )
    rule = listed = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.place)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, listed = F.when(fits, r.place).otherwise(rule), F.when(fits, r.verdict).otherwise(listed)
    split = split.withColumns({"rule": rule, "_listed": listed, "_parts": url_parts(F.col("host"), F.col("path"))})
    index, names = rule_index(split.where(F.col("_listed").isNotNull()))
    named = F.array_distinct(F.filter(F.transform("_parts", lambda x: names[x]), lambda x: x.isNotNull()))
    best = F.array_max(_matching(named, index))
    return split.withColumn("_best", F.when(F.col("_listed").isNull(), best)).select(
        id_column, "host", "path", "rule",
        F.coalesce("_listed", "_best.verdict", F.lit("allow")).alias("verdict"), F.col("_best.confidence"),
    )


def url_parts(host: Column, path: Column) -> Column:
    """The labels of the host, told apart from the segments of the path."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.endswith(":")))


def part_groups(labelled: DataFrame) -> DataFrame:
    """``parts, verdict, confidence, support`` from ``_parts, _listed``: frequent parts that always occur together.

    ``verdict`` is the more frequent one of the URLs that have the parts.
    """
    row = F.xxhash64(F.monotonically_increasing_id())
    urls = labelled.select("_parts", "_listed", (row % (1 << 30)).alias("_a"), (F.xxhash64(row) % (1 << 30)).alias("_b"))
    counted = urls.select(F.explode("_parts").alias("part"), "_listed", "_a", "_b").groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_listed") == "block").alias("blocked"),
        F.sum("_a").alias("_a"), F.sum("_b").alias("_b"),
    )
    total = labelled.select(F.count(F.lit(1))).scalar()
    # The same number of URLs with the same sums of hashes are the same URLs.
    together = counted.where(F.col("n") >= MIN_SUPPORT * total).groupBy("n", "blocked", "_a", "_b").agg(
        F.array_sort(F.collect_list("part")).alias("parts")
    )
    blocks = 2 * F.col("blocked") >= F.col("n")
    return together.select(
        "parts", F.when(blocks, "block").otherwise("allow").alias("verdict"),
        (F.when(blocks, F.col("blocked")).otherwise(F.col("n") - F.col("blocked")) / F.col("n")).alias("confidence"),
        (F.col("n") / total).alias("support"),
    )


def mined_rules(labelled: DataFrame, undecided: Column) -> DataFrame:
    """``parts, verdict, confidence, support`` from ``_parts, _listed``: the ``undecided`` parts that tell a verdict."""
    known = F.array_intersect("_parts", undecided)
    baskets = labelled.select(F.concat(known, F.array(F.concat(F.lit("="), "_listed"))).alias("items"))
    found = FPGrowth(minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(baskets).associationRules
    verdict = F.col("consequent")[0]
    return found.where(verdict.startswith("=") & ~F.exists("antecedent", lambda x: x.startswith("="))).select(
        F.col("antecedent").alias("parts"), F.substring(verdict, 2, 100).alias("verdict"), "confidence", "support"
    )


def rule_index(labelled: DataFrame) -> tuple[Column, Column]:
    """The mined rules as an inverted index, and the map from parts to the names under which rules list them.

    The index maps one part of each rule to the rules listed there. Frequent parts that always occur together go by the
    name of the first of them, since every combination of them would make the same rule. A part whose URLs all have one
    verdict is a rule by itself and isn't combined with others, as that can't make it surer. So long paths that many URLs
    share don't multiply the combinations. Of rules with the same verdict, those that only add parts to another one
    without being more confident are left out. A part needs MIN_SUPPORT of the labelled URLs, so there are at most
    1 / MIN_SUPPORT times as many as a URL has on average.
    """
    if labelled.isEmpty():
        return F.lit(None).cast(_INDEX_TYPE), F.lit(None).cast("map<string,string>")
    groups = part_groups(labelled).collect()
    names = {part: g["parts"][0] for g in groups for part in g["parts"]}
    rules = [g.asDict() | {"parts": g["parts"][:1]} for g in groups if g["confidence"] == 1]
    undecided = [g["parts"][0] for g in groups if g["confidence"] < 1]
    if undecided:
        listed = F.from_json(F.lit(json.dumps(undecided)), "array<string>")
        rules += [r.asDict() for r in mined_rules(labelled, listed).collect()]
    rules.sort(key=lambda r: (len(r["parts"]), sorted(r["parts"])))
    kept: list[dict] = []
    for r in rules:
        if not any(
            k["verdict"] == r["verdict"] and k["confidence"] >= r["confidence"] and set(k["parts"]) <= set(r["parts"])
            for k in kept
        ):
            kept.append(r)
    by_part: dict[str, list[dict]] = {}
    for r in kept:
        by_part.setdefault(min(r["parts"]), []).append(r)
    return F.from_json(F.lit(json.dumps(by_part)), _INDEX_TYPE), F.from_json(F.lit(json.dumps(names)), "map<string,string>")


_RULES_TYPE = "array<struct<confidence:double,support:double,verdict:string,parts:array<string>>>"
_INDEX_TYPE = f"map<string,{_RULES_TYPE}>"


def _matching(parts: Column, index: Column) -> Column:
    """The rules whose parts are all there."""
    listed = F.flatten(F.transform(parts, lambda x: F.coalesce(index[x], F.array().cast(_RULES_TYPE))))
    return F.filter(listed, lambda r: F.size(F.array_except(r["parts"], parts)) == 0)
