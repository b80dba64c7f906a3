"""Fingerprints of texts that add up: each paragraph is hashed to a wide vector, and a text has the sum of them.

The sums are taken modulo powers of two. Texts with the same paragraphs in any order have the same fingerprint, and one
that gains or loses a paragraph is brought up to date by adding or subtracting that paragraph's vector
(:func:`combined`), without reading the rest again.

The first lanes hold a hash of the whole paragraph, which tells whether two texts are equal. In the other lanes each
phrase of the paragraph is added to one cell. Half of the phrases share the first eight cells, a quarter the next
eight and so on, so texts of any length have cells that few phrases reach. Comparing them tells how alike two texts
are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE_LANES, WHOLE_BITS = 4, 32
LEVELS, CELLS, CELL_BITS = 8, 8, 16

# Up to four words of a sentence, counted from its start.
PHRASE = r"[^\s.!?]+(?:[ ,]+[^\s.!?]+){0,3}"

# The level of a phrase by seven bits of its hash: half of them on level 0, a quarter on level 1 and so on.
_LEVEL = [min(LEVELS - 1, (n & -n).bit_length() - 1 if n else LEVELS - 1) for n in range(128)]


def fingerprint(text: Column) -> Column:
    """The vector of a text as an array of longs; a null or empty text has zeros only."""
    paragraphs = F.transform(F.filter(F.split(text, "\n"), lambda p: p != ""), lambda p: F.xxhash64(p))
    phrases = F.transform(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)), lambda s: F.xxhash64(s))
    empty = F.array_repeat(F.lit(0).cast("long"), WHOLE_LANES + LEVELS * CELLS)
    return F.when(F.coalesce(text, F.lit("")) == "", empty).otherwise(
        F.concat(_once(paragraphs, _whole_lanes), _once(phrases, _cells))
    )


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed a single time, however often ``then`` uses it."""
    return F.transform(F.array(value), lambda v: then(v))[0]


def _whole_lanes(paragraphs: Column) -> Column:
    lanes = F.sequence(F.lit(0), F.lit(WHOLE_LANES - 1))
    return F.transform(lanes, lambda k: _sum(F.transform(paragraphs, lambda h: F.xxhash64(h, k)), WHOLE_BITS))


def _cells(phrases: Column) -> Column:
    """Cells by level; the hash gives level, cell and value from different bits."""
    def of_level(level: Column) -> Column:
        here = F.filter(phrases, lambda h: F.lit(_LEVEL)[_low(h, 7).cast("int")] == level)
        return _once(here, lambda found: F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda c: _cell(found, c)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), of_level))


def _cell(phrases: Column, cell: Column) -> Column:
    there = F.filter(phrases, lambda h: _low(F.shiftrightunsigned(h, 8), 3) == cell)
    return _sum(F.transform(there, lambda h: F.shiftrightunsigned(h, 16)), CELL_BITS)


def combined(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint after adding the paragraphs of ``right`` to ``left``, or with ``sign=-1`` after removing them."""
    sizes = F.lit([1 << WHOLE_BITS] * WHOLE_LANES + [1 << CELL_BITS] * LEVELS * CELLS)
    return F.zip_with(F.zip_with(left, right, lambda a, b: a + sign * b), sizes, lambda value, n: F.pmod(value, n))


def likeness(left: Column, right: Column) -> Column:
    """From 0 to 1: the share of used cells that are equal; 1 if all lanes are equal, as with two empty texts."""
    pairs = F.slice(F.arrays_zip(left.alias("a"), right.alias("b")), WHOLE_LANES + 1, LEVELS * CELLS)
    used = F.size(F.filter(pairs, lambda p: (p["a"] != 0) | (p["b"] != 0)))
    same = F.size(F.filter(pairs, lambda p: (p["a"] != 0) & (p["a"] == p["b"])))
    return F.when(left == right, F.lit(1.0)).when(used == 0, F.lit(0.0)).otherwise(same / used)


def written(vector: Column) -> Column:
    """The vector as lower-case hexadecimal digits."""
    digits = F.transform(
        vector, lambda v, k: F.lpad(F.hex(v), F.when(k < WHOLE_LANES, WHOLE_BITS // 4).otherwise(CELL_BITS // 4), F.lit("0"))
    )
    return F.lower(F.array_join(digits, ""))


def _low(value: Column, bits: int) -> Column:
    return value.bitwiseAND(F.lit((1 << bits) - 1).cast("long"))


def _sum(values: Column, bits: int) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, v: _low(a + _low(v, bits), bits))


def fingerprints(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``fingerprint``, which replaces a column of that name."""
    return documents.withColumn("fingerprint", fingerprint(F.col(text)))
