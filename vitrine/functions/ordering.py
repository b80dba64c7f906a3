"""Sort keys that Spark can compare as one value.

``min(struct(...))`` picks the first row of a group by a multi-column order
with a partial (map-side) aggregate, so a hot key is reduced before the
shuffle instead of being sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(cols: Iterable[Column | str], payload: Iterable[Column | str] = ()) -> Column:
    """A struct ordering rows by ``cols`` ascending with NULLs last.

    Each column contributes ``(is_null, value)`` so a NULL sorts after every
    value. Strings compare by UTF-8 bytes, which is Unicode code point order.
    ``payload`` columns ride along after the key under their own names.
    """
    fields = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        fields.append(c.isNull().alias(f"_k{i}_null"))
        fields.append(c.alias(f"_k{i}"))
    for p in payload:
        fields.append(F.col(p) if isinstance(p, str) else p)
    return F.struct(*fields)
