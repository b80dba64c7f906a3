"""Small raw tables built in tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vitrine.sources.schemas import RAW_SCHEMAS

D = Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def raw(spark, **tables):
    """Raw tables from lists of tuples; tables not given are empty."""
    return {
        name: spark.createDataFrame(tables.get(name, []), RAW_SCHEMAS[name])
        for name in RAW_SCHEMAS
    }


def customer(cid, zip_code="01001", city="sao paulo", state="SP", unique=None):
    return (cid, unique or "u" + cid, zip_code, city, state)


def order(oid, cid="c1", status="delivered", purchase="2018-01-01 10:00:00", approved=None, carrier=None,
          delivered=None, promised="2018-01-20"):
    return (oid, cid, status, ts(purchase), approved and ts(approved), carrier and ts(carrier),
            delivered and ts(delivered), day(promised))


def item(oid, n=1, pid="p1", sid="s1", price="10.00", freight="1.00"):
    return (oid, n, pid, sid, ts("2018-01-05 00:00:00"), price and D(price), freight and D(freight))


def payment(oid, seq=1, kind="credit_card", installments=1, value="11.00"):
    return (oid, seq, kind, installments, value and D(value))


def review(rid, oid="o1", score=5, title=None, message=None, created="2018-01-10", answered="2018-01-11 00:00:00"):
    return (rid, oid, score, title, message, created and day(created), ts(answered))


def product(pid, category="utilidades", name_len=10, desc_len=100, photos=1, weight=100, length=10, height=10,
            width=10):
    return (pid, category, name_len, desc_len, photos, weight, length, height, width)
