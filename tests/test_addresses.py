"""The history of people's addresses, whatever the sequence in which orders arrive."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from oracle import diff
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import addresses


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_reference_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    assert diff(jobs.customer_address_history(spark, path), addresses.CUSTOMER_ADDRESS_HISTORY_SQL, path) is None


def test_any_arrivals_give_the_same_periods(spark, scratch, monkeypatch):
    r = random.Random(2)
    start = dt.datetime(2019, 1, 1)
    customers = [(f"c{k}", r.choice(["u1", "u1", "u2", "u3", None]), r.choice(["01001", "02002", None])) for k in range(160)]
    orders = [(f"o{k}", f"c{k}" if k % 40 else None, start + dt.timedelta(days=r.randrange(100))) for k in range(160)]
    expected = set()
    person = {c: (u, p) for c, u, p in customers if u and p}
    for who in ("u1", "u2", "u3"):
        own = sorted((at, o, person[c][1]) for o, c, at in orders if person.get(c, (None,))[0] == who)
        moments = [(at, same[-1][2], len(same)) for at, same in ((at, list(g)) for at, g in groupby(own, lambda x: x[0]))]
        periods = [list(g) for _, g in groupby(moments, lambda m: m[1])]
        ends = [p[0][0] for p in periods[1:]] + [None]
        expected |= {(who, p[0][1], p[0][0], end, sum(m[2] for m in p)) for p, end in zip(periods, ends, strict=True)}
    people = spark.createDataFrame(customers, "id_cliente string, id_unico_cliente string, prefixo_cep_cliente string")
    bought = spark.createDataFrame(orders, "id_pedido string, id_cliente string, data_hora_compra timestamp_ntz")
    part = F.pmod(F.xxhash64("id_pedido"), F.lit(3))
    for most_parts, sequence in ((50, (2, 0, 2, 1)), (2, (0, 1, 2, 0))):
        monkeypatch.setattr(addresses, "MOST_PARTS", most_parts)
        root = f"{scratch}/history{most_parts}"
        for n in sequence:
            addresses.add_orders(spark, root, bought.where(part == n), people)
        got = [tuple(x) for x in addresses.read_history(spark, root).collect()]
        assert len(got) == len(expected) and set(got) == expected
