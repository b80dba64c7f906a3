"""Earlier prices, open orders, return times and user sessions against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.plans.histories import price_before_sale, seller_backlog, time_to_next_order
from vitrine.streaming.sessions import keep_sessions, read_sessions

START = dt.datetime(2019, 1, 1)
ITEM = "id_pedido string, id_item_pedido int, id_produto string, id_vendedor string, preco decimal(10,2)"
ORDER = (
    "id_pedido string, id_cliente string, status_pedido string, data_hora_compra timestamp_ntz, data_hora_envio timestamp_ntz,"
    "data_hora_entrega timestamp_ntz"
)


def shop(seed):
    """Invented orders within a few months, many at the same hour, and their items."""
    draw = random.Random(seed)

    def time(days):
        return START + dt.timedelta(hours=draw.randint(0, 24 * days))

    status = ["ENTREGUE", None, "CANCELADO", "INDISPONÍVEL"]
    orders = [
        (f"o{k}", f"c{draw.randint(0, 40)}", draw.choice(status), time(80), draw.choice([None, time(90)]), draw.choice([None, time(120)]))
        for k in range(250)
    ]
    items = [
        (f"o{draw.randint(0, 260)}", k, draw.choice(["p1", "p1", "p2", "p3", None]), draw.choice(["s1", "s1", "s2", None]),
         draw.choice([None, Decimal(draw.randint(1, 9))]))
        for k in range(500)
    ]
    return orders, items


def test_price_before_sale_equals_a_search_through_all_sales(spark):
    orders, items = shop(1)
    bought = {o[0]: o[3] for o in orders}
    sales = [(o, n, p, price, bought[o]) for o, n, p, _, price in items if o in bought]
    expected = set()
    for order, n, product, price, at in sales:
        before = [(t, other) for _, _, p, other, t in sales if p == product and p and other is not None and t < at]
        last, cost = max(before, default=(None, None))
        change = price - cost if price is not None and cost is not None else None
        expected.add((order, n, product, price, at, last, cost, change))
    got = price_before_sale(spark.createDataFrame(items, ITEM), spark.createDataFrame(orders, ORDER))
    assert got.schema["price_change"].dataType.simpleString() == "decimal(11,2)"
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(sales) and set(rows) == expected


def test_seller_backlog_equals_a_count_over_pairs_of_orders(spark):
    orders, items = shop(2)
    running = {o[0]: (o[3], o[4] or o[5]) for o in orders if o[2] not in ("CANCELADO", "INDISPONÍVEL")}
    sold = {(seller, order) for order, _, _, seller, _ in items if seller and order in running}
    expected = set()
    for seller, order in sold:
        at = running[order][0]
        others = [running[o] for s, o in sold if s == seller and o != order]
        expected.add((seller, order, at, sum(b < at and (c is None or c > at) for b, c in others)))
    got = seller_backlog(spark.createDataFrame(items + items[:50], ITEM), spark.createDataFrame(orders, ORDER)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_time_to_next_order_counts_open_cases(spark):
    orders, _ = shop(3)
    people = [(f"c{k}", None if k == 7 else f"u{k // 2}", [None, "SUL"][k % 2]) for k in range(38)]
    until = START + dt.timedelta(days=60)
    known = {c: (person, region) for c, person, region in people if person}
    cases, lasted = defaultdict(list), defaultdict(list)
    for order in orders:
        if order[3] < until and order[1] in known:
            cases[known[order[1]][0]].append((order[3], order[0], known[order[1]][1]))
    for own in (sorted(v, key=lambda case: case[:2]) for v in cases.values()):
        for case, after in zip(own, own[1:] + [None], strict=True):
            lasted[case[2]].append((((after[0] if after else until).date() - case[0].date()).days, after is not None))
    expected = {}
    for region, durations in lasted.items():
        stays = 1.0
        for days in sorted({d for d, closed in durations if closed}):
            at_risk, returned = sum(d >= days for d, _ in durations), sum(d == days and closed for d, closed in durations)
            stays *= 1 - returned / at_risk
            expected[region, days] = (at_risk, returned, 1 - stays)
    customers = spark.createDataFrame(people, "id_cliente string, id_unico_cliente string, regiao_cliente string")
    got = {(r.regiao_cliente, r.days): r[2:] for r in time_to_next_order(spark.createDataFrame(orders, ORDER), customers, until).collect()}
    assert got.keys() == expected.keys()
    for key, (at_risk, returned, share) in expected.items():
        assert got[key][:2] == (at_risk, returned) and abs(got[key][2] - share) < 1e-9


def plain_sessions(events):
    by_user = defaultdict(list)
    for _, ts, user, kind, _, _ in set(events):
        if ts and user is not None:
            by_user[user].append((ts, kind == "purchase"))
    found = set()
    for user, own in by_user.items():
        visit = []
        for ts, bought in sorted(own):
            if visit and ts - visit[-1][0] > dt.timedelta(minutes=30):
                found.add((user, visit[0][0], visit[-1][0], len(visit), sum(b for _, b in visit)))
                visit = []
            visit.append((ts, bought))
        found.add((user, visit[0][0], visit[-1][0], len(visit), sum(b for _, b in visit)))
    return found


def test_sessions_survive_any_arrival_and_a_restart(spark, scratch):
    draw = random.Random(4)
    minute = dt.timedelta(minutes=1)
    # Invented events: gaps of exactly 30 minutes, repeated rows, one id with two values, missing users and times.
    events = [
        (k, START + 10 * minute * draw.randint(0, 900), draw.choice([1, 1, 2, 3, None]), draw.choice(["purchase", "view", None]), 1.0, "{}")
        for k in range(600)
    ]
    events += events[:40] + [(5, events[5][1], events[5][2], "view", 2.0, "{}"), (900, None, 1, "view", 1.0, "{}")]
    draw.shuffle(events)
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    for part in range(2):
        for k in range(part * 4, part * 4 + 4):
            spark.createDataFrame(events[k::8], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
        week = 7 * 86_400
        keep_sessions(spark, f"{scratch}/events", f"{scratch}/table", f"{scratch}/checkpoint", week, max_files_per_trigger=2)
    got = read_sessions(spark, f"{scratch}/table").collect()
    assert {tuple(r) for r in got} == plain_sessions(events) and len(got) == len(plain_sessions(events))


def test_finished_sessions_leave_the_open_ones(spark, scratch):
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    for day in range(3):
        event = (day, START + dt.timedelta(days=day), 1, "view", 1.0, None)
        spark.createDataFrame([event], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
        keep_sessions(spark, f"{scratch}/events", f"{scratch}/table", f"{scratch}/checkpoint", 3600)
    last = spark.read.parquet(f"{scratch}/table/runs/*/open").agg(F.count("*"), F.max("session_start")).first()
    assert last == (3, START + dt.timedelta(days=2))  # each batch left one open session, the newest
    assert read_sessions(spark, f"{scratch}/table").count() == 3
