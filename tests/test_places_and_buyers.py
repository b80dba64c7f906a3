"""The sellers nearest to each place, and how many people bought in any range of days."""

from __future__ import annotations

import datetime as dt
import math
import random

from oracle import diff
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import buyers, places

GEOLOCATION = "prefixo_cep string, latitude double, longitude double"
SELLERS = "id_vendedor string, prefixo_cep_vendedor string"


def distance(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in point] for point in (a, b)]
    return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_nearest_sellers_equal_full_comparison(spark):
    r = random.Random(4)
    towns = [(-23.5, -46.6, 0.05), (-3.1, -60.0, 0.3), (0.0, 180.0, 0.1), (0.0, -180.0, 0.1), (89.9, 10.0, 0.1), (40.0, 3.0, 20.0)]
    points = {}
    for k in range(240):
        latitude, longitude, spread = towns[min(r.randrange(12), 5) if k % 2 else 0]
        points[f"{k:05}"] = latitude + r.uniform(-spread, spread), longitude + r.uniform(-spread, spread)
    sellers = [(f"s{k}", f"{r.randrange(260):05}") for k in range(90)] + [(f"t{k}", "00002") for k in range(9)] + [("none", None)]
    table = spark.createDataFrame([(p, *at) for p, at in points.items()] + [("x", None, 1.0), ("y", 1.0, None)], GEOLOCATION)
    for count, k in ((100, 5), (100, 1), (3, 5), (0, 5)):
        offered = spark.createDataFrame(sellers[:count], SELLERS)
        got = {(g.prefixo_cep, g.position): (g.id_vendedor, g.distance_km) for g in places.nearest_sellers(table, offered, k).collect()}
        expected = {}
        for prefix, at in points.items():
            best = sorted((round(distance(at, points[p]), 7), s) for s, p in sellers[:count] if p in points)[:k]
            expected |= {(prefix, n): found for n, found in enumerate(best, 1)}
        assert got.keys() == expected.keys()
        assert all(abs(got[key][1] - expected[key][0]) < 1e-5 and got[key][0] == expected[key][1] for key in got)


def test_nearest_sellers_match_reference_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        path = f"{data_dir}/{folder}"
        assert diff(jobs.nearest_sellers(spark, path), places.NEAREST_SELLERS_SQL, path) is None


def test_buyers_of_any_range_come_from_summaries_of_all_arrivals(spark, scratch):
    r = random.Random(6)
    begin = dt.datetime(2019, 12, 20)
    people = [(f"c{k}", f"u{r.randrange(700)}" if k % 50 else None) for k in range(1500)]
    bought = [(f"o{k}", f"c{k}" if k % 70 else None, begin + dt.timedelta(hours=r.randrange(24 * 90))) for k in range(1500)]
    customers = spark.createDataFrame(people, "id_cliente string, id_unico_cliente string")
    orders = spark.createDataFrame(bought, "id_pedido string, id_cliente string, data_hora_compra timestamp_ntz")
    root = f"{scratch}/buyers"
    late = F.col("id_pedido").endswith("7")
    for arrival, part in (("one", orders.where(~late)), ("late", orders.where(late)), ("late", orders.where(late))):
        buyers.add_orders(spark, root, arrival, part, customers)
    found = buyers.distinct_buyers(buyers.read_daily_buyers(spark, root), (1, 2, 7, 30, 365)).collect()
    person = dict(people)
    known = [(at.date(), person[c]) for _, c, at in bought if person.get(c)]
    assert {g.last_day for g in found} == {day for day, _ in known} and len(found) == 5 * len({day for day, _ in known})
    for g in found:
        within = [p for day, p in known if 0 <= (g.last_day - day).days < g.days]
        assert g.orders == len(within)
        assert abs(g.buyers - len(set(within))) <= max(2, 0.05 * len(set(within)))


def test_no_orders_give_no_ranges(spark, data_dir):
    orders, customers = jobs.clean_orders(spark, f"{data_dir}/odd"), jobs.clean_customers(spark, f"{data_dir}/odd")
    assert buyers.distinct_buyers(buyers.daily_buyers(orders.where("false"), customers)).count() == 0
