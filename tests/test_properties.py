"""Properties of the jobs over generated rows, checked against brute force."""

import random
from collections import Counter

from helpers import customer, item, order, payment, product, raw, review
from vitrine.operators import quality
from vitrine.plans import bronze_quality as bq
from vitrine.plans import silver


def random_reviews(seed, n=200):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        rid = f"r{rng.randint(0, 30)}"
        created = rng.choice([None, "2018-01-01", "2018-01-02", "2018-01-03"])
        answered = rng.choice(["2018-01-05 00:00:00", "2018-01-04 00:00:00"])
        rows.append(review(rid, oid=rng.choice(["o1", "o2", None]), score=rng.choice([1, 5, None]),
                           title=rng.choice([None, "a", "b"]), message=rng.choice([None, "", "x"]),
                           created=created, answered=answered))
    return rows


def brute_first(rows):
    """The kept review per id by sorting in Python: NULLs last, ascending."""
    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in (r[5], r[6], r[1], r[2], r[3], r[4]))
    best = {}
    for r in rows:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return best


def test_review_dedup_matches_brute_force_and_ignores_order(spark):
    for seed in range(3):
        rows = random_reviews(seed)
        want = brute_first(rows)
        for shuffled in (rows, rows[::-1]):
            got = {r.id_avaliacao: r for r in silver.clean_reviews(raw(spark, order_reviews=shuffled)["order_reviews"]).collect()}
            assert set(got) == set(want)
            for rid, r in want.items():
                g = got[rid]
                assert (g.id_pedido, g.nota, g.data_envio_formulario) == (r[1], r[2], r[5])
                assert g.titulo == (r[3] if r[3] is not None else "N/SA")
                assert g.comentario == (r[4] if r[4] is not None else "N/SA")
            scores = {r.id_avaliacao: (r.id_pedido, r.nota) for r in
                      silver.review_scores(raw(spark, order_reviews=shuffled)["order_reviews"]).collect()}
            assert scores == {k: (v[1], v[2]) for k, v in want.items()}


def test_row_preserving_cleaners(spark):
    t = raw(
        spark,
        customers=[customer("c1"), customer("c1"), customer(" c2 ", zip_code=None)],
        sellers=[("s1", "1", None, None), ("s1", "1", None, None)],
        products=[product("p1"), product("p1", category=None)],
        customer_orders=[order("o1"), order("o1", status=None)],
        order_payments=[payment("o1"), payment("o1")],
        order_items=[item("o1"), item("o1")],
    )
    for name in ("customers", "sellers", "products", "customer_orders", "order_payments", "order_items"):
        assert silver.CLEANERS[name](t[name]).count() == t[name].count()


def test_duplicate_rows_spreads_long_runs_of_copies(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPIES_PER_PIECE", 3)
    rows = [review("hot", "o1")] * 11 + [review("hot", "o2")] * 2 + [review("a", "o1")] * 2 + [review("solo")] \
        + [review(None)] * 4
    got = [tuple(r) for r in bq.duplicate_review_rows(raw(spark, order_reviews=rows)).collect()]
    want = [r for r in rows if r[0] in ("hot", "a")]
    assert Counter(got) == Counter(want)
    assert [r[0] for r in got] == sorted(r[0] for r in want)
    unsorted = quality.duplicate_rows(raw(spark, order_reviews=rows)["order_reviews"], "review_id", sort=False)
    assert Counter(tuple(r) for r in unsorted.collect()) == Counter(want)
