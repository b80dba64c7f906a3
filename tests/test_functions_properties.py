"""Column helpers against plain-Python definitions, on generated input."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.functions import exact_percent, strip_spaces

FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_percent(part, whole):
    """100 * part / whole to 50 significant digits, then rounded half up.

    With denominators below 10**13 no quotient lies within 10**-40 of a
    rounding boundary without sitting on it, so 50 digits decide exactly.
    """
    if part is None or whole in (None, 0):
        return None
    with localcontext() as ctx:
        ctx.prec = 50
        return (Decimal(100 * part) / Decimal(whole)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


pairs = st.lists(
    st.integers(min_value=0, max_value=10**12).flatmap(
        lambda whole: st.tuples(st.integers(min_value=0, max_value=whole), st.just(whole))
    ),
    min_size=1,
    max_size=100,
)


@FAST
@given(pairs)
def test_exact_percent_matches_rational_rounding(spark, rows):
    df = spark.createDataFrame(rows + [(None, 5), (3, 0)], "part long, whole long")
    got = [r.p for r in df.select(exact_percent("part", "whole").alias("p")).collect()]
    want = [python_percent(p, w) for p, w in rows] + [None, None]
    assert got == want


texts = st.lists(
    st.one_of(st.none(), st.text(alphabet=st.sampled_from(" \t abçÃ\n"), max_size=8)),
    min_size=1,
    max_size=60,
)


@FAST
@given(texts)
def test_strip_spaces_removes_only_u0020(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(strip_spaces("s").alias("t")).collect()]
    assert got == [None if v is None else v.strip(" ") for v in values]


geo_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from([1, 2, None]),
        st.sampled_from([1, None]),
        st.sampled_from(["X", "Y", "É", None]),
        st.sampled_from(["SP", None]),
    ),
    min_size=1,
    max_size=80,
)


def brute_most_frequent(rows):
    """Per key, the most common row; ties to the smallest values, NULLs last."""
    from collections import Counter

    def order(value):
        return (value is None, value if value is not None else 0)

    best = {}
    for row, n in Counter(rows).items():
        rank = (-n, *[order(v) for v in row[1:]])
        if row[0] not in best or rank < best[row[0]][0]:
            best[row[0]] = (rank, row)
    return sorted((r for _, r in best.values()), key=lambda r: [order(v) for v in r])


@FAST
@given(geo_rows)
def test_most_frequent_matches_brute_force(spark, rows):
    from vitrine.operators.cleaning import most_frequent

    df = spark.createDataFrame(rows, "k string, lat int, lng int, city string, state string")
    got = [tuple(r) for r in most_frequent(df, "k", ["lat", "lng", "city", "state"]).collect()]
    assert sorted(got, key=lambda r: [(v is None, v if v is not None else 0) for v in r]) == brute_most_frequent(rows)
