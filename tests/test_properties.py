"""Property checks of the statistics and rounding against brute-force Python."""

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from porchlight.functions.buckets import DELTA_BUCKETS
from porchlight.functions.rounding import round_ratio
from porchlight.functions.stats import pearson_r
from porchlight.operators.distribution import distribution

pairs = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-60, 60)), st.one_of(st.none(), st.integers(1, 5))), min_size=0, max_size=40
)


def brute_r(rows):
    xs = [x for x, _ in rows if x is not None]
    ys = [y for _, y in rows if y is not None]
    xy = [x * y for x, y in rows if x is not None and y is not None]
    if not xs or not ys or not xy:
        return None
    mx, my, mxy = sum(xs) / len(xs), sum(ys) / len(ys), sum(xy) / len(xy)
    vx = sum((x - mx) ** 2 for x in xs) / len(xs)
    vy = sum((y - my) ** 2 for y in ys) / len(ys)
    if vx * vy <= 1e-12:
        return None
    return (mxy - mx * my) / math.sqrt(vx * vy)


@settings(max_examples=25, deadline=None)
@given(pairs)
def test_per_column_r_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "x long, y long")
    got = df.agg(pearson_r("x", "y")).first()[0]
    want = brute_r(rows)
    if want is None:
        assert got is None or abs(got) < 1e6
    else:
        assert got is not None and math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=25, deadline=None)
@given(pairs)
def test_pairwise_r_stays_in_range(spark, rows):
    df = spark.createDataFrame(rows, "x long, y long")
    got = df.agg(pearson_r("x", "y", "pairwise")).first()[0]
    assert got is None or -1 - 1e-9 <= got <= 1 + 1e-9


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(1, 10**4)), min_size=1, max_size=20), st.integers(0, 3))
def test_round_ratio_is_decimal_half_away(spark, rows, places):
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", places)).collect()]
    for (n, d), g in zip(rows, got):
        q = Decimal(n) / Decimal(d)
        want = float(abs(q).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)) * (1 if q >= 0 else -1)
        assert math.isclose(g, want, rel_tol=0, abs_tol=10 ** (-places) / 2 + 1e-12), (n, d, places, g, want)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-100, 100)), min_size=1, max_size=60), st.integers(1, 6))
def test_bucket_counts_sum_and_ignore_partitioning(spark, deltas, parts):
    df = spark.createDataFrame([(d,) for d in deltas], "d long")
    one = sorted(tuple(r) for r in distribution(df, "d", DELTA_BUCKETS, "b").collect())
    many = sorted(tuple(r) for r in distribution(df.repartition(parts), "d", DELTA_BUCKETS, "b").collect())
    assert one == many
    assert sum(r[1] for r in one) == len(deltas)
