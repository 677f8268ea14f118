"""Edge cases on small rows built here: bucket bounds, NULL handling, rounding ties, thresholds."""

import pytest
from pyspark.sql import functions as F

from porchlight.functions.buckets import DELTA_BUCKETS, WAIT_BUCKETS
from porchlight.functions.rounding import round_ratio
from porchlight.functions.stats import pearson_r
from porchlight.operators.distribution import distribution, outcome_by_bucket
from porchlight.operators.percentiles import nearest_rank_percentiles
from porchlight.operators.ranking import descending_position, rank_within
from porchlight.operators.rolling import trailing_scorecard
from porchlight.operators.scorecard import hierarchy_scorecard, rollup_scorecard, scorecard
from porchlight.operators.variance import group_means, variance_of_means
from porchlight.plans.sellers import late_rate, underperformers
from tests.conftest import spark_rows


def test_delta_bucket_bounds(spark):
    deltas = [-29, -28, -22, -21, -15, -14, -8, -7, -1, 0, 1, 7, 8, 14, 15, 21, 22, 28, 29, None]
    df = spark.createDataFrame([(d,) for d in deltas], "d long")
    got = [r.order_count for r in distribution(df, "d", DELTA_BUCKETS, "b").collect()]
    assert got == [1, 2, 2, 2, 2, 1, 2, 2, 2, 2, 2]


def test_wait_buckets_and_shares(spark):
    df = spark.createDataFrame([(w,) for w in [-1, 7, 8, 14, 15, 30, 31, 60, 61, None]], "w long")
    got = spark_rows(distribution(df, "w", WAIT_BUCKETS, "b"))
    assert got == [(label, 2, 20.0) for _, label in WAIT_BUCKETS]


def test_empty_bucket_is_absent(spark):
    df = spark.createDataFrame([(0,), (0,)], "d long")
    assert spark_rows(distribution(df, "d", DELTA_BUCKETS, "b")) == [("06. on time", 2, 100.0)]


def test_pearson_per_column_and_pairwise(spark):
    df = spark.createDataFrame([(-1, 5), (1, 1), (None, 1)], "x long, y long")
    per, pair = df.agg(pearson_r("x", "y"), pearson_r("x", "y", "pairwise")).first()
    assert per == pytest.approx(-1.0606601717798212)
    assert pair == pytest.approx(-1.0)


@pytest.mark.parametrize("rows", [[(1, 5), (2, 5), (3, 5)], [(1, 2)], []])
def test_pearson_degenerate_is_null(spark, rows):
    df = spark.createDataFrame(rows, "x long, y long")
    assert df.agg(pearson_r("x", "y"), pearson_r("x", "y", "pairwise")).first() == (None, None)


def test_rounding_ties_away_from_zero(spark):
    df = spark.createDataFrame([(829, 200), (-829, 200), (1, 0), (None, 3), (2, 3)], "n long, d long")
    assert [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()] == [4.15, -4.15, None, None, 0.67]
    scores = spark.createDataFrame([(5,)] * 129 + [(4,)] * 71, "review_score int").withColumn("d", F.lit(-30))
    got = outcome_by_bucket(scores, "d", "review_score", DELTA_BUCKETS, "b").first()
    assert got.avg_review_score == 4.65
    s829 = spark.createDataFrame([(5,)] * 29 + [(4,)] * 171, "review_score int").withColumn("d", F.lit(0))
    assert outcome_by_bucket(s829, "d", "review_score", DELTA_BUCKETS, "b").first().avg_review_score == 4.15


def test_late_rate_counts_undelivered_as_not_late(spark):
    df = spark.createDataFrame([("s", 1), ("s", 0), ("s", -1), ("s", None)], "seller_id string, delivery_delta long")
    assert spark_rows(late_rate(df, ["seller_id"])) == [("s", 4, 25.0)]


def test_underperformer_volume_and_cutoff(spark):
    def lines(seller, late, total):
        return [(seller, 1)] * late + [(seller, -1)] * (total - late)

    rows = lines("a10", 10, 10) + lines("b11", 11, 11) + lines("c18", 18, 125) + lines("d17", 17, 125)
    rows += lines("e", 2, 12) + lines("f", 2, 12)
    df = spark.createDataFrame(rows, "seller_id string, delivery_delta long")
    got = spark_rows(underperformers(late_rate(df, ["seller_id"])))
    assert got == [("b11", 100.0), ("e", pytest.approx(16.6666666)), ("f", pytest.approx(16.6666666)), ("c18", 14.4)]


def test_fan_out_kept_in_seller_means(spark):
    rows = [("o1", 1), ("o1", 3), ("o2", 5)]
    reviews = spark.createDataFrame(rows, "order_id string, review_score int")
    lines = spark.createDataFrame([("o1", "s"), ("o1", "s"), ("o2", "s")], "order_id string, seller_id string")
    means = group_means(reviews.join(lines, "order_id"), ["seller_id"], {"m": "review_score"})
    assert means.first().m == pytest.approx(2.6)


def test_variance_of_unweighted_means(spark):
    rows = [("A", "x", 0), ("A", "x", 0), ("A", "x", 0), ("A", "y", 4), ("B", "x", 5)]
    df = spark.createDataFrame(rows, "st string, city string, d long")
    city = group_means(df, ["st", "city"], {"m": "d"})
    within = dict(spark_rows(variance_of_means(city, ["st"], {"v": "m"})))
    assert within == {"A": 4.0, "B": 0.0}
    state = group_means(df, ["st"], {"m": "d"})
    assert variance_of_means(state, [], {"v": "m"}).first().v == pytest.approx(4.0)


def test_scorecard_pairs_do_not_fan_out(spark):
    facts = spark.createDataFrame(
        [("o1", 3, 1.0), ("o2", -2, None), ("o3", None, 4.0)], "order_id string, delivery_delta long, order_mean_score double"
    )
    rows = spark.createDataFrame([("s", "o1"), ("s", "o1"), ("s", "o2"), ("s", "o3"), ("t", "o9")], "seller_id string, order_id string")
    got = spark_rows(scorecard(rows, facts, ["seller_id"]))
    assert got == [("s", 3, 33.3, 0.5, 2.5)]


def test_hierarchy_levels_and_null_zip(spark):
    facts = spark.createDataFrame([("o1", 1, 5.0), ("o2", 0, None)], "order_id string, delivery_delta long, order_mean_score double")
    rows = spark.createDataFrame(
        [("o1", "S", "c", None), ("o1", "S", "c", "z"), ("o2", "S", "c", None)], "order_id string, st string, city string, zip string"
    )
    levels = [("all", []), ("state", ["st"]), ("city", ["st", "city"]), ("zip", ["st", "city", "zip"])]
    got = {(r.level, r.zip): r.order_count for r in hierarchy_scorecard(rows, facts, levels, ["st", "city", "zip"]).collect()}
    assert got == {("all", None): 2, ("state", None): 2, ("city", None): 2, ("zip", None): 2, ("zip", "z"): 1}
    one = spark.createDataFrame([("o1", "S", "c", None), ("o2", "S", "c", "z")], "order_id string, st string, city string, zip string")
    got = {
        (r.level, r.zip): r.order_count
        for r in rollup_scorecard(one.join(facts, "order_id"), ["all", "state", "city", "zip"], ["st", "city", "zip"]).collect()
    }
    assert got == {("all", None): 2, ("state", None): 2, ("city", None): 2, ("zip", None): 1, ("zip", "z"): 1}


def test_nearest_rank_percentiles_against_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [("g", rnd.randint(-20, 20)) for _ in range(101)] + [("h", 5), ("k", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 50, "p90": 90}).collect()}
    values = sorted(v for g, v in rows if g == "g")
    n = len(values)
    for pct, name in ((50, "p50"), (90, "p90")):
        expected = min(v for v in values if sum(1 for x in values if x <= v) * 100 >= n * pct)
        assert getattr(got["g"], name) == expected
    assert (got["h"].n, got["h"].p50, got["h"].p90) == (1, 5, 5)
    assert "k" not in got


def test_rank_and_positions(spark):
    df = spark.createDataFrame(
        [("a", "S", 50.0), ("b", "S", 50.0), ("c", "S", 20.0), ("d", "T", 10.0), ("e", "T", 99.95), ("f", "T", 50.0)],
        "seller_id string, st string, pct_delayed double",
    )
    ranks = dict((r.seller_id, r.r) for r in rank_within(df, ["st"], "pct_delayed", "r").collect())
    assert ranks == {"a": 1, "b": 1, "c": 3, "e": 1, "f": 2, "d": 3}
    pos = descending_position(df, "pct_delayed", "seller_id", "p")
    assert dict((r.seller_id, r.p) for r in pos.collect()) == {"e": 1, "a": 2, "b": 3, "f": 4, "c": 5, "d": 6}


def test_positions_over_a_long_tie_run_match_a_sort(spark):
    import random

    rnd = random.Random(11)
    # Most rows share one metric value, so the run of ties spans many partitions.
    rows = [(f"s{i:05d}", 0.0 if i % 3 else round(rnd.uniform(0, 100), 1)) for i in range(3000)]
    df = spark.createDataFrame(rows, "seller_id string, pct_delayed double").repartition(7)
    got = {r.seller_id: r.p for r in descending_position(df, "pct_delayed", "seller_id", "p").collect()}
    expected = {sid: i + 1 for i, (sid, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_positions_put_null_metrics_last_and_keep_repeated_rows(spark):
    rows = [("a", None), ("b", 5.0), ("c", None), ("d", 5.0), ("d", 5.0), ("e", 7.5)]
    df = spark.createDataFrame(rows, "seller_id string, pct_delayed double").repartition(3)
    got = sorted((r.p, r.seller_id) for r in descending_position(df, "pct_delayed", "seller_id", "p").collect())
    assert got == [(1, "e"), (2, "b"), (3, "d"), (4, "d"), (5, "a"), (6, "c")]


def test_trailing_window_counts_thirty_days(spark):
    import datetime as dt

    d0 = dt.date(2018, 1, 1)
    rows = [("s", d0, 1, 5.0), ("s", d0 + dt.timedelta(days=29), -1, None), ("s", d0 + dt.timedelta(days=30), None, 3.0)]
    df = spark.createDataFrame(rows, "seller_id string, day date, delivery_delta long, order_mean_score double")
    got = spark_rows(trailing_scorecard(df, "seller_id", "day").orderBy("day"))
    assert got == [
        ("s", d0, 1, 100.0, 1.0, 5.0),
        ("s", d0 + dt.timedelta(days=29), 2, 50.0, 0.0, 5.0),
        ("s", d0 + dt.timedelta(days=30), 2, 0.0, -1.0, 3.0),
    ]


def test_null_policies_of_histograms(spark):
    df = spark.createDataFrame([(0,), (5,), (None,)], "d long")
    last = spark_rows(distribution(df, "d", DELTA_BUCKETS, "b"))
    assert last == [("06. on time", 1, 33.3), ("07. 1-7 days late", 1, 33.3), ("11. 4+ weeks late", 1, 33.3)]
    separate = spark_rows(distribution(df, "d", DELTA_BUCKETS, "b", nulls="separate"))
    assert separate[-1] == ("unknown", 1, 33.3)
    dropped = spark_rows(distribution(df, "d", DELTA_BUCKETS, "b", nulls="drop"))
    assert dropped == [("06. on time", 1, 50.0), ("07. 1-7 days late", 1, 50.0)]
    with pytest.raises(ValueError):
        distribution(df, "d", DELTA_BUCKETS, "b", nulls="other")


def test_measured_baseline(spark):
    rows = [("a", 1)] * 6 + [("a", -1)] * 6 + [("b", -1)] * 12 + [("c", 1)] * 2 + [("c", -1)] * 10
    df = spark.createDataFrame(rows, "seller_id string, delivery_delta long")
    # Platform rate 8 / 36 = 22.2%, so 1.5 x that is 33.3%: only seller a (50%) is above it.
    assert [r.seller_id for r in underperformers(late_rate(df, ["seller_id"]), baseline_pct=None).collect()] == ["a"]
