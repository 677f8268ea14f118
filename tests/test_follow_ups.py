"""Follow-ups on sellers, scores, words and cities: reference SQL and built rows with known answers."""

import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from porchlight.plans import cities, reviews, sellers
from porchlight.plans.context import METRICS_CTE_SQL
from tests.conftest import compare_with_sql, duck, table_root, write_rows

CASES = [
    (sellers.underperformer_follow_up, sellers.UNDERPERFORMER_FOLLOW_UP_SQL),
    (reviews.score_drivers_beyond_delivery, reviews.SCORE_DRIVERS_BEYOND_DELIVERY_SQL),
    (reviews.answer_lag_vs_score_change, reviews.ANSWER_LAG_VS_SCORE_CHANGE_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, root_name):
    compare_with_sql(spark, job, sql, root_name)


def test_late_lines_count_once_they_are_delivered(spark, scratch):
    # Made-up lines of one seller: 11 in January of which 2 were late, one known in January and one in March.
    orders = [(f"j{i}", "c", "2018-01-02 10:00:00", "2018-01-05 10:00:00", "2018-01-20 00:00:00") for i in range(9)]
    orders += [
        ("late", "c", "2018-01-02 10:00:00", "2018-01-25 10:00:00", "2018-01-20 00:00:00"),
        ("later", "c", "2018-01-02 10:00:00", "2018-03-05 10:00:00", "2018-01-20 00:00:00"),
        ("feb", "c", "2018-02-02 10:00:00", "2018-02-05 10:00:00", "2018-02-20 00:00:00"),
        ("mar", "c", "2018-03-02 10:00:00", None, "2018-03-20 00:00:00"),
        ("apr", "c", "2018-04-02 10:00:00", "2018-05-05 10:00:00", "2018-04-20 00:00:00"),
    ]
    write_rows(spark, scratch, "shop_orders", orders)
    write_rows(spark, scratch, "order_lines", [(o[0], "s") for o in orders])
    found = sellers.underperformer_follow_up(spark, scratch, f"{scratch}/out").collect()
    assert sorted(map(tuple, found)) == [
        ("2018-01", "too_few", 1, 11, 2, 18.2),
        ("2018-02", "other", 1, 1, 0, 0.0),
        ("2018-03", "other", 1, 1, 0, 0.0),
        # 2 of 13 lines are late, above 1.5 x 9.6 %.
        ("2018-04", "underperforming", 1, 1, 1, 100.0),
    ]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/underperforming_by_month").collect()] == [("2018-04", "s")]


def test_second_orders_after_low_first_reviews(spark, scratch):
    # Made-up persons: "tie" buys twice at one moment, "once" buys once, "slow" gets the answer after buying again.
    orders = [(i, i, f"2018-01-{day:02} 10:00:00", None, "2018-03-01 00:00:00") for i, day in (("a", 5), ("b", 5), ("c", 6), ("d", 1), ("e", 1), ("f", 9))]
    write_rows(spark, scratch, "shop_orders", orders)
    persons = {"a": "tie", "b": "tie", "c": "tie", "d": "once", "e": "slow", "f": "slow"}
    write_rows(spark, scratch, "buyers", [(i, p, "SP") for i, p in persons.items()])
    review = "order_id string, review_score int, review_creation_date string, review_answer_timestamp string"
    rows = [("a", 1, "2018-01-02 00:00:00", "2018-01-04 00:00:00"), ("a", 2, "2018-01-02 00:00:00", "2018-01-03 00:00:00"), ("a", None, None, None)]
    rows += [("b", 5, None, None), ("c", 1, None, None), ("d", 1, None, None), ("e", 2, "2018-01-02 00:00:00", "2018-01-10 00:00:00"), ("f", 1, None, None)]
    write_rows(spark, scratch, "order_reviews", rows, review)
    found = reviews.answer_lag_vs_score_change(spark, scratch).collect()
    assert {r["answer_days"]: tuple(r)[1:] for r in found} == {1: (1, 1.5, 5.0, 3.5), None: (1, 2.0, 1.0, -1.0)}


def test_words_of_low_reviews(spark, scratch):
    # Made-up reviews of punctual orders; "late" arrives a day too late.
    reviewed = [
        ("a", 1, "Não", "NAO nao, chegou  QUEBRADO!"), ("a", 2, None, "não2não"), ("b", 3, None, "bom " * 5_000), ("b", 5, "Bom", None),
        ("b", 5, " ", "?!"), ("b", None, "bom", None), ("late", 1, "atraso", None), ("b", 4, "café", "ca\nfé"),
    ]
    orders = [(i, "c", "2018-01-02 10:00:00", f"2018-01-{day} 10:00:00", "2018-01-20 00:00:00") for i, day in (("a", 19), ("b", 20), ("late", 21))]
    write_rows(spark, scratch, "shop_orders", orders)
    columns = "order_id string, review_score int, review_comment_title string, review_comment_message string"
    write_rows(spark, scratch, "order_reviews", reviewed, columns)
    third = pytest.approx(100 / 3)
    assert {r["word"]: tuple(r)[1:] for r in reviews.low_review_words(spark, scratch).collect()} == {
        "nao": (2, 0, 100.0, 0.0), "chegou": (1, 0, 50.0, 0.0), "quebrado": (1, 0, 50.0, 0.0),
        "bom": (0, 2, 0.0, pytest.approx(200 / 3)), "cafe": (0, 1, 0.0, third), "ca": (0, 1, 0.0, third), "fe": (0, 1, 0.0, third),
    }


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_cities_equal_plain_grouping(spark, root_name, scratch):
    root = table_root(root_name)
    names = " UNION ALL ".join(f"SELECT {state}, {city} FROM {t}" for t, (state, city) in cities.CITY_COLUMNS.items())
    rows = Counter(duck(root).execute(names).fetchall())
    spelled = defaultdict(Counter)

    def forms(text):
        clean = unicodedata.normalize("NFC", " ".join(text.lower().split()))
        return clean, "".join(c for c in unicodedata.normalize("NFD", clean) if unicodedata.category(c)[0] != "M")

    for (state, text), n in rows.items():
        clean, plain = forms(text)
        spelled[state, plain][clean] += n
    want = {(s, t): (min(spelled[s, forms(t)[1]].items(), key=lambda x: (-x[1], x[0]))[0], n) for (s, t), n in rows.items()}
    found = cities.city_name_resolution(spark, root, f"{scratch}/out").collect()
    assert {(r["state"], r["city_text"]): (r["city"], r["row_count"]) for r in found} == want
    buyers = spark.read.parquet(f"{scratch}/out/buyers")
    assert buyers.where("city is null").count() == 0 and buyers.count() == spark.read.parquet(f"{root}/buyers.parquet").count()


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_score_effects_equal_least_squares_over_all_rows(spark, root_name):
    root = table_root(root_name)
    rows = duck(root).execute(
        METRICS_CTE_SQL
        + """SELECT date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_approved_at AS DATE)), dispatch_speed,
            date_diff('day', CAST(order_delivered_carrier_date AS DATE), CAST(order_delivered_customer_date AS DATE)),
            (delivery_delta > 0)::INT, price, freight, order_mean_score
        FROM facts JOIN (SELECT order_id, sum(price) AS price, sum(freight_value) AS freight FROM order_lines GROUP BY 1) USING (order_id)
        WHERE order_mean_score IS NOT NULL AND total_wait IS NOT NULL AND delivery_delta IS NOT NULL AND dispatch_speed IS NOT NULL"""
    ).fetchall()
    x, y = np.array(rows, float)[:, :-1], np.array(rows, float)[:, -1]
    found = {(r["model"], r["fact"]): (r["effect"], r["r_squared"]) for r in reviews.score_effects(spark, root).collect()}
    assert len(found) == 10
    for model, facts in reviews.SCORE_MODELS.items():
        design = np.column_stack([np.ones(len(x)), x[:, : len(facts)]])
        fitted = np.linalg.lstsq(design, y)[0]
        r_squared = 1 - ((y - design @ fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert [found[model, f] for f in facts] == [pytest.approx((effect, r_squared), rel=1e-6) for effect in fitted[1:]]
