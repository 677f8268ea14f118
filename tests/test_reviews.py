"""Review-behaviour jobs against their reference SQL."""

import pytest

from porchlight.plans import reviews as R
from tests.conftest import compare_with_sql

CASES = [
    (R.comment_rate_by_delivery_bucket, R.COMMENT_RATE_BY_DELIVERY_BUCKET_SQL),
    (R.review_answer_lag, R.REVIEW_ANSWER_LAG_SQL),
    (R.repeat_buyer_after_late, R.REPEAT_BUYER_AFTER_LATE_SQL),
    (R.repeat_after_late_by_state, R.REPEAT_AFTER_LATE_BY_STATE_SQL),
    (R.review_answer_lag_by_seller, R.REVIEW_ANSWER_LAG_BY_SELLER_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, root_name):
    compare_with_sql(spark, job, sql, root_name)


def _write_orders_and_buyers(spark, root, orders, buyers):
    import datetime as dt

    cols = (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string, exported_at timestamp_ntz"
    )
    exported = dt.datetime(2018, 6, 1)
    rows = [(o, c, s, p, p, p, d, e, exported - dt.timedelta(days=age)) for o, c, s, p, d, e, age in orders]
    spark.createDataFrame(rows, cols).write.parquet(f"{root}/shop_orders.parquet")
    spark.createDataFrame(buyers, "customer_id string, customer_unique_id string, customer_state string").write.parquet(
        f"{root}/buyers.parquet"
    )


def test_first_order_outcome_and_repeat_on_built_rows(spark, scratch):
    # Made-up orders: a late first order, a purchase-time tie broken by order_id, an undelivered
    # first order with no buyer state, a repeated export row, a stale export and a malformed time.
    orders = [
        ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-12 09:00:00", "2018-01-10 00:00:00", 0),
        ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-12 09:00:00", "2018-01-10 00:00:00", 0),
        ("o2", "c2", "delivered", "2018-02-01 10:00:00", "2018-02-05 09:00:00", "2018-02-10 00:00:00", 0),
        ("o3", "c3", "shipped", "2018-01-05 10:00:00", None, "2018-01-20 00:00:00", 30),
        ("o3", "c3", "delivered", "2018-01-05 10:00:00", "2018-01-15 09:00:00", "2018-01-20 00:00:00", 0),
        ("o4", "c4", "shipped", "2018-03-01 10:00:00", "", "2018-03-20 00:00:00", 0),
        ("o5", "c5", "delivered", "2018-04-01 10:00:00", "2018-04-25 09:00:00", "2018-04-20 00:00:00", 0),
        ("o6", "c6", "delivered", "2018-04-01 10:00:00", "2018-04-10 09:00:00", "2018-04-20 00:00:00", 0),
        ("o7", "c7", "delivered", "2018-02-30 10:00:00", "2018-03-10 09:00:00", "2018-03-20 00:00:00", 0),
    ]
    buyers = [
        ("c1", "p1", "SP"), ("c2", "p1", "RJ"), ("c3", "p2", "SP"), ("c4", "p3", None),
        ("c5", "p4", "MG"), ("c6", "p4", "SP"), ("c7", "p5", "SP"),
    ]
    _write_orders_and_buyers(spark, scratch, orders, buyers)
    overall = {r.first_order_class: (r.person_count, r.repeat_count, r.pct_repeat)
               for r in R.repeat_buyer_after_late(spark, scratch).collect()}
    assert overall == {"late": (2, 2, 100.0), "on_time": (1, 0, 0.0), "not_delivered": (1, 0, 0.0)}
    by_state = {(r.customer_state, r.first_order_class): (r.person_count, r.repeat_count)
                for r in R.repeat_after_late_by_state(spark, scratch).collect()}
    assert by_state == {("SP", "late"): (1, 1), ("MG", "late"): (1, 1), ("SP", "on_time"): (1, 0),
                        (None, "not_delivered"): (1, 0)}


def test_answer_lag_per_seller_on_built_rows(spark, scratch):
    # Made-up rows: o1 has lines of s1 and s2 and two reviews (one answered after 3 days, one with a
    # malformed answer time); o2 is s1's late order with a same-day answer; s3 has no review.
    orders = [
        ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-08 09:00:00", "2018-01-10 00:00:00", 0),
        ("o2", "c2", "delivered", "2018-01-02 10:00:00", "2018-01-15 09:00:00", "2018-01-10 00:00:00", 0),
        ("o3", "c3", "shipped", "2018-01-03 10:00:00", None, "2018-01-20 00:00:00", 0),
    ]
    _write_orders_and_buyers(spark, scratch, orders, [("c1", "p1", "SP")])
    lines = [("o1", 1, "s1"), ("o1", 2, "s1"), ("o1", 3, "s2"), ("o2", 1, "s1"), ("o3", 1, "s3")]
    spark.createDataFrame(lines, "order_id string, order_item_id int, seller_id string").write.parquet(
        f"{scratch}/order_lines.parquet"
    )
    reviews = [
        ("r1", "o1", 5, "2018-01-09 00:00:00", "2018-01-12 08:00:00"),
        ("r2", "o1", 4, "2018-01-09 00:00:00", "2018-01-12T08:00:00"),
        ("r3", "o2", 1, "2018-01-16 00:00:00", "2018-01-16 20:00:00"),
    ]
    spark.createDataFrame(
        reviews,
        "review_id string, order_id string, review_score int, review_creation_date string, "
        "review_answer_timestamp string",
    ).write.parquet(f"{scratch}/order_reviews.parquet")
    got = {r.seller_id: tuple(r)[1:] for r in R.review_answer_lag_by_seller(spark, scratch).collect()}
    assert got == {
        # 3 lines, 1 late (o2); reviews r1, r2 of o1 once each, plus r3; lags 3 and 0.
        "s1": (3, 33.3, 3, 2, 1.5),
        "s2": (1, 0.0, 2, 1, 3.0),
        "s3": (1, 0.0, 0, 0, None),
    }
