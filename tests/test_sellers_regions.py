"""Seller and regional jobs against their reference SQL on the sample tables."""

import pytest

from porchlight.plans import regions as G
from porchlight.plans import sellers as V
from tests.conftest import assert_same_rows, compare_with_sql, duck, spark_rows, table_root

CASES = [
    (V.seller_means, V.SELLER_MEANS_SQL),
    (V.seller_correlation, V.SELLER_CORRELATION_SQL),
    (V.seller_late_rate, V.SELLER_LATE_RATE_SQL),
    (V.underperforming_sellers, V.UNDERPERFORMING_SELLERS_SQL),
    (V.seller_volume, V.SELLER_VOLUME_SQL),
    (V.seller_ranking, V.SELLER_RANKING_SQL),
    (V.seller_scorecard, V.SELLER_SCORECARD_SQL),
    (V.seller_delay_attribution, V.SELLER_DELAY_ATTRIBUTION_SQL),
    (V.seller_shipping_limit_breach, V.SELLER_SHIPPING_LIMIT_BREACH_SQL),
    (V.rolling_delivery_metrics, V.ROLLING_DELIVERY_METRICS_SQL),
    (G.state_means, G.STATE_MEANS_SQL),
    (G.state_correlation, G.STATE_CORRELATION_SQL),
    (G.city_means, G.CITY_MEANS_SQL),
    (G.within_state_variance, G.WITHIN_STATE_VARIANCE_SQL),
    (G.between_state_variance, G.BETWEEN_STATE_VARIANCE_SQL),
    (G.customer_geo_hierarchy, G.CUSTOMER_GEO_HIERARCHY_SQL),
    (G.seller_geo_hierarchy, G.SELLER_GEO_HIERARCHY_SQL),
    (G.geo_level_divergence, G.GEO_LEVEL_DIVERGENCE_SQL),
    (G.state_route_scorecard, G.STATE_ROUTE_SCORECARD_SQL),
    (G.route_estimate_recalibration, G.ROUTE_ESTIMATE_RECALIBRATION_SQL),
    (G.freight_share_by_route, G.FREIGHT_SHARE_BY_ROUTE_SQL),
    (G.buyer_repeat_rate, G.BUYER_REPEAT_RATE_SQL),
    (G.zip_prefix_centroids, G.ZIP_PREFIX_CENTROIDS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, root_name):
    compare_with_sql(spark, job, sql, root_name)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_within_state_order(spark, root_name):
    compare_with_sql(spark, G.within_state_variance, G.WITHIN_STATE_VARIANCE_SQL, root_name, ordered=True)
    compare_with_sql(spark, V.underperforming_sellers, V.UNDERPERFORMING_SELLERS_SQL, root_name, ordered=True)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_seller_report(spark, scratch, root_name):
    root = table_root(root_name)
    got = V.seller_report(spark, root, out=f"{scratch}/r")
    assert_same_rows(spark_rows(got), duck(root).execute(V.SELLER_REPORT_SQL).fetchall())


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_approximate_state_statistics(spark, root_name):
    root = table_root(root_name)
    con = duck(root)
    exact = dict(con.execute(G.DISTINCT_BUYERS_BY_STATE_SQL).fetchall())
    approx = dict(spark_rows(G.approx_distinct_buyers_by_state(spark, root)))
    assert set(exact) == set(approx)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= max(0.05 * n, 0 if n >= 100 else 0.05 * n)
    deltas = con.execute(
        G.METRICS_CTE_SQL
        + """SELECT b.customer_state, list(delivery_delta ORDER BY delivery_delta) FROM metrics m
        JOIN buyers b USING (customer_id) WHERE delivery_delta IS NOT NULL GROUP BY 1"""
    ).fetchall()
    got = {r[0]: r[1:] for r in spark_rows(G.approx_delta_quantiles_by_state(spark, root))}
    assert set(got) == {s for s, _ in deltas}
    for state, values in deltas:
        n, p50, p90 = got[state]
        assert n == len(values)
        for p, v in ((0.5, p50), (0.9, p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (state, p, v)
            target = p * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (state, p, v)


def test_seller_means_at_order_grain(spark):
    from tests.conftest import duck

    root = table_root("odd")
    got = spark_rows(V.seller_means(spark, root, grain="order"))
    sql = (
        V.METRICS_CTE_SQL
        + """SELECT seller_id, avg(delivery_delta), avg(order_mean_score) FROM (
            SELECT DISTINCT l.seller_id, f.order_id, f.delivery_delta, f.order_mean_score
            FROM facts f JOIN order_lines l USING (order_id) WHERE f.order_id IN (SELECT order_id FROM order_reviews))
        GROUP BY 1"""
    )
    assert_same_rows(got, duck(root).execute(sql).fetchall())


def test_freight_share_counts_each_route_order_once(spark, scratch):
    import datetime as dt

    # Made-up orders: o1 has two sellers in one state and is late, o2 is undelivered, o3 has a line
    # whose seller is missing from the sellers table.
    cols = (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string, exported_at timestamp_ntz"
    )
    t = dt.datetime(2018, 6, 1)
    orders = [
        ("o1", "c1", "delivered", "2018-01-01 10:00:00", None, None, "2018-01-12 09:00:00", "2018-01-10 00:00:00", t),
        ("o2", "c2", "shipped", "2018-01-02 10:00:00", None, None, None, "2018-01-20 00:00:00", t),
        ("o3", "c1", "delivered", "2018-01-03 10:00:00", None, None, "2018-01-05 09:00:00", "2018-01-20 00:00:00", t),
    ]
    lines = [
        ("o1", 1, "s1", 10.0, 2.0), ("o1", 2, "s2", 30.0, 6.0), ("o2", 1, "s1", 50.0, 0.0),
        ("o3", 1, "s1", 20.0, 4.0), ("o3", 2, "s9", 99.0, 99.0),
    ]
    spark.createDataFrame(orders, cols).write.parquet(f"{scratch}/shop_orders.parquet")
    spark.createDataFrame(
        lines, "order_id string, order_item_id int, seller_id string, price double, freight_value double"
    ).write.parquet(f"{scratch}/order_lines.parquet")
    spark.createDataFrame([("s1", "SP"), ("s2", "SP")], "seller_id string, seller_state string").write.parquet(
        f"{scratch}/merchants.parquet"
    )
    spark.createDataFrame([("c1", "RJ"), ("c2", "RJ")], "customer_id string, customer_state string").write.parquet(
        f"{scratch}/buyers.parquet"
    )
    got = spark_rows(G.freight_share_by_route(spark, scratch))
    # Orders o1, o2, o3 on SP -> RJ; one late (o1); price 110, freight 12.
    assert got == [("SP", "RJ", 3, 4, 110.0, 12.0, round(1200 / 122, 2), round(100 / 3, 1))]
