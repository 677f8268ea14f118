"""Audit, payment and category jobs against their reference SQL, plus edge cases built in the test."""

import pytest
from pyspark.sql import functions as F

from porchlight.operators.quality import key_check, null_profile, orphan_count
from porchlight.plans import audit as D
from porchlight.plans import catalog as C
from porchlight.plans import payments as P
from tests.conftest import assert_same_rows, compare_with_sql, duck, spark_rows, table_root

CASES = [
    (D.table_row_counts, D.TABLE_ROW_COUNTS_SQL),
    (D.key_check_customers, D.KEY_CHECK_CUSTOMERS_SQL),
    (D.key_check_orders, D.KEY_CHECK_ORDERS_SQL),
    (D.nulls_buyers, D.NULLS_BUYERS_SQL),
    (D.nulls_zip_points, D.NULLS_ZIP_POINTS_SQL),
    (D.nulls_order_lines, D.NULLS_ORDER_LINES_SQL),
    (D.nulls_order_payments, D.NULLS_ORDER_PAYMENTS_SQL),
    (D.nulls_order_reviews, D.NULLS_ORDER_REVIEWS_SQL),
    (D.nulls_orders, D.NULLS_ORDERS_SQL),
    (D.nulls_products, D.NULLS_PRODUCTS_SQL),
    (D.nulls_merchants, D.NULLS_MERCHANTS_SQL),
    (D.orphans_lines_orders, D.ORPHANS_LINES_ORDERS_SQL),
    (D.orphans_reviews_orders, D.ORPHANS_REVIEWS_ORDERS_SQL),
    (D.orphans_payments_orders, D.ORPHANS_PAYMENTS_ORDERS_SQL),
    (D.orphans_orders_buyers, D.ORPHANS_ORDERS_BUYERS_SQL),
    (D.orphans_lines_merchants, D.ORPHANS_LINES_MERCHANTS_SQL),
    (D.orphans_lines_products, D.ORPHANS_LINES_PRODUCTS_SQL),
    (D.review_key_check, D.REVIEW_KEY_CHECK_SQL),
    (P.payment_type_mix, P.PAYMENT_TYPE_MIX_SQL),
    (P.payment_line_reconciliation, P.PAYMENT_LINE_RECONCILIATION_SQL),
    (P.payment_method_control, P.PAYMENT_METHOD_CONTROL_SQL),
    (C.category_translation_gaps, C.CATEGORY_TRANSLATION_GAPS_SQL),
    (C.category_scorecard, C.CATEGORY_SCORECARD_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, root_name):
    compare_with_sql(spark, job, sql, root_name)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_audit_report_equals_single_checks(spark, scratch, root_name):
    root = table_root(root_name)
    con = duck(root)
    report = {(r[0], r[1], r[2]): r[3] for r in spark_rows(D.data_quality_audit(spark, root, out=scratch))}
    for table, n in con.execute(D.TABLE_ROW_COUNTS_SQL).fetchall():
        assert report[("row_count", table, None)] == n
    for name, (child, _, key) in D.ORPHAN_CHECKS.items():
        assert report[("unmatched", child, key)] == con.execute(D.orphan_sql(name)).fetchone()[0]
    for table, cols in D.NULL_PROFILES.items():
        row = con.execute(D.null_profile_sql(table)).fetchone()
        for i, col in enumerate(cols.values()):
            assert report[("null_count", table, col)] == row[1 + 2 * i]
            assert report[("null_pct", table, col)] == pytest.approx(row[2 + 2 * i])
    total, distinct = con.execute(D.KEY_CHECK_ORDERS_SQL).fetchone()
    assert report[("key_total", "shop_orders", "order_id")] == total
    assert report[("key_distinct", "shop_orders", "order_id")] == distinct


def test_quality_edges(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    assert spark_rows(key_check(keys, "k", "distinct_k")) == [(4, 2)]
    vals = spark.createDataFrame([("x",), (None,), ("",), (" ",)], "v string")
    assert spark_rows(null_profile(vals, {"v": "v"})) == [(4, 2, 50.0)]
    three = spark.createDataFrame([("x",), (None,), (None,)], "v string")
    assert spark_rows(null_profile(three, {"v": "v"})) == [(3, 2, 66.7)]
    empty = spark.createDataFrame([], "v string")
    assert spark_rows(null_profile(empty, {"v": "v"})) == [(0, 0, None)]
    child = spark.createDataFrame([("p1",), ("p2",), ("p2",), (None,)], "product_id string")
    parent = spark.createDataFrame([("p1", None)], "product_id string, product_category_name string")
    assert spark_rows(orphan_count(child, parent, "product_id")) == [(3,)]


def test_reconciliation_is_exact_to_the_cent(spark, scratch):
    pays = spark.createDataFrame(
        [("o1", 1, "voucher", 1, 10.1), ("o1", 2, "boleto", 1, 20.2), ("o2", 1, "boleto", 1, 5.0), ("o3", 1, "boleto", 1, 0.0)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double",
    )
    lines = spark.createDataFrame(
        [("o1", 1, "p", "s", "2018-01-01 00:00:00", 30.0, 0.3), ("o2", 1, "p", "s", "2018-01-01 00:00:00", 4.0, 0.99),
         ("o4", 1, "p", "s", "2018-01-01 00:00:00", 1.0, 0.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, price double, freight_value double",
    )
    pays.write.parquet(f"{scratch}/order_payments.parquet")
    lines.write.parquet(f"{scratch}/order_lines.parquet")
    got = spark_rows(P.payment_line_reconciliation(spark, scratch))
    assert_same_rows(got, [("o4", 0, 1, 0.0, 1.0, -1.0)])
