"""Logistics jobs against their reference SQL on the sample tables, plus edge cases."""

import pytest

from porchlight.plans import logistics as L
from tests.conftest import compare_with_sql

CASES = [
    (L.delivery_metrics, L.DELIVERY_METRICS_SQL),
    (L.logistics_review_correlation, L.LOGISTICS_REVIEW_CORRELATION_SQL),
    (L.delivery_summary, L.DELIVERY_SUMMARY_SQL),
    (L.total_wait_distribution, L.TOTAL_WAIT_DISTRIBUTION_SQL),
    (L.delivery_delta_distribution, L.DELIVERY_DELTA_DISTRIBUTION_SQL),
    (L.review_by_delivery_bucket, L.REVIEW_BY_DELIVERY_BUCKET_SQL),
    (L.delivery_completeness, L.DELIVERY_COMPLETENESS_SQL),
    (L.platform_timeliness, L.PLATFORM_TIMELINESS_SQL),
    (L.delay_attribution, L.DELAY_ATTRIBUTION_SQL),
    (L.monthly_delivery_trend, L.MONTHLY_DELIVERY_TREND_SQL),
    (L.review_score_distribution, L.REVIEW_SCORE_DISTRIBUTION_SQL),
    (L.overdue_open_orders, L.OVERDUE_OPEN_ORDERS_SQL),
    (L.typed_conform, L.TYPED_CONFORM_SQL),
    (L.order_snapshot, L.CURRENT_ORDERS_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, root_name):
    compare_with_sql(spark, job, sql, root_name)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_timeline_validation(spark, scratch, root_name):
    from tests.conftest import duck, spark_rows, assert_same_rows, table_root

    root = table_root(root_name)
    df = L.order_timeline_validation(spark, root, out=f"{scratch}/v")
    assert_same_rows(spark_rows(df), duck(root).execute(L.ORDER_TIMELINE_VALIDATION_SQL).fetchall())
    validated = spark.read.parquet(f"{scratch}/v/validated")
    current = L.order_snapshot(spark, root)
    assert validated.count() + df.count() == current.count()
