"""Reports hold the values of the analyses they gather, in the written tables and in the long table."""

from __future__ import annotations

import pytest

from porchlight.plans import logistics, regions
from tests.conftest import assert_same_rows, duck, spark_rows, table_root

LOGISTICS = {
    "logistics_review_correlation": (logistics.LOGISTICS_REVIEW_CORRELATION_SQL, None),
    "delivery_summary": (logistics.DELIVERY_SUMMARY_SQL, None),
    "total_wait_distribution": (logistics.TOTAL_WAIT_DISTRIBUTION_SQL, "total_wait_bucket"),
    "delivery_delta_distribution": (logistics.DELIVERY_DELTA_DISTRIBUTION_SQL, "delivery_delta_bucket"),
    "review_by_delivery_bucket": (logistics.REVIEW_BY_DELIVERY_BUCKET_SQL, "delivery_delta_bucket"),
}
REGIONS = {
    "state_correlation": (regions.STATE_CORRELATION_SQL, None),
    "within_state_variance": (regions.WITHIN_STATE_VARIANCE_SQL, "customer_state"),
    "between_state_variance": (regions.BETWEEN_STATE_VARIANCE_SQL, None),
}


@pytest.mark.parametrize(("report", "sections"), [(logistics.logistics_review_report, LOGISTICS), (regions.regional_report, REGIONS)])
def test_report_values(spark, scratch, report, sections):
    root = table_root("sf0.01")
    got = spark_rows(report(spark, root, f"{scratch}/report"))
    con, long = duck(root), []
    for section, (sql, group) in sections.items():
        found = con.execute(sql)
        columns = [c[0] for c in found.description]
        rows = found.fetchall()
        assert_same_rows(spark_rows(spark.read.parquet(f"{scratch}/report/{section}").select(*columns)), rows)
        for row in (dict(zip(columns, r, strict=True)) for r in rows):
            key = row.pop(group) if group else None
            long += [(section, key, metric, None if value is None else float(value)) for metric, value in row.items()]
    assert_same_rows(got, long)
