"""Order facts, causes of lateness and the daily backlog against reference SQL and built rows."""

import datetime as dt

import pytest

from porchlight.plans import facts
from tests.conftest import compare_with_sql, write_rows

CASES = [
    (facts.order_facts, facts.ORDER_FACTS_SQL),
    (facts.late_order_causes, facts.LATE_ORDER_CAUSES_SQL),
    (facts.daily_order_backlog, facts.DAILY_ORDER_BACKLOG_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, root_name):
    compare_with_sql(spark, job, sql, root_name)


def test_causes_on_built_rows(spark, scratch):
    # Made-up orders, all promised for the 10th with a shipping limit on the 5th: (handed over, delivered).
    days = {"both": ("07", "15"), "seller": ("12", "15"), "carrier": ("05", "15"), "unknown": ("31x", "15"), "in time": ("09", "10")}
    orders = [
        (i, "c", "delivered", "2018-01-01 08:00:00", None, f"2018-01-{sent} 23:00:00", f"2018-01-{came} 08:00:00", "2018-01-10 00:00:00", dt.datetime(2018, 3, 1))
        for i, (sent, came) in days.items()
    ]
    write_rows(spark, scratch, "shop_orders", orders)
    limits = [(i, limit) for i in days for limit in ("2018-01-03 10:00:00", "2018-01-05 01:00:00", "2018-01-05 01:00:00", "bad")]
    write_rows(spark, scratch, "order_lines", limits, "order_id string, shipping_limit_date string")
    found = {r["order_id"]: tuple(r)[1:] for r in facts.late_order_causes(spark, scratch).collect()}
    assert found == {"both": (5, 2, "both"), "seller": (5, 7, "seller"), "carrier": (5, 0, "carrier"), "unknown": (5, None, "unknown")}


def test_backlog_of_one_order_and_days_without_any(spark, scratch):
    # Made-up orders: one waits in every stage, the other only sets the last day.
    stamp = dt.datetime(2018, 3, 1)
    orders = [
        ("a", "c", "delivered", *(f"2018-01-0{d} 08:00:00" for d in (1, 2, 4, 6)), "2018-01-04 00:00:00", stamp),
        ("b", "c", "created", "2018-01-07 08:00:00", None, None, None, "2018-02-01 00:00:00", stamp),
        ("gone", "c", "canceled", "2018-01-01 08:00:00", None, None, None, "2018-01-02 00:00:00", stamp),
    ]
    write_rows(spark, scratch, "shop_orders", orders)
    found = [tuple(r)[1:] for r in facts.daily_order_backlog(spark, scratch).orderBy("day").collect()]
    assert found == [(1, 0, 0, 0), (0, 1, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 1, 1), (0, 0, 0, 0), (1, 0, 0, 0)]
