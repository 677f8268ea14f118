"""Promises and routes against reference SQL, and against what later deliveries may change."""

from datetime import datetime

import pytest

from porchlight.plans import payments, promises, regions
from tests.conftest import compare_with_sql, write_rows

CASES = [
    (promises.at_risk_open_orders, promises.AT_RISK_OPEN_ORDERS_SQL),
    (promises.promise_recalibration_backtest, promises.PROMISE_RECALIBRATION_BACKTEST_SQL),
    (regions.route_transit_attribution, regions.ROUTE_TRANSIT_ATTRIBUTION_SQL),
    (regions.route_pace_for_distance, regions.ROUTE_PACE_FOR_DISTANCE_SQL),
    (regions.state_route_scorecard, regions.STATE_ROUTE_SCORECARD_SQL),
    (regions.route_estimate_recalibration, regions.ROUTE_ESTIMATE_RECALIBRATION_SQL),
    (payments.payment_method_control, payments.PAYMENT_METHOD_CONTROL_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, root_name):
    compare_with_sql(spark, job, sql, root_name)


def test_chance_of_missing_the_promise(spark, scratch):
    # Made-up orders: deliveries to SP took 2, 5, 5 and 9 days; the last one arrives after the date of the report.
    past = [("a", 2), ("b", 5), ("c", 5), ("d", 9)]
    orders = [(i, f"c{i}", "2018-01-01 08:00:00", f"2018-01-{1 + days:02} 08:00:00", "2018-01-20 00:00:00") for i, days in past]
    buyers = [(f"c{i}", f"p{i}", "SP") for i, _ in past] + [("cf", "pf", "SP"), ("cg", "pg", "RJ"), ("ch", "ph", "SP"), ("ci", "pi", "SP")]

    def chances(late_arrival):
        later = [
            ("e", "no buyer row", "2018-01-10 09:00:00", None, "2018-01-15 00:00:00"),
            ("f", "cf", "2018-01-06 09:00:00", None, "2018-01-10 00:00:00"),
            ("g", "cg", "2018-01-06 09:00:00", "", "2018-01-12 00:00:00"),
            ("h", "ch", "2018-01-01 09:00:00", None, "2018-01-10 00:00:00"),
            ("i", "ci", "2018-01-08 09:00:00", late_arrival, "2018-01-10 00:00:00"),
            ("past its date", "ci", "2018-01-01 09:00:00", None, "2018-01-09 00:00:00"),
            ("bad date", "ci", "2018-01-01 09:00:00", None, "2018-02-30 00:00:00"),
        ]
        write_rows(spark, scratch, "shop_orders", orders + later)
        write_rows(spark, scratch, "buyers", buyers)
        found = promises.at_risk_open_orders(spark, scratch, datetime(2018, 1, 10, 7)).collect()
        return {r["order_id"]: (r["days_left"], r["p_late"]) for r in found}

    # Known waits are 2, 5 and 5 days, as "d" arrives an hour later. "f" has waited 4 of 4 days, "i" 2 of 2.
    assert chances("2018-01-11 10:00:00") == {"d": (10, None), "f": (0, 1.0), "g": (2, None), "h": (0, None), "i": (0, 2 / 3)}
    assert chances("2018-03-11 10:00:00") == chances("2018-01-11 10:00:00")


def test_later_deliveries_do_not_change_earlier_promises(spark, scratch):
    # Made-up orders of one route: ten deliveries in January that took 1 to 10 days, then two orders in February and one in March.
    def run(february_delivery):
        orders = [(f"j{i}", "c", "2018-01-02 10:00:00", f"2018-01-{i + 2:02} 10:00:00", "2018-01-20 00:00:00") for i in range(1, 11)]
        orders += [
            ("f1", "c", "2018-02-01 10:00:00", february_delivery, "2018-02-06 00:00:00"),
            ("f2", "c", "2018-02-01 10:00:00", "2018-02-11 10:00:00", "2018-02-06 00:00:00"),
            ("not delivered", "c", "2018-02-01 10:00:00", None, "2018-02-06 00:00:00"),
        ]
        write_rows(spark, scratch, "shop_orders", orders)
        write_rows(spark, scratch, "buyers", [("c", "p", "RJ")])
        write_rows(spark, scratch, "merchants", [("s", "SP"), ("t", "SP")])
        write_rows(spark, scratch, "order_lines", [(o[0], s) for o in orders for s in "sst"])
        return tuple(promises.promise_recalibration_backtest(spark, scratch).first())

    # Nine in ten came within 9 days; orders of two sellers of one state count once.
    assert run("2018-02-03 10:00:00") == ("SP", "RJ", 2, 1, 1, 5.0, 9.0)
    assert run("2018-02-27 10:00:00") == ("SP", "RJ", 2, 2, 2, 5.0, 9.0)


def test_route_promises_are_written(spark, scratch):
    root = f"{scratch}/in"
    write_rows(spark, root, "shop_orders", [("a", "c", "2018-01-02 10:00:00", "2018-01-09 10:00:00", "2018-01-20 00:00:00")])
    write_rows(spark, root, "buyers", [("c", "p", "RJ")])
    write_rows(spark, root, "merchants", [("s", "SP")])
    write_rows(spark, root, "order_lines", [("a", "s")])
    assert promises.promise_recalibration_backtest(spark, root, f"{scratch}/out").collect() == []
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/route_promises").collect()] == [("SP", "RJ", 1, 7)]
