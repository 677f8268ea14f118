"""Overdue alerts batch by batch on hand-built exports."""

from datetime import datetime, timedelta

from porchlight.sources.batches import write_batch
from porchlight.streaming.alerts import alert, read_alert_log
from porchlight.streaming.common import ORDER_EXPORT_SCHEMA


def export(order, day, promised, delivered=None):
    start = datetime(2018, 1, 1)
    promised = f"{start + timedelta(days=promised):%Y-%m-%d} 00:00:00"
    return order, f"c-{order}", "shipped", "2018-01-01 08:00:00", None, None, delivered, promised, start + timedelta(days=day, hours=1)


def test_each_order_is_alerted_once_across_changed_promises(spark, scratch):
    batches = [
        [export("o1", 5, 10), export("o2", 6, 20), export("o6", 6, 11)],
        # o6 was delivered in time, which is known only once its promised day has passed.
        [export("o3", 12, 90), export("o6", 12, 11, "2018-01-08 10:00:00")],
        # o1 gets a later promise, so it is not overdue at day 13.
        [export("o1", 13, 15)],
        # o1 is overdue again at day 16 but was alerted in batch 1.
        [export("o4", 16, 90)],
        # An old export of o7 arrives late, long after its promised day.
        [export("o5", 25, 90), export("o7", 3, 4)],
    ]
    for number, rows in enumerate(batches):
        # A batch that is processed again changes nothing.
        for _ in range(2):
            write_batch(spark.createDataFrame(rows, ORDER_EXPORT_SCHEMA), f"{scratch}/orders", f"q-{number}")
            alert(spark, scratch, f"q-{number}")
    log = sorted((r["order_id"], r["batch"], r["days_overdue"]) for r in read_alert_log(spark, scratch).collect())
    assert log == [("o1", "q-1", 2), ("o2", "q-4", 5), ("o7", "q-4", 21)]
