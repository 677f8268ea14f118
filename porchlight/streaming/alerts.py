"""Alerts for orders that pass their promised date undelivered, from the stream of order exports.

Exports are only appended. After each epoch those orders are looked at that had an
export in it, or whose promised day has just passed, and each order that is
overdue and was not alerted before is added to the alert log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from porchlight.functions.times import parse_time
from porchlight.operators.orders import ESTIMATED, conform_order_times, current_orders
from porchlight.plans.logistics import overdue_orders
from porchlight.sources.batches import read_batches, write_batch
from porchlight.streaming.common import ORDER_EXPORT_SCHEMA, append_stream
from porchlight.streaming.orders import read_orders

ALERT_SCHEMA = T.StructType([ORDER_EXPORT_SCHEMA[c] for c in ("order_id", "customer_id", "order_status")]).add("days_overdue", T.LongType())


def newly_overdue(exports: DataFrame, batch: str) -> DataFrame:
    """Overdue orders that may not have been overdue before ``batch``."""
    now = exports.select(F.max("exported_at")).scalar()
    before = exports.where(F.col("batch") != batch).select(F.max("exported_at")).scalar()
    promised = parse_time(ESTIMATED).cast("date")
    just_passed = (promised < now.cast("date")) & (promised >= before.cast("date"))
    orders = exports.where((F.col("batch") == batch) | just_passed).select("order_id").distinct()
    latest = current_orders(exports.drop("batch").join(orders, "order_id", "left_semi"))
    return overdue_orders(conform_order_times(latest), now)


def alert(spark: SparkSession, out: str, batch: str) -> None:
    """Log the orders that a batch makes overdue; doing it again for the batch changes nothing."""
    alerted = read_alert_log(spark, out).where(F.col("batch") != batch)
    fresh = newly_overdue(read_batches(spark, f"{out}/orders", ORDER_EXPORT_SCHEMA), batch)
    write_batch(fresh.join(alerted, "order_id", "left_anti"), f"{out}/alerts", batch)


def read_alert_log(spark: SparkSession, out: str) -> DataFrame:
    """Every alert given so far, one per order, with its batch."""
    return read_batches(spark, f"{out}/alerts", ALERT_SCHEMA)


def stream_overdue_alerts(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take every export file now in ``source`` into ``<out>/orders``, log alerts, and return the orders now overdue."""
    append_stream(spark, source, ORDER_EXPORT_SCHEMA, f"{out}/orders", checkpoint, max_files_per_trigger, lambda batch: alert(spark, out, batch))
    orders = read_orders(spark, f"{out}/orders")
    return overdue_orders(conform_order_times(orders), orders.select(F.max("exported_at")).scalar())
