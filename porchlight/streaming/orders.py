"""Order exports as a stream: the current-orders table and the daily counts over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.operators.orders import current_orders, delivery_metrics
from porchlight.plans.context import METRICS_CTE_SQL
from porchlight.sources.batches import read_batches
from porchlight.streaming.common import ORDER_EXPORT_SCHEMA, append_stream


def read_orders(spark: SparkSession, table: str) -> DataFrame:
    """The latest export of every order in the table, whatever the order of arrival."""
    return current_orders(read_batches(spark, table, ORDER_EXPORT_SCHEMA).drop("batch"))


def ingest_order_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take every export file now in ``source`` into ``table`` and return the current orders."""
    append_stream(spark, source, ORDER_EXPORT_SCHEMA, table, checkpoint, max_files_per_trigger)
    return read_orders(spark, table)


def daily_late_counts(metrics: DataFrame) -> DataFrame:
    """Orders, deliveries and late deliveries per purchase day."""
    return (
        metrics.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.col("order_purchase_timestamp").cast("date").alias("purchase_day"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count("delivery_delta").alias("delivered_count"),
            F.count_if(F.col("delivery_delta") > 0).alias("late_count"),
        )
    )


DAILY_LATE_COUNTS_SQL = (
    METRICS_CTE_SQL
    + """SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_day, count(*) AS order_count,
    count(delivery_delta) AS delivered_count, count(*) FILTER (WHERE delivery_delta > 0) AS late_count
FROM metrics WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""
)


def stream_daily_late_counts(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take every export file now in ``source`` into ``<out>/orders`` and renew the counts in ``<out>/daily``."""
    append_stream(spark, source, ORDER_EXPORT_SCHEMA, f"{out}/orders", checkpoint, max_files_per_trigger)
    exports = read_batches(spark, f"{out}/orders", ORDER_EXPORT_SCHEMA).drop("batch")
    counts = daily_late_counts(delivery_metrics(exports))
    counts.write.mode("overwrite").parquet(f"{out}/daily")
    # Not the written table, as the next run replaces its files.
    return counts
