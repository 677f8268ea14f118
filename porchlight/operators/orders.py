"""Current orders, typed milestone times and delivery metrics.

An order can be exported several times (first as shipped, later as
delivered), exports can repeat exactly, and some arrive late. The current
state of an order is its export with the greatest ``exported_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.times import day_diff, parse_time

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

# The five milestone time columns of an order export.
ORDER_TIME_COLUMNS = (PURCHASED, APPROVED, CARRIER, DELIVERED, ESTIMATED)

METRIC_COLUMNS = ("total_wait", "logistics_time", "delivery_delta", "dispatch_speed")


def latest_per_key(df: DataFrame, key: str = "order_id", version: str = "exported_at") -> DataFrame:
    """Keep, per key, the row with the greatest version.

    One hash aggregation with map-side partial aggregation: a hot key is
    reduced to one candidate per input partition before the shuffle, so no
    task ever holds all rows of one key. Rows with equal key and version are
    identical, so ties are harmless. The result is hash-partitioned by key,
    which later joins on the key reuse.

    Each column is taken with its own ``max_by`` rather than one struct, so
    Catalyst drops the aggregates of columns a job never uses and the scan
    reads only the needed columns.
    """
    others = [c for c in df.columns if c not in (key, version)]
    latest = [F.max_by(F.col(c), F.col(version)).alias(c) for c in others]
    return df.groupBy(key).agg(*latest, F.max(version).alias(version)).select(key, *[c for c in df.columns if c != key])


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order_id: its latest export, all columns unchanged."""
    return latest_per_key(shop_orders, "order_id", "exported_at")


def conform_order_times(orders: DataFrame) -> DataFrame:
    """Parse the five milestone texts into TIMESTAMP_NTZ, NULL where malformed."""
    return orders.withColumns({c: parse_time(c) for c in ORDER_TIME_COLUMNS if c in orders.columns})


def with_delivery_metrics(typed_orders: DataFrame) -> DataFrame:
    """Add whole-day durations between milestones.

    total_wait = delivered - purchased; logistics_time = delivered - approved;
    delivery_delta = delivered - promised; dispatch_speed = carrier - approved.
    """
    return typed_orders.withColumns(
        {
            "total_wait": day_diff(DELIVERED, PURCHASED),
            "logistics_time": day_diff(DELIVERED, APPROVED),
            "delivery_delta": day_diff(DELIVERED, ESTIMATED),
            "dispatch_speed": day_diff(CARRIER, APPROVED),
        }
    )


def delivery_metrics(shop_orders: DataFrame) -> DataFrame:
    """Current orders with typed times and the four delivery metrics."""
    return with_delivery_metrics(conform_order_times(current_orders(shop_orders)))


def review_stats_per_order(reviews: DataFrame) -> DataFrame:
    """Per order: review rows, scored rows and the mean of its non-NULL scores."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("review_score").alias("scored_reviews"),
        F.avg(F.col("review_score").cast("double")).alias("order_mean_score"),
    )


def order_facts(metrics: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per current order with its delta and mean review score.

    Reviews are reduced per order before the join, so an order reviewed twice
    still yields one row. Both sides are keyed by order_id, so the join reuses
    the partitioning of the two aggregations.
    """
    per_order = review_stats_per_order(reviews).select("order_id", "order_mean_score")
    return metrics.join(per_order, "order_id", "left")
