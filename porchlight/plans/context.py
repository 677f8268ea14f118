"""Shared inputs of the analyses: raw tables, current orders and order facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators.orders import (
    conform_order_times,
    current_orders,
    order_facts,
    with_delivery_metrics,
)
from porchlight.sources.tables import read_table


class MarketData:
    """Lazy views over one folder of marketplace tables.

    Nothing is read until an action runs; every view is a plan fragment that
    Catalyst prunes to the columns a job uses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}
        self._views: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def _memo(self, name: str, build):
        if name not in self._views:
            self._views[name] = build()
        return self._views[name]

    def current_orders(self) -> DataFrame:
        """Latest export per order, times still text."""
        return self._memo("current", lambda: current_orders(self.table("shop_orders")))

    def typed_orders(self) -> DataFrame:
        """Current orders with parsed milestone times.

        Times are parsed before exports are reduced: as fixed-width values they
        can be aggregated by hash, while texts force a sort.
        """
        return self._memo("typed", lambda: current_orders(conform_order_times(self.table("shop_orders"))))

    def metrics(self) -> DataFrame:
        """Current orders with parsed times and the four delivery metrics."""
        return self._memo("metrics", lambda: with_delivery_metrics(self.typed_orders()))

    def facts(self) -> DataFrame:
        """Current orders with metrics and the order's mean review score."""
        return self._memo("facts", lambda: order_facts(self.metrics(), self.table("order_reviews")))


# Reference SQL (DuckDB) shared by the analyses' own tests: current orders,
# strictly parsed times and the delivery metrics, as CTEs named like the views above.
def _typed_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN coalesce(try_strptime({col}, '%Y-%m-%d %H:%M:%S'), try_strptime({col}, '%Y-%m-%d')) END AS {col}"
    )


CURRENT_ORDERS_SQL = """
current_orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
)"""

METRICS_CTE_SQL = (
    "WITH"
    + CURRENT_ORDERS_SQL
    + """,
typed_orders AS (
    SELECT order_id, customer_id, order_status, exported_at,
        """
    + ",\n        ".join(
        _typed_sql(c)
        for c in (
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
    )
    + """
    FROM current_orders
),
metrics AS (
    SELECT *,
        date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS total_wait,
        date_diff('day', CAST(order_approved_at AS DATE), CAST(order_delivered_customer_date AS DATE)) AS logistics_time,
        date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_delta,
        date_diff('day', CAST(order_approved_at AS DATE), CAST(order_delivered_carrier_date AS DATE)) AS dispatch_speed
    FROM typed_orders
),
review_means AS (
    SELECT order_id, avg(review_score) AS order_mean_score FROM order_reviews GROUP BY order_id
),
facts AS (
    SELECT m.*, r.order_mean_score FROM metrics m LEFT JOIN review_means r USING (order_id)
)
"""
)


def rounded_sql(num: str, den: str, places: int) -> str:
    """SQL text for num / den rounded half away from zero, as the library rounds."""
    scale = 10**places
    return f"(round(CAST({num} AS DOUBLE) * {scale} / nullif(CAST({den} AS DOUBLE), 0), 0)::BIGINT / {float(scale)})"


def pearson_sql(x: str, y: str) -> str:
    """SQL text for r with NULLs skipped per column, NULL unless both variances are positive."""
    x, y = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
    return (
        f"CASE WHEN var_pop({x}) * var_pop({y}) > 0 THEN "
        f"(avg({x} * {y}) - avg({x}) * avg({y})) / sqrt(var_pop({x}) * var_pop({y})) END"
    )
