"""Payments: method mix, reconciliation against line totals, and a payment-method control.

Money is summed in whole cents (BIGINT), so totals and differences are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.functions.rounding import round_ratio
from porchlight.functions.stats import pearson_r
from porchlight.functions.times import day_diff
from porchlight.operators.distribution import share_of_total
from porchlight.operators.orders import APPROVED, METRIC_COLUMNS, PURCHASED
from porchlight.plans.context import METRICS_CTE_SQL, MarketData, pearson_sql, rounded_sql


def cents(col: str | Column) -> Column:
    """A two-decimal money amount as whole cents."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100.0), 0).cast("bigint")


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows, distinct orders, total value and value share per payment type."""
    payments = MarketData(spark, root).table("order_payments")
    grouped = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(cents("payment_value")).alias("_cents"),
    )
    return grouped.select(
        "payment_type",
        "payment_rows",
        "orders",
        (F.col("_cents") / F.lit(100.0)).alias("total_value"),
        share_of_total("_cents").alias("pct_value"),
    )


PAYMENT_TYPE_MIX_SQL = f"""SELECT payment_type, payment_rows, orders, c / 100.0 AS total_value,
    {rounded_sql('100 * c', 'sum(c) OVER ()', 1)} AS pct_value
FROM (SELECT payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS orders,
        sum(CAST(round(payment_value * 100) AS BIGINT)) AS c FROM order_payments GROUP BY 1)"""


def payment_line_reconciliation(spark: SparkSession, root: str, tolerance_cents: int = 1) -> DataFrame:
    """Orders whose payments differ from line prices plus freight by more than a cent.

    Both sides are reduced per order before a full outer join on order_id,
    so the join sees one row per order and side.
    """
    data = MarketData(spark, root)
    paid = data.table("order_payments").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.sum(cents("payment_value")).alias("_paid")
    )
    billed = data.table("order_lines").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_rows"), F.sum(cents("price") + cents("freight_value")).alias("_billed")
    )
    joined = paid.join(billed, "order_id", "full_outer").select(
        "order_id",
        F.coalesce("payment_rows", F.lit(0)).alias("payment_rows"),
        F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
        F.coalesce("_paid", F.lit(0)).alias("_paid"),
        F.coalesce("_billed", F.lit(0)).alias("_billed"),
    )
    diff = F.col("_paid") - F.col("_billed")
    return joined.where(F.abs(diff) > tolerance_cents).select(
        "order_id",
        "payment_rows",
        "line_rows",
        (F.col("_paid") / F.lit(100.0)).alias("paid"),
        (F.col("_billed") / F.lit(100.0)).alias("billed"),
        (diff / F.lit(100.0)).alias("difference"),
    )


PAYMENT_LINE_RECONCILIATION_SQL = """WITH p AS (SELECT order_id, count(*) AS payment_rows,
        sum(CAST(round(payment_value * 100) AS BIGINT)) AS paid FROM order_payments GROUP BY 1),
l AS (SELECT order_id, count(*) AS line_rows,
        sum(CAST(round(price * 100) AS BIGINT) + CAST(round(freight_value * 100) AS BIGINT)) AS billed FROM order_lines GROUP BY 1),
j AS (SELECT coalesce(p.order_id, l.order_id) AS order_id, coalesce(payment_rows, 0) AS payment_rows,
        coalesce(line_rows, 0) AS line_rows, coalesce(paid, 0) AS paid, coalesce(billed, 0) AS billed
      FROM p FULL OUTER JOIN l ON p.order_id = l.order_id)
SELECT order_id, payment_rows, line_rows, paid / 100.0 AS paid, billed / 100.0 AS billed, (paid - billed) / 100.0 AS difference
FROM j WHERE abs(paid - billed) > 1"""


def payment_method_control(spark: SparkSession, root: str) -> DataFrame:
    """Per payment type: reviewed orders, mean approval lag, and the four delivery-score r values.

    Slow manual payment methods delay approval; splitting the correlations by
    type shows whether the delivery-score link holds within each method.
    Each reviewed order's lag counts once per type; the r values are over its reviews.
    """
    data = MarketData(spark, root)
    pairs = data.table("order_payments").select("order_id", "payment_type").distinct()
    metrics = data.metrics().select("order_id", *METRIC_COLUMNS, day_diff(APPROVED, PURCHASED).alias("approval_lag"))
    # An order's few reviews travel as one row, so that its first can stand for the order.
    reviews = data.table("order_reviews").groupBy("order_id").agg(F.collect_list(F.struct("review_score")).alias("reviews"))
    rows = pairs.join(metrics, "order_id").join(reviews, "order_id").select(
        "payment_type", *METRIC_COLUMNS, "approval_lag", F.posexplode("reviews").alias("at", "review")
    )
    rows = rows.select("*", "review.review_score", F.when(F.col("at") == 0, F.col("approval_lag")).alias("lag_once"))
    return rows.groupBy("payment_type").agg(
        F.count_if(F.col("at") == 0).alias("order_count"),
        round_ratio(F.sum("lag_once"), F.count("lag_once"), 1).alias("avg_approval_lag_days"),
        *[pearson_r(m, "review_score").alias(f"corr_{m}") for m in METRIC_COLUMNS],
    )


PAYMENT_METHOD_CONTROL_SQL = (
    METRICS_CTE_SQL
    + f""", pairs AS (SELECT DISTINCT order_id, payment_type FROM order_payments),
pm AS (SELECT p.payment_type, m.*, date_diff('day', CAST(m.order_purchase_timestamp AS DATE), CAST(m.order_approved_at AS DATE)) AS approval_lag
    FROM pairs p JOIN metrics m USING (order_id)),
a AS (SELECT payment_type, count(*) AS order_count,
        {rounded_sql('sum(approval_lag)', 'count(approval_lag)', 1)} AS avg_approval_lag_days
    FROM pm WHERE order_id IN (SELECT order_id FROM order_reviews) GROUP BY 1),
b AS (SELECT payment_type, """
    + ", ".join(f"{pearson_sql(m, 'review_score')} AS corr_{m}" for m in METRIC_COLUMNS)
    + """ FROM pm JOIN order_reviews USING (order_id) GROUP BY 1)
SELECT a.payment_type, order_count, avg_approval_lag_days, corr_total_wait, corr_logistics_time, corr_delivery_delta, corr_dispatch_speed
FROM a JOIN b USING (payment_type)"""
)
