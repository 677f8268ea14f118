"""Delivery promises: open orders that may miss theirs, and new promises tested on the past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from porchlight.functions.rounding import round_ratio
from porchlight.functions.times import day_diff
from porchlight.operators.orders import DELIVERED, ESTIMATED, PURCHASED
from porchlight.plans.context import METRICS_CTE_SQL, MarketData, rounded_sql
from porchlight.plans.regions import ROUTE, route_orders
from porchlight.session import work_dir
from porchlight.sources.sink import write_table

# A new promise is the wait that this percentage of a route's deliveries kept to.
PROMISE_PCT = 90
MIN_DELIVERIES = 10


def waits_at_least(deliveries: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, ``waits``: each total_wait with the number of deliveries that took as long or longer.

    Deliveries are counted per wait first, so a group has one entry per number of days.
    """
    counted = deliveries.groupBy(*keys, "total_wait").agg(F.count(F.lit(1)).alias("n"))
    longer = Window.partitionBy(*keys).orderBy(F.desc("total_wait"))
    running = counted.withColumn("n", F.sum("n").over(longer))
    return running.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("total_wait", "n"))).alias("waits"))


def count_at_least(waits, days):
    """How many deliveries took ``days`` or longer."""
    return F.coalesce(F.get(F.filter(waits, lambda x: x["total_wait"] >= days), F.lit(0))["n"], F.lit(0))


def at_risk_open_orders(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Open orders whose promised date is still to come, with the chance that they miss it.

    Of the deliveries to the same state that took at least as long as the order has
    waited already, the chance is the share that took longer than promised. Only
    what had happened by ``as_of`` counts (default: the latest purchase).
    Orders without a buyer, or waiting longer than any delivery, have no chance.
    """
    data = MarketData(spark, root)
    orders = data.metrics()
    now = F.lit(as_of).cast("timestamp_ntz") if as_of else orders.select(F.max(PURCHASED)).scalar()
    state = data.table("buyers").select("customer_id", "customer_state")
    arrived = F.coalesce(F.col(DELIVERED) <= now, F.lit(False))
    never = F.col("order_status").isin("canceled", "unavailable") | ((F.col("order_status") == "delivered") & F.col(DELIVERED).isNull())
    still_open = ~arrived & ~never & (F.col(PURCHASED) <= now) & (day_diff(ESTIMATED, now) >= 0)

    deliveries = orders.where(arrived & F.col("total_wait").isNotNull()).select("customer_id", "total_wait").join(state, "customer_id")
    waits = waits_at_least(deliveries, ["customer_state"])
    waiting = orders.where(still_open).select(
        "order_id",
        "customer_id",
        day_diff(ESTIMATED, now).alias("days_left"),
        day_diff(now, PURCHASED).alias("waited"),
        day_diff(ESTIMATED, PURCHASED).alias("promised"),
    )
    late = count_at_least(F.col("waits"), F.col("promised") + 1).cast("double")
    return waiting.join(state, "customer_id", "left").join(waits, "customer_state", "left").select(
        "order_id", "customer_id", "days_left", F.try_divide(late, count_at_least(F.col("waits"), F.col("waited"))).alias("p_late")
    )


AT_RISK_OPEN_ORDERS_SQL = (
    METRICS_CTE_SQL
    + """, now AS (SELECT max(order_purchase_timestamp) AS t, CAST(max(order_purchase_timestamp) AS DATE) AS d FROM typed_orders),
past AS (SELECT b.customer_state, m.total_wait FROM metrics m JOIN buyers b USING (customer_id), now
    WHERE m.order_delivered_customer_date <= now.t AND m.total_wait IS NOT NULL),
waiting AS (SELECT o.*, b.customer_state, now.d,
        date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_estimated_delivery_date AS DATE)) AS promised
    FROM typed_orders o LEFT JOIN buyers b USING (customer_id), now
    WHERE order_purchase_timestamp <= now.t AND coalesce(order_delivered_customer_date > now.t, true)
      AND CAST(order_estimated_delivery_date AS DATE) >= now.d AND order_status NOT IN ('canceled', 'unavailable')
      AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL))
SELECT order_id, customer_id, date_diff('day', d, CAST(order_estimated_delivery_date AS DATE)) AS days_left,
    (SELECT count(*) FILTER (WHERE total_wait > w.promised)::DOUBLE / nullif(count(*), 0) FROM past p
     WHERE p.customer_state = w.customer_state AND p.total_wait >= date_diff('day', CAST(w.order_purchase_timestamp AS DATE), w.d)) AS p_late
FROM waiting w"""
)


def promised_days(waits: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``n`` deliveries by ``total_wait``: their number and the wait that PROMISE_PCT of them kept to."""
    shorter = Window.partitionBy(*keys).orderBy("total_wait")
    ranked = waits.withColumns({"kept": F.sum("n").over(shorter), "deliveries": F.sum("n").over(Window.partitionBy(*keys))})
    enough = F.col("kept") * 100 >= F.col("deliveries") * PROMISE_PCT
    return ranked.groupBy(*keys).agg(F.max("deliveries").alias("deliveries"), F.min(F.when(enough, F.col("total_wait"))).alias("new_days"))


def promise_recalibration_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per route, how new delivery promises would have done on the orders placed after they were set.

    At the start of each month a route promises the wait that nine in ten of its
    deliveries so far kept to, given ten or more. That month's orders are
    held against it and against the date they were promised. The promises learned from
    all deliveries are written as ``<out>/route_promises``.
    """
    out = out or work_dir(spark, "promise_recalibration_backtest")
    orders = MarketData(spark, root).metrics().where(F.col("total_wait").isNotNull() & F.col("delivery_delta").isNotNull())
    pairs = route_orders(
        MarketData(spark, root),
        orders.select(
            "order_id", "customer_id", "total_wait", day_diff(ESTIMATED, PURCHASED).alias("old_days"),
            F.trunc(F.col(PURCHASED).cast("date"), "month").alias("month"), F.trunc(F.col(DELIVERED).cast("date"), "month").alias("delivered"),
        ),
    )
    # From here on the rows are bounded by routes, months and days, not by orders.
    counted = pairs.groupBy(*ROUTE, "month", "delivered", "total_wait", "old_days").agg(F.count(F.lit(1)).alias("n"))
    write_table(counted, f"{out}/route_waits")
    counted = spark.read.parquet(f"{out}/route_waits")
    waits = counted.groupBy(*ROUTE, "delivered", "total_wait").agg(F.sum("n").alias("n"))
    write_table(promised_days(waits.groupBy(*ROUTE, "total_wait").agg(F.sum("n").alias("n")), ROUTE), f"{out}/route_promises")

    known = counted.select(*ROUTE, "month").distinct().join(waits, ROUTE).where("delivered < month")
    known = promised_days(known.groupBy(*ROUTE, "month", "total_wait").agg(F.sum("n").alias("n")), [*ROUTE, "month"])
    tested = counted.join(known.where(F.col("deliveries") >= MIN_DELIVERIES), [*ROUTE, "month"])
    n = F.sum("n")
    return tested.groupBy(*ROUTE).agg(
        n.alias("tested_orders"),
        F.sum(F.when(F.col("total_wait") > F.col("old_days"), F.col("n")).otherwise(0)).alias("old_late_count"),
        F.sum(F.when(F.col("total_wait") > F.col("new_days"), F.col("n")).otherwise(0)).alias("new_late_count"),
        round_ratio(F.sum(F.col("old_days") * F.col("n")), n, 1).alias("avg_old_days"),
        round_ratio(F.sum(F.col("new_days") * F.col("n")), n, 1).alias("avg_new_days"),
    )


PROMISE_RECALIBRATION_BACKTEST_SQL = (
    METRICS_CTE_SQL
    + f""", pairs AS (
    SELECT DISTINCT s.seller_state, b.customer_state, m.order_id, m.total_wait, m.delivery_delta,
        date_trunc('month', m.order_purchase_timestamp) AS month, m.order_delivered_customer_date AS delivered,
        date_diff('day', CAST(m.order_purchase_timestamp AS DATE), CAST(m.order_estimated_delivery_date AS DATE)) AS old_days
    FROM order_lines l JOIN merchants s USING (seller_id) JOIN metrics m USING (order_id) JOIN buyers b ON b.customer_id = m.customer_id
    WHERE m.total_wait IS NOT NULL AND m.delivery_delta IS NOT NULL),
known AS (
    SELECT seller_state, customer_state, p.month, count(*) AS deliveries, quantile_disc(total_wait, 0.9) AS new_days
    FROM pairs q JOIN (SELECT DISTINCT seller_state, customer_state, month FROM pairs) p USING (seller_state, customer_state)
    WHERE q.delivered < p.month GROUP BY ALL)
SELECT seller_state, customer_state, count(*) AS tested_orders, count(*) FILTER (WHERE delivery_delta > 0) AS old_late_count,
    count(*) FILTER (WHERE total_wait > new_days) AS new_late_count,
    {rounded_sql('sum(old_days)', 'count(*)', 1)} AS avg_old_days, {rounded_sql('sum(new_days)', 'count(*)', 1)} AS avg_new_days
FROM pairs JOIN known USING (seller_state, customer_state, month) WHERE deliveries >= 10 GROUP BY 1, 2"""
)
