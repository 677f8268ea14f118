"""What happened to each order: one wide row per order, why late ones were late, and what waits on each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from porchlight.functions.times import day_diff, parse_time
from porchlight.operators.orders import APPROVED, CARRIER, DELIVERED, ESTIMATED, METRIC_COLUMNS, PURCHASED
from porchlight.plans.context import METRICS_CTE_SQL, MarketData
from porchlight.plans.reviews import _parsed_sql
from porchlight.session import work_dir
from porchlight.sources.sink import write_table


def order_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per current order with its buyer, durations, value, payments and mean review score.

    Lines, payments and reviews are summed per order before they meet, so they
    never multiply each other. Orders without any of them have counts and sums of 0.
    Written as ``<out>/order_facts``, beside ``<out>/persons`` with each buyer once.
    """
    out = out or work_dir(spark, "order_facts")
    data = MarketData(spark, root)
    n = F.count(F.lit(1))
    lines = data.table("order_lines").groupBy("order_id").agg(
        n.alias("line_count"),
        F.size(F.collect_set("seller_id")).cast("long").alias("seller_count"),
        F.sum("price").alias("items_value"),
        F.sum("freight_value").alias("freight_value"),
    )
    payments = data.table("order_payments").groupBy("order_id").agg(F.sum("payment_value").alias("paid_value"))
    reviews = data.table("order_reviews").groupBy("order_id").agg(n.alias("review_count"), F.avg("review_score").alias("avg_review_score"))
    buyers = data.table("buyers").select("customer_id", "customer_unique_id", "customer_state")
    facts = data.metrics().join(lines, "order_id", "left").join(payments, "order_id", "left").join(reviews, "order_id", "left")
    facts = facts.join(buyers, "customer_id", "left").select(
        "order_id",
        "order_status",
        F.col(PURCHASED).cast("date").alias("purchase_date"),
        "customer_unique_id",
        "customer_state",
        *METRIC_COLUMNS,
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("line_count", "seller_count")),
        *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("items_value", "freight_value", "paid_value")),
        F.coalesce("review_count", F.lit(0).cast("long")).alias("review_count"),
        "avg_review_score",
    )
    write_table(data.table("buyers").select("customer_unique_id").distinct(), f"{out}/persons")
    return spark.read.parquet(write_table(facts, f"{out}/order_facts"))


ORDER_FACTS_SQL = (
    METRICS_CTE_SQL
    + """, l AS (SELECT order_id, count(*) AS line_count, count(DISTINCT seller_id) AS seller_count, sum(price) AS items_value,
        sum(freight_value) AS freight_value FROM order_lines GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid_value FROM order_payments GROUP BY 1),
r AS (SELECT order_id, count(*) AS review_count, avg(review_score) AS avg_review_score FROM order_reviews GROUP BY 1)
SELECT m.order_id, m.order_status, CAST(m.order_purchase_timestamp AS DATE) AS purchase_date, b.customer_unique_id, b.customer_state,
    m.total_wait, m.logistics_time, m.delivery_delta, m.dispatch_speed, coalesce(line_count, 0) AS line_count,
    coalesce(seller_count, 0) AS seller_count, coalesce(items_value, 0) AS items_value, coalesce(freight_value, 0) AS freight_value,
    coalesce(paid_value, 0) AS paid_value, coalesce(review_count, 0) AS review_count, avg_review_score
FROM metrics m LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id) LEFT JOIN buyers b USING (customer_id)"""
)


def late_order_causes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each late order was late because of its seller, its carrier or both.

    The seller's share is how many days after the last shipping limit of its lines
    the order was handed over. If that is all of the delay, the order would
    have come in time had it been handed over by the limit.
    """
    data = MarketData(spark, root)
    limits = data.table("order_lines").groupBy("order_id").agg(F.max(parse_time("shipping_limit_date")).alias("limit"))
    late = data.metrics().where("delivery_delta > 0").join(limits, "order_id", "left")
    over = day_diff(CARRIER, "limit")
    late = late.select("order_id", F.col("delivery_delta").alias("days_late"), F.when(over > 0, over).when(over <= 0, 0).alias("seller_days"))
    share = F.col("seller_days")
    cause = F.when(share.isNull(), "unknown").when(share >= F.col("days_late"), "seller").when(share == 0, "carrier").otherwise("both")
    return late.withColumn("cause", cause)


LATE_ORDER_CAUSES_SQL = (
    METRICS_CTE_SQL
    + f""", limits AS (SELECT order_id, max({_parsed_sql('shipping_limit_date')}) AS last FROM order_lines GROUP BY 1),
late AS (SELECT order_id, delivery_delta AS days_late,
        date_diff('day', CAST(last AS DATE), CAST(order_delivered_carrier_date AS DATE)) AS late_handover
    FROM metrics LEFT JOIN limits USING (order_id) WHERE delivery_delta > 0)
SELECT order_id, days_late, CASE WHEN late_handover IS NOT NULL THEN greatest(late_handover, 0) END AS seller_days,
    CASE WHEN late_handover IS NULL THEN 'unknown' WHEN late_handover >= days_late THEN 'seller' WHEN late_handover <= 0 THEN 'carrier' ELSE 'both' END AS cause
FROM late"""
)

# Stages in which open orders wait, and orders past their promised date.
STAGES = ("awaiting_approval", "in_dispatch", "in_transit", "overdue")


def daily_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open orders per day by what they wait for, and how many of them are overdue.

    An order enters and leaves each stage once. Those steps are counted per day, and
    a running sum over the calendar gives the backlog, so no order is repeated for
    each day it waits. Milestones that are missing or malformed were never reached.
    """
    times = MarketData(spark, root).typed_orders().where(F.col(PURCHASED).isNotNull())
    times = times.where(~F.col("order_status").isin("canceled", "unavailable") & ((F.col("order_status") != "delivered") | F.col(DELIVERED).isNotNull()))
    placed, approved, sent, arrived, promised = (F.col(c).cast("date") for c in (PURCHASED, APPROVED, CARRIER, DELIVERED, ESTIMATED))
    spans = {
        "awaiting_approval": (placed, F.least(approved, sent, arrived)),
        "in_dispatch": (F.when(approved.isNotNull(), F.greatest(placed, approved)), F.least(sent, arrived)),
        "in_transit": (F.when(sent.isNotNull(), F.greatest(placed, sent)), arrived),
        "overdue": (F.when(promised.isNotNull(), F.greatest(placed, F.date_add(promised, 1))), arrived),
    }

    def step(stage: str, day: Column, change: int, start: Column, end: Column) -> Column:
        happened = start.isNotNull() & (end.isNull() | (start < end)) & day.isNotNull()
        return F.when(happened, F.struct(day.alias("day"), F.lit(stage).alias("stage"), F.lit(change).alias("change")))

    steps = [step(s, day, change, start, end) for s, (start, end) in spans.items() for day, change in ((start, 1), (end, -1))]
    changes = times.select(F.explode(F.array(*steps)).alias("s")).where("s is not null").select("s.*")
    changes = changes.groupBy("day").agg(*(F.sum(F.when(F.col("stage") == s, F.col("change")).otherwise(0)).alias(s) for s in STAGES))
    days = times.agg(F.min(placed).alias("first"), F.max(placed).alias("last")).where("first is not null")
    days = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day, however many orders there are.
    so_far = Window.orderBy("day")
    return days.join(changes, "day", "left").select("day", *(F.coalesce(F.sum(s).over(so_far), F.lit(0).cast("long")).alias(s) for s in STAGES))


DAILY_ORDER_BACKLOG_SQL = (
    METRICS_CTE_SQL
    + """, counted AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS p, CAST(order_approved_at AS DATE) AS a, CAST(order_delivered_carrier_date AS DATE) AS c,
        CAST(order_delivered_customer_date AS DATE) AS d, CAST(order_estimated_delivery_date AS DATE) AS e
    FROM typed_orders WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
      AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS DATE) AS day FROM counted)
SELECT day, count(*) FILTER (WHERE p IS NOT NULL AND NOT coalesce(c <= day, false) AND NOT coalesce(a <= day, false)) AS awaiting_approval,
    count(*) FILTER (WHERE NOT coalesce(c <= day, false) AND a <= day) AS in_dispatch, count(*) FILTER (WHERE c <= day) AS in_transit,
    count(*) FILTER (WHERE e < day) AS overdue
FROM days LEFT JOIN counted ON p <= day AND NOT coalesce(d <= day, false) GROUP BY 1"""
)
