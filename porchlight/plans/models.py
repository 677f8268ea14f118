"""Predictive jobs: which orders end in a low review, and which will arrive late.

Both learn from the delivery facts the earlier analyses found to matter
(lateness against the promise above all) and are judged on orders held out
from training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from porchlight.functions.times import day_diff
from porchlight.operators.models import fit_and_score
from porchlight.operators.orders import APPROVED, CARRIER, DELIVERED, ESTIMATED, PURCHASED
from porchlight.plans.context import MarketData
from porchlight.session import work_dir
from porchlight.sources.sink import write_table

# Payment methods given their own indicator feature.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")
# An order whose mean review score is at most this is "low".
LOW_SCORE_MAX = 2


def _order_context(data: MarketData) -> DataFrame:
    """Per order: line, seller and payment facts plus the buyer state."""
    lines = data.table("order_lines").join(data.table("merchants").select("seller_id", "seller_state"), "seller_id", "left")
    per_lines = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.sum("price").alias("items_value"),
        F.sum("freight_value").alias("freight_value"),
        F.min("seller_state").alias("seller_state"),
    )
    payments = data.table("order_payments").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_installments").alias("max_installments"),
        *[F.max((F.col("payment_type") == t).cast("int")).alias(f"pays_{t}") for t in PAYMENT_TYPES],
    )
    buyers = data.table("buyers").select("customer_id", "customer_state")
    orders = data.metrics().join(buyers, "customer_id", "left")
    return orders.join(per_lines, "order_id", "left").join(payments, "order_id", "left").withColumn(
        "cross_state", (F.col("seller_state") != F.col("customer_state")).cast("int")
    )


def low_score_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores with label and holdout flag, for evaluation."""
    data = MarketData(spark, root)
    labels = (
        data.table("order_reviews")
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("mean_score"))
        .where(F.col("mean_score").isNotNull())
        .select("order_id", (F.col("mean_score") <= LOW_SCORE_MAX).cast("int").alias("is_low"))
    )
    rows = _order_context(data).join(labels, "order_id").withColumns(
        {
            "undelivered": F.col("delivery_delta").isNull().cast("int"),
            "late_days": F.greatest(F.col("delivery_delta"), F.lit(0)),
            "is_late": (F.col("delivery_delta") > 0).cast("int"),
        }
    )
    numeric = [
        "total_wait", "logistics_time", "delivery_delta", "dispatch_speed", "undelivered", "late_days", "is_late",
        "line_count", "seller_count", "items_value", "freight_value", "payment_count", "max_installments",
        "cross_state", *[f"pays_{t}" for t in PAYMENT_TYPES],
    ]
    return fit_and_score(
        rows, "order_id", "is_low", numeric, ["order_status", "customer_state", "seller_state"], "p_low",
        work_table=f"{work_dir(spark, 'low_score_model')}/features",
    )


def low_score_model(spark: SparkSession, root: str) -> DataFrame:
    """P(low review) for every reviewed current order, from facts known at delivery."""
    return low_score_scores(spark, root).select("order_id", "p_low")


def known_late_rate(orders: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``orders`` with the number of earlier deliveries of the same ``keys`` and how many were late.

    Only deliveries before the day of an order's own handoff count. They are summed
    per day first, so a running sum sees one row per group and day.
    """
    none = F.lit(0).cast("long")
    delivered = orders.where("is_late is not null").groupBy(*keys, F.col("delivered_day").alias("day"))
    delivered = delivered.agg(F.count(F.lit(1)).alias("n"), F.sum("is_late").alias("late"))
    asked = orders.select(*keys, F.col("handoff_day").alias("day")).distinct().select("*", none.alias("n"), none.alias("late"))
    days = delivered.unionByName(asked).groupBy(*keys, "day").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    before = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    known = days.select(
        *keys,
        F.col("day").alias("handoff_day"),
        F.coalesce(F.sum("n").over(before), none).alias(f"{name}_known"),
        F.coalesce(F.sum("late").over(before), none).alias(f"{name}_late"),
    )
    return orders.join(known, [*keys, "handoff_day"], "left")


def late_delivery_features(spark: SparkSession, root: str, smoothing: float = 20.0) -> DataFrame:
    """What is known of each order when the carrier takes it over, and whether it came late.

    Besides its own timing that is how often its main seller, its route and its
    buyer's state had delivered late until the day before. Small groups are
    drawn toward the rate of all orders known by then, as if ``smoothing`` more
    orders had gone that way.
    """
    data = MarketData(spark, root)
    ctx = _order_context(data).where(
        F.col(CARRIER).isNotNull() & F.col(ESTIMATED).isNotNull() & F.col(PURCHASED).isNotNull()
    )
    main_seller = data.table("order_lines").groupBy("order_id").agg(F.min("seller_id").alias("main_seller"))
    orders = ctx.join(main_seller, "order_id", "left").select(
        "order_id", "line_count", "seller_count", "items_value", "freight_value", "cross_state",
        day_diff(APPROVED, PURCHASED).alias("approval_days"),
        day_diff(CARRIER, APPROVED).alias("dispatch_days"),
        day_diff(ESTIMATED, PURCHASED).alias("promised_days"),
        day_diff(ESTIMATED, CARRIER).alias("slack_at_handoff"),
        F.month(PURCHASED).cast("string").alias("purchase_month"),
        F.when(F.col("delivery_delta").isNotNull(), (F.col("delivery_delta") > 0).cast("int")).alias("is_late"),
        *(F.coalesce(c, F.lit("unknown")).alias(c) for c in ("main_seller", "seller_state", "customer_state")),
        F.col(CARRIER).cast("date").alias("handoff_day"),
        F.col(DELIVERED).cast("date").alias("delivered_day"),
        F.lit("all").alias("everywhere"),
    )
    # Written once, as each rate reads it again.
    rows = spark.read.parquet(write_table(orders, f"{work_dir(spark, 'late_delivery_model')}/orders"))
    groups = {"all": ["everywhere"], "seller": ["main_seller"], "route": ["seller_state", "customer_state"], "state": ["customer_state"]}
    for name, keys in groups.items():
        rows = known_late_rate(rows, keys, name)
    prior = F.coalesce(F.try_divide("all_late", "all_known"), F.lit(0.0))
    rates = {
        f"{name}_late_rate": (F.col(f"{name}_late") + smoothing * prior) / (F.col(f"{name}_known") + smoothing)
        for name in groups if name != "all"
    }
    return rows.withColumns(rates).drop("everywhere", "delivered_day", *(f"{n}_{c}" for n in groups for c in ("late", "known")))


def late_delivery_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores with label and holdout flag, for evaluation. The last fifth of the orders handed over is held out."""
    rows = late_delivery_features(spark, root)
    last = rows.select(F.percentile_approx(F.unix_date("handoff_day"), 0.8)).scalar()
    numeric = [
        "approval_days", "dispatch_days", "promised_days", "slack_at_handoff", "line_count", "seller_count",
        "items_value", "freight_value", "cross_state", "seller_late_rate", "route_late_rate", "state_late_rate",
    ]
    return fit_and_score(
        rows, "order_id", "is_late", numeric, ["customer_state", "seller_state", "purchase_month"], "p_late",
        work_table=f"{work_dir(spark, 'late_delivery_model')}/features", holdout=F.unix_date("handoff_day") > last,
    )


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """At carrier handoff, P(the order arrives after its promised date), for every handed-off order.

    ``is_late`` is the outcome where the order has been delivered, NULL otherwise.
    """
    return late_delivery_scores(spark, root).select("order_id", "p_late", F.col("is_late").cast("boolean").alias("is_late"))
