"""Logistics versus reviews: delivery metrics, their link to scores, and order timelines.

Every job here starts from current orders (the latest export of each order)
with strictly parsed milestone times. Undelivered orders keep NULL metrics:
histograms put them in the slowest bucket, correlations skip them per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.functions.buckets import DELTA_BUCKETS, WAIT_BUCKETS
from porchlight.functions.rounding import round_ratio
from porchlight.functions.stats import pearson_r
from porchlight.functions.times import day_diff, parse_time
from porchlight.operators.distribution import categorical_share, distribution, outcome_by_bucket, share_of_total
from porchlight.operators.orders import (
    APPROVED,
    CARRIER,
    DELIVERED,
    ESTIMATED,
    METRIC_COLUMNS,
    ORDER_TIME_COLUMNS,
    PURCHASED,
    conform_order_times,
    current_orders,
)
from porchlight.plans.context import METRICS_CTE_SQL, MarketData, pearson_sql, rounded_sql
from porchlight.session import work_dir
from porchlight.sources.sink import write_table

# ---------------------------------------------------------------- operators over DataFrames


def correlate_with_score(rows: DataFrame, metrics=METRIC_COLUMNS, score: str = "review_score", nulls="per_column"):
    """One row with corr_<metric> for each metric against the score."""
    return rows.agg(*[pearson_r(m, score, nulls).alias(f"corr_{m}") for m in metrics])


def summarize(metrics: DataFrame, columns=("total_wait", "delivery_delta")) -> DataFrame:
    """min_, max_ and avg_ (1 place) of each column over its non-NULL values."""
    aggs = []
    for c in columns:
        aggs += [
            F.min(c).alias(f"min_{c}"),
            F.max(c).alias(f"max_{c}"),
            round_ratio(F.sum(c), F.count(c), 1).alias(f"avg_{c}"),
        ]
    return metrics.agg(*aggs)


def timeliness_outcome(delta: str = "delivery_delta"):
    d = F.col(delta)
    return (
        F.when(d < 0, F.lit("early"))
        .when(d == 0, F.lit("on_time"))
        .when(d > 0, F.lit("late"))
        .otherwise(F.lit("undelivered"))
    )


def overdue_orders(typed_current: DataFrame, as_of) -> DataFrame:
    """Open orders with no valid delivery time whose promised date is before as_of's date."""
    as_of_day = F.to_date(as_of)
    est_day = F.col(ESTIMATED).cast("date")
    return typed_current.where(
        F.col(DELIVERED).isNull()
        & ~F.col("order_status").isin("canceled", "unavailable")
        & est_day.isNotNull()
        & (est_day < as_of_day)
    ).select(
        "order_id",
        "customer_id",
        "order_status",
        F.datediff(as_of_day, est_day).cast("bigint").alias("days_overdue"),
    )


def timeline_failures(current: DataFrame) -> DataFrame:
    """Current orders, times still text, with the first timeline rule they fail as ``reason`` (NULL when none)."""
    typed = current.withColumns({f"_time_{c}": parse_time(c) for c in ORDER_TIME_COLUMNS})
    p, a, c, d = (F.col(f"_time_{x}") for x in (PURCHASED, APPROVED, CARRIER, DELIVERED))
    bad_time = reduce(
        lambda acc, x: acc | x,
        [
            F.col(col).isNotNull() & (F.col(col) != "") & F.col(f"_time_{col}").isNull()
            for col in ORDER_TIME_COLUMNS
        ],
    )
    out_of_order = F.coalesce(a < p, F.lit(False)) | F.coalesce(c < a, F.lit(False)) | F.coalesce(d < c, F.lit(False))
    delivered_status = F.col("order_status") == "delivered"
    reason = (
        F.when(p.isNull(), F.lit("bad_purchase"))
        .when(bad_time, F.lit("bad_time"))
        .when(d.isNotNull() & c.isNull(), F.lit("delivered_without_carrier"))
        .when(out_of_order, F.lit("out_of_order"))
        .when((delivered_status & d.isNull()) | (d.isNotNull() & ~delivered_status), F.lit("status_mismatch"))
    )
    return typed.select(*current.columns, reason.alias("reason"))


# ---------------------------------------------------------------- jobs


def delivery_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Whole-day wait, logistics, promise-accuracy and dispatch durations per current order."""
    return MarketData(spark, root).metrics().select("order_id", *METRIC_COLUMNS)


DELIVERY_METRICS_SQL = METRICS_CTE_SQL + "SELECT order_id, total_wait, logistics_time, delivery_delta, dispatch_speed FROM metrics"


def reviewed_rows(data: MarketData) -> DataFrame:
    """Current orders with metrics joined to their reviews: one row per review."""
    return data.metrics().join(data.table("order_reviews").select("order_id", "review_score"), "order_id")


def logistics_review_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of each delivery metric with the review score, over review rows."""
    return correlate_with_score(reviewed_rows(MarketData(spark, root)))


LOGISTICS_REVIEW_CORRELATION_SQL = (
    METRICS_CTE_SQL
    + "SELECT "
    + ", ".join(f"{pearson_sql(m, 'review_score')} AS corr_{m}" for m in METRIC_COLUMNS)
    + " FROM metrics JOIN order_reviews USING (order_id)"
)


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Min, max and mean (1 place) of total wait and delivery delta over current orders."""
    return summarize(MarketData(spark, root).metrics())


DELIVERY_SUMMARY_SQL = (
    METRICS_CTE_SQL
    + "SELECT "
    + ", ".join(
        f"min({c}) AS min_{c}, max({c}) AS max_{c}, {rounded_sql(f'sum({c})', f'count({c})', 1)} AS avg_{c}"
        for c in ("total_wait", "delivery_delta")
    )
    + " FROM metrics"
)


def total_wait_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders per customer-wait bucket with each bucket's share of current orders."""
    return distribution(MarketData(spark, root).metrics(), "total_wait", WAIT_BUCKETS, "total_wait_bucket")


def _bucket_case_sql(col: str, scheme) -> str:
    parts = [f"WHEN {col} <= {bound} THEN '{label}'" for bound, label in scheme if bound is not None]
    return "CASE " + " ".join(parts) + f" ELSE '{scheme[-1][1]}' END"


def _distribution_sql(col: str, scheme, label: str) -> str:
    return (
        METRICS_CTE_SQL
        + f"""SELECT {label}, order_count, {rounded_sql('100 * order_count', 'sum(order_count) OVER ()', 1)} AS pct
FROM (SELECT {_bucket_case_sql(col, scheme)} AS {label}, count(*) AS order_count FROM metrics GROUP BY 1)
ORDER BY 1"""
    )


TOTAL_WAIT_DISTRIBUTION_SQL = _distribution_sql("total_wait", WAIT_BUCKETS, "total_wait_bucket")


def delivery_delta_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders per delivery-delta bucket with each bucket's share of current orders."""
    return distribution(MarketData(spark, root).metrics(), "delivery_delta", DELTA_BUCKETS, "delivery_delta_bucket")


DELIVERY_DELTA_DISTRIBUTION_SQL = _distribution_sql("delivery_delta", DELTA_BUCKETS, "delivery_delta_bucket")


def review_by_delivery_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Review rows and mean score (2 places) per delivery-delta bucket.

    Shows the satisfaction cliff at the first day late. Undelivered orders
    fall in the last bucket.
    """
    return outcome_by_bucket(
        reviewed_rows(MarketData(spark, root)), "delivery_delta", "review_score", DELTA_BUCKETS, "delivery_delta_bucket"
    )


REVIEW_BY_DELIVERY_BUCKET_SQL = (
    METRICS_CTE_SQL
    + f"""SELECT {_bucket_case_sql('delivery_delta', DELTA_BUCKETS)} AS delivery_delta_bucket,
    count(*) AS order_count,
    {rounded_sql('sum(review_score)', 'count(review_score)', 2)} AS avg_review_score
FROM metrics JOIN order_reviews USING (order_id)
GROUP BY 1 ORDER BY 1"""
)


def delivery_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of current orders with a valid delivery time, hence usable for delivery analysis."""
    total = F.count(F.lit(1))
    delivered = F.count(DELIVERED)
    return (
        MarketData(spark, root)
        .typed_orders()
        .agg(
            total.alias("total"),
            delivered.alias("delivered"),
            round_ratio(delivered * F.lit(100), total, 1).alias("pct_usable"),
        )
    )


DELIVERY_COMPLETENESS_SQL = (
    METRICS_CTE_SQL
    + f"""SELECT count(*) AS total, count(order_delivered_customer_date) AS delivered,
    {rounded_sql('100 * count(order_delivered_customer_date)', 'count(*)', 1)} AS pct_usable FROM typed_orders"""
)


def platform_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of early, on-time, late and undelivered current orders."""
    metrics = MarketData(spark, root).metrics()
    grouped = metrics.groupBy(timeliness_outcome().alias("outcome")).agg(F.count(F.lit(1)).alias("order_count"))
    return grouped.withColumn("pct", share_of_total("order_count")).orderBy("outcome")


PLATFORM_TIMELINESS_SQL = (
    METRICS_CTE_SQL
    + f"""SELECT outcome, order_count, {rounded_sql('100 * order_count', 'sum(order_count) OVER ()', 1)} AS pct
FROM (SELECT CASE WHEN delivery_delta < 0 THEN 'early' WHEN delivery_delta = 0 THEN 'on_time'
                  WHEN delivery_delta > 0 THEN 'late' ELSE 'undelivered' END AS outcome,
             count(*) AS order_count FROM metrics GROUP BY 1)
ORDER BY 1"""
)


def delay_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Mean approval, seller-dispatch and carrier-transit days for late and other orders.

    Only orders whose five milestone times all parse are used.
    """
    m = MarketData(spark, root).metrics()
    complete = reduce(lambda acc, c: acc & F.col(c).isNotNull(), ORDER_TIME_COLUMNS, F.lit(True))
    legs = m.where(complete).select(
        (F.col("delivery_delta") > 0).alias("is_late"),
        day_diff(APPROVED, PURCHASED).alias("approval"),
        day_diff(CARRIER, APPROVED).alias("dispatch"),
        day_diff(DELIVERED, CARRIER).alias("transit"),
    )
    n = F.count(F.lit(1))
    return legs.groupBy("is_late").agg(
        n.alias("order_count"),
        round_ratio(F.sum("approval"), F.count("approval"), 1).alias("avg_approval_days"),
        round_ratio(F.sum("dispatch"), F.count("dispatch"), 1).alias("avg_dispatch_days"),
        round_ratio(F.sum("transit"), F.count("transit"), 1).alias("avg_transit_days"),
    )


DELAY_ATTRIBUTION_SQL = (
    METRICS_CTE_SQL
    + """, legs AS (
    SELECT delivery_delta > 0 AS is_late,
        date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_approved_at AS DATE)) AS approval,
        date_diff('day', CAST(order_approved_at AS DATE), CAST(order_delivered_carrier_date AS DATE)) AS dispatch,
        date_diff('day', CAST(order_delivered_carrier_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS transit
    FROM metrics
    WHERE order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
      AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
      AND order_estimated_delivery_date IS NOT NULL)
SELECT is_late, count(*) AS order_count, """
    + ", ".join(f"{rounded_sql(f'sum({c})', f'count({c})', 1)} AS avg_{c}_days" for c in ("approval", "dispatch", "transit"))
    + " FROM legs GROUP BY is_late"
)


def monthly_delivery_trend(spark: SparkSession, root: str) -> DataFrame:
    """Orders, deliveries, late deliveries and mean delta per purchase month."""
    m = MarketData(spark, root).metrics().where(F.col(PURCHASED).isNotNull())
    delivered = F.count("delivery_delta")
    late = F.count_if(F.col("delivery_delta") > 0)
    return (
        m.groupBy(F.date_format(PURCHASED, "yyyy-MM").alias("purchase_month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            delivered.alias("delivered_count"),
            late.alias("late_count"),
            round_ratio(late * F.lit(100), delivered, 1).alias("pct_late"),
            round_ratio(F.sum("delivery_delta"), delivered, 1).alias("avg_delivery_delta"),
        )
        .orderBy("purchase_month")
    )


MONTHLY_DELIVERY_TREND_SQL = (
    METRICS_CTE_SQL
    + f"""SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS order_count,
    count(delivery_delta) AS delivered_count, count(*) FILTER (WHERE delivery_delta > 0) AS late_count,
    {rounded_sql('100 * count(*) FILTER (WHERE delivery_delta > 0)', 'count(delivery_delta)', 1)} AS pct_late,
    {rounded_sql('sum(delivery_delta)', 'count(delivery_delta)', 1)} AS avg_delivery_delta
FROM metrics WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1"""
)


def review_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per score (missing scores as their own row) with each score's share."""
    reviews = MarketData(spark, root).table("order_reviews")
    return categorical_share(reviews, "review_score", "review_score", "review_count")


REVIEW_SCORE_DISTRIBUTION_SQL = f"""SELECT review_score, review_count,
    {rounded_sql('100 * review_count', 'sum(review_count) OVER ()', 1)} AS pct
FROM (SELECT review_score, count(*) AS review_count FROM order_reviews GROUP BY 1) ORDER BY 1 NULLS FIRST"""


def overdue_open_orders(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Undelivered open orders already past their promised date, with days overdue.

    ``as_of`` defaults to the latest export time in the data (a scalar
    subquery evaluated once by Spark, not collected by the caller).
    """
    data = MarketData(spark, root)
    if as_of is None:
        as_of_col = data.table("shop_orders").select(F.max("exported_at")).scalar()
    else:
        as_of_col = F.lit(as_of)
    return overdue_orders(data.typed_orders(), as_of_col)


OVERDUE_OPEN_ORDERS_SQL = (
    METRICS_CTE_SQL
    + """SELECT order_id, customer_id, order_status,
    date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST((SELECT max(exported_at) FROM shop_orders) AS DATE)) AS days_overdue
FROM typed_orders
WHERE order_delivered_customer_date IS NULL AND order_status NOT IN ('canceled', 'unavailable')
  AND CAST(order_estimated_delivery_date AS DATE) < CAST((SELECT max(exported_at) FROM shop_orders) AS DATE)"""
)


def order_timeline_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine current orders whose timeline is unusable or impossible.

    Writes ``<out>/quarantine`` (order_id, reason: the first failing rule) and
    ``<out>/validated`` (current orders passing every rule), and returns the
    quarantine table as written.
    """
    out = out or work_dir(spark, "order_timeline_validation")
    checked = timeline_failures(MarketData(spark, root).current_orders())
    # The rules run once: both outputs are cut from one written table.
    write_table(checked, f"{out}/checked")
    written = spark.read.parquet(f"{out}/checked")
    write_table(written.where(F.col("reason").isNotNull()).select("order_id", "reason"), f"{out}/quarantine")
    write_table(written.where(F.col("reason").isNull()).drop("reason"), f"{out}/validated")
    return spark.read.parquet(f"{out}/quarantine")


ORDER_TIMELINE_VALIDATION_SQL = (
    "WITH"
    + METRICS_CTE_SQL.split("WITH", 1)[1].split("metrics AS (")[0].rstrip().rstrip(",")
    + """,
texts AS (SELECT order_id, order_purchase_timestamp AS t1, order_approved_at AS t2, order_delivered_carrier_date AS t3,
                 order_delivered_customer_date AS t4, order_estimated_delivery_date AS t5 FROM current_orders),
checked AS (
  SELECT o.order_id,
    CASE
      WHEN o.order_purchase_timestamp IS NULL THEN 'bad_purchase'
      WHEN (t1 <> '' AND o.order_purchase_timestamp IS NULL) OR (t2 <> '' AND o.order_approved_at IS NULL)
        OR (t3 <> '' AND o.order_delivered_carrier_date IS NULL) OR (t4 <> '' AND o.order_delivered_customer_date IS NULL)
        OR (t5 <> '' AND o.order_estimated_delivery_date IS NULL) THEN 'bad_time'
      WHEN o.order_delivered_customer_date IS NOT NULL AND o.order_delivered_carrier_date IS NULL THEN 'delivered_without_carrier'
      WHEN coalesce(o.order_approved_at < o.order_purchase_timestamp, false)
        OR coalesce(o.order_delivered_carrier_date < o.order_approved_at, false)
        OR coalesce(o.order_delivered_customer_date < o.order_delivered_carrier_date, false) THEN 'out_of_order'
      WHEN (o.order_status = 'delivered' AND o.order_delivered_customer_date IS NULL)
        OR (o.order_delivered_customer_date IS NOT NULL AND o.order_status <> 'delivered') THEN 'status_mismatch'
    END AS reason
  FROM typed_orders o JOIN texts USING (order_id))
SELECT order_id, reason FROM checked WHERE reason IS NOT NULL"""
)


def typed_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every order export row with its five milestone times parsed to TIMESTAMP_NTZ."""
    shop = MarketData(spark, root).table("shop_orders")
    return conform_order_times(shop).select(
        "order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS, "exported_at"
    )


TYPED_CONFORM_SQL = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d')) END AS {c}"
        for c in ORDER_TIME_COLUMNS
    )
    + ", exported_at FROM shop_orders"
)


def order_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current orders: the latest export of each order, all columns unchanged."""
    return current_orders(MarketData(spark, root).table("shop_orders"))


CURRENT_ORDERS_SNAPSHOT_SQL = (
    "SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1"
)


# ---------------------------------------------------------------- end-to-end report


def _long(df: DataFrame, section: str, bucket: str | None) -> DataFrame:
    values = [c for c in df.columns if c != bucket]
    typed = df.select(
        (F.col(bucket) if bucket else F.lit(None).cast("string")).alias("bucket"),
        *[F.col(c).cast("double").alias(c) for c in values],
    )
    return typed.unpivot("bucket", values, "metric", "value").select(
        F.lit(section).alias("section"), "bucket", "metric", "value"
    )


def logistics_review_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The logistics-versus-reviews analysis end to end, as one long table.

    Current orders with their metrics are written once (``<out>/order_metrics``)
    and every result is computed from that table, so the snapshot and the time
    parsing run once; each result is written as ``<out>/<section>``. Returns
    one row per (section, bucket, metric) with the value as a double.
    """
    out = out or work_dir(spark, "logistics_review_report")
    data = MarketData(spark, root)
    write_table(data.metrics(), f"{out}/order_metrics")
    metrics = spark.read.parquet(f"{out}/order_metrics")
    reviewed = metrics.join(data.table("order_reviews").select("order_id", "review_score"), "order_id")
    results = {
        "logistics_review_correlation": (correlate_with_score(reviewed), None),
        "delivery_summary": (summarize(metrics), None),
        "total_wait_distribution": (
            distribution(metrics, "total_wait", WAIT_BUCKETS, "total_wait_bucket"),
            "total_wait_bucket",
        ),
        "delivery_delta_distribution": (
            distribution(metrics, "delivery_delta", DELTA_BUCKETS, "delivery_delta_bucket"),
            "delivery_delta_bucket",
        ),
        "review_by_delivery_bucket": (
            outcome_by_bucket(reviewed, "delivery_delta", "review_score", DELTA_BUCKETS, "delivery_delta_bucket"),
            "delivery_delta_bucket",
        ),
    }
    parts = []
    for section, (df, bucket) in results.items():
        write_table(df, f"{out}/{section}")
        parts.append(_long(spark.read.parquet(f"{out}/{section}"), section, bucket))
    return reduce(DataFrame.unionByName, parts)
