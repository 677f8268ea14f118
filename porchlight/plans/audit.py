"""Data-quality audit: table sizes, key uniqueness, missing values and orphan rows.

Counts on order exports are over raw rows (repeats and earlier exports
included), because the audit describes what arrived, not current orders. A
value is missing when NULL or empty text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.functions.rounding import round_ratio
from porchlight.functions.times import parse_time
from porchlight.operators.quality import is_missing, key_check, null_profile, orphan_count, row_counts
from porchlight.plans.context import MarketData, rounded_sql
from porchlight.session import work_dir
from porchlight.sources.sink import write_table
from porchlight.sources.tables import MARKET_TABLES

# Profiled columns per table: alias -> column.
NULL_PROFILES = {
    "buyers": {"customer_id": "customer_id", "zip_code": "customer_zip_code_prefix"},
    "zip_points": {"zip_code": "geolocation_zip_code_prefix"},
    "order_lines": {"order_id": "order_id", "seller_id": "seller_id", "product_id": "product_id"},
    "order_payments": {"order_id": "order_id"},
    "order_reviews": {"order_id": "order_id", "review_score": "review_score"},
    "shop_orders": {
        "order_id": "order_id",
        "customer_id": "customer_id",
        "approved": "order_approved_at",
        "delivered_carrier": "order_delivered_carrier_date",
        "delivered_customer": "order_delivered_customer_date",
        "estimated": "order_estimated_delivery_date",
    },
    "products": {"product_id": "product_id", "category": "product_category_name"},
    "merchants": {"seller_id": "seller_id", "zip_code": "seller_zip_code_prefix"},
}

# Orphan checks: name -> (child table, parent table, key column).
ORPHAN_CHECKS = {
    "orphans_lines_orders": ("order_lines", "shop_orders", "order_id"),
    "orphans_reviews_orders": ("order_reviews", "shop_orders", "order_id"),
    "orphans_payments_orders": ("order_payments", "shop_orders", "order_id"),
    "orphans_orders_buyers": ("shop_orders", "buyers", "customer_id"),
    "orphans_lines_merchants": ("order_lines", "merchants", "seller_id"),
    "orphans_lines_products": ("order_lines", "products", "product_id"),
}

# Key checks: name -> (table, key column, output alias).
KEY_CHECKS = {
    "key_check_customers": ("buyers", "customer_id", "distinct_customers"),
    "key_check_orders": ("shop_orders", "order_id", "distinct_orders"),
}


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each of the nine marketplace tables, repeats and NULL rows included."""
    data = MarketData(spark, root)
    return row_counts({t: data.table(t) for t in MARKET_TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in MARKET_TABLES)


def _key_job(name):
    table, key, alias = KEY_CHECKS[name]

    def job(spark: SparkSession, root: str) -> DataFrame:
        return key_check(MarketData(spark, root).table(table), key, alias)

    job.__name__ = name
    job.__doc__ = f"Rows of {table} against distinct non-NULL {key} values."
    return job


key_check_customers = _key_job("key_check_customers")
key_check_orders = _key_job("key_check_orders")
KEY_CHECK_CUSTOMERS_SQL = "SELECT count(*) AS total, count(DISTINCT customer_id) AS distinct_customers FROM buyers"
KEY_CHECK_ORDERS_SQL = "SELECT count(*) AS total, count(DISTINCT order_id) AS distinct_orders FROM shop_orders"


def _null_job(table):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return null_profile(MarketData(spark, root).table(table), NULL_PROFILES[table])

    job.__name__ = f"nulls_{table}"
    job.__doc__ = f"Missing (NULL or empty) values of the profiled columns of {table}, counts and shares."
    return job


nulls_buyers = _null_job("buyers")
nulls_zip_points = _null_job("zip_points")
nulls_order_lines = _null_job("order_lines")
nulls_order_payments = _null_job("order_payments")
nulls_order_reviews = _null_job("order_reviews")
nulls_orders = _null_job("shop_orders")
nulls_products = _null_job("products")
nulls_merchants = _null_job("merchants")


def null_profile_sql(table: str) -> str:
    cols = ["count(*) AS total"]
    for alias, col in NULL_PROFILES[table].items():
        missing = f"count(*) FILTER (WHERE {col} IS NULL OR CAST({col} AS VARCHAR) = '')"
        cols += [f"{missing} AS null_count_{alias}", f"{rounded_sql('100 * ' + missing, 'count(*)', 1)} AS null_pct_{alias}"]
    return f"SELECT {', '.join(cols)} FROM {table}"


NULLS_BUYERS_SQL = null_profile_sql("buyers")
NULLS_ZIP_POINTS_SQL = null_profile_sql("zip_points")
NULLS_ORDER_LINES_SQL = null_profile_sql("order_lines")
NULLS_ORDER_PAYMENTS_SQL = null_profile_sql("order_payments")
NULLS_ORDER_REVIEWS_SQL = null_profile_sql("order_reviews")
NULLS_ORDERS_SQL = null_profile_sql("shop_orders")
NULLS_PRODUCTS_SQL = null_profile_sql("products")
NULLS_MERCHANTS_SQL = null_profile_sql("merchants")


def _orphan_job(name):
    child, parent, key = ORPHAN_CHECKS[name]

    def job(spark: SparkSession, root: str) -> DataFrame:
        data = MarketData(spark, root)
        return orphan_count(data.table(child), data.table(parent), key)

    job.__name__ = name
    job.__doc__ = f"Rows of {child} whose {key} is NULL or names no row of {parent}."
    return job


orphans_lines_orders = _orphan_job("orphans_lines_orders")
orphans_reviews_orders = _orphan_job("orphans_reviews_orders")
orphans_payments_orders = _orphan_job("orphans_payments_orders")
orphans_orders_buyers = _orphan_job("orphans_orders_buyers")
orphans_lines_merchants = _orphan_job("orphans_lines_merchants")
orphans_lines_products = _orphan_job("orphans_lines_products")


def orphan_sql(name: str) -> str:
    child, parent, key = ORPHAN_CHECKS[name]
    return f"SELECT count(*) AS unmatched FROM {child} c WHERE c.{key} IS NULL OR NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{key})"


ORPHANS_LINES_ORDERS_SQL = orphan_sql("orphans_lines_orders")
ORPHANS_REVIEWS_ORDERS_SQL = orphan_sql("orphans_reviews_orders")
ORPHANS_PAYMENTS_ORDERS_SQL = orphan_sql("orphans_payments_orders")
ORPHANS_ORDERS_BUYERS_SQL = orphan_sql("orphans_orders_buyers")
ORPHANS_LINES_MERCHANTS_SQL = orphan_sql("orphans_lines_merchants")
ORPHANS_LINES_PRODUCTS_SQL = orphan_sql("orphans_lines_products")


def review_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Review uniqueness per order and per review id, which the analyses assume.

    orders_reviewed_twice counts order ids carried by two or more review
    rows; reused_review_ids counts review ids seen with two or more orders.
    """
    reviews = MarketData(spark, root).table("order_reviews")
    per_order = reviews.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    per_review = (
        reviews.where(F.col("review_id").isNotNull())
        .select("review_id", "order_id")
        .where(F.col("order_id").isNotNull())
        .distinct()
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    twice = per_order.agg(F.count_if(F.col("n") >= 2)).scalar()
    reused = per_review.agg(F.count_if(F.col("n") >= 2)).scalar()
    return reviews.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("review_id").alias("distinct_reviews"),
        F.count_distinct("order_id").alias("distinct_orders"),
    ).select("*", twice.alias("orders_reviewed_twice"), reused.alias("reused_review_ids"))


REVIEW_KEY_CHECK_SQL = """SELECT count(*) AS total, count(DISTINCT review_id) AS distinct_reviews,
    count(DISTINCT order_id) AS distinct_orders,
    (SELECT count(*) FROM (SELECT order_id FROM order_reviews WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS orders_reviewed_twice,
    (SELECT count(*) FROM (SELECT review_id FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
        GROUP BY 1 HAVING count(DISTINCT order_id) >= 2)) AS reused_review_ids
FROM order_reviews"""


def audit_report(data: MarketData) -> DataFrame:
    """Every audit check as rows (check, table_name, column_name, value).

    One aggregation pass per table covers its row count, key check and null
    profile together; the six orphan checks are anti joins that read only
    key columns.
    """
    parts = []
    keys_by_table = {table: key for table, key, _ in KEY_CHECKS.values()}
    for table in MARKET_TABLES:
        df = data.table(table)
        total = F.count(F.lit(1))
        metrics = [(total, "row_count", None)]
        if table in keys_by_table:
            key = keys_by_table[table]
            metrics += [(total, "key_total", key), (F.count_distinct(key), "key_distinct", key)]
        for col in NULL_PROFILES.get(table, {}).values():
            n = F.count_if(is_missing(col))
            metrics += [(n, "null_count", col), (n * F.lit(100.0), "null_pct", col)]
        aggs = [m.cast("double").alias(f"_m{i}") for i, (m, _, _) in enumerate(metrics)] + [total.alias("_total")]
        one = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(check).alias("check"),
                    F.lit(col).cast("string").alias("column_name"),
                    (
                        F.round(F.try_divide(F.col(f"_m{i}") * 10, F.col("_total").cast("double")), 0).cast("bigint") / 10.0
                        if check == "null_pct"
                        else F.col(f"_m{i}")
                    ).alias("value"),
                )
                for i, (_, check, col) in enumerate(metrics)
            ]
        )
        parts.append(
            one.select(F.explode(rows).alias("r")).select(
                "r.check", F.lit(table).alias("table_name"), "r.column_name", "r.value"
            )
        )
    for child, parent, key in ORPHAN_CHECKS.values():
        parts.append(
            orphan_count(data.table(child), data.table(parent), key).select(
                F.lit("unmatched").alias("check"),
                F.lit(child).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.col("unmatched").cast("double").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def data_quality_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The full audit as one report, written as the table ``<out>/data_quality_audit``."""
    out = out or work_dir(spark, "data_quality_audit")
    write_table(audit_report(MarketData(spark, root)), f"{out}/data_quality_audit")
    return spark.read.parquet(f"{out}/data_quality_audit")


# Columns that hold times as text.
TIME_COLUMNS = {
    "shop_orders": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_lines": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}


def malformed_times(spark: SparkSession, root: str) -> DataFrame:
    """Missing and malformed values of each text time column, over all raw rows.

    Malformed: neither missing nor a time that parses. Each table is read once.
    """
    data = MarketData(spark, root)
    parts = []
    for table, names in TIME_COLUMNS.items():
        counts = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count(F.lit(1)).alias("total"),
                F.count_if(is_missing(name)).alias("missing_count"),
                F.count_if(~is_missing(name) & parse_time(name).isNull()).alias("malformed_count"),
            )
            for name in names
        ]
        parts.append(data.table(table).agg(F.array(*counts).alias("counts")).select(F.inline("counts")))
    profile = reduce(DataFrame.unionByName, parts)
    return profile.withColumn("pct_malformed", round_ratio(F.col("malformed_count") * 100, "total", 1))
