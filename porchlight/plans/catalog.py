"""Product categories: translation gaps and a delivery scorecard per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.operators.scorecard import scorecard
from porchlight.plans.context import METRICS_CTE_SQL, MarketData
from porchlight.plans.sellers import scorecard_select_sql


def category_translation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Categories used by products that have no English name, with their product counts."""
    data = MarketData(spark, root)
    products = data.table("products").where(F.col("product_category_name").isNotNull())
    names = data.table("category_names").select("product_category_name")
    return (
        products.join(names, "product_category_name", "left_anti")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )


CATEGORY_TRANSLATION_GAPS_SQL = """SELECT product_category_name, count(*) AS product_count FROM products p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_names c WHERE c.product_category_name = p.product_category_name)
GROUP BY 1"""


def category_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Delivery and satisfaction scorecard per category, in English where translated.

    Products without a category form one NULL group. The lookup table is
    small, and Spark broadcasts it when its measured size is under the
    broadcast threshold, falling back to a shuffle join otherwise.
    """
    data = MarketData(spark, root)
    products = data.table("products").select("product_id", "product_category_name")
    names = data.table("category_names").select("product_category_name", "product_category_name_english")
    categorized = products.join(names, "product_category_name", "left").select(
        "product_id", F.coalesce("product_category_name_english", "product_category_name").alias("category")
    )
    rows = data.table("order_lines").select("order_id", "product_id").join(categorized, "product_id")
    return scorecard(rows, data.facts(), ["category"])


CATEGORY_SCORECARD_SQL = (
    METRICS_CTE_SQL
    + """, pairs AS (SELECT DISTINCT coalesce(c.product_category_name_english, p.product_category_name) AS category,
        f.order_id, f.delivery_delta, f.order_mean_score
    FROM order_lines l JOIN products p USING (product_id)
    LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
    JOIN facts f USING (order_id))
"""
    + scorecard_select_sql("category")
)
