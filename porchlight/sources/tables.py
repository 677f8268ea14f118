"""Parquet marketplace tables, one file or folder per table under a root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine marketplace tables, in the order reports list them.
MARKET_TABLES = (
    "shop_orders",
    "buyers",
    "order_lines",
    "order_reviews",
    "order_payments",
    "merchants",
    "products",
    "category_names",
    "zip_points",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet``, with the columns it has now."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=MARKET_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
