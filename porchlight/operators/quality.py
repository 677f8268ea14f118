"""Data-quality audit operators: row counts, key checks, null profiles, orphans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.rounding import round_ratio


def is_missing(col: str) -> Column:
    """A value is missing when NULL or the empty string (a single space is present)."""
    c = F.col(col)
    return c.isNull() | (c.cast("string") == F.lit(""))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (every row, repeats included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def key_check(df: DataFrame, key: str, alias: str) -> DataFrame:
    """total rows against distinct non-NULL keys (exact text)."""
    return df.agg(F.count(F.lit(1)).alias("total"), F.count_distinct(key).alias(alias))


def null_profile(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: total, then null_count_<alias> and null_pct_<alias> per profiled column.

    A single aggregation pass over the table, whatever the number of columns.
    """
    total = F.count(F.lit(1))
    aggs = [total.alias("total")]
    for alias, col in columns.items():
        n = F.count_if(is_missing(col))
        aggs.append(n.alias(f"null_count_{alias}"))
        aggs.append(round_ratio(n * F.lit(100), total, 1).alias(f"null_pct_{alias}"))
    return df.agg(*aggs)


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key is NULL or matches no parent key (anti join).

    Only the parent's key column is read; Spark plans a broadcast or
    sort-merge anti join from the sizes it sees at run time.
    """
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.join(keys, child[key] == keys["_parent_key"], "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """One row: unmatched = child rows with no parent (NULL child keys included)."""
    return orphan_rows(child.select(key), parent, key, parent_key).agg(F.count(F.lit(1)).alias("unmatched"))
