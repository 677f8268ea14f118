"""Group means and population variances of unweighted group means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_means(df: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Per group, the mean of each column over its non-NULL values (unrounded)."""
    return df.groupBy(*keys).agg(*[F.avg(F.col(c).cast("double")).alias(alias) for alias, c in columns.items()])


def variance_of_means(means: DataFrame, within: list[str], columns: dict[str, str]) -> DataFrame:
    """Population variance of group means, per ``within`` group (one row if empty).

    Every group mean weighs the same; NULL means are skipped; one mean gives 0.
    """
    aggs = [F.var_pop(c).alias(alias) for alias, c in columns.items()]
    return means.groupBy(*within).agg(*aggs) if within else means.agg(*aggs)
