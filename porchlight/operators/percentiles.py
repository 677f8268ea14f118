"""Exact nearest-rank percentiles of integer-valued columns per group.

Instead of sorting every value of a group in one task, values are first
counted per (group, value). A group then has one row per distinct value (for
day deltas, a few hundred at most however many orders it has), and a running
sum over those rows finds the smallest value whose cumulative count reaches
the target rank. This stays exact and survives a group holding a third of
all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame, keys: list[str], value: str, percents: dict[str, int], count_name: str = "n"
) -> DataFrame:
    """Per group: row count, min, max, and the nearest-rank percentile for each entry.

    ``percents`` maps output name -> percent (0-100). The percentile is the
    smallest value v with at least that percent of the group's values <= v.
    NULL values are ignored.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumns(
        {"_cum": F.sum("_c").over(w), "_n": F.sum("_c").over(Window.partitionBy(*keys))}
    )
    aggs = [F.max("_n").alias(count_name)]
    for name, pct in percents.items():
        reached = F.col("_cum") * F.lit(100) >= F.col("_n") * F.lit(pct)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    aggs += [F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}")]
    return ranked.groupBy(*keys).agg(*aggs)
