"""Trailing-window scorecards per group and day.

Pairs are first reduced to one row per (group, day) holding sums and counts,
so the window partition of a group has at most one row per calendar day,
however many orders the group has. A range frame over the day number then
adds up the trailing days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from porchlight.functions.rounding import round_ratio


def trailing_scorecard(pairs: DataFrame, key: str, day: str, days: int = 30) -> DataFrame:
    """Scorecard per (key, day with pairs) over that key's pairs in the last ``days`` days.

    ``pairs`` carries key, day, delivery_delta and order_mean_score, one row
    per distinct (key, order).
    """
    daily = pairs.groupBy(key, day).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("delivery_delta") > 0).alias("_late"),
        F.sum("delivery_delta").alias("_sd"),
        F.count("delivery_delta").alias("_cd"),
        F.sum("order_mean_score").alias("_ss"),
        F.count("order_mean_score").alias("_cs"),
    )
    w = Window.partitionBy(key).orderBy(F.unix_date(F.col(day))).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        key,
        day,
        *[F.sum(c).over(w).alias(c) for c in ("_n", "_late", "_sd", "_cd", "_ss", "_cs")],
    )
    return rolled.select(
        key,
        day,
        F.col("_n").alias("order_count"),
        round_ratio(F.col("_late") * F.lit(100), F.col("_n"), 1).alias("pct_delayed"),
        round_ratio(F.col("_sd"), F.col("_cd"), 1).alias("avg_delivery_delta"),
        round_ratio(F.col("_ss"), F.col("_cs"), 2).alias("avg_review_score"),
    )
