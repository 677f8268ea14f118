"""Delivery scorecards over distinct (group, order) pairs, without join fan-out.

A scorecard for a group reports order_count (distinct orders), pct_delayed
(share of those orders delivered after the promise; undelivered counts as not
late), avg_delivery_delta and avg_review_score (mean over orders with a score
of the order's own mean score, so reviews never multiply rows).

Plan shape: order facts (current orders left-joined to per-order review
means) and the rows that name groups are both hash-partitioned by order_id.
Deduplicating (group, order) pairs groups by order_id among other keys, so it
runs on that partitioning without another shuffle; the final per-group
aggregation is partial before its shuffle, so a hot group (one seller with a
third of all lines) is pre-reduced in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.rounding import round_ratio

FACT_COLUMNS = ("delivery_delta", "order_mean_score")


def scorecard_aggregates() -> list[Column]:
    n = F.count(F.lit(1))
    return [
        n.alias("order_count"),
        round_ratio(F.count_if(F.col("delivery_delta") > 0) * F.lit(100), n, 1).alias("pct_delayed"),
        round_ratio(F.sum("delivery_delta"), F.count("delivery_delta"), 1).alias("avg_delivery_delta"),
        round_ratio(F.sum("order_mean_score"), F.count("order_mean_score"), 2).alias("avg_review_score"),
    ]


def group_pairs(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (keys, order) pairs carrying the order's facts."""
    joined = rows.select(*keys, "order_id").join(facts.select("order_id", *FACT_COLUMNS), "order_id")
    return joined.select(*keys, "order_id", *FACT_COLUMNS).distinct()


def scorecard(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """One scorecard row per group of ``keys`` over distinct (group, order) pairs.

    ``rows`` holds the group columns and order_id (many rows per order are
    fine); ``facts`` holds order_id, delivery_delta and order_mean_score.
    """
    return group_pairs(rows, facts, keys).groupBy(*keys).agg(*scorecard_aggregates())


def hierarchy_scorecard(
    rows: DataFrame, facts: DataFrame, levels: list[tuple[str, list[str]]], all_keys: list[str]
) -> DataFrame:
    """Scorecards at several nested levels, with a ``level`` column naming each.

    ``levels`` is a list of (level name, key columns used); other keys of
    ``all_keys`` are NULL at that level, and the level tells a subtotal from a
    group whose key is NULL. Each level counts an order once per group, even
    when the order has several rows in it.
    """
    base = group_pairs(rows, facts, all_keys)
    variants = F.array(
        *[
            F.struct(
                F.lit(name).alias("level"),
                *[(F.col(k) if k in used else F.lit(None).cast("string")).alias(k) for k in all_keys],
            )
            for name, used in levels
        ]
    )
    exploded = base.select(F.explode(variants).alias("_lv"), "order_id", *FACT_COLUMNS).select(
        "_lv.*", "order_id", *FACT_COLUMNS
    )
    pairs = exploded.distinct()
    return pairs.groupBy("level", *all_keys).agg(*scorecard_aggregates())


def rollup_scorecard(orders: DataFrame, level_names: list[str], keys: list[str]) -> DataFrame:
    """Nested-level scorecards when every order sits in exactly one group per level.

    ``orders`` has one row per order with the group keys and the order facts,
    so one ROLLUP aggregation replaces per-level deduplication.
    ``level_names`` names the levels from the grand total down: with keys
    (state, city, zip) it is ['all', 'state', 'city', 'zip']. The grouping id
    tells a subtotal from a group whose key is NULL.
    """
    gid_to_level = {(1 << (len(keys) - depth)) - 1: name for depth, name in enumerate(level_names)}
    level = None
    for gid, name in gid_to_level.items():
        cond = F.grouping_id() == F.lit(gid)
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return orders.rollup(*keys).agg(*scorecard_aggregates(), level.alias("level")).select(
        "level", *keys, "order_count", "pct_delayed", "avg_delivery_delta", "avg_review_score"
    )
