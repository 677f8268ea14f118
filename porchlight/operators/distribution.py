"""Histograms over fixed buckets and outcome means per bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from porchlight.functions.buckets import bucket_label
from porchlight.functions.rounding import round_ratio


def share_of_total(count_col: str = "order_count", places: int = 1) -> Column:
    """100 * count / total over all rows of an already grouped, small result."""
    total = F.sum(count_col).over(Window.partitionBy())
    return round_ratio(F.col(count_col) * F.lit(100), total, places)


UNKNOWN_LABEL = "unknown"


def bucket_with_nulls(value: str, scheme, nulls: str):
    """Bucket label honouring the NULL policy, and the row filter it needs.

    ``nulls='last'`` puts NULLs in the final bucket (undelivered orders count
    as slowest), ``'separate'`` gives them their own ``unknown`` label and
    ``'drop'`` leaves them out.
    """
    label = bucket_label(value, scheme)
    if nulls == "last":
        return label, None
    if nulls == "separate":
        return F.when(F.col(value).isNull(), F.lit(UNKNOWN_LABEL)).otherwise(label), None
    if nulls == "drop":
        return label, F.col(value).isNotNull()
    raise ValueError(f"nulls must be 'last', 'separate' or 'drop', not {nulls!r}")


def distribution(
    df: DataFrame, value: str, scheme, label: str, count_name: str = "order_count", nulls: str = "last"
) -> DataFrame:
    """Rows per non-empty bucket of ``value`` with each bucket's share, in label order.

    The grouping keeps at most one row per bucket, so the share window runs
    over a handful of rows after the aggregation, never over raw data.
    """
    bucket, keep = bucket_with_nulls(value, scheme, nulls)
    rows = df if keep is None else df.where(keep)
    grouped = rows.groupBy(bucket.alias(label)).agg(F.count(F.lit(1)).alias(count_name))
    return grouped.withColumn("pct", share_of_total(count_name)).orderBy(label)


def categorical_share(df: DataFrame, key: Column | str, name: str, count_name: str) -> DataFrame:
    """Rows per value of ``key`` (NULL its own row) with count and share of all rows."""
    grouped = df.groupBy(F.col(key).alias(name) if isinstance(key, str) else key.alias(name)).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    return grouped.withColumn("pct", share_of_total(count_name)).orderBy(F.col(name).asc_nulls_first())


def outcome_by_bucket(
    df: DataFrame, value: str, outcome: str, scheme, label: str, places: int = 2, nulls: str = "last"
) -> DataFrame:
    """Per non-empty bucket: rows in it and the mean non-NULL outcome, in label order."""
    bucket, keep = bucket_with_nulls(value, scheme, nulls)
    rows = df if keep is None else df.where(keep)
    return (
        rows.groupBy(bucket.alias(label))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            round_ratio(F.sum(outcome), F.count(outcome), places).alias(f"avg_{outcome}"),
        )
        .orderBy(label)
    )
