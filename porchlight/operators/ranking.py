"""Ranks and positions that stay distributed.

A position over a whole result (1 = first in some order) is usually written
as ``row_number()`` over an unpartitioned window, which moves every row into
one task. Here rows are range-partitioned on the ordering and numbered within
their partition; each partition's offset is the number of rows in earlier
partitions (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from porchlight.session import checkpoint_root


def rank_within(df: DataFrame, within: list[str], metric: str, name: str) -> DataFrame:
    """1 + rows of the same group with a strictly greater metric (ties share, gaps follow).

    Rows are first counted per (group, metric value); the running count of
    greater values is taken over those distinct values only, and joined back,
    so tied rows (for example many sellers at 0 %) never meet in one window.
    NULL metrics rank after every value.
    """
    counts = df.groupBy(*within, metric).agg(F.count(F.lit(1)).alias("_ties"))
    w = Window.partitionBy(*within).orderBy(F.col(metric).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        *within, metric, (F.coalesce(F.sum("_ties").over(w), F.lit(0)) + F.lit(1)).cast("int").alias(name)
    )
    keys = [*within, metric]
    joined = df.join(ranks, [df[c].eqNullSafe(ranks[c]) for c in keys], "left")
    return joined.select(df["*"], ranks[name])


def descending_position(df: DataFrame, metric: str, tie: str, name: str) -> DataFrame:
    """Position of each row in (metric desc, tie asc) order, without a single-task window.

    Rows are range-partitioned on the full ordering (the tie column splits a
    long run of equal metrics across partitions), sorted within each
    partition and given their partition index and index within it. That
    numbering is checkpointed so every later read sees the same one; a
    partition's offset is the row count of earlier partitions, a table of
    one row per partition.
    """
    order = [F.col(metric).desc(), F.col(tie).asc()]
    checkpoint_root(df.sparkSession)
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        # The low 33 bits of the generated id count rows within the partition.
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint()
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition, so this window and the broadcast stay small.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("int"))
        .drop("_part", "_local", "_offset")
    )
