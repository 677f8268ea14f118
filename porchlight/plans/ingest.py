"""Ingest jobs: current-orders snapshot, table persistence and typed loads."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.plans.context import MarketData
from porchlight.session import work_dir
from porchlight.sources.batches import write_batch
from porchlight.sources.sink import TableExistsError, write_table
from porchlight.streaming.orders import read_orders


def order_snapshot_upsert(spark: SparkSession, root: str, table: str | None = None, batch: str | None = None) -> DataFrame:
    """Add the order exports to the table at ``table`` and return its current orders.

    Exports may come in any batches and any order, and again: an order's latest
    export counts. A ``batch`` that was added under the same name is replaced.
    """
    table = table or work_dir(spark, "current_orders")
    write_batch(MarketData(spark, root).table("shop_orders"), table, batch or uuid.uuid4().hex)
    return read_orders(spark, table)


def same_rows(a: DataFrame, b: DataFrame):
    """Scalar column: True when both tables hold the same row multiset."""
    diff = a.exceptAll(b).unionByName(b.exceptAll(a))
    return diff.agg(F.count(F.lit(1)) == F.lit(0)).scalar()


def table_sink(spark: SparkSession, root: str, out: str | None = None, names=("shop_orders", "order_reviews")) -> DataFrame:
    """Persist tables once, refusing a second write, and verify what was written.

    Each table is written to ``<out>/<name>``; a second write to the same
    place must fail and leave the first copy as it was. Returns, per table,
    the row count read back and whether the read-back rows equal the input's.
    """
    out = out or work_dir(spark, "table_sink")
    data = MarketData(spark, root)
    parts = []
    for name in names:
        source = data.table(name)
        path = f"{out}/{name}"
        write_table(source, path)
        try:
            write_table(source, path)
        except TableExistsError:
            pass
        else:
            raise RuntimeError(f"second write to {path} did not fail")
        back = spark.read.parquet(path)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", same_rows(back, source).alias("same_rows")
            )
        )
    return reduce(DataFrame.unionByName, parts)
