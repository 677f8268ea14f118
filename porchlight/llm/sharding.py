"""Shards of near-equal size from sampled splitters.

A sample weighted by record size gives quantile boundaries that cut the key
order into ranges of about equal bytes. Ranges that are still overfull (a
frequent key, or sampling error) are subdivided by a hash of the row. Exact
sizes of these cells then give every record its place in the whole order, and
shards are equal slices of that order: no shard is off by more than a record.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from porchlight.llm.tables import column, spare, store, text_or_empty
from porchlight.sources.tables import read_table

# A cell is sorted in one task.
CELL_BYTES = 256_000_000
MAX_SPLITTERS = 2_048
SAMPLES_PER_RANGE = 20
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def count_not_above(bounds: Column, n_bounds: int, value: Column) -> Column:
    """How many of the sorted array's ``n_bounds`` elements are <= value, by binary search."""
    steps = [1 << i for i in reversed(range(max(1, n_bounds.bit_length())))]
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda low, step: F.when(F.get(bounds, low + step - 1) <= value, low + step).otherwise(low),
    )


def shard_by_size(
    df: DataFrame, order_by: list[str], size: str, shards: int, into: tuple[str, str] = ("shard", "slot"), cell_bytes: int = CELL_BYTES
) -> DataFrame:
    """``df`` with an int shard (from 0) and a long slot (gapless from 0 in each shard).

    Shards are runs of the order of ``order_by`` (NULL first) whose sums of
    ``size`` are near equal; within a subdivided range, rows are in hash
    order. Sizes must be positive. Repeated rows are placed one by one.
    """
    row, size_, range_, part, bytes_before, rows_before, ran, at = spare(
        df, "row", "size", "range", "part", "bytes_before", "rows_before", "ran", "at"
    )
    rows = store(df.withColumns({row: F.monotonically_increasing_id(), size_: column(size).cast("long")}), "sharding")
    total = rows.agg(F.sum(size_)).first()[0] or 1
    key = F.struct(*[column(c).alias(f"k{i}") for i, c in enumerate(order_by)])

    n_ranges = min(MAX_SPLITTERS, max(4 * shards, math.ceil(total / cell_bytes)))
    target = min(cell_bytes, total / n_ranges)
    chance = F.col(size_) * (SAMPLES_PER_RANGE * n_ranges / total)
    sample = rows.where(F.rand(17) < chance).select(key.alias("key")).orderBy("key")
    drawn = [r[0] for r in sample.select(F.to_json("key", {**JSON_TIMES, "ignoreNullFields": "false"})).collect()]
    splitters = list(dict.fromkeys(drawn[i * len(drawn) // n_ranges] for i in range(1, n_ranges))) if drawn else []
    bounds = F.from_json(F.lit(f"[{','.join(splitters)}]"), ArrayType(sample.schema["key"].dataType), JSON_TIMES)
    ranged = rows.withColumn(range_, count_not_above(bounds, len(splitters), key))

    full = {r[0]: r[1] for r in ranged.groupBy(range_).agg(F.sum(size_)).collect()}
    parts = [math.ceil(b / target) if (b := full.get(i, 0)) > 2 * target else 1 for i in range(len(splitters) + 1)]
    n_parts = F.get(F.from_json(F.lit(json.dumps(parts)), "array<int>"), F.col(range_))
    celled = ranged.withColumn(part, F.pmod(F.xxhash64(row), n_parts).cast("int"))

    earlier = Window.orderBy(range_, part).rowsBetween(Window.unboundedPreceding, -1)
    cells = celled.groupBy(range_, part).agg(F.sum(size_).alias("bytes"), F.count("*").alias("rows"))
    cells = cells.select(
        range_,
        part,
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias(bytes_before),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(rows_before),
    )

    in_cell = Window.partitionBy(range_, part).orderBy(*[column(c).asc_nulls_first() for c in order_by], row)
    so_far = in_cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shard, slot = into
    placed = celled.join(cells, [range_, part]).withColumns(
        {ran: F.col(bytes_before) + F.sum(size_).over(so_far), at: F.col(rows_before) + F.row_number().over(in_cell) - 1}
    )
    middle = F.col(ran) - F.col(size_) / 2
    placed = placed.withColumn(shard, F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int"))
    starts = placed.groupBy(shard).agg(F.min(at).alias(rows_before))
    placed = placed.drop(rows_before).join(F.broadcast(starts), shard)
    kept = [column(c) for c in df.columns if c not in into]
    return placed.select(*kept, F.col(shard), (F.col(at) - F.col(rows_before)).alias(slot))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """All documents in shards of near-equal bytes, copies of a text next to each other.

    A record's size is its text in UTF-8 plus 16 bytes of frame.
    """
    text = text_or_empty(F.col("text"))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return shard_by_size(docs, ["text_crc32", "doc_id"], "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
