"""Interleaving sources to target weights by proportionate-fair scheduling.

A source is a sequence of blocks of rows. With weight w, its i-th block
(from 0) is released at slot floor(i / w) and due by ceil((i + 1) / w). Taking
the released block with the earliest deadline in each slot keeps every source
within one block of its weight at all times. Weights are whole shares of a
cycle, so one cycle is planned once and repeats for any number of blocks.
"""

from __future__ import annotations

import heapq
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from porchlight.llm.tables import column, spare
from porchlight.sources.tables import read_table

BLOCK_ROWS = 64
# Rows numbered in one task, and bytes of their texts.
CELL_ROWS = 10_000
CELL_BYTES = 64 << 20


def cycle_shares(weights: dict[str, float], slots: int = 1_000) -> dict[str, int]:
    """Whole slots per cycle for each source, one at least, by largest remainder."""
    slots = max(slots, 10 * len(weights))
    total = sum(weights.values())
    exact = {s: w / total * slots for s, w in weights.items()}
    shares = {s: max(1, int(x)) for s, x in exact.items()}
    by_remainder = sorted(exact, key=lambda s: (shares[s] - exact[s], s))
    for s in by_remainder[: max(0, slots - sum(shares.values()))]:
        shares[s] += 1
    return shares


def plan_cycle(shares: dict[str, int]) -> list[tuple[str, int]]:
    """(source, block of the cycle) for each slot of a cycle, by earliest deadline."""
    slots = sum(shares.values())
    released: dict[int, list[str]] = {0: sorted(shares)}
    given = dict.fromkeys(shares, 0)
    due: list[tuple[int, str]] = []
    plan = []
    for slot in range(slots):
        for s in released.pop(slot, ()):
            heapq.heappush(due, (-(-(given[s] + 1) * slots // shares[s]), s))
        _, s = heapq.heappop(due)
        plan.append((s, given[s]))
        given[s] += 1
        if given[s] < shares[s]:
            released.setdefault(max(slot + 1, given[s] * slots // shares[s]), []).append(s)
    return plan


def mix_sources(
    df: DataFrame,
    source: str = "source",
    order_by: tuple[str, ...] = ("doc_id",),
    weights: dict[str, float] | None = None,
    smoothing: float = 0.7,
    block_rows: int = BLOCK_ROWS,
    into: tuple[str, str, str] = ("target", "block", "slot"),
) -> DataFrame:
    """``df`` with its source's target share, its block in the source and the block's slot.

    Reading rows in the order of slots gives the mix. ``weights`` maps source
    names to weights; without it, weights are row counts to the power
    ``smoothing``, which raises small sources. Each row is placed once: when a
    source has no blocks left its slots stay free, and the others keep their
    ratio. Sources missing from ``weights`` come after all others. A NULL
    source counts as one with an empty name. Rows of a source are in hash
    order of ``order_by``. The list of sources must fit the driver. The new columns
    come last; where ``df`` has one of their names, the new name gets an underscore.
    """
    name, cell, cells, hashed, before, local, share, turn, cycle, start = spare(
        df, "name", "cell", "cells", "hashed", "before", "local", "share", "turn", "cycle", "start"
    )
    target, block, slot = spare(df, *into)
    keyed = df.withColumn(name, F.coalesce(column(source).cast("string"), F.lit("")))
    texts = [column(f.name) for f in df.schema if isinstance(f.dataType, StringType | BinaryType)]
    n_bytes = reduce(Column.__add__, [F.coalesce(F.octet_length(t), F.lit(0)).cast("long") for t in texts], F.lit(0).cast("long"))
    measured = keyed.groupBy(name).agg(F.count("*"), F.sum(n_bytes)).collect()
    sizes = {s: n for s, n, _ in measured}
    n_cells = {s: max(-(-n // CELL_ROWS), -(-size // CELL_BYTES)) for s, n, size in measured}
    if weights is None:
        weights = {s: n**smoothing for s, n in sizes.items()}
    mixed = {s: weights[s] for s in sizes if weights.get(s, 0) > 0}
    shares = cycle_shares(mixed) if mixed else {}
    late = {s: 1 for s in sizes if s not in mixed}
    spark = df.sparkSession
    plan = [(s, b, t, shares[s] / len(order)) for order in [plan_cycle(shares)] for t, (s, b) in enumerate(order)]
    plan += [(s, 0, t, 0.0) for t, (s, _) in enumerate(plan_cycle(late))]
    plans = spark.createDataFrame(plan, f"{name} string, {turn} long, {slot} long, {target} double")
    slots = max(1, sum(shares.values()))
    after = slots * (1 + max((-(-sizes[s] // (block_rows * shares[s])) for s in shares), default=0))
    per_source = spark.createDataFrame(
        [(s, n_cells[s], *((shares[s], slots, 0) if s in shares else (1, len(late), after))) for s in sizes],
        f"{name} string, {cells} int, {share} long, {cycle} long, {start} long",
    )

    keyed = keyed.join(F.broadcast(per_source), name).withColumn(hashed, F.xxhash64(*[column(c) for c in order_by]))
    keyed = keyed.withColumn(cell, F.pmod(hashed, cells))
    counts = keyed.groupBy(name, cell).agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy(name).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(name, cell, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(before))
    in_cell = Window.partitionBy(name, cell).orderBy(hashed, *[column(c) for c in order_by])
    numbered = keyed.join(counts, [name, cell]).withColumn(local, F.row_number().over(in_cell) - 1 + F.col(before))
    numbered = numbered.withColumn(block, F.floor(F.col(local) / block_rows)).withColumn(turn, F.col(block) % F.col(share))
    placed = numbered.join(F.broadcast(plans), [name, turn])
    return placed.select(
        *[column(c) for c in df.columns],
        target,
        block,
        (F.col(start) + F.floor(F.col(block) / F.col(share)) * F.col(cycle) + F.col(slot)).alias(slot),
    )


def in_mixed_order(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The columns with rows sorted by slot (the last column) across partitions, so written files hold the mix in order."""
    slot = column(mixed.columns[-1])
    ordered = mixed.repartitionByRange(slot).sortWithinPartitions(slot)
    return ordered.select(*[column(c) for c in columns])


def written_place() -> Column:
    """A number that sorts rows of reread Parquet files as they were written: by task, file of the task and row.

    Spark reads files in an order of its own, so the order of rows alone doesn't last.
    """

    def number(pattern: str) -> Column:
        return F.regexp_extract("_metadata.file_name", pattern, 1).cast("long")

    return F.shiftleft(number("^part-(\\d+)"), 43) + F.shiftleft(number("-c(\\d+)\\."), 31) + F.col("_metadata.row_index")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Where each document comes in a training mix that raises small sources."""
    return mix_sources(read_table(spark, root, "documents").select("doc_id", "source"))
