"""Exact deduplication in which only possibly repeated rows shuffle.

A first pass over the text hashes sets bits of a blocked Bloom filter and
keeps the bits that at least two rows set. In a second pass, a row with an
unset bit has a text of its own and passes straight through. The other rows
(all copies and a few false alarms) are grouped by the SHA-256 digest of
their text, so the filter never decides what is equal.

The filter is broadcast, so its size is bounded: 16 bits a row, 64 MB at most.
Tables of more rows than that serves skip it and group all digests, which are
about 40 bytes a row whatever the length of the texts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.tables import column, spare, store, text_or_empty
from porchlight.sources.tables import read_table

BITS_PER_ROW = 16
# Spark's bitmaps hold 32,768 bits in 4 KB.
BLOCK_BITS = 32_768
MAX_BLOCKS = 16_384

# Copies are groups of up to all rows; the largest groups, at most so many, are joined by broadcast.
HEAVY_GROUPS = 1_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL as empty."""
    return F.regexp_replace(text_or_empty(text), "[\\x20\\x09-\\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, 32 bytes."""
    return F.unhex(F.sha2(normalised(text), 256))


def _bits(digest: Column) -> tuple[Column, Column]:
    return F.pmod(F.xxhash64(digest, F.lit(1)), F.lit(BLOCK_BITS)), F.pmod(F.xxhash64(digest, F.lit(2)), F.lit(BLOCK_BITS))


def repeat_filter(digests: DataFrame, blocks: int) -> DataFrame:
    """Bloom filter blocks (``block``, ``bitmap``) of bits that two or more rows set.

    ``digests`` has one column.
    """
    digest = digests[digests.columns[0]]
    return (
        digests.select(F.pmod(F.xxhash64(digest), F.lit(blocks)).alias("block"), F.explode(F.array_distinct(F.array(*_bits(digest)))).alias("bit"))
        .groupBy("block", "bit")
        .count()
        .where("count > 1")
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (bit % 8 + 1).cast("int"))) != 0


def flag_possible_repeats(df: DataFrame, digest: str, n_rows: int, into: str) -> DataFrame:
    """``df`` with a boolean: false only if no other row has the same digest.

    The filter grows with the rows. Beyond MAX_BLOCKS it is cut into ranges of
    blocks, and each range is sent to the tasks with the rows that need it.
    """
    blocks = max(1, math.ceil(n_rows * BITS_PER_ROW / BLOCK_BITS))
    block, bitmap = spare(df, "block", "bitmap")
    value = column(digest)
    found = repeat_filter(df.select(value), blocks)
    if blocks > MAX_BLOCKS:
        found = store(found, "repeat-filter")
    found = found.select(F.col("block").alias(block), F.col("bitmap").alias(bitmap))
    numbered = df.withColumn(block, F.pmod(F.xxhash64(value), F.lit(blocks)))
    first, second = _bits(value)
    both = F.coalesce(_is_set(F.col(bitmap), first) & _is_set(F.col(bitmap), second), F.lit(False))

    def flagged(rows: DataFrame, part: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(part), block, "left").withColumn(into, both).drop(block, bitmap)

    if blocks <= MAX_BLOCKS:
        return flagged(numbered, found)
    ranges = [F.col(block).between(low, low + MAX_BLOCKS - 1) for low in range(0, blocks, MAX_BLOCKS)]
    return reduce(DataFrame.unionAll, (flagged(numbered.where(r), found.where(r)) for r in ranges))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, n_rows: int) -> DataFrame:
    """Inner join of rows to one row per group, in which no large group meets in one task.

    Groups of over a thousandth of all rows, of which there can't be more than
    a thousand, are broadcast; only rows of the others are shuffled.
    """
    heavy = groups.where(F.col(size) > n_rows / HEAVY_GROUPS)
    light = groups.where(F.col(size) <= n_rows / HEAVY_GROUPS)
    rest = rows.join(F.broadcast(heavy.select(key)), key, "left_anti")
    return rows.join(F.broadcast(heavy), key).unionByName(rest.join(light, key))


def mark_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, the id that stays, the group's size, whether it stays, the text's digest.

    Of rows with equal normalised texts the one with the smallest id stays
    (NULL ids last; of repeated rows, one). NULL and empty texts are equal.
    """
    rows = store(
        df.select(column(doc_id).alias("doc_id"), text_digest(column(text)).alias("digest")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "text-digests",
    )
    n_rows = rows.count()
    flagged = flag_possible_repeats(rows, "digest", n_rows, "repeated")
    alone = flagged.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    suspects = flagged.where("repeated").select("doc_id", "digest", "row")
    groups = suspects.groupBy("digest").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("first"), F.count("*").alias("group_size")
    )
    repeated = join_groups(suspects, groups, "digest", "group_size", n_rows).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
    )
    return alone.unionByName(repeated)


def drop_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, all columns unchanged. Texts shuffle only for possible repeats."""
    digest, repeated, row = spare(df, "digest", "repeated", "row")
    keyed = df.withColumn(digest, text_digest(column(text)))
    flagged = flag_possible_repeats(keyed, digest, df.count(), repeated)
    alone = flagged.where(~F.col(repeated)).select(*[column(c) for c in df.columns])
    whole = F.struct(*[column(c) for c in df.columns])
    smallest = F.struct(F.isnull(column(doc_id)), column(doc_id))
    kept = flagged.where(F.col(repeated)).groupBy(digest).agg(F.min_by(whole, smallest).alias(row))
    return alone.unionByName(kept.select(f"{row}.*"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return mark_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
