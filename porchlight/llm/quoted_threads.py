"""Conversations rebuilt from messages that quote each other.

Mail and forum messages often arrive without reply links, but replies quote
what they answer: "> " before each line, once per level. Each message is
parsed into its own text and its quoted passages. The normalised passages are
hashed and joined to the messages that hold them as their own text; a reply's
parent is the earliest message that matches best. Following parents gives
conversations in reply order, in which no text appears twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from porchlight.llm.tables import column, store

QUOTE = re.compile(r" ?((?:> ?)+)")
ATTRIBUTION = re.compile(r".{0,200}\bwrote:\s*")
# Shorter passages are found in too many messages to tell which one is meant.
MIN_PASSAGE = 20
WHOLE = 1 << 40

KEYS = ArrayType(StructType([StructField("key", StringType()), StructField("weight", LongType())]))
PARSED = StructType([StructField("own", StringType()), StructField("held", KEYS), StructField("quoted", KEYS)])


def quote_levels(text: str) -> list[tuple[int, str]]:
    """(level, line without marks) for each line, without "... wrote:" lines that introduce a quote."""
    lines = []
    for line in text.split("\n"):
        marks = QUOTE.match(line)
        lines.append((marks[1].count(">"), line[marks.end() :]) if marks else (0, line))
    deeper = [any(level > lines[i][0] for level, x in lines[i + 1 : i + 3] if x.strip()) for i in range(len(lines))]
    return [x for x, before in zip(lines, deeper, strict=True) if not (before and ATTRIBUTION.fullmatch(x[1]))]


def key_of(*lines: str) -> str:
    return blake2b(" ".join(" ".join(lines).split()).encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def passages(lines: list[tuple[int, str]], level: int) -> list[str]:
    """Runs of lines of one level, cut at empty lines and at other levels."""
    runs = groupby(lines, lambda x: x[0] == level and x[1].strip() != "")
    return ["\n".join(line for _, line in run) for of_level, run in runs if of_level]


def keys_at(lines: list[tuple[int, str]], level: int) -> list[tuple[str, int]]:
    """Keys of the message that is quoted ``level`` deep (0: the message itself), with weights.

    Its text with all that it quotes weighs most, then its own text, then each
    of its passages by length.
    """
    found = passages(lines, level)
    if not found:
        return []
    within = [f"{n - level} {x}" for n, x in lines if n >= level and x.strip()]
    own = [(key_of(p), len(p)) for p in found if len(p) >= MIN_PASSAGE]
    return [(key_of("whole", *within), 2 * WHOLE), (key_of(*found), WHOLE), *own]


def parse_message(text: str | None) -> dict:
    """A message's own text, keys of what it says and keys of what it answers."""
    lines = quote_levels(text or "")
    own = re.sub(r"\n\s*\n\s*\n+", "\n\n", "\n".join(x if n == 0 else "" for n, x in lines)).strip()
    held, quoted = ([{"key": k, "weight": w} for k, w in dict(keys_at(lines, n)).items()] for n in (0, 1))
    return {"own": own, "held": held, "quoted": quoted}


def link_quotes(df: DataFrame, message_id: str = "message_id", sent: str = "sent", text: str = "text") -> DataFrame:
    """Per message: ``conversation`` (id of its first message), ``turn`` (replies since then), ``parent_id``, own ``text``.

    Ids are unique longs. A parent was sent before its reply (the smaller id,
    if at the same time; NULL first). Messages that quote nothing, or
    nothing known, start a conversation. Several messages may answer one. A
    text that many messages hold counts as said by the first of them.
    """

    @F.arrow_udf(PARSED)
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys = pa.list_(pa.struct([("key", pa.string()), ("weight", pa.int64())]))
        kind = pa.struct([("own", pa.string()), ("held", keys), ("quoted", keys)])
        for batch in batches:
            yield pa.array([parse_message(x.as_py()) for x in batch], kind)

    parsed = df.select(column(message_id).alias("id"), F.struct(column(sent).alias("sent"), column(message_id).alias("id")).alias("at"), parse(column(text)).alias("p"))
    parsed = store(parsed.select("id", "at", "p.*"), "messages")
    held = parsed.select("at", F.explode("held").alias("k")).groupBy("k.key").agg(F.min("at").alias("first"))
    quoted = parsed.select("id", "at", F.explode("quoted").alias("k")).select("id", "at", "k.*")
    matched = quoted.join(held, "key").where("first < at")
    parents = matched.groupBy("id").agg(F.max_by("first", F.struct("weight", "key"))["id"].alias("parent_id"))
    linked = parsed.select("id").join(parents, "id", "left")
    top, turn, going = F.coalesce("parent_id", "id"), F.isnotnull("parent_id").cast("int"), F.isnotnull("parent_id")
    reached = store(linked.select("id", "parent_id", top.alias("top"), turn.alias("turn"), going.alias("going")), "replies")
    # Each turn doubles how far up a message has looked. Messages that have found the start of their conversation rest.
    while reached.where("going").take(1):
        above = reached.where("turn > 0").select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("turn").alias("more"))
        top, turn = F.coalesce("higher", "top"), F.col("turn") + F.coalesce("more", F.lit(0))
        looked = reached.where("going").join(above, "top", "left")
        looked = looked.select("id", "parent_id", top.alias("top"), turn.alias("turn"), F.isnotnull("higher").alias("going"))
        reached = store(reached.where("not going").unionByName(looked), "replies")
    return reached.join(parsed.select("id", "own"), "id").select(
        F.col("top").alias("conversation"), "turn", F.col("id").alias("message_id"), "parent_id", F.col("own").alias("text")
    )
