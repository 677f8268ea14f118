"""Quality rules as a short-circuit cascade.

Each rule rejects documents by one measure of the text. A document fails as
soon as one rule rejects it, so the order of rules changes the cost and never
the verdict. The order comes from a sample: the share that each rule rejects
per second it takes, largest first.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.tables import column, spare, store, text_or_empty
from porchlight.sources.tables import read_table

SPACE = "\\x20\\x09-\\x0D"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50

# About so many rows time the rules, in so many tasks. They set the order of rules only.
SAMPLE_ROWS = 4_000
SAMPLE_PARTS = 8
SAMPLE_SEED = 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.filter(F.split(text_or_empty(text), f"[{SPACE}]+"), lambda w: w != "")


def word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text_or_empty(text), f"[{SPACE}]+", ""))


def n_symbols(text: Column) -> Column:
    return F.length(text_or_empty(text)) - F.length(F.translate(text_or_empty(text), SYMBOLS, ""))


def lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text_or_empty(text), "\n"), lambda x: x.rlike(f"[^{SPACE}]"))


def n_repeated_lines(found: Column) -> Column:
    return F.size(found) - F.size(F.array_distinct(found))


def n_repeat_words(found: Column) -> Column:
    """Words inside windows of three words that the text holds more than once."""

    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(hashes: Column) -> Column:
        at = let(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), repeated_at)
        return let(F.array_sort(at), lambda p: F.aggregate(F.transform(p, lambda x, i: gap(p, x, i)), F.lit(0), lambda a, b: a + b))

    def repeated_at(s: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))

        return F.transform(F.filter(s, twin), lambda x: x["i"])

    def gap(p: Column, x: Column, i: Column) -> Column:
        return F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))

    some = let(hashed(found), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(found) < 4, 0).otherwise(some)


# What rejects a text, from the text and its words.
RULES: dict[str, Callable[[Column, Column], Column]] = {
    "few_words": lambda text, found: F.size(found) < MIN_WORDS,
    "repeated_words": lambda text, found: 100 * n_repeat_words(found) > 50 * F.size(found),
    "symbols": lambda text, found: 10 * n_symbols(text) > F.size(found),
    "word_length": lambda text, found: ~word_chars(text).between(2 * F.size(found), 15 * F.size(found)),
    "wordless_tokens": lambda text, found: 5 * F.size(F.filter(found, lambda w: ~w.rlike("\\p{L}"))) > 2 * F.size(found),
    "capitals": lambda text, found: 2 * F.length(F.regexp_replace(text, "[^\\p{Lu}]+", "")) > word_chars(text),
    "repeated_lines": lambda text, found: let(lines(text), lambda x: 2 * n_repeated_lines(x) > F.size(x)),
}


def order_rules(df: DataFrame, text: str, rules: list[str]) -> list[str]:
    """The rules by share rejected per second on a sample drawn across ``df``.

    What a job takes that only reads the sample is not counted.
    """
    texts = df.select(column(text).cast("string").alias("text"))
    share = SAMPLE_ROWS / max(1, texts.count())
    drawn = texts.sample(share, seed=SAMPLE_SEED) if share < 1 else texts
    sample = store(drawn.repartition(SAMPLE_PARTS).withColumn("words", words(F.col("text"))), "rule-sample")

    def timed(measure: Column) -> tuple[int, float]:
        began = time.perf_counter()
        return sample.agg(F.sum(measure)).first()[0] or 0, time.perf_counter() - began

    reading = min(timed(F.length("text") + F.size("words"))[1] for _ in range(3))
    gain = {}
    for rule in rules:
        rejected, seconds = timed(RULES[rule](F.col("text"), F.col("words")).cast("int"))
        gain[rule] = rejected / max(seconds - reading, 0.001)
    return sorted(rules, key=lambda r: -gain[r])


def first_rejection(text: Column, found: Column, order: list[str]) -> Column:
    """The first rule in ``order`` that rejects a text with the words ``found``, NULL if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(order):
        verdict = F.when(RULES[rule](text_or_empty(text), found), rule).otherwise(verdict)
    return verdict


def judge(df: DataFrame, text: str = "text", rules: list[str] | None = None, into: str = "rejected_by") -> DataFrame:
    """``df`` with the first rule of the cascade that rejects the text, NULL if none does.

    NULL and empty texts have no words and are rejected.
    """
    order = order_rules(df, text, list(rules or RULES))
    (found,) = spare(df, "words")
    verdict = first_rejection(column(text), F.col(found), order)
    return df.withColumn(found, words(column(text))).withColumn(into, verdict).drop(found)


def keep_good(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows that no rule rejects, all columns unchanged."""
    order = order_rules(df, text, list(RULES))
    # A filter on a column of words would split the text again at each use of a word.
    return df.where(F.isnull(let(words(column(text)), lambda found: first_rejection(column(text), found, order))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Basic counts of every document and whether the rules keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    order = order_rules(docs, "text", [r for r in RULES if r not in ("few_words", "repeated_words")])
    text = F.col("text")
    counted = docs.withColumn("words", words(text)).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        word_chars(text).cast("long").alias("word_chars"),
        n_symbols(text).cast("long").alias("n_symbols"),
        let(lines(text), n_repeated_lines).cast("long").alias("n_dup_lines"),
        n_repeat_words(F.col("words")).cast("long").alias("n_repeat_words"),
        "text",
        "words",
    )
    few, repeated = F.col("n_words") < MIN_WORDS, 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    # The other rules look only at texts that these two keep.
    verdict = F.when(few, "few_words").when(repeated, "repeated_words").otherwise(first_rejection(text, F.col("words"), order))
    return counted.select(*counted.columns[:-2], (few | repeated).alias("base_failed"), verdict.alias("rejected_by")).select(
        *counted.columns[:-2], "base_failed", F.isnull("rejected_by").alias("kept"), "rejected_by"
    )
