"""Passages of test items inside training texts, found by an FM-index per shard of texts.

A window is a run of consecutive words of an item. Words are runs of ASCII letters,
digits and all characters beyond ASCII; A-Z count as a-z. Texts are taken in shards of
some megabytes. Each shard gets an index of its passages, all windows are searched
in it at once, and their places are merged into spans to remove. Words
that no item holds can't lie in a window, so they only part the passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.fm_index import FMIndex
from porchlight.llm.near_dedup import U64, mix
from porchlight.llm.tables import column, spare, store
from porchlight.llm.word_bytes import LETTERS, Words, cut_words, hash_words, shards
from porchlight.sources.tables import read_table

WINDOW_WORDS = 10
# Texts indexed together hold about this many bytes.
SHARD_BYTES = 8_000_000
# Windows of an item kept in one row, and words of items sent to the tasks at once (about 30 bytes each).
PART_WINDOWS = 10_000
BLOCK_WORDS = 1_000_000

FOUND = "struct<n_words: long, places: array<struct<first: long, last: long>>, spans: array<struct<start: long, end: long>>, items: array<string>>"


class Phrases(NamedTuple):
    """Distinct windows of a block of items, as numbers of words in ``vocabulary``, with the items that hold them."""

    vocabulary: np.ndarray
    longest: int
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_ends: np.ndarray
    item_of: np.ndarray
    items: list[str | None]


def item_parts(window: int):
    """Rows of (item, longest word in bytes, word hashes), each with up to PART_WINDOWS windows."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                words = cut_words(batch["text"].slice(at, 1), LETTERS)
                longest = int((words.ends - words.starts).max(initial=0))
                hashes = hash_words(words).view(np.int64)
                for first in range(0, max(len(hashes) - window + 1, min(len(hashes), 1)), PART_WINDOWS):
                    part = hashes[first : first + PART_WINDOWS + window - 1]
                    yield pa.RecordBatch.from_pydict(
                        {"item": batch["item"].slice(at, 1), "longest": pa.array([longest]), "words": pa.array([part], pa.list_(pa.int64()))}
                    )

    return parts


def as_phrases(parts: pa.Table, window: int) -> Phrases:
    items, item_of_part = np.unique([x or "" for x in parts["item"].to_pylist()], return_inverse=True)
    sizes = np.array([len(x) for x in parts["words"]], np.int64)
    hashes = np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in parts["words"])]).view(U64)
    vocabulary, words = np.unique(hashes, return_inverse=True)
    counts = np.maximum(sizes - window + 1, np.minimum(sizes, 1))
    part = np.repeat(np.arange(len(sizes)), counts)
    starts = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    lengths = np.minimum(sizes, window)[part]
    rolled = lengths.astype(U64)
    for i in range(window):
        rolled = np.where(i < lengths, mix(rolled + hashes[np.minimum(starts + i, len(hashes) - 1)]), rolled) if len(hashes) else rolled
    _, first, phrase = np.unique(rolled, return_index=True, return_inverse=True)
    held = np.unique(phrase * len(items) + item_of_part[part]) if len(part) else np.zeros(0, np.int64)
    item_ends = np.searchsorted(held, np.arange(len(first) + 1) * max(len(items), 1))
    longest = max(parts["longest"].to_pylist(), default=0)
    # Number 0 ends a passage.
    return Phrases(vocabulary, longest, words + 1, starts[first], lengths[first], item_ends, held % max(len(items), 1), items.tolist())


def occurrences(phrases: Phrases, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, first word) of each place where a phrase occurs within a text."""
    none = np.zeros(0, np.int64)
    if not len(phrases.vocabulary) or not len(words.starts):
        return none, none
    hashes = hash_words(words, phrases.longest)
    number = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[number] == hashes
    # Passages of known words, parted by other words and by the ends of texts.
    at = np.flatnonzero(known)
    new = np.diff(at, prepend=-2) > 1
    new[1:] |= np.diff(words.text[at]) > 0
    passage = np.cumsum(new) - 1
    sizes = np.bincount(passage) if len(at) else none
    long = sizes >= phrases.lengths.min()
    kept = long[passage]
    at, sizes, passage = at[kept], sizes[long], (np.cumsum(long) - 1)[passage[kept]]
    if not len(at):
        return none, none
    text, word_at = np.zeros(len(at) + len(sizes), np.int64), np.zeros(len(at) + len(sizes), np.int64)
    place = np.arange(len(at)) + passage
    text[place], word_at[place] = number[at] + 1, at
    phrase, places = FMIndex(text, len(phrases.vocabulary)).find(phrases.words, phrases.starts, phrases.lengths)
    return phrase, word_at[places]


def search(phrases: Phrases, texts: pa.Array, earlier: pa.Array | None) -> pa.Array:
    """What FOUND names for each text, with what ``earlier`` blocks of items found."""
    words = cut_words(texts, LETTERS)
    phrase, first = occurrences(phrases, words)
    n_texts, n_words = len(texts), len(words.starts)
    per_text = np.bincount(words.text, minlength=n_texts)
    text_first = np.cumsum(per_text) - per_text
    last = first + phrases.lengths[phrase] - 1

    pairs = np.unique(words.text[first] * max(len(phrases.lengths), 1) + phrase)
    text, phrase = np.divmod(pairs, max(len(phrases.lengths), 1))
    sizes = np.diff(phrases.item_ends)[phrase]
    item = phrases.item_of[np.repeat(phrases.item_ends[phrase] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    text, item = np.divmod(np.unique(np.repeat(text, sizes) * max(len(phrases.items), 1) + item), max(len(phrases.items), 1))
    items = pa.array(np.array(phrases.items, object)[item], pa.string())

    if earlier is not None:
        _, places, _, found = earlier.flatten()
        shift = np.repeat(text_first, places.value_lengths().to_numpy())
        first, last = (np.concatenate([x, y.to_numpy() + shift]) for x, y in zip((first, last), places.flatten().flatten(), strict=True))
        both = np.concatenate([text, np.repeat(np.arange(n_texts), found.value_lengths().to_numpy())])
        by = np.argsort(both, kind="stable")
        text, items = both[by], pa.concat_arrays([items, found.flatten()]).take(pa.array(by))

    # Hit words that follow each other within a text are one span.
    hit = np.cumsum(np.bincount(first, minlength=n_words + 1) - np.bincount(last + 1, minlength=n_words + 1))[:n_words] > 0
    at = np.flatnonzero(hit)
    new = np.diff(at, prepend=-2) > 1
    new[1:] |= np.diff(words.text[at]) > 0
    first, last = at[new], at[np.append(new[1:], True)] if len(at) else at
    of = words.text[first]
    if len(first):
        chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        start, end = (chars[x] - chars[words.text_starts[of]] for x in (words.starts[first], words.ends[last]))
    else:
        start = end = first

    def lists(text: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n_texts + 1)), pa.int32()), values)

    def pairs_of(a: np.ndarray, b: np.ndarray, names: list[str]) -> pa.Array:
        return lists(of, pa.StructArray.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names))

    return pa.StructArray.from_arrays(
        [
            pa.array(per_text, pa.int64()),
            pairs_of(first - text_first[of], last - text_first[of], ["first", "last"]),
            pairs_of(start, end, ["start", "end"]),
            lists(text, items),
        ],
        ["n_words", "places", "spans", "items"],
    )


def find_items(
    df: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW_WORDS, found: str = "found", block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``df`` with a new column ``found``: the items whose windows occur in the text, and where.

    Its fields are n_words; places (first and last number of the hit words, from 0); spans (the
    same as characters, end excluded) and items (their ids as text, each once). An item of fewer words than a window
    is one window; NULL texts and items without words have none, and a NULL
    item id is listed as empty text. Items of any number are searched in blocks.
    """
    parts = items.select(column(item_id).cast("string").alias("item"), column(item_text).alias("text"))
    parts = store(parts.mapInArrow(item_parts(window), "item string, longest long, words array<long>"), "items")
    n_blocks = 1 + (parts.agg(F.sum(F.size("words"))).first()[0] or 0) // block_words
    out = df.withColumn(found, F.lit(None).cast(FOUND))
    for block in range(n_blocks):
        mine = parts.where(F.pmod(F.xxhash64("item", "words"), F.lit(n_blocks)) == block)
        shared = df.sparkSession.sparkContext.broadcast(as_phrases(mine.toArrow(), window))
        out = out.withColumn(found, searcher(shared, block == 0)(column(text), column(found)))
    return out


def searcher(shared, is_first: bool):
    @F.arrow_udf(FOUND)
    def searched(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.concat_arrays([search(shared.value, texts[x], None if is_first else earlier[x]) for x in shards(texts, SHARD_BYTES)])

    return searched


def without_spans(text: Column, spans: Column) -> Column:
    """The text with its spans cut out."""

    def piece(i: Column) -> Column:
        start = F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0)
        end = F.coalesce(F.get(spans, i)["start"], F.char_length(text))
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    return F.when(text.isNotNull(), F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), piece), ""))


def remove_items(df: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``df`` with every passage that it shares with an item cut from its texts."""
    (found,) = spare(df, "found")
    marked = find_items(df, items, text, item_id, item_text, found=found)
    return marked.withColumn(text, without_spans(column(text), column(found)["spans"])).drop(found)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of ten words shared with a benchmark item, and with which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("found.places", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
