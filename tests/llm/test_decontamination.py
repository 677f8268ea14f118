"""Shared passages against a plain search, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from porchlight.llm import decontamination as d
from porchlight.llm.fm_index import FMIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(text, items, window):
    """(number of words, hit words, items), each by comparing all windows."""
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, item_text in items:
        held = WORD.findall((item_text or "").translate(LOWER))
        size = min(window, len(held))
        windows = {tuple(held[i : i + size]) for i in range(len(held) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add("" if item is None else str(item))
    return len(words), hit, found


def built_rows():
    r = random.Random(4)
    vocabulary = ["Été", "naïve", "日本語", "x1", "A", "b", "C", "straßenbahnhaltestelle", "ÉTÉ", "é"] + [f"w{i}" for i in range(12)]
    marks = [" ", ", ", "\n", "_", "-", "  "]

    def passage(n):
        return "".join(r.choice(vocabulary) + r.choice(marks) for _ in range(n))

    items = [(i, passage(r.randrange(4, 30))) for i in range(25)]
    items += [(90, items[3][1]), (91, "w1 x1"), (92, ""), (93, None), (None, passage(9)), (94, " ?! "), (91, "b b b b b b")]
    texts = [None, "", "...", "w1", "W1-X1", "b " * 500, "q" * 5_000 + " w1 x1 " + "日本" * 3_000]
    for _ in range(150):
        parts = [passage(r.randrange(0, 40))]
        for _ in range(r.randrange(0, 3)):
            parts += [(r.choice(items)[1] or "").upper() if r.random() < 0.3 else r.choice(items)[1] or "", passage(r.randrange(0, 9))]
        texts.append(" ".join(parts))
    # Words at the end of one text and the start of the next are no passage.
    texts += ["unseen w1", "x1 unseen", "w1", "x1"]
    return texts, items


@pytest.mark.parametrize("block_words", [d.BLOCK_WORDS, 60])
def test_found_passages_equal_a_plain_search(spark, block_words):
    texts, items = built_rows()
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, places string").repartition(3)
    table = spark.createDataFrame(items, "item_id long, text string").repartition(3)
    rows = d.find_items(docs, table, window=6, block_words=block_words).withColumn("clean", d.without_spans(d.column("text"), d.F.col("found.spans"))).collect()
    assert len(rows) == len(texts) and {r["places"] for r in rows} == {"mine"}
    n_hit = 0
    for r in rows:
        text, found = r["text"], r["found"]
        n_words, hit, names = plain_search(text, items, 6)
        assert (found["n_words"], sorted(found["items"])) == (n_words, sorted(names))
        assert {i for first, last in found["places"] for i in range(first, last + 1)} == hit
        rest, at = "", 0
        for start, end in found["spans"]:
            rest, at = rest + text[at:start], end
        assert r["clean"] == (None if text is None else rest + text[at:])
        assert plain_search(r["clean"], [], 6)[0] == n_words - len(hit)
        n_hit += bool(hit)
    assert 50 < n_hit < len(texts)


def test_texts_are_searched_whole_over_several_shards():
    texts = d.pa.array(["a" * 150, None, "b" * 500, "", "c" * 30, "d" * 30])
    parts = list(d.shards(texts, 200))
    assert [t for p in parts for t in texts[p].to_pylist()] == texts.to_pylist() and len(parts) > 1
    assert len(list(d.shards(texts[:0], 200))) == 1


def test_empty_tables_and_removal(spark):
    docs = spark.createDataFrame([(1, "keep this. one two three! and this", 5), (2, None, 6)], "doc_id long, text string, found int")
    items = spark.createDataFrame([("a", "One, two; three")], "item_id string, text string")
    assert sorted(map(tuple, d.remove_items(docs, items).collect())) == [(1, "keep this. ! and this", 5), (2, None, 6)]
    assert d.remove_items(docs, items.limit(0)).count() == 2
    assert d.remove_items(docs.limit(0), items).count() == 0


def test_index_finds_every_place():
    r = np.random.default_rng(1)
    for largest in (1, 2, 5, 40):
        text = np.concatenate([np.append(r.integers(1, largest + 1, n), 0) for n in (1, 70, 3, 400)])
        phrases = [r.integers(1, largest + 1, n) for n in (1, 1, 2, 3, 5, 9)]
        starts = np.cumsum([0] + [len(p) for p in phrases])
        found = FMIndex(text, largest).find(np.concatenate(phrases), starts[:-1], np.diff(starts))
        want = {(i, at) for i, p in enumerate(phrases) for at in range(len(text)) if list(text[at : at + len(p)]) == list(p)}
        assert len(found[0]) == len(want) and set(zip(*(x.tolist() for x in found), strict=True)) == want


def test_repeated_passages_are_sorted():
    text = np.array([1, 2] * 50 + [0] + [1, 2] * 50 + [0] + [2, 1, 0])
    ends = np.flatnonzero(text == 0)

    def suffix(at):
        end = ends[np.searchsorted(ends, at)]
        return [*(text[at:end] + len(text)), end]

    assert suffix_order(text).tolist() == sorted(range(len(text)), key=suffix)
