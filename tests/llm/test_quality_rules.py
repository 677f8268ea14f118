"""Quality counts and verdicts on built texts, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from porchlight.llm import quality_rules as q


def plain_counts(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    held = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(held) - len(set(held)), len(covered)


def built_texts():
    """Made-up word salads with many short repeats, and odd texts."""
    r = random.Random(3)
    texts = [None, "", " \n\t", "a", "a a a", "a a a a", "a b c a b c", "é😀 x y\x1cz\x85", "l\nl\n l\nl \n\n", "#*$%&|<> <b>", "w " * 20_000]
    return texts + [r.choice(["\n", " ", "  "]).join(r.choices("abcdefgh", k=r.randrange(1, 60))) for _ in range(300)]


def test_counts_equal_plain_python(spark):
    texts = built_texts()
    t = F.col("text")
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("words", q.words(t))
    got = df.select("id", F.size("words"), q.word_chars(t), q.n_symbols(t), q.let(q.lines(t), q.n_repeated_lines), q.n_repeat_words(F.col("words")))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: plain_counts(x) for i, x in enumerate(texts)}


def prose(n):
    """Made-up prose of n different words."""
    return " ".join(f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvxyz'[i // 100 % 5]}" for i in range(n)) + "."


def test_cascade_rejects_junk_and_keeps_prose(spark):
    texts = {
        "few_words": prose(49),
        "repeated_words": "one two three four five " * 30,
        "symbols": prose(80).replace(" ", "### "),
        "wordless_tokens": prose(80).replace(" ", " 12 "),
        "capitals": prose(80).upper(),
        "repeated_lines": "\n".join([prose(300)] + [f"x{i // 3}" for i in range(60)]),
        "word_length": "x" * 40 + " " + prose(60).replace(" ", "y" * 30 + " "),
    }
    good = [prose(50), prose(400), "The first line.\n" + prose(80) + "\nThe first line."]
    df = spark.createDataFrame([*texts.items(), *[(None, x) for x in good]], "words string, text string")
    got = q.judge(df).collect()
    assert [r["rejected_by"] for r in got] == [*texts, None, None, None]
    kept = q.keep_good(df)
    assert kept.columns == df.columns and kept.count() == len(good)


def test_order_of_rules_never_changes_the_verdict(spark, monkeypatch):
    df = spark.createDataFrame([(x,) for x in built_texts() + [prose(70), prose(90).upper()]], "text string")
    verdicts = []
    for order in (list(q.RULES), list(q.RULES)[::-1]):
        monkeypatch.setattr(q, "order_rules", lambda *_, order=order: order)
        verdicts.append([r["rejected_by"] is None for r in q.judge(df).collect()])
    assert verdicts[0] == verdicts[1] and sum(verdicts[0]) == 1


def test_empty_table(spark):
    assert q.keep_good(spark.createDataFrame([], "text string")).count() == 0


def test_scripts_without_upper_case_have_words(spark):
    """Made-up texts of Arabic, Hebrew, Hindi and Korean letters, and one of numbers."""
    texts = [" ".join(a + b + c for a in letters for b in letters for c in letters) for letters in ("ابتث", "אבגד", "कखगघ", "가나다라", "1234")]
    judged = q.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["rejected_by"] for r in judged.orderBy("doc_id").collect()] == [None] * 4 + ["wordless_tokens"]


def test_document_quality_values(spark, scratch):
    texts = built_texts() + [prose(49), prose(50), prose(80), "one two three four five " * 30, prose(80).upper(), prose(80).replace(" ", "### ")]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in q.document_quality(spark, scratch).collect()}
    counts = {i: plain_counts(x) for i, x in enumerate(texts)}
    failed = {i: c[0] < 50 or 100 * c[4] > 50 * c[0] for i, c in counts.items()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {i: tuple(r[n] for n in names) for i, r in got.items()} == counts
    assert {i: r["base_failed"] for i, r in got.items()} == failed
    verdicts = {r["doc_id"]: r["rejected_by"] is None for r in q.judge(spark.read.parquet(f"{scratch}/documents.parquet")).collect()}
    assert {i: r["kept"] for i, r in got.items()} == verdicts
    assert [got[len(texts) - k]["rejected_by"] for k in range(6, 0, -1)] == ["few_words", None, None, "repeated_words", "capitals", "symbols"]
