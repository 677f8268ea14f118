"""Scores of built texts: counts against plain Python, and held-out accuracy."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from porchlight.llm import ngram_scoring


def chain_text(r, length):
    """Made-up text in which each word has three likely followers."""
    word, out = r.randrange(200), []
    for _ in range(length):
        out.append(f"W{word}" if r.random() < 0.1 else f"w{word}")
        word = (word * 7 + r.randrange(3)) % 200 if r.random() < 0.9 else r.randrange(200)
    return " ".join(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(11)
    odd = [None, "", " \n", "É é", "one-word", "unseen words only here", "w1 " * 30_000]
    return [(i, t) for i, t in enumerate(odd + [chain_text(r, r.randrange(5, 200)) for _ in range(400)])] + [(None, "w1 w2"), (7, "again"), (7, "again")]


@pytest.mark.parametrize("slice_bytes, part_tokens", [(10_000_000, 4_000_000), (9_000, 5_000)])
def test_counts_and_held_out_accuracy(spark, rows, slice_bytes, part_tokens):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = ngram_scoring.score_texts(df, F.col("doc_id") % 5 != 0, slice_bytes=slice_bytes, part_tokens=part_tokens).collect()

    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]

    counts = Counter(t for i, text in rows if i is not None and i % 5 for t in tokens(text))
    total = sum(counts.values())

    def plain(i, text):
        found = [counts[t] for t in tokens(text)]
        return i, len(found), sum(c > 0 for c in found), round(sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in found), 6)

    assert Counter((r["id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == Counter(plain(*x) for x in rows)
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in got)
    held_out = [r for r in got if r["id"] is not None and r["id"] % 5 == 0 and r["id"] > 6]
    assert sum(r["score"] for r in held_out) > 0.6 * sum(r["base_score"] for r in held_out)


def test_scores_equal_the_mixture_over_plain_counts(spark):
    """Made-up texts scored with weights learned from each training token's own estimates."""
    r = random.Random(3)
    texts = {i: chain_text(r, r.randrange(1, 80)) for i in range(120)}
    got = ngram_scoring.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), F.col("doc_id") % 3 > 0).collect()

    tokens = {i: ["", *t.lower().split(), ""] for i, t in texts.items()}
    learned = [pair for i, t in tokens.items() if i % 3 for pair in zip(t, t[1:], strict=False)]
    pairs, words, total = Counter(learned), Counter(w for _, w in learned), len(learned)

    def step(share):
        return round(ngram_scoring.STEPS * math.log2(share * (len(words) + 1))) if share > 0 else ngram_scoring.NEVER

    seen = Counter()
    for a, b in learned:
        context = words[a] - 1
        seen[context.bit_length(), step((pairs[a, b] - 1) / max(context, 1)), step((words[b] - 1) / (total - 1))] += 1
    weights = ngram_scoring.learn_weights(ngram_scoring.np.array([(*k, n) for k, n in seen.items()], dtype=float))

    def chance(a, b):
        return weights[words[a].bit_length()] @ [pairs[a, b] / max(words[a], 1), words[b] / total, 1 / (len(words) + 1)]

    def plain(t):
        return sum(math.log10(chance(a, b)) for a, b in zip(t, t[1:], strict=False))

    assert {x["id"]: x["score"] for x in got} == pytest.approx({i: plain(t) for i, t in tokens.items()}, rel=1e-9)


def test_model_is_a_distribution_and_learns_the_better_estimate():
    seen = ngram_scoring.np.array([[5, 40, 4, 90], [5, ngram_scoring.NEVER, 4, 10], [0, ngram_scoring.NEVER, 8, 5]], dtype=float)
    weights = ngram_scoring.learn_weights(seen)
    assert abs(weights.sum(axis=1) - 1).max() < 1e-9
    assert weights[5, 0] > 0.8 and weights[0, 0] < 1e-5 and weights[0, 1] > 0.9


def test_no_rows_and_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_scoring.score_texts(empty, F.lit(True)).count() == 0
    got = ngram_scoring.score_texts(spark.createDataFrame([(1, "a b")], empty.schema), F.lit(False)).collect()
    assert got[0]["n_known"] == 0 and got[0]["n_tokens"] == 3


def test_scores_do_not_depend_on_the_layout_of_rows(spark):
    r = random.Random(4)
    texts = [(i, chain_text(r, 100)) for i in range(60)]

    def scores(*parts):
        df = spark.createDataFrame(parts[0], "doc_id long, text string").coalesce(1)
        for part in parts[1:]:
            df = df.unionAll(spark.createDataFrame(part, "doc_id long, text string").coalesce(1))
        return {x["id"]: x["score"] for x in ngram_scoring.score_texts(df, F.col("doc_id") >= 10).collect()}

    assert scores(texts[:10], texts[10:]) == pytest.approx(scores(texts))
