"""Near-duplicates on built texts against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from porchlight.llm import near_dedup as n
from porchlight.llm.components import connected_components


def built_texts():
    """Made-up texts: originals, copies with a few changed words, repeats and odd ones."""
    r = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3_000)]
    texts = [None, "", " ", "a", "a", "one two three", "one two four", "a b c d e", "the same " * 4_000, "the same " * 4_001]
    for i in range(60):
        words = r.choices(vocabulary, k=r.randrange(60, 400))
        texts.append(" ".join(words))
        for _ in range(i % 4):
            changed = list(words)
            for _ in range(r.randrange(0, len(words) // 30 + 2)):
                changed[r.randrange(len(changed))] = r.choice(vocabulary)
            texts.append(" ".join(changed))
    words = r.choices(vocabulary, k=200)
    for i in range(150):
        texts.append(" ".join(words[:i] + [f"new{i}"] + words[i + 1 :]))
    return texts


def plain_classes(texts):
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))})
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & b) >= 0.8 * len(a | b) if (b := sets[j]) else False:
                root[max(top(i), top(j))] = min(top(i), top(j))
    return {i: top(i) for i in range(len(texts))}


def test_classes_equal_brute_force(spark):
    texts = built_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = n.mark_near_copies(df).collect()
    want = plain_classes(texts)
    assert {r["doc_id"]: r["class_id"] for r in got} == want
    sizes = Counter(want.values())
    assert all(r["class_size"] == sizes[r["class_id"]] and r["kept"] == (r["doc_id"] == r["class_id"]) for r in got)


def test_copies_that_resemble_only_their_original_join_it(spark):
    """Made-up texts: one original and thousands of copies, each with other words changed."""
    r = random.Random(8)
    original = [f"w{i}" for i in range(400)]
    texts = [" ".join(original)]
    for i in range(3_000):
        copy = list(original)
        for at in r.sample(range(5, 395, 10), 8):
            copy[at] = f"new{i}x{at}"
        texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = n.mark_near_copies(df)
    assert [tuple(x) for x in got.groupBy("class_id", "class_size").count().collect()] == [(0, 3_001, 3_001)]


def test_copies_with_a_line_repeated_often_share_a_band():
    r = np.random.default_rng(3)
    line = r.integers(0, 2**63, 8)
    for _ in range(20):
        text = r.integers(0, 2**63, 304)
        copy = np.concatenate([text, np.tile(line, 200)])
        bands, sizes = n.band_hashes(np.concatenate([text, copy]).astype(np.uint64), np.array([len(text), len(copy)]))
        assert set(bands[: sizes[0]]) & set(bands[sizes[0] :])
        assert len(set(bands[sizes[0] :])) == sizes[1] == len(bands) - sizes[0]


def test_large_groups_are_searched_exactly(spark):
    """Chains of sets, each similar to the next only, in one group without any links yet."""
    sets = [(i * 100 + j, list(range(i * 10_000 + j * 10, i * 10_000 + j * 10 + 100))) for i in range(20) for j in range(40)]
    shingle_sets = spark.createDataFrame(sets, "row long, shingles array<int>")
    members = shingle_sets.select(n.F.lit(1).alias("bucket"), "row", n.F.col("row").alias("label"), n.F.lit(0).alias("main"))
    links = n.compare_with_all(n.outsiders(members, None), shingle_sets)
    labels = {r["id"]: r["label"] for r in connected_components(links).collect()}
    assert labels == {row: row // 100 * 100 for row, _ in sets}


def test_dropping_keeps_columns_and_one_row_of_each_class(spark):
    long = " ".join(f"x{i}" for i in range(100))
    rows = [(3, long, 1), (2, long + " y", 2), (2, long + " y", 2), (None, long, 4), (9, "other text", 5), (9, None, 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = n.drop_near_copies(df)
    assert kept.columns == df.columns
    assert sorted((r["doc_id"], r["row"]) for r in kept.collect()) == [(2, 2), (9, 5), (9, 6)]
    assert n.drop_near_copies(df.limit(0)).count() == 0


def test_registers_agree_with_the_probability_jaccard_similarity():
    r = np.random.default_rng(2)
    agree, n_pairs = 0.0, 200
    weights_a, weights_b = np.array([1.0, 2, 3, 1, 0, 4] * 10), np.array([2.0, 1, 3, 0, 5, 4] * 10)
    both = (weights_a > 0) & (weights_b > 0)
    want = sum(1 / np.maximum(weights_a / weights_a[i], weights_b / weights_b[i]).sum() for i in np.flatnonzero(both))
    for _ in range(n_pairs):
        elements = r.integers(0, 2**63, 60).astype(np.uint64)
        text = np.repeat([0, 1], [(weights_a > 0).sum(), (weights_b > 0).sum()])
        element = np.concatenate([elements[weights_a > 0], elements[weights_b > 0]])
        found = n.signatures(text, element, np.concatenate([weights_a[weights_a > 0], weights_b[weights_b > 0]]), 2)
        agree += (found[0] == found[1]).mean() / n_pairs
    assert abs(agree - want) < 0.01


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(70, 70)]
    labels = defaultdict(set)
    for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        labels[r["label"]].add(r["id"])
    assert labels == {100: set(range(100, 161)), 5: set(range(5, 60)), 70: {70}}
