"""Mined negatives against scoring every pair, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from porchlight.llm import hard_negatives as h


def plain(rows, anchors, low=80, high=100, n=5):
    """Each anchor's negatives from all its scores; rows are (id, label, vector)."""
    found = []
    for anchor in sorted(anchors):
        label, vector = min((label, v) for i, label, v in rows if i == anchor)
        scores = {}
        for i, other, v in rows:
            key = (other == label, i)
            scores[key] = max(scores.get(key, -(2**62)), int(np.dot(v, vector)))
        ordered = sorted(scores.items(), key=lambda x: (-x[1], x[0][1]))
        for positive, p in [(i, s) for (same, i), s in ordered if same and i != anchor][:n]:
            fit = [(i, s) for (same, i), s in ordered if not same and low * p <= 100 * s <= high * p][:n]
            found += [(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(fit, 1)]
    return found


def built(seed, rows, width, largest, labels=4):
    r = np.random.default_rng(seed)
    centres = r.integers(-largest, largest + 1, (labels * 2, width))
    found = []
    for i in range(rows):
        vector = centres[r.integers(len(centres))] + r.integers(-largest // 3, largest // 3 + 1, width)
        found.append((i, int(r.integers(labels)), vector.tolist()))
    # Equal vectors under other ids, and other vectors under an id that is there.
    return found + [(rows + i, (label + i) % labels, v) for i, (_, label, v) in enumerate(found[:30])] + [(7, found[7][1], found[9][2]), found[5]]


@pytest.mark.parametrize("block_anchors", [h.BLOCK_ANCHORS, 15])
@pytest.mark.parametrize("case", [(1, 400, 6, 9), (2, 300, 3, 2**28), (3, 200, 1, 3)], ids=str)
def test_negatives_equal_scoring_every_pair(spark, case, block_anchors, monkeypatch):
    monkeypatch.setattr(h, "TREE_ANCHORS", 20)
    rows = built(*case)
    df = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, v array<long>, vector string").repartition(3)
    found = h.mine_hard_negatives(df, h.F.col("id") % 6 == 1, vector="v", block_anchors=block_anchors).collect()
    want = plain(rows, {i for i, *_ in rows if i % 6 == 1})
    assert want and sorted(map(tuple, found)) == sorted(want)


def test_rows_without_partners_or_parts(spark):
    rows = [(1, 0, [1, 2]), (2, None, [1, 2]), (None, 0, [1, 2]), (3, 1, [1, 2])]
    df = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    everywhere = h.F.lit(True)
    assert h.mine_hard_negatives(df, everywhere).collect() == []
    assert h.mine_hard_negatives(df.limit(0), everywhere).collect() == []
    assert h.mine_hard_negatives(df.unionAll(df.withColumn("id", df["id"] + 10)), h.F.lit(None).cast("boolean")).collect() == []


def test_bounds_spare_most_scores():
    """Anchors that lie close together, and rows mostly far from their windows."""
    r = np.random.default_rng(5)
    centre = r.integers(-200, 200, 32)
    anchors = h.pa.table({
        "tree": [0] * 40, "id": range(40), "label": [1] * 40, "vector": (centre + r.integers(-2, 3, (40, 32))).tolist(),
    })
    (tree,) = h.as_trees(h.span((1, 0), anchors))
    assert sorted(tree.ids) == list(range(40)) and all(p < i for i, p in enumerate(tree.parents)) and (tree.parents < 0).sum() == 1
    rows = np.concatenate([centre + r.integers(-30, 31, (20, 32)), r.integers(-200, 200, (980, 32))])
    near = int(centre @ centre)
    tops = [[h.Top(5, near * 8 // 10, near)] for _ in tree.ids]
    assert h.scan(tree, np.arange(1000), rows, tops) < 0.2 * 40 * 1000
    for at, (top,) in enumerate(tops):
        scores = rows @ tree.vectors[at]
        fit = np.flatnonzero((scores >= near * 8 // 10) & (scores <= near))
        assert top.ids.tolist() == fit[np.lexsort((fit, -scores[fit]))][:5].tolist()
