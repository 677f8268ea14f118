"""Hard negatives: rows of another label that score nearly as high as an anchor's best matches.

Every anchor meets every row, but most scores are only bounded. Anchors of one
label are joined by a spanning tree of short edges. By Cauchy-Schwarz, a row's
scores at both ends of an edge differ by at most the edge's length times the
row's norm, so the bounds at one anchor give those at the next. Only rows
whose bounds overlap a window of wanted scores are scored there.

Anchors go to the tasks in blocks of bounded size, each in two readings of the
rows: one finds the best matches of the same label, the other the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from porchlight.llm.tables import column, store
from porchlight.llm.vectors import as_rows, in_steps, usable_vectors
from porchlight.sources.tables import read_table

# Anchors of one tree, and of all trees that are sent to the tasks at once, about.
TREE_ANCHORS = 512
BLOCK_ANCHORS = 16_384

TREES = "tree long, id long, label long, vector array<long>, parent int, edge double"


class Tree(NamedTuple):
    """Anchors of one label, each after its parent (-1 for the first), with the distance to it."""

    label: int
    ids: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def span(key: tuple, anchors: pa.Table) -> pa.Table:
    """Joins the anchors by the shortest edges, always the one nearest to those already joined."""
    vectors = as_rows(anchors["vector"].combine_chunks()).astype(float)
    nearest, parent = np.full(len(vectors), np.inf), np.full(len(vectors), -1)
    left, order, edges, place = np.arange(len(vectors)), [], [], np.zeros(len(vectors), int)
    new = 0
    while True:
        place[new] = len(order)
        order.append(new)
        edges.append(nearest[new] if len(order) > 1 else 0.0)
        left = left[left != new]
        if not len(left):
            break
        distance = np.linalg.norm(vectors[left] - vectors[new], axis=1)
        closer = distance < nearest[left]
        nearest[left[closer]], parent[left[closer]] = distance[closer], new
        new = left[np.argmin(nearest[left])]
    parents = np.where(parent[order] < 0, -1, place[parent[order]])
    rows = anchors.take(pa.array(order)).select(["tree", "id", "label", "vector"])
    return rows.append_column("parent", pa.array(parents, pa.int32())).append_column("edge", pa.array(edges, pa.float64()))


def as_trees(rows: pa.Table) -> list[Tree]:
    """Trees from rows that hold each tree in order."""
    trees = []
    keys = np.stack([rows["label"].to_numpy(), rows["tree"].to_numpy()])
    cuts = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
    for first, last in zip([0, *cuts], [*cuts, rows.num_rows], strict=True) if rows.num_rows else []:
        part = rows.slice(first, last - first).combine_chunks()
        vectors = as_rows(part["vector"].combine_chunks())
        trees.append(Tree(part["label"][0].as_py(), part["id"].to_numpy(), vectors, part["parent"].to_numpy(), part["edge"].to_numpy()))
    return trees


def best(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n highest scores, ties by the smaller id; rows of one id count once."""
    if len(scores) > 16 * n:
        high = scores >= np.partition(scores, -4 * n)[-4 * n]
        if len(np.unique(ids[high])) >= n:
            scores, ids = scores[high], ids[high]
    order = np.lexsort((ids, -scores))
    _, first = np.unique(ids[order], return_index=True)
    order = order[np.sort(first)[:n]]
    return scores[order], ids[order]


class Top:
    """The best scores so far within a window of scores."""

    def __init__(self, n: int, low: float = -np.inf, high: float = np.inf):
        self.n, self.low, self.high = n, low, high
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        if inside.any():
            both = np.concatenate([self.scores, scores[inside]]), np.concatenate([self.ids, ids[inside]])
            self.scores, self.ids = best(*both, self.n)
            if len(self.scores) == self.n:
                self.low = self.scores[-1]


def scan(tree: Tree, ids: np.ndarray, vectors: np.ndarray, wanted: list[list[Top]]) -> int:
    """Adds the rows to the windows of each anchor and returns how many were scored."""
    norms = np.sqrt(np.square(vectors.astype(float)).sum(axis=1))
    anchor_norms = np.sqrt(np.square(tree.vectors.astype(float)).sum(axis=1))
    # Whole numbers of this size are exact as floats, which multiply faster.
    exact = norms.max(initial=0) * anchor_norms.max() < 2**52
    vectors, anchors = (x.astype(float if exact else np.int64) for x in (vectors, tree.vectors))
    children = np.bincount(tree.parents + 1, minlength=len(tree.ids) + 1)[1:]
    bounds, scored = {}, 0
    for at, (parent, edge) in enumerate(zip(tree.parents, tree.edges, strict=True)):
        if parent < 0:
            middle, reach = np.zeros(len(ids)), norms * anchor_norms[at]
        else:
            middle, reach = bounds[parent]
            reach = reach + edge * norms
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
        # A little more than the bounds, as they are rounded.
        reach = reach + 1e-9 * norms * anchor_norms[at]
        overlap = np.zeros(len(ids), bool)
        for top in wanted[at]:
            overlap |= (middle + reach >= top.low) & (middle - reach <= top.high)
        rows = np.flatnonzero(overlap)
        if len(rows):
            scores = (vectors if len(rows) == len(ids) else vectors[rows]) @ anchors[at]
            for top in wanted[at]:
                top.add(scores.astype(np.int64), ids[rows])
            scored += len(rows)
        if children[at]:
            middle, reach = middle.copy(), reach.copy()
            if len(rows):
                middle[rows], reach[rows] = scores, 0
            bounds[at] = middle, reach
    return scored


def scanner(shared, same_label: bool, names: list[str], windows: Callable[[Tree, int], list[tuple[tuple, Top]]]):
    """Rows of each anchor's windows over one part of the table, with the windows' keys."""

    def scan_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value[0]
        held = [[windows(tree, at) for at in range(len(tree.ids))] for tree in trees]
        for batch in batches:
            ids, labels, vectors = batch["id"].to_numpy(), batch["label"].to_numpy(), as_rows(batch["vector"])
            for tree, tops in zip(trees, held, strict=True):
                mine = (labels == tree.label) == same_label
                if mine.any():
                    scan(tree, ids[mine], vectors[mine], [[top for _, top in each] for each in tops])
        for tops in held:
            found = [(key, top) for each in tops for key, top in each if len(top.ids)]
            if found:
                sizes = [len(top.ids) for _, top in found]
                keys = np.repeat(np.array([key for key, _ in found], np.int64), sizes, axis=0).T
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, keys), pa.array(np.concatenate([t.ids for _, t in found])), pa.array(np.concatenate([t.scores for _, t in found]))], names
                )

    return scan_rows


def ranked(found: DataFrame, keys: list[str], row: str, score: str, n: int) -> DataFrame:
    """The n best of each key over all parts of the table; one part has n at most."""
    once = found.groupBy(*keys, row).agg(F.max(score).alias(score))
    return once.withColumn("rank", F.row_number().over(W.partitionBy(*keys).orderBy(F.desc(score), row))).where(F.col("rank") <= n)


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, row_id: str = "id", label: str = "label", vector: str = "vector",
    n_positives: int = 5, n_negatives: int = 5, low_pct: int = 80, high_pct: int = 100, block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """The best rows of other labels for each anchor and each of its best matches of the same label.

    Scores are inner products of vectors of whole numbers, which must be usable and
    equally long. A negative scores between ``low_pct`` and ``high_pct`` per cent of the positive.
    Ties go to the smaller id. Rows without id or label take no part, rows that
    share an id count as one with the better score, and no anchor matches its own id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = df.select(
        column(row_id).cast("long").alias("id"), column(label).cast("long").alias("label"),
        column(vector).cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = store(rows.where("id is not null and label is not null"), "rows")
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")
    n_anchors = anchors.count()
    tree = F.pmod(F.xxhash64("id"), F.lit(1 + n_anchors // TREE_ANCHORS))
    trees = store(anchors.withColumn("tree", tree).groupBy("label", "tree").applyInArrow(span, TREES), "trees")

    context, blocks = df.sparkSession.sparkContext, 1 + n_anchors // block_anchors
    rows, mined = rows.drop("is_anchor"), None
    for block in range(blocks):
        mine = trees.where(F.pmod(F.xxhash64("label", "tree"), F.lit(blocks)) == block)
        mine = as_trees(mine.toArrow())
        shared = context.broadcast((mine,))

        def positives_of(tree: Tree, at: int) -> list[tuple[tuple, Top]]:
            # The anchor itself may be among them.
            return [((tree.ids[at],), Top(n_positives + 1))]

        found = rows.mapInArrow(scanner(shared, True, ["anchor", "id", "score"], positives_of), "anchor long, id long, score long")
        positives = ranked(found.where("anchor != id"), ["anchor"], "id", "score", n_positives).toArrow()
        by_anchor = {}
        for anchor, positive, score in zip(*(positives[c].to_pylist() for c in ("anchor", "id", "score")), strict=True):
            by_anchor.setdefault(anchor, []).append((positive, score))
        shared = context.broadcast((mine, by_anchor))

        def negatives_of(tree: Tree, at: int, shared=shared) -> list[tuple[tuple, Top]]:
            anchor, wanted = tree.ids[at], shared.value[1].get(tree.ids[at], ())
            return [((anchor, p, s), Top(n_negatives, -(-low_pct * s // 100), high_pct * s // 100)) for p, s in wanted]

        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        found = rows.mapInArrow(scanner(shared, False, names, negatives_of), ", ".join(f"{x} long" for x in names))
        found = ranked(found, names[:3], "negative_id", "negative_score", n_negatives)
        mined = found if mined is None else mined.unionAll(found)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding against all others.

    One embedding in seven gets the next label of ten first, as labels made by hand are never all right.
    """
    rows = usable_vectors(read_table(spark, root, "embeddings")).where("label is not null")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select(F.col("vec_id").alias("id"), label.alias("label"), in_steps(F.col("embedding")).alias("vector"))
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)
