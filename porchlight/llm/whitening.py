"""Whitening of embeddings: uncorrelated components of variance 1, the widest first.

Golub-Kahan-Lanczos bidiagonalisation of the centred rows X, eight vectors at a
time. One step reads the rows once: each task takes u = Xv and at once adds up
X'u. The long left vectors are never stored, for each is X times a short vector,
and these short ones are enough to keep all left vectors orthogonal. A singular
value decomposition of the small bidiagonal matrix gives the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.tables import column, store
from porchlight.llm.vectors import as_rows, in_steps, usable_vectors
from porchlight.sources.tables import read_table

# Vectors multiplied at once.
BLOCK = 8
# A component is found once its equations hold to this share of the largest deviation.
TOLERANCE = 1e-13
# Directions with less than this share of the largest deviation count as none: sums are no more exact.
SMALLEST = 1e-6


class Whitening(NamedTuple):
    """Means and components of ``n`` distinct vectors; ``sums`` are exact for whole numbers."""

    n: int
    sums: np.ndarray
    largest: float
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def totals(vectors: DataFrame, one: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sums of ``one(rows)`` over all blocks of rows, added up in Spark place by place."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = one(as_rows(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64() if kind == "long" else pa.float64()))], ["total"])

    rows = vectors.mapInArrow(partial, f"total array<{kind}>").select(F.posexplode("total").alias("at", "value"))
    found = rows.groupBy("at").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(found)])


def centred_products(vectors: DataFrame, mean: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, float]:
    """X'(X right) and the sum of squares of X, for the centred rows X."""

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return np.append((centred.T @ (centred @ right)).ravel(), np.square(centred).sum())

    found = totals(vectors, products)
    return found[:-1].reshape(right.shape), float(found[-1])


def orthogonal(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``new`` add to those of ``old``."""
    size = np.linalg.norm(new, axis=0).max(initial=0)
    for _ in range(2):
        new = new - old @ (old.T @ new)
    basis, sizes, _ = np.linalg.svd(new, full_matrices=False)
    basis = basis[:, sizes > 1e-12 * size]
    return np.linalg.qr(basis - old @ (old.T @ basis))[0]


def widest_components(multiply: Callable[[np.ndarray], np.ndarray], width: int, n_components: int) -> np.ndarray:
    """Unit right singular vectors of X with the largest singular values, as columns; ``multiply(v)`` is X'Xv."""
    block = np.random.default_rng(0).standard_normal((width, min(BLOCK, width)))
    right = block = orthogonal(block, np.zeros((width, 0)))
    # Left vectors are X @ left; their products with the rows, X'X @ left, are in ``back``.
    left, back = np.zeros((width, 0)), np.zeros((width, 0))
    largest = 0.0
    while block.shape[1]:
        step, product = block, multiply(block)
        for _ in range(2):
            shared = back.T @ step
            step, product = step - left @ shared, product - back @ shared
        squares, turn = np.linalg.eigh((step.T @ product + product.T @ step) / 2)
        largest = max(largest, squares.max())
        new = squares > SMALLEST**2 * largest
        scale = turn[:, new] / np.sqrt(squares[new])
        left, back = np.hstack([left, step @ scale]), np.hstack([back, product @ scale])
        if not back.shape[1]:
            return back
        bidiagonal = back.T @ right
        a, values, b = np.linalg.svd(bidiagonal, full_matrices=False)
        found = right @ b[:n_components].T
        missing = np.linalg.norm(back @ a[:, :n_components] - found * values[:n_components], axis=0)
        if len(values) >= n_components and missing.max() <= TOLERANCE * values[0]:
            break
        block = orthogonal((product @ scale), right)
        right = np.hstack([right, block])
    return found[:, values[:n_components] > SMALLEST * values[0]]


def fit_whitening(df: DataFrame, vector: str = "embedding", n_components: int = 4) -> Whitening:
    """Components of the distinct vectors of ``df``, each counted once.

    Vectors must be usable and equally long. There are fewer components if the
    vectors span fewer dimensions, and none for an empty table or equal vectors.
    """
    vectors = store(df.select(column(vector).alias("vector")).distinct(), "vectors")
    whole = vectors.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    n, largest = vectors.agg(F.count("vector"), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))))).first()
    if not n:
        none = np.zeros(0)
        return Whitening(0, none, 0.0, np.zeros((0, 0)), none, none, 0.0)
    sums = totals(vectors, lambda rows: rows.sum(axis=0), "long" if whole else "double")
    mean = sums / n
    components = widest_components(lambda right: centred_products(vectors, mean, right)[0], len(mean), n_components)
    product, squares = centred_products(vectors, mean, components)
    variances = (components * product).sum(axis=0) / n
    whitened = components.T @ product / n / np.sqrt(np.outer(variances, variances))
    error = np.abs(whitened - np.eye(len(variances))).max(initial=0)
    return Whitening(n, sums, largest, components, variances, variances * n / squares if squares else variances, float(error))


def whiten(vector: Column, model: Whitening) -> Column:
    """The vector's place along each component, in deviations from the mean (array of double)."""
    if not len(model.variances):
        return F.array().cast("array<double>")
    mean, scaled = model.sums / model.n, model.components / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        found = (as_rows(vectors) - mean) @ scaled if len(vectors) else np.zeros((0, scaled.shape[1]))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * scaled.shape[1], pa.int32()), pa.array(found.ravel()))

    return project(vector)


def squared_distance(vector: Column, model: Whitening) -> Column:
    """n times the distance from the mean, squared, for vectors of whole numbers: exact, NULL if it doesn't fit a long."""
    width = len(model.sums)
    fits = width * (2.0 * model.n * model.largest + 1) ** 2 < 2**62
    kind = "long" if fits else "decimal(38,0)"
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<long>")
    apart = F.zip_with(vector, sums, lambda x, s: (x * F.lit(model.n).cast("long") - s).cast("long" if fits else "decimal(19,0)"))
    return F.aggregate(apart, F.lit(0).cast(kind), lambda total, x: (total + x * x).cast(kind)).try_cast("long")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding along the four widest components, with its distance from the mean.

    Only vectors as long as most others are used, their entries cut to steps of 1/256.
    """
    rows = usable_vectors(read_table(spark, root, "embeddings")).select("vec_id", in_steps(F.col("embedding")).alias("steps"))
    model = fit_whitening(rows, "steps")
    explained = F.array(*(F.lit(float(x)) for x in model.explained)).cast("array<double>")
    placed = rows.select("vec_id", squared_distance(F.col("steps"), model).alias("deviation"), F.posexplode(whiten(F.col("steps"), model)).alias("at", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
