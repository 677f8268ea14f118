"""Whitened vectors against an eigendecomposition of their covariance."""

from __future__ import annotations

import numpy as np
import pytest

from porchlight.llm import whitening as w


def plain(vectors, n_components=4):
    """Variances and components of the distinct vectors, from their covariance."""
    distinct = np.unique(vectors, axis=0)
    covariance = np.cov(distinct.T, bias=True).reshape(distinct.shape[1], -1)
    variances, components = np.linalg.eigh(covariance)
    kept = [i for i in range(len(variances))[::-1] if variances[i] > 1e-11 * variances[-1]][:n_components]
    return distinct.mean(axis=0), variances[kept], components[:, kept], variances.sum()


def built(width, rows, rank=None, spread=1.0):
    r = np.random.default_rng(width * 1000 + rows)
    rank = rank or width
    scales = np.geomspace(1, spread, rank)
    return np.round((r.standard_normal((rows, rank)) * scales) @ r.standard_normal((rank, width)) * 100).astype(int)


@pytest.mark.parametrize("vectors", [built(64, 300), built(40, 200, rank=2), built(30, 3), built(3, 50), built(1, 9), built(24, 400, spread=1e3)], ids=str)
def test_components_equal_those_of_the_covariance(spark, vectors):
    # Repeated vectors count once.
    rows = [(v.tolist(),) for v in [*vectors, *vectors[:50], *[vectors[0]] * 99]]
    df = spark.createDataFrame(rows, "v array<long>").repartition(5)
    model = w.fit_whitening(df, "v")
    mean, variances, components, total = plain(vectors)
    assert (model.n, model.sums.tolist()) == (len(np.unique(vectors, axis=0)), np.unique(vectors, axis=0).sum(axis=0).tolist())
    assert np.allclose(model.variances, variances, rtol=1e-9) and np.allclose(model.explained, variances / total, rtol=1e-9)
    assert model.identity_error < 1e-9
    found = df.select("v", w.whiten(w.column("v"), model).alias("y"), w.squared_distance(w.column("v"), model).alias("d")).collect()
    x, y = np.array([r["v"] for r in found]), np.array([r["y"] for r in found])
    want = (x - mean) @ components / np.sqrt(variances)
    assert np.allclose(y * np.sign((y * want).sum(axis=0)), want, atol=1e-7)
    assert [r["d"] for r in found] == ((model.n * x - model.sums) ** 2).sum(axis=1).tolist()


def test_distances_beyond_a_long_are_null(spark):
    df = spark.createDataFrame([([2**40, 0],), ([0, 1],), ([-(2**40), 2],)], "v array<long>")
    model = w.fit_whitening(df, "v")
    found = df.select(w.squared_distance(w.column("v"), model)).collect()
    assert [r[0] for r in found] == [None, 0, None]


def test_fractions_are_taken_as_they_are(spark):
    vectors = np.random.default_rng(2).random((90, 5))
    model = w.fit_whitening(spark.createDataFrame([(v.tolist(),) for v in vectors], "v array<double>"), "v", 2)
    assert np.allclose(model.variances, plain(vectors, 2)[1], rtol=1e-9)


def test_embeddings_with_missing_parts_are_left_out(spark, scratch):
    nan, inf = float("nan"), float("inf")
    good = [[0.5, -0.25, 1.0], [0.25, 0.5, -1.0], [0.0, 0.125, 0.5], [-0.0, 1.5, 0.25], [0.5, -0.25, 1.0]]
    rows = list(enumerate([*good, None, [], [1.0, None, 2.0], [1.0, nan, 2.0], [1.0, inf, 2.0], [1.0, -inf, 2.0], [1.0, 2.0]]))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = w.whitened_embeddings(spark, scratch).collect()
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(i, c) for i in range(5) for c in (1, 2, 3)]
    assert {r["n"] for r in found} == {4} and abs(sum({r["component"]: r["explained"] for r in found}.values()) - 1) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.1]), (2, [0.5, 0.1])]], ids=str)
def test_tables_without_spread_give_no_components(spark, scratch, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert w.whitened_embeddings(spark, scratch).collect() == []
