"""Whitening against numpy's own eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfold.llm.whitening import Spectrum, add_rank_one, whitened_embeddings


def scatter(x):
    return np.cov(x.T, bias=True) * len(x)


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(300, 12)) * 100,
    np.repeat(np.random.default_rng(2).integers(-5, 5, (6, 10)), 40, axis=0),
    np.random.default_rng(3).integers(0, 2, (200, 1)),
    np.ones((20, 5)),
])
def test_spectrum_of_rows_added_one_by_one(rows):
    rows = np.floor(rows).astype(np.int64)
    whole, first, second = (Spectrum(rows.shape[1]) for _ in range(3))
    for i, row in enumerate(rows):
        whole.add(row)
        (first if i % 3 else second).add(row)
    first.join(second)
    want = np.atleast_2d(scatter(rows))
    for found in (whole, first):
        assert found.n == len(rows) and found.total.tolist() == rows.sum(axis=0).tolist()
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(len(want)), atol=1e-11)
        assert np.allclose((found.vectors * found.values) @ found.vectors.T, want, atol=1e-10 * max(1, want.max()))


def test_rank_one_with_equal_and_untouched_directions():
    values, vectors = add_rank_one(np.array([0.0, 1.0, 1.0, 1.0, 4.0]), np.eye(5), np.array([0.0, 2.0, 1.0, 0.0, 3.0]))
    want = np.diag([0.0, 1.0, 1.0, 1.0, 4.0]) + np.outer([0, 2, 1, 0, 3], [0, 2, 1, 0, 3])
    assert np.allclose((vectors * values) @ vectors.T, want) and np.all(np.diff(values) >= 0)


def check(spark, folder):
    table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    good = [(r.vec_id, r.embedding) for r in table if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    x = np.floor(1024 * np.array([v for _, v in good], dtype=float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    got = whitened_embeddings(spark, folder).toPandas()
    assert len(got) == 8 * n and (got["n"] == n).all() and (got["identity_error"] < 1e-9).all()
    got = got.sort_values(["component", "vec_id", "deviation"])
    order = sorted(range(n), key=lambda i: (good[i][0], int(((n * x[i] - total) ** 2).sum())))
    for k in range(1, 9):
        own = got[got["component"] == k]
        assert own["deviation"].tolist() == [int(((n * x[i] - total) ** 2).sum()) for i in order]
        want = (centred @ vectors[:, -k] / np.sqrt(values[-k]))[order]
        assert min(np.abs(own["whitened"] - want).max(), np.abs(own["whitened"] + want).max()) < 1e-6
        assert np.allclose(own["explained"], values[-k] / values.sum())


def test_equals_numpy(spark, sf0001):
    check(spark, sf0001)


def test_odd_vectors_are_left_out(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding")
    nan, inf = [float("nan")] + [0.0] * 63, [float("inf")] * 64
    more = spark.createDataFrame([(-1, None), (-2, nan), (-3, inf), (-4, [None] + [0.5] * 63)], rows.schema)
    rows.union(more).union(rows.limit(1)).withColumn("x", F.lit("extra")).write.parquet(str(tmp_path / "embeddings.parquet"))
    check(spark, str(tmp_path))


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None), (2, [])]])
def test_without_variance_there_are_no_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0
