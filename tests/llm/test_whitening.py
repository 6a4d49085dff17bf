"""Whitening against numpy's own decomposition."""

import numpy as np
import pytest

from contrail.llm import eigen, whitening

ODD = [None, [], [1.0, None, 2.0, 0.0, 1.0], [float("nan")] * 5, [float("inf"), 1.0, 1.0, 1.0, 1.0], [1.0, 2.0]]


def embeddings(spark, rows):
    return spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "vec_id long, embedding array<float>, whitened string")


@pytest.mark.parametrize("kind", ["random", "repeated values", "one direction", "diagonal"])
def test_eigenvectors(kind):
    random = np.random.default_rng(5)
    rows = random.standard_normal((300, 40))
    matrix = {"random": rows.T @ rows, "repeated values": np.eye(40), "one direction": np.ones((40, 40)),
              "diagonal": np.diag(np.arange(40) // 3.0)}[kind]
    values, vectors = eigen.leading_eigenvectors(matrix, 12)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:12], atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    rows = (random.standard_normal((200, 5)) @ random.standard_normal((5, 5))).astype(np.float32).tolist()
    rows += rows[:20]
    vectors = whitening.of_one_length(embeddings(spark, rows + ODD).drop("whitened"), "embedding")
    fitted = whitening.fit_whitening(vectors, "embedding", 3)
    got = np.array([r.whitened for r in whitening.whiten(vectors, "embedding", fitted).orderBy("vec_id").collect()])
    x = np.array(rows)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert fitted.count == 220 and np.allclose(abs(got), abs(want), atol=1e-9)
    assert np.allclose(np.cov(got.T, bias=True), np.eye(3), atol=1e-9)


def test_job_over_odd_vectors(spark, scratch_dir):
    rows = np.random.default_rng(3).standard_normal((50, 5)).tolist()
    embeddings(spark, rows + ODD).write.parquet(scratch_dir + "/embeddings")
    got = whitening.run_embedding_whitening(spark, scratch_dir).collect()
    x = np.floor(np.array(rows, np.float32).astype(float) * 64).astype(int) + 1_000_000
    deviation = ((50 * x - x.sum(0)) ** 2).sum(1)
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in range(50) for c in range(1, 6)]
    assert all(r.deviation == deviation[r.vec_id] and r.n == 50 and r.identity_error < 1e-9 for r in got)
    assert sum(r.explained for r in got if not r.vec_id) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], ODD[:5], [[1.0, 2.0]], [[1.0, 2.0]] * 7])
def test_vectors_that_do_not_vary_have_no_component(spark, scratch_dir, rows):
    embeddings(spark, rows).write.parquet(scratch_dir + "/embeddings")
    assert whitening.run_embedding_whitening(spark, scratch_dir).count() == 0
