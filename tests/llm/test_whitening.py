import numpy as np
import pytest

from selleratlas.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, x int, n int"


def whitened(spark, vectors, components=16):
    frame = spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(vectors)], SCHEMA)
    return whitened_vectors(frame, components).toPandas().sort_values(["vec_id", "component"])


def test_equals_eigenvectors_of_the_covariance(spark):
    draw = np.random.default_rng(5)
    # Deviations from 1 to a million, so that a covariance in doubles would keep few digits of the least.
    vectors = (draw.standard_normal((400, 6)) * np.logspace(0, 6, 6)).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:150]])
    found = whitened(spark, vectors.tolist(), 6)
    steps = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    _, deviations, axes = np.linalg.svd((n * fit - sums) / n, full_matrices=False)
    expected = (n * steps - sums) / n @ axes.T / deviations * np.sqrt(n)
    got = found["whitened"].to_numpy().reshape(-1, 6)
    assert np.abs(got) == pytest.approx(np.abs(expected), abs=1e-7)
    assert found["explained"].to_numpy()[:6] == pytest.approx(deviations**2 / (deviations**2).sum(), rel=1e-7)
    assert found["deviation"].to_numpy()[::6].tolist() == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-7


def test_only_components_with_variance(spark):
    draw = np.random.default_rng(6)
    a, b = draw.integers(-50, 50, (2, 80))
    found = whitened(spark, np.stack([a, b, a + b, np.full(80, 3)], axis=1).astype(float).tolist())
    assert found["component"].max() == 2 and found["identity_error"].max() < 1e-9
    assert whitened(spark, [[1.0, 2.0]] * 3).empty


def test_odd_vectors_are_left_out(spark):
    good = np.random.default_rng(7).standard_normal((30, 3)).tolist()
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [1.0, float("inf"), 2.0], [1.0, 2.0], [1e30, 0.0, 0.0]]
    found = whitened(spark, good + odd)
    assert sorted(set(found["vec_id"])) == list(range(30)) and len(found) == 90
    assert whitened(spark, []).empty and whitened(spark, odd[:2]).empty
