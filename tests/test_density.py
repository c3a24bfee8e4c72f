"""Neighbour search and density clusters agree with brute force on made-up points."""

import numpy as np
import pytest

from selleratlas.operators import density as de
from selleratlas.settings import Settings

COLS = list("abcd")


def clouds():
    draw = np.random.default_rng(3)
    blobs = np.vstack([draw.normal(0, 0.3, (220, 4)), draw.normal(2, 0.5, (120, 4)), draw.uniform(-4, 6, (60, 4))])
    outliers = np.array([[30.0, 30, 30, 30], [-25, 0, 0, 40], [1e9, 0, 0, 0]])
    crowd = np.repeat([[0.5, 0.5, 0.5, -0.0]], 700, axis=0)
    return {
        "blobs and far outliers": np.vstack([blobs, blobs[:9], outliers]),
        "most at one spot": np.vstack([crowd, crowd[:40] + draw.normal(0, 1e-6, (40, 4)), blobs, outliers]),
        "two lines that meet at one end": np.vstack([np.linspace([0, 0, 0, 0], [4, 0, 0, 0], 300), np.linspace([4.05, 0, 0, 0], [4, 3, 0, 0], 300)]),
        "all at one spot": crowd[:50],
    }


def brute_force(points, ids, eps, k, full):
    core = (full <= eps).sum(1) >= k
    group = np.full(len(points), -1)
    number = -1
    for i in np.argsort(ids):
        if core[i] and group[i] < 0:
            number += 1
            stack, group[i] = [i], number
            while stack:
                near = np.flatnonzero((full[stack.pop()] <= eps) & core & (group < 0))
                group[near] = number
                stack += near.tolist()
    border = [min(group[(row <= eps) & core], default=-1) for row in full]
    return np.where(core, group, border)


@pytest.mark.parametrize("name", clouds())
def test_equals_brute_force(spark, name):
    points = clouds()[name]
    draw = np.random.default_rng(4)
    ids = np.array([f"p{i:04d}" for i in draw.permutation(len(points))])
    frame = spark.createDataFrame([(i, *map(float, x)) for i, x in zip(ids, points)], "seller_id string, a double, b double, c double, d double")
    full = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    nearest = np.sort(full, axis=1)[:, 14]
    found = de.density_analysis(frame, COLS, Settings(dbscan_min_samples=15), [0.5, 1.0, 2.5], leaf_points=24)
    check = {r["seller_id"]: r for r in de.density_check(frame, COLS, 15, leaf_points=24).collect()}
    assert len(check) == len(points)
    assert [check[i]["k_distance"] for i in ids] == nearest.tolist()
    for e, eps in enumerate(found.eps):
        labels = {r["seller_id"]: r["label"] for r in found.labels.where(f"e = {e}").collect()}
        expected = brute_force(points, ids, eps, 15, full)
        assert [labels[i] for i in ids] == expected.tolist()
        if found.multipliers[e] == 1.0:
            assert [check[i]["label"] for i in ids] == expected.tolist()
            assert [check[i]["is_core"] for i in ids] == (nearest <= eps).tolist()


def test_too_few_points(spark):
    frame = spark.createDataFrame([("a", 1.0, 1.0, 1.0, 1.0)], "seller_id string, a double, b double, c double, d double")
    with pytest.raises(ValueError, match="at least 15"):
        de.k_distance(frame, COLS, 15)
