"""The blocked silhouette agrees with brute force on clustered random points."""

import numpy as np
import pytest

from selleratlas.operators.distances import PARTNERS_AT_ONCE, distance_sums
from selleratlas.operators.silhouette import silhouette_values


@pytest.fixture(scope="module")
def cloud(spark):
    rng = np.random.default_rng(3)
    # Made-up points: two dense blobs, a sparse background, duplicates and far outliers.
    pts = np.vstack([rng.normal(0, 0.3, (120, 4)), rng.normal(2, 0.5, (80, 4)), rng.uniform(-4, 6, (40, 4))])
    pts = np.vstack([pts, pts[:5], [[30, 30, 30, 30], [-25, 0, 0, 40]]])
    rows = [(f"p{i:04d}", *map(float, x)) for i, x in enumerate(pts)]
    df = spark.createDataFrame(rows, "seller_id string, a double, b double, c double, d double")
    return df, pts


def test_blocked_silhouette_matches_brute_force(spark, cloud):
    df, pts = cloud
    # Two labellings: by the sign of the first coordinate, and a three-way split with a singleton.
    lab1 = (pts[:, 0] > 1).astype(int)
    lab2 = np.where(pts[:, 1] > 1.5, 1, 0)
    lab2[-1] = 2
    rows = [(f"p{i:04d}", int(lab1[i]), int(lab2[i])) for i in range(len(pts))]
    labels = spark.createDataFrame(rows, "seller_id string, l1 int, l2 int")
    got = silhouette_values(df.join(labels, "seller_id"), list("abcd"), ["l1", "l2"], len(pts), block_size=16, partner_block_size=40)
    got = {r["seller_id"]: (r["sil_l1"], r["sil_l2"]) for r in got.collect()}
    full = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    for li, lab in enumerate([lab1, lab2]):
        for i in range(len(pts)):
            own = lab[i]
            if (lab == own).sum() == 1:
                want = 0.0
            else:
                a = full[i, lab == own].sum() / ((lab == own).sum() - 1)
                b = min(full[i, lab == c].mean() for c in set(lab) if c != own)
                want = (b - a) / max(a, b)
            assert got[f"p{i:04d}"][li] == pytest.approx(want, abs=1e-12)


def test_silhouette_of_many_clusters(spark):
    rng = np.random.default_rng(6)
    # Made-up points: 700 small crowds, some of them merged in the second labelling, with noise and points alone in their cluster.
    fine = np.concatenate([np.repeat(np.arange(690), 3), np.arange(690, 700), np.full(50, -1)])
    coarse = np.where(fine % 10 == 3, -1, fine // 4)
    pts = rng.uniform(-5, 5, (701, 3))[fine] + rng.normal(0, 0.2, (len(fine), 3))
    rows = [(f"p{i:04d}", *map(float, x), int(f), int(c)) for i, (x, f, c) in enumerate(zip(pts, fine, coarse))]
    df = spark.createDataFrame(rows, "seller_id string, a double, b double, c double, fine int, coarse int")
    values = silhouette_values(df, list("abc"), ["fine", "coarse"], len(pts), block_size=500, partner_block_size=900)
    found = {r["seller_id"]: r for r in values.collect()}
    assert len(values.columns) == 5 and len(found) == len(pts)
    full = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    for name, lab in (("fine", fine), ("coarse", coarse)):
        sizes = np.bincount(lab[lab >= 0])
        sums = full @ (lab[:, None] == np.arange(len(sizes)))
        for i, own in enumerate(lab):
            got = found[f"p{i:04d}"][f"sil_{name}"]
            if own < 0:
                assert got is None
                continue
            others = np.delete(sums[i] / np.maximum(sizes, 1), np.append(np.flatnonzero(sizes == 0), own))
            a, b = sums[i, own] / max(1, sizes[own] - 1), others.min()
            assert got == pytest.approx(0 if sizes[own] == 1 else (b - a) / max(a, b), abs=1e-12)


def test_distances_come_in_small_chunks():
    from selleratlas.operators.distances import distance_chunks

    a, b = np.random.default_rng(4).normal(size=(2, 3000, 5))
    chunks = [(at, d.copy()) for at, d in distance_chunks(a[:40], b)]
    assert max(d.size for _, d in chunks) <= 1 << 16
    assert [at for at, _ in chunks] == np.cumsum([0, *(len(d) for _, d in chunks)])[:-1].tolist()
    assert np.array_equal(np.concatenate([d for _, d in chunks]), np.sqrt(((a[:40, None] - b) ** 2).sum(axis=2)))


def test_points_are_spread_over_tasks(spark):
    from selleratlas.operators.kmeans import prepare_points

    points = spark.range(20_000).selectExpr("cast(id as string) seller_id", "rand(1) x")
    prepared, n = prepare_points(points, ["x"])
    assert n == 20_000 and prepared.rdd.getNumPartitions() >= 4


@pytest.mark.parametrize("spread", [1.0, 1e-9, 0.0])
def test_distance_sums_keep_their_digits(spread):
    rng = np.random.default_rng(4)
    # Made-up points: a crowd of the given spread far from the origin, a cloud around it, and outliers.
    a, b = (np.vstack([7 + spread * rng.standard_normal((n, 5)), rng.standard_normal((n, 5)), [[1e6] * 5]]) for n in (30, PARTNERS_AT_ONCE))
    b[:3] = a[:3]
    starts = np.array([0, 1, 2, 3, 900, PARTNERS_AT_ONCE, PARTNERS_AT_ONCE + 700, 2 * PARTNERS_AT_ONCE])
    full = np.sqrt(np.square(a[:, None] - b).sum(axis=2))
    assert distance_sums(a, b, starts) == pytest.approx(np.add.reduceat(full, starts, axis=1), rel=1e-8, abs=0)
