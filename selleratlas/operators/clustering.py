"""Standardisation, K-Means segments, stability and principal components.

The point set is the eligible sellers' five clustering features. Scaling
uses the population deviation and maps a constant column to 0. Moments,
centroids and the 5 x 5 covariance are model-sized and are the only things
brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from selleratlas.operators import kmeans as km
from selleratlas.settings import DEFAULTS, Settings
from selleratlas.session import materialize


@dataclass
class Scaler:
    cols: tuple[str, ...]
    means: tuple[float, ...]
    sds: tuple[float, ...]

    def transform(self, df: DataFrame, keep: Sequence[str] = ("seller_id",)) -> DataFrame:
        out = []
        for c, m, s in zip(self.cols, self.means, self.sds):
            x = F.col(c).cast("double")
            guard = F.when(x.isNull(), F.raise_error(F.lit(f"null value in clustering feature {c}")))
            z = F.lit(0.0) if (s is None or s == 0) else (x - F.lit(m)) / F.lit(s)
            out.append(guard.otherwise(z).cast("double").alias(f"z_{c}"))
        return df.select(*keep, *out)


def fit_scaler(points: DataFrame, cols: Sequence[str]) -> Scaler:
    row = points.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return Scaler(tuple(cols), tuple(row[f"m_{c}"] for c in cols), tuple(row[f"s_{c}"] for c in cols))


def fit_robust_scaler(points: DataFrame, cols: Sequence[str]) -> Scaler:
    """Median and interquartile range (exact, interpolated) in place of mean and deviation."""
    from selleratlas.functions.quantiles import exact_quantiles

    q = {(r["feature"], r["q"]): r["value"] for r in exact_quantiles(points, cols, [0.25, 0.5, 0.75]).collect()}
    meds = tuple(q.get((c, 0.5)) for c in cols)
    iqrs = tuple((q.get((c, 0.75)) or 0.0) - (q.get((c, 0.25)) or 0.0) for c in cols)
    return Scaler(tuple(cols), meds, iqrs)


def z_cols(settings: Settings = DEFAULTS) -> list[str]:
    return [f"z_{c}" for c in settings.cluster_features]


def standardize(eligible: DataFrame, settings: Settings = DEFAULTS) -> tuple[DataFrame, Scaler]:
    scaler = fit_scaler(eligible, settings.cluster_features)
    return scaler.transform(eligible), scaler


@dataclass
class Segmentation:
    z: DataFrame
    prepared: DataFrame
    n: int
    fits: dict

    def labels(self, k: int, seed: int) -> DataFrame:
        fit = self.fits[(k, seed)]
        cols = [c for c in self.prepared.columns if c.startswith("z_")]
        return km.assign(self.prepared.select("seller_id", *cols), cols, fit.centers)


def fit_segmentation(z: DataFrame, requests: Sequence[tuple[int, int]], settings: Settings = DEFAULTS) -> Segmentation:
    cols = [c for c in z.columns if c.startswith("z_")]
    prepared, n = km.prepare_points(z, cols)
    fits = km.fit_many(prepared, cols, n, requests, settings.n_init, settings.max_iter)
    return Segmentation(z, prepared, n, fits)


def kmeans_labels(seg: Segmentation, k: int, seed: int) -> DataFrame:
    """``seller_id, cluster, sq_dist, inertia`` for the best restart of (k, seed)."""
    lab = seg.labels(k, seed)
    return lab.select("seller_id", "cluster", "sq_dist", F.lit(seg.fits[(k, seed)].inertia).alias("inertia"))


def seed_stability(seg: Segmentation, k: int, seeds: Sequence[int]) -> DataFrame:
    """ARI for every seed pair (seed_a < seed_b) and their mean."""
    base = seg.prepared.select("seller_id", *[c for c in seg.prepared.columns if c.startswith("z_")])
    cols = [c for c in base.columns if c.startswith("z_")]
    wide = base
    for s in seeds:
        wide = wide.withColumn(f"l_{s}", km.assign_column(cols, seg.fits[(k, s)].centers)["cluster"])
    wide = wide.select("seller_id", *[f"l_{s}" for s in seeds]).transform(materialize)
    seed_pairs = [(a, b) for i, a in enumerate(seeds) for b in seeds[i + 1:]]
    ari = km.adjusted_rand_many(wide, [(f"l_{a}", f"l_{b}") for a, b in seed_pairs])
    index = wide.sparkSession.createDataFrame(
        [(i, int(a), int(b)) for i, (a, b) in enumerate(seed_pairs)], "pair int, seed_a int, seed_b int"
    )
    # Ten seed pairs: both sides of this join are bounded by the seed list.
    out = ari.join(F.broadcast(index), "pair").select("seed_a", "seed_b", "ari").transform(materialize)
    mean = out.agg(F.avg("ari")).scalar()
    return out.select("seed_a", "seed_b", "ari", mean.alias("mean_ari"))


@dataclass
class PCAModel:
    components: np.ndarray  # (n_components, d), rows are unit eigenvectors
    ratios: list
    cols: tuple[str, ...]


def fit_pca(z: DataFrame, cols: Sequence[str], n_components: int = 2) -> PCAModel:
    """Top principal axes of the (already centred) z vectors from one aggregate of cross products.

    Each component is signed so that its largest-magnitude loading is positive.
    """
    cols = list(cols)
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(c)).alias(f"s_{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"p_{i}_{j}") for i in range(d) for j in range(i, d)]
    row = z.agg(*aggs).first()
    n = row["n"]
    mean = np.array([(row[f"s_{i}"] or 0.0) / max(n, 1) for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = (row[f"p_{i}_{j}"] or 0.0) / max(n - 1, 1) - mean[i] * mean[j] * n / max(n - 1, 1)
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    comps = vecs[:, :n_components].T.copy()
    for r in range(comps.shape[0]):
        if comps[r, np.argmax(np.abs(comps[r]))] < 0:
            comps[r] = -comps[r]
    total = float(vals.clip(min=0).sum())
    ratios = [float(max(v, 0.0) / total) if total > 0 else None for v in vals[:n_components]]
    return PCAModel(comps, ratios, tuple(cols))


def pca_project(z: DataFrame, model: PCAModel, keep: Sequence[str] = ("seller_id",)) -> DataFrame:
    outs = []
    for r, comp in enumerate(model.components):
        expr = None
        for w, c in zip(comp, model.cols):
            term = F.col(c) * F.lit(float(w))
            expr = term if expr is None else expr + term
        outs.append(expr.alias(f"pc{r + 1}"))
    return z.select(*keep, *outs)


def pca_variance(model: PCAModel, spark) -> DataFrame:
    rows, cum = [], 0.0
    for i, r in enumerate(model.ratios):
        cum = None if r is None else cum + r
        rows.append((i + 1, r, cum))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")
