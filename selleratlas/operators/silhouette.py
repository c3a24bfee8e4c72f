"""Silhouette of one or more labellings, exact or from a deterministic sample.

For a point, a is the mean distance to the other members of its cluster and
b the least mean distance to another cluster; s = (b - a) / max(a, b), and 0
for a point alone in its cluster. Distances are plain Euclidean.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selleratlas.operators.distances import Clusters, cluster_distance_sums, own_and_near_means

#: Clusters have a column of distance sums each if no labelling has more than this.
MOST_COLUMNS = 16


def _cluster_sizes(points: DataFrame, label_cols: Sequence[str]) -> dict[tuple[int, int], int]:
    parts = [points.groupBy(F.col(c).alias("c")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("l"), "c", "n")
             for i, c in enumerate(label_cols)]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return {(r["l"], r["c"]): r["n"] for r in u.collect() if r["c"] is not None and r["c"] >= 0}


def _s_expr(own: Column, sums: dict[int, Column], sizes: dict[int, int]) -> Column:
    a = None
    b_terms = []
    for c, total in sums.items():
        n_c = sizes.get(c, 0)
        if n_c <= 0:
            continue
        term_a = F.when(own == c, total / F.lit(float(n_c - 1)) if n_c > 1 else F.lit(None).cast("double"))
        a = term_a if a is None else F.coalesce(a, term_a)
        b_terms.append(F.when(own != c, total / F.lit(float(n_c))))
    b = F.least(*b_terms) if len(b_terms) > 1 else (b_terms[0] if b_terms else F.lit(None).cast("double"))
    own_size = F.element_at(F.create_map(*[x for c, n_c in sizes.items() for x in (F.lit(c), F.lit(n_c))]), own) if sizes else F.lit(0)
    s = (b - a) / F.greatest(a, b)
    s = F.when((a == 0) & (b == 0), F.lit(0.0)).otherwise(s)
    return F.when(own < 0, F.lit(None).cast("double")).when(own_size <= 1, F.lit(0.0)).otherwise(s)


def silhouette_values(points: DataFrame, cols: Sequence[str], label_cols: Sequence[str], n: int, **block_sizes) -> DataFrame:
    """``seller_id`` and ``sil_<label col>`` per labelling; null for points labelled -1 (left out)."""
    sizes_all = _cluster_sizes(points, label_cols)
    n_clusters = [max([c for (l_, c) in sizes_all if l_ == li], default=-1) + 1 for li in range(len(label_cols))]
    if max(n_clusters, default=0) > MOST_COLUMNS:
        return _values_of_many_clusters(points, cols, label_cols, n_clusters, n, **block_sizes)
    sums = cluster_distance_sums(points, cols, label_cols, n_clusters, n, **block_sizes)
    joined = points.select("seller_id", *label_cols).join(sums, "seller_id")
    outs = []
    for li, lc in enumerate(label_cols):
        sizes = {c: m for (l_, c), m in sizes_all.items() if l_ == li}
        per_c = {c: F.col(f"s_{li}_{c}") for c in range(n_clusters[li])}
        outs.append(_s_expr(F.col(lc), per_c, sizes).alias(f"sil_{lc}"))
    return joined.select("seller_id", *label_cols, *outs)


def _clusters(points: DataFrame, cols: Sequence[str], label: str, n_clusters: int) -> Clusters:
    moments = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)] + [F.var_pop(c).alias(f"v{i}") for i, c in enumerate(cols)]
    rows = points.where(F.col(label) >= 0).groupBy(F.col(label).alias("c")).agg(F.count(F.lit(1)).alias("n"), *moments).toArrow()
    at, of = rows["c"].to_numpy(), lambda kind: np.stack([rows[f"{kind}{i}"].to_numpy() for i in range(len(cols))], axis=1)
    out = Clusters(np.zeros(n_clusters, np.int64), np.zeros((n_clusters, len(cols))), np.zeros(n_clusters))
    out.sizes[at], out.centres[at], out.spreads[at] = rows["n"].to_numpy(), of("m"), of("v").sum(axis=1)
    return out


def _values_of_many_clusters(points: DataFrame, cols: Sequence[str], label_cols: Sequence[str], n_clusters: Sequence[int], n: int, **block_sizes) -> DataFrame:
    clusters = [_clusters(points, cols, lc, k) for lc, k in zip(label_cols, n_clusters)]
    means = own_and_near_means(points, cols, label_cols, clusters, n, **block_sizes)
    a, b = F.col("a"), F.col("b")
    s = F.when(F.isnan(a) | ((a == 0) & (b == 0)), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    each = means.groupBy("seller_id", "l").agg(F.max(F.when(F.col("own"), F.col("mean"))).alias("a"), F.min(F.when(~F.col("own"), F.col("mean"))).alias("b"))
    wide = each.withColumn("s", s).groupBy("seller_id").agg(*[F.max(F.when(F.col("l") == li, F.col("s"))).alias(f"sil_{lc}") for li, lc in enumerate(label_cols)])
    return points.select("seller_id", *label_cols).join(wide, "seller_id", "left")


def sampled_silhouette(points: DataFrame, cols: Sequence[str], label_col: str, sample_size: int) -> tuple[DataFrame, float, int]:
    """Score a deterministic hash sample of at most ``sample_size`` points against all points.

    The sample (bounded by ``sample_size``) travels with the task; every task
    streams its partition of the full point set and returns per sample point
    and cluster partial distance sums. Returns the per-point table with a
    ``sampled`` flag, the estimate and the sample size.
    """
    ranked = points.withColumn("_h", F.xxhash64("seller_id"))
    sample = ranked.orderBy("_h", "seller_id").limit(sample_size).select("seller_id", label_col, *cols).collect()
    m = len(sample)
    xs = np.array([[r[c] for c in cols] for r in sample], dtype=np.float64)
    own = np.array([r[label_col] for r in sample], dtype=np.int64)
    sizes = {r["c"]: r["n"] for r in points.groupBy(F.col(label_col).alias("c")).agg(F.count(F.lit(1)).alias("n")).collect()}
    kmax = max(sizes) + 1

    def fn(batches):
        acc = np.zeros((m, kmax))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in cols])
            lab = batch.column(label_col).to_numpy(zero_copy_only=False).astype(np.int64)
            onehot = np.zeros((len(x), kmax))
            onehot[np.arange(len(x)), lab] = 1.0
            for s in range(0, m, 256):
                diff = xs[s:s + 256, None, :] - x[None, :, :]
                acc[s:s + 256] += np.sqrt((diff * diff).sum(axis=2)) @ onehot
        idx, cl = np.meshgrid(np.arange(m, dtype=np.int64), np.arange(kmax, dtype=np.int64), indexing="ij")
        yield pa.RecordBatch.from_arrays([pa.array(idx.ravel()), pa.array(cl.ravel()), pa.array(acc.ravel())], names=["i", "c", "s"])

    parts = points.select(label_col, *cols).mapInArrow(fn, "i bigint, c bigint, s double")
    sums = {(r["i"], r["c"]): r["s"] for r in parts.groupBy("i", "c").agg(F.sum("s").alias("s")).collect()}
    svals = []
    for i in range(m):
        o = int(own[i])
        if sizes.get(o, 0) <= 1:
            svals.append(0.0)
            continue
        a = sums.get((i, o), 0.0) / (sizes[o] - 1)
        bs = [sums.get((i, c), 0.0) / sizes[c] for c in sizes if c != o and sizes[c] > 0]
        b = min(bs) if bs else 0.0
        den = max(a, b)
        svals.append(0.0 if den == 0 else (b - a) / den)
    estimate = float(np.mean(svals)) if svals else None
    sampled_ids = [r["seller_id"] for r in sample]
    flags = points.sparkSession.createDataFrame([(s,) for s in sampled_ids], "seller_id string").withColumn("sampled", F.lit(True))
    out = points.select("seller_id", F.col(label_col).alias("cluster")).join(F.broadcast(flags), "seller_id", "left").select(
        "seller_id", "cluster", F.coalesce("sampled", F.lit(False)).alias("sampled"), F.lit(estimate).alias("estimate")
    )
    return out, estimate, m
