"""K-Means on standardized seller features, many restarts advanced together.

Each restart is an independent k-means++ initialisation followed by Lloyd
iterations. Instead of one Spark fit per restart, every run (all k values,
seeds and restarts of a request) advances in the same pass: the centroids of
all runs travel with the task, each partition emits per-(run, cluster)
partial sums from vectorised NumPy over Arrow batches, and Spark reduces
them. Only centroids and convergence counts come back to the driver.

Random choices come from a hash of (seller id, seed, restart, step), so the
result does not depend on partitioning or row order. A run stops when an
iteration reproduces the previous assignment, so every point is nearest its
own cluster mean; an empty cluster keeps its centroid.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selleratlas.session import ensure_checkpoint_dir

#: Each point meets the centres of all runs, up to a thousand, in every pass.
POINTS_PER_TASK = 4096

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * _M1
        x = (x ^ (x >> np.uint64(27))) * _M2
        return x ^ (x >> np.uint64(31))


def uniform(h: np.ndarray, seed: int, restart: int, step: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1) from a point hash and the draw's coordinates."""
    with np.errstate(over="ignore"):
        salt = _mix(np.uint64(seed & 0xFFFFFFFF) * _GOLD + np.uint64(restart * 1_000_003 + step * 7919 + 1))
        bits = _mix(h.astype(np.uint64) ^ salt)
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


@dataclass(frozen=True)
class Run:
    k: int
    seed: int
    restart: int


@dataclass
class FitResult:
    k: int
    seed: int
    centers: np.ndarray
    inertia: float
    n_iter: int


def prepare_points(points: DataFrame, feature_cols: Sequence[str], id_col: str = "seller_id") -> tuple[DataFrame, int]:
    """Checkpoint the point table with a stable hash per point; returns it with its row count."""
    ensure_checkpoint_dir(points.sparkSession)
    base = points.select(id_col, F.xxhash64(id_col).alias("_h"), *[F.col(c).cast("double").alias(c) for c in feature_cols])
    n = base.count()
    spark = points.sparkSession
    parts = max(1, min(spark.sparkContext.defaultParallelism * 2, math.ceil(n / POINTS_PER_TASK)))
    return base.repartition(parts).checkpoint(eager=True), n


def _matrix(batch: pa.RecordBatch, cols: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in cols]) if batch.num_rows else np.zeros((0, len(cols)))


def _nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (ties to the lowest index) and the squared distance."""
    columns = np.ascontiguousarray(x.T)
    idx, best = np.zeros(len(x), np.int64), np.full(len(x), np.inf)
    diff = np.empty(len(x))
    for j, centre in enumerate(c):
        d2 = np.zeros(len(x))
        for column, at in zip(columns, centre):
            np.subtract(column, at, out=diff)
            diff *= diff
            d2 += diff
        idx[d2 < best] = j
        np.minimum(best, d2, out=best)
    return idx, best


def _init_pass(prepared: DataFrame, cols, runs: list[Run], centers: np.ndarray, step: int) -> dict[int, np.ndarray]:
    """One k-means++ draw for every run still choosing its ``step``-th centre."""
    active = [j for j, r in enumerate(runs) if r.k > step]
    d = len(cols)
    schema = "run int, key double, u double, " + ", ".join(f"x{i} double" for i in range(d))

    def draw(batches):
        best = {j: (-math.inf, -1.0, None) for j in active}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch, cols)
            h = batch.column("_h").to_numpy(zero_copy_only=False).view(np.uint64)
            for j in active:
                r = runs[j]
                u = uniform(h, r.seed, r.restart, step)
                if step == 0:
                    key = u.copy()
                else:
                    _, w = _nearest(x, centers[j, :step])
                    with np.errstate(divide="ignore"):
                        key = np.where(w > 0, np.log(u) / np.where(w > 0, w, 1.0), -math.inf)
                order = np.lexsort((u, key))
                i = order[-1]
                cand = (float(key[i]), float(u[i]), x[i])
                if (cand[0], cand[1]) > best[j][:2]:
                    best[j] = cand
        rows = [(j, *best[j][:2], *best[j][2]) for j in active if best[j][2] is not None]
        if rows:
            cols_out = list(zip(*rows))
            arrays = [pa.array(cols_out[0], pa.int32())] + [pa.array(c, pa.float64()) for c in cols_out[1:]]
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(
                [("run", pa.int32()), ("key", pa.float64()), ("u", pa.float64())] + [(f"x{i}", pa.float64()) for i in range(d)]
            ))

    # One row for each run reaches the driver, however many tasks drew.
    point = F.array(*[f"x{i}" for i in range(d)])
    drawn = prepared.mapInArrow(draw, schema).groupBy("run").agg(F.max_by(point, F.struct("key", "u", point)).alias("point"))
    return {row["run"]: np.array(row["point"]) for row in drawn.collect()}


def _lloyd_pass(prepared: DataFrame, cols, runs: list[Run], centers: np.ndarray, active: list[int]) -> dict[int, tuple]:
    """Assign points to every active run's centres; return per-run counts, sums and SSE."""
    d = len(cols)
    kmax = centers.shape[1]
    fields = [("run", pa.int32()), ("cluster", pa.int32()), ("cnt", pa.int64()), ("sse", pa.float64())] + [(f"s{i}", pa.float64()) for i in range(d)]
    schema = ", ".join(f"{n} {'int' if t == pa.int32() else 'bigint' if t == pa.int64() else 'double'}" for n, t in fields)

    def step(batches):
        acc_cnt = np.zeros((len(active), kmax), dtype=np.int64)
        acc_sum = np.zeros((len(active), kmax, d))
        acc_sse = np.zeros((len(active), kmax))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch, cols)
            for a, j in enumerate(active):
                k = runs[j].k
                idx, d2 = _nearest(x, centers[j, :k])
                acc_cnt[a, :k] += np.bincount(idx, minlength=k)
                acc_sse[a, :k] += np.bincount(idx, weights=d2, minlength=k)
                for f in range(d):
                    acc_sum[a, :k, f] += np.bincount(idx, weights=x[:, f], minlength=k)
        run_ids, clus = np.meshgrid(np.array(active, dtype=np.int32), np.arange(kmax, dtype=np.int32), indexing="ij")
        arrays = [pa.array(run_ids.ravel()), pa.array(clus.ravel()), pa.array(acc_cnt.ravel()), pa.array(acc_sse.ravel())]
        arrays += [pa.array(acc_sum[:, :, f].ravel()) for f in range(d)]
        yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    parts = prepared.mapInArrow(step, schema).groupBy("run", "cluster").agg(
        F.sum("cnt").alias("cnt"), F.sum("sse").alias("sse"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(d)]
    )
    out = {j: (np.zeros(kmax, dtype=np.int64), np.zeros((kmax, d)), np.zeros(kmax)) for j in active}
    for r in parts.collect():
        cnt, sums, sse = out[r["run"]]
        c = r["cluster"]
        cnt[c] += r["cnt"]
        sse[c] += r["sse"]
        sums[c] += [r[f"s{i}"] for i in range(d)]
    return out


def fit_many(
    prepared: DataFrame,
    cols: Sequence[str],
    n: int,
    requests: Sequence[tuple[int, int]],
    n_init: int = 20,
    max_iter: int = 300,
) -> dict[tuple[int, int], FitResult]:
    """Fit K-Means for every (k, seed) request with ``n_init`` restarts each, all at once.

    Returns the lowest-inertia restart per request (ties to the earlier restart).
    """
    cols = list(cols)
    for k, _ in requests:
        if n < k:
            raise ValueError(f"K-Means needs at least k={k} points, got {n}")
    runs = [Run(k, seed, r) for k, seed in requests for r in range(n_init)]
    kmax = max(r.k for r in runs)
    d = len(cols)
    centers = np.full((len(runs), kmax, d), np.nan)
    for step in range(kmax):
        picked = _init_pass(prepared, cols, runs, centers, step)
        for j, x in picked.items():
            centers[j, step] = x

    active = list(range(len(runs)))
    prev_cnt: dict[int, np.ndarray] = {}
    prev_sum: dict[int, np.ndarray] = {}
    inertia = np.full(len(runs), np.inf)
    iters = np.zeros(len(runs), dtype=int)
    for it in range(max_iter):
        if not active:
            break
        stats = _lloyd_pass(prepared, cols, runs, centers, active)
        still = []
        for j in active:
            cnt, sums, sse = stats[j]
            k = runs[j].k
            inertia[j] = float(sse[:k].sum())
            iters[j] = it + 1
            same = j in prev_cnt and np.array_equal(cnt[:k], prev_cnt[j]) and np.allclose(sums[:k], prev_sum[j], rtol=1e-9, atol=1e-12)
            prev_cnt[j], prev_sum[j] = cnt[:k].copy(), sums[:k].copy()
            nonempty = cnt[:k] > 0
            new = centers[j, :k].copy()
            new[nonempty] = sums[:k][nonempty] / cnt[:k][nonempty, None]
            centers[j, :k] = new
            if not same:
                still.append(j)
        active = still

    results: dict[tuple[int, int], FitResult] = {}
    for j, r in enumerate(runs):
        key = (r.k, r.seed)
        if key not in results or inertia[j] < results[key].inertia:
            results[key] = FitResult(r.k, r.seed, centers[j, : r.k].copy(), float(inertia[j]), int(iters[j]))
    return results


def assign_column(cols: Sequence[str], centers: np.ndarray) -> Column:
    """Struct ``(d2, cluster)`` of the nearest centre, ties to the lowest id, as a JVM expression."""
    cands = []
    for c, centre in enumerate(centers):
        d2 = None
        for f, col in enumerate(cols):
            term = (F.col(col).cast("double") - F.lit(float(centre[f]))) * (F.col(col).cast("double") - F.lit(float(centre[f])))
            d2 = term if d2 is None else d2 + term
        cands.append(F.struct(d2.alias("d2"), F.lit(c).alias("cluster")))
    return F.array_min(F.array(*cands))


def assign(points: DataFrame, cols: Sequence[str], centers: np.ndarray) -> DataFrame:
    """Add ``cluster`` and ``sq_dist`` for the given centres."""
    best = assign_column(cols, centers)
    return points.withColumn("_a", best).withColumn("cluster", F.col("_a.cluster").cast("int")).withColumn(
        "sq_dist", F.col("_a.d2")
    ).drop("_a")


def _pairs_of(c: Column) -> Column:
    return c * (c - F.lit(1.0)) / F.lit(2.0)


def adjusted_rand_many(labels: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``(pair, ari)`` for several labelling pairs over the same rows, in one set of aggregations.

    Contingency counts of every pair come from one grouped count over the
    rows exploded once per pair; the pair sums use doubles so products of
    large counts never overflow. A zero denominator gives 1.
    """
    long = labels.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(a).alias("la"), F.col(b).alias("lb")) for i, (a, b) in enumerate(pairs)
    ])).alias("_p")).select("_p.*")
    cells = long.groupBy("pair", "la", "lb").agg(F.count(F.lit(1)).cast("double").alias("nij"))
    rows = cells.groupBy("pair", "la").agg(F.sum("nij").alias("ai")).groupBy("pair").agg(F.sum(_pairs_of(F.col("ai"))).alias("A"))
    cols = cells.groupBy("pair", "lb").agg(F.sum("nij").alias("bj")).groupBy("pair").agg(F.sum(_pairs_of(F.col("bj"))).alias("B"))
    tot = cells.groupBy("pair").agg(F.sum(_pairs_of(F.col("nij"))).alias("I"), F.sum("nij").alias("N"))
    # One row per labelling pair on every side of these joins.
    j = tot.join(rows, "pair").join(cols, "pair")
    e = F.col("A") * F.col("B") / _pairs_of(F.col("N"))
    den = (F.col("A") + F.col("B")) / F.lit(2.0) - e
    ari = F.when((den == 0) | den.isNull(), F.lit(1.0)).otherwise((F.col("I") - e) / den)
    return j.select("pair", ari.alias("ari"))


def adjusted_rand(labels: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Adjusted Rand index of two labellings over the same rows, as one row ``ari``."""
    return adjusted_rand_many(labels, [(col_a, col_b)]).select("ari")
