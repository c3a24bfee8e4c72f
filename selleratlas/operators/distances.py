"""Exact pairwise-distance passes over blocks of points.

The exact silhouette needs every point's distances to every other point.
Points are hashed into blocks of bounded size; each task takes one (block,
block) pair, computes the distance sub-matrix in NumPy and emits only summed
distances per point and cluster. No row per point pair is ever materialised,
and memory per task is bounded by the block size whatever the number of points.

``distance_chunks`` always evaluates ``sqrt(sum((x - y) ** 2))`` the same way, so
a radius taken from one pass compares exactly with distances of another. Sums
of distances come from matrix products, which are quicker.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from selleratlas.session import materialize

BLOCK_SIZE = 8192
PARTNER_BLOCK_SIZE = 65536  # larger partner blocks shrink per-point output of all-pairs passes
CACHED_DISTANCES = 1 << 15
PARTNERS_AT_ONCE = 4096
#: Squared distances below this share of the points' squared lengths have lost too many digits in a matrix product.
CANCELLED = 1e-6
PAIRS_PER_TASK = 16
ROWS_AT_ONCE = 256


def n_blocks(n: int, block_size: int = BLOCK_SIZE) -> int:
    return max(1, math.ceil(n / block_size))


def block_table(points: DataFrame, cols: Sequence[str], payload: Sequence[str], n_block: int, id_col: str = "seller_id") -> DataFrame:
    """``(_blk, pts)`` with ``pts`` the block's points as an array of structs."""
    fields = [F.col(id_col).alias("id")] + [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)]
    fields += [F.col(p).alias(p) for p in payload]
    return points.select(F.pmod(F.xxhash64(id_col), F.lit(n_block)).cast("int").alias("_blk"), F.struct(*fields).alias("p")).groupBy(
        "_blk"
    ).agg(F.collect_list("p").alias("pts"))


def block_pairs(blocks_a: DataFrame, blocks_b: DataFrame, n_block: int, n_block_a: int | None = None) -> DataFrame:
    """Every (a, b) block combination as an equi-join on the generated partner block id (b has ``n_block`` blocks)."""
    a = blocks_a.select(
        F.col("_blk").alias("_a"), F.col("pts").alias("pa"), F.explode(F.sequence(F.lit(0), F.lit(n_block - 1))).alias("_b")
    )
    b = blocks_b.select(F.col("_blk").alias("_b"), F.col("pts").alias("pb"))
    n_pairs = n_block * (n_block_a if n_block_a is not None else n_block)
    return a.join(b, "_b").repartition(min(n_pairs, max(4 * a.sparkSession.sparkContext.defaultParallelism, n_pairs // PAIRS_PER_TASK)))


def unpack(col: pa.ListArray, i: int, d: int, payload: Sequence[str]) -> tuple[np.ndarray, np.ndarray, dict]:
    """Ids, coordinate matrix and payload arrays of row ``i`` of a list<struct> column."""
    start, end = col.offsets[i].as_py(), col.offsets[i + 1].as_py()
    st = col.values.slice(start, end - start)
    ids = np.asarray(st.field("id").to_numpy(zero_copy_only=False), dtype=object)
    x = np.column_stack([st.field(f"x{f}").to_numpy(zero_copy_only=False).astype(np.float64) for f in range(d)]) if end > start else np.zeros((0, d))
    pay = {p: st.field(p).to_numpy(zero_copy_only=False) for p in payload}
    return ids, x, pay


def distance_chunks(xa: np.ndarray, xb: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row offset, distances)`` for chunks of rows of ``xa`` against all of ``xb``.

    A chunk's distances fit a core's cache, whatever the size of the partner block.
    """
    step = max(1, CACHED_DISTANCES // max(1, len(xb)))
    partners = np.ascontiguousarray(xb.T)
    for s in range(0, len(xa), step):
        part = xa[s:s + step]
        total = np.zeros((len(part), len(xb)))
        diff = np.empty_like(total)
        for own, other in zip(part.T, partners):
            np.subtract(own[:, None], other, out=diff)
            diff *= diff
            total += diff
        yield s, np.sqrt(total, out=total)


def run_pairs(pairs: DataFrame, d: int, payload_a: Sequence[str], payload_b: Sequence[str], kernel: Callable, schema: str) -> DataFrame:
    """Apply ``kernel(ids_a, xa, pay_a, ids_b, xb, pay_b) -> dict of columns`` to every block pair."""
    fields = arrow_fields(schema)

    def fn(batches):
        for batch in batches:
            ca, cb = batch.column("pa"), batch.column("pb")
            for i in range(batch.num_rows):
                ids_a, xa, pa_ = unpack(ca, i, d, payload_a)
                ids_b, xb, pb_ = unpack(cb, i, d, payload_b)
                if len(ids_a) == 0 or len(ids_b) == 0:
                    continue
                out = kernel(ids_a, xa, pa_, ids_b, xb, pb_)
                if out is None:
                    continue
                arrays = [pa.array(out[name], type=t) for name, t in fields]
                if len(arrays[0]):
                    yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    return pairs.mapInArrow(fn, schema)


def arrow_fields(schema: str) -> list[tuple[str, pa.DataType]]:
    types = {"string": pa.string(), "double": pa.float64(), "boolean": pa.bool_(), "bigint": pa.int64(), "int": pa.int32(), "array<double>": pa.list_(pa.float64())}
    out = []
    for part in schema.split(","):
        name, typ = part.strip().split(" ", 1)
        out.append((name, types[typ.strip()]))
    return out


def distance_sums(xa: np.ndarray, xb: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each row's summed distances to every run of ``xb``; runs begin at ``starts``.

    Squared distances come from one matrix product. Where it would cancel too many digits, which is where
    points nearly meet, they are computed from the differences. So each has a relative error below 1e-8.
    """
    squares_a, squares_b = (np.square(x).sum(axis=1) for x in (xa, xb))
    order = np.argsort(squares_a)  # far-out points stand together, so that few limits are wide
    own = np.column_stack([-2 * xa, squares_a, np.ones(len(xa))])[order]
    partners = np.vstack([xb.T, np.ones(len(xb)), squares_b])
    sums = np.zeros((len(xa), len(starts)))
    for at in range(0, len(xb), PARTNERS_AT_ONCE):
        part = slice(at, at + PARTNERS_AT_ONCE)
        other = np.ascontiguousarray(partners[:, part])
        first, last = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, at + other.shape[1])
        cuts, widest = np.maximum(starts[first:last] - at, 0), squares_b[part].max()
        step = max(1, CACHED_DISTANCES // other.shape[1])
        for s in range(0, len(xa), step):
            rows = order[s:s + step]
            total = own[s:s + step] @ other
            near = np.flatnonzero(total < CANCELLED * (squares_a[rows[-1]] + widest))
            if len(near) * 16 > total.size:
                dist = np.concatenate([d for _, d in distance_chunks(xa[rows], xb[part])])
            else:
                i, j = np.divmod(near, total.shape[1])
                total.ravel()[near] = np.square(xa[rows[i]] - xb[at + j]).sum(axis=1)
                dist = np.sqrt(total, out=total)
            sums[rows, first:last] += np.add.reduceat(dist, cuts, axis=1)
    return sums


@dataclass
class Clusters:
    """Size, centre and mean squared distance from it of each cluster of one labelling."""

    sizes: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray

    def wanted(self, x: np.ndarray, own: np.ndarray) -> np.ndarray:
        """For each point the clusters that are its own or may have the least mean distance of all others.

        A mean distance is at least that to the centre, and at most the root of the mean squared distance.
        """
        squares = np.zeros((len(x), len(self.sizes)))
        for value, centre in zip(x.T, self.centres.T):
            squares += np.square(value[:, None] - centre)
        most = np.sqrt(squares + self.spreads)
        mine = own[:, None] == np.arange(len(self.sizes))
        most[mine | (self.sizes == 0)] = np.inf
        near = np.sqrt(squares) <= most.min(axis=1, keepdims=True) * (1 + 1e-6) + 1e-6
        return (near | mine) & (own >= 0)[:, None]


# ---- kernels ---------------------------------------------------------------

def cluster_distance_sums(points: DataFrame, cols: Sequence[str], label_cols: Sequence[str], n_clusters: Sequence[int], n: int,
                          block_size: int = BLOCK_SIZE, partner_block_size: int = PARTNER_BLOCK_SIZE) -> DataFrame:
    """Per point and labelling, the summed distance to the members of each cluster.

    ``n_clusters`` has one number per labelling. Returns ``seller_id`` and one
    column ``s_<l>_<c>`` per labelling l and cluster c.
    """
    nb_a = n_blocks(n, block_size)
    nb_b = n_blocks(n, max(block_size, partner_block_size))
    blocks_a = block_table(points, cols, [], nb_a).transform(materialize)
    blocks_b = block_table(points, cols, label_cols, nb_b).transform(materialize)
    pairs = block_pairs(blocks_a, blocks_b, nb_b, nb_a)
    names = [f"s_{li}_{c}" for li, k in enumerate(n_clusters) for c in range(k)]
    first = np.cumsum([0, *n_clusters])

    def kernel(ids_a, xa, _pa, ids_b, xb, pb):
        # Partners that share all their labels stand together and are summed once for all labellings.
        labels = np.stack([pb[lc].astype(int) for lc in label_cols])
        order = np.lexsort([np.square(xb).sum(axis=1), *labels])
        labels = labels[:, order]
        starts = np.flatnonzero(np.append(True, (labels[:, 1:] != labels[:, :-1]).any(axis=0)))
        member = np.zeros((len(starts), len(names)))
        for li, lab in enumerate(labels[:, starts]):
            valid = np.flatnonzero(lab >= 0)
            member[valid, first[li] + lab[valid]] = 1.0
        sums = distance_sums(xa, xb[order], starts) @ member
        return {"seller_id": ids_a.tolist()} | dict(zip(names, sums.T))

    schema = ", ".join(["seller_id string", *(f"{n_} double" for n_ in names)])
    partial = run_pairs(pairs, len(cols), [], list(label_cols), kernel, schema)
    return partial.groupBy("seller_id").agg(*[F.sum(c).alias(c) for c in names])


def own_and_near_means(points: DataFrame, cols: Sequence[str], label_cols: Sequence[str], clusters: Sequence[Clusters], n: int,
                       block_size: int = BLOCK_SIZE, partner_block_size: int = PARTNER_BLOCK_SIZE) -> DataFrame:
    """Each point's mean distance to its own cluster and to every cluster that may be the nearest other one.

    Returns ``seller_id``, ``l`` (the labelling), ``own`` and ``mean``, a row per such cluster. So output doesn't
    grow with the number of clusters. The own mean is NaN for a point alone in its cluster.
    """
    nb_a, nb_b = n_blocks(n, block_size), n_blocks(n, max(block_size, partner_block_size))
    blocks_a = block_table(points, cols, label_cols, nb_a).transform(materialize)
    blocks_b = blocks_a if nb_a == nb_b else block_table(points, cols, label_cols, nb_b).transform(materialize)
    known = points.sparkSession.sparkContext.broadcast(list(clusters))

    def kernel(ids_a, xa, pa_, ids_b, xb, pb):
        # Partners that share all their labels stand together and are summed once for all labellings.
        labels = np.stack([pb[lc].astype(int) for lc in label_cols])
        order = np.lexsort([np.square(xb).sum(axis=1), *labels])
        labels = labels[:, order]
        starts = np.flatnonzero(np.append(True, (labels[:, 1:] != labels[:, :-1]).any(axis=0)))
        xb, labels, found = xb[order], labels[:, starts], []
        for at in range(0, len(xa), ROWS_AT_ONCE):
            x = xa[at:at + ROWS_AT_ONCE]
            sums = distance_sums(x, xb, starts)
            for li, (lc, of) in enumerate(zip(label_cols, known.value)):
                by_label = np.argsort(labels[li], kind="stable")
                here, first = np.unique(labels[li][by_label], return_index=True)
                totals = np.add.reduceat(sums[:, by_label], first, axis=1)
                own = pa_[lc][at:at + ROWS_AT_ONCE].astype(int)
                row, place = np.nonzero(of.wanted(x, own)[:, here] & (here >= 0))
                mine = here[place] == own[row]
                with np.errstate(invalid="ignore"):
                    mean = totals[row, place] / (of.sizes[here[place]] - mine)
                found.append((ids_a[at + row], np.full(len(row), li), here[place], mine, mean))
        return dict(zip(["seller_id", "l", "c", "own", "mean"], map(np.concatenate, zip(*found))))

    pairs = block_pairs(blocks_a, blocks_b, nb_b, nb_a)
    parts = run_pairs(pairs, len(cols), label_cols, label_cols, kernel, "seller_id string, l int, c int, own boolean, mean double")
    return parts.groupBy("seller_id", "l", "c", "own").agg(F.sum("mean").alias("mean")).drop("c")


def components_of(n_nodes: int, ii: np.ndarray, jj: np.ndarray) -> np.ndarray:
    """Connected-component roots (smallest member index) by min-label propagation with jumping."""
    lab = np.arange(n_nodes)
    if len(ii) == 0:
        return lab
    while True:
        m = np.minimum(lab[ii], lab[jj])
        new = lab.copy()
        np.minimum.at(new, ii, m)
        np.minimum.at(new, jj, m)
        new = new[new]
        if np.array_equal(new, lab):
            return lab
        lab = new
