"""Whitening of vectors by a shifted Cholesky QR.

Rounding makes a covariance matrix lose the small components of its vectors.
This works on the vectors themselves: each pass over the data adds up the Gram
matrix of the centred rows, factors it, and solves the rows against the factor,
which brings their columns closer to orthogonal. A small shift lets the first
factorisation succeed however ill-conditioned the rows are. The product of all
factors is the R of a QR decomposition, and its singular value decomposition
gives the components of the covariance. Only matrices of the vectors' width
reach the Spark driver; the rows stay where they are.

Entries are taken in steps of 1/64, and every distinct vector counts once in
the fit. A vector that is null, empty or holds null or non-finite entries is
left out, as is one with an entry of ``LARGEST`` or more, whose square would not fit,
and one whose length is not the most frequent one (of equally
frequent lengths, the greatest counts). Components without variance don't exist,
so fewer than asked for may come back, and none for equal vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from selleratlas.llm.storage import stored

STEPS, OFFSET = 64, 1_000_000
LARGEST = 1e9
PASSES = 3
#: A component whose deviation is below this share of the largest one is rounding noise.
RANK_LIMIT = 1e-10


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors: ``n`` and ``sums`` of the fit, unit ``components`` as columns, their ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        # n * x - sums is exact in whole numbers; a subtraction of means would round.
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def _gram(vectors: DataFrame, width: int, rows_of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all vectors of the products of their ``size`` transformed entries; tasks' sums are added on the executors."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = rows_of(_matrix(batch.column(0), width))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(size * size)
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out.reshape(size, size)


def fit_whitening(fit: DataFrame, width: int, components: int) -> Whitening | None:
    """Fits on the rows of ``fit`` (``x``, lists of ``width`` whole numbers); None if there are none."""
    each = F.posexplode("x").alias("at", "value")
    sums = fit.select(each).groupBy("at").agg(F.sum("value").alias("total"), F.count("*").alias("n")).orderBy("at").toPandas()
    if sums.empty:
        return None
    plain = Whitening(int(sums["n"][0]), sums["total"].to_numpy(np.int64), np.eye(width), np.ones(width), 0.0)

    whole = np.eye(width)
    for turn in range(PASSES):
        factor = whole

        def solved(x: np.ndarray) -> np.ndarray:
            return np.linalg.solve(factor.T, plain.centred(x).T).T

        gram = _gram(fit, width, solved, width)
        if turn == 0:
            total = float(np.trace(gram)) / plain.n
            if total == 0:
                return Whitening(plain.n, plain.sums, np.zeros((width, 0)), np.zeros(0), 0.0)
        # Columns without variance stay at zero; the shift keeps the factor regular.
        shift = 11 * (width * plain.n + width * (width + 1)) * np.finfo(float).eps / 2 * np.trace(gram) if turn == 0 else np.finfo(float).eps * width
        whole = np.linalg.cholesky(gram + shift * np.eye(width)).T @ whole

    # A last Gram pass measures what is left of the shift in directions that hardly vary.
    rest = _gram(fit, width, lambda x: np.linalg.solve(whole.T, plain.centred(x).T).T, width)
    values, turned = np.linalg.eigh(rest)
    r = np.sqrt(values.clip(min=0))[:, None] * turned.T @ whole
    _, deviations, axes = np.linalg.svd(r)
    sound = int((deviations > deviations[0] * RANK_LIMIT).sum())
    keep = min(components, sound)
    return Whitening(plain.n, plain.sums, axes[:keep].T, deviations[:keep] ** 2 / plain.n, total)


def whitened_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """A row per vector and component for ``vectors`` (``vec_id``, ``embedding``).

    ``n``: distinct vectors in the fit; ``deviation``: summed squares of n times
    the vector's distance from the mean, exact; ``whitened``: its coordinate
    with unit variance; ``explained``: the component's share of all variance;
    ``identity_error``: how far the covariance of all coordinates is from the
    identity at most.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    sound = F.coalesce((F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)), F.lit(False))
    rows = rows.where(sound).select("vec_id", F.transform("v", lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).limit(1).collect()
    width = lengths[0]["width"] if lengths else 1
    rows = rows.where(F.size("x") == width)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, width, components)
    kept = 0 if model is None else len(model.variances)
    error = float(np.abs(_gram(fit, width, model.apply, kept) / model.n - np.eye(kept)).max()) if kept else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        for batch in batches:
            x = _matrix(batch.column(1), width)
            each = lambda values: np.repeat(values, kept)
            across = lambda values: np.tile(values, len(x))
            if kept:
                deviation = ((model.n * x - model.sums) ** 2).sum(axis=1)
                numbers = [across(np.arange(1, kept + 1, dtype=np.int32)), each(np.full(len(x), model.n)), each(deviation), model.apply(x).ravel()]
                numbers += [across(model.variances / model.total_variance), np.full(len(x) * kept, error)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(each(np.arange(len(x))))), *map(pa.array, numbers)], names)

    return rows.mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
