"""Document quality from gradient-boosted trees over text statistics.

Statistics of every whole text are computed once, in parallel. Trees grow from
histograms of their binned values, on at most ``max_rows`` labelled documents
chosen by a hash of their ids; more would not change a model of this size. The
trees are complete binary ones laid out in arrays, so one NumPy step moves all
documents of a batch down a level.

Null and empty texts have statistics of zero and get a score as any other. Rows
with repeated or null ids are all scored. Without labels, all scores are 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selleratlas.llm.storage import stored

#: ASCII characters that are counted together.
GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,", ";:'\"()", "!?", "|", "#$%&*@", "<>{}[]\\/=+_~^`", "-", "\n", " \t")
FEATURES = len(GROUPS) + 10
BATCH_ROWS = 512


def statistics(text: str) -> list[float]:
    """Shares of character groups, word and line lengths, and how much repeats."""
    raw = text.encode("utf-8", "surrogatepass")
    if not raw:
        return [0.0] * FEATURES
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = text.split(), [line for line in text.split("\n") if line]
    n, m = max(1, len(words)), max(1, len(lines))
    distinct = set(words)
    return [
        *(float(counts[list(group.encode())].sum()) / len(raw) for group in GROUPS),
        float(counts[128:].sum()) / len(raw),
        np.log1p(len(words)), np.log1p(len(lines)), sum(map(len, words)) / n, n / m,
        len(distinct) / n, len(distinct) / n**0.8, sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / m, max(map(len, words), default=0) / len(text),
    ]


@dataclass(frozen=True)
class Trees:
    base: float
    features: np.ndarray  # (trees, inner nodes)
    limits: np.ndarray
    leaves: np.ndarray  # (trees, leaves)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows, inner = np.full(len(x), self.base), np.arange(len(x)), self.features.shape[1]
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64, least: float = 5.0) -> Trees:
    """Boosted trees for log loss; each split has the best gain over all binned values."""
    inner, share = (1 << depth) - 1, np.clip(y.mean(), 0.001, 0.999)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], axis=1)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(y), base)
    all_features, all_limits, all_leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = y - chance, chance * (1 - chance)
        features, limits, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.zeros(width)
            for j in range(x.shape[1]):
                cell = (node - first) * bins + binned[:, j]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, curve, width * bins).reshape(width, bins).cumsum(axis=1)
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(h < least) | (h[:, -1:] - h < least)] = 0
                gain = gain[:, : len(edges[j])]
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    top = gain[np.arange(width), at]
                    better = np.flatnonzero(top > best + 1e-9)
                    best[better] = top[better]
                    features[first + better], limits[first + better] = j, edges[j][at[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > limits[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        margin += leaves[leaf]
        all_features.append(features)
        all_limits.append(limits)
        all_leaves.append(leaves)
    return Trees(base, np.array(all_features), np.array(all_limits), np.array(all_leaves))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    Learns from ``labels`` (``doc_id``, ``quality``) of ids that aren't held out.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([statistics(t.as_py() or "") for t in part.column(1)], pa.list_(pa.float64()))], ["doc_id", "x"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    measured = stored(docs.mapInArrow(measure, "doc_id long, x array<double>"), "text-statistics")
    known = labels.where("quality IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("y"))
    known = known.where(~is_held_out(F.col("doc_id"))).join(measured, "doc_id")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "y", "x").limit(max_rows).toPandas()
    model = fit(np.stack(sample["x"].to_list()), sample["y"].to_numpy()) if len(sample) else Trees(np.inf, np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    scored = measured.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
