"""Exact neighbour search that never compares far-apart points.

A tree of median splits, built from a bounded sample, divides space into leaves
of about equally many points, however crowded or scattered these are. A point
visits only leaves whose bounding box lies within its radius, so the work grows
with the number of points and not with their pairs. Points at the same spot are
one point with a weight.

Each task holds the residents of one leaf at a time and compares visitors with
them as they stream by. Distances are always those of ``distance_chunks``, so a
radius taken from one search compares exactly with distances of another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selleratlas.operators.distances import arrow_fields, distance_chunks
from selleratlas.session import materialize

LEAF_POINTS = 1024
SAMPLE_POINTS = 65_536
#: Widens a radius where leaves are chosen, so that rounding loses no leaf.
SLACK = 1 + 1e-9


@dataclass
class SpaceTree:
    """Splits (axis, value, lower child, upper child); a leaf stands as ``~number``."""

    nodes: list[tuple[int, float, int, int]] = field(default_factory=list)
    root: int = ~0
    n_leaves: int = 0
    lows: np.ndarray | None = None
    highs: np.ndarray | None = None

    @classmethod
    def of_sample(cls, x: np.ndarray, leaf_points: float) -> SpaceTree:
        tree = cls()
        tree.root = tree._split(x, max(4.0, leaf_points))
        return tree

    def _split(self, x: np.ndarray, leaf_points: float) -> int:
        best = None
        if len(x) > leaf_points:
            middle = np.median(x, axis=0)
            # Where most values are equal, the median may be the largest: then the rest lies below it.
            below = np.where(middle < x.max(axis=0), middle, np.nextafter(middle, -np.inf))
            lower = (x <= below).sum(axis=0)
            balance, width = np.minimum(lower, len(x) - lower), np.ptp(x, axis=0)
            good = np.where(balance * 4 >= len(x), width, -1.0)
            best = int(np.argmax(good if good.max() > 0 else balance))
            if not balance[best]:
                best = None
        if best is None:
            self.n_leaves += 1
            return ~(self.n_leaves - 1)
        at, side = len(self.nodes), x[:, best] <= below[best]
        self.nodes.append((best, float(below[best]), 0, 0))
        self.nodes[at] = (best, float(below[best]), self._split(x[side], leaf_points), self._split(x[~side], leaf_points))
        return at

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        out, todo = np.zeros(len(x), np.int32), [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = ~node
            elif len(rows):
                axis, value, low, high = self.nodes[node]
                side = x[rows, axis] <= value
                todo += [(low, rows[side]), (high, rows[~side])]
        return out

    def bound(self, lows: np.ndarray, highs: np.ndarray) -> None:
        """Give all nodes the bounding boxes of their points, from those of the leaves."""
        n = len(self.nodes)
        self.lows, self.highs = np.concatenate([np.zeros((n, lows.shape[1])), lows]), np.concatenate([np.zeros((n, lows.shape[1])), highs])
        for at in range(n - 1, -1, -1):  # children come after their parent
            children = [self._box(c) for c in self.nodes[at][2:]]
            self.lows[at], self.highs[at] = self.lows[children].min(axis=0), self.highs[children].max(axis=0)

    def _box(self, node: int) -> int:
        return node if node >= 0 else len(self.nodes) + ~node

    def near(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``x`` and the leaves with a point that may lie within their radius."""
        rows_out, leaves_out, todo = [], [], [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            box = self._box(node)
            gap = np.maximum(np.maximum(self.lows[box] - x[rows], x[rows] - self.highs[box]), 0.0)
            rows = rows[np.sqrt((gap * gap).sum(axis=1)) <= radius[rows] * SLACK]
            if node < 0:
                rows_out.append(rows)
                leaves_out.append(np.full(len(rows), ~node, np.int32))
            elif len(rows):
                todo += [(child, rows) for child in self.nodes[node][2:]]
        return np.concatenate(rows_out), np.concatenate(leaves_out)


@dataclass
class Points:
    """Rows of one leaf: ids, coordinates, and a number and a name whose meaning the search gives.

    Rows of different layers never meet, so one pass serves several searches.
    """

    layer: np.ndarray
    id: np.ndarray
    x: np.ndarray
    number: np.ndarray
    name: np.ndarray

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch) -> Points:
        take = lambda c: batch.column(c).to_numpy(zero_copy_only=False)
        x = batch.column("x").flatten().to_numpy(zero_copy_only=False)
        return cls(take("layer"), take("id"), x.reshape(batch.num_rows, -1), take("number"), take("name"))

    @classmethod
    def joined(cls, parts: list[Points]) -> Points:
        return parts[0] if len(parts) == 1 else cls(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("layer", "id", "x", "number", "name")))


ROW = "layer int, leaf int, id string, x array<double>, number bigint, name string"


def no_name() -> Column:
    return F.lit(None).cast("string").alias("name")


class NeighbourSearch:
    """Spots (``id``, ``x``, ``number`` of points there) of a table of points, divided into leaves."""

    def __init__(self, points: DataFrame, cols: Sequence[str], leaf_points: int = LEAF_POINTS):
        self.cols = list(cols)
        x = F.array(*[F.col(c).cast("double") + F.lit(0.0) for c in cols])  # -0.0 becomes 0.0
        self.points = points.select("seller_id", x.alias("x"))
        spots = self.points.groupBy("x").agg(F.min("seller_id").alias("id"), F.count("*").alias("number")).transform(materialize)
        n = spots.count()
        share = min(1.0, SAMPLE_POINTS / max(n, 1))
        drawn = spots if share == 1 else spots.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
        sample = np.array([r["x"] for r in drawn.select("x").toLocalIterator()]).reshape(-1, len(self.cols))
        self.tree = tree = SpaceTree.of_sample(sample, leaf_points * share)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column("layer"), pa.array(tree.leaves_of(x)), *batch.columns[1:]], ["layer", "leaf", *batch.schema.names[1:]])

        self.spots = spots.select(F.lit(0).alias("layer"), "id", "x", "number", no_name()).mapInArrow(place, ROW).transform(materialize)
        axes = range(len(self.cols))
        boxes = self.spots.groupBy("leaf").agg(F.array(*[F.min(F.col("x")[i]) for i in axes]).alias("low"), F.array(*[F.max(F.col("x")[i]) for i in axes]).alias("high"))
        lows, highs = np.full((tree.n_leaves, len(self.cols)), np.inf), np.full((tree.n_leaves, len(self.cols)), -np.inf)
        for r in boxes.collect():  # a row for each leaf, and there are no more leaves than sampled points
            lows[r["leaf"]], highs[r["leaf"]] = r["low"], r["high"]
        tree.bound(lows, highs)

    def visits(self, rows: DataFrame, radius: Column | float, held: dict[tuple[int, int], str] | None = None) -> DataFrame:
        """``rows`` once for each leaf within ``radius``.

        ``held`` names the (layer, leaf) pairs worth a visit: a leaf whose only name is the row's own is not, an empty text stands for several.
        """
        tree = self.tree

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = Points.of_batch(batch)
                at, leaves = tree.near(points.x, batch.column("radius").to_numpy())
                if held is not None:
                    met = zip(points.layer[at].tolist(), leaves.tolist(), points.name[at])
                    worth = np.array([held.get((layer, leaf), own) != own for layer, leaf, own in met], bool)
                    at, leaves = at[worth], leaves[worth]
                part = batch.select(["layer", "id", "x", "number", "name"]).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(leaves), *part.columns[1:]], ["layer", "leaf", *part.schema.names[1:]])

        radius = radius if isinstance(radius, Column) else F.lit(float(radius))
        return rows.select("layer", "id", "x", "number", "name", radius.cast("double").alias("radius")).mapInArrow(route, ROW)

    def meet(self, residents: DataFrame, visitors: DataFrame, compare: Callable[[Points, Points], dict], schema: str) -> DataFrame:
        """``compare(residents, visitors)`` for each leaf; visitors come in batches."""
        fields = arrow_fields(schema)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            leaf, held = None, []
            for batch in batches:
                visiting = batch.column("visiting").to_numpy(zero_copy_only=False)
                leaves = batch.column("layer").to_numpy().astype(np.int64) << 32 | batch.column("leaf").to_numpy()
                cuts = np.flatnonzero((leaves[1:] != leaves[:-1]) | (visiting[1:] != visiting[:-1])) + 1
                for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                    if start == end:
                        continue
                    if leaves[start] != leaf:
                        leaf, held = leaves[start], []
                    part = Points.of_batch(batch.slice(start, end - start))
                    if not visiting[start]:
                        held.append(part)
                    elif held:
                        held = [Points.joined(held)]
                        out = compare(held[0], part)
                        yield pa.RecordBatch.from_arrays([pa.array(out[name], kind) for name, kind in fields], schema=pa.schema(fields))

        side = lambda rows, visiting: rows.select("layer", "leaf", "id", "x", "number", "name", F.lit(visiting).alias("visiting"))
        rows = side(residents, False).union(side(visitors, True))
        return rows.repartition("layer", "leaf").sortWithinPartitions("layer", "leaf", "visiting").mapInArrow(run, schema)

    def k_distances(self, k: int) -> DataFrame:
        """The spots with ``d``: the distance to its k-th nearest point, those at the spot counting first."""

        def closest(residents: Points, visitors: Points) -> dict:
            found = []
            for _, d in distance_chunks(visitors.x, residents.x):
                order = np.argsort(d, axis=1)[:, :k] if d.shape[1] <= 4 * k else np.argpartition(d, k - 1, axis=1)[:, :k]
                for near, row in zip(order, d):
                    found.append(np.sort(np.repeat(row[near], np.minimum(residents.number[near], k)))[:k].tolist())
            return {"id": visitors.id, "ds": found}

        schema = "id string, ds array<double>"
        kth = F.when(F.size("ds") >= k, F.element_at("ds", k))
        # The k-th distance inside the own leaf bounds the true one, and so the leaves to visit.
        bound = self.meet(self.spots, self.spots, closest, schema).select("id", F.coalesce(kth, F.lit(float("inf"))).alias("radius"))
        asking = self.spots.drop("leaf").join(bound, "id")
        met = self.meet(self.spots, self.visits(asking, F.col("radius")), closest, schema)
        nearest = met.groupBy("id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ds"))), 1, k).alias("ds")).select("id", kth.alias("d"))
        return self.spots.join(nearest, "id").transform(materialize)
