"""Density diagnostics: k-distance curve, knee radius and DBSCAN labels.

DBSCAN is a stress test of the K-Means segments, not the delivered model. A
point is core when at least ``min_samples`` points (itself included) lie
within ``eps``, that is, when its k-distance is at most eps. Core points closer
than eps are connected, each connected group is a cluster numbered by its
smallest core seller id, and a non-core point within eps of a core point joins
the lowest such cluster. Everything else is noise (-1).

A crowd has far more close pairs than points. So core points are first merged
into cells whose members all lie within eps of each other, cells are linked
through one member each, and only where different groups still come near each
other are single points compared. Non-core points have few neighbours by
definition and are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from selleratlas.functions.columns import round_half_up
from selleratlas.functions.positions import with_global_position
from selleratlas.operators.distances import components_of, distance_chunks
from selleratlas.operators.neighbours import NeighbourSearch, Points, no_name
from selleratlas.settings import DEFAULTS, Settings
from selleratlas.session import materialize


def seller_distances(search: NeighbourSearch, spots: DataFrame, value: str) -> DataFrame:
    """``seller_id`` with the ``value`` of its spot."""
    return search.points.join(spots.select("x", value), "x").select("seller_id", value)


def distance_curve(distances: DataFrame) -> DataFrame:
    """``(position, distance, seller_id)`` from ``seller_id`` and ``d``, ascending."""
    ranked = with_global_position(distances, [F.col("d"), F.col("seller_id")], "position")
    return ranked.select("position", F.col("d").alias("distance"), "seller_id")


def _k_distances(z: DataFrame, cols: Sequence[str], k: int, **search_options) -> tuple[NeighbourSearch, DataFrame, DataFrame]:
    """The search, its spots with their k-distance, and the curve over all sellers."""
    n = z.count()
    if n < k:
        raise ValueError(f"k-distance needs at least {k} points, got {n}")
    search = NeighbourSearch(z, cols, **search_options)
    spots = search.k_distances(k)
    return search, spots, distance_curve(seller_distances(search, spots, "d"))


def k_distance(z: DataFrame, cols: Sequence[str], k: int, **search_options) -> DataFrame:
    """``(position, distance, seller_id)``: sorted distance to the k-th nearest point, self first."""
    return _k_distances(z, cols, k, **search_options)[2]


def knee(curve: DataFrame) -> DataFrame:
    """``(knee_position, eps)``: first position of the largest gap from the chord of the curve's ends."""
    ends = curve.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("distance", "position").alias("d0"),
        F.max_by("distance", "position").alias("dn"),
    )
    n, d0, dn = ends.select("n").scalar(), ends.select("d0").scalar(), ends.select("dn").scalar()
    chord = F.when(n <= 1, d0).otherwise(d0 + (dn - d0) * F.col("position") / (n - F.lit(1)))
    gap = F.abs(F.col("distance") - chord)
    best = curve.agg(F.max_by(F.struct("position", "distance"), F.struct(gap, -F.col("position"))).alias("b"))
    return best.select(F.col("b.position").cast("bigint").alias("knee_position"), F.col("b.distance").alias("eps"))


def connected_min_labels(edges: DataFrame, nodes: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, label)``: the smallest node id in each node's component.

    Min-label propagation along edges plus pointer jumping (a node adopts its
    label's label), checkpointed each round; fails if it does not settle.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().transform(materialize)
    labels = nodes.select("node", F.col("node").alias("label"))
    if both.isEmpty():
        return labels
    labels = labels.transform(materialize)
    for _ in range(max_rounds):
        offered = both.join(labels.select(F.col("node").alias("src"), F.col("label").alias("lab")), "src").groupBy(F.col("dst").alias("node")).agg(F.min("lab").alias("lab"))
        step = labels.join(offered, "node", "left").select("node", F.col("label").alias("old"), F.least("label", F.coalesce("lab", "label")).alias("label"))
        hop = step.join(step.select(F.col("node").alias("label"), F.col("label").alias("l2")), "label", "left")
        hop = hop.select("node", "old", F.least("label", F.coalesce("l2", "label")).alias("label")).transform(materialize)
        labels = hop.drop("old")
        if hop.where(F.col("label") != F.col("old")).isEmpty():
            return labels
    raise RuntimeError("connected components did not converge")


def _near_pairs(a: Points, b: Points, eps: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs within the radius of their layer."""
    radius = eps[a.layer[0]]
    found = [(i + at, j) for at, d in distance_chunks(a.x, b.x) for i, j in [np.nonzero(d <= radius)]]
    return tuple(map(np.concatenate, zip(*found)))


def _core_groups(search: NeighbourSearch, core: DataFrame, eps: Sequence[float]) -> DataFrame:
    """``core`` spots with ``name``, the smallest id that links within eps reach."""
    # All points of a cell are within eps; at radius 0 each spot is its own cell.
    side = F.col("eps") / math.sqrt(len(search.cols)) * (1 - 1e-9)
    core = core.withColumn("cell", F.transform("x", lambda v: F.when(F.col("eps") > 0, F.floor(F.try_divide(v, side)).cast("double")).otherwise(v)))
    cells = core.groupBy("layer", "eps", "cell").agg(F.min(F.struct("id", "x", "leaf")).alias("first"))
    cells = cells.select("layer", "eps", "cell", "first.*", F.lit(1).cast("bigint").alias("number"), no_name()).transform(materialize)

    def stars(residents: Points, visitors: Points) -> dict:
        """Links from each group of near cells to one of them."""
        i, j = _near_pairs(visitors, residents, eps)
        ids = np.concatenate([visitors.id, residents.id])
        roots = components_of(len(ids), i, j + len(visitors.id))
        far = ids != ids[roots]
        return {"src": ids[far], "dst": ids[roots][far]}

    links = search.meet(cells, search.visits(cells, F.col("eps")), stars, "src string, dst string")
    groups = connected_min_labels(links, cells.select(F.col("id").alias("node")))
    named = cells.select("layer", "cell", F.col("id").alias("node")).join(groups, "node").select("layer", "cell", F.col("label").alias("name"))
    core = core.drop("name").join(named, ["layer", "cell"]).drop("cell").transform(materialize)

    def unions(residents: Points, visitors: Points) -> dict:
        i, j = _near_pairs(visitors, residents, eps)
        pairs = {(a, b) for a, b in zip(visitors.name[i], residents.name[j]) if a != b}
        return {"src": [a for a, _ in pairs], "dst": [b for _, b in pairs]}

    # Leaves that hold one group only aren't visited by it: inside a large cluster nothing is compared again.
    links = search.meet(core, search.visits(core, F.col("eps"), _names_by_leaf(core)), unions, "src string, dst string").distinct().transform(materialize)
    ends = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    joined = connected_min_labels(links, ends).withColumnRenamed("node", "name")
    return core.join(joined, "name", "left").withColumn("name", F.coalesce("label", "name")).drop("label")


def _names_by_leaf(core: DataFrame) -> dict[tuple[int, int], str]:
    """The one group of each leaf with core points, or an empty text if there are several."""
    names = core.groupBy("layer", "leaf").agg(F.when(F.min("name") == F.max("name"), F.min("name")).otherwise("").alias("name"))
    return {(r["layer"], r["leaf"]): r["name"] for r in names.collect()}


def spot_labels(search: NeighbourSearch, spots: DataFrame, eps: Sequence[float]) -> DataFrame:
    """``e``, ``x`` and ``label`` of each of the ``spots`` (with ``d``, their k-distance) at every radius ``eps[e]``."""
    eps = [float(radius) for radius in eps]
    radii = F.explode(F.array(*[F.struct(F.lit(e).alias("layer"), F.lit(radius).alias("eps")) for e, radius in enumerate(eps)])).alias("at")
    # A layer for each radius; its number before the id keeps their groups apart.
    spots = spots.drop("layer").select("*", radii).select("at.*", "leaf", "x", "number", "name", "d", F.format_string("%04d %s", "at.layer", "id").alias("id"))
    core = _core_groups(search, spots.where(F.col("d") <= F.col("eps")), eps)
    order = with_global_position(core.select("layer", "name").distinct(), [F.col("name")], "place").transform(materialize)
    first = order.groupBy("layer").agg(F.min("place").alias("first"))
    order = order.join(F.broadcast(first), "layer").select("name", (F.col("place") - F.col("first")).alias("cluster"))  # a row per radius
    core = core.drop("number").join(order, "name").withColumn("number", F.col("cluster")).transform(materialize)

    def lowest(residents: Points, visitors: Points) -> dict:
        i, j = _near_pairs(visitors, residents, eps)
        best = np.full(len(visitors.id), np.iinfo(np.int64).max)
        np.minimum.at(best, i, residents.number[j])
        hit = best < np.iinfo(np.int64).max
        return {"id": visitors.id[hit], "label": best[hit]}

    rest = spots.where(F.col("d") > F.col("eps"))
    met = search.meet(core, search.visits(rest, F.col("eps"), _names_by_leaf(core)), lowest, "id string, label bigint")
    border = rest.join(met.groupBy("id").agg(F.min("label").alias("label")), "id", "left").select("layer", "x", F.coalesce("label", F.lit(-1)).alias("label"))
    return core.select("layer", "x", F.col("cluster").alias("label")).unionByName(border).withColumnRenamed("layer", "e").transform(materialize)


def density_check(z: DataFrame, cols: Sequence[str], k: int, **search_options) -> DataFrame:
    """``k_distance``, the knee radius ``eps``, ``is_core`` and ``label`` of every seller."""
    search, spots, curve = _k_distances(z, cols, k, **search_options)
    eps = knee(curve).first()["eps"]
    both = spots.select("x", "d").join(spot_labels(search, spots, [eps]), "x").select("x", F.struct("d", "label").alias("found"))
    return seller_distances(search, both, "found").select(
        "seller_id", F.col("found.d").alias("k_distance"), F.lit(eps).alias("eps"), (F.col("found.d") <= eps).alias("is_core"), F.col("found.label").cast("int").alias("label")
    )


@dataclass
class DensityResult:
    z: DataFrame
    eps: list
    multipliers: list
    labels: DataFrame  # (e, seller_id, label)
    min_samples: int
    knee_eps: float
    n: int

    def labels_at(self, multiplier: float) -> DataFrame:
        e = self.multipliers.index(multiplier)
        return self.labels.where(F.col("e") == e).select(
            "seller_id", F.col("label").cast("int").alias("label"), (F.col("label") == -1).alias("is_noise")
        )


def _labels_at(search: NeighbourSearch, spots: DataFrame, eps: Sequence[float]) -> DataFrame:
    return search.points.join(spot_labels(search, spots, eps), "x").select("e", "seller_id", "label").transform(materialize)


def dbscan(z: DataFrame, cols: Sequence[str], eps: Sequence[float], min_samples: int, **search_options) -> DataFrame:
    """``(e, seller_id, label)`` for every radius ``eps[e]``."""
    search = NeighbourSearch(z, cols, **search_options)
    return _labels_at(search, search.k_distances(min_samples), eps)


def density_analysis(z: DataFrame, cols: Sequence[str], settings: Settings = DEFAULTS, multipliers: Sequence[float] | None = None, **search_options) -> DensityResult:
    """Labels at several multiples of the knee radius; all share one neighbour search."""
    search, spots, curve = _k_distances(z, cols, settings.dbscan_min_samples, **search_options)
    curve = curve.transform(materialize)
    knee_eps, n = knee(curve).first()["eps"], curve.count()
    multipliers = list(multipliers or settings.eps_multipliers)
    eps = [m * knee_eps for m in multipliers]
    return DensityResult(z, eps, multipliers, _labels_at(search, spots, eps), settings.dbscan_min_samples, knee_eps, n)


def density_summary(res: DensityResult, cols: Sequence[str]) -> DataFrame:
    """One row per radius: eps, clusters, noise and the silhouette of clustered points."""
    from selleratlas.operators.silhouette import silhouette_values

    wide = res.z.select("seller_id", *cols)
    for e in range(len(res.eps)):
        wide = wide.join(res.labels.where(F.col("e") == e).select("seller_id", F.col("label").alias(f"lab_{e}")), "seller_id")
    lab_cols = [f"lab_{e}" for e in range(len(res.eps))]
    wide = wide.transform(materialize)
    stats = {}
    for e, c in enumerate(lab_cols):
        r = wide.agg(F.count_distinct(F.when(F.col(c) >= 0, F.col(c))).alias("k"), F.count_if(F.col(c) == -1).alias("noise")).first()
        stats[e] = (r["k"], r["noise"])
    need = [c for e, c in enumerate(lab_cols) if stats[e][0] >= 2]
    sil = {}
    if need:
        vals = silhouette_values(wide, cols, need, res.n)
        agg = vals.agg(*[F.avg(f"sil_{c}").alias(c) for c in need]).first()
        sil = {c: agg[c] for c in need}
    rows = []
    for e, c in enumerate(lab_cols):
        k, noise = stats[e]
        rows.append((float(res.multipliers[e]), float(res.eps[e]), int(res.min_samples), int(k), int(noise),
                     100.0 * noise / res.n if res.n else None, sil.get(c)))
    df = res.z.sparkSession.createDataFrame(
        rows, "eps_multiplier double, eps double, min_samples int, n_clusters bigint, n_noise bigint, noise_pct double, silhouette_core_points double"
    )
    return df.select(
        "eps_multiplier", round_half_up(F.col("eps"), 3).alias("eps"), "min_samples", "n_clusters", "n_noise",
        round_half_up(F.col("noise_pct"), 1).alias("noise_pct"), round_half_up(F.col("silhouette_core_points"), 3).alias("silhouette_core_points"),
    )
