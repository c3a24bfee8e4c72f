"""Incremental maintenance: merging order batches and scoring with a saved model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from selleratlas.operators import kmeans as km
from selleratlas.operators.clustering import Scaler
from selleratlas.operators.features import as_of_column
from selleratlas.sources.artifacts import ArtifactMissing, ArtifactStore

VOLUME_SCHEMA = T.StructType([
    T.StructField("seller_id", T.StringType()), T.StructField("frequency", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(28, 2)), T.StructField("last_order_date", T.TimestampNTZType()),
])
APPLIED_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType())])


def seller_volume_of(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders, summed price and latest purchase per seller over lines of known orders."""
    facts = orders.select("order_id", "order_purchase_timestamp")
    pairs = lines.groupBy("seller_id", "order_id").agg(F.sum("price").alias("rev")).join(facts, "order_id")
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("rev").cast("decimal(28,2)").alias("total_revenue"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
    )


def split_at_lag(lines: DataFrame, orders: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Per-seller volumes of orders before ``as_of - days`` and of orders at or after it.

    Every order falls on exactly one side of the cut, so the two volumes add up.
    """
    cut = F.timestamp_add("DAY", F.lit(-int(days)), as_of_column(orders))
    before = orders.where(F.col("order_purchase_timestamp") < cut)
    after = orders.where(F.col("order_purchase_timestamp") >= cut)
    return seller_volume_of(lines, before), seller_volume_of(lines, after)


class SellerVolumeTable:
    """A seller volume table kept current by merging batches of new orders.

    Each version is a published run of an ``ArtifactStore`` holding the table
    and the ids of the batches merged so far; merging a batch id that is
    already recorded changes nothing.
    """

    def __init__(self, store: ArtifactStore):
        self.store = store

    def _publish(self, table: DataFrame, applied: DataFrame) -> None:
        run = self.store.new_run()
        self.store.write(run, "seller_volume", table)
        self.store.write(run, "applied_batches", applied)
        self.store.commit(run)

    def create(self, base: DataFrame, batch_id: str) -> None:
        applied = base.sparkSession.createDataFrame([(batch_id,)], APPLIED_SCHEMA)
        self._publish(base.select(*[F.col(f.name).cast(f.dataType) for f in VOLUME_SCHEMA.fields]), applied)

    def read(self) -> DataFrame:
        return self.store.read("seller_volume", VOLUME_SCHEMA)

    def applied(self) -> DataFrame:
        return self.store.read("applied_batches", APPLIED_SCHEMA)

    def upsert(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge ``batch`` by seller_id: new sellers inserted, existing ones added to. False if already merged."""
        try:
            seen = self.applied().where(F.col("batch_id") == batch_id).limit(1).count() > 0
        except ArtifactMissing:
            seen = False
        if seen:
            return False
        cur = self.read().alias("c")
        new = batch.alias("n")
        merged = cur.join(new, "seller_id", "full_outer").select(
            "seller_id",
            (F.coalesce(F.col("c.frequency"), F.lit(0)) + F.coalesce(F.col("n.frequency"), F.lit(0))).cast("bigint").alias("frequency"),
            (F.coalesce(F.col("c.total_revenue"), F.lit(0)) + F.coalesce(F.col("n.total_revenue"), F.lit(0))).cast("decimal(28,2)").alias("total_revenue"),
            F.greatest(F.col("c.last_order_date"), F.col("n.last_order_date")).alias("last_order_date"),
        )
        applied = self.applied().unionByName(batch.sparkSession.createDataFrame([(batch_id,)], APPLIED_SCHEMA))
        self._publish(merged, applied)
        return True


@dataclass
class SavedModel:
    scaler: Scaler
    centers: np.ndarray


MODEL_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("idx", T.IntegerType()), T.StructField("values", T.ArrayType(T.DoubleType())),
    T.StructField("names", T.ArrayType(T.StringType())),
])


def save_model(store: ArtifactStore, base) -> None:
    """Fit the scaler and the K-Means segments on ``base`` (a SellerBase) and publish them."""
    s = base.settings
    scaler = base.scaler
    seg = base.segmentation
    centers = seg.fits[(s.n_clusters, s.seed)].centers
    rows = [("mean", 0, [float(v) if v is not None else None for v in scaler.means], list(scaler.cols)),
            ("sd", 0, [float(v) if v is not None else None for v in scaler.sds], list(scaler.cols))]
    rows += [("centroid", i, [float(v) for v in c], list(scaler.cols)) for i, c in enumerate(centers)]
    run = store.new_run()
    store.write(run, "segment_model", base.spark.createDataFrame(rows, MODEL_SCHEMA))
    store.commit(run)


def load_model(store: ArtifactStore) -> SavedModel:
    rows = store.read("segment_model", MODEL_SCHEMA).collect()
    by = {(r["kind"], r["idx"]): r for r in rows}
    cols = tuple(by[("mean", 0)]["names"])
    scaler = Scaler(cols, tuple(by[("mean", 0)]["values"]), tuple(by[("sd", 0)]["values"]))
    k = max(i for kind, i in by if kind == "centroid") + 1
    centers = np.array([by[("centroid", i)]["values"] for i in range(k)])
    return SavedModel(scaler, centers)


def score_with_model(eligible: DataFrame, model: SavedModel) -> DataFrame:
    """Standardise with the saved moments (no refit) and assign the nearest saved centroid."""
    z = model.scaler.transform(eligible)
    cols = [f"z_{c}" for c in model.scaler.cols]
    return km.assign(z, cols, model.centers).select("seller_id", "cluster", "sq_dist")
