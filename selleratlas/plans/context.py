"""A lazily built view of one snapshot of the marketplace.

``SellerBase`` wires the operators together once per input folder: pairs,
features, eligibility, health bounds and scores, the K-Means segmentation,
names and projections. Each piece is computed on first use and reused, so a
job that needs several of them pays for each stage once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from selleratlas.operators import clustering as cl
from selleratlas.operators import features as fe
from selleratlas.operators import health as he
from selleratlas.operators import segments as sg
from selleratlas.session import ensure_checkpoint_dir
from selleratlas.settings import DEFAULTS, Settings
from selleratlas.sources.artifacts import ArtifactStore
from selleratlas.sources.tables import Tables, load_tables
from selleratlas.session import materialize


class SellerBase:
    def __init__(self, spark: SparkSession, base_dir: str | None = None, settings: Settings = DEFAULTS, tables: Tables | None = None,
                 orders: DataFrame | None = None, lines: DataFrame | None = None, reviews: DataFrame | None = None,
                 sellers: DataFrame | None = None, with_density: bool = True):
        ensure_checkpoint_dir(spark)
        # Whether the segmented table carries DBSCAN labels (a costlier, diagnostic-only pass).
        self.with_density = with_density
        self.spark = spark
        self.settings = settings
        self.tables = tables if tables is not None else (load_tables(spark, base_dir) if base_dir else None)
        self._orders = orders
        self._lines = lines
        self._reviews = reviews
        self._sellers = sellers
        self._written: set[str] = set()

    @classmethod
    def of_features(cls, features: DataFrame, settings: Settings = DEFAULTS) -> "SellerBase":
        """Models over a given feature table."""
        base = cls(features.sparkSession, settings=settings)
        base.features = features
        return base

    # ---- inputs -------------------------------------------------------
    @property
    def orders(self) -> DataFrame:
        return self._orders if self._orders is not None else self.tables.orders

    @property
    def lines(self) -> DataFrame:
        return self._lines if self._lines is not None else self.tables.lines

    @property
    def reviews(self) -> DataFrame:
        return self._reviews if self._reviews is not None else self.tables.reviews

    @property
    def sellers(self) -> DataFrame:
        return self._sellers if self._sellers is not None else self.tables.sellers

    def snapshot(self, days_back: int) -> "SellerBase":
        """The same marketplace as it stood ``days_back`` days before the latest purchase.

        Orders purchased at or before the cut, with their lines and reviews.
        """
        as_of = fe.as_of_column(self.orders)
        cut = F.timestamp_add("DAY", F.lit(-int(days_back)), as_of)
        orders = self.orders.where(F.col("order_purchase_timestamp") <= cut)
        keys = orders.select("order_id")
        lines = self.lines.join(keys, "order_id", "left_semi")
        reviews = self.reviews.join(keys, "order_id", "left_semi")
        return SellerBase(self.spark, settings=self.settings, orders=orders, lines=lines, reviews=reviews, sellers=self.sellers,
                          with_density=self.with_density)

    def written_once(self, name: str) -> DataFrame:
        """The table ``name``, stored so that what builds on it doesn't compute it again from the raw tables."""
        if name not in self._written:
            self._written.add(name)
            setattr(self, name, getattr(self, name).transform(materialize))
        return getattr(self, name)

    # ---- features -----------------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        return fe.seller_order_pairs(self.lines, self.orders, self.reviews)

    @cached_property
    def features(self) -> DataFrame:
        return fe.seller_features(self.pairs, self.orders, self.sellers)

    @cached_property
    def eligible(self) -> DataFrame:
        return fe.eligible(self.features, self.settings)

    @cached_property
    def excluded(self) -> DataFrame:
        return fe.excluded(self.features, self.settings)

    # ---- health -------------------------------------------------------
    @cached_property
    def bounds_table(self) -> DataFrame:
        return he.health_bounds(self.eligible)

    @cached_property
    def bounds(self) -> dict:
        return he.collect_bounds(self.bounds_table)

    @cached_property
    def scored(self) -> DataFrame:
        return he.with_health(self.features, self.bounds, self.settings)

    # ---- clustering ---------------------------------------------------
    @cached_property
    def scaler(self) -> cl.Scaler:
        return cl.fit_scaler(self.eligible, self.settings.cluster_features)

    @cached_property
    def z(self) -> DataFrame:
        return self.scaler.transform(self.eligible)

    @cached_property
    def zcols(self) -> list[str]:
        return cl.z_cols(self.settings)

    @cached_property
    def segmentation(self) -> cl.Segmentation:
        s = self.settings
        return cl.fit_segmentation(self.z, [(s.n_clusters, s.seed)], s)

    @cached_property
    def checked_segmentation(self) -> cl.Segmentation:
        """The segmentation with the fits that its checks need: every candidate k and seed, all in the same passes over the sellers."""
        s = self.settings
        fits = dict.fromkeys([(k, s.seed) for k in s.k_candidates] + [(s.n_clusters, sd) for sd in (s.seed, *s.stability_seeds)])
        return cl.fit_segmentation(self.z, list(fits), s)

    @cached_property
    def labels(self) -> DataFrame:
        s = self.settings
        return cl.kmeans_labels(self.segmentation, s.n_clusters, s.seed)

    @cached_property
    def pca(self) -> cl.PCAModel:
        return cl.fit_pca(self.z, self.zcols, 2)

    @cached_property
    def projection(self) -> DataFrame:
        return cl.pca_project(self.z, self.pca)

    # ---- segments -----------------------------------------------------
    @cached_property
    def clustered(self) -> DataFrame:
        """Eligible sellers with health and cluster."""
        return self.scored.join(self.labels.select("seller_id", "cluster"), "seller_id")

    @cached_property
    def all_profiles(self) -> DataFrame:
        """Profiles of every cluster and of the low-data bucket (cluster -1) in one pass."""
        grouped = self.scored.join(self.labels.select("seller_id", "cluster"), "seller_id", "left").withColumn(
            "cluster", F.coalesce(F.col("cluster"), F.lit(-1))
        )
        return sg.group_profile(grouped, "cluster", self.features).transform(materialize)

    @cached_property
    def profiles(self) -> DataFrame:
        return sg.rank_profiles(self.all_profiles.where(F.col("cluster") >= 0))

    @cached_property
    def names(self) -> DataFrame:
        return sg.name_segments(self.profiles, self.settings.n_clusters)

    @cached_property
    def low_data(self) -> DataFrame:
        return sg.low_data_row(self.all_profiles.where(F.col("cluster") == -1), self.features)

    @cached_property
    def report(self) -> DataFrame:
        return sg.segment_report(self.profiles, self.names, self.low_data).coalesce(1).transform(materialize)  # one file keeps the order

    @cached_property
    def segmented(self) -> DataFrame:
        """Every seller with features, model outputs, health, tier and segment."""
        dim = sg.segment_dimension(self.spark).select("segment_key", "segment_name")
        # Names and the segment dimension have one row per cluster / segment: bounded broadcasts
        # that also keep a hot segment from skewing the join.
        named = self.labels.select("seller_id", "cluster").join(F.broadcast(self.names), "cluster")
        model = named.join(self.projection, "seller_id", "left")
        model = model.join(self.density_labels, "seller_id", "left") if self.with_density else model.withColumn(
            "dbscan_label", F.lit(None).cast("int")
        )
        out = self.scored.join(model, "seller_id", "left")
        out = out.select(
            *[c for c in self.scored.columns],
            F.coalesce(F.col("cluster"), F.lit(-1)).cast("int").alias("cluster"),
            "pc1", "pc2",
            F.col("dbscan_label").cast("int").alias("dbscan_label"),
            F.coalesce(F.col("dbscan_label") == -1, F.lit(False)).alias("dbscan_is_noise"),
            F.coalesce(F.col("segment_key"), F.lit(sg.LOW_DATA_KEY)).alias("segment_key"),
        )
        out = out.join(F.broadcast(dim), "segment_key", "left")
        cols = [c for c in self.scored.columns] + ["cluster", "pc1", "pc2", "dbscan_label", "dbscan_is_noise", "segment_key", "segment_name"]
        return out.select(*cols).transform(materialize)

    @cached_property
    def segment_keys(self) -> DataFrame:
        """``seller_id`` and ``segment_key`` of every seller."""
        named = self.labels.select("seller_id", "cluster").join(F.broadcast(self.names), "cluster").select("seller_id", "segment_key")  # five names
        return self.features.select("seller_id").join(named, "seller_id", "left").select(
            "seller_id", F.coalesce("segment_key", F.lit(sg.LOW_DATA_KEY)).alias("segment_key")
        )

    @cached_property
    def density(self):
        from selleratlas.operators import density as de

        return de.density_analysis(self.z, self.zcols, self.settings)

    @cached_property
    def density_labels(self) -> DataFrame:
        return self.density.labels_at(1.0).select("seller_id", F.col("label").alias("dbscan_label"))


BOUNDS_SCHEMA = "health_score_bounds array<struct<feature: string, lo: double, hi: double>>"


class PublishedSellers(SellerBase):
    """The sellers of one published build. Nothing is fitted again: what the build didn't store is an error."""

    def __init__(self, store: ArtifactStore, settings: Settings = DEFAULTS, run_id: str | None = None):
        super().__init__(store.spark, settings=settings)
        self.store, self.run_id = store, run_id or store.latest_run(with_artifact="sellers_segmented")
        self.segmented = self.scored = self.features = store.read("sellers_segmented", run_id=self.run_id)

    @cached_property
    def bounds(self) -> dict:
        stored = self.store.read("model_diagnostics", T._parse_datatype_string(BOUNDS_SCHEMA), self.run_id)
        return he.collect_bounds(stored.select(F.inline("health_score_bounds")))

    def snapshot(self, days_back: int) -> SellerBase:
        raise ValueError("a published build holds one snapshot; earlier ones need the raw tables")
