"""Jobs over one input folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one Parquet file per marketplace table. Every job reads
the tables it needs in full and returns its result lazily where it can;
jobs that fit models run their iterations eagerly and return the fitted
result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selleratlas.functions.positions import with_global_position
from selleratlas.operators import features as fe
from selleratlas.operators import health as he
from selleratlas.operators import quality as qa
from selleratlas.operators.clustering import Segmentation
from selleratlas.plans import views
from selleratlas.plans.context import PublishedSellers, SellerBase
from selleratlas.sources.tables import load_tables
from selleratlas.session import materialize


def _t(spark: SparkSession, base_dir: str):
    return load_tables(spark, base_dir)


def _written(df: DataFrame, name: str, out_dir: str | None, fmt: str = "parquet") -> DataFrame:
    """Publish ``df`` as the artifact ``name`` and read it back."""
    store = _store(df.sparkSession, name, out_dir)
    run = store.new_run()
    store.write(run, name, df, fmt)
    store.commit(run)
    return store.read(name, df.schema, run)


# ---- data quality -------------------------------------------------------

def orphan_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return qa.orphan_items(t.lines, t.orders)


def orders_without_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return qa.orders_without_items(t.orders, t.lines)


def duplicate_review_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.duplicate_review_stats(_t(spark, base_dir).reviews)


def delivered_missing_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.delivered_missing_date(_t(spark, base_dir).orders)


def integrity_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, base_dir)
    return _written(qa.integrity_report(t.orders, t.lines, t.reviews), "quality_report", out_dir, "json")


def latest_review_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.latest_review_per_order(_t(spark, base_dir).reviews)


def geo_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.geo_centroids(_t(spark, base_dir).geolocation)


def geo_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.geo_fanout(_t(spark, base_dir).geolocation)


def seller_geo_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return qa.seller_geo_enrichment(t.sellers, t.geolocation)


def multi_seller_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.multi_seller_stats(_t(spark, base_dir).lines)


def sellers_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.sellers_per_order(_t(spark, base_dir).lines)


def review_score_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.review_score_counts(_t(spark, base_dir).reviews)


def reference_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.reference_date(_t(spark, base_dir).orders)


# ---- features -------------------------------------------------------------

def seller_order_pairs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _written(SellerBase(spark, base_dir).pairs, "seller_order_pairs", out_dir)


def seller_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return fe.seller_rfm(t.lines, t.orders)


def seller_cancel_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return fe.seller_cancel_rate(t.lines, t.orders)


def seller_neg_review_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return fe.seller_neg_review_rate(t.lines, t.reviews)


def seller_delivery_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return fe.seller_delivery_metrics(t.lines, t.orders)


def impute_feature_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    f = SellerBase(spark, base_dir).features
    return f.select("seller_id", "avg_delivery_days", "avg_delay_days", "neg_review_rate", "delivery_data_imputed", "review_data_imputed")


def seller_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _written(SellerBase(spark, base_dir).features, "seller_features", out_dir)


def seller_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return fe.seller_locations(t.lines, t.sellers)


def log_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.log_features(_t(spark, base_dir).lines)


def eligibility_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.eligibility_split(fe.seller_volume(_t(spark, base_dir).lines))


def threshold_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.threshold_sensitivity(fe.seller_volume(_t(spark, base_dir).lines))


def feature_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    b = SellerBase(spark, base_dir)
    lines = b.lines
    f = b.features
    counts = f.agg(
        F.count(F.lit(1)).alias("n_sellers"),
        F.count_if("delivery_data_imputed").alias("n_delivery_imputed"),
        F.count_if("review_data_imputed").alias("n_review_imputed"),
        F.count_if(F.col("frequency") >= b.settings.min_orders).alias("n_eligible"),
        F.count_if(F.col("frequency") < b.settings.min_orders).alias("n_excluded"),
        F.sum("frequency").alias("n_pairs"),
    )
    n_orders = lines.select("order_id").where(F.col("order_id").isNotNull()).distinct().agg(F.count(F.lit(1))).scalar()
    return counts.select(
        F.col("n_pairs").cast("bigint").alias("n_pairs"), n_orders.alias("n_orders"),
        *[F.col(c).cast("bigint").alias(c) for c in ["n_sellers", "n_delivery_imputed", "n_review_imputed", "n_eligible", "n_excluded"]],
    )


# ---- health ---------------------------------------------------------------

def health_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return SellerBase(spark, base_dir).bounds_table


def health_components(spark: SparkSession, base_dir: str) -> DataFrame:
    b = SellerBase(spark, base_dir)
    return he.health_components(b.features, b.bounds)


def health_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return SellerBase(spark, base_dir).scored.select("seller_id", "health_score")


def health_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return SellerBase(spark, base_dir).scored.select("seller_id", "health_score", "health_tier")


def seller_health_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every seller ranked by health (nulls last, then seller id), with its tier."""
    s = SellerBase(spark, base_dir).scored.select("seller_id", "frequency", "total_revenue", "health_score", "health_tier")
    ranked = with_global_position(s, [F.col("health_score").desc_nulls_last(), F.col("seller_id")], "_pos")
    return ranked.select((F.col("_pos") + 1).alias("rank"), "seller_id", "frequency", "total_revenue", "health_score", "health_tier")


# ---- clustering ------------------------------------------------------------

def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return SellerBase(spark, base_dir).z


def kmeans_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return SellerBase(spark, base_dir).labels


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators.silhouette import silhouette_values

    b = SellerBase(spark, base_dir)
    pts = b.z.join(b.labels.select("seller_id", "cluster"), "seller_id").transform(materialize)
    vals = silhouette_values(pts, b.zcols, ["cluster"], b.segmentation.n).transform(materialize)
    mean = vals.agg(F.avg("sil_cluster")).scalar()
    return vals.select("seller_id", F.col("cluster").cast("int").alias("cluster"), F.col("sil_cluster").alias("s"), mean.alias("mean_silhouette"))


def _sweep(b: SellerBase, seg: Segmentation | None = None) -> DataFrame:
    """One row per candidate k, from ``seg`` if it holds their fits already."""
    from selleratlas.operators import clustering as cl
    from selleratlas.operators import kmeans as km
    from selleratlas.operators.silhouette import silhouette_values

    s = b.settings
    b.written_once("features")
    seg = seg or cl.fit_segmentation(b.z, [(k, s.seed) for k in s.k_candidates], s)
    pts = seg.prepared.select("seller_id", *b.zcols)
    for k in s.k_candidates:
        pts = pts.withColumn(f"l_{k}", km.assign_column(b.zcols, seg.fits[(k, s.seed)].centers)["cluster"])
    pts = pts.transform(materialize)
    vals = silhouette_values(pts, b.zcols, [f"l_{k}" for k in s.k_candidates], seg.n)
    agg = vals.agg(*[F.avg(f"sil_l_{k}").alias(f"k{k}") for k in s.k_candidates]).first()
    rows = [(int(k), float(seg.fits[(k, s.seed)].inertia), agg[f"k{k}"]) for k in s.k_candidates]
    return spark_rows(b.spark, rows, "k int, inertia double, silhouette double")


def spark_rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A DataFrame of model-sized results computed by the jobs above."""
    return spark.createDataFrame(rows, schema)


def k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sweep(SellerBase(spark, base_dir))


def k_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    b = SellerBase(spark, base_dir)
    sweep = _sweep(b)
    best = sweep.agg(F.max_by(F.struct("k", "silhouette"), F.struct(F.col("silhouette"), -F.col("k"))).alias("b"))
    chosen = sweep.where(F.col("k") == b.settings.n_clusters).select("silhouette").scalar()
    return best.select(
        F.col("b.k").cast("int").alias("best_k"), F.col("b.silhouette").alias("best_silhouette"),
        F.lit(b.settings.n_clusters).cast("int").alias("chosen_k"), chosen.alias("chosen_silhouette"),
    )


def seed_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import clustering as cl

    b = SellerBase(spark, base_dir)
    s = b.settings
    seg = cl.fit_segmentation(b.z, [(s.n_clusters, sd) for sd in s.stability_seeds], s)
    return cl.seed_stability(seg, s.n_clusters, list(s.stability_seeds))


def pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return SellerBase(spark, base_dir).projection


def pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import clustering as cl

    return cl.pca_variance(SellerBase(spark, base_dir).pca, spark)


def k_distance_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import density as de

    b = SellerBase(spark, base_dir)
    return de.k_distance(b.z, b.zcols, b.settings.dbscan_min_samples).select("position", "distance")


def knee_eps(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import density as de

    b = SellerBase(spark, base_dir)
    return de.knee(de.k_distance(b.z, b.zcols, b.settings.dbscan_min_samples).transform(materialize))


def dbscan_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import density as de

    b = SellerBase(spark, base_dir)
    res = de.density_analysis(b.z, b.zcols, b.settings, [1.0])
    return res.labels_at(1.0)


def dbscan_grid_pruning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour distance, knee radius and density cluster of every eligible seller, without comparing far-apart ones."""
    from selleratlas.operators import density as de

    b = SellerBase(spark, base_dir)
    return de.density_check(b.z, b.zcols, b.settings.dbscan_min_samples)


def dbscan_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import density as de

    b = SellerBase(spark, base_dir)
    res = de.density_analysis(b.z, b.zcols, b.settings, [1.0])
    return de.density_summary(res, b.zcols).drop("eps_multiplier")


def dbscan_eps_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import density as de

    b = SellerBase(spark, base_dir)
    res = de.density_analysis(b.z, b.zcols, b.settings)
    return de.density_summary(res, b.zcols)


def robust_scaled_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """K-Means on median/IQR-scaled features, with its agreement (ARI) against the z-score segments."""
    from selleratlas.operators import clustering as cl
    from selleratlas.operators import kmeans as km

    b = SellerBase(spark, base_dir)
    s = b.settings
    scaler = cl.fit_robust_scaler(b.eligible, s.cluster_features)
    rz = scaler.transform(b.eligible).transform(materialize)
    seg = cl.fit_segmentation(rz, [(s.n_clusters, s.seed)], s)
    lab = cl.kmeans_labels(seg, s.n_clusters, s.seed).transform(materialize)
    both = lab.select("seller_id", F.col("cluster").alias("robust")).join(b.labels.select("seller_id", F.col("cluster").alias("zscore")), "seller_id")
    ari = km.adjusted_rand(both, "robust", "zscore").select("ari").scalar()
    return lab.select("seller_id", "cluster", "sq_dist", ari.alias("ari"))


def sampled_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators.silhouette import sampled_silhouette as sampled

    b = SellerBase(spark, base_dir)
    pts = b.z.join(b.labels.select("seller_id", "cluster"), "seller_id").transform(materialize)
    out, _, _ = sampled(pts, b.zcols, "cluster", b.settings.sample_silhouette_size)
    return out.select("seller_id", F.col("cluster").cast("int").alias("cluster"), "sampled", "estimate")


# ---- statistics --------------------------------------------------------------

def price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import stats as st

    return st.histogram(_t(spark, base_dir).lines, "price", 80)


def log_price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import stats as st

    lines = _t(spark, base_dir).lines.select(F.log1p(F.col("price").cast("double")).alias("log_price"))
    return st.histogram(lines, "log_price", 80)


def cancel_rate_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import stats as st

    t = _t(spark, base_dir)
    rates = fe.seller_cancel_rate(t.lines, t.orders).where(F.col("n_pairs") >= 5)
    return st.histogram(rates, "cancel_rate", 40)


def price_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import stats as st

    d = st.describe(_t(spark, base_dir).lines, ["price"], [0.5, 0.9, 0.99])
    return d.select("n", "mean", "std", "min", "p50", "p90", "p99", "max")


def feature_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import stats as st

    b = SellerBase(spark, base_dir)
    return st.describe(b.eligible, list(b.settings.raw_features), [0.25, 0.5, 0.75])


def cancel_incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import stats as st

    t = _t(spark, base_dir)
    rates = fe.seller_cancel_rate(t.lines, t.orders).where(F.col("n_pairs") >= 5)
    return st.cancel_incidence(rates)


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import stats as st

    b = SellerBase(spark, base_dir)
    return st.correlation_matrix(b.eligible, list(b.settings.candidate_features))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import stats as st

    return st.approx_quantiles(_t(spark, base_dir).lines, "price", [0.01, 0.25, 0.5, 0.75, 0.9, 0.99])


def approx_seller_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import stats as st

    return st.approx_distinct_per_key(_t(spark, base_dir).lines, "seller_id", "order_id")


# ---- segments ----------------------------------------------------------------

def cluster_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return SellerBase(spark, base_dir).profiles


def segment_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return SellerBase(spark, base_dir).names


def segment_impacts(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import segments as sg

    b = SellerBase(spark, base_dir)
    return sg.segment_impacts(b.profiles, b.names)


def low_data_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import segments as sg

    b = SellerBase(spark, base_dir)
    return sg.low_data_profile(b.scored.where(F.col("frequency") < b.settings.min_orders), b.features)


def segment_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _written(SellerBase(spark, base_dir).report, "segment_report", out_dir, "json")


# ---- serving -----------------------------------------------------------------

def _segmented(spark: SparkSession, base_dir: str, density: bool = False) -> SellerBase:
    """The sellers of a published build if ``base_dir`` is one, else of the raw tables there."""
    from selleratlas.sources.artifacts import ArtifactStore

    store = ArtifactStore(spark, base_dir)
    if store.is_published() and store.holds("sellers_segmented"):
        return PublishedSellers(store)
    return SellerBase(spark, base_dir, with_density=density)


def overview_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.overview_kpis(_segmented(spark, base_dir))


def segment_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.segment_shares(_segmented(spark, base_dir))


def segment_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.segment_projection(_segmented(spark, base_dir))


def segment_vs_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.segment_vs_market(_segmented(spark, base_dir))


def segment_health_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.segment_health_spread(_segmented(spark, base_dir))


def low_health_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.low_health_tail(_segmented(spark, base_dir))


def segment_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.segment_list(_segmented(spark, base_dir))


def seller_search(spark: SparkSession, base_dir: str, text: str = views.SEARCH, segment: str | None = None) -> DataFrame:
    return views.seller_search(_segmented(spark, base_dir), text, segment)


def top_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.top_sellers(_segmented(spark, base_dir))


def seller_card(spark: SparkSession, base_dir: str, seller: str | None = None) -> DataFrame:
    return views.seller_card(_segmented(spark, base_dir), seller)


def seller_vs_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.seller_vs_segment(_segmented(spark, base_dir))


def seller_lookup(spark: SparkSession, base_dir: str, text: str = views.SEARCH, segment: str | None = None) -> DataFrame:
    """The lookup flow: search, then the top matches by health, each with its card against its segment."""
    return views.seller_lookup(_segmented(spark, base_dir), text, segment)


def dbscan_outlier_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.operators import serving as sv

    return sv.outlier_queue(_segmented(spark, base_dir, density=True).segmented)


# ---- build, artifacts and incremental maintenance ----------------------------

def _store(spark: SparkSession, purpose: str, out_dir: str | None):
    from selleratlas.session import shared_work_dir
    from selleratlas.sources.artifacts import ArtifactStore

    return ArtifactStore(spark, out_dir or shared_work_dir(spark, purpose))


def segmentation_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the offline build, publish its six artifacts and return the segmented sellers."""
    from selleratlas.plans import build as bd

    store = _store(spark, "build", out_dir)
    bd.run_build(spark, base_dir, store)
    return store.read("sellers_segmented", bd.SEGMENTED_SCHEMA).select(*bd.SEGMENTED_COLUMNS)


def raw_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    from selleratlas.plans import build as bd

    return bd.ingest(spark, base_dir, _store(spark, "ingest", out_dir))


def serve_published_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build once, then write every dashboard view from the published artifacts alone."""
    from selleratlas.plans import build as bd

    store = _store(spark, "build", out_dir)
    run = bd.run_build(spark, base_dir, store)
    return views.write_views(store, run)


def artifact_readback(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    from selleratlas.plans import build as bd

    store = _store(spark, "build", out_dir)
    bd.run_build(spark, base_dir, store)
    return bd.readback(store)


def build_rerun_after_stop(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stop a build midway, rerun it, and count the artifacts readers now see."""
    from selleratlas.plans import build as bd

    store = _store(spark, "build", out_dir)
    try:
        bd.run_build(spark, base_dir, store, stop_after=3)
    except bd.BuildStopped:
        pass
    bd.run_build(spark, base_dir, store)
    return bd.artifact_counts(store)


def model_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    from selleratlas.plans import build as bd

    return bd.model_diagnostics(SellerBase(spark, base_dir))


def seller_features_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Base volume table from orders before the cut, then the later batch merged in twice."""
    from selleratlas.plans import incremental as inc

    t = _t(spark, base_dir)
    table = inc.SellerVolumeTable(_store(spark, "volume", out_dir))
    base, batch = inc.split_at_lag(t.lines, t.orders, 30)
    table.create(base, "base")
    table.upsert(batch, "batch-after-cut")
    table.upsert(batch, "batch-after-cut")
    return table.read()


def segment_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellers moving between segments from the snapshot 180 days back to now."""
    now = _segmented(spark, base_dir)
    then = now.snapshot(now.settings.snapshot_lag_days)
    before = then.segmented.select("seller_id", F.col("segment_key").alias("from_segment"))
    after = now.segmented.select("seller_id", F.col("segment_key").alias("to_segment"))
    moved = after.join(before, "seller_id", "left").select(F.coalesce("from_segment", F.lit("absent")).alias("from_segment"), "to_segment")
    return moved.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).cast("bigint").alias("n_sellers"))


def score_new_sellers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit scaler and segments on the snapshot 180 days back, save them, score today's eligible sellers."""
    from selleratlas.plans import incremental as inc

    now = SellerBase(spark, base_dir)
    then = now.snapshot(now.settings.snapshot_lag_days)
    store = _store(spark, "model", out_dir)
    inc.save_model(store, then)
    model = inc.load_model(store)
    return inc.score_with_model(now.eligible, model)
