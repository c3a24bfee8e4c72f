"""The offline build: raw tables in, published artifacts out.

Artifacts: the data-quality report, seller-order pairs, seller features, the
segmented seller table, the segment report and the model diagnostics. They
are written under one run and published together (see
``selleratlas.sources.artifacts``), so a rerun after a stop replaces all of
them and readers never see a half-written build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from selleratlas.operators import quality as qa
from selleratlas.plans.context import SellerBase
from selleratlas.sources.artifacts import ArtifactStore
from selleratlas.sources.tables import SCHEMAS, TABLE_NAMES, PublishedTables, Tables, load_tables
from selleratlas.session import materialize

ARTIFACTS = ["quality_report", "seller_order_pairs", "seller_features", "sellers_segmented", "segment_report", "model_diagnostics"]
JSON_ARTIFACTS = {"quality_report", "segment_report", "model_diagnostics"}

SEGMENTED_COLUMNS = [
    "seller_id", "frequency", "total_revenue", "recency_days", "avg_delay_days", "neg_review_rate", "cancel_rate",
    "seller_state", "log_revenue", "cluster", "pc1", "pc2", "dbscan_label", "dbscan_is_noise", "health_score",
    "health_tier", "segment_key", "segment_name",
]


class BuildStopped(RuntimeError):
    """Raised when a build is told to stop after a number of artifacts."""


def model_diagnostics(b: SellerBase) -> DataFrame:
    """One nested record of parameters, population counts and every model diagnostic."""
    from selleratlas.operators import clustering as cl
    from selleratlas.operators import density as de
    from selleratlas.operators import features as fe
    from selleratlas.operators import stats as st
    from selleratlas.plans import jobs

    s = b.settings
    b.written_once("features")
    seg = b.checked_segmentation
    sweep = jobs._sweep(b, seg).transform(materialize)
    stab = cl.seed_stability(seg, s.n_clusters, list(s.stability_seeds)).transform(materialize)
    dens = b.density
    summary = de.density_summary(dens, b.zcols).transform(materialize)
    sens = fe.threshold_sensitivity(fe.seller_volume(b.lines), s).transform(materialize)
    corr = st.correlation_matrix(b.eligible, list(s.candidate_features)).transform(materialize)
    multi = qa.multi_seller_stats(b.lines).transform(materialize)
    pca = b.pca
    counts = b.features.agg(
        F.count(F.lit(1)).alias("n_sellers_total"),
        F.count_if(F.col("frequency") >= s.min_orders).alias("n_sellers_eligible"),
        F.count_if(F.col("frequency") < s.min_orders).alias("n_sellers_excluded"),
    )

    def lst(df: DataFrame, order: str):
        return df.agg(F.sort_array(F.collect_list(F.struct(F.col(order), *[c for c in df.columns if c != order])))).scalar()

    knee_row = summary.where(F.col("eps_multiplier") == 1.0).drop("eps_multiplier")
    weights = F.create_map(*[x for k, v in s.health_weights.items() for x in (F.lit(k), F.lit(float(v)))])
    ratios = F.array(*[F.lit(r).cast("double") for r in pca.ratios])
    return counts.select(
        fe.as_of_column(b.orders).cast("date").cast("string").alias("reference_date"),
        F.lit(s.min_orders).alias("min_orders_threshold"), F.lit(s.n_clusters).alias("n_clusters"), F.lit(s.seed).alias("seed"),
        F.array(*[F.lit(c) for c in s.cluster_features]).alias("cluster_features"),
        F.array(*[F.lit(c) for c in s.candidate_features]).alias("candidate_features"),
        "n_sellers_total", "n_sellers_eligible", "n_sellers_excluded",
        multi.select(F.struct(*multi.columns)).scalar().alias("multi_seller_order_stats"),
        lst(sens, "threshold").alias("threshold_sensitivity"),
        corr.agg(F.collect_list(F.struct("a", "b", "r"))).scalar().alias("correlation_matrix"),
        lst(sweep, "k").alias("elbow_silhouette"),
        sweep.where(F.col("k") == s.n_clusters).select("silhouette").scalar().alias("chosen_k_silhouette"),
        lst(stab.select("seed_a", "seed_b", "ari"), "seed_a").alias("stability_ari"),
        stab.agg(F.avg("ari")).scalar().alias("stability_ari_mean"),
        knee_row.select(F.struct(*knee_row.columns)).scalar().alias("dbscan"),
        lst(summary, "eps_multiplier").alias("dbscan_eps_sweep"),
        F.lit(float(dens.knee_eps)).alias("dbscan_knee_eps"),
        F.lit(int(dens.n)).cast("bigint").alias("dbscan_k_distance_points"),
        ratios.alias("pca_explained_variance_ratio"),
        F.aggregate(ratios, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))).alias("pca_explained_variance_sum"),
        weights.alias("health_score_weights"),
        b.bounds_table.agg(F.sort_array(F.collect_list(F.struct("feature", "lo", "hi")))).scalar().alias("health_score_bounds"),
    )


def _segmented(b: SellerBase) -> DataFrame:
    """The segmented sellers, from the fits that the diagnostics use too."""
    b.segmentation = b.checked_segmentation
    return b.segmented


def run_build(spark: SparkSession, base_dir: str | None, store: ArtifactStore, stop_after: int | None = None, tables: Tables | None = None) -> str:
    """Build every artifact under a fresh run and publish it; returns the run id.

    Reads ``tables`` if given, else those in ``base_dir``.
    ``stop_after`` stops the build (raising ``BuildStopped``) after that many
    artifacts, leaving an unpublished run, as an operator would after a crash.
    """
    b = SellerBase(spark, base_dir, tables=tables)
    run = store.new_run()
    steps = [
        ("quality_report", lambda: qa.integrity_report(b.orders, b.lines, b.reviews)),
        ("seller_order_pairs", lambda: b.written_once("pairs")),
        ("seller_features", lambda: b.written_once("features")),
        ("sellers_segmented", lambda: _segmented(b)),
        ("segment_report", lambda: b.report),
        ("model_diagnostics", lambda: model_diagnostics(b)),
    ]
    for i, (name, make) in enumerate(steps):
        if stop_after is not None and i >= stop_after:
            raise BuildStopped(f"build stopped after {i} artifacts")
        store.write(run, name, make(), "json" if name in JSON_ARTIFACTS else "parquet")
    store.commit(run)
    return run


def artifact_counts(store: ArtifactStore, run_id: str | None = None) -> DataFrame:
    """``(artifact, n_rows)`` for every artifact of the latest published run."""
    out = None
    for name in ARTIFACTS:
        df = store.read(name, run_id=run_id)
        one = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("artifact"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


# Declared schemas for reading the published artifacts back.
QUALITY_REPORT_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in [
    "n_orders", "n_order_items", "orphan_items", "orders_without_items", "duplicate_reviews_per_order",
    "orders_with_review", "delivered_orders_missing_delivered_date",
]])
SEGMENT_REPORT_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ["segment_key", "name", "action_tag"]]
    + [T.StructField("n_sellers", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in [
        "seller_share_pct", "revenue_share_pct", "median_revenue", "median_frequency", "median_recency_days",
        "median_avg_delay_days", "median_neg_review_rate", "median_cancel_rate", "median_health",
    ]]
)
SEGMENTED_SCHEMA = T.StructType([
    T.StructField("seller_id", T.StringType()), T.StructField("frequency", T.LongType()), T.StructField("total_revenue", T.DoubleType()),
    T.StructField("last_order_date", T.TimestampNTZType()), T.StructField("cancel_rate", T.DoubleType()),
    T.StructField("neg_review_rate", T.DoubleType()), T.StructField("avg_delivery_days", T.DoubleType()),
    T.StructField("avg_delay_days", T.DoubleType()), T.StructField("n_delivered_orders", T.LongType()),
    T.StructField("avg_ticket", T.DoubleType()), T.StructField("recency_days", T.LongType()),
    T.StructField("delivery_data_imputed", T.BooleanType()), T.StructField("review_data_imputed", T.BooleanType()),
    T.StructField("seller_state", T.StringType()), T.StructField("seller_city", T.StringType()),
    T.StructField("log_revenue", T.DoubleType()), T.StructField("log_frequency", T.DoubleType()),
    T.StructField("health_score", T.DoubleType()), T.StructField("health_tier", T.StringType()),
    T.StructField("cluster", T.IntegerType()), T.StructField("pc1", T.DoubleType()), T.StructField("pc2", T.DoubleType()),
    T.StructField("dbscan_label", T.IntegerType()), T.StructField("dbscan_is_noise", T.BooleanType()),
    T.StructField("segment_key", T.StringType()), T.StructField("segment_name", T.StringType()),
])


def readback(store: ArtifactStore) -> DataFrame:
    """Rows read with declared schemas and columns as stored: ``(artifact, n_rows, n_columns)``."""
    parts = []
    for name, schema in [("sellers_segmented", SEGMENTED_SCHEMA), ("segment_report", SEGMENT_REPORT_SCHEMA), ("quality_report", QUALITY_REPORT_SCHEMA)]:
        df = store.read(name, schema)
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
            F.lit(name).alias("artifact"), "n_rows", F.lit(len(store.read(name).columns)).cast("int").alias("n_columns")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest(spark: SparkSession, base_dir: str, store: ArtifactStore, fmt: str = "parquet") -> DataFrame:
    """Read the nine raw tables with declared types and publish them as typed Parquet tables."""
    t = load_tables(spark, base_dir, fmt)
    run = store.new_run()
    for name in TABLE_NAMES:
        store.write(run, f"raw_{name}", t[name])
    store.commit(run)
    parts = []
    for name in TABLE_NAMES:
        df = store.read(f"raw_{name}", SCHEMAS[name], run)
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_from_csv(spark: SparkSession, csv_dir: str, store: ArtifactStore) -> DataFrame:
    """From nine CSV files to the segmented sellers: publish typed tables, then build from those alone."""
    ingest(spark, csv_dir, store, "csv")
    run = run_build(spark, None, store, tables=PublishedTables(store))
    return store.read("sellers_segmented", SEGMENTED_SCHEMA, run)
