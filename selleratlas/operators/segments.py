"""From clusters to named business segments: profiles, names, impacts, report.

Cluster ids carry no meaning, so clusters are named by where their profiles
rank against each other. Profiles are one row per cluster (model-sized), so
naming runs on the driver over the five collected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from selleratlas.functions.columns import round_half_up, safe_ratio
from selleratlas.functions.quantiles import median_columns
from selleratlas.session import materialize

# Segment dimension: key, display name, action tag.
SEGMENTS = [
    ("premium", "Premium & Consistent", "RETAIN"),
    ("underperforming", "Underperforming - Quality Risk", "DEVELOP"),
    ("declining", "Declining", "REACTIVATE"),
    ("emerging", "Emerging", "GROW"),
    ("atrisk", "At Risk / Low Engagement", "DEPRIORITIZE"),
    ("new_low_data", "New / Low Data", "MONITOR"),
]
LOW_DATA_KEY = "new_low_data"
LOW_DATA_NAME = "New / Low Data"

PROFILE_MEDIANS = [
    ("total_revenue", "median_revenue"),
    ("frequency", "median_frequency"),
    ("recency_days", "median_recency_days"),
    ("avg_delay_days", "median_avg_delay_days"),
    ("neg_review_rate", "median_neg_review_rate"),
    ("cancel_rate", "median_cancel_rate"),
    ("health_score", "median_health"),
]


def segment_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SEGMENTS, "segment_key string, segment_name string, action_tag string")


def _totals(all_sellers: DataFrame) -> DataFrame:
    return all_sellers.agg(F.count(F.lit(1)).alias("all_n"), F.sum(F.col("total_revenue").cast("double")).alias("all_rev"))


def group_profile(scored: DataFrame, group_col: str, all_sellers: DataFrame) -> DataFrame:
    """Size, shares of the whole base and exact medians per group."""
    sizes = scored.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_sellers"),
        F.sum(F.col("total_revenue").cast("double")).alias("_rev"),
        F.avg("health_score").alias("mean_health"),
    )
    meds = median_columns(scored, [c for c, _ in PROFILE_MEDIANS], [group_col], prefix="_m_")
    meds = meds.select(group_col, *[F.col(f"_m_{c}").alias(name) for c, name in PROFILE_MEDIANS])
    t = _totals(all_sellers)
    return sizes.join(meds, group_col, "left").select(
        group_col,
        F.col("n_sellers").cast("bigint").alias("n_sellers"),
        (F.lit(100.0) * safe_ratio(F.col("n_sellers"), t.select("all_n").scalar())).alias("seller_share_pct"),
        (F.lit(100.0) * safe_ratio(F.col("_rev"), t.select("all_rev").scalar())).alias("revenue_share_pct"),
        *[F.col(name) for _, name in PROFILE_MEDIANS],
        "mean_health",
    )


def cluster_profiles(clustered: DataFrame, all_sellers: DataFrame) -> DataFrame:
    """One row per cluster, ranked 1.. by median health (ties to the lower cluster id)."""
    return rank_profiles(group_profile(clustered, "cluster", all_sellers).transform(materialize))


def rank_profiles(prof: DataFrame) -> DataFrame:
    """Add ``rank`` (1 = highest median health) to per-cluster profiles."""
    # One row per cluster: a global window over k rows.
    w = Window.orderBy(F.col("median_health").desc_nulls_last(), F.col("cluster"))
    return prof.withColumn("rank", F.row_number().over(w).cast("int")).select(
        F.col("cluster").cast("int").alias("cluster"), "rank", *[c for c in prof.columns if c != "cluster"]
    )


def name_segments(profiles: DataFrame, k_expected: int = 5) -> DataFrame:
    """Name the clusters by elimination on median health and recency; needs exactly five."""
    rows = [r.asDict() for r in profiles.select("cluster", "median_health", "median_recency_days").collect()]
    if len(rows) != k_expected or k_expected != 5:
        raise ValueError(f"segment naming needs exactly five clusters, got {len(rows)}")

    def key_hi(field):
        return lambda r: (-(r[field] if r[field] is not None else float("-inf")), r["cluster"])

    def key_lo(field):
        return lambda r: ((r[field] if r[field] is not None else float("inf")), r["cluster"])

    remaining = sorted(rows, key=lambda r: r["cluster"])
    names = {}
    premium = min(remaining, key=key_hi("median_health"))
    remaining.remove(premium)
    names[premium["cluster"]] = "premium"
    declining = min(remaining, key=key_hi("median_recency_days"))
    remaining.remove(declining)
    names[declining["cluster"]] = "declining"
    atrisk = min(remaining, key=key_lo("median_health"))
    remaining.remove(atrisk)
    names[atrisk["cluster"]] = "atrisk"
    emerging = min(remaining, key=key_hi("median_health"))
    remaining.remove(emerging)
    names[emerging["cluster"]] = "emerging"
    names[remaining[0]["cluster"]] = "underperforming"
    spark = profiles.sparkSession
    return spark.createDataFrame(sorted(names.items()), "cluster int, segment_key string")


def segment_impacts(profiles: DataFrame, names: DataFrame) -> DataFrame:
    """The number behind each segment's recommendation.

    premium: revenue share / seller share; underperforming: its median
    negative-review rate against the median over all five clusters (itself
    included); declining: size x median revenue; emerging: median health;
    atrisk: revenue share against seller share.
    """
    p = profiles.join(names, "cluster")
    # A median over the k cluster rows: bounded by the number of clusters.
    pop_neg = profiles.agg(F.median("median_neg_review_rate")).scalar()
    key = F.col("segment_key")
    metric = (
        F.when(key == "premium", safe_ratio(F.col("revenue_share_pct"), F.col("seller_share_pct")))
        .when(key == "underperforming", F.col("median_neg_review_rate"))
        .when(key == "declining", F.col("n_sellers") * F.col("median_revenue"))
        .when(key == "emerging", F.col("median_health"))
        .when(key == "atrisk", F.col("revenue_share_pct"))
    )
    baseline = F.when(key == "underperforming", pop_neg).when(key == "atrisk", F.col("seller_share_pct"))
    return p.select("segment_key", "n_sellers", "seller_share_pct", metric.cast("double").alias("metric"), baseline.cast("double").alias("baseline"))


def low_data_profile(excluded_scored: DataFrame, all_sellers: DataFrame) -> DataFrame:
    """One row for the low-data bucket, zeros when it is empty, rounded for the report."""
    prof = group_profile(excluded_scored.withColumn("_g", F.lit(-1)), "_g", all_sellers).transform(materialize)
    return low_data_row(prof, all_sellers)


def low_data_row(prof: DataFrame, all_sellers: DataFrame) -> DataFrame:
    """The low-data report row from its (at most one-row) profile, zeros when there is none."""
    cols = ["n_sellers", "seller_share_pct", "revenue_share_pct"] + [n for _, n in PROFILE_MEDIANS]
    row = all_sellers.agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.coalesce(prof.select(F.col(c).cast("double")).scalar(), F.lit(0.0)).alias(c) for c in cols]
    )
    return _round_report(row)


def _round_report(df: DataFrame) -> DataFrame:
    places = {
        "seller_share_pct": 2, "revenue_share_pct": 2, "median_revenue": 2, "median_frequency": 2,
        "median_recency_days": 1, "median_avg_delay_days": 2, "median_neg_review_rate": 4,
        "median_cancel_rate": 4, "median_health": 1,
    }
    out = []
    for c in df.columns:
        if c in places:
            out.append(round_half_up(F.col(c).cast("double"), places[c]).alias(c))
        elif c == "n_sellers":
            out.append(F.col(c).cast("bigint").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


REPORT_COLUMNS = [
    "cluster", "segment_key", "name", "action_tag", "n_sellers",
    "seller_share_pct", "revenue_share_pct", "median_revenue", "median_frequency", "median_recency_days",
    "median_avg_delay_days", "median_neg_review_rate", "median_cancel_rate", "median_health",
]


def segment_report(profiles: DataFrame, names: DataFrame, low_data: DataFrame) -> DataFrame:
    """Six rows: named clusters by median health (healthiest first), then the low-data bucket."""
    spark = profiles.sparkSession
    dim = segment_dimension(spark)
    clustered = (
        profiles.join(names, "cluster").join(dim, "segment_key")
        .select(
            F.col("cluster").cast("int").alias("cluster"), "segment_key", F.col("segment_name").alias("name"), "action_tag",
            *REPORT_COLUMNS[4:], F.col("rank").alias("_order"),
        )
    )
    clustered = _round_report(clustered)
    low = low_data.select(
        F.lit(-1).alias("cluster"), F.lit(LOW_DATA_KEY).alias("segment_key"), F.lit(LOW_DATA_NAME).alias("name"),
        F.lit("MONITOR").alias("action_tag"),
        *REPORT_COLUMNS[4:], F.lit(1_000_000).alias("_order"),
    )
    return clustered.unionByName(low).orderBy("_order").drop("_order").select(*REPORT_COLUMNS)
