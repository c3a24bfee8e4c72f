"""Serving queries over the segmented seller table.

These answer the questions of the seller dashboard (headline KPIs, segment
shares and spreads, search, top sellers, seller cards and comparisons) as
DataFrame operators, so they run on the full table where it lives.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from selleratlas.functions.columns import clip, minmax_unit, safe_ratio
from selleratlas.functions.quantiles import exact_quantiles, median_columns
from selleratlas.functions.positions import with_global_position
from selleratlas.session import materialize

AXES = ["revenue", "frequency", "recency", "delay", "reviews", "cancels"]


def overview_kpis(sellers: DataFrame, active_days: int = 90) -> DataFrame:
    w = F.greatest(F.col("total_revenue").cast("double"), F.lit(1.0))
    scored = F.col("health_score").isNotNull()
    agg = sellers.agg(
        F.count(F.lit(1)).alias("n_sellers"),
        F.count_if(F.col("recency_days") <= active_days).alias("n_active"),
        F.sum(F.col("total_revenue").cast("double")).alias("total_revenue"),
        F.sum(F.when(scored, w * F.col("health_score"))).alias("_wh"),
        F.sum(F.when(scored, w)).alias("_w"),
        F.avg("neg_review_rate").alias("mean_neg_review_rate"),
    )
    return agg.select(
        F.col("n_sellers").cast("bigint"), F.col("n_active").cast("bigint"),
        (F.lit(100.0) * safe_ratio(F.col("n_active"), F.col("n_sellers"))).alias("active_pct"),
        "total_revenue", safe_ratio(F.col("_wh"), F.col("_w")).alias("weighted_health"), "mean_neg_review_rate",
    )


def segment_shares(sellers: DataFrame) -> DataFrame:
    totals = sellers.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("total_revenue").cast("double")).alias("r"))
    per = sellers.groupBy("segment_key", "segment_name").agg(
        F.count(F.lit(1)).alias("n_sellers"), F.sum(F.col("total_revenue").cast("double")).alias("_rev")
    )
    out = per.select(
        "segment_key", "segment_name", F.col("n_sellers").cast("bigint"),
        (F.lit(100.0) * safe_ratio(F.col("n_sellers"), totals.select("n").scalar())).alias("seller_share_pct"),
        (F.lit(100.0) * safe_ratio(F.col("_rev"), totals.select("r").scalar())).alias("revenue_share_pct"),
    )
    # At most one row per segment (six), so a global window is cheap.
    w = Window.orderBy(F.col("revenue_share_pct").desc_nulls_last(), F.col("segment_key"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def segment_projection(sellers: DataFrame) -> DataFrame:
    return sellers.where(F.col("cluster") != -1).select("segment_key", "seller_id", "pc1", "pc2")


def _axes_from(values: dict[str, Column], bounds: dict) -> dict[str, Column]:
    def m(x, key):
        lo, hi = bounds[key]
        return minmax_unit(x.cast("double"), F.lit(lo).cast("double"), F.lit(hi).cast("double"))

    return {
        "revenue": m(values["log_revenue"], "log_revenue"),
        "frequency": m(values["log_frequency"], "log_frequency"),
        "recency": clip(F.lit(1.0) - m(values["recency_days"], "recency_days"), 0.0, 1.0),
        "delay": clip(F.lit(1.0) - m(values["avg_delay_days"], "avg_delay_days"), 0.0, 1.0),
        "reviews": clip(F.lit(1.0) - values["neg_review_rate"].cast("double"), 0.0, 1.0),
        "cancels": clip(F.lit(1.0) - values["cancel_rate"].cast("double"), 0.0, 1.0),
    }


def _long_axes(df: DataFrame, keys: list[str], value_axes: dict[str, Column], other: dict[str, Column] | None, name: str, other_name: str):
    items = []
    for a in AXES:
        fields = [F.lit(a).alias("axis"), value_axes[a].alias(name)]
        if other is not None:
            fields.append(other[a].alias(other_name))
        items.append(F.struct(*fields))
    return df.select(*keys, F.explode(F.array(*items)).alias("_x")).select(*keys, "_x.*")


MARKET = "__all_eligible__"


def segment_vs_market(sellers: DataFrame, bounds: dict) -> DataFrame:
    """Axes from each clustered segment's medians beside those of all eligible sellers (median of logs)."""
    cols = ["log_revenue", "log_frequency", "recency_days", "avg_delay_days", "neg_review_rate", "cancel_rate"]
    el = sellers.where(F.col("cluster") != -1)
    both = el.select(F.col("segment_key").alias("g"), *cols).unionByName(el.select(F.lit(MARKET).alias("g"), *cols))
    med = median_columns(both, cols, ["g"], prefix="").transform(materialize)
    seg = med.where(F.col("g") != MARKET)
    mk = med.where(F.col("g") == MARKET)
    market_axes = _axes_from({c: mk.select(F.col(c)).scalar() for c in cols}, bounds)
    value_axes = _axes_from({c: F.col(c) for c in cols}, bounds)
    out = _long_axes(seg.withColumnRenamed("g", "segment_key"), ["segment_key"], value_axes, market_axes, "value", "market")
    return out.select("segment_key", "axis", "value", "market")


def segment_health_spread(sellers: DataFrame) -> DataFrame:
    s = sellers.where(F.col("health_score").isNotNull())
    q = exact_quantiles(s, ["health_score"], [0.25, 0.5, 0.75], ["segment_key"])
    stats = q.groupBy("segment_key").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    # One row per segment (six): broadcasting it is bounded by the segment dimension.
    j = s.join(F.broadcast(stats), "segment_key")
    h = F.col("health_score")
    agg = j.groupBy("segment_key", "q1", "median", "q3").agg(
        F.avg(h).alias("mean"),
        F.min(F.when(h >= F.col("_lo"), h)).alias("whisker_lo"),
        F.max(F.when(h <= F.col("_hi"), h)).alias("whisker_hi"),
    )
    out = j.join(F.broadcast(agg.select("segment_key", "whisker_lo", "whisker_hi")), "segment_key").groupBy("segment_key").agg(
        F.count_if((h < F.col("whisker_lo")) | (h > F.col("whisker_hi"))).alias("n_outliers")
    )
    return agg.join(out, "segment_key").select(
        "segment_key", "q1", "median", "q3", "mean", "whisker_lo", "whisker_hi", F.col("n_outliers").cast("bigint")
    )


def low_health_tail(sellers: DataFrame, cutoff: float = 40.0) -> DataFrame:
    agg = sellers.groupBy("segment_key").agg(
        F.count(F.lit(1)).alias("n_sellers"), F.count_if(F.col("health_score") < cutoff).alias("n_below")
    )
    return agg.select(
        "segment_key", F.col("n_sellers").cast("bigint"), F.col("n_below").cast("bigint"),
        (F.lit(100.0) * F.col("n_below") / F.greatest(F.col("n_sellers"), F.lit(1))).cast("double").alias("pct_below"),
    )


def segment_list(sellers: DataFrame) -> DataFrame:
    names = sellers.select("segment_name").where(F.col("segment_name").isNotNull()).distinct()
    # Distinct segment names: bounded by the segment dimension.
    w = Window.orderBy(F.col("segment_name").cast("binary"))
    return names.select(F.row_number().over(w).cast("int").alias("position"), "segment_name")


def seller_search(sellers: DataFrame, text: str = "aq", segment: str | None = None) -> DataFrame:
    """Literal, case-insensitive match on id or state (and segment); everyone when nothing matches."""
    q = (text or "").strip().lower()
    cond = F.lit(True)
    if q:
        cond = F.lower(F.col("seller_id")).contains(F.lit(q)) | F.coalesce(F.lower(F.col("seller_state")).contains(F.lit(q)), F.lit(False))
    if segment is not None:
        cond = cond & (F.col("segment_name") == F.lit(segment))
    n = sellers.where(cond).agg(F.count(F.lit(1))).scalar()
    return sellers.where(cond | (n == 0)).select(
        "seller_id", "seller_state", "health_score", n.cast("bigint").alias("n_matches"), (n == 0).alias("is_fallback"),
        *[c for c in ("segment_name", "frequency", "total_revenue") if c in sellers.columns],
    )


def short_id(col: Column) -> Column:
    return F.when(F.length(col) > 15, F.concat(F.substring(col, 1, 10), F.lit("…"), F.substring(col, -4, 4))).otherwise(col)


def compact_revenue(value: float) -> str:
    """Thousands and millions with one decimal place, smaller amounts whole."""
    if abs(value) >= 1e6:
        return f"R$ {value / 1e6:.1f}M"
    return f"R$ {value / 1e3:.1f}K" if abs(value) >= 1e3 else f"R$ {value:.0f}"


def _labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        rows["revenue_label"] = [None if pd.isna(v) else compact_revenue(v) for v in rows["revenue_label"]]
        rows["health"] = [None if pd.isna(v) else round(v) for v in rows["health"]]
        yield rows.astype({"revenue_label": object, "health": "Int32"})


def top_sellers(sellers: DataFrame, n: int = 150) -> DataFrame:
    """The n healthiest sellers (nulls last, ties by id) formatted for display."""
    top = sellers.orderBy(F.col("health_score").desc_nulls_last(), F.col("seller_id")).limit(n)
    # At most n rows after the top-k: numbering them in one window is bounded.
    w = Window.orderBy(F.col("health_score").desc_nulls_last(), F.col("seller_id"))
    top = top.select(
        F.row_number().over(w).cast("int").alias("rank"), "seller_id", short_id(F.col("seller_id")).alias("short_id"),
        "seller_state", "segment_name", F.col("frequency").cast("bigint").alias("orders"),
        F.col("total_revenue").cast("double").alias("revenue_label"), F.col("health_score").alias("health"),
    )
    # Spark's own functions round a double's decimal text; Python rounds its exact value, halves to even.
    return top.mapInPandas(_labelled, "rank int, seller_id string, short_id string, seller_state string, segment_name string, orders bigint, revenue_label string, health int")


CARD_COLUMNS = [
    "seller_id", "seller_state", "frequency", "total_revenue", "avg_delay_days", "recency_days", "neg_review_rate",
    "cancel_rate", "health_score", "health_tier", "segment_key", "action_tag",
]


def seller_cards(sellers: DataFrame, dimension: DataFrame) -> DataFrame:
    """A card for every given seller."""
    # The segment dimension has six rows.
    return sellers.join(F.broadcast(dimension.select("segment_key", "action_tag")), "segment_key", "left").select(*CARD_COLUMNS)


def seller_card(sellers: DataFrame, dimension: DataFrame, seller: str | None = None) -> DataFrame:
    """One seller's card; by default the healthiest seller. No row when the seller is unknown."""
    if seller is None:
        pick = sellers.orderBy(F.col("health_score").desc_nulls_last(), F.col("seller_id")).limit(1)
    else:
        pick = sellers.where(F.col("seller_id") == F.lit(seller))
    return seller_cards(pick, dimension)


def seller_vs_segment(sellers: DataFrame, bounds: dict) -> DataFrame:
    """Each seller's six axes beside the axes of its segment's median seller (log of the medians)."""
    raw = ["total_revenue", "frequency", "recency_days", "avg_delay_days", "neg_review_rate", "cancel_rate"]
    med = median_columns(sellers, raw, ["segment_key"], prefix="m_").transform(materialize)
    peer_in = {
        "log_revenue": F.log1p(F.col("m_total_revenue")), "log_frequency": F.log1p(F.col("m_frequency")),
        "recency_days": F.col("m_recency_days"), "avg_delay_days": F.col("m_avg_delay_days"),
        "neg_review_rate": F.col("m_neg_review_rate"), "cancel_rate": F.col("m_cancel_rate"),
    }
    own_in = {
        "log_revenue": F.log1p(F.col("total_revenue").cast("double")), "log_frequency": F.log1p(F.col("frequency").cast("double")),
        "recency_days": F.col("recency_days"), "avg_delay_days": F.col("avg_delay_days"),
        "neg_review_rate": F.col("neg_review_rate"), "cancel_rate": F.col("cancel_rate"),
    }
    # One row per segment (six): broadcast bounded by the segment dimension.
    j = sellers.join(F.broadcast(med), "segment_key", "left")
    return _long_axes(j, ["seller_id"], _axes_from(own_in, bounds), _axes_from(peer_in, bounds), "value", "peer")


def outlier_queue(sellers: DataFrame) -> DataFrame:
    """Sellers the density check marks as noise, largest revenue first."""
    noise = sellers.where(F.col("dbscan_label") == -1).select("seller_id", "segment_key", "health_score", F.col("total_revenue").cast("double"))
    ranked = with_global_position(noise, [F.col("total_revenue").desc(), F.col("seller_id")], "_p")
    return ranked.select((F.col("_p") + 1).alias("queue_rank"), "seller_id", "segment_key", "health_score", "total_revenue")
