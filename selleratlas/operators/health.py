"""Seller health score: six inputs scaled to [0, 1] and weighted to 0-100.

Scaling bounds are the 1st and 99th percentiles over sellers eligible for
clustering, so a few extreme low-data sellers cannot compress the scale; every
seller is then scored with those bounds. Recency, delay, negative reviews and
cancellations are bad when high and enter inverted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selleratlas.functions.columns import clip, minmax_unit
from selleratlas.functions.quantiles import exact_quantiles
from selleratlas.settings import DEFAULTS, Settings

BOUND_FEATURES = ["log_revenue", "log_frequency", "recency_days", "avg_delay_days"]
COMPONENTS = ["revenue_c", "frequency_c", "recency_c", "delay_c", "neg_review_c", "cancel_c"]


def health_bounds(eligible: DataFrame) -> DataFrame:
    """``(feature, lo, hi)``: exact interpolated 1st and 99th percentiles over eligible sellers."""
    q = exact_quantiles(eligible, BOUND_FEATURES, [0.01, 0.99])
    return q.groupBy("feature").agg(
        F.max(F.when(F.col("q") == 0.01, F.col("value"))).alias("lo"),
        F.max(F.when(F.col("q") == 0.99, F.col("value"))).alias("hi"),
    )


def collect_bounds(bounds: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Bring the four bound pairs to the driver; missing features get null bounds."""
    found = {r["feature"]: (r["lo"], r["hi"]) for r in bounds.collect()}
    return {f: found.get(f, (None, None)) for f in BOUND_FEATURES}


def _m(x: Column, bound: tuple[float | None, float | None]) -> Column:
    lo, hi = bound
    return minmax_unit(x.cast("double"), F.lit(lo).cast("double"), F.lit(hi).cast("double"))


def component_columns(bounds: dict) -> dict[str, Column]:
    """The six components of a feature row, each in [0, 1] with higher healthier."""
    log_rev = F.log1p(F.col("total_revenue").cast("double"))
    log_freq = F.log1p(F.col("frequency").cast("double"))
    return {
        "revenue_c": _m(log_rev, bounds["log_revenue"]),
        "frequency_c": _m(log_freq, bounds["log_frequency"]),
        "recency_c": F.lit(1.0) - _m(F.col("recency_days"), bounds["recency_days"]),
        "delay_c": F.lit(1.0) - _m(F.col("avg_delay_days"), bounds["avg_delay_days"]),
        "neg_review_c": F.lit(1.0) - clip(F.col("neg_review_rate").cast("double"), 0.0, 1.0),
        "cancel_c": F.lit(1.0) - clip(F.col("cancel_rate").cast("double"), 0.0, 1.0),
    }


def health_components(features: DataFrame, bounds: dict) -> DataFrame:
    comps = component_columns(bounds)
    return features.select("seller_id", *[comps[c].alias(c) for c in COMPONENTS])


def score_column(bounds: dict, settings: Settings = DEFAULTS) -> Column:
    comps = component_columns(bounds)
    w = settings.health_weights
    total = (
        F.lit(w["revenue"]) * comps["revenue_c"]
        + F.lit(w["frequency"]) * comps["frequency_c"]
        + F.lit(w["recency"]) * comps["recency_c"]
        + F.lit(w["delay"]) * comps["delay_c"]
        + F.lit(w["neg_review"]) * comps["neg_review_c"]
        + F.lit(w["cancel"]) * comps["cancel_c"]
    )
    return clip(F.lit(100.0) * total, 0.0, 100.0)


def tier_column(score: Column) -> Column:
    """Strong >= 75, Stable >= 50, Fragile >= 30, otherwise (and when missing) Critical."""
    return (
        F.when(score.isNull(), F.lit("Critical"))
        .when(score >= 75, F.lit("Strong"))
        .when(score >= 50, F.lit("Stable"))
        .when(score >= 30, F.lit("Fragile"))
        .otherwise(F.lit("Critical"))
    )


def with_health(features: DataFrame, bounds: dict, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``health_score`` and ``health_tier`` to every seller row."""
    scored = features.withColumn("health_score", score_column(bounds, settings))
    return scored.withColumn("health_tier", tier_column(F.col("health_score")))


def _health_sql(select: str) -> str:
    from selleratlas.operators.features import FEATURES_CTE

    return "WITH " + FEATURES_CTE + """,
el AS (SELECT * FROM features WHERE frequency >= 5),
b AS (SELECT quantile_cont(log_revenue, 0.01) AS rlo, quantile_cont(log_revenue, 0.99) AS rhi,
             quantile_cont(log_frequency, 0.01) AS flo, quantile_cont(log_frequency, 0.99) AS fhi,
             quantile_cont(recency_days, 0.01) AS clo, quantile_cont(recency_days, 0.99) AS chi,
             quantile_cont(avg_delay_days, 0.01) AS dlo, quantile_cont(avg_delay_days, 0.99) AS dhi FROM el),
c AS (
  SELECT f.*,
    CASE WHEN rhi = rlo THEN 0.5 ELSE least(greatest((log_revenue - rlo) / (rhi - rlo), 0), 1) END AS revenue_c,
    CASE WHEN fhi = flo THEN 0.5 ELSE least(greatest((log_frequency - flo) / (fhi - flo), 0), 1) END AS frequency_c,
    1 - CASE WHEN chi = clo THEN 0.5 ELSE least(greatest((recency_days - clo) / (chi - clo), 0), 1) END AS recency_c,
    1 - CASE WHEN dhi = dlo THEN 0.5 ELSE least(greatest((avg_delay_days - dlo) / (dhi - dlo), 0), 1) END AS delay_c,
    1 - least(greatest(neg_review_rate, 0), 1) AS neg_review_c,
    1 - least(greatest(cancel_rate, 0), 1) AS cancel_c
  FROM features f CROSS JOIN b),
s AS (SELECT *, least(greatest(100 * (0.20 * revenue_c + 0.10 * frequency_c + 0.15 * recency_c + 0.20 * delay_c
                 + 0.25 * neg_review_c + 0.10 * cancel_c), 0), 100) AS health_score FROM c),
t AS (SELECT *, CASE WHEN health_score IS NULL THEN 'Critical' WHEN health_score >= 75 THEN 'Strong'
                     WHEN health_score >= 50 THEN 'Stable' WHEN health_score >= 30 THEN 'Fragile' ELSE 'Critical' END AS health_tier FROM s)
""" + select


# Reference SQL (DuckDB) for the health stage.
HEALTH_BOUNDS_SQL = _health_sql("""
SELECT 'log_revenue' AS feature, rlo::DOUBLE AS lo, rhi::DOUBLE AS hi FROM b UNION ALL
SELECT 'log_frequency', flo, fhi FROM b UNION ALL SELECT 'recency_days', clo, chi FROM b UNION ALL
SELECT 'avg_delay_days', dlo, dhi FROM b""")
HEALTH_COMPONENTS_SQL = _health_sql("SELECT seller_id, revenue_c, frequency_c, recency_c, delay_c, neg_review_c, cancel_c FROM t")
HEALTH_SCORE_SQL = _health_sql("SELECT seller_id, health_score FROM t")
HEALTH_TIERS_SQL = _health_sql("SELECT seller_id, health_score, health_tier FROM t")
SELLER_HEALTH_RANKING_SQL = _health_sql("""
SELECT row_number() OVER (ORDER BY health_score DESC NULLS LAST, seller_id)::BIGINT AS rank, seller_id, frequency, total_revenue,
       health_score, health_tier FROM t""")
