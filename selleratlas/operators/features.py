"""Seller features built up from the seller-order pair.

A marketplace order can hold lines from several sellers, so features are
computed on the (seller, order) grain: revenue is the seller's share of the
order and frequency counts distinct orders. Every per-seller metric is an
algebraic aggregate over pairs, so Spark combines partial results before the
shuffle and a seller holding a large share of all lines stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selleratlas.functions.columns import floor_days, round_half_up, safe_ratio
from selleratlas.functions.quantiles import median_columns
from selleratlas.operators.quality import latest_review_per_order
from selleratlas.settings import DEFAULTS, Settings
from selleratlas.session import materialize

ORDER_FACTS = [
    "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
]


def as_of_column(orders: DataFrame) -> Column:
    """The snapshot instant (latest purchase over all orders) as a scalar subquery."""
    return orders.agg(F.max("order_purchase_timestamp")).scalar()


def seller_order_pairs(lines: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per distinct (seller, order) with order facts and the order's latest review score.

    Lines are summed per pair first (partial aggregation before the shuffle),
    then joined to orders and to reviews deduplicated to one per order. Orphan
    pairs keep null order facts.
    """
    pairs = (
        lines.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(
            F.sum("price").alias("seller_revenue"),
            F.sum("freight_value").alias("seller_freight"),
            F.count(F.lit(1)).alias("n_items"),
        )
    )
    facts = orders.where(F.col("order_id").isNotNull()).select("order_id", *ORDER_FACTS)
    scores = latest_review_per_order(reviews).select("order_id", "review_score")
    return pairs.join(facts, "order_id", "left").join(scores, "order_id", "left").select(
        "seller_id", "order_id", "seller_revenue", "seller_freight", "n_items", *ORDER_FACTS, "review_score"
    )


def delivered_pair() -> Column:
    return (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()


def seller_metrics(pairs: DataFrame) -> DataFrame:
    """All per-seller aggregates in one pass over the pairs, before imputation."""
    delivered = delivered_pair()
    delivery = floor_days("order_purchase_timestamp", "order_delivered_customer_date")
    delay = floor_days("order_estimated_delivery_date", "order_delivered_customer_date")
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("seller_revenue").alias("_revenue"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        F.count_if(F.col("order_status") == "canceled").alias("n_canceled"),
        F.count("review_score").alias("n_scored"),
        F.count_if(F.col("review_score") <= 2).alias("n_negative"),
        F.count_if(delivered).alias("n_delivered_orders"),
        F.avg(F.when(delivered, delivery)).alias("avg_delivery_days"),
        F.avg(F.when(delivered, delay)).alias("avg_delay_days"),
    ).select(
        "seller_id",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue_exact"),
        "last_order_date",
        safe_ratio(F.col("n_canceled"), F.col("frequency")).alias("cancel_rate"),
        F.when(F.col("n_scored") > 0, safe_ratio(F.col("n_negative"), F.col("frequency"))).alias("neg_review_rate"),
        "avg_delivery_days",
        "avg_delay_days",
        F.col("n_delivered_orders").cast("bigint").alias("n_delivered_orders"),
        F.col("n_canceled").cast("bigint").alias("n_canceled"),
        F.col("n_scored").cast("bigint").alias("n_scored"),
        F.col("n_negative").cast("bigint").alias("n_negative"),
    )


def seller_rfm(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders, revenue, last order, revenue per order and days since the last order."""
    as_of = as_of_column(orders)
    pairs = lines.groupBy("seller_id", "order_id").agg(F.sum("price").alias("rev"))
    facts = orders.select("order_id", "order_purchase_timestamp")
    per_seller = pairs.join(facts, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.sum("rev").alias("rev"), F.max("order_purchase_timestamp").alias("last_order_date")
    )
    revenue = F.coalesce(F.col("rev"), F.lit(0)).cast("double")
    return per_seller.select(
        "seller_id",
        F.col("frequency").cast("bigint").alias("frequency"),
        revenue.alias("total_revenue"),
        "last_order_date",
        (revenue / F.col("frequency")).alias("avg_ticket"),
        floor_days(F.col("last_order_date"), as_of).alias("recency_days"),
    )


def seller_cancel_rate(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each seller's pairs whose order is cancelled; orphans count as not cancelled."""
    pairs = lines.select("seller_id", "order_id").distinct()
    status = orders.select("order_id", "order_status")
    agg = pairs.join(status, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.col("order_status") == "canceled").alias("n_canceled")
    )
    return agg.select("seller_id", "n_pairs", "n_canceled", safe_ratio(F.col("n_canceled"), F.col("n_pairs")).alias("cancel_rate"))


def seller_neg_review_rate(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Share of pairs whose order's latest review scored 2 or less; unreviewed pairs stay in the denominator."""
    pairs = lines.select("seller_id", "order_id").distinct()
    scores = latest_review_per_order(reviews).select("order_id", "review_score")
    agg = pairs.join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count("review_score").alias("n_scored"),
        F.count_if(F.col("review_score") <= 2).alias("n_negative"),
    )
    rate = F.when(F.col("n_scored") > 0, safe_ratio(F.col("n_negative"), F.col("n_pairs")))
    return agg.select("seller_id", "n_pairs", "n_scored", "n_negative", rate.alias("neg_review_rate"))


def seller_delivery_metrics(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean whole days to delivery and past the promise, over delivered pairs with a date."""
    pairs = lines.select("seller_id", "order_id").distinct()
    facts = orders.select("order_id", *ORDER_FACTS)
    delivered = delivered_pair()
    return pairs.join(facts, "order_id", "left").groupBy("seller_id").agg(
        F.count_if(delivered).cast("bigint").alias("n_delivered_orders"),
        F.avg(F.when(delivered, floor_days("order_purchase_timestamp", "order_delivered_customer_date"))).alias("avg_delivery_days"),
        F.avg(F.when(delivered, floor_days("order_estimated_delivery_date", "order_delivered_customer_date"))).alias("avg_delay_days"),
    )


IMPUTED = ("avg_delivery_days", "avg_delay_days", "neg_review_rate")


def feature_medians(metrics: DataFrame) -> dict[str, float | None]:
    """Exact interpolated median of each feature that can be missing, over all sellers given."""
    med = median_columns(metrics, IMPUTED).collect()
    return {c: (med[0][f"median_{c}"] if med else None) for c in IMPUTED}


def fill_missing(metrics: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill missing delivery, delay and review-rate values, and flag the sellers.

    The delivery flag tests only ``avg_delivery_days``, so a missing delay is
    filled without being flagged.
    """
    out = metrics.withColumn("delivery_data_imputed", F.col("avg_delivery_days").isNull()).withColumn(
        "review_data_imputed", F.col("neg_review_rate").isNull()
    )
    for c in IMPUTED:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(medians[c]).cast("double")))
    return out


def impute_medians(metrics: DataFrame) -> DataFrame:
    """Fill missing values with the median over all sellers, taken before any eligibility split."""
    return fill_missing(metrics, feature_medians(metrics))


def add_log_features(df: DataFrame) -> DataFrame:
    """log(1 + x) of revenue and order count, taming their long right tails."""
    return df.withColumn("log_revenue", F.log1p(F.col("total_revenue").cast("double"))).withColumn(
        "log_frequency", F.log1p(F.col("frequency").cast("double"))
    )


FEATURE_COLUMNS = [
    "seller_id", "frequency", "total_revenue", "last_order_date", "cancel_rate", "neg_review_rate",
    "avg_delivery_days", "avg_delay_days", "n_delivered_orders", "avg_ticket", "recency_days",
    "delivery_data_imputed", "review_data_imputed", "seller_state", "seller_city", "log_revenue", "log_frequency",
]


def seller_features(pairs: DataFrame, orders: DataFrame, sellers: DataFrame | None = None, checkpoint: bool = True) -> DataFrame:
    """One feature row per seller with at least one pair (sellers without lines are absent).

    The seller-level table is checkpointed: it is small next to the line
    table, it feeds several later passes (medians, bounds, clustering) and the
    checkpoint keeps those passes from recomputing the line aggregation.
    """
    as_of = as_of_column(orders)
    m = seller_metrics(pairs)
    m = m.select(
        "*",
        F.col("total_revenue_exact").cast("double").alias("total_revenue"),
        (F.col("total_revenue_exact").cast("double") / F.col("frequency")).alias("avg_ticket"),
        floor_days(F.col("last_order_date"), as_of).alias("recency_days"),
    )
    if checkpoint:
        m = m.transform(materialize)
    f = impute_medians(m)
    if sellers is not None:
        loc = sellers.select("seller_id", "seller_state", "seller_city").where(F.col("seller_id").isNotNull())
        f = f.join(loc, "seller_id", "left")
    else:
        f = f.withColumn("seller_state", F.lit(None).cast("string")).withColumn("seller_city", F.lit(None).cast("string"))
    return add_log_features(f).select(*FEATURE_COLUMNS)


def seller_locations(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """State and city of every seller that has lines, as stored; null when unknown."""
    ids = lines.select("seller_id").where(F.col("seller_id").isNotNull()).distinct()
    return ids.join(sellers.select("seller_id", "seller_state", "seller_city"), "seller_id", "left")


def seller_volume(lines: DataFrame) -> DataFrame:
    """Distinct orders and summed price per seller straight from the lines."""
    pairs = lines.groupBy("seller_id", "order_id").agg(F.sum("price").alias("rev"))
    return pairs.groupBy("seller_id").agg(F.count(F.lit(1)).cast("bigint").alias("frequency"), F.sum("rev").alias("total_revenue"))


def log_features(lines: DataFrame) -> DataFrame:
    v = seller_volume(lines)
    return v.select(
        "seller_id",
        F.log1p(F.col("total_revenue").cast("double")).alias("log_revenue"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
    )


def eligibility_split(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag the clustering population (frequency >= min_orders); nobody is dropped."""
    return features.select("seller_id", "frequency", (F.col("frequency") >= settings.min_orders).alias("eligible"))


def eligible(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return features.where(F.col("frequency") >= settings.min_orders)


def excluded(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return features.where(F.col("frequency") < settings.min_orders)


def threshold_sensitivity(volume: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sellers and revenue kept at each candidate minimum-order threshold.

    One aggregate with a conditional count and sum per threshold, then one
    output row per threshold, so every threshold gets a row even when nobody
    meets it and no join is needed.
    """
    rev = F.col("total_revenue").cast("decimal(28,2)")
    ts = [int(t) for t in settings.sensitivity_thresholds]
    aggs = [F.count(F.lit(1)).alias("all_n"), F.sum(rev).alias("all_rev")]
    for t in ts:
        aggs += [F.count_if(F.col("frequency") >= t).alias(f"n_{t}"), F.sum(F.when(F.col("frequency") >= t, rev)).alias(f"r_{t}")]
    wide = volume.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"n_{t}").alias("kept"), F.coalesce(F.col(f"r_{t}"), F.lit(0)).alias("rev_kept"))
        for t in ts
    ])).alias("_t")
    long = wide.select("all_n", "all_rev", rows).select("all_n", "all_rev", "_t.*")
    return long.select(
        F.col("threshold").cast("int").alias("threshold"),
        F.col("kept").cast("bigint").alias("sellers_kept"),
        round_half_up(F.lit(100.0) * safe_ratio(F.col("kept"), F.col("all_n")), 1).alias("sellers_kept_pct"),
        round_half_up(F.lit(100.0) * safe_ratio(F.col("rev_kept"), F.col("all_rev")), 1).alias("revenue_kept_pct"),
    )


# Reference SQL (DuckDB) for the feature stage, over views named like the tables.
_DAYS = "floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0)::BIGINT"

PAIRS_CTE = """
latest AS (
  SELECT order_id, review_score FROM (
    SELECT order_id, review_score,
           row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp IS NULL DESC,
                              review_answer_timestamp DESC, review_id DESC, review_score DESC NULLS LAST) AS rn
    FROM order_reviews WHERE order_id IS NOT NULL) WHERE rn = 1),
pairs AS (
  SELECT p.seller_id, p.order_id, p.seller_revenue, p.seller_freight, p.n_items, o.order_status,
         o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date, r.review_score
  FROM (SELECT seller_id, order_id, sum(price) AS seller_revenue, sum(freight_value) AS seller_freight, count(*) AS n_items
        FROM order_lines GROUP BY 1, 2) p
  LEFT JOIN shop_orders o USING (order_id) LEFT JOIN latest r USING (order_id))
"""

FEATURES_CTE = PAIRS_CTE + """,
snap AS (SELECT max(order_purchase_timestamp) AS as_of FROM shop_orders),
raw AS (
  SELECT seller_id, count(*) AS frequency, sum(seller_revenue)::DOUBLE AS total_revenue,
         max(order_purchase_timestamp) AS last_order_date,
         count(*) FILTER (WHERE order_status = 'canceled')::DOUBLE / count(*) AS cancel_rate,
         CASE WHEN count(review_score) > 0 THEN count(*) FILTER (WHERE review_score <= 2)::DOUBLE / count(*) END AS neg_review_rate,
         avg(CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                  THEN """ + _DAYS.format(a="order_purchase_timestamp", b="order_delivered_customer_date") + """ END) AS avg_delivery_days,
         avg(CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                  THEN """ + _DAYS.format(a="order_estimated_delivery_date", b="order_delivered_customer_date") + """ END) AS avg_delay_days,
         count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL) AS n_delivered_orders
  FROM pairs GROUP BY seller_id),
meds AS (SELECT quantile_cont(avg_delivery_days, 0.5) AS m_del, quantile_cont(avg_delay_days, 0.5) AS m_delay,
                quantile_cont(neg_review_rate, 0.5) AS m_neg FROM raw),
features AS (
  SELECT r.seller_id, r.frequency::BIGINT AS frequency, r.total_revenue, r.last_order_date, r.cancel_rate,
         coalesce(r.neg_review_rate, m.m_neg)::DOUBLE AS neg_review_rate,
         coalesce(r.avg_delivery_days, m.m_del)::DOUBLE AS avg_delivery_days,
         coalesce(r.avg_delay_days, m.m_delay)::DOUBLE AS avg_delay_days,
         r.n_delivered_orders::BIGINT AS n_delivered_orders, r.total_revenue / r.frequency AS avg_ticket,
         """ + _DAYS.format(a="r.last_order_date", b="a.as_of") + """ AS recency_days,
         r.avg_delivery_days IS NULL AS delivery_data_imputed, r.neg_review_rate IS NULL AS review_data_imputed,
         s.seller_state, s.seller_city, ln(1 + r.total_revenue) AS log_revenue, ln(1 + r.frequency)::DOUBLE AS log_frequency
  FROM raw r CROSS JOIN meds m CROSS JOIN snap a LEFT JOIN sellers s USING (seller_id))
"""

SELLER_ORDER_PAIRS_SQL = "WITH " + PAIRS_CTE + " SELECT seller_id, order_id, seller_revenue::DECIMAL(28,2) AS seller_revenue, seller_freight::DECIMAL(28,2) AS seller_freight, n_items::BIGINT AS n_items, order_status, order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date, review_score FROM pairs"

SELLER_FEATURES_SQL = "WITH " + FEATURES_CTE + " SELECT * FROM features"

IMPUTE_FEATURE_MEDIANS_SQL = "WITH " + FEATURES_CTE + """
SELECT seller_id, avg_delivery_days, avg_delay_days, neg_review_rate, delivery_data_imputed, review_data_imputed FROM features"""

SELLER_RFM_SQL = """
WITH snap AS (SELECT max(order_purchase_timestamp) AS as_of FROM shop_orders),
p AS (SELECT seller_id, order_id, sum(price) AS rev FROM order_lines GROUP BY 1, 2),
s AS (SELECT seller_id, count(*) AS frequency, sum(rev)::DOUBLE AS total_revenue, max(o.order_purchase_timestamp) AS last_order_date
      FROM p LEFT JOIN shop_orders o USING (order_id) GROUP BY 1)
SELECT seller_id, frequency::BIGINT AS frequency, total_revenue, last_order_date, total_revenue / frequency AS avg_ticket,
       """ + _DAYS.format(a="last_order_date", b="as_of") + """ AS recency_days
FROM s CROSS JOIN snap
"""

SELLER_CANCEL_RATE_SQL = """
SELECT seller_id, count(*)::BIGINT AS n_pairs, count(*) FILTER (WHERE o.order_status = 'canceled')::BIGINT AS n_canceled,
       count(*) FILTER (WHERE o.order_status = 'canceled')::DOUBLE / count(*) AS cancel_rate
FROM (SELECT DISTINCT seller_id, order_id FROM order_lines) p LEFT JOIN shop_orders o USING (order_id) GROUP BY 1
"""

SELLER_NEG_REVIEW_RATE_SQL = "WITH " + PAIRS_CTE + """
SELECT seller_id, count(*)::BIGINT AS n_pairs, count(review_score)::BIGINT AS n_scored,
       count(*) FILTER (WHERE review_score <= 2)::BIGINT AS n_negative,
       CASE WHEN count(review_score) > 0 THEN count(*) FILTER (WHERE review_score <= 2)::DOUBLE / count(*) END AS neg_review_rate
FROM pairs GROUP BY 1
"""

SELLER_DELIVERY_METRICS_SQL = "WITH " + FEATURES_CTE + """
SELECT seller_id, n_delivered_orders::BIGINT AS n_delivered_orders, avg_delivery_days::DOUBLE AS avg_delivery_days,
       avg_delay_days::DOUBLE AS avg_delay_days FROM raw
"""

SELLER_LOCATIONS_SQL = """
SELECT p.seller_id, s.seller_state, s.seller_city FROM (SELECT DISTINCT seller_id FROM order_lines) p LEFT JOIN sellers s USING (seller_id)
"""

LOG_FEATURES_SQL = """
SELECT seller_id, ln(1 + sum(rev)::DOUBLE) AS log_revenue, ln(1 + count(*))::DOUBLE AS log_frequency
FROM (SELECT seller_id, order_id, sum(price) AS rev FROM order_lines GROUP BY 1, 2) GROUP BY 1
"""

ELIGIBILITY_SPLIT_SQL = """
SELECT seller_id, count(DISTINCT order_id)::BIGINT AS frequency, count(DISTINCT order_id) >= 5 AS eligible FROM order_lines GROUP BY 1
"""

THRESHOLD_SENSITIVITY_SQL = """
WITH v AS (SELECT seller_id, count(DISTINCT order_id) AS f, sum(price) AS rev FROM order_lines GROUP BY 1),
t AS (SELECT unnest([1, 2, 3, 5, 10, 15, 20]) AS threshold)
SELECT threshold::INTEGER AS threshold, count(v.seller_id) FILTER (WHERE f >= threshold)::BIGINT AS sellers_kept,
       round(100.0 * count(v.seller_id) FILTER (WHERE f >= threshold) / (SELECT count(*) FROM v), 1)::DOUBLE AS sellers_kept_pct,
       round(100.0 * coalesce(sum(rev) FILTER (WHERE f >= threshold), 0) / (SELECT sum(rev) FROM v), 1)::DOUBLE AS revenue_kept_pct
FROM t, v GROUP BY threshold
"""

FEATURE_COVERAGE_SQL = "WITH " + FEATURES_CTE + """
SELECT (SELECT count(*) FROM pairs)::BIGINT AS n_pairs, (SELECT count(DISTINCT order_id) FROM order_lines)::BIGINT AS n_orders,
       count(*)::BIGINT AS n_sellers, count(*) FILTER (WHERE delivery_data_imputed)::BIGINT AS n_delivery_imputed,
       count(*) FILTER (WHERE review_data_imputed)::BIGINT AS n_review_imputed,
       count(*) FILTER (WHERE frequency >= 5)::BIGINT AS n_eligible, count(*) FILTER (WHERE frequency < 5)::BIGINT AS n_excluded
FROM features
"""
