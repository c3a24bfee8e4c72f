"""Data-quality audits and cleaning of the raw marketplace tables.

The audits only count; they never reject rows. They run on the raw tables,
before any join, so that integrity problems are measured rather than hidden
by the joins that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from selleratlas.functions.columns import round_half_up, safe_ratio



def orphan_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order-line rows (repeats included) whose order_id matches no order."""
    order_keys = orders.select("order_id").where(F.col("order_id").isNotNull())
    return lines.join(order_keys, "order_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan_items"))


def orders_without_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order rows whose order_id appears in no order line."""
    line_keys = lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return orders.join(line_keys, "order_id", "left_anti").agg(F.count(F.lit(1)).alias("orders_without_items"))


def _review_counts(reviews: DataFrame) -> DataFrame:
    per_order = reviews.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.agg(
        F.count(F.lit(1)).alias("orders_with_review"),
        F.count_if(F.col("n") > 1).alias("orders_multi_review"),
    )


def duplicate_review_stats(reviews: DataFrame) -> DataFrame:
    """Orders with any review and orders with more than one review row, before deduplication."""
    c = _review_counts(reviews)
    return c.select(
        "orders_with_review",
        "orders_multi_review",
        (F.lit(100.0) * safe_ratio(F.col("orders_multi_review"), F.col("orders_with_review"))).alias("multi_review_pct"),
    )


def delivered_missing_date(orders: DataFrame) -> DataFrame:
    """Delivered orders lacking a delivery date, out of all delivered orders."""
    delivered = F.col("order_status") == "delivered"
    agg = orders.agg(
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(delivered & F.col("order_delivered_customer_date").isNull()).alias("missing_delivered_date"),
    )
    return agg.select("*", (F.lit(100.0) * safe_ratio(F.col("missing_delivered_date"), F.col("delivered_orders"))).alias("missing_pct"))


def integrity_report(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """The seven-count data quality report, one row, from the raw tables."""
    delivered = F.col("order_status") == "delivered"
    base = orders.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(delivered & F.col("order_delivered_customer_date").isNull()).alias("delivered_orders_missing_delivered_date"),
    )
    rc = _review_counts(reviews)
    return base.select(
        "n_orders",
        lines.agg(F.count(F.lit(1))).scalar().alias("n_order_items"),
        orphan_items(lines, orders).scalar().alias("orphan_items"),
        orders_without_items(orders, lines).scalar().alias("orders_without_items"),
        rc.select("orders_multi_review").scalar().alias("duplicate_reviews_per_order"),
        rc.select("orders_with_review").scalar().alias("orders_with_review"),
        "delivered_orders_missing_delivered_date",
    )


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Keep one review per order.

    A review with no answer timestamp wins; otherwise the latest answer. Ties
    go to the greater review_id, then the higher score (null lowest). Written
    as a max over a struct so that partial aggregation runs before the
    shuffle and a hot order never lands whole in one task.
    """
    ts = F.col("review_answer_timestamp")
    best = F.max(F.struct(ts.isNull().alias("unanswered"), ts.alias("ts"), F.col("review_id").alias("rid"), F.col("review_score").alias("score")))
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(best.alias("_b"))
        .select("order_id", F.col("_b.rid").alias("review_id"), F.col("_b.score").alias("review_score"))
    )


def geo_centroids(geo: DataFrame) -> DataFrame:
    """Mean coordinates per zip prefix; repeated samples and outliers count as they are."""
    return (
        geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))
    )


def geo_fanout(geo: DataFrame) -> DataFrame:
    """Raw samples, distinct prefixes and their ratio: the blow-up of joining raw samples."""
    agg = geo.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("geolocation_zip_code_prefix").alias("n_prefixes"),
    )
    return agg.select("raw_rows", "n_prefixes", safe_ratio(F.col("raw_rows"), F.col("n_prefixes")).alias("rows_per_prefix"))


def seller_geo_enrichment(sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Each seller at its zip prefix's mean coordinates, collapsing samples before the join."""
    per_prefix = (
        geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"))
        .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"), F.count(F.lit(1)).alias("n_samples"))
    )
    return sellers.join(per_prefix, "seller_zip_code_prefix", "left").select(
        "seller_id", "seller_zip_code_prefix", "lat", "lng", F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples")
    )


def multi_seller_stats(lines: DataFrame) -> DataFrame:
    """Orders with several sellers and their share of orders and of item revenue."""
    per_order = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(F.sum("price").alias("rev"))
        .groupBy("order_id")
        .agg(F.count("seller_id").alias("n_sellers"), F.sum("rev").alias("rev"))
    )
    agg = per_order.agg(
        F.count(F.lit(1)).alias("total_orders_with_items"),
        F.count_if(F.col("n_sellers") > 1).alias("multi_seller_orders"),
        F.sum(F.when(F.col("n_sellers") > 1, F.col("rev"))).alias("_multi_rev"),
        F.sum("rev").alias("_rev"),
    )
    return agg.select(
        "total_orders_with_items",
        "multi_seller_orders",
        round_half_up(F.lit(100.0) * safe_ratio(F.col("multi_seller_orders"), F.col("total_orders_with_items")), 2).alias("multi_seller_orders_pct"),
        round_half_up(F.lit(100.0) * safe_ratio(F.coalesce(F.col("_multi_rev"), F.lit(0)), F.col("_rev")), 2).alias("multi_seller_revenue_pct"),
    )


def sellers_per_order(lines: DataFrame) -> DataFrame:
    """Distribution of distinct sellers per order."""
    per_order = lines.where(F.col("order_id").isNotNull()).select("order_id", "seller_id").distinct().groupBy("order_id").agg(
        F.count("seller_id").alias("n_sellers")
    )
    return per_order.groupBy("n_sellers").agg(F.count(F.lit(1)).alias("n_orders"))


def review_score_counts(reviews: DataFrame) -> DataFrame:
    """Raw review rows per non-null score, repeats included."""
    return reviews.where(F.col("review_score").isNotNull()).groupBy("review_score").agg(F.count(F.lit(1)).alias("n"))


def reference_date(orders: DataFrame) -> DataFrame:
    """The snapshot date: latest purchase over every order, with or without lines."""
    return orders.agg(F.max("order_purchase_timestamp").alias("as_of")).select("as_of", F.to_date("as_of").alias("as_of_date"))


# Reference SQL (DuckDB) for the audits above, over views named like the tables.
ORPHAN_ITEMS_SQL = """
SELECT count(*)::BIGINT AS orphan_items FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT count(*)::BIGINT AS orders_without_items FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""

DUPLICATE_REVIEW_STATS_SQL = """
WITH per_order AS (SELECT order_id, count(*) AS n FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT count(*)::BIGINT AS orders_with_review,
       count(*) FILTER (WHERE n > 1)::BIGINT AS orders_multi_review,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE n > 1) / count(*) END::DOUBLE AS multi_review_pct
FROM per_order
"""

DELIVERED_MISSING_DATE_SQL = """
SELECT count(*) FILTER (WHERE order_status = 'delivered')::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)::BIGINT AS missing_delivered_date,
       CASE WHEN count(*) FILTER (WHERE order_status = 'delivered') = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)
                 / count(*) FILTER (WHERE order_status = 'delivered') END::DOUBLE AS missing_pct
FROM shop_orders
"""

INTEGRITY_REPORT_SQL = """
SELECT (SELECT count(*) FROM shop_orders)::BIGINT AS n_orders,
       (SELECT count(*) FROM order_lines)::BIGINT AS n_order_items,
       (SELECT count(*) FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id))::BIGINT AS orphan_items,
       (SELECT count(*) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id))::BIGINT AS orders_without_items,
       (SELECT count(*) FROM (SELECT order_id FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))::BIGINT AS duplicate_reviews_per_order,
       (SELECT count(DISTINCT order_id) FROM order_reviews)::BIGINT AS orders_with_review,
       (SELECT count(*) FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)::BIGINT AS delivered_orders_missing_delivered_date
"""

LATEST_REVIEW_PER_ORDER_SQL = """
SELECT order_id, review_id, review_score FROM (
  SELECT order_id, review_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp IS NULL DESC,
                            review_answer_timestamp DESC, review_id DESC, review_score DESC NULLS LAST) AS rn
  FROM order_reviews WHERE order_id IS NOT NULL) WHERE rn = 1
"""

GEO_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat)::DOUBLE AS lat, avg(geolocation_lng)::DOUBLE AS lng
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
"""

GEO_FANOUT_SQL = """
SELECT count(*)::BIGINT AS raw_rows, count(DISTINCT geolocation_zip_code_prefix)::BIGINT AS n_prefixes,
       CASE WHEN count(DISTINCT geolocation_zip_code_prefix) = 0 THEN NULL
            ELSE count(*)::DOUBLE / count(DISTINCT geolocation_zip_code_prefix) END AS rows_per_prefix
FROM geolocation
"""

SELLER_GEO_ENRICHMENT_SQL = """
WITH g AS (SELECT geolocation_zip_code_prefix AS p, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng, count(*) AS n
           FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1)
SELECT s.seller_id, s.seller_zip_code_prefix, g.lat::DOUBLE AS lat, g.lng::DOUBLE AS lng, coalesce(g.n, 0)::BIGINT AS n_samples
FROM sellers s LEFT JOIN g ON g.p = s.seller_zip_code_prefix
"""

MULTI_SELLER_STATS_SQL = """
WITH per_order AS (SELECT order_id, count(DISTINCT seller_id) AS n_sellers, sum(price) AS rev FROM order_lines GROUP BY order_id)
SELECT count(*)::BIGINT AS total_orders_with_items,
       count(*) FILTER (WHERE n_sellers > 1)::BIGINT AS multi_seller_orders,
       round(100.0 * count(*) FILTER (WHERE n_sellers > 1) / count(*), 2)::DOUBLE AS multi_seller_orders_pct,
       round(100.0 * coalesce(sum(rev) FILTER (WHERE n_sellers > 1), 0) / sum(rev), 2)::DOUBLE AS multi_seller_revenue_pct
FROM per_order
"""

SELLERS_PER_ORDER_SQL = """
SELECT n_sellers::BIGINT AS n_sellers, count(*)::BIGINT AS n_orders
FROM (SELECT order_id, count(DISTINCT seller_id) AS n_sellers FROM order_lines GROUP BY order_id) GROUP BY 1
"""

REVIEW_SCORE_COUNTS_SQL = """
SELECT review_score, count(*)::BIGINT AS n FROM order_reviews WHERE review_score IS NOT NULL GROUP BY 1
"""

REFERENCE_DATE_SQL = """
SELECT max(order_purchase_timestamp) AS as_of, max(order_purchase_timestamp)::DATE AS as_of_date FROM shop_orders
"""
