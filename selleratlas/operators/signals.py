"""Early and corrective signals on single sellers: reviews, delays, distance and complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from selleratlas.functions.columns import floor_days, safe_ratio
from selleratlas.operators.features import PAIRS_CTE, as_of_column, delivered_pair
from selleratlas.operators.quality import geo_centroids

SECONDS_PER_DAY = 86_400
EARTH_RADIUS_KM = 6371.0
#: A letter with the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def early_signals(pairs: DataFrame, min_orders: int = 5) -> DataFrame:
    """First review and first delivery's delay of each seller with fewer than ``min_orders`` orders.

    Orders without a purchase time count but are never first. Ties go to the smaller order id.
    """
    purchase, delivery = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    first = F.min(F.when(purchase.isNotNull(), F.struct(purchase.alias("at"), "order_id", "review_score")))
    delay = floor_days("order_estimated_delivery_date", "order_delivered_customer_date")
    delivered = F.min(F.when(delivered_pair(), F.struct(delivery.alias("at"), "order_id", delay.alias("delay"))))
    per_seller = pairs.groupBy("seller_id").agg(F.count("*").alias("frequency"), first.alias("first"), delivered.alias("delivered"))
    return per_seller.where(F.col("frequency") < min_orders).select(
        "seller_id", "frequency", (F.lit(min_orders) - F.col("frequency")).cast("bigint").alias("orders_to_go"),
        F.col("first.order_id").alias("first_order_id"), F.col("first.review_score").alias("first_review_score"), F.col("delivered.delay").alias("first_delay_days"),
    )


def own_review_rates(pairs: DataFrame) -> DataFrame:
    """``shared_orders`` of each seller, and its negative-review rate over the orders that it shares with nobody (null without a score)."""
    sellers = pairs.groupBy("order_id").agg(F.count("*").alias("n_sellers"))
    own = F.col("n_sellers") == 1
    per_seller = pairs.select("seller_id", "order_id", "review_score").join(sellers, "order_id").groupBy("seller_id").agg(
        F.count_if(~own).alias("shared_orders"), F.count_if(own).alias("n"),
        F.count(F.when(own, F.col("review_score"))).alias("n_scored"), F.count_if(own & (F.col("review_score") <= 2)).alias("n_negative"),
    )
    rate = F.when(F.col("n_scored") > 0, safe_ratio(F.col("n_negative"), F.col("n")))
    return per_seller.select("seller_id", "shared_orders", rate.alias("own_neg_review_rate"))


def quality_cycles(pairs: DataFrame, orders: DataFrame, days: int = 90) -> DataFrame:
    """Reviews and delays of each seller in cycles of ``days``, counted back from the latest purchase.

    ``stalled`` tells whether neither figure fell since two cycles before; null where that can't be said.
    """
    age = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), as_of_column(orders))
    delay = F.when(delivered_pair(), floor_days("order_estimated_delivery_date", "order_delivered_customer_date"))
    dated = pairs.where(F.col("order_purchase_timestamp").isNotNull()).withColumn("cycle", F.floor(age / (days * SECONDS_PER_DAY)).cast("int"))
    per_cycle = dated.groupBy("seller_id", "cycle").agg(
        F.count("*").alias("n_orders"), F.count("review_score").alias("n_scored"), F.count_if(F.col("review_score") <= 2).alias("n_negative"), F.avg(delay).alias("avg_delay_days"),
    )
    rate = F.when(F.col("n_scored") > 0, safe_ratio(F.col("n_negative"), F.col("n_orders")))
    figures = per_cycle.select("seller_id", "cycle", "n_orders", rate.alias("neg_review_rate"), "avg_delay_days")
    then = F.first(F.struct("neg_review_rate", "avg_delay_days")).over(Window.partitionBy("seller_id").orderBy("cycle").rangeBetween(2, 2))
    both = figures.withColumn("then", then)
    change = [F.col(c) - F.col(f"then.{c}") for c in ("neg_review_rate", "avg_delay_days")]
    fell = F.coalesce(change[0] < 0, F.lit(False)) | F.coalesce(change[1] < 0, F.lit(False))
    known = change[0].isNotNull() | change[1].isNotNull()
    return both.select(*figures.columns, F.when(known, ~fell).alias("stalled"))


def _radians(column: str) -> Column:
    return F.radians(F.col(column))


def distance_km(lat_1: str, lng_1: str, lat_2: str, lng_2: str) -> Column:
    """Great-circle distance by the haversine formula."""
    half = lambda a, b: F.pow(F.sin((_radians(a) - _radians(b)) / 2), F.lit(2))
    h = half(lat_1, lat_2) + F.cos(_radians(lat_1)) * F.cos(_radians(lat_2)) * half(lng_1, lng_2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def delivery_against_distance(lines: DataFrame, orders: DataFrame, sellers: DataFrame, buyers: DataFrame, geo: DataFrame) -> DataFrame:
    """Each seller's mean delivery days beside those that a straight line over all deliveries expects at its distances."""
    places = geo_centroids(geo)
    place = lambda table, key, prefix, name: table.join(places, table[prefix] == places["zip_code_prefix"]).select(key, F.col("lat").alias(f"{name}_lat"), F.col("lng").alias(f"{name}_lng"))
    days = floor_days("order_purchase_timestamp", "order_delivered_customer_date")
    delivered = orders.where(delivered_pair()).select("order_id", "customer_id", days.alias("days"))
    delivered = delivered.join(place(buyers, "customer_id", "customer_zip_code_prefix", "buyer"), "customer_id")
    pairs = lines.select("seller_id", "order_id").distinct().join(delivered, "order_id").join(place(sellers, "seller_id", "seller_zip_code_prefix", "seller"), "seller_id")
    km = distance_km("seller_lat", "seller_lng", "buyer_lat", "buyer_lng")
    # The line needs sums only; a seller's expected days follow from its mean distance.
    per_seller = pairs.select("seller_id", "days", km.alias("km")).groupBy("seller_id").agg(
        F.count("*").alias("n"), F.avg("km").alias("km"), F.avg("days").alias("days"), F.regr_sxx("days", "km").alias("sxx"), F.regr_sxy("days", "km").alias("sxy"),
    )
    total = F.sum("n")
    mean = per_seller.agg((F.sum(F.col("n") * F.col("km")) / total).alias("km"), (F.sum(F.col("n") * F.col("days")) / total).alias("days"))
    near = lambda c: F.col(c) - mean.select(c).scalar()
    # Spread over all deliveries is that within sellers plus that between them.
    slope = per_seller.agg(
        F.try_divide(F.sum(F.col("sxy") + F.col("n") * near("km") * near("days")), F.sum(F.col("sxx") + F.col("n") * near("km") * near("km"))).alias("b")
    ).select(F.coalesce("b", F.lit(0.0))).scalar()
    expected = mean.select("days").scalar() + slope * near("km")
    return per_seller.select("seller_id", F.col("n").alias("n_deliveries"), F.col("km").alias("avg_km"), F.col("days").alias("avg_delivery_days"), expected.alias("expected_days"))


def complaint_words(lines: DataFrame, reviews: DataFrame, top: int = 10) -> DataFrame:
    """Each seller's words that stand in more of its complaints than chance would have it.

    A complaint is an order whose negative reviews hold a word; it counts once
    for every seller of the order and once for each of its words.
    """
    negative = reviews.where((F.col("review_score") <= 2) & F.col("order_id").isNotNull())
    words = F.regexp_extract_all(F.lower("review_comment_message"), F.lit(f"({WORD})"))
    said = negative.select("order_id", F.explode(F.array_distinct(words)).alias("word")).distinct()
    sellers = lines.select("order_id", "seller_id").distinct()
    said = said.join(lines.select("order_id").distinct(), "order_id", "left_semi")
    complaints = said.select("order_id").distinct()
    n_all = complaints.agg(F.count("*")).scalar()
    per_seller = sellers.join(complaints, "order_id").groupBy("seller_id").agg(F.count("*").alias("n_seller"))
    per_word = said.groupBy("word").agg(F.count("*").alias("n_word"))
    both = said.join(sellers, "order_id").groupBy("seller_id", "word").agg(F.count("*").alias("n_complaints"))
    met = both.join(per_word, "word").join(per_seller, "seller_id")
    # Whole numbers compare exactly; all differences have the same divisor.
    product = (F.col("n_seller").cast("decimal(19,0)") * F.col("n_word")).cast("decimal(38,0)")
    met = met.select("seller_id", "word", "n_complaints", product.alias("product"), (F.col("n_complaints").cast("decimal(19,0)") * n_all - product).cast("decimal(38,0)").alias("excess")).where("excess > 0")
    order = Window.partitionBy("seller_id").orderBy(F.desc("excess"), "word")
    ranked = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("seller_id", "rank", "word", "n_complaints", (F.col("product").cast("double") / n_all).alias("expected"))


# Reference SQL (DuckDB) for these signals, over views named like the tables.
EARLY_SIGNALS_SQL = "WITH " + PAIRS_CTE + """,
firsts AS (SELECT seller_id, order_id, review_score FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY order_purchase_timestamp, order_id) AS rn FROM pairs WHERE order_purchase_timestamp IS NOT NULL) WHERE rn = 1),
delivered AS (SELECT seller_id, delay FROM (
    SELECT seller_id, floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0)::BIGINT AS delay,
           row_number() OVER (PARTITION BY seller_id ORDER BY order_delivered_customer_date, order_id) AS rn
    FROM pairs WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL) WHERE rn = 1),
counts AS (SELECT seller_id, count(*) AS frequency FROM pairs GROUP BY 1)
SELECT c.seller_id, c.frequency, (5 - c.frequency)::BIGINT AS orders_to_go, f.order_id AS first_order_id, f.review_score AS first_review_score, d.delay AS first_delay_days
FROM counts c LEFT JOIN firsts f USING (seller_id) LEFT JOIN delivered d USING (seller_id) WHERE c.frequency < 5
"""

DELIVERY_AGAINST_DISTANCE_SQL = """
WITH places AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geolocation GROUP BY 1),
p AS (
  SELECT l.seller_id, floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS days,
         2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2)))) AS km
  FROM (SELECT DISTINCT seller_id, order_id FROM order_lines) l JOIN shop_orders o USING (order_id)
  JOIN sellers s USING (seller_id) JOIN buyers c USING (customer_id)
  JOIN places a ON a.zip = s.seller_zip_code_prefix JOIN places b ON b.zip = c.customer_zip_code_prefix
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL),
line AS (SELECT avg(days) AS days, avg(km) AS km, coalesce(covar_pop(days, km) / nullif(var_pop(km), 0), 0) AS b FROM p)
SELECT seller_id, count(*) AS n_deliveries, avg(p.km) AS avg_km, avg(p.days) AS avg_delivery_days, avg(line.days + b * (p.km - line.km)) AS expected_days FROM p, line GROUP BY 1
"""

COMPLAINT_WORDS_SQL = r"""
WITH said AS (
  SELECT DISTINCT order_id, unnest(regexp_extract_all(lower(review_comment_message), '\p{L}[\p{L}\p{M}]*')) AS word
  FROM order_reviews WHERE review_score <= 2 AND order_id IN (SELECT order_id FROM order_lines)),
sold AS (SELECT DISTINCT order_id, seller_id FROM order_lines WHERE order_id IN (SELECT order_id FROM said)),
n AS (SELECT count(DISTINCT order_id) AS n_all FROM said),
w AS (SELECT word, count(*) AS n_word FROM said GROUP BY 1),
s AS (SELECT seller_id, count(*) AS n_seller FROM sold GROUP BY 1),
c AS (SELECT seller_id, word, count(*) AS n_complaints FROM said JOIN sold USING (order_id) GROUP BY 1, 2),
r AS (SELECT seller_id, word, n_complaints, n_seller * n_word / n_all::DOUBLE AS expected,
             row_number() OVER (PARTITION BY seller_id ORDER BY n_complaints * n_all - n_seller * n_word DESC, word) AS rank
      FROM c JOIN w USING (word) JOIN s USING (seller_id), n WHERE n_complaints * n_all > n_seller * n_word)
SELECT seller_id, rank::INT AS rank, word, n_complaints, expected FROM r WHERE rank <= 10
"""
