"""Monthly seller history from one scan of the lines.

Each seller-month is aggregated once. Every feature is a ratio of sums or a
maximum, so running totals over a seller's months give its features at each
month's end, and no month rescans earlier lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from selleratlas.functions.columns import floor_days, safe_ratio
from selleratlas.functions.quantiles import median_columns
from selleratlas.operators.features import delivered_pair

#: Amounts that add up from month to month.
SUMS = ("frequency", "revenue", "n_canceled", "n_scored", "n_negative", "n_delivered_orders", "n_timed", "delivery_days", "n_promised", "delay_days")


def month_of(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def snapshot_months(orders: DataFrame) -> DataFrame:
    """``month`` and ``as_of``, its latest purchase, for every month with a purchase."""
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull())
    return dated.groupBy(month_of("order_purchase_timestamp").alias("month")).agg(F.max("order_purchase_timestamp").alias("as_of"))


def monthly_totals(pairs: DataFrame) -> DataFrame:
    """What each seller adds in each month; pairs without an order belong to none."""
    delivered = delivered_pair()
    delivery = F.when(delivered, floor_days("order_purchase_timestamp", "order_delivered_customer_date"))
    delay = F.when(delivered, floor_days("order_estimated_delivery_date", "order_delivered_customer_date"))
    dated = pairs.where(F.col("order_purchase_timestamp").isNotNull())
    return dated.groupBy("seller_id", month_of("order_purchase_timestamp").alias("month")).agg(
        F.count("*").alias("frequency"),
        F.sum("seller_revenue").alias("revenue"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        F.count_if(F.col("order_status") == "canceled").alias("n_canceled"),
        F.count("review_score").alias("n_scored"),
        F.count_if(F.col("review_score") <= 2).alias("n_negative"),
        F.count_if(delivered).alias("n_delivered_orders"),
        F.count(delivery).alias("n_timed"), F.sum(delivery).alias("delivery_days"),
        F.count(delay).alias("n_promised"), F.sum(delay).alias("delay_days"),
    )


def metrics_by_month(totals: DataFrame, months: DataFrame) -> DataFrame:
    """Features of every seller at the end of each month from its first one on, missing ones null."""
    so_far = Window.partitionBy("seller_id").orderBy("month")
    running = totals.select(
        "seller_id", "month",
        *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in SUMS),
        F.max("last_order_date").over(so_far).alias("last_order_date"),
        F.lead("month").over(so_far).alias("until"),
    )
    # A quiet month repeats the totals of the last active one. The list grows with time, not with sellers.
    calendar = months.agg(F.sort_array(F.collect_list(F.struct("month", "as_of")))).scalar()
    held = running.withColumn("calendar", calendar)
    holds = F.filter("calendar", lambda m: (m["month"] >= F.col("month")) & (F.col("until").isNull() | (m["month"] < F.col("until"))))
    held = held.withColumn("at", F.explode(holds))
    revenue = F.col("revenue").cast("double")
    return held.select(
        F.col("at.month").alias("month"), "seller_id", F.col("frequency").cast("bigint").alias("frequency"), revenue.alias("total_revenue"), "last_order_date",
        safe_ratio(F.col("n_canceled"), F.col("frequency")).alias("cancel_rate"),
        F.when(F.col("n_scored") > 0, safe_ratio(F.col("n_negative"), F.col("frequency"))).alias("neg_review_rate"),
        safe_ratio(F.col("delivery_days"), F.col("n_timed")).alias("avg_delivery_days"),
        safe_ratio(F.col("delay_days"), F.col("n_promised")).alias("avg_delay_days"),
        F.col("n_delivered_orders").cast("bigint").alias("n_delivered_orders"), (revenue / F.col("frequency")).alias("avg_ticket"),
        floor_days(F.col("last_order_date"), F.col("at.as_of")).alias("recency_days"),
    )


def segment_trend(history: DataFrame, months: DataFrame, segments: list[str], source: str = "emerging") -> DataFrame:
    """Size, median health and sellers gained from ``source`` of every segment in every month, empty ones included."""
    before = F.lag("segment_key").over(Window.partitionBy("seller_id").orderBy("month"))
    moved = history.select("month", "segment_key", "health_score", before.alias("before"))
    counts = moved.groupBy("month", "segment_key").agg(F.count("*").alias("n_sellers"), F.count_if(F.col("before") == source).alias(f"from_{source}"))
    medians = median_columns(history, ["health_score"], ["month", "segment_key"])
    grid = months.select("month", F.explode(F.array(*map(F.lit, segments))).alias("segment_key"))
    key = ["month", "segment_key"]
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return grid.join(counts, key, "left").join(medians, key, "left").select(*key, count("n_sellers"), F.col("median_health_score").alias("median_health"), count(f"from_{source}"))
