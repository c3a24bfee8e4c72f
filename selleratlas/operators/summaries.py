"""Stored daily and monthly summaries that answer any span without a rescan.

A summary is a sketch: two of them merge into the sketch of both spans. Each day
or month is a partition of its own in the stored table, so adding one leaves
the others as they are, and writing one again replaces it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from selleratlas.operators.history import month_of

#: 2 ** 12 registers estimate distinct counts within 1.6 percent (one standard error).
REGISTER_BITS = 12
#: Ranks within 0.0002 of all rows.
RANK_ITEMS = 32_768
PRICE_SHARES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def store_summaries(summaries: DataFrame, path: str, span: str) -> DataFrame:
    """Write the spans in ``summaries`` as partitions of the table at ``path`` and return the whole table."""
    # One task a span writes one file, not one for each task that met it.
    summaries.repartition(span).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(span).parquet(path)
    return summaries.sparkSession.read.schema(summaries.schema).parquet(path)


def daily_reach(lines: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Sketches of each seller's orders and buyers on each ``day`` with a purchase.

    Orders without lines stand under a null seller, so that the latest day is known.
    """
    people = buyers.select("customer_id", "customer_unique_id")
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("day"))
    sold = dated.join(lines.select("seller_id", "order_id").distinct(), "order_id", "left").join(people, "customer_id", "left")
    return sold.groupBy("seller_id", "day").agg(
        F.hll_sketch_agg("order_id", REGISTER_BITS).alias("orders"), F.hll_sketch_agg("customer_unique_id", REGISTER_BITS).alias("buyers"),
    )


def reach_by_span(summaries: DataFrame, spans: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """Estimated distinct orders and buyers of each seller in the last days up to the latest one stored."""
    age = F.date_diff(summaries.agg(F.max("day")).scalar(), F.col("day"))
    met = summaries.where(F.col("seller_id").isNotNull() & (age < max(spans))).withColumn("age", age)
    met = met.withColumn("span_days", F.explode(F.filter(F.array(*map(F.lit, spans)), lambda days: F.col("age") < days)))
    merged = met.groupBy("span_days", "seller_id").agg(F.hll_union_agg("orders").alias("orders"), F.hll_union_agg("buyers").alias("buyers"))
    return merged.select("span_days", "seller_id", F.hll_sketch_estimate("orders").alias("approx_orders"), F.hll_sketch_estimate("buyers").alias("approx_buyers"))


def monthly_prices(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """A sketch of all item prices of each ``month``, and their number."""
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("order_id", month_of("order_purchase_timestamp").alias("month"))
    priced = lines.where(F.col("price").isNotNull()).select("order_id", F.col("price").cast("double").alias("price")).join(dated, "order_id")
    return priced.groupBy("month").agg(F.kll_sketch_agg_double("price", RANK_ITEMS).alias("prices"), F.count("*").alias("n"))


def price_trend(summaries: DataFrame, months: int = 12, shares: tuple[float, ...] = PRICE_SHARES) -> DataFrame:
    """Price quantiles over each month and those before it, ``months`` in all."""
    ends = summaries.select(F.col("month").alias("end"))
    # A month counts in its own span and in those of the eleven months after it.
    later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i))).alias("end")
    spread = summaries.select(later, "prices", "n").join(F.broadcast(ends), "end")  # a row per month
    merged = spread.groupBy("end").agg(F.kll_merge_agg_double("prices", RANK_ITEMS).alias("prices"), F.sum("n").alias("n"))
    values = F.array(*(F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias("value")) for q in shares))
    return merged.select(F.col("end").alias("month"), "n", F.explode(values).alias("at")).select("month", "at.q", "at.value", "n")
