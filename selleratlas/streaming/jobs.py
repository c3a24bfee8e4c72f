"""Streaming maintenance of per-seller revenue and of integrity counts.

State lives in Spark's checkpointed state store (no watermark, so late rows
are never dropped). Each batch appends the running totals of the keys that it
touched, and readers take each key's largest: totals only grow, so a batch that
is repeated after a failure changes nothing, and no batch rewrites what others
wrote. A restart from the checkpoint resumes without losing or double-counting
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from selleratlas.sources.tables import SCHEMAS, conform

FREQUENCY = "seller_id string, frequency long"
REVENUE = "seller_id string, total_revenue decimal(28,2), n_lines long"
ORDER_COUNTS = "order_id string, n_orders long, n_lines long"


def read_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table from ``folder``, kept as files or as folders of part files; new ones are picked up as they land."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return conform(reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet"), SCHEMAS[table])


def _append_changes(totals: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Start a query that appends the changed rows of ``totals`` to ``folder``."""
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda changed, _epoch: changed.write.mode("append").parquet(folder)).start()


def _run(query: StreamingQuery) -> None:
    query.processAllAvailable()
    query.stop()


def seller_revenue_queries(lines: DataFrame, folder: str, checkpoint_root: str) -> list[StreamingQuery]:
    """Start the two stateful queries: distinct orders per seller, and revenue and line count per seller."""
    orders = lines.select("seller_id", "order_id").dropDuplicates(["seller_id", "order_id"])
    frequency = orders.groupBy("seller_id").agg(F.count("*").alias("frequency"))
    revenue = lines.groupBy("seller_id").agg(F.sum("price").cast("decimal(28,2)").alias("total_revenue"), F.count("*").alias("n_lines"))
    return [
        _append_changes(frequency, f"{folder}/seller_frequency", f"{checkpoint_root}/frequency"),
        _append_changes(revenue, f"{folder}/seller_revenue", f"{checkpoint_root}/revenue"),
    ]


def seller_revenue_result(spark: SparkSession, folder: str) -> DataFrame:
    frequency = spark.read.schema(FREQUENCY).parquet(f"{folder}/seller_frequency").groupBy("seller_id").agg(F.max("frequency").alias("frequency"))
    # Every change adds lines, so the row with most of them is the latest.
    revenue = spark.read.schema(REVENUE).parquet(f"{folder}/seller_revenue").groupBy("seller_id")
    revenue = revenue.agg(F.max_by("total_revenue", "n_lines").alias("total_revenue"), F.max("n_lines").alias("n_lines"))
    return frequency.join(revenue, "seller_id").select("seller_id", "frequency", "total_revenue", "n_lines")


def integrity_query(orders: DataFrame, lines: DataFrame, folder: str, checkpoint_root: str) -> StreamingQuery:
    """Count order rows and line rows of every order id, in any arrival order."""
    events = orders.select("order_id", F.lit(1).alias("o"), F.lit(0).alias("l")).unionByName(
        lines.select("order_id", F.lit(0).alias("o"), F.lit(1).alias("l"))
    )
    counts = events.groupBy("order_id").agg(F.sum("o").alias("n_orders"), F.sum("l").alias("n_lines"))
    return _append_changes(counts, f"{folder}/order_counts", f"{checkpoint_root}/integrity")


def integrity_result(spark: SparkSession, folder: str) -> DataFrame:
    """The four counters; a line stops being an orphan when its order arrives."""
    latest = spark.read.schema(ORDER_COUNTS).parquet(f"{folder}/order_counts").groupBy("order_id")
    latest = latest.agg(F.max("n_orders").alias("o"), F.max("n_lines").alias("l"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return latest.agg(
        total(F.col("o")).alias("n_orders"), total(F.col("l")).alias("n_order_items"),
        total(F.when(F.col("o") == 0, F.col("l"))).alias("orphan_items"), total(F.when(F.col("l") == 0, F.col("o"))).alias("orders_without_items"),
    )


def streaming_seller_revenue(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the order lines to the end, stop, restart from the checkpoint, and return the live table."""
    from selleratlas.session import shared_work_dir

    root = out_dir or shared_work_dir(spark, "stream-revenue")
    for _ in range(2):  # the second start resumes from the checkpoint and must change nothing
        for q in seller_revenue_queries(read_stream(spark, base_dir, "order_lines"), f"{root}/tables", f"{root}/checkpoints"):
            _run(q)
    return seller_revenue_result(spark, f"{root}/tables")


def streaming_integrity_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream orders and lines together, stop, restart from the checkpoint, and return the counts."""
    from selleratlas.session import shared_work_dir

    root = out_dir or shared_work_dir(spark, "stream-integrity")
    for _ in range(2):
        q = integrity_query(read_stream(spark, base_dir, "shop_orders"), read_stream(spark, base_dir, "order_lines"), f"{root}/tables", f"{root}/checkpoints")
        _run(q)
    return integrity_result(spark, f"{root}/tables")


# Reference SQL (DuckDB): the batch results the streams must converge to.
STREAMING_SELLER_REVENUE_SQL = """
SELECT seller_id, count(DISTINCT order_id)::BIGINT AS frequency, sum(price)::DECIMAL(28,2) AS total_revenue, count(*)::BIGINT AS n_lines
FROM order_lines GROUP BY seller_id
"""

STREAMING_INTEGRITY_COUNTS_SQL = """
SELECT (SELECT count(*) FROM shop_orders)::BIGINT AS n_orders,
       (SELECT count(*) FROM order_lines)::BIGINT AS n_order_items,
       (SELECT count(*) FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id))::BIGINT AS orphan_items,
       (SELECT count(*) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id))::BIGINT AS orders_without_items
"""
