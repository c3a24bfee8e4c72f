"""Marketplaces with few sellers, and tables kept as folders of part files."""

from pyspark.sql import functions as F

from selleratlas import session
from selleratlas.plans import jobs
from selleratlas.sources.tables import load_tables
from selleratlas.streaming import jobs as streaming


def few_orders(spark, data_root, target):
    """A copy with one order line for each of ten sellers, so that none reaches the clustering population."""
    t = load_tables(spark, f"{data_root}/sf0.001")
    lines = t.lines.join(t.orders.select("order_id"), "order_id", "left_semi").dropDuplicates(["seller_id"]).orderBy("seller_id").limit(10)
    lines.coalesce(1).write.parquet(f"{target}/order_lines.parquet")
    for name, table in (("shop_orders", t.orders), ("order_reviews", t.reviews), ("sellers", t.sellers)):
        table.repartition(3).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_no_seller_with_enough_orders(spark, data_root, tmp_path):
    folder = few_orders(spark, data_root, tmp_path)
    low = jobs.low_data_profile(spark, folder).collect()
    assert [(r["n_sellers"], r["seller_share_pct"], r["revenue_share_pct"]) for r in low] == [(10, 100.0, 100.0)]
    assert jobs.seller_search(spark, folder, "no such seller").where("is_fallback").count() == 10


def test_stream_of_part_files_equals_the_batch_result(spark, data_root, tmp_path):
    folder = few_orders(spark, data_root, tmp_path)
    found = streaming.streaming_integrity_counts(spark, folder).collect()
    batch = jobs.integrity_report(spark, folder)
    common = [c for c in batch.columns if c in found[0].asDict()]
    assert common and [[r[c] for c in common] for r in found] == [list(r) for r in batch.select(*common).collect()]
    revenue = {r["seller_id"]: r["revenue"] for r in streaming.streaming_seller_revenue(spark, folder).withColumnRenamed("total_revenue", "revenue").collect()}
    lines = spark.read.parquet(f"{folder}/order_lines.parquet").groupBy("seller_id").agg(F.sum("price").alias("p")).collect()
    assert revenue.keys() == {r["seller_id"] for r in lines}


def test_checkpoints_default_to_the_shared_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://names:8020")
    try:
        assert session.default_checkpoint_dir(spark).startswith("hdfs://names:8020/tmp/")
    finally:
        conf.set("fs.defaultFS", before)


def test_lookup_lists_every_match(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = jobs.seller_search(spark, folder, "a").count()
    shown = jobs.seller_lookup(spark, folder, "a").select("seller_id", "rank").distinct().collect()
    assert sorted(r["rank"] for r in shown) == list(range(1, min(found, 150) + 1))
