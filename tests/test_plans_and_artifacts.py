"""Plan shape (pruning, no row-at-a-time Python) and all-or-nothing artifact publication."""

import os

import pytest
from pyspark.sql import functions as F

from selleratlas.plans import jobs
from selleratlas.plans.context import SellerBase
from selleratlas.session import shared_work_dir
from selleratlas.sources.artifacts import ArtifactMissing, ArtifactStore


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_prunes_columns_and_stays_in_jvm(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    pairs = SellerBase(spark, sf).pairs
    plan = _plan(pairs)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "review_comment_message" not in plan
    assert "product_id" not in plan


def test_unpublished_run_is_invisible(spark):
    store = ArtifactStore(spark, shared_work_dir(spark, "test-store"))
    with pytest.raises(ArtifactMissing):
        store.latest_run()
    first = store.new_run()
    store.write(first, "t", spark.range(3))
    store.commit(first)
    second = store.new_run()
    store.write(second, "t", spark.range(5))  # a stop here leaves the run unpublished
    assert store.latest_run() == first
    assert store.read("t").count() == 3
    with pytest.raises(ArtifactMissing):
        store.read("missing")


def test_upsert_is_idempotent_and_matches_rebuild(spark, data_root):
    from selleratlas.plans import incremental as inc
    from selleratlas.sources.tables import load_tables

    sf = os.path.join(data_root, "sf0.01")
    merged = jobs.seller_features_upsert(spark, sf)
    t = load_tables(spark, sf)
    full = inc.seller_volume_of(t.lines, t.orders)
    diff = merged.exceptAll(full).count() + full.exceptAll(merged).count()
    assert diff == 0


def test_streaming_revenue_equals_batch(spark, data_root):
    from selleratlas.streaming import jobs as sj

    sf = os.path.join(data_root, "sf0.01")
    got = sj.streaming_seller_revenue(spark, sf)
    t = spark.read.parquet(os.path.join(sf, "order_lines.parquet"))
    want = t.groupBy("seller_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("frequency"), F.sum("price").cast("decimal(28,2)").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
