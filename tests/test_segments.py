"""Segment naming on known profiles, and properties of the segmented seller table."""

import os

import pytest
from pyspark.sql import functions as F

from selleratlas.operators import segments as sg
from selleratlas.plans.context import SellerBase

# Five published cluster profiles of a real marketplace run (cluster, sellers,
# seller %, revenue %, median revenue, median recency, median negative rate, median health).
GOLDEN = [
    (1, 678, 21.91, 80.8, 8122.17, 61.0, 0.1285, 73.3),
    (0, 608, 19.64, 5.64, 1056.1, 69.0, 0.0714, 64.3),
    (2, 254, 8.21, 5.17, 1568.75, 91.5, 0.2857, 57.0),
    (3, 201, 6.49, 3.39, 1209.64, 391.0, 0.1111, 57.0),
    (4, 53, 1.71, 0.82, 863.42, 207.0, 0.3077, 50.6),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(
        GOLDEN,
        "cluster int, n_sellers long, seller_share_pct double, revenue_share_pct double, median_revenue double, "
        "median_recency_days double, median_neg_review_rate double, median_health double",
    )


def test_names_by_elimination(golden):
    names = {r["cluster"]: r["segment_key"] for r in sg.name_segments(golden).collect()}
    assert names == {1: "premium", 0: "emerging", 2: "underperforming", 3: "declining", 4: "atrisk"}


def test_impacts(golden):
    imp = {r["segment_key"]: r for r in sg.segment_impacts(golden, sg.name_segments(golden)).collect()}
    assert imp["premium"]["metric"] == pytest.approx(80.8 / 21.91)
    assert round(imp["premium"]["metric"], 1) == 3.7
    assert imp["underperforming"]["baseline"] == pytest.approx(0.1285)
    assert imp["declining"]["metric"] == pytest.approx(201 * 1209.64)
    assert imp["atrisk"]["baseline"] == pytest.approx(1.71)


def test_naming_needs_five_clusters(golden):
    with pytest.raises(ValueError):
        sg.name_segments(golden.where(F.col("cluster") != 4))


def test_segmented_table_properties(spark, data_root):
    b = SellerBase(spark, os.path.join(data_root, "sf0.01"), with_density=False)
    seg = b.segmented
    n = b.features.count()
    assert seg.count() == n and seg.select("seller_id").distinct().count() == n
    assert seg.where((F.col("health_score") < 0) | (F.col("health_score") > 100)).count() == 0
    per_cluster = seg.where(F.col("cluster") >= 0).groupBy("cluster").agg(F.count_distinct("segment_key").alias("k")).collect()
    assert all(r["k"] == 1 for r in per_cluster)
    keys = seg.where(F.col("cluster") >= 0).select("segment_key").distinct().count()
    assert keys == 5
    low = seg.where(F.col("cluster") == -1)
    assert low.where(F.col("segment_key") != "new_low_data").count() == 0
    assert low.where(F.col("frequency") >= 5).count() == 0
    report = b.report.collect()
    assert len(report) == 6 and report[-1]["segment_key"] == "new_low_data"
    assert sum(r["seller_share_pct"] for r in report) == pytest.approx(100, abs=0.05)
    assert sum(r["revenue_share_pct"] for r in report) == pytest.approx(100, abs=0.05)
    total = b.lines.agg(F.sum("price")).first()[0]
    assert seg.agg(F.sum("total_revenue")).first()[0] == pytest.approx(float(total))
