"""Serving helpers on small made-up seller rows, and the sampled silhouette."""

import os

import pytest
from pyspark.sql import functions as F

from selleratlas.operators import serving as sv
from selleratlas.operators.silhouette import sampled_silhouette, silhouette_values
from selleratlas.plans import jobs, views
from selleratlas.plans.context import SellerBase
from selleratlas.sources.artifacts import ArtifactMissing, ArtifactStore


@pytest.fixture(scope="module")
def sellers(spark):
    # Made-up sellers: ids with pattern characters, a null state and a tie on health.
    rows = [
        ("abc%_0123456789abcdef", "SP", 80.0, "Emerging", 12, 1234.5),
        ("short-id", "sp", 80.0, "Premium & Consistent", 40, 2_500_000.0),
        ("00ffeeddccbbaa99887766", None, 55.5, "Declining", 6, 999.4),
        ("zz-seller", "RJ", None, "New / Low Data", 1, 10.0),
    ]
    return spark.createDataFrame(rows, "seller_id string, seller_state string, health_score double, segment_name string, frequency long, total_revenue double")


def test_search_is_literal_case_insensitive_and_falls_back(sellers):
    hit = sv.seller_search(sellers, "  %_0 ").collect()
    assert [r["seller_id"] for r in hit] == ["abc%_0123456789abcdef"] and not hit[0]["is_fallback"]
    sp = {r["seller_id"] for r in sv.seller_search(sellers, "Sp").collect()}
    assert sp == {"abc%_0123456789abcdef", "short-id"}
    within = sv.seller_search(sellers, "sp", "Emerging").collect()
    assert [r["seller_id"] for r in within] == ["abc%_0123456789abcdef"]
    none = sv.seller_search(sellers, "no-such-thing").collect()
    assert len(none) == 4 and all(r["is_fallback"] and r["n_matches"] == 0 for r in none)
    assert len(sv.seller_search(sellers, "").collect()) == 4


def test_top_sellers_format(sellers):
    top = sv.top_sellers(sellers, 3).collect()
    assert [r["seller_id"] for r in top] == ["abc%_0123456789abcdef", "short-id", "00ffeeddccbbaa99887766"]
    assert top[0]["short_id"] == "abc%_01234…cdef" and top[1]["short_id"] == "short-id"
    assert [r["revenue_label"] for r in top] == ["R$ 1.2K", "R$ 2.5M", "R$ 999"]
    assert [r["health"] for r in top] == [80, 80, 56]
    assert [r["rank"] for r in top] == [1, 2, 3]


def test_sampled_silhouette_equals_exact_on_full_sample(spark, data_root):
    b = SellerBase(spark, os.path.join(data_root, "sf0.01"))
    pts = b.z.join(b.labels.select("seller_id", "cluster"), "seller_id")
    out, estimate, m = sampled_silhouette(pts, b.zcols, "cluster", 5000)
    n = pts.count()
    exact = silhouette_values(pts, b.zcols, ["cluster"], n).agg(F.avg("sil_cluster")).first()[0]
    assert m == n and estimate == pytest.approx(exact, abs=1e-12)
    assert out.where("sampled").count() == n


def test_serving_answers_from_a_published_build_without_fitting(spark, data_root, tmp_path, monkeypatch):
    raw = os.path.join(data_root, "sf0.01")
    base = SellerBase(spark, raw, with_density=False)
    store = ArtifactStore(spark, str(tmp_path / "build"))
    run = store.new_run()
    store.write(run, "sellers_segmented", base.segmented)
    store.write(run, "model_diagnostics", base.bounds_table.agg(F.collect_list(F.struct("feature", "lo", "hi")).alias("health_score_bounds")), "json")
    store.commit(run)
    expected = {row["axis"]: row["value"] for row in sv.seller_vs_segment(base.segmented, base.bounds).groupBy("axis").agg(F.sum("value").alias("value")).collect()}

    def refuse(*_args, **_kwargs):
        raise AssertionError("a model was fitted")

    monkeypatch.setattr("selleratlas.operators.clustering.fit_segmentation", refuse)
    found = jobs.seller_vs_segment(spark, store.root).groupBy("axis").agg(F.sum("value").alias("value")).collect()
    assert {row["axis"]: row["value"] for row in found} == pytest.approx(expected)
    for job in (jobs.overview_kpis, jobs.segment_shares, jobs.segment_projection, jobs.segment_vs_market, jobs.segment_health_spread,
                jobs.low_health_tail, jobs.segment_list, jobs.seller_search, jobs.top_sellers, jobs.seller_card, jobs.seller_lookup):
        assert job(spark, store.root).count() > 0, job.__name__
    # Written views come from the build alone; without its diagnostics there is nothing to take the bounds from.
    written = {r["view"]: r["n_rows"] for r in views.write_views(store, run).collect()}
    assert list(written) == [v.__name__ for v in views.VIEWS] and written["overview_kpis"] == 1
    assert written["seller_vs_segment"] == 6 * base.segmented.count()
    partial = ArtifactStore(spark, str(tmp_path / "partial"))
    run = partial.new_run()
    partial.write(run, "sellers_segmented", base.segmented)
    partial.commit(run)
    with pytest.raises(ArtifactMissing):
        jobs.seller_vs_segment(spark, partial.root)
    with pytest.raises(ValueError, match="one snapshot"):
        jobs.segment_movement(spark, store.root)


def test_labels_round_exact_values_to_even():
    amounts = {1250: "R$ 1.2K", 1150: "R$ 1.1K", 999.5: "R$ 1000", 1_250_000: "R$ 1.2M", 0.5: "R$ 0", -1350: "R$ -1.4K"}
    assert {v: sv.compact_revenue(v) for v in amounts} == amounts


def test_health_halves_round_to_even(spark):
    rows = [(f"s{i}", "SP", health, "Emerging", 5, 10.0) for i, health in enumerate([72.5, 71.5, None])]
    top = sv.top_sellers(spark.createDataFrame(rows, "seller_id string, seller_state string, health_score double, segment_name string, frequency long, total_revenue double"))
    assert [r["health"] for r in top.collect()] == [72, 72, None]
