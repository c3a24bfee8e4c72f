"""CSV ingest with declared types, and a build rerun after a stop."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from selleratlas.plans import build as bd
from selleratlas.plans.context import SellerBase
from selleratlas.session import shared_work_dir
from selleratlas.sources.artifacts import ArtifactStore
from selleratlas.sources.tables import read_table


def test_csv_reviews_with_line_breaks_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-in-")
    # Made-up reviews: a quoted comment with a line break and an embedded quote, and a missing answer time.
    text = (
        "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
        'r1,o1,5,,"great, fast\nwould buy ""again""",2018-01-10 00:00:00,2018-01-11 10:30:00\n'
        "r2,o2,,Meh,,2018-01-12 00:00:00,\n"
    )
    with open(os.path.join(folder, "order_reviews.csv"), "w") as fh:
        fh.write(text)
    df = read_table(spark, folder, "order_reviews", fmt="csv")
    rows = {r["review_id"]: r for r in df.collect()}
    assert dict(df.dtypes)["review_answer_timestamp"] == "timestamp_ntz" and dict(df.dtypes)["review_score"] == "int"
    assert rows["r1"]["review_comment_message"] == 'great, fast\nwould buy "again"'
    assert rows["r2"]["review_score"] is None and rows["r2"]["review_answer_timestamp"] is None
    assert str(rows["r1"]["review_answer_timestamp"]) == "2018-01-11 10:30:00"


def test_rerun_after_stop_matches_clean_run(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    stopped = ArtifactStore(spark, shared_work_dir(spark, "test-stopped"))
    try:
        bd.run_build(spark, sf, stopped, stop_after=2)
    except bd.BuildStopped:
        pass
    bd.run_build(spark, sf, stopped)
    clean = ArtifactStore(spark, shared_work_dir(spark, "test-clean"))
    bd.run_build(spark, sf, clean)
    for name in ["quality_report", "seller_order_pairs", "seller_features"]:
        a, b = stopped.read(name), clean.read(name)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = {r["artifact"]: r["n_rows"] for r in bd.artifact_counts(stopped).collect()}
    assert counts["quality_report"] == 1 and counts["model_diagnostics"] == 1 and counts["segment_report"] == 6
    assert counts["sellers_segmented"] == counts["seller_features"]
    report = stopped.read("segment_report", bd.SEGMENT_REPORT_SCHEMA).collect()
    assert report[-1]["segment_key"] == "new_low_data"
    seg = stopped.read("sellers_segmented", bd.SEGMENTED_SCHEMA)
    assert seg.where(F.col("cluster") == -1).where(F.col("segment_key") != "new_low_data").count() == 0


def test_build_computes_features_once(spark, data_root, tmp_path, monkeypatch):
    bases = []
    monkeypatch.setattr(bd, "SellerBase", lambda *args, **kwargs: bases.append(SellerBase(*args, **kwargs)) or bases[-1])
    with pytest.raises(bd.BuildStopped):
        bd.run_build(spark, f"{data_root}/sf0.001", ArtifactStore(spark, str(tmp_path)), stop_after=3)
    raw = set(bases[0].lines.inputFiles())
    assert not raw & set(bases[0].pairs.inputFiles()) and not raw & set(bases[0].eligible.inputFiles())


def test_diagnostics_fit_each_model_once_and_all_together(spark, monkeypatch):
    from selleratlas.operators import clustering as cl
    from selleratlas.settings import DEFAULTS as s

    def fit(_points, requests, _settings):
        raise InterruptedError(*requests)

    monkeypatch.setattr(cl, "fit_segmentation", fit)
    names = dict.fromkeys(["frequency", *s.cluster_features])
    features = spark.range(20).select(F.col("id").cast("string").alias("seller_id"), *[(F.col("id") + 5).alias(c) for c in names])
    with pytest.raises(InterruptedError) as asked:
        bd.model_diagnostics(SellerBase.of_features(features))
    wanted = {(k, s.seed) for k in s.k_candidates} | {(s.n_clusters, seed) for seed in s.stability_seeds}
    assert sorted(asked.value.args) == sorted(wanted)


def test_build_fits_segments_and_their_checks_together(spark, data_root, tmp_path, monkeypatch):
    from selleratlas.operators import clustering as cl
    from selleratlas.settings import DEFAULTS as s

    def fit(_points, requests, _settings):
        raise InterruptedError(*requests)

    monkeypatch.setattr(cl, "fit_segmentation", fit)
    with pytest.raises(InterruptedError) as asked:
        bd.run_build(spark, f"{data_root}/sf0.001", ArtifactStore(spark, str(tmp_path)))
    wanted = {(k, s.seed) for k in s.k_candidates} | {(s.n_clusters, seed) for seed in s.stability_seeds}
    assert sorted(asked.value.args) == sorted(wanted)
