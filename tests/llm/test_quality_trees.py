import os

import numpy as np

from selleratlas.llm.quality_trees import fit, quality_scores


def test_learns_an_interaction():
    x = np.random.default_rng(1).uniform(size=(4000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 1] < 0.3)).astype(float)
    model = fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == (y[2000:] > 0.5)).mean() > 0.98


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), labels).where("held_out")
    rows = scored.join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good, bad = [[r.score for r in rows if r.quality == q] for q in (1, 0)]
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.85


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (None, "some words", "b"), (2, "x" * 100_000, None)], "doc_id long, text string, quality string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    some = spark.createDataFrame([(1, 1), (2, 0), (2, None), (None, 1)], "doc_id long, quality int")
    for labels in (none, some):
        found = quality_scores(docs, labels).collect()
        assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
    assert quality_scores(docs.limit(0), some).count() == 0
