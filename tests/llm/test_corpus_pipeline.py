import corpus_pipeline as cp
from selleratlas.llm.storage import stored

ITEM = "A train leaves the station at noon and travels 60 km each hour. After 3 hours it meets Anna who walks 5 km in total. How far did it go?"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, predicted int"


def test_stages_drop_what_they_find(spark, tmp_path):
    words = lambda i: " ".join(f"word{(i * 37 + j * j) % 997}" for j in range(80))
    rows = [(i, words(i)) for i in range(12)] + [(20, words(3) + " more"), (21, ITEM + " " + words(21)), (5, words(5)), (None, None), (22, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), None) for i, t in rows], COLUMNS)
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for name, stage in cp.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        left.append(sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect()))
    assert left[0] == sorted(i if i is not None else -1 for i, _ in rows)
    assert left[1] == [-1, *range(12), 21, 22]
    assert left[2] == [-1, *range(12), 22]
    assert set(left[3]) <= set(left[2])
    encoded = cp.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in encoded) == left[3]
