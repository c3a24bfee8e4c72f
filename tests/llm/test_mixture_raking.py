import numpy as np
import pytest
from pyspark.sql import functions as F

from selleratlas.llm.mixture_raking import MARGINS, mixed_documents, raked, token_count


def test_margins_follow_their_targets(spark):
    rows = [(s, l, t, 1000.0 * (1 + 3 * i + 2 * j + k)) for i, s in enumerate("ab") for j, l in enumerate("xyz") for k, t in enumerate("pq")]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens double")
    targets = {"source": {"a": 0.45, "b": 0.55}, "lang": {"x": 0.3, "y": 0.3, "z": 0.4}, "topic": {"p": 0.5, "q": 0.5}}
    tables = {m: spark.createDataFrame(list(t.items()), f"{m} string, share double") for m, t in targets.items()}
    out = raked(cells, tables, 0.3, 8)
    total = sum(r[3] for r in rows)
    for margin in MARGINS:
        got = {r[0]: r[1] / total / 0.3 for r in out.groupBy(margin).agg(F.sum("weight")).collect()}
        assert got == pytest.approx(targets[margin], abs=1e-3)


def test_hot_source_shrinks_and_odd_rows_pass(spark):
    rows = [(i, f"word {i} " * 20, "en", "big" if i % 4 else f"s{i % 8}", "x") for i in range(4000)] + [(None, None, None, None, None), (1, "", None, "big", "y"), (1, "", None, "big", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string")
    kept = mixed_documents(docs)
    assert kept.columns == docs.columns
    parts = {r["source"]: r["count"] for r in kept.groupBy("source").count().collect()}
    assert parts["big"] / 3000 < parts["s0"] / 500 and 0.7 < kept.count() / 4000 < 0.85
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(r.doc_id or -1 for r in mixed_documents(docs.repartition(7)).collect())
    assert mixed_documents(docs.limit(0)).count() == 0


def test_values_without_a_target_stay(spark):
    docs = spark.createDataFrame([(i, f"word {i} " * 20, "en", "a" if i % 2 else "b", "x") for i in range(1000)], "doc_id long, text string, lang string, source string, topic string")
    kept = mixed_documents(docs, targets={"source": spark.createDataFrame([("a", 0.5)], "source string, share double")})
    assert {r["source"] for r in kept.select("source").distinct().collect()} == {"a", "b"}


def fitted(tokens, targets, share, sweeps=200):
    """The same fitting on a dense array."""
    weight = tokens * share
    for _ in range(sweeps):
        for axis, target in enumerate(targets):
            others = tuple(a for a in range(tokens.ndim) if a != axis)
            factor = np.array(target) * tokens.sum() * share / weight.sum(axis=others)
            weight = np.minimum(weight * factor.reshape([-1 if a == axis else 1 for a in range(tokens.ndim)]), tokens)
    return weight


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_weights_equal_those_of_a_dense_fit(spark, share):
    """At 0.8 some cells give all they have."""
    tokens = np.random.default_rng(1).integers(10, 1000, (3, 2, 2)).astype(float)
    targets = [0.5, 0.3, 0.2], [0.6, 0.4], [0.5, 0.5]
    rows = [(*map(str, at), float(n)) for at, n in np.ndenumerate(tokens)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens double")
    tables = {m: spark.createDataFrame([(str(i), x) for i, x in enumerate(t)], f"{m} string, share double") for m, t in zip(MARGINS, targets)}
    got = {(r.source, r.lang, r.topic): r.weight for r in raked(cells, tables, share, 40, 1e-5).collect()}
    wanted = fitted(tokens, targets, share)
    assert max(abs(got[tuple(map(str, at))] - w) for at, w in np.ndenumerate(wanted)) < 0.005 * tokens.sum() * share


def test_tokens_are_words(spark):
    rows = spark.createDataFrame([(0, "  two \n\n words\t"), (1, ""), (2, None), (3, "w " * 300_000)], "i int, text string")
    assert [r[0] for r in rows.orderBy("i").select(token_count(F.col("text"))).collect()] == [2, 1, 1, 300_000]


def test_given_topics_are_balanced(spark):
    docs = spark.createDataFrame([(i, f"word {i} " * 20, "en", "a", "rare" if i % 10 == 0 else "common") for i in range(4000)], "doc_id long, text string, lang string, source string, topic string")
    target = spark.createDataFrame([("rare", 0.5), ("common", 0.5)], "topic string, share double")
    kept = {r["topic"]: r["count"] for r in mixed_documents(docs, targets={"topic": target}, share=0.15).groupBy("topic").count().collect()}
    assert kept["rare"] == pytest.approx(300, abs=50) and kept["common"] == pytest.approx(300, abs=70)
