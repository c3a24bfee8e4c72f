"""Properties: relabelling, random inputs for quantiles, and independence from partitioning."""

import os
from itertools import combinations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from selleratlas.functions.quantiles import exact_quantiles
from selleratlas.operators import kmeans as km
from selleratlas.operators.features import seller_features, seller_order_pairs
from selleratlas.sources.tables import load_tables


def ari_direct(a, b):
    n = len(a)
    pairs = list(combinations(range(n), 2))
    same_a = np.array([a[i] == a[j] for i, j in pairs])
    same_b = np.array([b[i] == b[j] for i, j in pairs])
    index = float((same_a & same_b).sum())
    A, B, total = float(same_a.sum()), float(same_b.sum()), float(len(pairs))
    expected = A * B / total
    den = (A + B) / 2 - expected
    return 1.0 if den == 0 else (index - expected) / den


labels = st.lists(st.integers(0, 3), min_size=2, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=labels, perm=st.permutations([0, 1, 2, 3]), data=st.data())
def test_ari_matches_pair_counting_and_ignores_relabelling(spark, a, perm, data):
    b = data.draw(st.lists(st.integers(0, 3), min_size=len(a), max_size=len(a)))
    df = spark.createDataFrame([(x, y, perm[y]) for x, y in zip(a, b)], "a int, b int, c int")
    got = km.adjusted_rand(df, "a", "b").first()["ari"]
    relabelled = km.adjusted_rand(df, "a", "c").first()["ari"]
    assert got == pytest.approx(ari_direct(a, b), abs=1e-12)
    assert relabelled == pytest.approx(got, abs=1e-12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60))
def test_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    got = {r["q"]: r["value"] for r in exact_quantiles(df, ["v"], [0.0, 0.01, 0.5, 0.75, 1.0]).collect()}
    present = np.array([v for v in values if v is not None])
    if len(present) == 0:
        assert got == {}
        return
    for q in [0.0, 0.01, 0.5, 0.75, 1.0]:
        assert got[q] == pytest.approx(float(np.quantile(present, q)), rel=1e-9, abs=1e-9)


def test_features_do_not_depend_on_partitioning(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    a = seller_features(seller_order_pairs(t.lines, t.orders, t.reviews), t.orders, t.sellers)
    b = seller_features(seller_order_pairs(t.lines.repartition(13), t.orders.repartition(5), t.reviews.repartition(7)), t.orders, t.sellers)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
