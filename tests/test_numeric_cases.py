"""Small numeric cases for the model operators, checked against worked values and brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from selleratlas.functions.quantiles import exact_quantiles
from selleratlas.operators import clustering as cl
from selleratlas.operators import density as de
from selleratlas.operators import health as he
from selleratlas.operators import kmeans as km
from selleratlas.operators import stats as st
from selleratlas.operators.silhouette import silhouette_values


def points(spark, xs, name="x"):
    return spark.createDataFrame([(f"s{i:03d}", float(x)) for i, x in enumerate(xs)], f"seller_id string, {name} double")


def test_standardize_population_deviation(spark):
    sc = cl.fit_scaler(points(spark, [0, 1, 4, 5]), ["x"])
    assert sc.means[0] == 2.5 and sc.sds[0] == pytest.approx(2.061553, abs=1e-6)
    z = sc.transform(points(spark, [0, 1, 4, 5]))
    assert z.agg(F.avg("z_x"), F.stddev_pop("z_x")).first()[1] == pytest.approx(1.0)


def test_kmeans_and_silhouette(spark):
    pts = points(spark, [0, 1, 4, 5])
    prepared, n = km.prepare_points(pts, ["x"])
    fit = km.fit_many(prepared, ["x"], n, [(2, 42)], n_init=5)[(2, 42)]
    assert sorted(fit.centers[:, 0]) == [0.5, 4.5] and fit.inertia == pytest.approx(1.0)
    lab = km.assign(pts, ["x"], fit.centers)
    vals = silhouette_values(lab, ["x"], ["cluster"], 4)
    assert vals.agg(F.avg("sil_cluster")).first()[0] == pytest.approx(0.746032, abs=1e-6)


def test_kmeans_needs_k_points(spark):
    prepared, n = km.prepare_points(points(spark, [0, 1]), ["x"])
    with pytest.raises(ValueError):
        km.fit_many(prepared, ["x"], n, [(5, 42)])


@pytest.mark.parametrize("b,expected", [([1, 1, 0, 0], 1.0), ([0, 1, 0, 1], -0.5), ([0, 0, 1, 2], 4 / 7)])
def test_adjusted_rand(spark, b, expected):
    df = spark.createDataFrame(list(zip([0, 0, 1, 1], b)), "a int, b int")
    assert km.adjusted_rand(df, "a", "b").first()["ari"] == pytest.approx(expected)


def test_k_distance_knee_and_dbscan(spark):
    pts = points(spark, [0, 1, 2, 10])
    curve = de.k_distance(pts, ["x"], 2)
    assert [r["distance"] for r in curve.orderBy("position").collect()] == [1.0, 1.0, 1.0, 8.0]
    kn = de.knee(curve).first()
    assert (kn["knee_position"], kn["eps"]) == (2, 1.0)
    labels = {r["seller_id"]: r["label"] for r in de.dbscan(pts, ["x"], [1.0], 3).collect()}
    assert [labels[f"s{i:03d}"] for i in range(4)] == [0, 0, 0, -1]


def test_health_constant_bounds_and_tiers(spark):
    df = spark.createDataFrame([("s", 10.0, 3, 5, 1.0, 0.0, 0.0)],
                               "seller_id string, total_revenue double, frequency long, recency_days long, avg_delay_days double, neg_review_rate double, cancel_rate double")
    bounds = {"log_revenue": (1.0, 1.0), "log_frequency": (2.0, 2.0), "recency_days": (3.0, 3.0), "avg_delay_days": (0.0, 0.0)}
    assert he.with_health(df, bounds).first()["health_score"] == pytest.approx(67.5)
    scores = spark.createDataFrame([(s,) for s in [75.0, 74.99, 50.0, 30.0, 29.99, None]], "s double")
    tiers = [r[0] for r in scores.select(he.tier_column(F.col("s"))).collect()]
    assert tiers == ["Strong", "Stable", "Stable", "Fragile", "Critical", "Critical"]


def test_histogram_last_bin_closed(spark):
    h = st.histogram(points(spark, [0, 5, 10]), "x", 2).orderBy("bin").collect()
    assert [r["n"] for r in h] == [1, 2]


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    # A hot group holding most rows, small groups, duplicates and nulls.
    rows = [("hot", float(v)) for v in rng.integers(0, 50, 3000)] + [("g1", float(v)) for v in rng.normal(size=7)]
    rows += [("g2", 3.0), ("g2", None), ("g3", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, ["v"], [0.01, 0.25, 0.5, 0.99], ["g"]).collect()}
    for g in ["hot", "g1", "g2"]:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for q in [0.01, 0.25, 0.5, 0.99]:
            assert got[(g, q)] == pytest.approx(float(np.quantile(vals, q)))
    assert not any(g == "g3" for g, _ in got)


def test_a_frequent_value_is_sorted_as_one_row(spark, monkeypatch):
    from selleratlas.functions import quantiles

    sorted_rows = []

    def spy(df, order):
        sorted_rows.append(df.count())
        return quantiles_sorted(df, order)

    quantiles_sorted = quantiles.sorted_with_local_index
    monkeypatch.setattr(quantiles, "sorted_with_local_index", spy)
    values = [0.0] * 9000 + [float(v) for v in range(1, 1001)]
    df = spark.createDataFrame([(None, v) for v in values], "g string, v double").repartition(4)
    got = {r["q"]: (r["g"], r["value"], r["n"]) for r in exact_quantiles(df, ["v"], [0.5, 0.95], ["g"]).collect()}
    assert sorted_rows == [1001]
    assert got == {0.5: (None, 0.0, 10_000), 0.95: (None, pytest.approx(np.quantile(values, 0.95)), 10_000)}
