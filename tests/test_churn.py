"""Activity around each cut, and forecasts of silence."""

import datetime as dt
import os

import numpy as np
import pytest

from selleratlas.operators import churn as ch
from selleratlas.plans.monitoring import seller_churn_forecast
from selleratlas.sources.tables import load_tables

AS_OF = dt.datetime(2024, 1, 1, 12)
DAY = dt.timedelta(days=1)


def frames(spark, sales, reviews=()):
    """``sales``: seller and days before the latest purchase; ``reviews``: place of the sale, score, days before."""
    lines = spark.createDataFrame([(s, f"o{i}") for i, (s, _) in enumerate(sales)] + [("lost", "none")], "seller_id string, order_id string")
    orders = spark.createDataFrame([(f"o{i}", AS_OF - d * DAY) for i, (_, d) in enumerate(sales)], "order_id string, order_purchase_timestamp timestamp_ntz")
    rated = [(f"o{i}", score, AS_OF - d * DAY, None) for i, score, d in reviews]
    return lines, orders, spark.createDataFrame(rated, "order_id string, review_score int, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")


def test_borders_of_a_cut(spark):
    """At the cut 90 days back, a sale at the cut counts before it and one 90 days earlier no longer does."""
    sales = [("now", 0), ("at_cut", 90), ("after", 89.999), ("after", 100), ("old", 180), ("older", 179.999)]
    t = frames(spark, sales, [(3, 1, 95), (3, 1, 80)])
    found = {r.seller_id: r for r in ch.active_sellers(ch.seller_activity(*t), t[1]).where("step = 3").collect()}
    assert {s: r.went_silent for s, r in found.items()} == {"at_cut": True, "after": False, "older": True}
    assert found["at_cut"].cut == AS_OF - 90 * DAY and found["at_cut"].quiet_days == 0
    # Of the two bad reviews only that before the cut counts.
    assert found["after"].negative_share == pytest.approx(1.5 / 3.5)


def test_no_orders_and_nothing_to_learn_from(spark):
    t = frames(spark, [("a", 0), ("b", 5)])
    sellers = ch.active_sellers(ch.seller_activity(*t), t[1])
    assert ch.fit_silence(sellers) is None
    assert [r.risk for r in ch.with_risk(sellers, None).where("step = 0").collect()] == [None, None]
    assert ch.active_sellers(ch.seller_activity(t[0], t[1].limit(0), t[2]), t[1].limit(0)).count() == 0


def test_forecast_beats_order_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    t = load_tables(spark, folder)
    found = seller_churn_forecast(spark, folder).toPandas()
    assert found["cut"].nunique() == 2 and not found.duplicated(["cut", "seller_id"]).any() and found["risk"].between(0, 1).all()
    past = found[found["cut"] == found["cut"].min()]
    assert found[found["cut"] == found["cut"].max()]["went_silent"].isna().all()
    at, lines = t.orders.toPandas().set_index("order_id")["order_purchase_timestamp"], t.lines.select("seller_id", "order_id").distinct().toPandas()
    lines = lines.assign(at=lines["order_id"].map(at)).dropna()
    cut = at.max() - 90 * DAY
    before = lines[(lines["at"] > cut - 90 * DAY) & (lines["at"] <= cut)].groupby("seller_id").size()
    later = set(lines[lines["at"] > cut]["seller_id"])
    assert dict(zip(past["seller_id"], past["went_silent"])) == {s: s not in later for s in before.index}

    silent = past["went_silent"].astype(bool).to_numpy()
    def wins(x):
        pairs = np.asarray(x)[silent][:, None] - np.asarray(x)[~silent]
        return ((pairs > 0) + 0.5 * (pairs == 0)).mean()
    ours, plain = wins(past["risk"]), wins(-past["seller_id"].map(before))
    print(len(past), silent.mean(), past["risk"].mean(), ours, plain)
    assert ours > plain and abs(past["risk"].mean() - silent.mean()) < 0.05
