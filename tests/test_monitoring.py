"""Seller history, stored summaries and corrective signals."""

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from selleratlas.operators import features as fe
from selleratlas.operators import history as hi
from selleratlas.operators import signals as si
from selleratlas.operators import summaries as su
from selleratlas.plans import monitoring
from selleratlas.plans.context import SellerBase
from selleratlas.sources.tables import load_tables

T = dt.datetime
PAIRS = "seller_id string, order_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, review_score int, seller_revenue decimal(28,2)"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return load_tables(spark, folder)


def test_months_equal_features_of_each_snapshot(spark, tables):
    """Running totals give what a rebuild from that month's orders gives."""
    months = hi.snapshot_months(tables.orders)
    found = hi.metrics_by_month(hi.monthly_totals(fe.seller_order_pairs(tables.lines, tables.orders, tables.reviews)), months).toPandas()
    columns = ["frequency", "cancel_rate", "neg_review_rate", "avg_delivery_days", "avg_delay_days", "n_delivered_orders"]
    for month in (dt.date(2022, 6, 1), dt.date(2023, 11, 1)):
        end = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        orders = tables.orders.where(F.col("order_purchase_timestamp") < F.lit(T(end.year, end.month, 1)).cast("timestamp_ntz"))
        lines = tables.lines.join(orders, "order_id", "left_semi")
        expected = fe.seller_metrics(fe.seller_order_pairs(lines, orders, tables.reviews)).toPandas().set_index("seller_id").sort_index()
        got = found[found["month"] == month].set_index("seller_id").sort_index()
        pd.testing.assert_frame_equal(got[columns], expected[columns], check_dtype=False)
        assert (got["total_revenue"] == expected["total_revenue_exact"].astype(float)).all()


def test_history_and_trend_keep_their_laws(spark, folder, tables):
    history = monitoring.seller_history(spark, folder)
    rows = history.orderBy("seller_id", "month").collect()
    months = [r["month"] for r in hi.snapshot_months(tables.orders).orderBy("month").collect()]
    by_seller = defaultdict(list)
    for r in rows:
        by_seller[r["seller_id"]].append(r)
    for seen in by_seller.values():
        assert [r["month"] for r in seen] == months[-len(seen) :]
        assert all(a["frequency"] <= b["frequency"] for a, b in zip(seen, seen[1:]))
        assert all((r["segment_key"] == "new_low_data") == (r["frequency"] < 5) for r in seen)
    trend = hi.segment_trend(history, hi.snapshot_months(tables.orders), ["premium", "underperforming", "declining", "emerging", "atrisk", "new_low_data"]).collect()
    assert len(trend) == 6 * len(months)
    emerging = {r["month"]: r["n_sellers"] for r in trend if r["segment_key"] == "emerging"}
    gained = defaultdict(int)
    for r in trend:
        gained[r["month"]] += r["from_emerging"]
        assert r["segment_key"] != "new_low_data" or r["from_emerging"] == 0
        assert (r["median_health"] is None) == (r["n_sellers"] == 0)
    assert [gained[m] for m in months] == [0] + [emerging[m] for m in months[:-1]]


def test_reviews_of_shared_orders(spark, folder):
    pairs = [("A", "o1", 1), ("B", "o1", 1), ("A", "o2", 5), ("A", "o3", None), ("B", "o4", None), ("C", "o5", 2), ("C", "o6", 4)]
    found = si.own_review_rates(spark.createDataFrame(pairs, "seller_id string, order_id string, review_score int"))
    assert {tuple(r) for r in found.collect()} == {("A", 1, 0.0), ("B", 1, None), ("C", 0, 0.5)}
    whole = monitoring.shared_review_impact(spark, folder).toPandas()
    scored = SellerBase(spark, folder).scored.toPandas().set_index("seller_id")
    assert (whole.set_index("seller_id")["health_score"] == scored["health_score"].reindex(whole["seller_id"])).all()
    alone = whole[(whole["shared_orders"] == 0) & ~whole["seller_id"].map(scored["review_data_imputed"])]
    assert len(alone) and (alone["neg_review_rate"] == alone["own_neg_review_rate"]).all() and (alone["health_score"] == alone["own_health_score"]).all()


def test_stalled_quality_cycles(spark):
    now, day = T(2024, 1, 1), dt.timedelta(days=1)

    def sale(seller, cycle, score, late):
        bought = now - 90 * cycle * day - day
        return (seller, f"{seller}{cycle}", "delivered", bought, None if late is None else bought + late * day, bought, score, None)

    rows = [sale("same", 0, 1, 3), sale("same", 2, 1, 3), sale("better", 0, 1, 2), sale("better", 2, 1, 3), sale("worse", 0, 2, None), sale("worse", 2, 5, 4)]
    rows += [sale("gap", 0, 1, 3), sale("gap", 1, 1, 3), sale("silent", 0, None, None), sale("silent", 2, None, None)]
    orders = spark.createDataFrame([(now,)], "order_purchase_timestamp timestamp_ntz")
    found = si.quality_cycles(spark.createDataFrame(rows, PAIRS), orders).where("cycle = 0").collect()
    assert {r["seller_id"]: r["stalled"] for r in found} == {"same": True, "better": False, "worse": True, "gap": None, "silent": None}


def test_spans_from_daily_summaries(spark, tables, tmp_path):
    daily = su.daily_reach(tables.lines, tables.orders, tables["buyers"])
    last = daily.agg(F.max("day")).first()[0]
    stored = su.store_summaries(daily.where(F.col("day") < last), str(tmp_path / "reach"), "day")
    kept = {p: p.stat().st_mtime_ns for p in (tmp_path / "reach").glob("day=*/*.parquet")}
    stored = su.store_summaries(daily.where(F.col("day") == last), str(tmp_path / "reach"), "day")
    assert all(p.stat().st_mtime_ns == at for p, at in kept.items())
    found = {(r["span_days"], r["seller_id"]): (r["approx_orders"], r["approx_buyers"]) for r in su.reach_by_span(stored).collect()}
    sold = tables.lines.join(tables.orders, "order_id").join(tables["buyers"], "customer_id").withColumn("age", F.date_diff(F.lit(last), F.to_date("order_purchase_timestamp")))
    for span in (30, 90, 365):
        exact = sold.where(F.col("age") < span).groupBy("seller_id").agg(F.count_distinct("order_id").alias("o"), F.count_distinct("customer_unique_id").alias("b")).collect()
        assert len(exact) == sum(s == span for s, _ in found)
        near = [abs(found[span, r["seller_id"]][0] - r["o"]) <= 0.05 * r["o"] and abs(found[span, r["seller_id"]][1] - r["b"]) <= 0.05 * r["b"] for r in exact]
        assert sum(near) >= 0.95 * len(near)


def test_price_ranks_over_rolling_years(spark, folder, tables):
    found = monitoring.price_trend(spark, folder).toPandas()
    sold = tables.lines.join(tables.orders, "order_id").select(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"), F.col("price").cast("double")).toPandas()
    for month, rows in found.groupby("month"):
        first = (pd.Timestamp(month) - pd.DateOffset(months=11)).date()
        prices = sold[(sold["month"] >= first) & (sold["month"] <= month)]["price"].sort_values().to_numpy()
        assert set(rows["n"]) == {len(prices)} and rows.sort_values("q")["value"].is_monotonic_increasing
        for q, value in zip(rows["q"], rows["value"]):
            low, high = prices.searchsorted(value, "left") + 1, prices.searchsorted(value, "right")
            wanted = -(-q * len(prices) // 1)
            assert low <= high and low - 0.001 * len(prices) <= wanted <= high + 0.001 * len(prices)
