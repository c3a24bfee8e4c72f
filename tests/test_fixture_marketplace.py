"""A hand-worked marketplace covering the traps of the feature stage.

o1 has two sellers and is delivered six hours early; o2 is late by 2 days 8
hours; o3 is cancelled (still revenue, no review); o4 lacks its delivery date;
o5 has no items and sets the snapshot date; line o9 is an orphan.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from selleratlas.operators import features as fe
from selleratlas.operators import quality as qa
from selleratlas.sources.tables import SCHEMAS, conform

T = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    orders = [
        ("o1", "c1", "delivered", T(2018, 1, 1, 10), None, None, T(2018, 1, 9, 18), T(2018, 1, 10)),
        ("o2", "c2", "delivered", T(2018, 2, 1, 20), None, None, T(2018, 2, 12, 8), T(2018, 2, 10)),
        ("o3", "c3", "canceled", T(2018, 3, 1, 12), None, None, None, T(2018, 3, 20)),
        ("o4", "c4", "delivered", T(2018, 3, 5, 9), None, None, None, T(2018, 3, 25)),
        ("o5", "c5", "canceled", T(2018, 4, 1, 8), None, None, None, T(2018, 4, 20)),
    ]
    lines = [
        ("o1", 1, "p", "A", T(2018, 1, 2), Decimal("100"), Decimal("10")),
        ("o1", 2, "p", "A", T(2018, 1, 2), Decimal("50"), Decimal("5")),
        ("o1", 3, "p", "B", T(2018, 1, 2), Decimal("30"), Decimal("3")),
        ("o2", 1, "p", "A", T(2018, 2, 2), Decimal("200"), Decimal("20")),
        ("o3", 1, "p", "A", T(2018, 3, 2), Decimal("40"), Decimal("4")),
        ("o4", 1, "p", "C", T(2018, 3, 6), Decimal("80"), Decimal("8")),
        ("o9", 1, "p", "B", T(2018, 1, 2), Decimal("20"), Decimal("2")),
    ]
    reviews = [
        ("r1", "o1", 5, None, None, T(2018, 1, 10), T(2018, 1, 11)),
        ("r2", "o1", 1, None, None, T(2018, 1, 11), T(2018, 1, 12)),
        ("r3", "o2", 2, None, None, T(2018, 2, 12), T(2018, 2, 13)),
        ("r4", "o2", 4, None, None, T(2018, 2, 12), None),
    ]
    def mk(rows, name):
        return conform(spark.createDataFrame(rows, SCHEMAS[name]), SCHEMAS[name])

    return mk(orders, "shop_orders"), mk(lines, "order_lines"), mk(reviews, "order_reviews")


def test_integrity_report(tables):
    orders, lines, reviews = tables
    row = qa.integrity_report(orders, lines, reviews).first()
    assert tuple(row) == (5, 7, 1, 1, 2, 2, 1)


def test_latest_review(tables):
    _, _, reviews = tables
    got = {r["order_id"]: r["review_score"] for r in qa.latest_review_per_order(reviews).collect()}
    assert got == {"o1": 1, "o2": 4}


def test_multi_seller_stats(tables):
    _, lines, _ = tables
    row = qa.multi_seller_stats(lines).first()
    assert (row["total_orders_with_items"], row["multi_seller_orders"]) == (5, 1)
    assert row["multi_seller_orders_pct"] == 20.0
    assert row["multi_seller_revenue_pct"] == 34.62


def test_seller_features(tables):
    orders, lines, reviews = tables
    pairs = fe.seller_order_pairs(lines, orders, reviews)
    assert pairs.agg(F.sum("seller_revenue")).first()[0] == Decimal("520.00")
    f = {r["seller_id"]: r for r in fe.seller_features(pairs, orders, None).collect()}
    a, b, c = f["A"], f["B"], f["C"]
    assert (a["frequency"], a["total_revenue"], a["recency_days"], a["n_delivered_orders"]) == (3, 390.0, 30, 2)
    assert a["cancel_rate"] == pytest.approx(1 / 3) and a["neg_review_rate"] == pytest.approx(1 / 3)
    assert (a["avg_delivery_days"], a["avg_delay_days"], a["avg_ticket"]) == (9.0, 0.5, 130.0)
    assert (b["frequency"], b["total_revenue"], b["recency_days"], b["cancel_rate"]) == (2, 50.0, 89, 0.0)
    assert (b["neg_review_rate"], b["avg_delivery_days"], b["avg_delay_days"]) == (0.5, 8.0, -1.0)
    assert (c["frequency"], c["recency_days"], c["n_delivered_orders"]) == (1, 26, 0)
    assert c["neg_review_rate"] == pytest.approx(5 / 12)
    assert (c["avg_delivery_days"], c["avg_delay_days"]) == (8.5, -0.25)
    assert c["delivery_data_imputed"] and c["review_data_imputed"]
    assert not (a["delivery_data_imputed"] or a["review_data_imputed"])
