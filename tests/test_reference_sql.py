"""Queries with a stated result compared with their reference SQL in DuckDB at sf0.01."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from selleratlas.operators import features as fe
from selleratlas.operators import health as he
from selleratlas.operators import links as li
from selleratlas.operators import quality as qa
from selleratlas.operators import signals as si
from selleratlas.operators import stats as st
from selleratlas.plans import jobs, monitoring
from selleratlas.sources.tables import TABLE_NAMES
from selleratlas.streaming import jobs as sj

CASES = [
    (jobs.orphan_items, qa.ORPHAN_ITEMS_SQL),
    (jobs.orders_without_items, qa.ORDERS_WITHOUT_ITEMS_SQL),
    (jobs.duplicate_review_stats, qa.DUPLICATE_REVIEW_STATS_SQL),
    (jobs.delivered_missing_date, qa.DELIVERED_MISSING_DATE_SQL),
    (jobs.integrity_report, qa.INTEGRITY_REPORT_SQL),
    (jobs.latest_review_per_order, qa.LATEST_REVIEW_PER_ORDER_SQL),
    (jobs.geo_centroids, qa.GEO_CENTROIDS_SQL),
    (jobs.geo_fanout, qa.GEO_FANOUT_SQL),
    (jobs.seller_geo_enrichment, qa.SELLER_GEO_ENRICHMENT_SQL),
    (jobs.multi_seller_stats, qa.MULTI_SELLER_STATS_SQL),
    (jobs.sellers_per_order, qa.SELLERS_PER_ORDER_SQL),
    (jobs.review_score_counts, qa.REVIEW_SCORE_COUNTS_SQL),
    (jobs.reference_date, qa.REFERENCE_DATE_SQL),
    (jobs.seller_order_pairs, fe.SELLER_ORDER_PAIRS_SQL),
    (jobs.seller_features, fe.SELLER_FEATURES_SQL),
    (jobs.seller_rfm, fe.SELLER_RFM_SQL),
    (jobs.seller_cancel_rate, fe.SELLER_CANCEL_RATE_SQL),
    (jobs.seller_neg_review_rate, fe.SELLER_NEG_REVIEW_RATE_SQL),
    (jobs.seller_delivery_metrics, fe.SELLER_DELIVERY_METRICS_SQL),
    (jobs.threshold_sensitivity, fe.THRESHOLD_SENSITIVITY_SQL),
    (jobs.feature_coverage, fe.FEATURE_COVERAGE_SQL),
    (jobs.health_bounds, he.HEALTH_BOUNDS_SQL),
    (jobs.health_tiers, he.HEALTH_TIERS_SQL),
    (jobs.seller_health_ranking, he.SELLER_HEALTH_RANKING_SQL),
    (jobs.price_describe, st.PRICE_DESCRIBE_SQL),
    (jobs.price_histogram, st.PRICE_HISTOGRAM_SQL),
    (jobs.log_price_histogram, st.LOG_PRICE_HISTOGRAM_SQL),
    (monitoring.early_quality_signals, si.EARLY_SIGNALS_SQL),
    (monitoring.distance_adjusted_delivery, si.DELIVERY_AGAINST_DISTANCE_SQL),
    (monitoring.seller_complaint_words, si.COMPLAINT_WORDS_SQL),
    (monitoring.broken_links, li.BROKEN_LINKS_SQL),
    (sj.streaming_integrity_counts, sj.STREAMING_INTEGRITY_COUNTS_SQL),
]


def _norm(v):
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    return v


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(sf_dir):
    c = duckdb.connect()
    for t in TABLE_NAMES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return c


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, con, sf_dir, job, sql):
    df = job(spark, sf_dir)
    got = sorted(repr(tuple(_norm(x) for x in r)) for r in df.collect())
    res = con.execute(sql)
    want = sorted(repr(tuple(_norm(x) for x in r)) for r in res.fetchall())
    assert df.columns == [d[0] for d in res.description]
    assert got == want
