"""Jobs that follow sellers over time and look for what holds them back.

Like those of ``selleratlas.plans.jobs``, each takes ``(spark, base_dir)`` and
returns a DataFrame. Jobs that write tables take an output folder; without one
they use a fresh folder on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from selleratlas.functions.quantiles import median_columns
from selleratlas.operators import churn as ch
from selleratlas.operators import features as fe
from selleratlas.operators import health as he
from selleratlas.operators import history as hi
from selleratlas.operators import kmeans as km
from selleratlas.operators import links as li
from selleratlas.operators import segments as sg
from selleratlas.operators import signals as si
from selleratlas.operators import summaries as su
from selleratlas.plans import incremental as inc
from selleratlas.plans.context import SellerBase
from selleratlas.session import materialize, shared_work_dir
from selleratlas.sources.artifacts import ArtifactStore
from selleratlas.sources.tables import load_tables

HISTORY = ("month", "seller_id", "frequency", "total_revenue", "health_score", "health_tier", "segment_key")


def seller_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Health, tier and segment of every seller at each month's end.

    Medians, health bounds, scaler and segments are fitted on the last month
    and saved; all months are scored with them.
    """
    t, root = load_tables(spark, base_dir), (out_dir or shared_work_dir(spark, "history")).rstrip("/")
    months = hi.snapshot_months(t.orders)
    totals = hi.monthly_totals(fe.seller_order_pairs(t.lines, t.orders, t.reviews))
    metrics = hi.metrics_by_month(totals, months).transform(materialize)
    latest = metrics.agg(F.max("month")).first()[0]
    features = fe.add_log_features(fe.fill_missing(metrics, fe.feature_medians(metrics.where(F.col("month") == latest))))

    fitted = SellerBase.of_features(features.where(F.col("month") == latest).drop("month"))
    models, tables = ArtifactStore(spark, f"{root}/model"), ArtifactStore(spark, f"{root}/history")
    inc.save_model(models, fitted)
    model = inc.load_model(models)

    scored = he.with_health(features, fitted.bounds, fitted.settings)
    enough = F.col("frequency") >= fitted.settings.min_orders
    z = model.scaler.transform(scored.where(enough), keep=HISTORY[:-1])
    placed = km.assign(z, [f"z_{c}" for c in model.scaler.cols], model.centers).join(F.broadcast(fitted.names), "cluster")  # five names
    run = tables.new_run()
    tables.write(run, "seller_history", placed.select(*HISTORY).unionByName(scored.where(~enough).withColumn("segment_key", F.lit(sg.LOW_DATA_KEY)).select(*HISTORY)))
    tables.commit(run)
    return tables.read("seller_history", run_id=run)


def segment_health_trend(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Size and median health of each segment month by month, with the sellers it gains from the emerging segment."""
    months = hi.snapshot_months(load_tables(spark, base_dir).orders)
    return hi.segment_trend(seller_history(spark, base_dir, out_dir), months, [key for key, *_ in sg.SEGMENTS])


def early_quality_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """First review and first delivery's delay of sellers that have too few orders for a segment."""
    b = SellerBase(spark, base_dir)
    return si.early_signals(b.pairs, b.settings.min_orders)


def shared_review_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seller's negative-review rate, health and tier, with and without orders that it shares with other sellers."""
    b = SellerBase(spark, base_dir)
    own = si.own_review_rates(b.pairs).transform(materialize)
    median = median_columns(own, ["own_neg_review_rate"]).select("median_own_neg_review_rate").scalar()
    both = b.scored.join(own, "seller_id").withColumn("own_neg_review_rate", F.coalesce("own_neg_review_rate", median))
    score = he.score_column(b.bounds, b.settings)
    # The same formula on the seller's row with the other rate in place.
    own_score = both.withColumnRenamed("neg_review_rate", "with_shared").withColumnRenamed("own_neg_review_rate", "neg_review_rate").withColumn("own_health_score", score)
    return own_score.select(
        "seller_id", "shared_orders", F.col("with_shared").alias("neg_review_rate"), F.col("neg_review_rate").alias("own_neg_review_rate"),
        "health_score", "own_health_score", "health_tier", he.tier_column(F.col("own_health_score")).alias("own_health_tier"),
    )


def quality_plan_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews and delays of each seller in 90-day cycles; escalates quality-risk sellers whose figures don't fall."""
    b = SellerBase(spark, base_dir)
    cycles = si.quality_cycles(b.pairs, b.orders).join(b.segment_keys, "seller_id")
    stuck = (F.col("cycle") == 0) & F.coalesce("stalled", F.lit(False)) & (F.col("segment_key") == "underperforming")
    return cycles.withColumn("escalate", stuck)


def distance_adjusted_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seller's delivery days beside those that its distance to its buyers leads one to expect."""
    t = load_tables(spark, base_dir)
    return si.delivery_against_distance(t.lines, t.orders, t.sellers, t["buyers"], t.geolocation)


def seller_complaint_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that set each seller's negative reviews apart from those of others."""
    t = load_tables(spark, base_dir)
    return si.complaint_words(t.lines, t.reviews)


def broken_links(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Values that refer to rows which don't exist; the rows that carry them are written aside, one table a link."""
    tables, store = load_tables(spark, base_dir), ArtifactStore(spark, out_dir or shared_work_dir(spark, "broken-links"))
    run, out = store.new_run(), None
    names = {link: f"{link.table}_{link.column}" for link in li.LINKS}
    for link, name in names.items():
        store.write(run, name, li.broken_rows(tables, link))
    store.commit(run)
    for link, name in names.items():
        part = li.count_broken(store.read(name, tables[link.table].schema, run), link)
        out = part if out is None else out.unionByName(part)
    return out


def seller_reach_by_span(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """About how many orders and buyers each seller reached in the last 30, 90 and 365 days, from stored daily summaries."""
    t, path = load_tables(spark, base_dir), out_dir or shared_work_dir(spark, "daily-reach")
    return su.reach_by_span(su.store_summaries(su.daily_reach(t.lines, t.orders, t["buyers"]), path, "day"))


def price_trend(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item-price quantiles over rolling years, from stored monthly summaries."""
    t, path = load_tables(spark, base_dir), out_dir or shared_work_dir(spark, "monthly-prices")
    return su.price_trend(su.store_summaries(su.monthly_prices(t.lines, t.orders), path, "month"))


def seller_churn_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How likely each active seller is to sell nothing in the next 90 days, now and, with the outcome, 90 days ago.

    One model serves both dates. It learns from outcomes known at the earlier one and is saved in a new folder.
    """
    t = load_tables(spark, base_dir)
    sellers = ch.active_sellers(ch.seller_activity(t.lines, t.orders, t.reviews), t.orders).transform(materialize)
    model = ch.fit_silence(sellers.where(F.col("step") >= 2 * ch.SPAN))
    if model is not None:
        path = f"{(out_dir or shared_work_dir(spark, 'churn')).rstrip('/')}/model-{uuid.uuid4().hex[:12]}"
        model.save(path)
        model = LogisticRegressionModel.load(path)
    return ch.with_risk(sellers.where(F.col("step").isin(0, ch.SPAN)), model).select("cut", "seller_id", "risk", "went_silent")
