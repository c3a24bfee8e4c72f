"""Which active sellers are about to stop selling.

Time is cut every 30 days, counted back from the latest purchase. A seller is
active at a cut if it sold in the 90 days before, and goes silent if it sells
nothing in the 90 days after. Each sale and review is counted once per seller
and 30 days; all cuts are made from those counts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from selleratlas.functions.columns import floor_days
from selleratlas.operators.features import as_of_column

STEP_DAYS = 30
#: Steps in the 90 days before and after a cut.
SPAN = 3
FEATURES = ("log_recent", "log_middle", "log_early", "quiet_days", "log_rate", "chance_of_none", "log_age", "negative_share")


def seller_activity(lines: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders and reviews of each seller per 30 days; ``step`` 0 ends at the latest purchase.

    Lines without an order don't count. A review counts from its answer on, or from its creation if that is later or the answer has no date.
    """
    as_of = as_of_column(orders)
    step = lambda at: F.floor(floor_days(at, as_of) / STEP_DAYS).cast("int").alias("step")
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("order_id", F.col("order_purchase_timestamp").alias("at"))
    sales = lines.select("seller_id", "order_id").distinct().join(dated, "order_id")
    known = F.greatest("review_answer_timestamp", "review_creation_date").alias("at")
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id", known, (F.col("review_score") <= 2).cast("int").alias("negative"))
    rated = sales.select("seller_id", "order_id").join(scored, "order_id").select("seller_id", step("at"), F.lit(None).cast("timestamp_ntz").alias("sold_at"), "negative")
    events = sales.select("seller_id", step("at"), F.col("at").alias("sold_at"), F.lit(None).cast("int").alias("negative")).unionByName(rated)
    return events.where("step >= 0").groupBy("seller_id", "step").agg(
        F.count("sold_at").alias("orders"), F.max("sold_at").alias("last_sale"), F.count("negative").alias("reviews"), F.coalesce(F.sum("negative"), F.lit(0)).alias("negatives"),
    )


def active_sellers(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """``cut``, its ``step``, ``seller_id``, ``FEATURES`` and ``went_silent`` for every cut and seller active at it.

    Features count nothing after the cut. ``went_silent`` is null where fewer than 90 days follow.
    """
    so_far = Window.partitionBy("seller_id").orderBy(F.desc("step"))
    running = activity.select(
        "seller_id", F.col("step").alias("at"), "orders", "last_sale",
        *(F.sum(c).over(so_far).alias(f"all_{c}") for c in ("orders", "reviews", "negatives")),
        F.max(F.when(F.col("orders") > 0, F.col("step"))).over(so_far).alias("first_step"),
    )
    # Counts of a step bear on the cuts up to 90 days before and after it.
    near = running.withColumn("step", F.explode(F.sequence(F.greatest(F.col("at") - SPAN + 1, F.lit(0)), F.col("at") + SPAN)))
    before = F.col("at") >= F.col("step")
    within = lambda back: F.sum(F.when(F.col("at") == F.col("step") + back, F.col("orders")).otherwise(0))
    counted = near.groupBy("seller_id", "step").agg(
        *(within(back).alias(name) for back, name in enumerate(("recent", "middle", "early"))),
        F.max(F.when(before, F.col("last_sale"))).alias("last_sale"),
        *(F.max(F.when(before, F.col(f"all_{c}"))).alias(c) for c in ("orders", "reviews", "negatives")),
        F.max("first_step").alias("first_step"),
        (F.sum(F.when(before, 0).otherwise(F.col("orders"))) == 0).alias("silent"),
    )
    cut = F.timestamp_add("DAY", -STEP_DAYS * F.col("step"), as_of_column(orders))
    age = (F.col("first_step") - F.col("step") + 1).cast("double")
    rate = F.col("orders") / age
    log = lambda c, name: F.log1p(F.col(c).cast("double")).alias(name)
    return counted.where("recent + middle + early > 0").withColumn("cut", cut).select(
        "cut", "step", "seller_id",
        log("recent", "log_recent"), log("middle", "log_middle"), log("early", "log_early"),
        floor_days("last_sale", "cut").cast("double").alias("quiet_days"),
        # Orders at the seller's average rate so far would leave 90 days empty with this chance.
        F.log(rate).alias("log_rate"), F.exp(-SPAN * rate).alias("chance_of_none"), F.log(age).alias("log_age"),
        ((F.col("negatives") + 0.5) / (F.col("reviews") + 2.5)).alias("negative_share"),
        F.when(F.col("step") >= SPAN, F.col("silent")).alias("went_silent"),
    )


def _assembled(sellers: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sellers)


def fit_silence(sellers: DataFrame) -> LogisticRegressionModel | None:
    """A logistic regression of ``went_silent``; None without sellers to learn from.

    The market changes, so an outcome weighs half as much as one 90 days later.
    """
    known = sellers.where(F.col("went_silent").isNotNull())
    if known.isEmpty():
        return None
    known = known.withColumns({"label": F.col("went_silent").cast("double"), "weight": F.pow(F.lit(2.0), -F.col("step") / SPAN)})
    return LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-3).fit(_assembled(known))


def with_risk(sellers: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Adds ``risk``, the probability of silence."""
    if model is None:
        return sellers.withColumn("risk", F.lit(None).cast("double"))
    return model.transform(_assembled(sellers)).withColumn("risk", vector_to_array("probability")[1])
