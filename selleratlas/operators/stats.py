"""Distributions and summary statistics of items and seller features.

All statistics are single aggregates (partial aggregation before any
shuffle); exact percentiles go through the distributed quantile operator and
approximate ones through Spark's sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from selleratlas.functions.columns import round_half_up, safe_ratio
from selleratlas.functions.quantiles import exact_quantiles


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width bins from min to max (widened by 0.5 each way when equal), last bin closed.

    Returns ``(bin, bin_lo, bin_hi, n)`` for every bin, empty ones included.
    """
    vals = df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    rng = rng.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    w = (hi - lo) / F.lit(float(bins))

    def edge(b):
        return lo + (b - F.lit(1)) * w

    raw = F.floor((F.col("x") - lo) / w).cast("int") + F.lit(1)
    raw = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    fixed = F.when((F.col("x") < edge(raw)) & (raw > 1), raw - 1).when(
        (raw < bins) & (F.col("x") >= edge(raw + F.lit(1))), raw + 1
    ).otherwise(raw)
    counts = vals.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        F.col("bin").cast("int").alias("bin"), edge(F.col("bin")).alias("bin_lo"), (lo + F.col("bin") * w).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def describe(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``(feature, n, mean, std, min, p.., max)`` with exact interpolated percentiles."""
    moments = None
    for c in cols:
        x = F.col(c).cast("double")
        one = df.agg(
            F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")
        ).select(F.lit(c).alias("feature"), "*")
        moments = one if moments is None else moments.unionByName(one)
    q = exact_quantiles(df, cols, probs)
    names = {float(p): f"p{round(p * 100):d}" for p in probs}
    pq = q.groupBy("feature").agg(*[F.max(F.when(F.col("q") == p, F.col("value"))).alias(n) for p, n in names.items()])
    out = moments.join(pq, "feature", "left")
    return out.select(
        "feature", F.col("n").cast("bigint").alias("n"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", *names.values(), "max",
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str], places: int = 3) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are present; null if either is constant."""
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
            aggs.append(r.alias(f"r_{i}_{j}"))
    wide = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            src = f"r_{min(i, j)}_{max(i, j)}"
            r = F.col(src)
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.a", "_r.b", round_half_up(F.col("_r.r"), places).alias("r"))


def cancel_incidence(eligible: DataFrame) -> DataFrame:
    """Median cancel rate and the share of eligible sellers with any cancellation."""
    med = exact_quantiles(eligible, ["cancel_rate"], [0.5]).select("value")
    agg = eligible.agg(F.count(F.lit(1)).alias("n_sellers"), F.count_if(F.col("cancel_rate") > 0).alias("_pos"))
    return agg.select(
        F.col("n_sellers").cast("bigint").alias("n_sellers"),
        med.scalar().alias("median_cancel_rate"),
        (F.lit(100.0) * safe_ratio(F.col("_pos"), F.col("n_sellers"))).alias("pct_with_cancellation"),
    )


APPROX_ACCURACY = 10_000  # rank error at most n / accuracy


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """Greenwald-Khanna style sketch percentiles (rank error <= n / 10,000) and the exact n."""
    x = F.col(value).cast("double")
    agg = df.agg(F.percentile_approx(x, [float(p) for p in probs], APPROX_ACCURACY).alias("v"), F.count(x).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("v").alias("value"))
    return agg.select(F.explode(pairs).alias("_p"), "n").select(F.col("_p.q").alias("q"), F.col("_p.value").alias("value"), F.col("n").cast("bigint"))


def approx_distinct_per_key(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per key; sketches merge map-side, so hot keys stay cheap."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias("approx_frequency"))


# Reference SQL (DuckDB) for the item statistics.
PRICE_DESCRIBE_SQL = """
SELECT count(price)::BIGINT AS n, avg(price::DOUBLE) AS mean, CASE WHEN count(price) >= 2 THEN stddev_samp(price::DOUBLE) END AS std,
       min(price)::DOUBLE AS min, quantile_cont(price::DOUBLE, 0.5) AS p50, quantile_cont(price::DOUBLE, 0.9) AS p90,
       quantile_cont(price::DOUBLE, 0.99) AS p99, max(price)::DOUBLE AS max FROM order_lines
"""


def histogram_sql(expr: str, table: str, bins: int) -> str:
    """DuckDB reference for :func:`histogram` over ``expr`` of ``table``."""
    return f"""
WITH v AS (SELECT ({expr})::DOUBLE AS x FROM {table} WHERE ({expr}) IS NOT NULL),
r0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
w AS (SELECT lo, hi, (hi - lo) / {bins}.0 AS w FROM r),
b0 AS (SELECT x, least(greatest(floor((x - lo) / w)::INTEGER + 1, 1), {bins}) AS raw, lo, w FROM v, w),
b AS (SELECT CASE WHEN x < lo + (raw - 1) * w AND raw > 1 THEN raw - 1
                  WHEN raw < {bins} AND x >= lo + raw * w THEN raw + 1 ELSE raw END AS bin FROM b0),
g AS (SELECT unnest(range(1, {bins} + 1)) AS bin)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS bin_lo, lo + g.bin * w AS bin_hi, count(b.bin)::BIGINT AS n
FROM g CROSS JOIN w LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin, lo, w
"""


PRICE_HISTOGRAM_SQL = histogram_sql("price", "order_lines", 80)
LOG_PRICE_HISTOGRAM_SQL = histogram_sql("ln(1 + price::DOUBLE)", "order_lines", 80)
