"""Exact, linearly interpolated quantiles computed across the cluster.

Values are counted first, so a value that most rows share is one row with a
count. The distinct values are range-partitioned and sorted, per-partition sums
give each partition's rank offset within a group, and only the values at the two
ranks around ``q * (n - 1)`` are picked. Neither a large group nor a frequent
value gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from selleratlas.functions.positions import sorted_with_local_index


def exact_quantiles(df: DataFrame, value_cols: Sequence[str], probs: Sequence[float], group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``(group..., feature, q, value, n)``: the q-quantile of each value column per group.

    Quantiles are exact with linear interpolation at zero-based position
    ``q * (n - 1)`` of the ascending values, nulls and NaN left out. Groups
    without values are absent.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in value_cols])
    # Structs are equal also where both hold a null, so a null group stays a group in the join.
    long = df.select(*group_cols, F.explode(pairs).alias("_fv")).select(F.struct(*group_cols, "_fv.feature").alias("_key"), "_fv.v")
    counts = long.where(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("_key", "v").agg(F.count("*").alias("_c"))
    counts = sorted_with_local_index(counts, [F.col("_key"), F.col("v")])

    # One row for each group in each partition.
    parts = counts.groupBy("_key", "_pid").agg(F.sum("_c").alias("_rows"))
    group = Window.partitionBy("_key")
    parts = parts.withColumn("_start", F.sum("_rows").over(group.orderBy("_pid")) - F.col("_rows")).withColumn("n", F.sum("_rows").over(group))
    ranks = parts.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in probs]))).withColumn("_at", F.col("q") * (F.col("n") - 1))
    ranks = ranks.withColumn("_rank", F.explode(F.array(F.floor("_at") - F.col("_start"), F.ceil("_at") - F.col("_start")))).where("_rank >= 0 AND _rank < _rows")

    running = counts.withColumn("_end", F.sum("_c").over(Window.partitionBy("_key", "_pid").orderBy("v")))
    met = running.join(ranks, ["_key", "_pid"]).where((F.col("_rank") < F.col("_end")) & (F.col("_rank") >= F.col("_end") - F.col("_c")))
    found = met.groupBy("_key", "q", "n", "_at").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    between = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("_at") - F.floor("_at"))
    return found.select("_key.*", "q", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(between).alias("value"), "n")


def quantile_table(df: DataFrame, value_cols: Sequence[str], probs: Sequence[float], group_cols: Sequence[str] = ()) -> DataFrame:
    """Wide form: one row per group with columns ``<feature>_q<percent>``."""
    long = exact_quantiles(df, value_cols, probs, group_cols)
    suffix = F.create_map(*[x for q in probs for x in (F.lit(float(q)), F.lit(_fmt(q)))])
    label = F.concat(F.col("feature"), F.lit("_q"), F.element_at(suffix, F.col("q")))
    names = [f"{c}_q{_fmt(q)}" for c in value_cols for q in probs]
    wide = long.withColumn("_name", label).groupBy(*group_cols).pivot("_name", names).agg(F.first("value"))
    return wide


def _fmt(q: float) -> str:
    s = f"{q * 100:.4f}".rstrip("0").rstrip(".")
    return s


def median_columns(df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = (), prefix: str = "median_") -> DataFrame:
    """One row per group with an exact interpolated median of each value column."""
    wide = quantile_table(df, value_cols, [0.5], group_cols)
    return wide.select(*group_cols, *[F.col(f"{c}_q50").alias(f"{prefix}{c}") for c in value_cols])
