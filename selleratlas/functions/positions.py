"""Global row positions without a single-task window.

A window ``ORDER BY`` with no ``PARTITION BY`` pulls every row into one task.
Instead the rows are range-partitioned and sorted, each partition numbers its
own rows, and a small per-partition count table supplies the offsets. The
sorted table is checkpointed so partition ids and row numbers stay stable for
the second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from selleratlas.session import ensure_checkpoint_dir, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def sorted_with_local_index(df: DataFrame, order: list[Column]) -> DataFrame:
    """Range-sort ``df`` by ``order`` and add ``_pid`` and ``_idx`` (row number within partition)."""
    ensure_checkpoint_dir(df.sparkSession)
    mid = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", mid - F.shiftleft(F.spark_partition_id().cast("bigint"), _LOCAL_BITS)
    )
    return tagged.transform(materialize)


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 0-based position following ``order`` (ties broken arbitrarily but uniquely)."""
    tagged = sorted_with_local_index(df, order)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction, so the window is cheap.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_offset") + F.col("_idx")).cast("bigint"))
    return out.drop("_pid", "_idx", "_offset")
