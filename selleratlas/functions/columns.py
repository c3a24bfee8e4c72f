"""JVM-side column expressions used across operators (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored: minus six hours is -1."""
    start, end = _c(start), _c(end)
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when the divisor is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clip that keeps null (and maps NaN to null) instead of pinning it to a bound."""
    col = F.when(F.isnan(col), F.lit(None)).otherwise(col)
    return F.when(col.isNull(), F.lit(None).cast("double")).when(col < lo, F.lit(float(lo))).when(
        col > hi, F.lit(float(hi))
    ).otherwise(col.cast("double"))


def minmax_unit(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo) clipped to [0, 1]; 0.5 when hi = lo; null stays null."""
    scaled = (x - lo) / (hi - lo)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.5)).otherwise(clip(scaled, 0.0, 1.0))


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero on the binary value, the same formula everywhere."""
    scale = float(10 ** places)
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
        F.signum(col) * F.floor(F.abs(col) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    )


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
