"""Ratios and rounding for published measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column, default: Column | None = None) -> Column:
    """numerator / denominator when the denominator is positive, else ``default``.

    Division by zero never reaches the engine, so ANSI mode cannot raise.
    """
    ratio = F.when(denominator > 0, numerator / denominator)
    return ratio if default is None else ratio.otherwise(default)


def exact_rate(numerator: Column, denominator: Column, scale: int = 4) -> Column:
    """Count ratio rounded half-up to ``scale`` places, computed on decimals.

    Both counts are whole numbers, so decimal division is exact to the rounding
    digit and the result does not depend on floating point.
    """
    num = numerator.cast("decimal(20,0)")
    den = denominator.cast("decimal(20,0)")
    return F.when(den > 0, F.round(num / den, scale)).cast(f"decimal(14,{scale})")


def clamp(col: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(col, F.lit(low)), F.lit(high))


def money(col: Column) -> Column:
    """Publish a money amount: round half-up to cents."""
    return F.round(col, 2).cast("decimal(14,2)")


def total(col: Column) -> Column:
    """Publish a money total over many rows: cents, with room for large sums."""
    return F.round(col, 2).cast("decimal(20,2)")
