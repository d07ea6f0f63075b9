"""Gaps in a daily series: for each key, the days of the observed range without a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_gaps(observed: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """Rows (keys..., date_col) for every observed key and every day from the global
    first to the global last observed date on which that key has no row.

    Each key's own days are gathered as a set, which Spark combines before its only
    shuffle and which the calendar span bounds, however many rows a key has. Gaps
    are found within that one row, so keys x days are never shuffled or joined.
    NULL key parts are values here; a key whose dates are all NULL lacks every day.
    """
    bounds = observed.agg(F.min(date_col).alias("_first_day"), F.max(date_col).alias("_last_day"))
    seen = observed.groupBy(*keys).agg(F.collect_set(date_col).alias("_days"))
    missing = F.array_except(F.sequence("_first_day", "_last_day"), F.col("_days"))
    return seen.crossJoin(F.broadcast(bounds)).select(*keys, F.explode(missing).alias(date_col))
