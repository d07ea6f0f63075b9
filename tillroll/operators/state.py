"""Resolve event logs into current state, and pick-one-per-group helpers.

All of these are grouped aggregations over a sort struct rather than windows:
Spark combines them map-side, so an identity with very many events (or a hot
customer) is reduced before the shuffle instead of sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_state(events: DataFrame, identity: str, carry: list[str]) -> DataFrame:
    """Latest event per ``identity`` by (occurred_at_utc, ingested_at_utc, event_id), all descending.

    Returns identity, the carried columns of that event, current_status (its
    event_type), status_occurred_at_utc and status_event_id.
    """
    best = F.max(
        F.struct(
            F.col("occurred_at_utc").alias("o"),
            F.col("ingested_at_utc").alias("i"),
            F.col("event_id").alias("e"),
            F.col("event_type").alias("t"),
            *[F.col(c).alias(f"c_{c}") for c in carry],
        )
    ).alias("best")
    top = events.groupBy(identity).agg(best)
    return top.select(
        identity,
        *[F.col(f"best.c_{c}").alias(c) for c in carry],
        F.col("best.t").alias("current_status"),
        F.col("best.o").alias("status_occurred_at_utc"),
        F.col("best.e").alias("status_event_id"),
    )


def best_by_rank(df: DataFrame, key: str, value: str, ranks: dict[str, int], out: str) -> DataFrame:
    """Per ``key``, the ``value`` with the highest rank (unlisted values rank 0)."""
    rank = F.lit(0)
    for name, r in ranks.items():
        rank = F.when(F.col(value) == name, F.lit(r)).otherwise(rank)
    return df.groupBy(key).agg(F.max_by(F.col(value), F.struct(rank, F.col(value))).alias(out))


def latest_by(df: DataFrame, key: str, value: str, order: list[Column], out: str) -> DataFrame:
    """Per ``key``, the ``value`` of the row that is greatest under ``order``."""
    return df.groupBy(key).agg(F.max_by(F.col(value), F.struct(*order)).alias(out))
