"""As-of lookup in a versioned dimension (valid_from_utc .. valid_to_utc, both inclusive)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_of(points: DataFrame, key: str, at: str, versions: DataFrame, value_cols: list[str]) -> DataFrame:
    """For each distinct (key, at) in ``points``, the version valid at ``at``.

    A version is valid when valid_from_utc <= at <= valid_to_utc; when several
    overlap, the latest valid_from_utc wins. Points with no valid version are
    absent (left-join the result back to keep them). This is an equi-join on
    the key with the validity range as a residual filter: an entity has few
    versions, so each key's candidate set stays small, and a key with very
    many points is split by adaptive skew-join handling.
    """
    v = versions.select(F.col(key).alias("_vkey"), "valid_from_utc", "valid_to_utc", *value_cols)
    p = points.select(key, at).distinct()
    cond = (p[key] == v["_vkey"]) & (v["valid_from_utc"] <= p[at]) & (p[at] <= v["valid_to_utc"])
    best = (
        p.join(v, cond, "inner")
        .groupBy(key, at)
        .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col("valid_from_utc")).alias("_version"))
    )
    return best.select(key, at, *[F.col(f"_version.{c}").alias(c) for c in value_cols])
