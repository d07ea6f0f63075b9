"""Intermediate tables, written once to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def new_folder(spark: SparkSession, what: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/tillroll-corpus/{what}-{uuid.uuid4().hex}"


def store(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the files, so a lost executor never repeats the work
    before them, and Spark knows the table's real size when it plans a join.
    """
    path = new_folder(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


MOST_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, rows: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """A stored table of narrow rows, broadcast in joins if it has at most ``rows`` of them.

    Beyond that the join shuffles both sides, with the same result.
    """
    return F.broadcast(table) if table.count() <= rows else table
