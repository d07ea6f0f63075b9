"""The marts as SQL tables: ``gold.order_360`` and its four neighbours.

Each name is a view over a folder that keeps every published version as a partition.
All five views show the version that the newest entry of one small table names. That
entry is written last, so all names change together, or none does.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import gold as G

DATABASE = "gold"


def publish_named(spark: SparkSession, marts: dict[str, DataFrame], root: str) -> None:
    """Write the marts as a new version under ``root`` and make it the one that SQL users see."""
    version = f"v-{uuid.uuid4().hex}"
    for mart, df in marts.items():
        df.write.parquet(f"{root}/{mart}/version={version}")
    now = dt.datetime.now(dt.timezone.utc)
    newest = spark.createDataFrame([(version, now)], "version string, published_at_utc timestamp")
    newest.coalesce(1).write.mode("append").parquet(f"{root}/newest")

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION '{root}/database'")
    current = f"SELECT max_by(version, published_at_utc) FROM parquet.`{root}/newest`"
    for mart in marts:
        columns = ", ".join(name for name, _ in G.MART_COLUMNS[mart])
        spark.sql(f"CREATE OR REPLACE VIEW {DATABASE}.{mart} AS SELECT {columns} FROM parquet.`{root}/{mart}` WHERE version = ({current})")


def gold_schema(spark: SparkSession) -> DataFrame:
    """Every column of the named marts with its type, its place in the key, and how often it is missing."""
    parts = []
    for mart, columns in G.MART_COLUMNS.items():
        keys = G.MART_KEYS[mart]
        rows = [
            F.struct(
                F.lit(mart).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(i).alias("position"),
                F.lit(kind).alias("data_type"),
                F.lit(keys.index(name) + 1 if name in keys else None).cast("int").alias("key_position"),
                F.lit(name not in G.MART_NULLABLE[mart]).alias("required"),
                F.count_if(F.col(name).isNull()).alias("null_rows"),
            )
            for i, (name, kind) in enumerate(columns, 1)
        ]
        parts.append(spark.table(f"{DATABASE}.{mart}").agg(F.array(*rows).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)
