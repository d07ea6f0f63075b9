"""Checks on delivered files: expected sources present, digests as declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.records import source_name
from tillroll.sources.landing import SOURCES


def check_source_files(landed: DataFrame) -> DataFrame:
    """One row per expected source: files providing it, their landed rows, FOUND or MISSING.

    ``landed`` has a source_file column, one row per landed row. A file provides
    a source when its last path segment equals the source name, ignoring case.
    The expected list is a fixed 19 rows, so it is the broadcast side.
    """
    spark = landed.sparkSession
    expected = spark.createDataFrame([(s.name,) for s in SOURCES], "source_name string")
    per_file = landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    by_source = per_file.groupBy(source_name(F.col("source_file")).alias("source_name")).agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("rows").alias("row_count")
    )
    df = F.broadcast(expected).join(by_source, "source_name", "left")
    file_count = F.coalesce(F.col("file_count"), F.lit(0)).cast("bigint")
    return df.select(
        "source_name",
        file_count.alias("file_count"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.when(file_count > 0, "FOUND").otherwise("MISSING").alias("status"),
    )


def file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 of every file under ``folder`` (path relative to it, lower-case hex)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    # Listed paths may carry a scheme (file:/, s3a://); keep what follows the folder.
    anchor = folder.split("://")[-1].rstrip("/").lstrip("/") + "/"
    rel = F.substring_index(F.col("path"), anchor, -1)
    return files.select(rel.alias("path"), F.col("length"), F.sha2(F.col("content"), 256).alias("sha256"))


def verify_manifest(digests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare landed file digests with a manifest of (path, sha256).

    One row per path in either side: landed and listed digests and a status of
    MATCH, MISMATCH, MISSING (listed, not landed) or UNLISTED (landed, not listed).
    """
    listed = manifest.select("path", F.lower(F.col("sha256")).alias("listed_sha256"))
    landed = digests.select("path", F.col("sha256").alias("landed_sha256"))
    df = landed.join(listed, "path", "full")
    status = (
        F.when(F.col("landed_sha256").isNull(), "MISSING")
        .when(F.col("listed_sha256").isNull(), "UNLISTED")
        .when(F.col("landed_sha256") == F.col("listed_sha256"), "MATCH")
        .otherwise("MISMATCH")
    )
    return df.select("path", "landed_sha256", "listed_sha256", status.alias("status"))
