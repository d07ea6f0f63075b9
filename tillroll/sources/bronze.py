"""Bronze: an append-only table of every distinct raw record, with lineage.

A Bronze row is one distinct (file, position, JSON value) over all deliveries:
a file landing again unchanged adds nothing, an edited record adds one row.
Key order and spacing never matter, because identity uses the canonical JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillroll.functions.records import (
    canonical_json,
    raw_record_id,
    record_checksum,
    source_name,
    source_record_id,
)

BRONZE_COLUMNS = [
    "raw_record_id",
    "pipeline_run_id",
    "ingested_at_utc",
    "source_file",
    "source_row_number",
    "source_record_id",
    "record_checksum",
    "raw_payload",
]
# Stored Bronze is partitioned by this column so each source's scan prunes the rest.
PARTITION_COLUMN = "source_name"
ROW_IDENTITY = ["source_file", "source_row_number", "record_checksum"]


def _position_hash() -> Column:
    return F.hash("source_file", "source_row_number")


def repeated_positions(landed: DataFrame) -> DataFrame:
    """Hashes of the positions (file and row number) that more than one landed row has."""
    positions = landed.groupBy("source_file", "source_row_number").count().where("count > 1")
    return positions.select(_position_hash().alias("_position")).distinct()


def bronze_records(landed: DataFrame, run_id: str, repeated: DataFrame | None = None) -> DataFrame:
    """Distinct raw records of landed rows, stamped with ``run_id``.

    ``landed`` has source_file, source_row_number, landed_at_utc and record.
    Copies of a record (same file, position and JSON value) collapse into one
    row whose ingested_at_utc is the earliest landing. The payload kept is the
    canonical JSON text (keys sorted, no spacing), so every copy carries the
    same text and the grouping is a plain hash aggregation that Spark combines
    map-side: a heavily repeated record does not load one task.

    With ``repeated_positions`` stored and given as ``repeated``, only their rows are
    grouped. They are usually few, so Spark broadcasts them and shuffles no other payloads.
    """
    if repeated is None:
        distinct = _without_copies(_canonical(landed))
    else:
        same = _position_hash() == F.col("_position")
        alone = _canonical(landed.join(repeated, same, "left_anti"))
        distinct = alone.unionByName(_without_copies(_canonical(landed.join(repeated, same, "left_semi"))))
    checksum = record_checksum(F.col("raw_payload"))
    return distinct.select(
        raw_record_id(F.col("source_file"), F.col("source_row_number"), checksum).alias("raw_record_id"),
        F.lit(run_id).alias("pipeline_run_id"),
        "ingested_at_utc",
        "source_file",
        "source_row_number",
        source_record_id(F.col("raw_payload")).alias("source_record_id"),
        checksum.alias("record_checksum"),
        "raw_payload",
        source_name(F.col("source_file")).alias(PARTITION_COLUMN),
    )


def _canonical(landed: DataFrame) -> DataFrame:
    payload = canonical_json(F.col("record")).alias("raw_payload")
    return landed.select("source_file", "source_row_number", payload, F.col("landed_at_utc").alias("ingested_at_utc"))


def _without_copies(records: DataFrame) -> DataFrame:
    return records.groupBy("source_file", "source_row_number", "raw_payload").agg(
        F.min("ingested_at_utc").alias("ingested_at_utc")
    )


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame | None:
    """The stored Bronze table, or None when nothing has been stored yet."""
    try:
        return spark.read.parquet(bronze_path)
    except AnalysisException:
        return None


def not_stored(rows: DataFrame, stored: DataFrame | None, identity: list[str], landed: DataFrame) -> DataFrame:
    """Rows whose ``identity`` is not in ``stored`` yet; all of them come from files of ``landed``.

    Only files that are stored already are compared. Their names are few, so neither the
    rows of new files nor what earlier files have stored is shuffled.
    """
    if stored is None:
        return rows
    known = stored.join(F.broadcast(landed.select("source_file").distinct()), "source_file", "left_semi")
    again = F.broadcast(known.select("source_file").distinct())
    first = rows.join(again, "source_file", "left_anti")
    rest = rows.join(again, "source_file", "left_semi").join(known.select(*identity), identity, "left_anti")
    return first.unionByName(rest.select(*rows.columns))


def append_bronze(spark: SparkSession, landed: DataFrame, bronze_path: str, run_id: str) -> None:
    """Append the landed records Bronze does not hold yet.

    Repeated positions are cached first: then Spark knows how few they are and shuffles only their records.
    """
    repeated = repeated_positions(landed).persist()
    try:
        repeated.count()
        append_records(spark, bronze_records(landed, run_id, repeated), landed, bronze_path)
    finally:
        repeated.unpersist()


def append_records(spark: SparkSession, records: DataFrame, landed: DataFrame, bronze_path: str) -> None:
    """Append those of the ``bronze_records`` of ``landed`` that Bronze does not hold yet.

    The anti-join makes the write idempotent: rerunning after a stop, or on the
    same input, adds nothing. A failed write commits no files, so a restart sees
    the table as it was.
    """
    fresh = not_stored(records, read_bronze(spark, bronze_path), ROW_IDENTITY, landed)
    fresh.select(*BRONZE_COLUMNS, PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(bronze_path)


def bronze_run_summary(bronze: DataFrame, run_date: str) -> DataFrame:
    """Rows stored by the daily run of ``run_date`` (UTC), per source file."""
    day = F.to_date(F.col("ingested_at_utc")) == F.lit(run_date).cast("date")
    return bronze.filter(day).groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))


def bronze_quality_gate(bronze: DataFrame) -> DataFrame:
    """Seven checks on Bronze, one row each: check_name, actual, expected, status."""
    stats = bronze.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("raw_payload").isNull()).alias("null_payload"),
        F.count_if(F.col("source_file").isNull()).alias("null_file"),
        F.count_if(F.col("source_row_number").isNull()).alias("null_row_number"),
        F.count_if(F.col("record_checksum").isNull()).alias("null_checksum"),
        F.count_if(F.col("pipeline_run_id").isNull()).alias("null_run_id"),
        F.count_distinct("raw_record_id").alias("distinct_ids"),
    )
    checks = [
        ("Bronze contains records", F.col("rows"), "> 0"),
        ("Null raw_payload", F.col("null_payload"), "0"),
        ("Null source_file", F.col("null_file"), "0"),
        ("Null source_row_number", F.col("null_row_number"), "0"),
        ("Null record_checksum", F.col("null_checksum"), "0"),
        ("Null pipeline_run_id", F.col("null_run_id"), "0"),
        ("Duplicate raw_record_id", F.col("rows") - F.col("distinct_ids"), "0"),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                actual.cast("bigint").alias("actual"),
                F.lit(expected).alias("expected"),
            )
            for name, actual, expected in checks
        ]
    )
    report = stats.select(F.inline(rows))
    passed = F.when(
        F.col("check_name") == "Bronze contains records", F.col("actual") > 0
    ).otherwise(F.col("actual") == 0)
    return report.withColumn("status", F.when(passed, "PASS").otherwise("FAIL"))
