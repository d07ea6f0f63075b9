"""One lasting Bronze table for all deliveries, with a ledger of what each one added.

A delivery is one file as it landed at one time. New deliveries are written as a batch
in a folder of its own; then one ledger file names the batch and its deliveries.
Readers take only batches that the ledger names. So a run that stops before that has
added nothing, one that stops after it is complete, and a later run reads only
deliveries that the ledger lacks. One run at a time may write.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.records import source_name
from tillroll.session import input_digest, shared_dir
from tillroll.sources.bronze import PARTITION_COLUMN, ROW_IDENTITY, bronze_records, repeated_positions
from tillroll.sources.delivered_files import file_records
from tillroll.sources.landing import LANDING_TABLES, SOURCES, as_records, read_landing

DELIVERY = ["source_file", "landed_at_utc"]

_BRONZE = (
    "raw_record_id string, pipeline_run_id string, ingested_at_utc timestamp, source_file string, "
    "source_row_number bigint, source_record_id string, record_checksum string, raw_payload string, "
    f"whole_file boolean, batch string, {PARTITION_COLUMN} string"
)
_LEDGER = "source_file string, landed_at_utc timestamp, records bigint, new_records bigint, broken boolean, batch string"


class BronzeStore:
    """The Bronze table and its ledger under ``root``."""

    _writing = threading.Lock()

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, raw_dir: str, purpose: str = "bronze") -> BronzeStore:
        """The store that every session on this cluster keeps for the landing folder."""
        return cls(spark, f"{shared_dir(spark)}/tillroll/{purpose}/{input_digest(raw_dir)}")

    def ledger(self) -> DataFrame:
        """``(source_file, landed_at_utc, records, new_records, broken, batch)``, one row per finished delivery."""
        self.spark.createDataFrame([], _LEDGER).write.mode("ignore").parquet(f"{self.root}/ledger")
        return self.spark.read.schema(_LEDGER).parquet(f"{self.root}/ledger")

    def records(self, whole_files: bool | None = None) -> DataFrame:
        """All Bronze rows of finished batches; optionally just those from whole files, or all but those."""
        batches = [f"{self.root}/bronze/batch={r.batch}" for r in self.ledger().select("batch").distinct().collect()]
        if not batches:
            return self.spark.createDataFrame([], _BRONZE)
        rows = self.spark.read.schema(_BRONZE).option("basePath", f"{self.root}/bronze").parquet(*sorted(batches))
        return rows if whole_files is None else rows.where(F.col("whole_file") == whole_files)

    def add_landed(self, raw_dir: str, run_id: str | None = None) -> None:
        """Take in the new deliveries of the six landing tables.

        Rows are stamped with ``run_id``, or else with ``run-`` and the day on which
        their delivery landed, as one run a day would have done.
        """
        tables = {t: read_landing(self.spark, raw_dir, t) for t in LANDING_TABLES}
        seen = _union([df.select(*DELIVERY) for df in tables.values()])
        self._add(seen, lambda new: _union([as_records(new(df), t) for t, df in tables.items()]), run_id, whole_files=False)

    def add_files(self, files: DataFrame, run_id: str | None = None) -> None:
        """Take in whole new ``files (source_file, landed_at_utc, content)``; a broken one is only noted in the ledger."""
        expected = files.where(source_name(F.col("source_file")).isin([s.name for s in SOURCES]))
        self._add(expected.select(*DELIVERY), lambda new: file_records(new(expected)), run_id, whole_files=True)

    def _add(self, seen: DataFrame, read: Callable[[Callable[[DataFrame], DataFrame]], DataFrame], run_id: str | None, whole_files: bool) -> None:
        with self._writing:
            batch = f"b-{uuid.uuid4().hex}"
            found = seen.distinct().join(self.ledger(), DELIVERY, "left_anti")
            found.write.parquet(f"{self.root}/found/{batch}")
            found = self.spark.read.schema(found.schema).parquet(f"{self.root}/found/{batch}")
            first, last = found.agg(F.min("landed_at_utc"), F.max("landed_at_utc")).first()
            if first is None:
                return

            def new(landed: DataFrame) -> DataFrame:
                # The span of time reaches the scan, which skips what landed before.
                return landed.where(F.col("landed_at_utc").between(F.lit(first), F.lit(last))).join(found, DELIVERY, "left_semi")

            landed = read(new)
            if whole_files:  # taken apart only once
                landed.write.parquet(f"{self.root}/read/{batch}")
                landed = self.spark.read.schema(landed.schema).parquet(f"{self.root}/read/{batch}")
            records = landed.where("source_row_number > 0")
            repeated_positions(records).write.parquet(f"{self.root}/repeated/{batch}")
            repeated = self.spark.read.schema("_position int").parquet(f"{self.root}/repeated/{batch}")
            rows = bronze_records(records, run_id or "", repeated)
            if run_id is None:
                rows = rows.withColumn("pipeline_run_id", F.concat(F.lit("run-"), F.date_format("ingested_at_utc", "yyyy-MM-dd")))
            if not self.ledger().isEmpty():  # else there is nothing to compare with
                known = self.records().join(found.select("source_file").distinct(), "source_file", "left_semi")
                rows = rows.join(known.select(*ROW_IDENTITY), ROW_IDENTITY, "left_anti")
            rows.withColumn("whole_file", F.lit(whole_files)).write.partitionBy(PARTITION_COLUMN).parquet(f"{self.root}/bronze/batch={batch}")

            stored = self.spark.read.schema(_BRONZE).parquet(f"{self.root}/bronze/batch={batch}")
            added = stored.groupBy("source_file", F.col("ingested_at_utc").alias("landed_at_utc")).agg(F.count("*").alias("new_records"))
            held = landed.groupBy(*DELIVERY).agg(
                F.count_distinct(F.when(F.col("source_row_number") > 0, F.col("source_row_number"))).alias("records"),
                F.max(F.col("source_row_number") == 0).alias("broken") if whole_files else F.lit(False).alias("broken"),
            )
            entries = found.join(held, DELIVERY, "left").join(added, DELIVERY, "left").na.fill({"records": 0, "new_records": 0, "broken": False})
            entries = entries.select(*DELIVERY, "records", "new_records", "broken", F.lit(batch).alias("batch"))
            entries.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
