"""Gated, all-or-nothing publication of Silver and Gold, and the daily run.

Published tables live in versioned folders. A layer becomes visible only when
a pointer row naming its new version is appended to a small pointer table,
after every table of the version is written and the layer's gate passed.
Readers follow the newest pointer, so they see either the old version or the
complete new one, never a mix. A failed gate writes no pointer and the
previous version stays current.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillroll.operators.cleaning import accepted
from tillroll.plans import gold as G
from tillroll.plans import quality as Q
from tillroll.plans.warehouse import SILVER_TABLES, Warehouse
from tillroll.session import input_digest, shared_dir
from tillroll.sources import bronze as B
from tillroll.sources.bronze_store import BronzeStore
from tillroll.sources.files import check_source_files
from tillroll.sources.landing import read_all_records


class Publisher:
    """Versioned publication of whole layers under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, raw_dir: str) -> Publisher:
        return cls(spark, f"{shared_dir(spark)}/tillroll/published/{input_digest(raw_dir)}")

    @property
    def pointers(self) -> str:
        return f"{self.root}/_pointers"

    def publish(self, layer: str, tables: dict[str, DataFrame], run_id: str) -> str:
        """Write every table into a new version folder, then make it current."""
        version = f"{self.root}/{layer}/{run_id}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{version}/{name}")
        now = dt.datetime.now(dt.timezone.utc)
        pointer = self.spark.createDataFrame(
            [(layer, version, run_id, now)],
            "layer string, version string, pipeline_run_id string, published_at_utc timestamp",
        )
        pointer.write.mode("append").parquet(self.pointers)
        return version

    def current(self, layer: str, run_id: str | None = None) -> str | None:
        """Folder of the layer's current version, or of the last one that ``run_id`` published."""
        try:
            rows = self.spark.read.parquet(self.pointers).filter(F.col("layer") == layer)
        except AnalysisException:
            return None
        if run_id is not None:
            rows = rows.filter(F.col("pipeline_run_id") == run_id)
        latest = rows.orderBy(F.desc("published_at_utc"), F.desc("version")).select("version").first()
        return None if latest is None else latest["version"]

    def table(self, layer: str, name: str, run_id: str | None = None) -> DataFrame | None:
        version = self.current(layer, run_id)
        return None if version is None else self.spark.read.parquet(f"{version}/{name}")


class PublishedSilver(Warehouse):
    """A warehouse whose Silver tables are the published ones (Gold reads these)."""

    def __init__(self, base: Warehouse, publisher: Publisher):
        super().__init__(base.spark, base.raw_dir, base.run_id, base.clock, f"{base.root}/from-published")
        self.version = publisher.current("silver")  # one version for every table, whatever is published meanwhile
        if self.version is None:
            raise RuntimeError("no published Silver; run silver_refresh first")

    def silver_table(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.version}/{table_name}").drop("pipeline_run_id")


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint"))


def silver_gate(wh: Warehouse) -> DataFrame:
    return Q.silver_quality_gate(wh.silver_table, wh.bronze(), wh.rejected_records())


def silver_refresh(wh: Warehouse, publisher: Publisher) -> DataFrame:
    """Build every Silver table, gate them, then publish them together."""
    tables = {name: wh.silver_table(name) for name in SILVER_TABLES}
    Q.raise_on_fail(silver_gate(wh), "silver_quality_gate")
    stamped = {n: df.withColumn("pipeline_run_id", F.lit(wh.run_id)) for n, df in tables.items()}
    version = publisher.publish("silver", stamped, wh.run_id)
    return _counts({n: wh.spark.read.parquet(f"{version}/{n}") for n in tables})


def build_marts(wh: Warehouse) -> dict[str, DataFrame]:
    return {m: wh.mart(m) for m in G.MARTS}


def gold_gate(wh: Warehouse) -> DataFrame:
    return Q.gold_quality_gate(build_marts(wh), wh.silver_table("silver_orders"))


def most_frequent_run(orders: DataFrame) -> str | None:
    """The run that stored the most of ``orders (pipeline_run_id)``, of equal ones the first; None without orders."""
    runs = orders.where("pipeline_run_id is not null").groupBy("pipeline_run_id").count()
    top = runs.orderBy(F.desc("count"), "pipeline_run_id").first()
    return None if top is None else top["pipeline_run_id"]


def resolve_run_id(publisher: Publisher, run_id: str | None) -> str | None:
    """The given run id, or else that of most published Silver orders."""
    if run_id:
        return run_id
    orders = publisher.table("silver", "silver_orders")
    if orders is None:
        raise RuntimeError("no run id given and no published Silver to take one from")
    return most_frequent_run(orders)


def backfill_runs(spark: SparkSession, raw_dir: str, store: BronzeStore) -> DataFrame:
    """Store the whole history as if one run a day had, then build Silver and Gold once; one row per run.

    Each row is stamped with the run of the day on which it first landed. The marts have
    no run of their own and take the one that stored most of the accepted orders. A run
    that stopped is simply started again: days that ``store`` holds are not read again,
    and the layers above are written anew.
    """
    store.add_landed(raw_dir)
    wh = Warehouse(spark, raw_dir, None, root=f"{store.root}/layers/{uuid.uuid4().hex[:8]}", bronze_store=store)
    stamps = wh.source_rows("orders").select("raw_record_id", "pipeline_run_id")
    orders = accepted(wh.classified("orders")).select("raw_record_id").join(stamps, "raw_record_id")
    wh.run_id = most_frequent_run(orders)
    wh.build_all()

    run = F.concat(F.lit("run-"), F.date_format("run_date", "yyyy-MM-dd"))
    runs = store.ledger().select(F.to_date("landed_at_utc").alias("run_date")).distinct().withColumn("pipeline_run_id", run)
    stored = wh.bronze().groupBy("pipeline_run_id").agg(F.count("*").alias("bronze_rows"))
    kept = orders.groupBy("pipeline_run_id").agg(F.count("*").alias("silver_orders"))
    stamped = wh.mart("order_360").select("pipeline_run_id").distinct().withColumn("stamps_gold", F.lit(True))
    for part in (stored, kept, stamped):
        runs = runs.join(part, "pipeline_run_id", "left")
    runs = runs.na.fill({"bronze_rows": 0, "silver_orders": 0, "stamps_gold": False})
    return runs.select("pipeline_run_id", "run_date", "bronze_rows", "silver_orders", "stamps_gold")


def gold_refresh(wh: Warehouse, publisher: Publisher) -> DataFrame:
    """Build the marts from published Silver, gate them, then publish all five together."""
    if publisher.current("silver") is None:
        silver_refresh(wh, publisher)
    source = PublishedSilver(wh, publisher)
    source.run_id = resolve_run_id(publisher, wh.run_id)
    marts = build_marts(source)
    Q.raise_on_fail(Q.gold_quality_gate(marts, source.silver_table("silver_orders")), "gold_quality_gate")
    version = publisher.publish("gold", marts, source.run_id)
    return _counts({m: wh.spark.read.parquet(f"{version}/{m}") for m in marts})


def record_run_metrics(wh: Warehouse, publisher: Publisher) -> DataFrame:
    """Record this run's six row counts; a later record of the same run replaces it.

    Metrics are stored partitioned by run id and only ever appended, each write
    tagged with its own id; a run's current metrics are those of its latest
    write, so rewriting a run supersedes its earlier rows and leaves other runs
    untouched, without deleting anything.
    """
    marts = {m: publisher.table("gold", m, wh.run_id) for m in G.MARTS}
    metrics = Q.run_metrics(publisher.table("silver", "silver_orders", wh.run_id), marts, wh.run_id, wh.clock_lit())
    path = f"{publisher.root}/run_metrics"
    write_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    metrics.withColumn("write_id", F.lit(write_id)).write.mode("append").partitionBy("pipeline_run_id").parquet(path)
    return current_run_metrics(wh.spark, path).filter(F.col("pipeline_run_id") == wh.run_id)


def current_run_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Each run's metrics from its latest write."""
    stored = spark.read.parquet(path)
    latest = stored.groupBy("pipeline_run_id").agg(F.max("write_id").alias("write_id"))
    return stored.join(latest, ["pipeline_run_id", "write_id"], "left_semi").select(
        "pipeline_run_id", "metric_name", "metric_value", "recorded_at_utc"
    )


def published_gold_check(publisher: Publisher, run_id: str) -> DataFrame:
    """Check what ``run_id`` itself published last, and stop the run if any check fails."""
    report = Q.published_gold_check(
        publisher.table("gold", "order_360", run_id), publisher.table("silver", "silver_orders", run_id), run_id
    )
    Q.raise_on_fail(report, "published_gold_check")
    return report


def daily_refresh(spark: SparkSession, raw_dir: str, run_id: str) -> DataFrame:
    """The scheduled run: files -> Bronze -> Silver -> Gold, each gated, then metrics.

    Bronze is one append-only table per landing folder shared by all runs, so
    a rerun adds nothing. Any failed stage raises and later stages publish nothing.
    """
    publisher = Publisher.for_input(spark, raw_dir)
    attempt = f"{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:8]}"
    wh = Warehouse(spark, raw_dir, run_id, root=f"{publisher.root}/runs/{run_id}/{attempt}")
    Q.raise_on_fail(
        check_source_files(read_all_records(spark, raw_dir)).withColumn(
            "status", F.when(F.col("status") == "MISSING", "FAIL").otherwise("PASS")
        ),
        "check_source_files",
    )
    Q.raise_on_fail(B.bronze_quality_gate(wh.bronze()), "bronze_quality_gate")
    silver_refresh(wh, publisher)
    gold_refresh(wh, publisher)
    published_gold_check(publisher, run_id)
    return record_run_metrics(wh, publisher).select("pipeline_run_id", "metric_name", "metric_value")
