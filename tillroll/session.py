"""Session settings every job relies on, and the shared folder for written tables.

All timestamps are instants in UTC and every business date is the UTC day of an
instant, so each entry point pins the session time zone before it builds a plan.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet written here carries instants; read them back as such.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Ids and digests are random hex text, which only an entropy coder makes smaller.
    "spark.sql.parquet.compression.codec": "zstd",
    # Records unfold to many times their stored size; small splits keep a task's share in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    # A task keeps a file open for each source, instead of sorting whole records by source first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings the jobs depend on (UTC, adaptive execution)."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for materialised tables: ``spark.checkpoint.dir``.

    On a cluster this must be set (it names shared storage every executor can
    reach). A local session without it gets a private temporary folder, which is
    only meaningful because driver and executors share one machine.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an object-store or HDFS folder) before running jobs"
            )
        conf_dir = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def input_digest(raw_dir: str) -> str:
    """A short name for an input folder, the same in every session."""
    where = raw_dir if "://" in raw_dir else os.path.abspath(raw_dir)
    return hashlib.sha256(where.rstrip("/").encode()).hexdigest()[:12]


def store_root(spark: SparkSession, raw_dir: str) -> str:
    """Folder for one application's materialised layers over one input folder."""
    return f"{shared_dir(spark)}/tillroll/{spark.sparkContext.applicationId}/{input_digest(raw_dir)}"
