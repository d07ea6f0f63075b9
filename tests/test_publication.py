"""Daily runs over a growing landing folder: new days, reruns, failed gates and metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import refresh as R
from tillroll.sources.landing import LANDING_TABLES


def land(spark, source: str, folder: str, first: dt.date | None, before: dt.date) -> None:
    """Append the records that landed from ``first`` on and before ``before``."""
    for table in LANDING_TABLES:
        day = F.to_date("landed_at_utc")
        rows = spark.read.parquet(f"{source}/{table}.parquet").where(day < F.lit(before))
        if first is not None:
            rows = rows.where(day >= F.lit(first))
        rows.write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_second_day_in_the_same_session(spark, data_dir, scratch):
    source, cut, end = f"{data_dir}/sf0.001", dt.date(2026, 8, 15), dt.date(2027, 1, 1)
    land(spark, source, scratch, None, cut)
    metrics = lambda rows: {r.metric_name: r.metric_value for r in rows}
    first = metrics(jobs.daily_refresh(spark, scratch, "day-1").collect())
    assert first["silver_orders"] == first["gold_order_360"] > 0
    assert {r.status for r in R.published_gold_check(jobs._publisher(spark, scratch), "day-1").collect()} == {"PASS"}

    land(spark, source, scratch, cut, end)
    second = metrics(jobs.daily_refresh(spark, scratch, "day-2").collect())
    assert second["silver_orders"] > first["silver_orders"]
    publisher = jobs._publisher(spark, scratch)
    for run in ("day-1", "day-2"):  # each run is checked on what it published itself
        assert {r.status for r in R.published_gold_check(publisher, run).collect()} == {"PASS"}
    assert publisher.table("gold", "order_360").count() == second["gold_order_360"]
    assert jobs.order_360(spark, source).count() == second["gold_order_360"]


def test_failed_check_keeps_the_published_version(spark, scratch):
    publisher = R.Publisher(spark, scratch)
    good = spark.createDataFrame([("O1", "run-1")], "order_id string, pipeline_run_id string")
    twice = good.union(good)
    publisher.publish("silver", {"silver_orders": good}, "run-1")
    publisher.publish("gold", {"order_360": good}, "run-1")
    assert R.published_gold_check(publisher, "run-1").count() == 3
    publisher.publish("silver", {"silver_orders": good}, "run-2")
    publisher.publish("gold", {"order_360": twice}, "run-2")
    with pytest.raises(Exception):
        R.published_gold_check(publisher, "run-2")
    assert R.published_gold_check(publisher, "run-1").count() == 3
