"""Laws the warehouse must keep: conservation, unique grains, exact spreads, idempotent loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import quality as Q
from tillroll.plans import refresh as R
from tillroll.plans.refresh import Publisher
from tillroll.sources import bronze as B


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_every_bronze_row_is_accepted_or_rejected(spark, folder):
    rows = jobs.row_conservation(spark, folder).collect()
    assert len(rows) == 19
    assert all(r.status == "PASS" for r in rows)
    recon = {r.metric: r.value for r in jobs.silver_reconciliation(spark, folder).collect()}
    assert recon["bronze_total_rows"] == recon["silver_accepted_rows"] + recon["silver_rejected_rows"]


def test_gates_pass_on_clean_build(spark, folder):
    assert {r.status for r in jobs.silver_quality_gate(spark, folder).collect()} == {"PASS"}
    assert {r.status for r in jobs.gold_quality_gate(spark, folder).collect()} == {"PASS"}
    assert {r.status for r in jobs.bronze_quality_gate(spark, folder).collect()} == {"PASS"}
    assert len(jobs.gold_quality_gate(spark, folder).collect()) == 13
    assert len(jobs.silver_quality_gate(spark, folder).collect()) == 12


def test_every_table_is_unique_on_its_key(spark, folder):
    rows = jobs.duplicate_key_report(spark, folder).collect()
    assert len(rows) == 29
    assert all(r.status == "PASS" for r in rows), [r for r in rows if r.status != "PASS"]


def test_allocation_spreads_order_net_exactly(spark, folder):
    alloc = jobs.order_line_allocation(spark, folder)
    facts = jobs.warehouse(spark, folder).order_facts().select("order_id", "net_revenue")
    per_order = alloc.groupBy("order_id").agg(F.sum("share").alias("s"), F.sum("allocated_net").alias("a"))
    bad = per_order.join(facts, "order_id").filter(
        (F.abs(F.col("s") - 1) > 1e-9) | (F.abs(F.col("a") - F.col("net_revenue")) > 1e-5)
    )
    assert bad.count() == 0


def test_reconciliation_laws(spark, folder):
    v = {r.metric: r.value for r in jobs.gold_reconciliation(spark, folder).collect()}
    assert v["silver_orders"] == v["gold_order_360"]
    assert v["order_360_total_gmv"] == v["product_daily_total_gross"]
    assert v["completed_refund_amount"] == v["order_360_refunded_amount"]
    assert abs(v["order_360_total_net_revenue"] - v["executive_total_net_revenue"]) <= Decimal("0.01")


def test_column_profile_covers_every_mart(spark, folder):
    marts = R.build_marts(jobs.warehouse(spark, folder))
    rows = jobs.column_profile(spark, folder).collect()
    got = {(r.mart, r.column_name, r.position, r.row_count) for r in rows}
    assert got == {(m, c, i, df.count()) for m, df in marts.items() for i, c in enumerate(df.columns, 1)}
    assert len(rows) == len(got)


def test_column_roles_follow_the_first_value(spark):
    # Made-up values, one column for each rule.
    columns = "k int, stamp string, word string, day string, late string, small tinyint, flag boolean, empty int, runtime int"
    data = [
        (2, "x", "x", "x", "2026-07-01T00:00:00Z", 1, True, None, 5),
        (1, "2026-07-01T00:00:00Z", "UpDated", "2026-07-01", "x", 1, True, None, 5),
    ]
    roles = {r.column_name: r.role for r in Q.column_profile(spark.createDataFrame(data, columns), ["k"]).collect()}
    assert roles == {
        "k": "numeric", "stamp": "date", "word": "date", "day": "categorical", "late": "categorical",
        "small": "numeric", "flag": "categorical", "empty": "categorical", "runtime": "date",
    }


def test_orders_per_day_sums_to_order_count(spark, folder):
    total = jobs.orders_per_day(spark, folder).agg(F.sum("total_orders")).first()[0]
    assert total == jobs.order_360(spark, folder).count()


def test_bronze_append_is_idempotent_and_adds_edits(spark, scratch):
    t0 = dt.datetime(2026, 7, 1, 19, 0)
    landed = spark.createDataFrame(
        [
            ("raw/d1/orders.json", 1, t0, '{"order_id": "O1", "amount": 1}'),
            ("raw/d1/orders.json", 1, t0, '{"order_id": "O1", "amount": 1}'),  # identical copy
            ("raw/d1/orders.json", 2, t0, '{"order_id": "O2"}'),
        ],
        "source_file string, source_row_number bigint, landed_at_utc timestamp, record string",
    )
    path = f"{scratch}/bronze"
    B.append_bronze(spark, landed, path, "r1")
    B.append_bronze(spark, landed, path, "r2")
    assert spark.read.parquet(path).count() == 2
    again = spark.createDataFrame(
        [
            ("raw/d1/orders.json", 1, t0 + dt.timedelta(days=1), '{"amount":1,"order_id":"O1"}'),  # same value
            ("raw/d1/orders.json", 2, t0 + dt.timedelta(days=1), '{"order_id": "O2", "revision": 2}'),  # edited
        ],
        "source_file string, source_row_number bigint, landed_at_utc timestamp, record string",
    )
    B.append_bronze(spark, again, path, "r3")
    stored = spark.read.parquet(path)
    assert stored.count() == 3
    assert stored.filter(F.col("pipeline_run_id") == "r3").count() == 1
    assert stored.select("raw_record_id").distinct().count() == 3


def test_failed_gate_keeps_published_version(spark, scratch):
    pub = Publisher(spark, scratch)
    first = spark.createDataFrame([(1,)], "x int")
    v1 = pub.publish("gold", {"t": first}, "run-1")
    report = spark.createDataFrame([("check", 1, 0, "FAIL")], "check_name string, actual bigint, expected bigint, status string")
    with pytest.raises(Q.GateFailed):
        Q.raise_on_fail(report, "gate")
        pub.publish("gold", {"t": spark.createDataFrame([(2,)], "x int")}, "run-2")
    assert pub.current("gold") == v1
    assert [r.x for r in pub.table("gold", "t").collect()] == [1]


def test_run_id_falls_back_to_most_frequent_silver_run(spark, scratch):
    from tillroll.plans.refresh import resolve_run_id

    pub = Publisher(spark, scratch)
    orders = spark.createDataFrame([("O1", "r1"), ("O2", "r2"), ("O3", "r2")], "order_id string, pipeline_run_id string")
    pub.publish("silver", {"silver_orders": orders}, "r2")
    assert resolve_run_id(pub, None) == "r2"
    assert resolve_run_id(pub, "given") == "given"


def test_rerun_metrics_replace_only_that_run(spark, scratch):
    from tillroll.plans.refresh import current_run_metrics

    def write(run, value, write_id):
        spark.createDataFrame(
            [(run, "silver_orders", value, dt.datetime(2026, 7, 1), write_id)],
            "pipeline_run_id string, metric_name string, metric_value bigint, recorded_at_utc timestamp, write_id string",
        ).write.mode("append").partitionBy("pipeline_run_id").parquet(f"{scratch}/m")

    write("a", 1, "w1")
    write("b", 2, "w2")
    write("a", 3, "w3")
    got = {(r.pipeline_run_id, r.metric_value) for r in current_run_metrics(spark, f"{scratch}/m").collect()}
    assert got == {("a", 3), ("b", 2)}


def test_silver_gate_fails_on_a_repeated_order(spark, folder):
    wh = jobs.warehouse(spark, folder)

    def lookup(name):
        df = wh.silver_table(name)
        return df.unionByName(df.limit(1)) if name == "silver_orders" else df

    report = {r.check_name: r.status for r in Q.silver_quality_gate(lookup, wh.bronze(), wh.rejected_records()).collect()}
    assert report["Duplicate order_id"] == "FAIL"
    assert report["Bronze to Silver reconciliation"] == "FAIL"
    assert report["Invalid product FK"] == "PASS"
    with pytest.raises(Q.GateFailed):
        Q.raise_on_fail(Q.silver_quality_gate(lookup, wh.bronze(), wh.rejected_records()), "silver")


def test_gold_gate_fails_on_null_or_broken_formula(spark, folder):
    wh = jobs.warehouse(spark, folder)
    marts = {m: wh.mart(m) for m in ["order_360", "customer_daily", "product_daily", "channel_campaign_daily", "executive_kpis_daily"]}
    first = marts["order_360"].agg(F.min("order_id")).first()[0]
    marts["order_360"] = marts["order_360"].withColumn(
        "net_revenue", F.when(F.col("order_id") == first, F.col("net_revenue") + 1).otherwise(F.col("net_revenue"))
    ).withColumn("order_status", F.when(F.col("order_id") == first, F.lit(None)).otherwise(F.col("order_status")))
    report = {r.check_name: r.status for r in Q.gold_quality_gate(marts, wh.silver_table("silver_orders")).collect()}
    assert report["order_360 net_revenue formula"] == "FAIL"
    assert report["order_360 mandatory nulls"] == "FAIL"
    assert report["executive net revenue reconciliation"] == "FAIL"
    assert report["order_360 grain"] == "PASS"
