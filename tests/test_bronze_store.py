"""The lasting Bronze table: new deliveries, stops, and the history as daily runs, on invented records."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.session import prepare_session
from tillroll.sources.bronze import bronze_records, repeated_positions
from tillroll.sources.bronze_store import BronzeStore
from tillroll.sources.landing import LANDING_TABLES, SOURCES, landing_schema


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 7, day, 19)


def land(spark, folder: str, records: list[tuple]) -> None:
    """Append (file, row number, day, record) to the folder's order records, and nothing to the other tables."""
    for table in LANDING_TABLES:
        rows = [(f, n, at(day), json.dumps(r)) for f, n, day, r in records] if table == "order_records" else []
        spark.createDataFrame(rows, landing_schema(table)).write.mode("append").parquet(f"{folder}/{table}.parquet")


def noted(store: BronzeStore) -> dict:
    return {(r.source_file, r.landed_at_utc.day): (r.records, r.new_records) for r in store.ledger().collect()}


def test_only_new_deliveries_are_read(spark, scratch):
    folder = f"{scratch}/landing"
    land(spark, folder, [("1/orders.json", 1, 1, {"order_id": "A"}), ("1/orders.json", 2, 1, {"order_id": "B"})])
    assert jobs.bronze_ingest(spark, folder).count() == 2
    # The first file lands again with one edited record, beside a new file.
    again = [("1/orders.json", 1, 2, {"order_id": "A"}), ("1/orders.json", 2, 2, {"order_id": "B", "status": "x"})]
    land(spark, folder, again + [("2/orders.json", 1, 2, {"order_id": "A"})])
    assert jobs.bronze_ingest(spark, folder).count() == 4
    store = BronzeStore.for_input(spark, folder)
    expected = {("1/orders.json", 1): (2, 2), ("1/orders.json", 2): (2, 1), ("2/orders.json", 2): (1, 1)}
    assert noted(store) == expected
    # A store opened anew knows what it holds, and finds nothing to read.
    before = store.ledger().select("batch").distinct().count()
    store = BronzeStore(spark, store.root)
    store.add_landed(folder, "later")
    assert (noted(store), store.records().count()) == (expected, 4)
    assert store.ledger().select("batch").distinct().count() == before


def test_a_stop_before_the_ledger_adds_nothing(spark, scratch, monkeypatch):
    folder = f"{scratch}/landing"
    land(spark, folder, [("1/orders.json", n, 1, {"order_id": str(n)}) for n in range(1, 6)])
    store = BronzeStore(spark, f"{scratch}/store")
    with monkeypatch.context() as patched:
        # Without this method, the ledger's single file is the first thing that can't be written.
        patched.setattr(type(spark.range(1)), "coalesce", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.add_landed(folder, "run")
    assert store.records().count() == 0 and not noted(store)
    store.add_landed(folder, "run")
    assert store.records().count() == 5 and noted(store) == {("1/orders.json", 1): (5, 5)}


def test_history_as_daily_runs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    runs = jobs.backfill_runs(spark, folder).collect()
    assert sum(r.bronze_rows for r in runs) == jobs.bronze_ingest(spark, folder).count()
    assert sum(r.silver_orders for r in runs) == jobs.silver_orders(spark, folder).count()
    most = min(runs, key=lambda r: (-r.silver_orders, r.pipeline_run_id))
    assert [r.pipeline_run_id for r in runs if r.stamps_gold] == [most.pipeline_run_id]
    assert all(r.pipeline_run_id == f"run-{r.run_date}" for r in runs)
    stored = jobs.bronze_ingest(spark, folder).groupBy(F.to_date("ingested_at_utc").alias("d")).count().collect()
    assert {r.run_date: r.bronze_rows for r in runs if r.bronze_rows} == {r.d: r["count"] for r in stored}
    assert sorted(jobs.backfill_runs(spark, folder).collect()) == sorted(runs)


def test_history_without_orders(spark, scratch):
    land(spark, scratch, [("1/orders.json", 1, 3, {"order_id": "A"})])
    assert [tuple(r) for r in jobs.backfill_runs(spark, scratch).collect()] == [("run-2026-07-03", dt.date(2026, 7, 3), 1, 0, False)]


def test_grouping_only_repeated_positions_gives_the_same_records(spark):
    """Copies within and between deliveries, an edit, and rows that lie alone; all records are invented."""
    rows = [
        ("1/orders.json", 1, at(2), '{"order_id": "A"}'),
        ("1/orders.json", 1, at(1), '{ "order_id":"A" }'),
        ("1/orders.json", 2, at(1), '{"order_id": "B"}'),
        ("1/orders.json", 2, at(2), '{"order_id": "B", "status": "x"}'),
        ("1/orders.json", 3, at(1), "not JSON"),
        ("2/orders.json", 1, at(1), '{"order_id": "A"}'),
        ("2/orders.json", 2, at(1), None),
    ]
    landed = spark.createDataFrame(rows, landing_schema("order_records"))
    repeated = spark.createDataFrame(repeated_positions(landed).collect(), "_position int")
    assert repeated.count() == 2
    got, expected = bronze_records(landed, "r", repeated), bronze_records(landed, "r")
    assert got.columns == expected.columns and got.count() == 6
    assert set(got.collect()) == set(expected.collect())


def test_a_task_can_write_every_source_without_sorting(spark):
    prepare_session(spark)
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > len(SOURCES)
