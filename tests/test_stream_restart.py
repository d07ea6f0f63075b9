"""A stream batch that stops half-way and is replayed gives the tables of an undisturbed run."""

from __future__ import annotations

import datetime as dt
import json
import shutil

import pytest

from tillroll.sources import bronze

ENTITIES = ["cities", "sales_channels", "stores", "customers", "orders", "payment_events"]
TIME = "2026-07-01T10:00:00Z"


def landed(spark, day: int, files: dict[str, list[dict]]):
    """Invented records as they land on one day of July."""
    at = dt.datetime(2026, 7, day, 19)
    rows = [(f"raw/{day}/{name}.json", i + 1, at, json.dumps(r)) for name, records in files.items() for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "source_file string, source_row_number bigint, landed_at_utc timestamp, record string")


@pytest.fixture(scope="module")
def batches(spark):
    customer = lambda c, city="A": {"customer_id": c, "city_id": city, "customer_segment": "new", "created_at_utc": TIME}
    order = lambda o, c: {"order_id": o, "customer_id": c, "ordered_at_utc": TIME, "sales_channel": "WEB", "shipping_revenue": 1, "status": "PLACED", "updated_at_utc": TIME}
    paid = lambda e, o: {"event_id": e, "event_type": "PAYMENT_CAPTURED", "occurred_at_utc": TIME, "ingested_at_utc": TIME, "payment_id": f"P{o}", "order_id": o, "amount": 5}
    first = {
        "city_reference": [{"city_id": "A", "city_name": "Alpha", "country": "ID"}],
        "sales_channels": [{"channel_id": "WEB", "channel_name": "Web"}],
        "customers": [customer("C1")],
        "orders": [order("O1", "C1"), order("O2", "C2")],
        "payment_events": [paid("e1", "O1"), paid("e2", "O2")],
    }
    # C2 arrives, which admits O2 and its payment; C1's newest copy is in an unknown city, which drops O1 and its own.
    second = {"customers": [customer("C2"), customer("C1", "nowhere") | {"created_at_utc": "2026-07-02T10:00:00Z"}]}
    return landed(spark, 1, first), landed(spark, 2, second)


def tables(engine):
    return {
        "orders": {r.order_id for r in engine.table("orders").collect()},
        "payments": {r.event_id for r in engine.table("payment_events").collect()},
        "state": {r.payment_id for r in engine.payment_state.current().collect()},
        "rejects": {(r.source_entity, r.rejection_reason, r.source_row_number) for r in engine.rejected_records().collect()},
    }


class Stopped(Exception):
    pass


def test_bronze_groups_only_repeated_positions(spark, batches, scratch, monkeypatch):
    given = []
    build = bronze.bronze_records
    monkeypatch.setattr(bronze, "bronze_records", lambda *args: given.append(args[2].count()) or build(*args))
    copied = batches[0].unionByName(batches[1].limit(1)).unionByName(batches[1].limit(1))
    for _ in range(2):  # the same deliveries again add nothing
        bronze.append_bronze(spark, copied, f"{scratch}/bronze", "run")
    assert given == [1, 1]
    assert bronze.read_bronze(spark, f"{scratch}/bronze").count() == batches[0].count() + 1
