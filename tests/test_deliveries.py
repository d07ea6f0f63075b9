"""Whole files, broken records, late records and restated days, on invented deliveries."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from tillroll.functions.json_text import array_items, json_fault
from tillroll.plans.deliveries import dead_letters, delivery_lateness, restated_days
from tillroll.sources.bronze_store import BronzeStore
from tillroll.sources.delivered_files import csv_records, file_records, file_report

LANDED = dt.datetime(2026, 7, 2, 19)
RECORDS = "source_file string, source_row_number bigint, landed_at_utc timestamp, record string"


def test_json_faults():
    fine = ['{"a":1}', ' {"a": {"a": [NULL]}} \n'.replace("NULL", "null"), '{"a":1,"a":2}', '{"a":1e999,"b":' + "9" * 5000 + "}"]
    broken = [None, "", " ", "{'a':1}", '{"a":1,}', '{"a":NaN}', '{"a":1}{"b":2}', '{"a":1}x', '{"a":01}', '{"a":"\t"}', '{"a":"cut o', "﻿{}", "[" * 99_999]
    assert [json_fault(x) for x in fine] == [None] * len(fine)
    assert [json_fault(x) for x in broken] == ["invalid_json"] * len(broken)
    assert [json_fault(x) for x in ("[]", '"{}"', "1", "true", "null")] == ["not_an_object"] * 5


def test_files_taken_apart():
    assert array_items(' [ {"a": 12.50} ,"x,]", null,[1, 2]]\n') == ['{"a": 12.50}', '"x,]"', "null", "[1, 2]"]
    assert array_items('{"a": 1}') == ['{"a": 1}'] and array_items("[]") == []
    assert [array_items(x) for x in ("", '"text"', '[{"a": 1}, {"a"', "5")] == [None] * 4
    text = '﻿id,note\r\n1,"a, ""b""\r\n\r\nc"\r\n\r\n2\r\n,""\r\n'
    assert [json.loads(x) for x in csv_records(text)] == [{"id": "1", "note": 'a, "b"\r\n\r\nc'}, {"id": "2", "note": None}, {"id": "", "note": ""}]
    assert [csv_records(x) for x in ("", "a,b\n1,2,3\n", 'a\n"cut')] == [None] * 3


def test_files_to_bronze_once(spark, scratch):
    files = [
        ("raw/d/b/ORDERS.JSON", LANDED, '[{"order_id": "O1"}, 7]'),
        ("raw/d/b/stores.json", LANDED, '[{"store_id": "S1"}, {"sto'),
        ("raw/d/b/campaign_spend.csv", LANDED, 'spend_date,campaign_id\n2026-07-01,"K\n1"\n'),
        ("raw/d/b/notes.txt", LANDED, "not a source"),
        ("raw/d/c/orders.json", LANDED, None),
    ]
    landed = spark.createDataFrame(files, "source_file string, landed_at_utc timestamp, content string")
    store = BronzeStore(spark, scratch)
    for _ in range(2):
        store.add_files(landed, "run")
        assert store.records().count() == 3
    noted = {r.source_file.rsplit("/", 2)[-1]: (r.records, r.new_records, r.broken) for r in store.ledger().collect()}
    assert noted == {"ORDERS.JSON": (2, 2, False), "stores.json": (0, 0, True), "campaign_spend.csv": (1, 1, False), "orders.json": (0, 0, True)}
    report = file_report(file_records(landed)).collect()
    got = {(r.source_file.rsplit("/", 2)[-1], r.source_row_number): (r.source_record_id, r.broken) for r in report}
    assert got == {("ORDERS.JSON", 1): ("O1", False), ("ORDERS.JSON", 2): (None, False), ("stores.json", 0): (None, True), ("campaign_spend.csv", 1): ("K\n1", False), ("orders.json", 0): (None, True)}


def test_dead_letters(spark):
    rows = [("a", 1, LANDED, "{}"), ("a", 2, LANDED, "[]"), ("a", 2, LANDED, "[]"), ("a", 3, LANDED, "{"), ("b", 1, LANDED, "{}")]
    got = {r.source_row_number: (r.reason, r.record, r.delivery_records, r.delivery_broken) for r in dead_letters([spark.createDataFrame(rows, RECORDS)]).collect()}
    assert got == {2: ("not_an_object", "[]", 3, 2), 3: ("invalid_json", "{", 3, 2)}


def test_lateness(spark):
    event = lambda t, inner=False: json.dumps({"payload": {"occurred_at_utc": t}} if inner else {"occurred_at_utc": t})
    events = [("x/web_events.json", i, LANDED, r) for i, r in enumerate([event("2026-07-02T01:00:00Z"), event("2026-07-01T23:00:00-02:00"), event("2026-06-30 10:00:00", True), event("unknown")])]
    events.append(events[2])
    orders = [("x/orders.json", 1, LANDED, '{"ordered_at_utc": "2026-07-04T00:00:00Z"}'), ("x/order_items.json", 1, LANDED, "{}")]
    got = {r.source_name: tuple(r)[1:] for r in delivery_lateness(spark.createDataFrame(events, RECORDS), spark.createDataFrame(orders, RECORDS)).collect()}
    assert got == {"web_events.json": (LANDED.date(), 4, 1, 1, 2), "orders.json": (LANDED.date(), 1, 0, 0, 0)}


def test_restated_days(spark):
    day = lambda d: dt.date(2026, 7, d)
    mart = lambda rows: spark.createDataFrame(rows, "order_id string, order_date date, net_revenue decimal(14,2)")
    then = mart([("O1", day(1), D("5")), ("O2", day(1), D("7")), ("O3", day(2), D("1"))])
    now = mart([("O1", day(1), D("5")), ("O2", day(1), D("6")), ("O3", day(3), D("1")), ("O4", day(9), D("1"))])
    got = {r.order_date.day: tuple(r)[1:] for r in restated_days(then, now, "2026-07-09").collect()}
    assert got == {1: (2, 2, D("12.00"), D("11.00"), 1), 2: (1, 0, D("1.00"), D("0.00"), 1), 3: (0, 1, D("0.00"), D("1.00"), 1)}
