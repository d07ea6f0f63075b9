"""Typing of raw text: each parser yields a value or NULL for odd inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions import parse
from tillroll.functions.records import canonical_json, key_text, record_checksum, source_name, source_record_id


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_keeps_empty_and_strips_tabs(spark):
    assert _one(spark, ["  a b \t", "", None, "\tx\n"], parse.clean_text) == ["a b", "", None, "x"]


def test_parse_number_accepts_json_numbers_and_text(spark):
    got = _one(spark, ["12.50", " 3 ", "-1", "NaN", "abc", "", None, "1e3"], parse.parse_number)
    assert got == [Decimal("12.5000"), Decimal("3.0000"), Decimal("-1.0000"), None, None, None, None, Decimal("1000.0000")]


def test_parse_whole_number(spark):
    got = _one(spark, ["2", "2.0", "1.5", "0", "-1", "two", None, "1.0000001", "0.9999999", "2e0", "3." + "0" * 30 + "1"], parse.parse_whole_number)
    assert got == [2, 2, None, 0, -1, None, None, None, None, 2, None]


def test_parse_timestamp_forms(spark):
    got = _one(
        spark,
        [
            "2026-07-14T10:22:31Z",
            "2026-07-14T10:22:31+07:00",
            "2026-07-14 10:22:31",
            "2026-07-14T10:22:31.5-05:00",
            "2026-13-01T00:00:00Z",
            "31/07/2026 10:00",
            "unknown",
            "",
            "9999-12-31T23:59:59Z",
        ],
        parse.parse_timestamp_utc,
    )
    assert got[:4] == [
        dt.datetime(2026, 7, 14, 10, 22, 31),
        dt.datetime(2026, 7, 14, 3, 22, 31),
        dt.datetime(2026, 7, 14, 10, 22, 31),
        dt.datetime(2026, 7, 14, 15, 22, 31, 500000),
    ]
    assert got[4:8] == [None, None, None, None]
    assert got[8] == dt.datetime(9999, 12, 31, 23, 59, 59)


def test_parse_date(spark):
    got = _one(spark, ["2026-07-01", "01/07/2026", "", "2026-02-30"], parse.parse_date)
    assert got == [dt.date(2026, 7, 1), None, None, None]


def test_canonical_json_ignores_key_order_and_spacing(spark):
    a, b, c = _one(
        spark,
        ['{"b": 1, "a": {"y": 2, "x": "s"}}', '{"a":{"x":"s","y":2},"b":1}', "not json"],
        lambda c: record_checksum(canonical_json(c)),
    )
    assert a == b and a != c and len(a) == 64


def test_source_record_id_order_and_empty_values(spark):
    got = _one(
        spark,
        [
            '{"order_item_id": "OI-1", "order_id": "ORD-1"}',
            '{"source_row_id": "", "event_id": "E-1"}',
            '{"session_id": "S-1"}',
            '{"city_id": "CTY-1"}',
            '{"amount": 3, "order_id": 17}',
        ],
        source_record_id,
    )
    assert got == ["ORD-1", "E-1", "S-1", None, "17"]


def test_source_name_and_key_text(spark):
    df = spark.createDataFrame([("raw\\2026\\Orders.JSON", "a", None)], "f string, k1 string, k2 string")
    row = df.select(source_name(F.col("f")), key_text([F.col("k1"), F.col("k2")])).first()
    assert row[0] == "orders.json"
    assert row[1] == "a|"
