"""Expected-source report, manifest digests, and answering questions over marts."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest

from tillroll.plans import analytics as A
from tillroll.sources.files import check_source_files, file_digests, verify_manifest


def test_check_source_files_counts_copies_and_flags_missing(spark):
    t = dt.datetime(2026, 7, 1, 19)
    landed = spark.createDataFrame(
        [
            ("raw/d1/b/operational/orders.json", 1, t, "{}"),
            ("raw/d1/b/operational/orders.json", 1, t, "{}"),  # a repeated row counts
            ("raw\\d2\\b\\operational\\ORDERS.JSON", 1, t, "{}"),  # backslashes, upper case
            ("raw/d1/b/unknown/notes.txt", 1, t, "{}"),  # not an expected source
        ],
        "source_file string, source_row_number bigint, landed_at_utc timestamp, record string",
    )
    rows = {r.source_name: r for r in check_source_files(landed).collect()}
    assert len(rows) == 19
    assert (rows["orders.json"].file_count, rows["orders.json"].row_count, rows["orders.json"].status) == (2, 3, "FOUND")
    assert rows["customers.json"].status == "MISSING" and rows["customers.json"].file_count == 0


def test_verify_manifest_matches_mismatches_and_missing(spark, scratch):
    os.makedirs(os.path.join(scratch, "day1"))
    good, bad = b'[{"order_id": "O1"}]', b'[{"order_id": "O2"}]'
    for name, data in [("day1/orders.json", good), ("day1/items.json", bad), ("extra.csv", b"a\n1\n")]:
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(data)
    manifest = spark.createDataFrame(
        [
            ("day1/orders.json", hashlib.sha256(good).hexdigest().upper()),
            ("day1/items.json", hashlib.sha256(b"something else").hexdigest()),
            ("day1/lost.json", "00"),
        ],
        "path string, sha256 string",
    )
    got = {r.path: r.status for r in verify_manifest(file_digests(spark, scratch), manifest).collect()}
    assert got == {
        "day1/orders.json": "MATCH",
        "day1/items.json": "MISMATCH",
        "day1/lost.json": "MISSING",
        "extra.csv": "UNLISTED",
    }


@pytest.fixture(scope="module")
def marts(spark):
    orders = spark.createDataFrame(
        [("O1", "WEB", 10.0), ("O2", "WEB", 5.0), ("O3", "STORE", 7.0)],
        "order_id string, sales_channel string, net_revenue double",
    )
    return {"order_360": orders}


def test_answer_catalog_question_and_select(spark, marts):
    named = A.answer_question(marts, "revenue_by_channel", max_rows=1).collect()
    assert [(r.sales_channel, float(r.net_revenue)) for r in named] == [("WEB", 15.0)]
    sql = A.answer_question(marts, "SELECT count(*) AS n FROM order_360", max_rows=5).collect()
    assert sql[0].n == 3


@pytest.mark.parametrize(
    "question", ["DROP TABLE order_360", "SELECT 1; DROP TABLE order_360", "INSERT INTO order_360 VALUES (1)",
                 "WITH a AS (SELECT 1) INSERT OVERWRITE DIRECTORY '/tmp/never-written' USING parquet SELECT * FROM a"]
)
def test_answer_refuses_anything_but_one_select(marts, question):
    with pytest.raises(ValueError):
        A.answer_question(marts, question)


def test_answer_row_cap_bounds(marts):
    with pytest.raises(ValueError):
        A.answer_question(marts, "revenue_by_channel", max_rows=0)
    with pytest.raises(ValueError):
        A.answer_question(marts, "revenue_by_channel", max_rows=1001)


def test_answer_reads_the_marts_only(spark, marts, scratch):
    marts["order_360"].write.parquet(f"{scratch}/other")
    with pytest.raises(ValueError):
        A.answer_question(marts, f"SELECT * FROM parquet.`{scratch}/other`")
    for hidden in (f"(SELECT max(order_id) FROM parquet.`{scratch}/other`)", f"order_id IN (SELECT order_id FROM parquet.`{scratch}/other`)"):
        with pytest.raises(ValueError):
            A.answer_question(marts, f"SELECT {hidden} FROM order_360")
    spark.range(3).createOrReplaceTempView("elsewhere")
    with pytest.raises(ValueError):
        A.answer_question(marts, "SELECT (SELECT max(id) FROM elsewhere) FROM order_360")
    rows = A.answer_question(marts, "SELECT ';' AS mark, order_id FROM order_360 ORDER BY order_id DESC -- last first", 2).collect()
    assert [tuple(r) for r in rows] == [(";", "O3"), (";", "O2")]
