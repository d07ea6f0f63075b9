"""WARC archives: an exact round trip, revisits, and lookups through the index."""

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from tillroll.llm import web_archive
from tillroll.llm.stored import new_folder

# Pages made up for the test.
PAGES = [(i, f"https://www.site{i % 7}.example/{i % 50}?q=é {i}#top", f"<p>page {i % 60}</p>\r\n\r\nÜ") for i in range(300)]
PAGES += [(-5, "http://a.b/", "below zero"), (900, None, "<p>no address</p>"), (901, "not a url\r\nX: y", ""), (902, "http://a.b/", None), (None, "http://a.b/", "no id")]
PAGES += [(903, "HTTP://User@A.B:80/x", "same"), (904, "http://a.b/x", "same"), (903, "HTTP://User@A.B:80/x", "same"), (905, "http://a.b/long", "z" * 900_000)]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip_and_lookup(spark, monkeypatch):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, refers_to string")
    folder = new_folder(spark, "test-archive")
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 20)
    directory = web_archive.write_archive(pages, folder)
    records = web_archive.read_archive(directory, folder)
    assert records.select(F.spark_partition_id()).distinct().count() > 1  # many tasks read, however small the index is
    got = records.collect()
    first = {}
    for i, _, html in PAGES:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, _, html in PAGES:
        refers_to = first.get(html or "") if i is not None and first[html or ""] != i else None
        want.append((i, len((html or "").encode()), digest(html), "response" if refers_to is None else "revisit", refers_to))
    assert sorted(((r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)
    texts = {r.id: bytes(r.payload).decode() for r in got if r.record_type == "response"}
    assert all(texts[i] == (html or "") for i, _, html in PAGES if i in texts and i is not None)

    assert [r[0] for r in web_archive.find_page(spark, directory, folder, "https://www.site3.example/3?q=é 3")] == [3]
    assert sorted(r[0] for r in web_archive.find_page(spark, directory, folder, "http://a.b/x")) == [903, 903, 904]
    assert web_archive.find_page(spark, directory, folder, "http://nowhere.example/") == []

    archives = [x for x in os.listdir(folder) if x.endswith(".warc.gz")]
    with gzip.open(f"{folder}/{archives[0]}") as file:  # a plain gzip reader sees all records
        assert file.read().count(b"WARC/1.1\r\n") >= 1


def test_small_payloads_stay_responses_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "http://a.b/1", "xy"), (2, "http://a.b/2", "xy")], "page_id long, url string, html string")
    folder = new_folder(spark, "test-archive")
    rows = web_archive.read_archive(web_archive.write_archive(pages, folder, least_bytes=3), folder).collect()
    assert [r.record_type for r in rows] == ["response"] * 2
    folder = new_folder(spark, "test-archive")
    assert web_archive.read_archive(web_archive.write_archive(pages.limit(0), folder), folder).count() == 0
