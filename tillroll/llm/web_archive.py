"""Writes pages as WARC archives with a two-level capture index, and reads them back.

Captures are sorted by URL key, the host reversed (``com,example,www)/path``), so
that a site's pages lie together. The index has two levels: its lines are kept in
the same order in compressed blocks, and a sparse directory holds one row per
block, with the block's first key and place. To find a page, the directory gives
the block, a binary search in the block gives the record's place, and only that
range of the archive is read.

Archives and index blocks are written by Spark tasks straight into the archive's
folder. A task that is run again writes files of new names, and only those of
the attempt that counted are in the directory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import broadcast_if_small, store
from tillroll.shipping import ship_package

BLOCK_CAPTURES, BLOCK_PAYLOAD = 2000, 8 << 20
_DIRECTORY = "first_key string, captures int, index_file string, start long, size long"
_RECORDS = "id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str) -> Column:
    """Host with its parts reversed, then path and query; the fragment is left out."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    host = F.lower(F.regexp_extract(url, parts, 1))
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(url, parts, 2)), F.lit(")"))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _first_of_equals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``(id, refers_to)`` for the pages whose payload a page with a smaller id has as well."""
    digests = pages.where(F.octet_length("payload") >= least_bytes).select("id", F.sha1(F.col("payload").cast("binary")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("k")).where("k > 1")
    return digests.join(firsts, "digest").where("id <> refers_to").select("id", "refers_to", "digest").distinct()


def _record(id, url, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record; a revisit has the response's headers without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:x-page:{'' if id is None else id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        headers.append("WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=%~-._"))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {_SAME}"]
    body = http + (payload if refers_to is None else b"")
    return "\r\n".join([*headers, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    """A record's row, with the payload and its digest taken from what was stored."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = dict(re.findall(r"^([\w-]+): (.*?)\r?$", head.decode(), re.M))
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x[1]) if (x := re.search(r":(-?\d+)>$", warc.get(name, ""))) else None
    if warc["WARC-Type"] == "response":
        size, digest = len(payload), payload_digest(payload)
    else:
        size, digest, payload = int(re.search(rb"Content-Length: (\d+)", http)[1]), warc["WARC-Payload-Digest"].removeprefix("sha1:"), None
    return number("WARC-Record-ID"), warc.get("WARC-Target-URI"), warc["WARC-Type"], number("WARC-Refers-To"), payload, size, digest


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_archive(
    pages: DataFrame,
    folder: str,
    id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page into ``folder`` and return the index directory, which is stored as well.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is written as a response and the others as revisits that
    refer to it. NULL payloads are empty ones. Pages without an id are always
    responses, and so are repeated rows of a response. A missing URL sorts first.
    ``date`` is the capture time, which WARC asks for. An empty table gives an
    empty directory.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    revisits = store(_first_of_equals(rows, least_bytes), "revisits").select("id", "refers_to", "digest")
    same = (F.col("id") == F.col("_id")) & (F.sha1(F.col("payload").cast("binary")) == F.col("digest"))
    rows = rows.join(broadcast_if_small(revisits.withColumnRenamed("id", "_id"), 500_000), same, "left")
    ordered = rows.select(url_key("url").alias("key"), "id", "url", "payload", "refers_to").repartitionByRange("key", "id").sortWithinPartitions("key", "id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name = uuid.uuid4().hex
        archive = index = None
        lines: list[str] = []
        at = written = held = 0

        def close_block() -> pa.RecordBatch:
            nonlocal written, held, lines
            block = zlib.compress("\n".join(lines).encode())
            index.write(block)
            first = json.loads(lines[0])[0]
            values = [[first], [len(lines)], [f"{name}.cdx"], [written], [len(block)]]
            types = [pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
            written, held, lines = written + len(block), 0, []
            names = ["first_key", "captures", "index_file", "start", "size"]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names)

        for batch in batches:
            for k in range(batch.num_rows):
                key, page, address, text, refers_to = (column[k].as_py() for column in batch.columns)
                if archive is None:
                    archive, index = (system.open_output_stream(f"{root}/{name}.{kind}", compression=None) for kind in ("warc.gz", "cdx"))
                record = gzip.compress(_record(page, address, text.encode(), refers_to, date), 6, mtime=0)
                archive.write(record)
                lines.append(json.dumps([key, page, f"{name}.warc.gz", at, len(record)]))
                at, held = at + len(record), held + len(record)
                if len(lines) == BLOCK_CAPTURES or held >= BLOCK_PAYLOAD:
                    yield close_block()
        if archive is not None:
            if lines:
                yield close_block()
            archive.close()
            index.close()

    return store(ordered.mapInArrow(write, _DIRECTORY), "archive-directory")


def _read_range(system: fs.FileSystem, path: str, start: int, size: int) -> bytes:
    with system.open_input_file(path) as file:
        return file.read_at(size, start)


def _captures(system: fs.FileSystem, root: str, index_file: str, start: int, size: int) -> list[list]:
    """The lines of one index block: key, id, archive, start and size of the record."""
    return [json.loads(x) for x in zlib.decompress(_read_range(system, f"{root}/{index_file}", start, size)).decode().split("\n")]


def read_archive(directory: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives, found through the index: one range read per index block.

    ``payload`` is NULL for revisits; their size and digest are those of the
    response they refer to.
    """
    ship_package(directory.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        names = [x.split()[0] for x in _RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
        for batch in batches:
            for block in batch.to_pylist():
                captures = _captures(system, root, block["index_file"], block["start"], block["size"])
                first, last = captures[0], captures[-1]
                data = memoryview(_read_range(system, f"{root}/{first[2]}", first[3], last[3] + last[4] - first[3]))
                for k in range(0, len(captures), 250):
                    rows = [_parse(gzip.decompress(data[c[3] - first[3] : c[3] - first[3] + c[4]])) for c in captures[k : k + 250]]
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    # The directory is tiny next to the archives, so the number of reading tasks can't be left to its size.
    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = directory.select("index_file", "start", "size").repartition(tasks, "index_file", "start")
    return spread.mapInArrow(read, _RECORDS)


def find_page(spark: SparkSession, directory: DataFrame, folder: str, url: str) -> list[tuple]:
    """All records of one URL (rows as in ``read_archive``), by binary search and range reads."""
    key = spark.range(1).select(F.lit(url).alias("url")).select(url_key("url")).first()[0]
    system, root = _open(folder)
    # The URL's captures begin in the last block that starts before it, and go on while blocks start with it.
    before = directory.where(F.col("first_key") < key).orderBy(F.desc("first_key"), F.desc("index_file"), F.desc("start")).limit(1)
    last_key = before.select("first_key")
    blocks = directory.join(last_key, "first_key", "left_semi").union(directory.where(F.col("first_key") == key).select(directory.columns))
    found = []
    for block in blocks.collect():
        captures = _captures(system, root, block.index_file, block.start, block.size)
        k = bisect_left(captures, key, key=lambda c: c[0])
        while k < len(captures) and captures[k][0] == key:
            _, _, archive, start, size = captures[k]
            found.append(_parse(gzip.decompress(_read_range(system, f"{root}/{archive}", start, size))))
            k += 1
    return found
