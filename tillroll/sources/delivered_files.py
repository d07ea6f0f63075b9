"""Whole delivered files, held as text, taken apart into Bronze records.

A file that cannot be read in full is reported as broken and adds nothing to
Bronze, so a cut-off delivery never looks like a short one.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.json_text import array_items
from tillroll.functions.records import canonical_json, record_checksum, source_name, source_record_id
from tillroll.shipping import ship_package
from tillroll.sources.landing import SOURCES

_RECORDS = "source_file string, source_row_number bigint, landed_at_utc timestamp, record string"


def csv_records(text: str) -> list[str] | None:
    """One JSON object of header names to text per data line; None for a broken file.

    Quoted fields may hold commas, doubled quotes and line breaks. Blank fields
    stay '', fields missing at the end are null, and empty lines are skipped. An
    unclosed quote or more fields than the header has break the file.
    """
    try:
        lines = [x for x in csv.reader(io.StringIO(text.removeprefix("﻿"), newline=""), strict=True) if x]
    except csv.Error:
        return None
    if not lines or any(len(x) > len(lines[0]) for x in lines):
        return None
    header = lines[0]
    rows = ({name: x[i] if i < len(x) else None for i, name in enumerate(header)} for x in lines[1:])
    return [json.dumps(row, ensure_ascii=False, separators=(",", ":")) for row in rows]


def file_records(files: DataFrame) -> DataFrame:
    """Landed records of ``files (source_file, landed_at_utc, content)``, numbered from 1 in each file.

    Only the expected sources are read. A broken file gives one row numbered 0
    without a record. A file is read by one task, so deliveries should be many
    moderate files; they are dealt out evenly first.
    """
    ship_package(files.sparkSession)
    csv.field_size_limit(1 << 30)
    expected = files.where(source_name(F.col("source_file")).isin([s.name for s in SOURCES]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for i in range(batch.num_rows):
                name, landed, content = (batch.column(c)[i] for c in ("source_file", "landed_at_utc", "content"))
                split = csv_records if name.as_py().lower().endswith(".csv") else array_items
                records = split(content.as_py() or "")
                numbers = [0] if records is None else range(1, len(records) + 1)
                columns = [
                    pa.array([name.as_py()] * len(numbers), pa.string()),
                    pa.array(numbers, pa.int64()),
                    pa.array([landed.as_py()] * len(numbers), landed.type),
                    pa.array([None] if records is None else records, pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["source_file", "source_row_number", "landed_at_utc", "record"])

    spread = expected.select("source_file", "landed_at_utc", "content").repartition("source_file")
    return spread.mapInArrow(read, _RECORDS)


def file_report(records: DataFrame) -> DataFrame:
    """The records of whole files in Bronze's terms, together with every broken file."""
    payload = canonical_json(F.col("record"))
    return records.select(
        "source_file",
        "source_row_number",
        F.col("landed_at_utc").alias("ingested_at_utc"),
        source_record_id(F.col("record")).alias("source_record_id"),
        record_checksum(payload).alias("record_checksum"),
        F.col("record").alias("raw_payload"),
        (F.col("source_row_number") == 0).alias("broken"),
    )
