"""Helpers that run numpy work on the texts of a DataFrame, in bounded slices.

Every function here works on Arrow batches inside Spark tasks. A slice holds
whole rows and about ``SLICE_BYTES`` of text, so memory does not depend on how
many rows Arrow puts into one batch; a text longer than that is a slice of its
own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillroll.shipping import ship_package

SLICE_BYTES = 2 << 20


def text_slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each."""
    ends = text_offsets(as_texts(batch.column(text)))[1:]
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else ends[0] - ends[0]
        stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def as_texts(column: pa.Array) -> pa.Array:
    """The column as 64-bit offset strings, NULL texts as empty ones."""
    return column.cast(pa.large_string()).fill_null("")


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts in ``text_bytes``, one more than there are texts."""
    whole = np.frombuffer(texts.buffers()[1], np.int64) if texts.buffers()[1] else np.zeros(1, np.int64)
    own = whole[texts.offset : texts.offset + len(texts) + 1]
    return own - own[0]


def text_bytes(texts: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of all texts, end to end."""
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8)
    whole = np.frombuffer(texts.buffers()[1], np.int64)
    first, last = whole[texts.offset], whole[texts.offset + len(texts)]
    return np.frombuffer(texts.buffers()[2], np.uint8)[first:last]


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as ``df`` needs to have no such column."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        free.append(name)
    return free


def add_columns(
    df: DataFrame, text: str, fields: str, compute: Callable[[pa.Array], list], size: int = SLICE_BYTES
) -> DataFrame:
    """``df`` with the columns of ``fields`` (DDL), computed slice by slice from its texts.

    ``compute`` takes the texts of a slice and returns one array per new column.
    Columns of ``df`` that carry a new column's name are replaced.
    """
    ship_package(df.sparkSession)
    added = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in taken]
    out = StructType([df.schema[c] for c in kept] + added.fields)
    names = out.fieldNames()
    read = text if text in kept else free_names(df, "_text")[0]
    source = df.withColumnRenamed(text, read)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, read, size):
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(as_texts(part.column(read)))]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + new, names=names)

    return source.mapInArrow(run, out)
