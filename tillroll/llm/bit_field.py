"""Sets of 64-bit hashes as bit fields of fixed size, for leaving out rows before a shuffle.

A field never misses a hash that it holds. It may take others for one of its own, the
more so the fuller it is, so whoever asks still has to check what gets through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_field(hashes: DataFrame, bits: int) -> np.ndarray:
    """The field of ``hashes (h)``, which has ``2 ** bits`` places."""
    place = f"shiftrightunsigned(h, {64 - bits})"
    marks = hashes.selectExpr(f"shiftright({place}, 6) as at", f"shiftleft(1L, cast({place} & 63 as int)) as bit")
    found = marks.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most one row for 64 places
    field = np.zeros(1 << (bits - 6), np.uint64)
    field[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return field


def holds(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the field may hold each of the hashes."""
    place = hashes >> np.uint64(64 - (len(field).bit_length() + 5))
    return (field[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
