"""Strict reading of JSON text, for records that Spark's lenient parser would let through."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.shipping import ship_package

_BLANKS = " \t\n\r"


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers stay text: only the syntax counts here.
_DECODER = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=_refuse)


def json_fault(text: str | None) -> str | None:
    """None for exactly one JSON object, else 'invalid_json' or 'not_an_object'."""
    try:
        value = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        return "invalid_json"
    return None if isinstance(value, dict) else "not_an_object"


def array_items(text: str) -> list[str] | None:
    """The text of each element of a top-level array, or of a lone object; None for anything else."""
    text = text.strip(_BLANKS)
    try:
        value = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return None
    if isinstance(value, dict):
        return [text]
    if not isinstance(value, list):
        return None
    items, at = [], 1
    for _ in value:
        while text[at] in _BLANKS + ",":
            at += 1
        _, end = _DECODER.raw_decode(text, at)
        items.append(text[at:end])
        at = end
    return items


def with_json_fault(df: DataFrame, record: Column, into: str) -> DataFrame:
    """``df`` with the fault of each record's text, read in Arrow batches."""
    ship_package(df.sparkSession)

    @F.pandas_udf("string")
    def fault(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(json_fault, na_action=None).astype(object)

    return df.withColumn(into, fault(record))
