"""Typing of raw text: every parse yields a value or NULL, never an error.

Raw records carry numbers as JSON numbers or text, timestamps in several ISO
spellings and the odd junk value. These helpers turn one text column into one
typed column with built-in expressions only, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money and quantities: 18 digits, 4 of them decimals.
MONEY = "decimal(18,4)"

# ISO date-time: date, T or space, time, optional fraction, optional Z or +hh:mm.
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_ZONED_TEXT = r"(Z|[+-]\d{2}:\d{2})$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
# All characters that Unicode counts as white space.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def clean_text(col: Column) -> Column:
    """Strip surrounding white space; '' stays '' and NULL stays NULL."""
    return F.btrim(col.cast("string"), F.lit(_SPACE))


def upper_text(col: Column) -> Column:
    return F.upper(clean_text(col))


def lower_text(col: Column) -> Column:
    return F.lower(clean_text(col))


def parse_number(col: Column, type_name: str = MONEY) -> Column:
    """A number from a JSON number or numeric text, else NULL ('NaN' is NULL)."""
    return clean_text(col).try_cast(type_name)


def parse_whole_number(col: Column) -> Column:
    """A positive or negative whole number (2, '2', 2.0) as bigint, else NULL."""
    exact = parse_number(col, "decimal(38,18)")
    # Digits beyond the decimal's places still make a fraction.
    fraction = clean_text(col).rlike(r"^[^eE]*\.[0-9]*[1-9]")
    return F.when((exact == F.floor(exact)) & ~fraction, exact.try_cast("bigint"))


def parse_timestamp_utc(col: Column) -> Column:
    """An instant from ISO date-time text; text without a zone is UTC; else NULL."""
    text = clean_text(col)
    zoned = F.when(text.rlike(_ZONED_TEXT), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_TIMESTAMP_TEXT), zoned.try_cast("timestamp"))


def parse_date(col: Column) -> Column:
    """A calendar date from YYYY-MM-DD text, with no zone shift; else NULL."""
    text = clean_text(col)
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Signed seconds from start to end, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
