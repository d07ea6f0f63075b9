"""Identity of raw records: canonical JSON, checksum, record ids and key text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level fields that may name a raw record, tried in this order; the first
# present, non-null, non-empty value is the record's source id.
SOURCE_ID_FIELDS = [
    "source_row_id",
    "event_id",
    "order_id",
    "order_item_id",
    "customer_id",
    "product_id",
    "promotion_id",
    "store_id",
    "channel_id",
    "category_id",
    "campaign_id",
    "address_id",
    "profile_id",
    "payment_id",
    "refund_id",
    "return_id",
    "support_id",
    "session_id",
]

_ID_SCHEMA = "struct<" + ",".join(f"`{name}`:string" for name in SOURCE_ID_FIELDS) + ">"


def canonical_json(record: Column) -> Column:
    """JSON text with keys sorted at every level and no spacing.

    Two spellings of the same JSON value give the same text. Text that is not
    JSON is kept as it is, so it still has a stable checksum.
    """
    return F.coalesce(F.to_json(F.try_parse_json(record)), record)


def record_checksum(canonical: Column) -> Column:
    """SHA-256 hex digest of the canonical record."""
    return F.sha2(canonical, 256)


def source_record_id(record: Column) -> Column:
    """First top-level id field of the record that is present and not ''.

    The parsed ids are bound to a lambda's variable, so that each record is parsed once, not once per field tried.
    """
    parsed = F.array(F.from_json(record, _ID_SCHEMA))
    return F.transform(parsed, lambda ids: F.coalesce(*[F.nullif(ids[name], F.lit("")) for name in SOURCE_ID_FIELDS]))[0]


def raw_record_id(source_file: Column, source_row_number: Column, checksum: Column) -> Column:
    """Deterministic 128-bit id of one Bronze row, stable under task retries."""
    text = F.concat_ws("|", source_file, source_row_number.cast("string"), checksum)
    return F.substring(F.sha2(text, 256), 1, 32)


def source_name(source_file: Column) -> Column:
    """Last path segment of a landed file, lower-cased; backslashes count as slashes."""
    return F.lower(F.substring_index(F.translate(source_file, "\\", "/"), "/", -1))


def key_text(parts: list[Column]) -> Column:
    """Display form of a (possibly composite) key: parts as text joined by '|'."""
    if len(parts) == 1:
        return parts[0].cast("string")
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
