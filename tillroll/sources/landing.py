"""The raw landing tables, read with declared schemas.

Landed data arrives as six tables: four hold JSON sources (one JSON object's
text per row) and two hold CSV sources (one row per data line, every field
text). Each row knows its delivered file, its position in that delivery and
when the delivery landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LINEAGE = [
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row_number", T.LongType()),
    T.StructField("landed_at_utc", T.TimestampType()),
]

JSON_TABLES = ["reference_records", "customer_records", "order_records", "event_records"]

# CSV tables and their header, in file order.
CSV_HEADERS = {
    "inventory_rows": [
        "product_id",
        "location_id",
        "snapshot_date",
        "available_quantity",
        "reserved_quantity",
        "unit_cost",
    ],
    "spend_rows": ["spend_date", "campaign_id", "channel", "spend_amount"],
}

LANDING_TABLES = JSON_TABLES + list(CSV_HEADERS)

# A further CSV table, which the warehouse's layers don't need.
DISPATCH_HEADER = ["dispatch_id", "order_item_id", "product_id", "location_id", "dispatched_at_utc", "quantity", "weight_kg"]


def landing_schema(table: str) -> T.StructType:
    if table in JSON_TABLES:
        return T.StructType(_LINEAGE + [T.StructField("record", T.StringType())])
    return T.StructType(_LINEAGE + [T.StructField(c, T.StringType()) for c in CSV_HEADERS[table]])


@dataclass(frozen=True)
class Source:
    """One of the expected source files and where its rows land."""

    name: str  # file name, e.g. orders.json
    entity: str  # Silver entity, e.g. orders
    table: str  # landing table holding its rows


# The nineteen expected sources, in load order.
SOURCES = [
    Source("city_reference.json", "cities", "reference_records"),
    Source("sales_channels.json", "sales_channels", "reference_records"),
    Source("products.json", "products", "reference_records"),
    Source("stores.json", "stores", "reference_records"),
    Source("promotions.json", "promotions", "reference_records"),
    Source("customers.json", "customers", "customer_records"),
    Source("customer_profiles.json", "customer_profiles", "customer_records"),
    Source("customer_addresses.json", "customer_addresses", "customer_records"),
    Source("product_categories.json", "product_categories", "reference_records"),
    Source("orders.json", "orders", "order_records"),
    Source("order_items.json", "order_items", "order_records"),
    Source("order_promotions.json", "order_promotions", "order_records"),
    Source("payment_events.json", "payment_events", "event_records"),
    Source("refund_events.json", "refund_events", "event_records"),
    Source("return_events.json", "return_events", "event_records"),
    Source("support_events.json", "support_events", "event_records"),
    Source("web_events.json", "web_events", "event_records"),
    Source("inventory_snapshots.csv", "inventory_snapshots", "inventory_rows"),
    Source("campaign_spend.csv", "campaign_spend", "spend_rows"),
]

SOURCE_BY_ENTITY = {s.entity: s for s in SOURCES}


def read_landing(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """One landing table, with its declared schema."""
    return spark.read.schema(landing_schema(table)).parquet(f"{raw_dir.rstrip('/')}/{table}.parquet")


def landing_state(spark: SparkSession, raw_dir: str) -> str:
    """Number and size of the landing tables' files, as text; it differs once anything more has landed."""
    state = []
    for table in LANDING_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{raw_dir.rstrip('/')}/{table}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path)
        state.append(f"{files.getFileCount()}.{files.getLength()}")
    return "-".join(state)


def as_records(df: DataFrame, table: str) -> DataFrame:
    """Lineage plus ``record``: JSON text for every landed row.

    A CSV line becomes the JSON object of its header names to its text values;
    fields missing from a short line are JSON nulls.
    """
    lineage = [f.name for f in _LINEAGE]
    if table in JSON_TABLES:
        return df.select(*lineage, "record")
    header = CSV_HEADERS[table]
    record = F.to_json(F.struct(*[F.col(c) for c in header]), {"ignoreNullFields": "false"})
    return df.select(*lineage, record.alias("record"))


def read_all_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed row of the six tables as lineage plus JSON record text."""
    parts = [as_records(read_landing(spark, raw_dir, t), t) for t in LANDING_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
