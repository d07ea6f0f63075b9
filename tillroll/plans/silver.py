"""Silver: typed, deduplicated, reference-checked entities built from Bronze.

Each entity is a declarative spec: which fields to read from the raw record
and how to type them, then an ordered list of steps (dedup, row rules,
reference checks). ``classify_typed`` applies a spec to Bronze and returns every
Bronze row of the source with its typed fields and ``_reason`` (NULL when
accepted). Accepted rows form the Silver table; the rest feed the reject ledger.

Steps run in the stated order and a row is rejected at its first failure. Most
entities deduplicate first, so an invalid newest copy removes its key entirely;
versioned dimensions and event logs validate first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import parse
from tillroll.operators import cleaning
from tillroll.sources.landing import SOURCE_BY_ENTITY

LINEAGE = ["raw_record_id", "source_file", "source_row_number", "bronze_ingested_at_utc"]


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "text"  # text, raw, upper, lower, number, whole, ts, date


@dataclass(frozen=True)
class Dedup:
    keys: list[str]
    label: str
    time_col: str | None = None


@dataclass(frozen=True)
class Rule:
    reason: str
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str  # parent entity name
    reason: str
    mode: str = "required"


@dataclass(frozen=True)
class Entity:
    name: str
    fields: list[Field]
    steps: list
    columns: list[str]
    current_by: str | None = None  # versioned tables: flag the latest valid_from per this key
    event_types: list[str] = field(default_factory=list)

    @property
    def source(self) -> str:
        return SOURCE_BY_ENTITY[self.name].name

    @property
    def parents(self) -> list[str]:
        return [s.parent for s in self.steps if isinstance(s, Reference)]

    @property
    def table_name(self) -> str:
        return f"silver_{self.name}"

    @property
    def output_columns(self) -> list[str]:
        return self.columns + ["source_file", "source_row_number"]


def _c(name: str) -> Column:
    return F.col(name)


def _null(*names: str) -> Column:
    out = _c(names[0]).isNull()
    for n in names[1:]:
        out = out | _c(n).isNull()
    return out


def _null_or_negative(name: str) -> Column:
    return _c(name).isNull() | (_c(name) < 0)


def _inverted(start: str, end: str) -> Column:
    return _c(end) < _c(start)


# Key parents, in the order their keys are checked.
PARENT_KEYS = {
    "cities": "city_id",
    "sales_channels": "channel_id",
    "products": "product_id",
    "stores": "store_id",
    "promotions": "promotion_id",
    "customers": "customer_id",
    "orders": "order_id",
}

_EVENT_ENVELOPE = [
    Field("event_id"),
    Field("event_type", "upper"),
    Field("occurred_at_utc", "ts"),
    Field("ingested_at_utc", "ts"),
]
_EVENT_COLUMNS = ["event_id", "event_type", "occurred_at_utc", "ingested_at_utc"]
_EVENT_FLAGS = ["is_late_arriving", "arrival_delay_seconds"]


def _event_steps(types: list[str]) -> list:
    """Envelope validation, then dedup on event_id with the latest ingestion winning."""
    return [
        Rule(
            "invalid_event",
            lambda: _null("event_id", "occurred_at_utc", "ingested_at_utc")
            | ~F.coalesce(_c("event_type").isin(types), F.lit(False)),
        ),
        Dedup(["event_id"], "event_id", "ingested_at_utc"),
    ]


ENTITIES: dict[str, Entity] = {}


def _register(entity: Entity) -> None:
    ENTITIES[entity.name] = entity


_register(
    Entity(
        "cities",
        [Field("city_id"), Field("city_name"), Field("country", "upper")],
        [
            Dedup(["city_id"], "city_id"),
            Rule("missing_required_field", lambda: _null("city_id", "city_name")),
        ],
        ["city_id", "city_name", "country"],
    )
)
_register(
    Entity(
        "sales_channels",
        [Field("channel_id", "upper"), Field("channel_name", "upper")],
        [Dedup(["channel_id"], "channel_id"), Rule("missing_channel_id", lambda: _null("channel_id"))],
        ["channel_id", "channel_name"],
    )
)
_register(
    Entity(
        "products",
        [Field("product_id"), Field("product_name"), Field("sku"), Field("unit_price", "number")],
        [
            Dedup(["product_id"], "product_id"),
            Rule("invalid_product", lambda: _null("product_id") | _null_or_negative("unit_price")),
        ],
        ["product_id", "product_name", "sku", "unit_price"],
    )
)
_register(
    Entity(
        "stores",
        [Field("store_id"), Field("store_name", "raw"), Field("city_id"), Field("location_type", "lower")],
        [
            Dedup(["store_id"], "store_id"),
            Rule("missing_store_id", lambda: _null("store_id")),
            Reference("city_id", "cities", "invalid_city_reference"),
        ],
        ["store_id", "store_name", "city_id", "location_type"],
    )
)
_register(
    Entity(
        "promotions",
        [
            Field("promotion_id"),
            Field("promotion_code", "upper"),
            Field("promotion_type", "lower"),
            Field("discount_rate", "number"),
            Field("start_date", "date"),
            Field("end_date", "date"),
        ],
        [
            Dedup(["promotion_id"], "promotion_id"),
            Rule(
                "invalid_promotion",
                lambda: _null("promotion_id", "start_date", "end_date") | _inverted("start_date", "end_date"),
            ),
        ],
        ["promotion_id", "promotion_code", "promotion_type", "discount_rate", "start_date", "end_date"],
    )
)
_register(
    Entity(
        "customers",
        [Field("customer_id"), Field("city_id"), Field("customer_segment", "lower"), Field("created_at_utc", "ts")],
        [
            Dedup(["customer_id"], "customer_id", "created_at_utc"),
            Rule("invalid_customer", lambda: _null("customer_id", "created_at_utc")),
            Reference("city_id", "cities", "invalid_city_reference"),
        ],
        ["customer_id", "city_id", "customer_segment", "created_at_utc"],
    )
)
_register(
    Entity(
        "customer_profiles",
        [
            Field("customer_id"),
            Field("city_id"),
            Field("customer_segment", "lower"),
            Field("valid_from_utc", "ts"),
            Field("valid_to_utc", "ts"),
        ],
        [
            Rule(
                "invalid_temporal_range",
                lambda: _null("customer_id", "valid_from_utc", "valid_to_utc")
                | _inverted("valid_from_utc", "valid_to_utc"),
            ),
            Reference("customer_id", "customers", "invalid_customer_reference"),
            Reference("city_id", "cities", "invalid_city_reference"),
            Dedup(["customer_id", "valid_from_utc"], "version_key"),
        ],
        ["customer_id", "valid_from_utc", "valid_to_utc", "city_id", "customer_segment", "is_current"],
        current_by="customer_id",
    )
)
_register(
    Entity(
        "customer_addresses",
        [
            Field("address_id"),
            Field("customer_id"),
            Field("city_id"),
            Field("valid_from_utc", "ts"),
            Field("valid_to_utc", "ts"),
        ],
        [
            Rule(
                "invalid_address",
                lambda: _null("address_id", "valid_from_utc", "valid_to_utc")
                | _inverted("valid_from_utc", "valid_to_utc"),
            ),
            Reference("customer_id", "customers", "invalid_customer_reference"),
            Reference("city_id", "cities", "invalid_city_reference"),
            Dedup(["address_id"], "address_id", "valid_from_utc"),
        ],
        ["address_id", "customer_id", "city_id", "valid_from_utc", "valid_to_utc", "is_current"],
        current_by="customer_id",
    )
)
_register(
    Entity(
        "product_categories",
        [
            Field("product_id"),
            Field("category_id"),
            Field("category_name", "lower"),
            Field("valid_from_utc", "ts"),
            Field("valid_to_utc", "ts"),
        ],
        [
            Rule(
                "invalid_product_category",
                lambda: _null("product_id", "category_id", "valid_from_utc", "valid_to_utc")
                | _inverted("valid_from_utc", "valid_to_utc"),
            ),
            Reference("product_id", "products", "invalid_product_reference"),
            Dedup(["product_id", "valid_from_utc"], "version_key"),
        ],
        ["product_id", "valid_from_utc", "valid_to_utc", "category_id", "category_name", "is_current"],
        current_by="product_id",
    )
)
_register(
    Entity(
        "orders",
        [
            Field("order_id"),
            Field("customer_id"),
            Field("ordered_at_utc", "ts"),
            Field("sales_channel", "upper"),
            Field("shipping_revenue", "number"),
            Field("status", "upper"),
            Field("store_id"),
            Field("updated_at_utc", "ts"),
        ],
        [
            Dedup(["order_id"], "order_id", "updated_at_utc"),
            Rule(
                "invalid_order",
                lambda: _null("order_id", "customer_id", "ordered_at_utc", "updated_at_utc")
                | _null_or_negative("shipping_revenue"),
            ),
            Reference("customer_id", "customers", "invalid_customer_reference"),
            Reference("sales_channel", "sales_channels", "invalid_sales_channel_reference"),
            Reference("store_id", "stores", "invalid_store_reference", "optional"),
        ],
        [
            "order_id",
            "customer_id",
            "ordered_at_utc",
            "sales_channel",
            "shipping_revenue",
            "status",
            "store_id",
            "updated_at_utc",
        ],
    )
)
_register(
    Entity(
        "order_items",
        [
            Field("order_item_id"),
            Field("order_id"),
            Field("product_id"),
            Field("quantity", "whole"),
            Field("unit_price", "number"),
            Field("item_discount_amount", "number"),
        ],
        [
            Dedup(["order_item_id"], "order_item_id"),
            Rule(
                "quantity_must_be_positive_integer",
                lambda: _null("order_item_id", "quantity") | (_c("quantity") <= 0),
            ),
            Rule(
                "invalid_order_item_amount",
                lambda: _null_or_negative("unit_price") | _null_or_negative("item_discount_amount"),
            ),
            Reference("order_id", "orders", "invalid_order_reference"),
            Reference("product_id", "products", "invalid_product_reference"),
        ],
        ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "item_discount_amount"],
    )
)
_register(
    Entity(
        "order_promotions",
        [Field("order_id"), Field("promotion_id"), Field("discount_amount", "number")],
        [
            Dedup(["order_id", "promotion_id"], "bridge_key"),
            Rule("invalid_discount_amount", lambda: _null_or_negative("discount_amount")),
            Reference("order_id", "orders", "invalid_order_reference"),
            Reference("promotion_id", "promotions", "invalid_promotion_reference"),
        ],
        ["order_id", "promotion_id", "discount_amount"],
    )
)

# Allowed event types of each log, as the source spells them after upper-casing.
PAYMENT_TYPES = ["PAYMENT_AUTHORIZED", "PAYMENT_CAPTURED", "PAYMENT_FAILED"]
REFUND_TYPES = ["REFUND_ISSUED", "REFUND_COMPLETED"]
RETURN_TYPES = ["RETURN_REQUESTED", "RETURN_RECEIVED", "RETURN_CLOSED"]
SUPPORT_TYPES = ["SUPPORT_TICKET_CREATED", "SUPPORT_TICKET_CLOSED"]
WEB_TYPES = ["PAGE_VIEW", "ADD_TO_CART", "PURCHASE"]

_register(
    Entity(
        "payment_events",
        _EVENT_ENVELOPE + [Field("payment_id"), Field("order_id"), Field("amount", "number")],
        _event_steps(PAYMENT_TYPES)
        + [
            Rule("invalid_payment_event", lambda: _null("payment_id") | _null_or_negative("amount")),
            Reference("order_id", "orders", "invalid_order_reference"),
        ],
        _EVENT_COLUMNS + ["payment_id", "order_id", "amount"] + _EVENT_FLAGS,
        event_types=PAYMENT_TYPES,
    )
)
_register(
    Entity(
        "refund_events",
        _EVENT_ENVELOPE + [Field("refund_id"), Field("order_id"), Field("amount", "number")],
        _event_steps(REFUND_TYPES)
        + [
            Rule("invalid_refund_event", lambda: _null("refund_id") | _null_or_negative("amount")),
            Reference("order_id", "orders", "invalid_order_reference"),
        ],
        _EVENT_COLUMNS + ["refund_id", "order_id", "amount"] + _EVENT_FLAGS,
        event_types=REFUND_TYPES,
    )
)
_register(
    Entity(
        "return_events",
        _EVENT_ENVELOPE + [Field("return_id"), Field("order_id")],
        _event_steps(RETURN_TYPES)
        + [
            Rule("missing_return_id", lambda: _null("return_id")),
            Reference("order_id", "orders", "invalid_order_reference"),
        ],
        _EVENT_COLUMNS + ["return_id", "order_id"] + _EVENT_FLAGS,
        event_types=RETURN_TYPES,
    )
)
_register(
    Entity(
        "support_events",
        _EVENT_ENVELOPE + [Field("ticket_id"), Field("customer_id"), Field("order_id"), Field("reason", "lower")],
        _event_steps(SUPPORT_TYPES)
        + [
            Rule("missing_ticket_id", lambda: _null("ticket_id")),
            Reference("customer_id", "customers", "invalid_customer_reference"),
            Reference("order_id", "orders", "invalid_order_reference", "optional"),
        ],
        _EVENT_COLUMNS + ["ticket_id", "customer_id", "order_id", "reason"] + _EVENT_FLAGS,
        event_types=SUPPORT_TYPES,
    )
)
_register(
    Entity(
        "web_events",
        _EVENT_ENVELOPE
        + [
            Field("session_id"),
            Field("customer_id"),
            Field("order_id"),
            Field("campaign_id", "raw"),
            Field("channel", "upper"),
        ],
        _event_steps(WEB_TYPES)
        + [
            Rule("missing_session_id", lambda: _null("session_id")),
            Reference("customer_id", "customers", "invalid_customer_reference", "optional"),
            Reference("order_id", "orders", "invalid_order_reference", "optional"),
            Reference("channel", "sales_channels", "invalid_channel_reference"),
        ],
        _EVENT_COLUMNS + ["session_id", "customer_id", "order_id", "campaign_id", "channel"] + _EVENT_FLAGS,
        event_types=WEB_TYPES,
    )
)
_register(
    Entity(
        "inventory_snapshots",
        [
            Field("product_id"),
            Field("location_id"),
            Field("snapshot_date", "date"),
            Field("available_quantity", "number"),
            Field("reserved_quantity", "number"),
            Field("unit_cost", "number"),
        ],
        [
            Dedup(["product_id", "location_id", "snapshot_date"], "inventory_key"),
            Rule(
                "invalid_inventory_snapshot",
                lambda: _null("snapshot_date")
                | _null_or_negative("available_quantity")
                | _null_or_negative("reserved_quantity")
                | _null_or_negative("unit_cost"),
            ),
            Reference("product_id", "products", "invalid_product_reference"),
            Reference("location_id", "stores", "invalid_location_reference", "store_prefix"),
        ],
        ["product_id", "location_id", "snapshot_date", "available_quantity", "reserved_quantity", "unit_cost"],
    )
)
_register(
    Entity(
        "campaign_spend",
        [Field("spend_date", "date"), Field("campaign_id"), Field("channel", "upper"), Field("spend_amount", "number")],
        [
            Dedup(["spend_date", "campaign_id", "channel"], "campaign_spend_key"),
            Rule(
                "invalid_campaign_spend",
                lambda: _null("spend_date", "campaign_id") | _null_or_negative("spend_amount"),
            ),
            Reference("channel", "sales_channels", "invalid_channel_reference"),
        ],
        ["spend_date", "campaign_id", "channel", "spend_amount"],
    )
)

# Build order: every entity comes after the parents its reference checks read.
BUILD_ORDER = [
    "cities",
    "sales_channels",
    "products",
    "promotions",
    "stores",
    "customers",
    "product_categories",
    "customer_profiles",
    "customer_addresses",
    "orders",
    "order_items",
    "order_promotions",
    "payment_events",
    "refund_events",
    "return_events",
    "support_events",
    "web_events",
    "inventory_snapshots",
    "campaign_spend",
]
EVENT_LOGS = ["payment_events", "refund_events", "return_events", "support_events", "web_events"]


def _typed(kind: str, raw: Column) -> Column:
    if kind == "text":
        return parse.clean_text(raw)
    if kind == "raw":
        return raw
    if kind == "upper":
        return parse.upper_text(raw)
    if kind == "lower":
        return parse.lower_text(raw)
    if kind == "number":
        return parse.parse_number(raw)
    if kind == "whole":
        return parse.parse_whole_number(raw)
    if kind == "ts":
        return parse.parse_timestamp_utc(raw)
    if kind == "date":
        return parse.parse_date(raw)
    raise ValueError(f"unknown field kind {kind!r}")


def _record_schema(names: list[str], with_payload: bool) -> T.StructType:
    fields = [T.StructField(n, T.StringType()) for n in names]
    if with_payload:
        fields.append(T.StructField("payload", T.StringType()))
    return T.StructType(fields)


def typed_rows(source_rows: DataFrame, entity: Entity) -> DataFrame:
    """Bronze rows of one source with the entity's fields read and typed.

    A field comes from the record's top level, else from its ``payload`` object.
    Numbers and nested objects read as text, so typing is done explicitly here.
    """
    names = [f.name for f in entity.fields] + ["source_row_id"]
    if "event_id" not in names:
        names.append("event_id")
    top = F.from_json(F.col("raw_payload"), _record_schema(names, with_payload=True))
    rows = source_rows.select(
        "raw_record_id",
        "source_file",
        "source_row_number",
        F.col("ingested_at_utc").alias("bronze_ingested_at_utc"),
        top.alias("_top"),
    )
    inner = F.from_json(F.col("_top.payload"), _record_schema(names, with_payload=False))
    rows = rows.withColumn("_inner", inner)

    def value(name: str) -> Column:
        return F.coalesce(F.col(f"_top.{name}"), F.col(f"_inner.{name}"))

    out = rows.select(
        *LINEAGE,
        *[_typed(f.kind, value(f.name)).alias(f.name) for f in entity.fields],
        F.coalesce(value("source_row_id"), parse.clean_text(value("event_id"))).alias("_source_row_id"),
    )
    if entity.event_types:
        out = out.withColumn(
            "is_late_arriving", F.col("ingested_at_utc") > F.col("occurred_at_utc")
        ).withColumn(
            "arrival_delay_seconds", parse.seconds_between(F.col("occurred_at_utc"), F.col("ingested_at_utc"))
        )
    return out


def classify_typed(
    typed: DataFrame,
    entity: Entity,
    parent_keys: Callable[[str], DataFrame],
    keep: Callable[[str, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Every row typed by ``typed_rows``, with ``_reason``.

    ``parent_keys(entity)`` returns a one-column DataFrame of that parent's accepted
    keys. Dedup compares all rows of a key, so ``typed`` must hold every row of each
    key it holds; then classifying a subset of keys gives the same result for
    those keys as classifying the whole table.

    ``keep(name, df)`` may store the repeated keys and unknown references, which are
    usually few, and return them as stored: then Spark need not shuffle the other rows.
    """
    df = cleaning.start(typed)
    for step in entity.steps:
        if isinstance(step, Dedup):
            if keep is None:
                df = cleaning.dedup(df, step.keys, step.label, step.time_col)
            else:
                repeated = keep("repeated", cleaning.repeated_keys(typed, step.keys))
                df = cleaning.dedup_repeated(df, step.keys, step.label, step.time_col, repeated)
        elif isinstance(step, Rule):
            df = cleaning.reject_when(df, step.fails(), step.reason)
        elif isinstance(step, Reference):
            parents = parent_keys(step.parent)
            unknown = keep and keep(f"unknown_{step.column}", cleaning.unknown_values(typed, step.column, parents))
            df = cleaning.check_reference(df, step.column, parents, step.reason, step.mode, unknown=unknown)
        else:
            raise TypeError(f"unknown step {step!r}")
    return df


def dedup_keys(entity: Entity) -> list[str]:
    """Columns of the entity's dedup key."""
    return next(s.keys for s in entity.steps if isinstance(s, Dedup))


def accepted_table(classified: DataFrame, entity: Entity) -> DataFrame:
    """The Silver table: accepted rows in its declared columns, with the current flag."""
    rows = cleaning.accepted(classified)
    if entity.current_by is not None:
        latest = rows.groupBy(entity.current_by).agg(F.max("valid_from_utc").alias("_latest_from"))
        rows = rows.join(latest, entity.current_by, "left").withColumn(
            "is_current", F.coalesce(F.col("valid_from_utc") == F.col("_latest_from"), F.lit(False))
        )
    return rows.select(*entity.output_columns)


def rejected_rows(classified: DataFrame, entity: Entity, rejected_at: Column) -> DataFrame:
    """Reject ledger rows of one entity."""
    reason = F.col(cleaning.REASON)
    record_id = F.when(reason.startswith("duplicate_"), F.col(cleaning.DEDUP_KEY)).otherwise(
        F.col("_source_row_id")
    )
    return cleaning.rejected(classified).select(
        F.lit(entity.name).alias("source_entity"),
        record_id.alias("source_record_id"),
        reason.alias("rejection_reason"),
        "source_file",
        "source_row_number",
        "bronze_ingested_at_utc",
        rejected_at.alias("rejected_at_utc"),
    )


REJECT_COLUMNS = [
    "source_entity",
    "source_record_id",
    "rejection_reason",
    "source_file",
    "source_row_number",
    "bronze_ingested_at_utc",
    "rejected_at_utc",
]
