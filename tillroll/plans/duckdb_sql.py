"""Reference SQL for DuckDB: the warehouse rebuilt independently, for testing.

DuckDB runs these over the six landing tables registered as views under their
own names. ``LAYERS_SQL`` is one WITH chain (Bronze, Silver, states, marts)
written row-by-row in plain SQL with windows and EXISTS tests, i.e. a second,
independent formulation of the rules the Spark jobs implement. Each entry of
``DUCKDB_SQL`` appends one final SELECT to that chain.

Timestamps are naive UTC; money is rounded half-up to cents where published.
"""

from __future__ import annotations


def _field(name: str) -> str:
    """A record field from the top level, else from its payload object."""
    return (
        f"coalesce(json_extract_string(record, '$.\"{name}\"'), "
        f"json_extract_string(record, '$.payload.\"{name}\"'))"
    )


def _text(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _num(x: str) -> str:
    return f"try_cast({_text(x)} AS DECIMAL(18,4))"


def _ts(x: str) -> str:
    t = _text(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
        f"THEN timezone('UTC', try_cast(CASE WHEN regexp_matches({t}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {t} ELSE {t} || 'Z' END AS TIMESTAMPTZ)) END"
    )


def _date(x: str) -> str:
    t = _text(x)
    return f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({t} AS DATE) END"


def _typed(name: str, kind: str) -> str:
    raw = _field(name)
    if kind == "text":
        expr = _text(raw)
    elif kind == "raw":
        expr = raw
    elif kind == "upper":
        expr = f"upper({_text(raw)})"
    elif kind == "lower":
        expr = f"lower({_text(raw)})"
    elif kind == "number":
        expr = _num(raw)
    elif kind == "whole":
        d = f"try_cast({_text(raw)} AS DECIMAL(38,6))"
        expr = f"CASE WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END"
    elif kind == "ts":
        expr = _ts(raw)
    elif kind == "date":
        expr = _date(raw)
    else:
        raise ValueError(kind)
    return f"{expr} AS {name}"


_ORDER_TAIL = "bronze_ingested_at_utc DESC, source_file ASC, source_row_number DESC"


def _entity(
    name: str,
    source: str,
    fields: list[tuple[str, str]],
    dedup_keys: list[str],
    dedup_label: str,
    dedup_time: str | None,
    rules_before: list[tuple[str, str]],
    rules_after: list[tuple[str, str]],
    columns: list[str],
) -> str:
    """CTEs <name>_c (every row with reason) and silver_<name> (accepted rows).

    rules_before run before the dedup, rules_after after it; each is
    (reason, failing condition). Conditions may use EXISTS over parents.
    """
    typed = ",\n    ".join(_typed(n, k) for n, k in fields)
    extra = "" if any(n == "event_id" for n, _ in fields) else f",\n    {_text(_field('event_id'))} AS event_id"
    order = (f"{dedup_time} DESC NULLS LAST, " if dedup_time else "") + _ORDER_TAIL
    pre = "CASE " + " ".join(f"WHEN {c} THEN '{r}'" for r, c in rules_before) + " END" if rules_before else "NULL"
    post = " ".join(f"WHEN {c} THEN '{r}'" for r, c in rules_after)
    keys = ", ".join(dedup_keys)
    key_text = (
        f"CAST({dedup_keys[0]} AS VARCHAR)"
        if len(dedup_keys) == 1
        else " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in dedup_keys)
    )
    cols = ", ".join(columns)
    return f"""
{name}_t AS (
  SELECT source_file, source_row_number, ingested_at_utc AS bronze_ingested_at_utc,
    {_field('source_row_id')} AS source_row_id,
    {typed}{extra}
  FROM bronze WHERE source_name = '{source}'
),
{name}_p AS (
  SELECT *, {pre} AS pre_reason FROM {name}_t t
),
{name}_r AS (
  SELECT *, row_number() OVER (PARTITION BY pre_reason IS NULL, {keys} ORDER BY {order}) AS rn FROM {name}_p
),
{name}_c AS (
  SELECT *, CASE WHEN pre_reason IS NOT NULL THEN pre_reason
                 WHEN rn > 1 THEN 'duplicate_{dedup_label}'
                 {post} END AS reject_reason,
         {key_text} AS dedup_key
  FROM {name}_r t
),
silver_{name} AS (
  SELECT {cols}, source_file, source_row_number FROM {name}_c WHERE reject_reason IS NULL
)"""


def _exists(table: str, key: str, col: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {table} p WHERE p.{key} = t.{col})"


def _nn(*cols: str) -> str:
    return " OR ".join(f"{c} IS NULL" for c in cols)


def _neg(col: str) -> str:
    return f"({col} IS NULL OR {col} < 0)"


_EVENT_FIELDS = [("event_id", "text"), ("event_type", "upper"), ("occurred_at_utc", "ts"), ("ingested_at_utc", "ts")]


def _event(name: str, source: str, types: list[str], fields: list[tuple[str, str]], rules: list[tuple[str, str]], cols: list[str]) -> str:
    allowed = ", ".join(f"'{t}'" for t in types)
    body = _entity(
        name,
        source,
        _EVENT_FIELDS + fields,
        ["event_id"],
        "event_id",
        "ingested_at_utc",
        [("invalid_event", f"{_nn('event_id', 'occurred_at_utc', 'ingested_at_utc')} OR coalesce(event_type NOT IN ({allowed}), true)")],
        rules,
        ["event_id", "event_type", "occurred_at_utc", "ingested_at_utc"]
        + cols
        + [
            "ingested_at_utc > occurred_at_utc AS is_late_arriving",
            "(epoch_us(ingested_at_utc) - epoch_us(occurred_at_utc)) / 1000000.0 AS arrival_delay_seconds",
        ],
    )
    return body


def _build_layers() -> str:
    landing_json = " UNION ALL ".join(
        f"SELECT source_file, source_row_number, timezone('UTC', landed_at_utc) AS landed_at_utc, "
        f"CASE WHEN json_valid(record) THEN CAST(json(record) AS VARCHAR) ELSE record END AS record FROM {t}"
        for t in ["reference_records", "customer_records", "order_records", "event_records"]
    )
    inv = ["product_id", "location_id", "snapshot_date", "available_quantity", "reserved_quantity", "unit_cost"]
    spend = ["spend_date", "campaign_id", "channel", "spend_amount"]

    def csv(table: str, cols: list[str]) -> str:
        obj = ", ".join(f"'{c}': {c}" for c in cols)
        return (
            f"SELECT source_file, source_row_number, timezone('UTC', landed_at_utc) AS landed_at_utc, "
            f"CAST(to_json({{{obj}}}) AS VARCHAR) AS record FROM {table}"
        )

    parts = [
        f"""landed AS (
  {landing_json}
  UNION ALL {csv('inventory_rows', inv)}
  UNION ALL {csv('spend_rows', spend)}
)""",
        """bronze AS (
  SELECT source_file, source_row_number, record, min(landed_at_utc) AS ingested_at_utc,
         lower(regexp_extract(replace(source_file, '\\', '/'), '[^/]*$')) AS source_name
  FROM landed GROUP BY source_file, source_row_number, record
)""",
    ]
    ent = []
    ent.append(_entity("cities", "city_reference.json", [("city_id", "text"), ("city_name", "text"), ("country", "upper")],
                       ["city_id"], "city_id", None, [], [("missing_required_field", _nn("city_id", "city_name"))],
                       ["city_id", "city_name", "country"]))
    ent.append(_entity("sales_channels", "sales_channels.json", [("channel_id", "upper"), ("channel_name", "upper")],
                       ["channel_id"], "channel_id", None, [], [("missing_channel_id", _nn("channel_id"))],
                       ["channel_id", "channel_name"]))
    ent.append(_entity("products", "products.json",
                       [("product_id", "text"), ("product_name", "text"), ("sku", "text"), ("unit_price", "number")],
                       ["product_id"], "product_id", None, [],
                       [("invalid_product", f"{_nn('product_id')} OR {_neg('unit_price')}")],
                       ["product_id", "product_name", "sku", "unit_price"]))
    ent.append(_entity("stores", "stores.json",
                       [("store_id", "text"), ("store_name", "raw"), ("city_id", "text"), ("location_type", "lower")],
                       ["store_id"], "store_id", None, [],
                       [("missing_store_id", _nn("store_id")),
                        ("invalid_city_reference", _exists("silver_cities", "city_id", "city_id"))],
                       ["store_id", "store_name", "city_id", "location_type"]))
    ent.append(_entity("promotions", "promotions.json",
                       [("promotion_id", "text"), ("promotion_code", "upper"), ("promotion_type", "lower"),
                        ("discount_rate", "number"), ("start_date", "date"), ("end_date", "date")],
                       ["promotion_id"], "promotion_id", None, [],
                       [("invalid_promotion", f"{_nn('promotion_id', 'start_date', 'end_date')} OR end_date < start_date")],
                       ["promotion_id", "promotion_code", "promotion_type", "discount_rate", "start_date", "end_date"]))
    ent.append(_entity("customers", "customers.json",
                       [("customer_id", "text"), ("city_id", "text"), ("customer_segment", "lower"), ("created_at_utc", "ts")],
                       ["customer_id"], "customer_id", "created_at_utc", [],
                       [("invalid_customer", _nn("customer_id", "created_at_utc")),
                        ("invalid_city_reference", _exists("silver_cities", "city_id", "city_id"))],
                       ["customer_id", "city_id", "customer_segment", "created_at_utc"]))
    versioned = [("valid_from_utc", "ts"), ("valid_to_utc", "ts")]
    ent.append(_entity("customer_profiles", "customer_profiles.json",
                       [("customer_id", "text"), ("city_id", "text"), ("customer_segment", "lower")] + versioned,
                       ["customer_id", "valid_from_utc"], "version_key", None,
                       [("invalid_temporal_range", f"{_nn('customer_id', 'valid_from_utc', 'valid_to_utc')} OR valid_to_utc < valid_from_utc"),
                        ("invalid_customer_reference", _exists("silver_customers", "customer_id", "customer_id")),
                        ("invalid_city_reference", _exists("silver_cities", "city_id", "city_id"))],
                       [], ["customer_id", "valid_from_utc", "valid_to_utc", "city_id", "customer_segment"]))
    ent.append(_entity("customer_addresses", "customer_addresses.json",
                       [("address_id", "text"), ("customer_id", "text"), ("city_id", "text")] + versioned,
                       ["address_id"], "address_id", "valid_from_utc",
                       [("invalid_address", f"{_nn('address_id', 'valid_from_utc', 'valid_to_utc')} OR valid_to_utc < valid_from_utc"),
                        ("invalid_customer_reference", _exists("silver_customers", "customer_id", "customer_id")),
                        ("invalid_city_reference", _exists("silver_cities", "city_id", "city_id"))],
                       [], ["address_id", "customer_id", "city_id", "valid_from_utc", "valid_to_utc"]))
    ent.append(_entity("product_categories", "product_categories.json",
                       [("product_id", "text"), ("category_id", "text"), ("category_name", "lower")] + versioned,
                       ["product_id", "valid_from_utc"], "version_key", None,
                       [("invalid_product_category", f"{_nn('product_id', 'category_id', 'valid_from_utc', 'valid_to_utc')} OR valid_to_utc < valid_from_utc"),
                        ("invalid_product_reference", _exists("silver_products", "product_id", "product_id"))],
                       [], ["product_id", "valid_from_utc", "valid_to_utc", "category_id", "category_name"]))
    ent.append(_entity("orders", "orders.json",
                       [("order_id", "text"), ("customer_id", "text"), ("ordered_at_utc", "ts"), ("sales_channel", "upper"),
                        ("shipping_revenue", "number"), ("status", "upper"), ("store_id", "text"), ("updated_at_utc", "ts")],
                       ["order_id"], "order_id", "updated_at_utc", [],
                       [("invalid_order", f"{_nn('order_id', 'customer_id', 'ordered_at_utc', 'updated_at_utc')} OR {_neg('shipping_revenue')}"),
                        ("invalid_customer_reference", _exists("silver_customers", "customer_id", "customer_id")),
                        ("invalid_sales_channel_reference", _exists("silver_sales_channels", "channel_id", "sales_channel")),
                        ("invalid_store_reference", f"store_id IS NOT NULL AND {_exists('silver_stores', 'store_id', 'store_id')}")],
                       ["order_id", "customer_id", "ordered_at_utc", "sales_channel", "shipping_revenue", "status", "store_id", "updated_at_utc"]))
    ent.append(_entity("order_items", "order_items.json",
                       [("order_item_id", "text"), ("order_id", "text"), ("product_id", "text"), ("quantity", "whole"),
                        ("unit_price", "number"), ("item_discount_amount", "number")],
                       ["order_item_id"], "order_item_id", None, [],
                       [("quantity_must_be_positive_integer", f"{_nn('order_item_id', 'quantity')} OR quantity <= 0"),
                        ("invalid_order_item_amount", f"{_neg('unit_price')} OR {_neg('item_discount_amount')}"),
                        ("invalid_order_reference", _exists("silver_orders", "order_id", "order_id")),
                        ("invalid_product_reference", _exists("silver_products", "product_id", "product_id"))],
                       ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "item_discount_amount"]))
    ent.append(_entity("order_promotions", "order_promotions.json",
                       [("order_id", "text"), ("promotion_id", "text"), ("discount_amount", "number")],
                       ["order_id", "promotion_id"], "bridge_key", None, [],
                       [("invalid_discount_amount", _neg("discount_amount")),
                        ("invalid_order_reference", _exists("silver_orders", "order_id", "order_id")),
                        ("invalid_promotion_reference", _exists("silver_promotions", "promotion_id", "promotion_id"))],
                       ["order_id", "promotion_id", "discount_amount"]))
    order_ref = ("invalid_order_reference", _exists("silver_orders", "order_id", "order_id"))
    opt_order_ref = ("invalid_order_reference", f"order_id IS NOT NULL AND {_exists('silver_orders', 'order_id', 'order_id')}")
    ent.append(_event("payment_events", "payment_events.json", ["PAYMENT_AUTHORIZED", "PAYMENT_CAPTURED", "PAYMENT_FAILED"],
                      [("payment_id", "text"), ("order_id", "text"), ("amount", "number")],
                      [("invalid_payment_event", f"{_nn('payment_id')} OR {_neg('amount')}"), order_ref],
                      ["payment_id", "order_id", "amount"]))
    ent.append(_event("refund_events", "refund_events.json", ["REFUND_ISSUED", "REFUND_COMPLETED"],
                      [("refund_id", "text"), ("order_id", "text"), ("amount", "number")],
                      [("invalid_refund_event", f"{_nn('refund_id')} OR {_neg('amount')}"), order_ref],
                      ["refund_id", "order_id", "amount"]))
    ent.append(_event("return_events", "return_events.json", ["RETURN_REQUESTED", "RETURN_RECEIVED", "RETURN_CLOSED"],
                      [("return_id", "text"), ("order_id", "text")],
                      [("missing_return_id", _nn("return_id")), order_ref],
                      ["return_id", "order_id"]))
    ent.append(_event("support_events", "support_events.json", ["SUPPORT_TICKET_CREATED", "SUPPORT_TICKET_CLOSED"],
                      [("ticket_id", "text"), ("customer_id", "text"), ("order_id", "text"), ("reason", "lower")],
                      [("missing_ticket_id", _nn("ticket_id")),
                       ("invalid_customer_reference", _exists("silver_customers", "customer_id", "customer_id")),
                       opt_order_ref],
                      ["ticket_id", "customer_id", "order_id", "reason"]))
    ent.append(_event("web_events", "web_events.json", ["PAGE_VIEW", "ADD_TO_CART", "PURCHASE"],
                      [("session_id", "text"), ("customer_id", "text"), ("order_id", "text"), ("campaign_id", "raw"), ("channel", "upper")],
                      [("missing_session_id", _nn("session_id")),
                       ("invalid_customer_reference", f"customer_id IS NOT NULL AND {_exists('silver_customers', 'customer_id', 'customer_id')}"),
                       opt_order_ref,
                       ("invalid_channel_reference", _exists("silver_sales_channels", "channel_id", "channel"))],
                      ["session_id", "customer_id", "order_id", "campaign_id", "channel"]))
    ent.append(_entity("inventory_snapshots", "inventory_snapshots.csv",
                       [("product_id", "text"), ("location_id", "text"), ("snapshot_date", "date"),
                        ("available_quantity", "number"), ("reserved_quantity", "number"), ("unit_cost", "number")],
                       ["product_id", "location_id", "snapshot_date"], "inventory_key", None, [],
                       [("invalid_inventory_snapshot", f"{_nn('snapshot_date')} OR {_neg('available_quantity')} OR {_neg('reserved_quantity')} OR {_neg('unit_cost')}"),
                        ("invalid_product_reference", _exists("silver_products", "product_id", "product_id")),
                        ("invalid_location_reference", f"coalesce(starts_with(location_id, 'STORE-'), false) AND {_exists('silver_stores', 'store_id', 'location_id')}")],
                       ["product_id", "location_id", "snapshot_date", "available_quantity", "reserved_quantity", "unit_cost"]))
    ent.append(_entity("campaign_spend", "campaign_spend.csv",
                       [("spend_date", "date"), ("campaign_id", "text"), ("channel", "upper"), ("spend_amount", "number")],
                       ["spend_date", "campaign_id", "channel"], "campaign_spend_key", None, [],
                       [("invalid_campaign_spend", f"{_nn('spend_date', 'campaign_id')} OR {_neg('spend_amount')}"),
                        ("invalid_channel_reference", _exists("silver_sales_channels", "channel_id", "channel"))],
                       ["spend_date", "campaign_id", "channel", "spend_amount"]))
    return ",\n".join(parts) + "," + ",".join(ent)


_SILVER_BODY = _build_layers()

ENTITIES = [
    "cities", "sales_channels", "products", "stores", "promotions", "customers", "customer_profiles",
    "customer_addresses", "product_categories", "orders", "order_items", "order_promotions", "payment_events",
    "refund_events", "return_events", "support_events", "web_events", "inventory_snapshots", "campaign_spend",
]


def _half_up_div(num: str, den: str) -> str:
    """num / den rounded half away from zero, on integers (den > 0)."""
    return f"(sign({num}) * ((abs({num}) * 2 + ({den})) // (2 * ({den}))))"


def _scaled(x: str, places: int = 4) -> str:
    """A decimal with at most ``places`` decimals as an exact integer."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,{places})) * {10 ** places}) AS HUGEINT)"


def _from_scaled(x: str, places: int, out: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,0)) * CAST({1 / 10 ** places:.{places}f} AS DECIMAL({places + 1},{places})) AS {out})"


def _rate(num: str, den: str, places: int = 4) -> str:
    """Exact count ratio rounded half-up; NULL when den is 0."""
    q = _half_up_div(f"CAST({num} AS HUGEINT) * {10 ** places}", f"CAST({den} AS HUGEINT)")
    return f"CASE WHEN {den} > 0 THEN {_from_scaled(q, places, f'DECIMAL(14,{places})')} END"


def _state(name: str, log: str, identity: str, carry: list[str]) -> str:
    cols = ", ".join(carry)
    return f"""
{name} AS (
  SELECT {identity}, {cols}, event_type AS current_status, occurred_at_utc AS status_occurred_at_utc,
         event_id AS status_event_id
  FROM (SELECT *, row_number() OVER (PARTITION BY {identity}
        ORDER BY occurred_at_utc DESC, ingested_at_utc DESC, event_id DESC) AS rn FROM silver_{log})
  WHERE rn = 1
)"""


_LEDGER = " UNION ALL ".join(
    f"SELECT '{e}' AS source_entity, CASE WHEN reject_reason LIKE 'duplicate_%' THEN dedup_key "
    f"ELSE coalesce(source_row_id, event_id) END AS source_record_id, reject_reason AS rejection_reason, "
    f"source_file, source_row_number, bronze_ingested_at_utc FROM {e}_c WHERE reject_reason IS NOT NULL"
    for e in ENTITIES
)

_NET4 = _scaled("f.net")
_DOWNSTREAM = f"""
{_state('payment_state', 'payment_events', 'payment_id', ['order_id', 'amount'])},
{_state('refund_state', 'refund_events', 'refund_id', ['order_id', 'amount'])},
{_state('return_state', 'return_events', 'return_id', ['order_id'])},
{_state('support_state', 'support_events', 'ticket_id', ['customer_id', 'order_id', 'reason'])},
inv_bounds AS (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM silver_inventory_snapshots),
inv_days AS (
  SELECT CAST(d AS DATE) AS snapshot_date
  FROM (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d
        FROM inv_bounds WHERE lo IS NOT NULL)
),
missing_inventory AS (
  SELECT p.product_id, p.location_id, d.snapshot_date
  FROM (SELECT DISTINCT product_id, location_id FROM silver_inventory_snapshots) p CROSS JOIN inv_days d
  WHERE NOT EXISTS (SELECT 1 FROM silver_inventory_snapshots s
                    WHERE s.product_id IS NOT DISTINCT FROM p.product_id
                      AND s.location_id IS NOT DISTINCT FROM p.location_id
                      AND s.snapshot_date = d.snapshot_date)
),
rejected_records AS ({_LEDGER}),
item_totals AS (
  SELECT order_id, sum(quantity * unit_price) AS gmv, sum(item_discount_amount) AS item_discount,
         count(DISTINCT order_item_id) AS item_count, sum(quantity) AS units
  FROM silver_order_items GROUP BY order_id
),
promo_totals AS (
  SELECT order_id, sum(discount_amount) AS promo_discount, count(DISTINCT promotion_id) AS promotion_count
  FROM silver_order_promotions GROUP BY order_id
),
pay_totals AS (
  SELECT order_id, sum(CASE WHEN current_status = 'PAYMENT_CAPTURED' THEN amount END) AS captured,
         bool_or(current_status = 'PAYMENT_CAPTURED') AS has_captured,
         arg_max(current_status, CASE current_status WHEN 'PAYMENT_CAPTURED' THEN 3 WHEN 'PAYMENT_AUTHORIZED' THEN 2
                                  WHEN 'PAYMENT_FAILED' THEN 1 ELSE 0 END) AS payment_status
  FROM payment_state GROUP BY order_id
),
refund_totals AS (
  SELECT order_id, sum(CASE WHEN current_status = 'REFUND_COMPLETED' THEN amount END) AS refunded,
         bool_or(current_status = 'REFUND_COMPLETED') AS has_completed
  FROM refund_state GROUP BY order_id
),
return_latest AS (
  SELECT order_id, current_status AS return_status FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_occurred_at_utc DESC, status_event_id DESC) AS rn
    FROM return_state) WHERE rn = 1
),
facts AS (
  SELECT o.order_id, o.customer_id, CAST(o.ordered_at_utc AS DATE) AS order_date, o.sales_channel, o.store_id,
    coalesce(i.gmv, 0) AS gmv,
    coalesce(i.item_discount, 0) + coalesce(p.promo_discount, 0) AS discount,
    o.shipping_revenue AS shipping,
    coalesce(pa.captured, 0) AS captured,
    coalesce(r.refunded, 0) AS refunded,
    coalesce(i.gmv, 0) - coalesce(i.item_discount, 0) - coalesce(p.promo_discount, 0) + o.shipping_revenue
      - coalesce(r.refunded, 0) AS net,
    coalesce(i.item_count, 0) AS item_count, coalesce(i.units, 0) AS units, o.status AS order_status,
    coalesce(pa.payment_status, 'NO_PAYMENT') AS payment_status,
    coalesce(rl.return_status, 'NO_RETURN') AS return_status,
    coalesce(p.promotion_count, 0) AS promotion_count,
    o.ordered_at_utc = min(o.ordered_at_utc) OVER (PARTITION BY o.customer_id) AS first_order_flag,
    coalesce(pa.has_captured, false) AS has_captured,
    coalesce(r.has_completed, false) AS has_completed,
    rl.order_id IS NOT NULL AS has_return
  FROM silver_orders o
  LEFT JOIN item_totals i ON i.order_id = o.order_id
  LEFT JOIN promo_totals p ON p.order_id = o.order_id
  LEFT JOIN pay_totals pa ON pa.order_id = o.order_id
  LEFT JOIN refund_totals r ON r.order_id = o.order_id
  LEFT JOIN return_latest rl ON rl.order_id = o.order_id
),
order_360 AS (
  SELECT order_id, customer_id, order_date, sales_channel, store_id,
    CAST(round(gmv, 2) AS DECIMAL(14,2)) AS gross_merchandise_value,
    CAST(round(discount, 2) AS DECIMAL(14,2)) AS discount_amount,
    CAST(round(shipping, 2) AS DECIMAL(14,2)) AS shipping_revenue,
    CAST(round(captured, 2) AS DECIMAL(14,2)) AS captured_payment_amount,
    CAST(round(refunded, 2) AS DECIMAL(14,2)) AS refunded_amount,
    CAST(round(net, 2) AS DECIMAL(14,2)) AS net_revenue,
    CAST(item_count AS INTEGER) AS item_count, CAST(units AS INTEGER) AS unit_quantity, order_status,
    payment_status, return_status, CAST(promotion_count AS INTEGER) AS promotion_count, first_order_flag,
    'adhoc' AS pipeline_run_id
  FROM facts
),
line_totals AS (
  SELECT order_id, sum(CAST(quantity * unit_price AS DECIMAL(18,4))) AS order_value, count(*) AS lines
  FROM silver_order_items GROUP BY order_id
),
alloc_base AS (
  SELECT it.order_item_id, it.order_id, it.product_id, f.order_date AS metric_date, it.quantity,
    CAST(it.quantity * it.unit_price AS DECIMAL(18,4)) AS line_value, t.order_value, t.lines, {_NET4} AS net4
  FROM silver_order_items it JOIN facts f ON f.order_id = it.order_id JOIN line_totals t ON t.order_id = it.order_id
),
order_line_allocation AS (
  SELECT order_item_id, order_id, product_id, metric_date, quantity, line_value,
    CASE WHEN order_value > 0 THEN CAST(line_value AS DOUBLE) / CAST(order_value AS DOUBLE) ELSE 1.0 / lines END AS share,
    CASE WHEN order_value > 0
      THEN {_from_scaled(_half_up_div(f"{_scaled('line_value')} * net4 * 100", _scaled('order_value')), 6, 'DECIMAL(18,6)')}
      ELSE {_from_scaled(_half_up_div("net4 * 100", "CAST(lines AS HUGEINT)"), 6, 'DECIMAL(18,6)')} END AS allocated_net
  FROM alloc_base
),
cd_orders AS (
  SELECT customer_id, order_date AS metric_date, sales_channel, count(*) AS n, sum(units) AS units,
         sum(gmv) AS gross, sum(net) AS net
  FROM facts GROUP BY customer_id, order_date, sales_channel
),
cd_rows AS (
  SELECT customer_id, metric_date, sales_channel, n, units, gross, net,
         NULL::DECIMAL(18,4) AS amount, NULL AS return_id, NULL AS ticket_id FROM cd_orders
  UNION ALL
  SELECT f.customer_id, CAST(r.status_occurred_at_utc AS DATE), NULL, NULL, NULL, NULL, NULL, r.amount, NULL, NULL
  FROM refund_state r JOIN facts f ON f.order_id = r.order_id WHERE r.current_status = 'REFUND_COMPLETED'
  UNION ALL
  SELECT f.customer_id, CAST(r.status_occurred_at_utc AS DATE), NULL, NULL, NULL, NULL, NULL, NULL, r.return_id, NULL
  FROM return_state r JOIN facts f ON f.order_id = r.order_id
  UNION ALL
  SELECT customer_id, CAST(occurred_at_utc AS DATE), NULL, NULL, NULL, NULL, NULL, NULL, NULL, ticket_id
  FROM silver_support_events WHERE event_type = 'SUPPORT_TICKET_CREATED'
),
cd_channel AS (
  SELECT customer_id, metric_date, sales_channel AS active_channel FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, metric_date ORDER BY n DESC, sales_channel ASC) AS rn
    FROM cd_orders) WHERE rn = 1
),
first_dates AS (SELECT customer_id, min(order_date) AS first_date FROM facts GROUP BY customer_id),
customer_daily AS (
  SELECT d.customer_id, d.metric_date,
    CAST(coalesce(sum(n), 0) AS INTEGER) AS order_count,
    CAST(coalesce(sum(units), 0) AS INTEGER) AS unit_quantity,
    CAST(round(coalesce(sum(gross), 0), 2) AS DECIMAL(14,2)) AS gross_revenue,
    CAST(round(coalesce(sum(net), 0), 2) AS DECIMAL(14,2)) AS net_revenue,
    CAST(round(coalesce(sum(amount), 0), 2) AS DECIMAL(14,2)) AS refund_amount,
    CAST(count(DISTINCT return_id) AS INTEGER) AS return_count,
    CAST(count(DISTINCT ticket_id) AS INTEGER) AS support_contacts,
    any_value(c.active_channel) AS active_channel,
    coalesce(d.metric_date = any_value(fd.first_date), false) AS new_customer_flag,
    coalesce(d.metric_date > any_value(fd.first_date), false) AS repeat_customer_flag,
    'adhoc' AS pipeline_run_id
  FROM cd_rows d
  LEFT JOIN cd_channel c ON c.customer_id = d.customer_id AND c.metric_date = d.metric_date
  LEFT JOIN first_dates fd ON fd.customer_id = d.customer_id
  WHERE d.customer_id IS NOT NULL
  GROUP BY d.customer_id, d.metric_date
),
order_ratio AS (
  SELECT order_id,
    CASE WHEN gmv - discount + shipping > 0 THEN
      least(greatest({_half_up_div(f"{_scaled('refunded')} * CAST('1000000000000000000' AS HUGEINT)", _scaled('gmv - discount + shipping'))}, 0),
            CAST('1000000000000000000' AS HUGEINT))
    ELSE 0 END AS r18
  FROM facts
),
pd_rows AS (
  SELECT product_id, metric_date, order_id, quantity AS units, line_value AS gross, allocated_net AS net,
         NULL::HUGEINT AS refunded18, NULL AS promotion_id, NULL::DECIMAL(18,4) AS available,
         NULL::DECIMAL(18,4) AS reserved, NULL::INTEGER AS snapshots
  FROM order_line_allocation
  UNION ALL
  SELECT a.product_id, a.metric_date, NULL, NULL, NULL, NULL, CAST(a.quantity AS HUGEINT) * r.r18, NULL, NULL, NULL, NULL
  FROM order_line_allocation a JOIN order_ratio r ON r.order_id = a.order_id
  UNION ALL
  SELECT DISTINCT a.product_id, a.metric_date, NULL, NULL, NULL, NULL, NULL, p.promotion_id, NULL, NULL, NULL
  FROM order_line_allocation a JOIN silver_order_promotions p ON p.order_id = a.order_id
  UNION ALL
  SELECT product_id, snapshot_date, NULL, NULL, NULL, NULL, NULL, NULL, available_quantity, reserved_quantity, 1
  FROM silver_inventory_snapshots
),
pd_days AS (
  SELECT product_id, metric_date, coalesce(sum(units), 0) AS units_sold, count(DISTINCT order_id) AS order_count,
    coalesce(sum(gross), 0) AS gross, coalesce(sum(net), 0) AS net, (coalesce(sum(refunded18), 0) + 500000000) // 1000000000 * 1000000000 AS refunded18,
    sum(available) AS available, sum(reserved) AS reserved, count(DISTINCT promotion_id) AS promotion_count,
    sum(snapshots) AS snapshots
  FROM pd_rows GROUP BY product_id, metric_date
),
pd_category AS (
  SELECT product_id, metric_date, category_name FROM (
    SELECT d.product_id, d.metric_date, v.category_name,
           row_number() OVER (PARTITION BY d.product_id, d.metric_date ORDER BY v.valid_from_utc DESC) AS rn
    FROM pd_days d JOIN silver_product_categories v
      ON v.product_id = d.product_id AND v.valid_from_utc <= CAST(d.metric_date AS TIMESTAMP)
     AND CAST(d.metric_date AS TIMESTAMP) <= v.valid_to_utc) WHERE rn = 1
),
product_daily AS (
  SELECT d.product_id, d.metric_date, c.category_name AS active_category,
    CAST(units_sold AS INTEGER) AS units_sold, CAST(order_count AS INTEGER) AS order_count,
    CAST(round(gross, 2) AS DECIMAL(14,2)) AS gross_revenue, CAST(round(net, 2) AS DECIMAL(14,2)) AS net_revenue,
    CAST(CASE WHEN (refunded18 % (CAST('1000000000000000000' AS HUGEINT))) * 2 > CAST('1000000000000000000' AS HUGEINT) THEN refunded18 // (CAST('1000000000000000000' AS HUGEINT)) + 1
              WHEN (refunded18 % (CAST('1000000000000000000' AS HUGEINT))) * 2 < CAST('1000000000000000000' AS HUGEINT) THEN refunded18 // (CAST('1000000000000000000' AS HUGEINT))
              ELSE refunded18 // (CAST('1000000000000000000' AS HUGEINT)) + (refunded18 // (CAST('1000000000000000000' AS HUGEINT))) % 2 END AS INTEGER) AS refunded_units,
    CAST(available AS INTEGER) AS available_inventory, CAST(reserved AS INTEGER) AS reserved_inventory,
    CASE WHEN snapshots > 0 THEN available = 0 END AS stockout_flag,
    CAST(promotion_count AS INTEGER) AS promotion_count, 'adhoc' AS pipeline_run_id
  FROM pd_days d LEFT JOIN pd_category c ON c.product_id = d.product_id AND c.metric_date = d.metric_date
),
cc_rows AS (
  SELECT spend_date AS metric_date, channel AS sales_channel, campaign_id, spend_amount AS spend,
         NULL AS session_id, NULL AS order_id, NULL AS buyer_id, NULL::DECIMAL(18,4) AS gross,
         NULL::DECIMAL(20,4) AS net, NULL::DECIMAL(18,4) AS refunded
  FROM silver_campaign_spend
  UNION ALL
  SELECT CAST(occurred_at_utc AS DATE), channel, campaign_id, NULL, session_id, NULL, NULL, NULL, NULL, NULL
  FROM silver_web_events WHERE campaign_id IS NOT NULL
  UNION ALL
  SELECT a.metric_date, a.sales_channel, a.campaign_id, NULL, NULL, a.order_id, f.customer_id, f.gmv, f.net, f.refunded
  FROM (SELECT DISTINCT CAST(occurred_at_utc AS DATE) AS metric_date, channel AS sales_channel, campaign_id, order_id
        FROM silver_web_events
        WHERE campaign_id IS NOT NULL AND event_type = 'PURCHASE' AND order_id IS NOT NULL) a
  JOIN facts f ON f.order_id = a.order_id
),
cc_cells AS (
  SELECT metric_date, sales_channel, campaign_id, coalesce(sum(spend), 0) AS spend,
    count(DISTINCT session_id) AS sessions, count(DISTINCT order_id) AS orders, count(DISTINCT buyer_id) AS customers,
    coalesce(sum(gross), 0) AS gross, coalesce(sum(net), 0) AS net, coalesce(sum(refunded), 0) AS refunded
  FROM cc_rows GROUP BY metric_date, sales_channel, campaign_id
),
channel_campaign_daily AS (
  SELECT metric_date, sales_channel, campaign_id, CAST(round(spend, 2) AS DECIMAL(14,2)) AS campaign_spend,
    CAST(orders AS INTEGER) AS attributed_orders, CAST(customers AS INTEGER) AS attributed_customers,
    CAST(round(gross, 2) AS DECIMAL(14,2)) AS gross_revenue, CAST(round(net, 2) AS DECIMAL(14,2)) AS net_revenue,
    CAST(round(refunded, 2) AS DECIMAL(14,2)) AS refunds,
    CASE WHEN spend > 0 THEN {_from_scaled(_half_up_div(f"{_scaled('net')} * 10000", _scaled('spend')), 4, 'DECIMAL(14,4)')} END AS roas,
    {_rate('orders', 'sessions')} AS conversion_rate, 'adhoc' AS pipeline_run_id
  FROM cc_cells
),
freshness AS (
  SELECT max(t) AS data_freshness_utc FROM (
    SELECT updated_at_utc AS t FROM silver_orders
    UNION ALL SELECT ingested_at_utc FROM silver_payment_events
    UNION ALL SELECT ingested_at_utc FROM silver_refund_events
    UNION ALL SELECT ingested_at_utc FROM silver_return_events
    UNION ALL SELECT ingested_at_utc FROM silver_support_events
    UNION ALL SELECT ingested_at_utc FROM silver_web_events)
),
k_orders AS (
  SELECT order_date AS metric_date, count(*) AS total_orders, sum(gmv) AS gross, sum(net) AS net,
    count(*) FILTER (WHERE has_completed) AS refunded_orders, count(*) FILTER (WHERE has_captured) AS captured_orders,
    count(*) FILTER (WHERE has_return) AS returned_orders
  FROM facts GROUP BY order_date
),
k_people AS (
  SELECT metric_date, count(*) AS active, count(*) FILTER (WHERE repeat_customer_flag) AS repeaters,
         count(*) FILTER (WHERE support_contacts > 0) AS contacted
  FROM customer_daily GROUP BY metric_date
),
k_stock AS (
  SELECT metric_date, count(*) AS snapshotted, count(*) FILTER (WHERE stockout_flag) AS stockouts
  FROM product_daily WHERE stockout_flag IS NOT NULL GROUP BY metric_date
),
executive_kpis_daily AS (
  SELECT o.metric_date, CAST(total_orders AS INTEGER) AS total_orders,
    CAST(round(gross, 2) AS DECIMAL(14,2)) AS gross_revenue, CAST(round(net, 2) AS DECIMAL(14,2)) AS net_revenue,
    {_from_scaled(_half_up_div(f"{_scaled('net')} * 100", "CAST(total_orders AS HUGEINT) * 10000"), 2, 'DECIMAL(14,2)')} AS average_order_value,
    coalesce({_rate('refunded_orders', 'captured_orders')}, 0) AS refund_rate,
    coalesce({_rate('returned_orders', 'total_orders')}, 0) AS return_rate,
    coalesce({_rate('coalesce(repeaters, 0)', 'coalesce(active, 0)')}, 0) AS repeat_customer_rate,
    coalesce({_rate('coalesce(stockouts, 0)', 'coalesce(snapshotted, 0)')}, 0) AS stockout_rate,
    CAST(coalesce(active, 0) AS INTEGER) AS active_customers,
    coalesce({_rate('coalesce(contacted, 0)', 'coalesce(active, 0)')}, 0) AS support_contact_rate,
    (SELECT data_freshness_utc FROM freshness) AS data_freshness_utc, 'adhoc' AS pipeline_run_id
  FROM k_orders o LEFT JOIN k_people p ON p.metric_date = o.metric_date LEFT JOIN k_stock s ON s.metric_date = o.metric_date
)"""

LAYERS_SQL = "WITH " + _SILVER_BODY + "," + _DOWNSTREAM


def _current(table: str, cols: str, by: str) -> str:
    return (
        f"SELECT {cols}, valid_from_utc = max(valid_from_utc) OVER (PARTITION BY {by}) AS is_current, "
        f"source_file, source_row_number FROM silver_{table}"
    )


# Final SELECT of each query over the chain, by query name.
FINAL_SELECTS = {
    **{f"silver_{e}": f"SELECT * FROM silver_{e}" for e in ENTITIES
       if e not in ("customer_profiles", "customer_addresses", "product_categories")},
    "silver_customer_profiles": _current(
        "customer_profiles", "customer_id, valid_from_utc, valid_to_utc, city_id, customer_segment", "customer_id"
    ),
    "silver_customer_addresses": _current(
        "customer_addresses", "address_id, customer_id, city_id, valid_from_utc, valid_to_utc", "customer_id"
    ),
    "silver_product_categories": _current(
        "product_categories", "product_id, valid_from_utc, valid_to_utc, category_id, category_name", "product_id"
    ),
    "payment_state": "SELECT * FROM payment_state",
    "refund_state": "SELECT * FROM refund_state",
    "return_state": "SELECT * FROM return_state",
    "support_state": "SELECT * FROM support_state",
    "missing_inventory": "SELECT * FROM missing_inventory",
    "reject_summary": "SELECT source_entity, rejection_reason, count(*) AS rejected_count FROM rejected_records "
    "GROUP BY 1, 2 ORDER BY source_entity, rejected_count DESC, rejection_reason",
    "cancelled_with_capture": "SELECT order_id, status, ordered_at_utc, updated_at_utc, true AS has_captured_payment, "
    "true AS cancelled_with_captured_payment FROM silver_orders o WHERE status = 'CANCELLED' AND EXISTS "
    "(SELECT 1 FROM silver_payment_events p WHERE p.order_id = o.order_id AND p.event_type = 'PAYMENT_CAPTURED')",
    "order_360": "SELECT * FROM order_360",
    "order_line_allocation": "SELECT * FROM order_line_allocation",
    "customer_daily": "SELECT * FROM customer_daily",
    "product_daily": "SELECT * FROM product_daily",
    "channel_campaign_daily": "SELECT * FROM channel_campaign_daily",
    "executive_kpis_daily": "SELECT * FROM executive_kpis_daily",
    "data_freshness": "SELECT * FROM freshness",
    "revenue_by_channel": "SELECT sales_channel, CAST(sum(net_revenue) AS DECIMAL(20,2)) AS net_revenue FROM order_360 "
    "GROUP BY 1 ORDER BY net_revenue DESC, sales_channel NULLS FIRST",
    "orders_per_day": "SELECT order_date, count(*) AS total_orders FROM order_360 GROUP BY 1 ORDER BY 1",
    "captured_by_day": "SELECT order_date, CAST(sum(captured_payment_amount) AS DECIMAL(20,2)) AS captured_payment_amount "
    "FROM order_360 GROUP BY 1 ORDER BY 1",
    "refunds_by_day": "SELECT order_date, CAST(sum(refunded_amount) AS DECIMAL(20,2)) AS refunded_amount "
    "FROM order_360 GROUP BY 1 ORDER BY 1",
    "fully_refunded_orders": "SELECT order_id, refunded_amount, net_revenue FROM order_360 "
    "WHERE refunded_amount > 0 AND net_revenue <= 0 ORDER BY order_id",
    "active_customers": "SELECT metric_date, count(DISTINCT customer_id) AS active_customers FROM customer_daily "
    "WHERE order_count > 0 GROUP BY 1 ORDER BY 1",
    "repeat_customers_by_channel": "SELECT active_channel, count(DISTINCT customer_id) AS repeat_customers "
    "FROM customer_daily WHERE repeat_customer_flag GROUP BY 1 ORDER BY repeat_customers DESC, active_channel NULLS FIRST",
    "revenue_by_customer": "SELECT customer_id, CAST(sum(net_revenue) AS DECIMAL(20,2)) AS net_revenue FROM customer_daily "
    "GROUP BY 1 ORDER BY net_revenue DESC, customer_id",
    "support_by_customer": "SELECT customer_id, CAST(sum(support_contacts) AS BIGINT) AS support_contacts FROM customer_daily "
    "WHERE support_contacts > 0 GROUP BY 1 ORDER BY support_contacts DESC, customer_id",
    "stockouts": "SELECT product_id, metric_date FROM product_daily WHERE stockout_flag ORDER BY metric_date, product_id",
    "revenue_by_category": "SELECT active_category, CAST(sum(net_revenue) AS DECIMAL(20,2)) AS net_revenue FROM product_daily "
    "GROUP BY 1 ORDER BY net_revenue DESC, active_category NULLS FIRST",
    "refund_by_category": "SELECT active_category, CAST(sum(gross_revenue - net_revenue) AS DECIMAL(20,2)) AS refund_amount "
    "FROM product_daily GROUP BY 1 ORDER BY refund_amount DESC, active_category NULLS FIRST",
    "top_products": "SELECT product_id, CAST(sum(units_sold) AS BIGINT) AS units_sold FROM product_daily "
    "GROUP BY 1 ORDER BY units_sold DESC, product_id",
    "observed_stockout_rate": f"SELECT metric_date, {_rate('count(*) FILTER (WHERE stockout_flag)', 'count(*)')} AS stockout_rate "
    "FROM product_daily WHERE stockout_flag IS NOT NULL GROUP BY 1 ORDER BY 1",
    "stockout_detail": "SELECT product_id, metric_date, active_category, available_inventory FROM product_daily "
    "WHERE stockout_flag ORDER BY metric_date, product_id LIMIT 50",
    "orders_by_channel_campaign": "SELECT sales_channel, campaign_id, CAST(sum(attributed_orders) AS BIGINT) AS orders "
    "FROM channel_campaign_daily GROUP BY 1, 2 ORDER BY orders DESC, sales_channel, campaign_id",
    "spend_by_campaign": "SELECT campaign_id, CAST(sum(campaign_spend) AS DECIMAL(20,2)) AS campaign_spend "
    "FROM channel_campaign_daily GROUP BY 1 ORDER BY 1",
    "busiest_days": "SELECT metric_date, total_orders FROM executive_kpis_daily ORDER BY total_orders DESC, metric_date",
    "last_refresh": "SELECT max(data_freshness_utc) AS last_refresh_utc FROM executive_kpis_daily",
    "allocation_residuals": "SELECT o.order_id, o.net_revenue, CAST(coalesce(a.s, 0) AS DECIMAL(18,6)) AS allocated_net_revenue, "
    "CAST(o.net_revenue - coalesce(a.s, 0) AS DECIMAL(18,6)) AS residual FROM order_360 o LEFT JOIN "
    "(SELECT order_id, sum(allocated_net) AS s FROM order_line_allocation GROUP BY 1) a ON a.order_id = o.order_id "
    "WHERE abs(o.net_revenue - coalesce(a.s, 0)) > 0.0001 ORDER BY abs(o.net_revenue - coalesce(a.s, 0)) DESC, o.order_id",
}

FINAL_SELECTS["revenue_by_segment"] = (
    "SELECT o.order_date, s.customer_segment, count(*) AS orders, CAST(sum(o.net_revenue) AS DECIMAL(20,2)) AS net_revenue "
    "FROM order_360 o JOIN silver_orders so ON so.order_id = o.order_id LEFT JOIN LATERAL ("
    "SELECT customer_segment FROM silver_customer_profiles p WHERE p.customer_id = so.customer_id "
    "AND p.valid_from_utc <= so.ordered_at_utc AND so.ordered_at_utc <= p.valid_to_utc "
    "ORDER BY p.valid_from_utc DESC LIMIT 1) s ON true "
    "GROUP BY 1, 2 ORDER BY o.order_date, s.customer_segment NULLS FIRST"
)

_LOGS = ["payment_events", "refund_events", "return_events", "support_events", "web_events"]
FINAL_SELECTS["late_arrivals_by_day"] = (
    " UNION ALL ".join(
        f"SELECT 'silver_{log}' AS log, CAST(occurred_at_utc AS DATE) AS occurred_date, count(*) AS events, "
        "count(*) FILTER (WHERE is_late_arriving) AS late_events, "
        "count(*) FILTER (WHERE arrival_delay_seconds < 0) AS early_events, "
        "max(arrival_delay_seconds) AS max_delay_seconds, "
        f"count(*) FILTER (WHERE arrival_delay_seconds > 86400) AS over_one_day FROM silver_{log} GROUP BY 1, 2"
        for log in _LOGS
    )
    + " ORDER BY log, occurred_date"
)
FINAL_SELECTS["repeat_rate"] = (
    "SELECT metric_date, CAST(count(*) FILTER (WHERE repeat_customer_flag) AS DOUBLE) / count(*) "
    "AS repeat_customer_rate FROM customer_daily GROUP BY 1 ORDER BY 1"
)
FINAL_SELECTS["refund_rate_by_channel"] = (
    "SELECT sales_channel, CAST(count(*) FILTER (WHERE refunded_amount > 0) AS DOUBLE) / count(*) AS refund_rate "
    "FROM order_360 GROUP BY 1 ORDER BY refund_rate DESC, sales_channel NULLS FIRST"
)
FINAL_SELECTS["order_value_by_channel"] = (
    "SELECT sales_channel, CAST(sum(net_revenue) AS DOUBLE) / count(*) AS average_order_value "
    "FROM order_360 GROUP BY 1 ORDER BY average_order_value DESC, sales_channel NULLS FIRST"
)
FINAL_SELECTS["channel_scorecard"] = (
    "SELECT sales_channel, CAST(sum(net_revenue) AS DECIMAL(20,2)) AS net_revenue, "
    "CAST(count(*) FILTER (WHERE refunded_amount > 0) AS DOUBLE) / count(*) AS refund_rate "
    "FROM order_360 GROUP BY 1 ORDER BY net_revenue DESC, sales_channel NULLS FIRST"
)
FINAL_SELECTS["campaign_roas"] = (
    "SELECT campaign_id, CAST(sum(net_revenue) AS DOUBLE) / CAST(sum(campaign_spend) AS DOUBLE) AS roas "
    "FROM channel_campaign_daily GROUP BY 1 HAVING sum(campaign_spend) > 0 ORDER BY roas DESC, campaign_id"
)
FINAL_SELECTS["campaign_scorecard"] = (
    "SELECT campaign_id, spend, net_revenue, "
    "CASE WHEN spend > 0 THEN CAST(net_revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas FROM ("
    "SELECT campaign_id, CAST(sum(campaign_spend) AS DECIMAL(20,2)) AS spend, "
    "CAST(sum(net_revenue) AS DECIMAL(20,2)) AS net_revenue FROM channel_campaign_daily GROUP BY 1) "
    "ORDER BY roas DESC NULLS LAST, campaign_id"
)
FINAL_SELECTS["inventory_completeness"] = (
    "SELECT observed_snapshots, missing_snapshots, observed_snapshots + missing_snapshots AS expected_snapshots, "
    "CASE WHEN observed_snapshots + missing_snapshots > 0 THEN "
    + _from_scaled(
        _half_up_div("CAST(observed_snapshots AS HUGEINT) * 10000", "CAST(observed_snapshots + missing_snapshots AS HUGEINT)"),
        2,
        "DECIMAL(5,2)",
    )
    + " END AS completeness_pct, 'INFO' AS status FROM ("
    "SELECT (SELECT count(*) FROM silver_inventory_snapshots) AS observed_snapshots, "
    "(SELECT count(*) FROM missing_inventory) AS missing_snapshots)"
)


def _conservation() -> str:
    from tillroll.sources.landing import SOURCES

    rows = " UNION ALL ".join(
        f"SELECT '{s.entity}' AS source_entity, (SELECT count(*) FROM bronze WHERE source_name = '{s.name}') AS bronze_rows, "
        f"(SELECT count(*) FROM silver_{s.entity}) AS accepted_rows, "
        f"(SELECT count(*) FROM rejected_records WHERE source_entity = '{s.entity}') AS rejected_rows"
        for s in SOURCES
    )
    return (
        "SELECT source_entity, bronze_rows, accepted_rows, rejected_rows, "
        "CASE WHEN bronze_rows = accepted_rows + rejected_rows THEN 'PASS' ELSE 'FAIL' END AS status "
        f"FROM ({rows}) ORDER BY source_entity"
    )


FINAL_SELECTS["row_conservation"] = _conservation()

_TOTALS = [
    ("silver_orders", "count(*)", "silver_orders"),
    ("gold_order_360", "count(*)", "order_360"),
    ("order_360_total_gmv", "sum(gross_merchandise_value)", "order_360"),
    ("product_daily_total_gross", "sum(gross_revenue)", "product_daily"),
    ("order_360_total_net_revenue", "sum(net_revenue)", "order_360"),
    ("product_daily_total_net_revenue", "sum(net_revenue)", "product_daily"),
    ("executive_total_net_revenue", "sum(net_revenue)", "executive_kpis_daily"),
    ("completed_refund_amount", "sum(amount) FILTER (WHERE current_status = 'REFUND_COMPLETED')", "refund_state"),
    ("order_360_refunded_amount", "sum(refunded_amount)", "order_360"),
]
FINAL_SELECTS["gold_reconciliation"] = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, CAST(round(coalesce(CAST({expr} AS DECIMAL(38,4)), 0), 2) AS DECIMAL(20,2)) AS value "
    f"FROM {table}"
    for metric, expr, table in _TOTALS
)
FINAL_SELECTS["product_revenue_reconciliation"] = (
    "SELECT p, o, CAST(p - o AS DECIMAL(20,2)) AS difference, 'INFO' AS status FROM ("
    "SELECT CAST(coalesce((SELECT sum(net_revenue) FROM product_daily), 0) AS DECIMAL(20,2)) AS p, "
    "CAST(coalesce((SELECT sum(net_revenue) FROM order_360 o WHERE EXISTS "
    "(SELECT 1 FROM silver_order_items i WHERE i.order_id = o.order_id)), 0) AS DECIMAL(20,2)) AS o)"
)

DUCKDB_SQL = {name: f"{LAYERS_SQL}\n{select}" for name, select in FINAL_SELECTS.items()}
