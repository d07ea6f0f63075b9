"""Quality gates, reconciliations and reports over Bronze, Silver and Gold.

A gate is a small DataFrame of named checks (one row each, with PASS or FAIL);
the caller stops the run when any row is FAIL. Every check is an aggregate
over a written table, and the checks of one gate are unioned into one plan so
Spark runs their scans together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.plans import gold as G
from tillroll.plans import silver as S

SilverLookup = Callable[[str], DataFrame]


class GateFailed(RuntimeError):
    """A quality gate reported at least one FAIL; nothing was published."""

    def __init__(self, gate: str, failures: list):
        super().__init__(f"{gate} failed: {failures}")
        self.gate = gate
        self.failures = failures


def raise_on_fail(report: DataFrame, gate: str) -> DataFrame:
    """Raise GateFailed when any check of ``report`` is FAIL; return the report otherwise.

    Gate reports are a fixed, small number of rows, so reading the failures on
    the driver is bounded.
    """
    failures = [r.asDict() for r in report.filter(F.col("status") == "FAIL").collect()]
    if failures:
        raise GateFailed(gate, failures)
    return report


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _check(name: str, actual: DataFrame, expected: Column | int = 0) -> DataFrame:
    """One check row from a one-row DataFrame with column ``actual``."""
    exp = expected if isinstance(expected, Column) else F.lit(expected)
    return actual.select(
        F.lit(name).alias("check_name"),
        F.col("actual").cast("bigint").alias("actual"),
        exp.cast("bigint").alias("expected"),
    )


def _status(report: DataFrame) -> DataFrame:
    return report.withColumn("status", F.when(F.col("actual") == F.col("expected"), "PASS").otherwise("FAIL"))


def surplus_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row, ``actual`` = rows minus distinct key values (NULL parts are values)."""
    return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("actual"))


def _rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("actual"))


def _orphans(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    parents = parent.select(F.col(key).alias(column))
    return _rows(child.select(column).join(parents, column, "left_anti"))


# -- Silver ---------------------------------------------------------------
def silver_quality_gate(silver: SilverLookup, bronze: DataFrame, rejected: DataFrame) -> DataFrame:
    """Twelve named checks on the built Silver tables."""
    orders = silver("silver_orders")
    items = silver("silver_order_items")
    sources = [silver(f"silver_{e}") for e in S.BUILD_ORDER]
    accepted_rows = _union([_rows(s) for s in sources]).agg(F.sum("actual").alias("n"))
    lineage_nulls = _union(
        [_rows(s.filter(F.col("source_file").isNull() | F.col("source_row_number").isNull())) for s in sources]
    ).agg(F.sum("actual").alias("actual"))
    conservation = accepted_rows.crossJoin(_rows(rejected).select(F.col("actual").alias("r"))).crossJoin(
        _rows(bronze).select(F.col("actual").alias("b"))
    )
    checks = [_check("Duplicate order_id", surplus_rows(orders, ["order_id"]))]
    for log in S.EVENT_LOGS:
        checks.append(_check(f"Duplicate event_id - {log}", surplus_rows(silver(f"silver_{log}"), ["event_id"])))
    checks += [
        _check("Invalid order item quantity", _rows(items.filter(F.col("quantity") <= 0))),
        _check("Invalid product FK", _orphans(items, "product_id", silver("silver_products"), "product_id")),
        _check("Invalid customer FK", _orphans(orders, "customer_id", silver("silver_customers"), "customer_id")),
        _check("Invalid order FK - order_items", _orphans(items, "order_id", orders, "order_id")),
        _check("Null Bronze lineage", lineage_nulls),
        _check(
            "Bronze to Silver reconciliation",
            conservation.select((F.col("n") + F.col("r")).alias("actual"), "b"),
            F.col("b"),
        ),
    ]
    return _status(_union(checks))


def silver_reconciliation(silver: SilverLookup, bronze: DataFrame, rejected: DataFrame) -> DataFrame:
    """Layer totals and late-event counts: (metric, value)."""
    accepted = _union([_rows(silver(f"silver_{e}")) for e in S.BUILD_ORDER]).agg(F.sum("actual").alias("actual"))
    parts = [
        _rows(bronze).select(F.lit("bronze_total_rows").alias("metric"), F.col("actual").alias("value")),
        accepted.select(F.lit("silver_accepted_rows").alias("metric"), F.col("actual").alias("value")),
        _rows(rejected).select(F.lit("silver_rejected_rows").alias("metric"), F.col("actual").alias("value")),
    ]
    for log in S.EVENT_LOGS:
        late = _rows(silver(f"silver_{log}").filter(F.col("is_late_arriving")))
        parts.append(late.select(F.lit(f"late_{log}").alias("metric"), F.col("actual").alias("value")))
    return _union(parts).select("metric", F.col("value").cast("bigint"))


def row_conservation(silver: SilverLookup, bronze: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per source entity: Bronze rows = accepted rows + rejected rows."""
    from tillroll.sources.bronze import PARTITION_COLUMN
    from tillroll.sources.landing import SOURCES

    names = {s.name: s.entity for s in SOURCES}
    entity_of = F.create_map(*[x for name, entity in names.items() for x in (F.lit(name), F.lit(entity))])
    bronze_rows = (
        bronze.filter(F.col(PARTITION_COLUMN).isin(list(names)))
        .groupBy(entity_of[F.col(PARTITION_COLUMN)].alias("source_entity"))
        .agg(F.count(F.lit(1)).alias("bronze_rows"))
    )
    accepted = _union(
        [_rows(silver(f"silver_{e}")).select(F.lit(e).alias("source_entity"), F.col("actual")) for e in S.BUILD_ORDER]
    ).withColumnRenamed("actual", "accepted_rows")
    rejects = rejected.groupBy("source_entity").agg(F.count(F.lit(1)).alias("rejected_rows"))
    df = accepted.join(bronze_rows, "source_entity", "left").join(rejects, "source_entity", "left")
    df = df.select(
        "source_entity",
        F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.col("accepted_rows").cast("bigint").alias("accepted_rows"),
        F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("bigint").alias("rejected_rows"),
    )
    ok = F.col("bronze_rows") == F.col("accepted_rows") + F.col("rejected_rows")
    return df.withColumn("status", F.when(ok, "PASS").otherwise("FAIL")).orderBy("source_entity")


def inventory_completeness(snapshots: DataFrame, missing: DataFrame) -> DataFrame:
    """Share of expected daily snapshots received (informational)."""
    obs = _rows(snapshots).select(F.col("actual").alias("observed_snapshots"))
    miss = _rows(missing).select(F.col("actual").alias("missing_snapshots"))
    df = obs.crossJoin(miss).withColumn(
        "expected_snapshots", F.col("observed_snapshots") + F.col("missing_snapshots")
    )
    pct = F.when(
        F.col("expected_snapshots") > 0,
        F.round(
            F.col("observed_snapshots").cast("decimal(20,0)") * 100 / F.col("expected_snapshots").cast("decimal(20,0)"),
            2,
        ),
    ).cast("decimal(5,2)")
    return df.select(
        F.col("observed_snapshots").cast("bigint"),
        F.col("missing_snapshots").cast("bigint"),
        F.col("expected_snapshots").cast("bigint"),
        pct.alias("completeness_pct"),
        F.lit("INFO").alias("status"),
    )


def reject_summary(rejected: DataFrame) -> DataFrame:
    return (
        rejected.groupBy("source_entity", "rejection_reason")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
        .orderBy("source_entity", F.desc("rejected_count"), "rejection_reason")
    )


def reject_sample(rejected: DataFrame, rows: int = 20) -> DataFrame:
    """The first ``rows`` rejects by time (newest first), then file, row number, ingestion."""
    return (
        rejected.orderBy(
            F.desc("rejected_at_utc"), "source_file", "source_row_number", "bronze_ingested_at_utc"
        )
        .limit(rows)
        .select(
            "source_entity",
            "source_record_id",
            "rejection_reason",
            "source_file",
            "source_row_number",
            "bronze_ingested_at_utc",
        )
    )


def late_arrivals_by_day(silver: SilverLookup) -> DataFrame:
    """Per event log and occurred date: volume, lateness and the worst delay."""
    parts = [
        silver(f"silver_{log}").select(
            F.lit(f"silver_{log}").alias("log"),
            F.to_date("occurred_at_utc").alias("occurred_date"),
            "is_late_arriving",
            "arrival_delay_seconds",
        )
        for log in S.EVENT_LOGS
    ]
    return (
        _union(parts)
        .groupBy("log", "occurred_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if("is_late_arriving").alias("late_events"),
            F.count_if(F.col("arrival_delay_seconds") < 0).alias("early_events"),
            F.max("arrival_delay_seconds").alias("max_delay_seconds"),
            F.count_if(F.col("arrival_delay_seconds") > 86400).alias("over_one_day"),
        )
        .orderBy("log", "occurred_date")
    )


def cancelled_with_capture(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Accepted cancelled orders that have any accepted capture event."""
    captured = payments.filter(F.col("event_type") == "PAYMENT_CAPTURED").select("order_id")
    return (
        orders.filter(F.col("status") == "CANCELLED")
        .join(captured, "order_id", "left_semi")
        .select(
            "order_id",
            "status",
            "ordered_at_utc",
            "updated_at_utc",
            F.lit(True).alias("has_captured_payment"),
            F.lit(True).alias("cancelled_with_captured_payment"),
        )
    )


# Declared key of every Silver table and mart.
TABLE_KEYS = {
    "silver_cities": ["city_id"],
    "silver_sales_channels": ["channel_id"],
    "silver_products": ["product_id"],
    "silver_stores": ["store_id"],
    "silver_promotions": ["promotion_id"],
    "silver_customers": ["customer_id"],
    "silver_customer_profiles": ["customer_id", "valid_from_utc"],
    "silver_customer_addresses": ["address_id"],
    "silver_product_categories": ["product_id", "valid_from_utc"],
    "silver_orders": ["order_id"],
    "silver_order_items": ["order_item_id"],
    "silver_order_promotions": ["order_id", "promotion_id"],
    "silver_payment_events": ["event_id"],
    "silver_refund_events": ["event_id"],
    "silver_return_events": ["event_id"],
    "silver_support_events": ["event_id"],
    "silver_web_events": ["event_id"],
    "silver_inventory_snapshots": ["product_id", "location_id", "snapshot_date"],
    "silver_campaign_spend": ["spend_date", "campaign_id", "channel"],
    "payment_state": ["payment_id"],
    "refund_state": ["refund_id"],
    "return_state": ["return_id"],
    "support_state": ["ticket_id"],
    "missing_inventory": ["product_id", "location_id", "snapshot_date"],
    **G.MART_KEYS,
}


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: surplus rows and repeated key values under its declared key."""
    parts = []
    for name, df in tables.items():
        keys = TABLE_KEYS[name]
        counts = df.groupBy(*keys).count()
        parts.append(
            counts.agg(
                F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
                F.count_if(F.col("count") > 1).cast("bigint").alias("repeated_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                "surplus_rows",
                "repeated_keys",
            )
        )
    report = _union(parts)
    ok = (F.col("surplus_rows") == 0) & (F.col("repeated_keys") == 0)
    return report.withColumn("status", F.when(ok, "PASS").otherwise("FAIL"))


# -- Gold -----------------------------------------------------------------
def _mandatory_nulls(mart: str, df: DataFrame) -> DataFrame:
    nullable = G.MART_NULLABLE[mart]
    required = [c for c, _ in G.MART_COLUMNS[mart] if c not in nullable]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    return df.agg(F.count_if(any_null).alias("actual"))


def gold_quality_gate(marts: dict[str, DataFrame], silver_orders: DataFrame) -> DataFrame:
    """Thirteen checks on the built marts before publication."""
    o = marts["order_360"]
    k = marts["executive_kpis_daily"]
    rows = []

    def add(name: str, actual: DataFrame, expected: Column | None = None, tolerance: float | None = None):
        exp = F.lit(0) if expected is None else expected
        rows.append((name, actual.select(F.col("actual").cast("decimal(20,2)").alias("actual"), exp.alias("expected")), tolerance))

    for mart in G.MARTS:
        add(f"{mart} grain", surplus_rows(marts[mart], G.MART_KEYS[mart]))
    add(
        "Silver orders -> Gold order_360 row count",
        _rows(o).crossJoin(_rows(silver_orders).select(F.col("actual").alias("e"))),
        F.col("e"),
    )
    formula = F.col("gross_merchandise_value") - F.col("discount_amount") + F.col("shipping_revenue") - F.col(
        "refunded_amount"
    )
    add("order_360 net_revenue formula", o.agg(F.count_if(F.abs(F.col("net_revenue") - formula) > 1e-8).alias("actual")))
    add(
        "executive order reconciliation",
        k.agg(F.sum("total_orders").alias("actual")).crossJoin(_rows(o).select(F.col("actual").alias("e"))),
        F.col("e"),
    )
    add(
        "executive net revenue reconciliation",
        k.agg(F.sum("net_revenue").alias("actual")).crossJoin(o.agg(F.sum("net_revenue").alias("e"))),
        F.col("e"),
        tolerance=0.01,
    )
    for mart in ["order_360", "customer_daily", "channel_campaign_daily", "executive_kpis_daily"]:
        add(f"{mart} mandatory nulls", _mandatory_nulls(mart, marts[mart]))

    parts = []
    for name, df, tolerance in rows:
        df = df.select(
            F.lit(name).alias("check_name"),
            F.coalesce(F.col("actual"), F.lit(0)).cast("decimal(20,2)").alias("actual"),
            F.coalesce(F.col("expected"), F.lit(0)).cast("decimal(20,2)").alias("expected"),
        )
        ok = (
            F.abs(F.col("actual") - F.col("expected")) <= F.lit(tolerance)
            if tolerance is not None
            else F.col("actual") == F.col("expected")
        )
        parts.append(df.withColumn("status", F.when(ok, "PASS").otherwise("FAIL")))
    return _union(parts)


def gold_reconciliation(marts: dict[str, DataFrame], silver_orders: DataFrame, refund_state: DataFrame) -> DataFrame:
    """Nine totals tying the marts back to Silver: (metric, value)."""
    o, p, k = marts["order_360"], marts["product_daily"], marts["executive_kpis_daily"]
    parts = [
        ("silver_orders", _rows(silver_orders)),
        ("gold_order_360", _rows(o)),
        ("order_360_total_gmv", o.agg(F.sum("gross_merchandise_value").alias("actual"))),
        ("product_daily_total_gross", p.agg(F.sum("gross_revenue").alias("actual"))),
        ("order_360_total_net_revenue", o.agg(F.sum("net_revenue").alias("actual"))),
        ("product_daily_total_net_revenue", p.agg(F.sum("net_revenue").alias("actual"))),
        ("executive_total_net_revenue", k.agg(F.sum("net_revenue").alias("actual"))),
        (
            "completed_refund_amount",
            refund_state.filter(F.col("current_status") == "REFUND_COMPLETED").agg(F.sum("amount").alias("actual")),
        ),
        ("order_360_refunded_amount", o.agg(F.sum("refunded_amount").alias("actual"))),
    ]
    return _union(
        [
            df.select(
                F.lit(name).alias("metric"),
                F.round(F.coalesce(F.col("actual").cast("decimal(38,4)"), F.lit(0)), 2).cast("decimal(20,2)").alias("value"),
            )
            for name, df in parts
        ]
    )


def published_gold_check(published_order_360: DataFrame, silver_orders: DataFrame, run_id: str) -> DataFrame:
    """Three checks on the stored order mart after publication."""
    o = published_order_360
    other_runs = o.agg(F.count_if(~F.col("pipeline_run_id").eqNullSafe(F.lit(run_id))).alias("actual"))
    checks = [
        _check("order_360 row count", _rows(o).crossJoin(_rows(silver_orders).select(F.col("actual").alias("e"))), F.col("e")),
        _check("order_360 duplicate order_id", surplus_rows(o, ["order_id"])),
        _check("order_360 rows from other runs", other_runs),
    ]
    return _status(_union(checks))


RUN_METRICS = [
    ("silver_orders", None),
    ("gold_order_360", "order_360"),
    ("gold_customer_daily", "customer_daily"),
    ("gold_product_daily", "product_daily"),
    ("gold_channel_campaign_daily", "channel_campaign_daily"),
    ("gold_executive_kpis_daily", "executive_kpis_daily"),
]


def run_metrics(silver_orders: DataFrame, marts: dict[str, DataFrame], run_id: str, recorded_at: Column) -> DataFrame:
    """Six row counts of this run: Silver orders and each mart."""
    parts = []
    for metric, mart in RUN_METRICS:
        df = silver_orders if mart is None else marts[mart]
        parts.append(_rows(df).select(F.lit(metric).alias("metric_name"), F.col("actual").alias("metric_value")))
    return _union(parts).select(
        F.lit(run_id).alias("pipeline_run_id"),
        "metric_name",
        F.col("metric_value").cast("bigint"),
        recorded_at.alias("recorded_at_utc"),
    )


def allocation_residuals(order_360: DataFrame, allocation: DataFrame) -> DataFrame:
    """Orders whose net revenue is not fully spread over their lines, largest gap first."""
    spread = allocation.groupBy("order_id").agg(F.sum("allocated_net").alias("_allocated"))
    df = order_360.select("order_id", "net_revenue").join(spread, "order_id", "left")
    allocated = F.coalesce(F.col("_allocated"), F.lit(0)).cast("decimal(18,6)")
    residual = (F.col("net_revenue") - allocated).cast("decimal(18,6)")
    return (
        df.select("order_id", "net_revenue", allocated.alias("allocated_net_revenue"), residual.alias("residual"))
        .filter(F.abs(F.col("residual")) > F.lit(0.0001))
        .orderBy(F.desc(F.abs(F.col("residual"))), "order_id")
    )


def product_revenue_reconciliation(product_daily: DataFrame, order_360: DataFrame, items: DataFrame) -> DataFrame:
    """Product-level net total against the net of orders that have lines (informational)."""
    product_total = product_daily.agg(F.sum("net_revenue").cast("decimal(20,2)").alias("product_net_total"))
    with_lines = order_360.join(items.select("order_id"), "order_id", "left_semi")
    order_total = with_lines.agg(F.sum("net_revenue").cast("decimal(20,2)").alias("order_net_total"))
    df = product_total.crossJoin(order_total).select(
        F.coalesce(F.col("product_net_total"), F.lit(0)).cast("decimal(20,2)").alias("product_net_total"),
        F.coalesce(F.col("order_net_total"), F.lit(0)).cast("decimal(20,2)").alias("order_net_total"),
    )
    return df.select(
        "product_net_total",
        "order_net_total",
        (F.col("product_net_total") - F.col("order_net_total")).cast("decimal(20,2)").alias("difference"),
        F.lit("INFO").alias("status"),
    )


def column_profile(mart: DataFrame, keys: list[str]) -> DataFrame:
    """Row count, non-null count and an analytic role for every column of a mart.

    Role, decided in order: all NULL -> categorical; name holds 'date' or
    'time', or the first non-NULL value (by key order) is a date, a timestamp
    or text that holds 'date' or ends in 'Z' -> date; numeric type (not
    boolean) -> numeric; else categorical. One aggregate pass computes every
    column's statistics.
    """
    order = F.struct(*[F.col(k) for k in keys])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fields = mart.schema.fields
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f.name)).alias(f"n{i}"))
        if f.dataType.simpleString() == "string":
            first = F.min_by(F.col(f.name), F.when(F.col(f.name).isNotNull(), order))
            aggs.append((F.lower(first).contains("date") | first.endswith("Z")).alias(f"d{i}"))
    stats = mart.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        type_name = f.dataType.simpleString()
        nonnull = F.col(f"n{i}")
        named_date = "date" in f.name.lower() or "time" in f.name.lower()
        typed_date = type_name in ("date", "timestamp", "timestamp_ntz")
        looks_date = F.coalesce(F.col(f"d{i}"), F.lit(False)) if type_name == "string" else F.lit(False)
        numeric = isinstance(f.dataType, NumericType)
        role = (
            F.when(nonnull == 0, "categorical")
            .when(F.lit(named_date or typed_date) | looks_date, "date")
            .when(F.lit(numeric), "numeric")
            .otherwise("categorical")
        )
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.col("_rows").cast("bigint").alias("row_count"),
                nonnull.cast("bigint").alias("non_null_count"),
                role.alias("role"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))
