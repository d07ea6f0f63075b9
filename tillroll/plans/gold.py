"""Gold: five fixed-grain marts built from Silver.

Every one-to-many fact is aggregated to the target grain before it is joined,
so no join fans out. Money stays exact (decimals) through the computation and
is rounded half-up to cents once, when a mart is published. Marts that combine
several facts at one grain union the partial rows and aggregate once, instead
of chaining full outer joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import clamp, exact_rate, money
from tillroll.functions.parse import utc_date
from tillroll.operators.asof import as_of
from tillroll.operators.state import latest_by

SilverLookup = Callable[[str], DataFrame]

# Best payment state of an order: captured beats authorised beats failed.
PAYMENT_RANK = {"PAYMENT_CAPTURED": 3, "PAYMENT_AUTHORIZED": 2, "PAYMENT_FAILED": 1}

# Published columns and types of each mart, in published order.
MART_COLUMNS = {
    "order_360": [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_date", "date"),
        ("sales_channel", "string"),
        ("store_id", "string"),
        ("gross_merchandise_value", "decimal(14,2)"),
        ("discount_amount", "decimal(14,2)"),
        ("shipping_revenue", "decimal(14,2)"),
        ("captured_payment_amount", "decimal(14,2)"),
        ("refunded_amount", "decimal(14,2)"),
        ("net_revenue", "decimal(14,2)"),
        ("item_count", "int"),
        ("unit_quantity", "int"),
        ("order_status", "string"),
        ("payment_status", "string"),
        ("return_status", "string"),
        ("promotion_count", "int"),
        ("first_order_flag", "boolean"),
        ("pipeline_run_id", "string"),
    ],
    "customer_daily": [
        ("customer_id", "string"),
        ("metric_date", "date"),
        ("order_count", "int"),
        ("unit_quantity", "int"),
        ("gross_revenue", "decimal(14,2)"),
        ("net_revenue", "decimal(14,2)"),
        ("refund_amount", "decimal(14,2)"),
        ("return_count", "int"),
        ("support_contacts", "int"),
        ("active_channel", "string"),
        ("new_customer_flag", "boolean"),
        ("repeat_customer_flag", "boolean"),
        ("pipeline_run_id", "string"),
    ],
    "product_daily": [
        ("product_id", "string"),
        ("metric_date", "date"),
        ("active_category", "string"),
        ("units_sold", "int"),
        ("order_count", "int"),
        ("gross_revenue", "decimal(14,2)"),
        ("net_revenue", "decimal(14,2)"),
        ("refunded_units", "int"),
        ("available_inventory", "int"),
        ("reserved_inventory", "int"),
        ("stockout_flag", "boolean"),
        ("promotion_count", "int"),
        ("pipeline_run_id", "string"),
    ],
    "channel_campaign_daily": [
        ("metric_date", "date"),
        ("sales_channel", "string"),
        ("campaign_id", "string"),
        ("campaign_spend", "decimal(14,2)"),
        ("attributed_orders", "int"),
        ("attributed_customers", "int"),
        ("gross_revenue", "decimal(14,2)"),
        ("net_revenue", "decimal(14,2)"),
        ("refunds", "decimal(14,2)"),
        ("roas", "decimal(14,4)"),
        ("conversion_rate", "decimal(14,4)"),
        ("pipeline_run_id", "string"),
    ],
    "executive_kpis_daily": [
        ("metric_date", "date"),
        ("total_orders", "int"),
        ("gross_revenue", "decimal(14,2)"),
        ("net_revenue", "decimal(14,2)"),
        ("average_order_value", "decimal(14,2)"),
        ("refund_rate", "decimal(14,4)"),
        ("return_rate", "decimal(14,4)"),
        ("repeat_customer_rate", "decimal(14,4)"),
        ("stockout_rate", "decimal(14,4)"),
        ("active_customers", "int"),
        ("support_contact_rate", "decimal(14,4)"),
        ("data_freshness_utc", "timestamp"),
        ("pipeline_run_id", "string"),
    ],
}
MART_KEYS = {
    "order_360": ["order_id"],
    "customer_daily": ["customer_id", "metric_date"],
    "product_daily": ["product_id", "metric_date"],
    "channel_campaign_daily": ["metric_date", "sales_channel", "campaign_id"],
    "executive_kpis_daily": ["metric_date"],
}
# Columns a mart may leave NULL; every other column is mandatory.
MART_NULLABLE = {
    "order_360": {"store_id"},
    "customer_daily": {"active_channel"},
    "product_daily": {"active_category", "available_inventory", "reserved_inventory", "stockout_flag"},
    "channel_campaign_daily": {"roas", "conversion_rate"},
    "executive_kpis_daily": set(),
}
MARTS = list(MART_COLUMNS)


def publish(df: DataFrame, mart: str, run_id: str) -> DataFrame:
    """Cast to the mart's published types (money rounds half-up) and stamp the run."""
    cols = []
    for name, type_name in MART_COLUMNS[mart]:
        if name == "pipeline_run_id":
            cols.append(F.lit(run_id).alias(name))
        elif type_name == "decimal(14,2)":
            cols.append(money(F.col(name)).alias(name))
        else:
            cols.append(F.col(name).cast(type_name).alias(name))
    return df.select(*cols)


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,4)")


def _sum0(col: Column) -> Column:
    return F.coalesce(F.sum(col), _zero())


def _line_value() -> Column:
    return (F.col("quantity") * F.col("unit_price")).cast("decimal(18,4)")


def order_facts(silver: SilverLookup) -> DataFrame:
    """One row per accepted order with exact (unrounded) measures and state flags.

    Each fact is reduced to one row per order_id before joining, and every
    aggregate is hash-partitioned on order_id, so the chain of left joins
    shuffles the orders once and never fans out.
    """
    orders = silver("silver_orders")
    items = silver("silver_order_items")
    promos = silver("silver_order_promotions")
    payments = silver("payment_state")
    refunds = silver("refund_state")
    returns = silver("return_state")

    item_totals = items.groupBy("order_id").agg(
        F.sum(_line_value()).alias("gmv"),
        F.sum("item_discount_amount").alias("item_discount"),
        F.count_distinct("order_item_id").alias("item_count"),
        F.sum("quantity").alias("unit_quantity"),
    )
    promo_totals = promos.groupBy("order_id").agg(
        F.sum("discount_amount").alias("promotion_discount"),
        F.count_distinct("promotion_id").alias("promotion_count"),
    )
    pay = payments.groupBy("order_id").agg(
        F.sum(F.when(F.col("current_status") == "PAYMENT_CAPTURED", F.col("amount"))).alias("captured"),
        F.max(F.col("current_status") == "PAYMENT_CAPTURED").alias("has_captured_payment"),
        F.max_by(
            F.col("current_status"),
            F.struct(_rank(F.col("current_status")), F.col("current_status")),
        ).alias("payment_status"),
    )
    ref = refunds.groupBy("order_id").agg(
        F.sum(F.when(F.col("current_status") == "REFUND_COMPLETED", F.col("amount"))).alias("refunded"),
        F.max(F.col("current_status") == "REFUND_COMPLETED").alias("has_completed_refund"),
    )
    ret = latest_by(
        returns, "order_id", "current_status", [F.col("status_occurred_at_utc"), F.col("status_event_id")], "return_status"
    )
    first = orders.groupBy("customer_id").agg(F.min("ordered_at_utc").alias("_first_at"))

    df = (
        orders.join(item_totals, "order_id", "left")
        .join(promo_totals, "order_id", "left")
        .join(pay, "order_id", "left")
        .join(ref, "order_id", "left")
        .join(ret, "order_id", "left")
        .join(first, "customer_id", "left")
    )
    gmv = F.coalesce(F.col("gmv"), _zero())
    discount = F.coalesce(F.col("item_discount"), _zero()) + F.coalesce(F.col("promotion_discount"), _zero())
    refunded = F.coalesce(F.col("refunded"), _zero())
    return df.select(
        "order_id",
        "customer_id",
        utc_date(F.col("ordered_at_utc")).alias("order_date"),
        "sales_channel",
        "store_id",
        gmv.alias("gross_merchandise_value"),
        discount.alias("discount_amount"),
        F.col("shipping_revenue"),
        F.coalesce(F.col("captured"), _zero()).alias("captured_payment_amount"),
        refunded.alias("refunded_amount"),
        (gmv - discount + F.col("shipping_revenue") - refunded).cast("decimal(20,4)").alias("net_revenue"),
        F.coalesce(F.col("item_count"), F.lit(0)).alias("item_count"),
        F.coalesce(F.col("unit_quantity"), F.lit(0)).alias("unit_quantity"),
        F.col("status").alias("order_status"),
        F.coalesce(F.col("payment_status"), F.lit("NO_PAYMENT")).alias("payment_status"),
        F.coalesce(F.col("return_status"), F.lit("NO_RETURN")).alias("return_status"),
        F.coalesce(F.col("promotion_count"), F.lit(0)).alias("promotion_count"),
        F.coalesce(F.col("ordered_at_utc") == F.col("_first_at"), F.lit(False)).alias("first_order_flag"),
        F.coalesce(F.col("has_captured_payment"), F.lit(False)).alias("has_captured_payment"),
        F.coalesce(F.col("has_completed_refund"), F.lit(False)).alias("has_completed_refund"),
        F.col("return_status").isNotNull().alias("has_return"),
    )


def _rank(status: Column) -> Column:
    rank = F.lit(0)
    for name, r in PAYMENT_RANK.items():
        rank = F.when(status == name, F.lit(r)).otherwise(rank)
    return rank


def order_360(facts: DataFrame, run_id: str) -> DataFrame:
    return publish(facts, "order_360", run_id)


def order_line_allocation(silver: SilverLookup, facts: DataFrame) -> DataFrame:
    """Each accepted line's share of its order's net revenue.

    share = line value / order line value, or 1 / line count when the order's
    lines are worth 0. allocated_net spreads the exact order net by that share,
    rounded half-up to 6 places, so discounts, shipping and refunds are spread
    the same way. Order totals come from a grouped aggregate joined back on
    order_id rather than an unordered window, so a very large order does not
    have to sit in one task's memory.
    """
    lines = silver("silver_order_items").select(
        "order_item_id", "order_id", "product_id", "quantity", _line_value().alias("line_value")
    )
    orders = facts.select("order_id", F.col("order_date").alias("metric_date"), "net_revenue")
    totals = lines.groupBy("order_id").agg(
        F.sum("line_value").cast("decimal(18,4)").alias("_order_value"), F.count(F.lit(1)).alias("_lines")
    )
    df = lines.join(orders, "order_id", "inner").join(totals, "order_id", "inner")
    net = F.col("net_revenue").cast("decimal(18,4)")
    valued = F.col("_order_value") > 0
    share = F.when(valued, F.col("line_value").cast("double") / F.col("_order_value").cast("double")).otherwise(
        F.lit(1.0) / F.col("_lines")
    )
    by_value = F.round((F.col("line_value") * net) / F.col("_order_value"), 6).cast("decimal(18,6)")
    by_count = F.round(net / F.col("_lines").cast("decimal(20,0)"), 6).cast("decimal(18,6)")
    return df.select(
        "order_item_id",
        "order_id",
        "product_id",
        "metric_date",
        "quantity",
        "line_value",
        share.alias("share"),
        F.when(valued, by_value).otherwise(by_count).alias("allocated_net"),
    )


def customer_daily(silver: SilverLookup, facts: DataFrame, run_id: str) -> DataFrame:
    """Customer-day activity: orders on their order date, completed refunds on their
    completion date, returns on their latest-state date, tickets on their creation date.
    """
    order_rows = facts.groupBy("customer_id", F.col("order_date").alias("metric_date"), "sales_channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("unit_quantity").alias("units"),
        F.sum("gross_merchandise_value").alias("gross"),
        F.sum("net_revenue").alias("net"),
    )
    owners = facts.select("order_id", "customer_id")
    refund_rows = (
        silver("refund_state")
        .filter(F.col("current_status") == "REFUND_COMPLETED")
        .join(owners, "order_id", "inner")
        .select("customer_id", utc_date(F.col("status_occurred_at_utc")).alias("metric_date"), "amount")
    )
    return_rows = (
        silver("return_state")
        .join(owners, "order_id", "inner")
        .select("customer_id", utc_date(F.col("status_occurred_at_utc")).alias("metric_date"), "return_id")
    )
    ticket_rows = (
        silver("silver_support_events")
        .filter(F.col("event_type") == "SUPPORT_TICKET_CREATED")
        .select("customer_id", utc_date(F.col("occurred_at_utc")).alias("metric_date"), "ticket_id")
    )
    rows = (
        order_rows.unionByName(refund_rows, allowMissingColumns=True)
        .unionByName(return_rows, allowMissingColumns=True)
        .unionByName(ticket_rows, allowMissingColumns=True)
        .filter(F.col("customer_id").isNotNull())
    )
    # Channel with most orders that day; ties go to the alphabetically first.
    channel_order = F.struct(F.col("orders").isNull(), -F.col("orders"), F.col("sales_channel"))
    days = rows.groupBy("customer_id", "metric_date").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("unit_quantity"),
        _sum0(F.col("gross")).alias("gross_revenue"),
        _sum0(F.col("net")).alias("net_revenue"),
        _sum0(F.col("amount")).alias("refund_amount"),
        F.count_distinct("return_id").alias("return_count"),
        F.count_distinct("ticket_id").alias("support_contacts"),
        F.min_by(F.col("sales_channel"), channel_order).alias("active_channel"),
    )
    first = facts.groupBy("customer_id").agg(F.min("order_date").alias("_first_date"))
    df = days.join(first, "customer_id", "left")
    df = df.withColumn(
        "new_customer_flag", F.coalesce(F.col("metric_date") == F.col("_first_date"), F.lit(False))
    ).withColumn("repeat_customer_flag", F.coalesce(F.col("metric_date") > F.col("_first_date"), F.lit(False)))
    return publish(df, "customer_daily", run_id)


def product_daily(silver: SilverLookup, facts: DataFrame, allocation: DataFrame, run_id: str) -> DataFrame:
    """Product-day sales, refunded units, promotions, inventory and as-of category."""
    lines = allocation.select("product_id", "metric_date", "order_id", "quantity", "line_value", "allocated_net")
    sales = lines.select(
        "product_id",
        "metric_date",
        "order_id",
        F.col("quantity").alias("units"),
        F.col("line_value").alias("gross"),
        F.col("allocated_net").alias("net"),
    )
    # Refunded share of each order: refund / (gmv - discount + shipping), in [0, 1].
    base = F.col("gross_merchandise_value") - F.col("discount_amount") + F.col("shipping_revenue")
    ratio = facts.select(
        "order_id",
        F.when(base > 0, clamp(F.col("refunded_amount").cast("decimal(20,4)") / base.cast("decimal(20,4)"), 0, 1))
        .otherwise(F.lit(0))
        .cast("decimal(27,18)")
        .alias("_ratio"),
    )
    refunded = lines.join(ratio, "order_id", "inner").select(
        "product_id",
        "metric_date",
        # decimal(10,0) x decimal(27,18) keeps all 18 places (precision 38).
        (F.col("quantity").cast("decimal(10,0)") * F.col("_ratio")).alias("refunded_units"),
    )
    promo_rows = (
        lines.select("product_id", "metric_date", "order_id")
        .distinct()
        .join(silver("silver_order_promotions").select("order_id", "promotion_id").distinct(), "order_id", "inner")
        .select("product_id", "metric_date", "promotion_id")
    )
    stock = silver("silver_inventory_snapshots").select(
        "product_id",
        F.col("snapshot_date").alias("metric_date"),
        F.col("available_quantity").alias("available"),
        F.col("reserved_quantity").alias("reserved"),
        F.lit(1).alias("snapshots"),
    )
    rows = (
        sales.unionByName(refunded, allowMissingColumns=True)
        .unionByName(promo_rows, allowMissingColumns=True)
        .unionByName(stock, allowMissingColumns=True)
    )
    days = rows.groupBy("product_id", "metric_date").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units_sold"),
        F.count_distinct("order_id").alias("order_count"),
        _sum0(F.col("gross")).alias("gross_revenue"),
        _sum0(F.col("net")).alias("net_revenue"),
        # Nine places undo the cut ratios, so that an exact half is one again.
        F.coalesce(F.bround(F.round(F.sum("refunded_units"), 9), 0), F.lit(0)).alias("refunded_units"),
        F.sum("available").alias("available_inventory"),
        F.sum("reserved").alias("reserved_inventory"),
        F.count_distinct("promotion_id").alias("promotion_count"),
        F.sum("snapshots").alias("_snapshots"),
    )
    days = days.withColumn(
        "stockout_flag", F.when(F.col("_snapshots") > 0, F.col("available_inventory") == 0)
    )
    df = days.join(active_category(silver("silver_product_categories"), days), ["product_id", "metric_date"], "left")
    return publish(df, "product_daily", run_id)


def active_category(versions: DataFrame, days: DataFrame) -> DataFrame:
    """Category name valid at 00:00 UTC of each (product_id, metric_date); latest valid_from wins."""
    points = days.select("product_id", "metric_date", F.col("metric_date").cast("timestamp").alias("_midnight"))
    found = as_of(points, "product_id", "_midnight", versions, ["category_name"])
    return (
        points.join(found, ["product_id", "_midnight"], "inner")
        .select("product_id", "metric_date", F.col("category_name").alias("active_category"))
    )


def channel_campaign_daily(silver: SilverLookup, facts: DataFrame, run_id: str) -> DataFrame:
    """Spend, sessions and attributed orders per (date, channel, campaign).

    An order attributed to two cells counts fully in both.
    """
    spend = silver("silver_campaign_spend").select(
        F.col("spend_date").alias("metric_date"),
        F.col("channel").alias("sales_channel"),
        "campaign_id",
        F.col("spend_amount").alias("spend"),
    )
    web = silver("silver_web_events").filter(F.col("campaign_id").isNotNull()).select(
        utc_date(F.col("occurred_at_utc")).alias("metric_date"),
        F.col("channel").alias("sales_channel"),
        "campaign_id",
        "session_id",
        "event_type",
        "order_id",
    )
    sessions = web.select("metric_date", "sales_channel", "campaign_id", "session_id")
    purchases = (
        web.filter((F.col("event_type") == "PURCHASE") & F.col("order_id").isNotNull())
        .select("metric_date", "sales_channel", "campaign_id", "order_id")
        .distinct()
        .join(
            facts.select(
                "order_id",
                F.col("customer_id").alias("buyer_id"),
                F.col("gross_merchandise_value").alias("gross"),
                F.col("net_revenue").alias("net"),
                F.col("refunded_amount").alias("refunded"),
            ),
            "order_id",
            "inner",
        )
    )
    rows = spend.unionByName(sessions, allowMissingColumns=True).unionByName(purchases, allowMissingColumns=True)
    cells = rows.groupBy("metric_date", "sales_channel", "campaign_id").agg(
        _sum0(F.col("spend")).alias("campaign_spend"),
        F.count_distinct("session_id").alias("_sessions"),
        F.count_distinct("order_id").alias("attributed_orders"),
        F.count_distinct("buyer_id").alias("attributed_customers"),
        _sum0(F.col("gross")).alias("gross_revenue"),
        _sum0(F.col("net")).alias("net_revenue"),
        _sum0(F.col("refunded")).alias("refunds"),
    )
    net = F.col("net_revenue").cast("decimal(20,4)")
    spent = F.col("campaign_spend").cast("decimal(20,4)")
    cells = cells.withColumn(
        "roas", F.when(spent > 0, F.round(net / spent, 4))
    ).withColumn("conversion_rate", exact_rate(F.col("attributed_orders"), F.col("_sessions")))
    return publish(cells, "channel_campaign_daily", run_id)


def data_freshness(silver: SilverLookup) -> DataFrame:
    """One row: the latest order update or event ingestion among accepted rows."""
    parts = [silver("silver_orders").select(F.col("updated_at_utc").alias("t"))]
    for log in ["payment_events", "refund_events", "return_events", "support_events", "web_events"]:
        parts.append(silver(f"silver_{log}").select(F.col("ingested_at_utc").alias("t")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(F.max("t").alias("data_freshness_utc"))


def executive_kpis_daily(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    freshness: DataFrame,
    run_id: str,
) -> DataFrame:
    """One row per order date with totals and rates; a rate without a base is 0."""
    orders = facts.groupBy(F.col("order_date").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("gross_merchandise_value").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.count_if("has_completed_refund").alias("_refunded_orders"),
        F.count_if("has_captured_payment").alias("_captured_orders"),
        F.count_if("has_return").alias("_returned_orders"),
    )
    people = customers.groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if("repeat_customer_flag").alias("_repeat"),
        F.count_if(F.col("support_contacts") > 0).alias("_contacted"),
    )
    stock = products.filter(F.col("stockout_flag").isNotNull()).groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("_snapshotted"), F.count_if("stockout_flag").alias("_stockouts")
    )
    df = orders.join(people, "metric_date", "left").join(stock, "metric_date", "left").crossJoin(freshness)

    def rate(num: str, den: str) -> Column:
        return F.coalesce(exact_rate(F.coalesce(F.col(num), F.lit(0)), F.coalesce(F.col(den), F.lit(0))), F.lit(0))

    df = df.select(
        "metric_date",
        "total_orders",
        "gross_revenue",
        "net_revenue",
        F.round(F.col("net_revenue").cast("decimal(20,4)") / F.col("total_orders").cast("decimal(20,0)"), 2).alias(
            "average_order_value"
        ),
        rate("_refunded_orders", "_captured_orders").alias("refund_rate"),
        rate("_returned_orders", "total_orders").alias("return_rate"),
        rate("_repeat", "active_customers").alias("repeat_customer_rate"),
        rate("_stockouts", "_snapshotted").alias("stockout_rate"),
        F.coalesce(F.col("active_customers"), F.lit(0)).alias("active_customers"),
        rate("_contacted", "active_customers").alias("support_contact_rate"),
        "data_freshness_utc",
    )
    return publish(df, "executive_kpis_daily", run_id)
