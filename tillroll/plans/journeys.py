"""What customers do around their orders: touches, sessions, baskets, returns in later weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.asof import as_of
from tillroll.plans.gold import active_category


def last_touch_attribution(order_360: DataFrame, orders: DataFrame, web_events: DataFrame) -> DataFrame:
    """Each order with the last campaign event of its customer at or before it.

    Orders and touches share one timeline per customer, on which the latest touch
    is carried forward. So no order is paired with all earlier touches, and a
    customer with a long history costs a sort, not a product. Timelines are cut
    into days, and the last touch of earlier days is carried over separately,
    which keeps the house account from landing in one task.
    """
    touch = F.struct(F.col("occurred_at_utc").alias("at"), "event_id", "campaign_id", "channel")
    touches = web_events.where("customer_id is not null and campaign_id is not null and occurred_at_utc is not null").select(
        "customer_id", F.col("occurred_at_utc").alias("at"), F.lit(None).cast("string").alias("order_id"), touch.alias("touch")
    )
    placed = orders.select("customer_id", F.col("ordered_at_utc").alias("at"), "order_id", F.lit(None).cast(touches.schema["touch"].dataType).alias("touch"))
    timeline = touches.unionByName(placed).withColumn("day", F.to_date("at"))

    # A day's last touch is known before the shuffle; only one row per customer and day is ordered.
    days = timeline.groupBy("customer_id", "day").agg(F.max("touch").alias("last"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", "day", F.max("last").over(earlier).alias("carried"))
    so_far = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = timeline.withColumn("same_day", F.max("touch").over(so_far)).where("order_id is not null")
    found = within.join(days, ["customer_id", "day"], "left").select("order_id", F.coalesce("same_day", "carried").alias("touch"))
    return order_360.join(found, "order_id", "left").select(
        "order_id",
        "order_date",
        "net_revenue",
        F.col("touch.campaign_id").alias("campaign_id"),
        F.col("touch.channel").alias("channel"),
        F.col("touch.at").alias("touched_at_utc"),
        F.col("touch.event_id").alias("touch_event_id"),
    )


def session_funnel(web_events: DataFrame) -> DataFrame:
    """Per day and channel of a session's first event: sessions, carts, purchases and abandoned carts."""
    happened = lambda kind: F.max(F.col("event_type") == kind)
    first = F.min(F.struct("occurred_at_utc", "event_id", "channel"))
    sessions = web_events.where("session_id is not null").groupBy("session_id").agg(
        first.alias("first"), happened("ADD_TO_CART").alias("cart"), happened("PURCHASE").alias("purchase")
    )
    day = F.to_date("first.occurred_at_utc").alias("session_date")
    return sessions.groupBy(day, F.col("first.channel").alias("channel")).agg(
        F.count("*").alias("sessions"),
        F.count_if("cart").alias("cart_sessions"),
        F.count_if("purchase").alias("purchase_sessions"),
        F.count_if(F.col("cart") & ~F.col("purchase")).alias("abandoned_carts"),
        (F.count_if("purchase") / F.count("*")).alias("purchase_rate"),
    )


def products_bought_together(order_items: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance.

    Pairs form within an order, whose few products are held as one array, so the
    work follows the size of baskets and not the popularity of products.
    """
    bought = order_items.select("order_id", "product_id").distinct()
    totals = bought.groupBy("product_id").agg(F.count("*").alias("orders"))
    baskets = bought.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    paired = baskets.select("products", F.posexplode("products").alias("i", "product_a")).select(
        "product_a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("product_b")
    )
    pairs = paired.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    of = lambda side: totals.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    all_orders = baskets.agg(F.count("*").alias("n"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(of("a"), "product_a")
        .join(of("b"), "product_b")
        .crossJoin(F.broadcast(all_orders))  # one row
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together") * F.col("n") / chance).alias("lift"))
    )


def customer_cohorts(order_360: DataFrame) -> DataFrame:
    """Per week of first order and week since: customers who ordered, their share of the cohort, and revenue."""
    week = F.trunc("order_date", "week")
    orders = order_360.where("customer_id is not null").select("customer_id", week.alias("week"), "net_revenue")
    weekly = orders.groupBy("customer_id", "week").agg(F.sum("net_revenue").alias("net_revenue"))
    firsts = weekly.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    sizes = firsts.groupBy("cohort_week").agg(F.count("*").alias("cohort_customers"))
    since = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    active = weekly.join(firsts, "customer_id").groupBy("cohort_week", since).agg(
        F.count("*").alias("active_customers"), F.sum("net_revenue").cast("decimal(20,2)").alias("net_revenue")
    )
    share = (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate")
    return active.join(sizes, "cohort_week").select("cohort_week", "weeks_since", "cohort_customers", "active_customers", share, "net_revenue")


def customer_profile_as_of(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each order with the customer profile valid at the start of its order date."""
    dated = orders.select("order_id", "customer_id", F.to_date("ordered_at_utc").alias("order_date"))
    dated = dated.withColumn("midnight", F.col("order_date").cast("timestamp"))
    versions = profiles.withColumn("profile_valid_from_utc", F.col("valid_from_utc"))
    valid = as_of(dated, "customer_id", "midnight", versions, ["customer_segment", "city_id", "profile_valid_from_utc"])
    return dated.join(valid, ["customer_id", "midnight"], "left").select(
        "order_id", "customer_id", "order_date", "customer_segment", "city_id", "profile_valid_from_utc"
    )


def promotion_uplift(order_360: DataFrame, promotions: DataFrame, order_promotions: DataFrame) -> DataFrame:
    """Per promotion, its orders against all other orders of the customers who used it.

    Each customer's orders are summed up once and then counted for every promotion that
    the customer used, so orders are never paired with promotions they don't carry.
    """
    orders = order_360.select("order_id", "customer_id", "net_revenue")
    links = order_promotions.select("promotion_id", "order_id").distinct()
    used = links.join(orders, "order_id").groupBy("promotion_id", "customer_id").agg(F.count("*").alias("promoted"), F.sum("net_revenue").alias("earned"))
    everything = orders.groupBy("customer_id").agg(F.count("*").alias("all_orders"), F.sum("net_revenue").alias("all_revenue"))
    sums = used.join(everything, "customer_id").groupBy("promotion_id").agg(
        F.count("*").alias("customers"),
        F.sum("promoted").alias("promoted_orders"),
        F.sum("earned").alias("promoted_revenue"),
        F.sum(F.col("all_orders") - F.col("promoted")).alias("other_orders"),
        F.sum(F.col("all_revenue") - F.col("earned")).alias("other_revenue"),
    )
    counts, money = ["customers", "promoted_orders", "other_orders"], ["promoted_revenue", "other_revenue"]
    full = promotions.select("promotion_id").join(sums, "promotion_id", "left")
    full = full.select(
        "promotion_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(c, F.lit(0)).cast("decimal(20,2)").alias(c) for c in money],
    )
    each = [F.col(f"{side}_revenue").cast("double") / F.col(f"{side}_orders") for side in ("promoted", "other")]
    known = (F.col("promoted_orders") > 0) & (F.col("other_orders") > 0) & (F.col("other_revenue") > 0)
    return full.select(
        "promotion_id", "customers", "promoted_orders", "promoted_revenue", "other_orders", "other_revenue", F.when(known, each[0] / each[1] - 1).alias("uplift")
    )


def return_reasons(order_360: DataFrame, items: DataFrame, categories: DataFrame, returns: DataFrame, support: DataFrame) -> DataFrame:
    """Per category and ticket reason, the share of returned orders with such a ticket before their return."""
    begun = returns.groupBy("order_id").agg(F.min("occurred_at_utc").alias("returned_at"))
    tickets = support.where("event_type = 'SUPPORT_TICKET_CREATED' and order_id is not null").select("order_id", "occurred_at_utc", "reason")
    warned = tickets.join(begun, "order_id").where("occurred_at_utc < returned_at").select("order_id", "reason").distinct()

    bought = items.select("order_id", "product_id").join(begun, "order_id", "left_semi")
    bought = bought.join(order_360.select("order_id", F.col("order_date").alias("metric_date")), "order_id")
    valid = active_category(categories, bought.select("product_id", "metric_date").distinct())
    returned = bought.join(valid, ["product_id", "metric_date"], "left").select("order_id", F.col("active_category").alias("category")).distinct()

    totals = returned.groupBy(F.col("category").alias("all_of")).agg(F.count("*").alias("returned_orders"))
    found = returned.join(warned, "order_id").groupBy("category", "reason").agg(F.count("*").alias("ticket_orders"))
    rate = (F.col("ticket_orders") / F.col("returned_orders")).alias("ticket_rate")
    return found.join(totals, F.col("category").eqNullSafe(F.col("all_of"))).select("category", "reason", "returned_orders", "ticket_orders", rate)


def _reached(events: DataFrame, who: str, days: int = 7) -> DataFrame:
    """Changes in the number of different ``who`` per campaign and date: that day, in ``days`` days, and in all.

    Whoever is seen on a day counts from then on for ``days`` days, or until seen again.
    So two small rows per day and person give distinct counts of any span by adding up.
    """
    seen = events.where(F.col(who).isNotNull()).select("campaign_id", who, "metric_date").distinct()
    own = Window.partitionBy("campaign_id", who).orderBy("metric_date")
    seen = seen.select("campaign_id", "metric_date", F.lead("metric_date").over(own).alias("again"), F.row_number().over(own).alias("nth"))

    def step(date: Column, today: int, lately: int, ever: Column) -> Column:
        return F.struct(date.alias("metric_date"), F.lit(today).alias("today"), F.lit(lately).alias("lately"), ever.alias("ever"))

    begins = step(F.col("metric_date"), 1, 1, (F.col("nth") == 1).cast("int"))
    ends = step(F.least(F.date_add("metric_date", days), F.col("again")), 0, -1, F.lit(0))
    steps = seen.select("campaign_id", F.inline(F.array(begins, ends)))
    return steps.groupBy("campaign_id", "metric_date").agg(*[F.sum(c).alias(f"{who}_{c}") for c in ("today", "lately", "ever")])


def campaign_reach(web_events: DataFrame) -> DataFrame:
    """Per campaign and day, the different customers and sessions of that day, of the last week, and customers in total."""
    events = web_events.where("campaign_id is not null").select("campaign_id", F.to_date("occurred_at_utc").alias("metric_date"), "customer_id", "session_id")
    dates = events.select("campaign_id", "metric_date", F.lit(True).alias("active")).distinct()
    steps = dates
    for who in ("customer_id", "session_id"):
        steps = steps.join(_reached(events, who), ["campaign_id", "metric_date"], "full")
    so_far = Window.partitionBy("campaign_id").orderBy("metric_date")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    total = lambda c: count(F.sum(c).over(so_far))
    return steps.select(
        "campaign_id",
        "metric_date",
        count("customer_id_today").alias("customers"),
        total("customer_id_lately").alias("customers_7d"),
        total("customer_id_ever").alias("customers_total"),
        count("session_id_today").alias("sessions"),
        total("session_id_lately").alias("sessions_7d"),
        "active",
    ).where("active").drop("active")
