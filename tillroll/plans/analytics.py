"""Analytic queries over the published marts.

Each query is a function of the mart DataFrames it reads. They aggregate a
mart (map-side partial aggregation, one small shuffle) and present the result
in a stated order with explicit tie-breaks, so repeated runs return identical
row order. Totals of published cents stay exact as decimal(20,2).
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.functions.numeric import exact_rate
from tillroll.operators.asof import as_of
from tillroll.session import prepare_session


def _share(flag: Column) -> Column:
    """Fraction of rows where ``flag`` holds, as a double."""
    return (F.count_if(flag) / F.count(F.lit(1))).cast("double")


def _total(col: str) -> Column:
    return F.sum(col).cast("decimal(20,2)")


# -- order_360 ------------------------------------------------------------
def revenue_by_channel(order_360: DataFrame) -> DataFrame:
    return (
        order_360.groupBy("sales_channel")
        .agg(_total("net_revenue").alias("net_revenue"))
        .orderBy(F.desc("net_revenue"), F.asc_nulls_first("sales_channel"))
    )


def refund_rate_by_channel(order_360: DataFrame) -> DataFrame:
    return (
        order_360.groupBy("sales_channel")
        .agg(_share(F.col("refunded_amount") > 0).alias("refund_rate"))
        .orderBy(F.desc("refund_rate"), F.asc_nulls_first("sales_channel"))
    )


def orders_per_day(order_360: DataFrame) -> DataFrame:
    return (
        order_360.groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy("order_date")
    )


def order_value_by_channel(order_360: DataFrame) -> DataFrame:
    return (
        order_360.groupBy("sales_channel")
        .agg((F.sum("net_revenue").cast("double") / F.count(F.lit(1))).alias("average_order_value"))
        .orderBy(F.desc("average_order_value"), F.asc_nulls_first("sales_channel"))
    )


def fully_refunded_orders(order_360: DataFrame) -> DataFrame:
    return (
        order_360.filter((F.col("refunded_amount") > 0) & (F.col("net_revenue") <= 0))
        .select("order_id", "refunded_amount", "net_revenue")
        .orderBy("order_id")
    )


def captured_by_day(order_360: DataFrame) -> DataFrame:
    return (
        order_360.groupBy("order_date")
        .agg(_total("captured_payment_amount").alias("captured_payment_amount"))
        .orderBy("order_date")
    )


def refunds_by_day(order_360: DataFrame) -> DataFrame:
    return (
        order_360.groupBy("order_date")
        .agg(_total("refunded_amount").alias("refunded_amount"))
        .orderBy("order_date")
    )


def channel_scorecard(order_360: DataFrame) -> DataFrame:
    return (
        order_360.groupBy("sales_channel")
        .agg(
            _total("net_revenue").alias("net_revenue"),
            _share(F.col("refunded_amount") > 0).alias("refund_rate"),
        )
        .orderBy(F.desc("net_revenue"), F.asc_nulls_first("sales_channel"))
    )


# -- customer_daily -------------------------------------------------------
def active_customers(customer_daily: DataFrame) -> DataFrame:
    return (
        customer_daily.filter(F.col("order_count") > 0)
        .groupBy("metric_date")
        .agg(F.count_distinct("customer_id").alias("active_customers"))
        .orderBy("metric_date")
    )


def repeat_rate(customer_daily: DataFrame) -> DataFrame:
    return (
        customer_daily.groupBy("metric_date")
        .agg(_share(F.col("repeat_customer_flag")).alias("repeat_customer_rate"))
        .orderBy("metric_date")
    )


def repeat_customers_by_channel(customer_daily: DataFrame) -> DataFrame:
    return (
        customer_daily.filter(F.col("repeat_customer_flag"))
        .groupBy("active_channel")
        .agg(F.count_distinct("customer_id").alias("repeat_customers"))
        .orderBy(F.desc("repeat_customers"), F.asc_nulls_first("active_channel"))
    )


def revenue_by_customer(customer_daily: DataFrame) -> DataFrame:
    return (
        customer_daily.groupBy("customer_id")
        .agg(_total("net_revenue").alias("net_revenue"))
        .orderBy(F.desc("net_revenue"), "customer_id")
    )


def support_by_customer(customer_daily: DataFrame) -> DataFrame:
    return (
        customer_daily.filter(F.col("support_contacts") > 0)
        .groupBy("customer_id")
        .agg(F.sum("support_contacts").cast("bigint").alias("support_contacts"))
        .orderBy(F.desc("support_contacts"), "customer_id")
    )


# -- product_daily --------------------------------------------------------
def stockouts(product_daily: DataFrame) -> DataFrame:
    return (
        product_daily.filter(F.col("stockout_flag"))
        .select("product_id", "metric_date")
        .orderBy("metric_date", "product_id")
    )


def revenue_by_category(product_daily: DataFrame) -> DataFrame:
    return (
        product_daily.groupBy("active_category")
        .agg(_total("net_revenue").alias("net_revenue"))
        .orderBy(F.desc("net_revenue"), F.asc_nulls_first("active_category"))
    )


def refund_by_category(product_daily: DataFrame) -> DataFrame:
    return (
        product_daily.groupBy("active_category")
        .agg(F.sum(F.col("gross_revenue") - F.col("net_revenue")).cast("decimal(20,2)").alias("refund_amount"))
        .orderBy(F.desc("refund_amount"), F.asc_nulls_first("active_category"))
    )


def top_products(product_daily: DataFrame) -> DataFrame:
    return (
        product_daily.groupBy("product_id")
        .agg(F.sum("units_sold").cast("bigint").alias("units_sold"))
        .orderBy(F.desc("units_sold"), "product_id")
    )


def observed_stockout_rate(product_daily: DataFrame) -> DataFrame:
    return (
        product_daily.filter(F.col("stockout_flag").isNotNull())
        .groupBy("metric_date")
        .agg(exact_rate(F.count_if("stockout_flag"), F.count(F.lit(1))).alias("stockout_rate"))
        .orderBy("metric_date")
    )


def stockout_detail(product_daily: DataFrame, rows: int = 50) -> DataFrame:
    """The first ``rows`` stockouts by date then product (a top-k report)."""
    return (
        product_daily.filter(F.col("stockout_flag"))
        .select("product_id", "metric_date", "active_category", "available_inventory")
        .orderBy("metric_date", "product_id")
        .limit(rows)
    )


# -- channel_campaign_daily -----------------------------------------------
def campaign_roas(campaigns: DataFrame) -> DataFrame:
    totals = campaigns.groupBy("campaign_id").agg(
        F.sum("net_revenue").alias("_net"), F.sum("campaign_spend").alias("_spend")
    )
    return (
        totals.filter(F.col("_spend") > 0)
        .select("campaign_id", (F.col("_net").cast("double") / F.col("_spend").cast("double")).alias("roas"))
        .orderBy(F.desc("roas"), "campaign_id")
    )


def orders_by_channel_campaign(campaigns: DataFrame) -> DataFrame:
    return (
        campaigns.groupBy("sales_channel", "campaign_id")
        .agg(F.sum("attributed_orders").cast("bigint").alias("orders"))
        .orderBy(F.desc("orders"), "sales_channel", "campaign_id")
    )


def spend_by_campaign(campaigns: DataFrame) -> DataFrame:
    return (
        campaigns.groupBy("campaign_id")
        .agg(_total("campaign_spend").alias("campaign_spend"))
        .orderBy("campaign_id")
    )


def campaign_scorecard(campaigns: DataFrame) -> DataFrame:
    totals = campaigns.groupBy("campaign_id").agg(
        _total("campaign_spend").alias("spend"), _total("net_revenue").alias("net_revenue")
    )
    roas = F.when(F.col("spend") > 0, F.col("net_revenue").cast("double") / F.col("spend").cast("double"))
    return totals.withColumn("roas", roas).orderBy(F.desc_nulls_last("roas"), "campaign_id")


# -- executive_kpis_daily -------------------------------------------------
def busiest_days(kpis: DataFrame) -> DataFrame:
    return kpis.select("metric_date", "total_orders").orderBy(F.desc("total_orders"), "metric_date")


def last_refresh(kpis: DataFrame) -> DataFrame:
    return kpis.agg(F.max("data_freshness_utc").alias("last_refresh_utc"))


def revenue_by_segment(orders: DataFrame, profiles: DataFrame, order_360: DataFrame) -> DataFrame:
    """Orders and net revenue per order date and the customer segment valid when each order was placed.

    The segment comes from the customer's profile version covering ordered_at_utc
    (latest valid_from wins); orders with no covering version count under NULL.
    """
    points = orders.select("order_id", "customer_id", "ordered_at_utc")
    segment = as_of(points, "customer_id", "ordered_at_utc", profiles, ["customer_segment"])
    placed = points.join(segment, ["customer_id", "ordered_at_utc"], "left").select("order_id", "customer_segment")
    return (
        order_360.join(placed, "order_id", "left")
        .groupBy("order_date", "customer_segment")
        .agg(F.count(F.lit(1)).alias("orders"), _total("net_revenue").alias("net_revenue"))
        .orderBy("order_date", F.asc_nulls_first("customer_segment"))
    )


def _by_day(measure: str):
    """A question that lists one KPI per day."""

    def query(kpis: DataFrame) -> DataFrame:
        return kpis.select("metric_date", measure).orderBy("metric_date")

    query.__doc__ = f"{measure} per day, in date order."
    return query


def kpi_dashboard(kpis: DataFrame) -> DataFrame:
    """All daily KPIs, in date order."""
    return kpis.orderBy("metric_date")


# Named questions answerable by catalog lookup: name -> (mart, query).
CATALOG = {
    "revenue_by_channel": ("order_360", revenue_by_channel),
    "refund_rate_by_channel": ("order_360", refund_rate_by_channel),
    "orders_per_day": ("order_360", orders_per_day),
    "order_value_by_channel": ("order_360", order_value_by_channel),
    "fully_refunded_orders": ("order_360", fully_refunded_orders),
    "captured_by_day": ("order_360", captured_by_day),
    "refunds_by_day": ("order_360", refunds_by_day),
    "channel_scorecard": ("order_360", channel_scorecard),
    "active_customers": ("customer_daily", active_customers),
    "repeat_rate": ("customer_daily", repeat_rate),
    "repeat_customers_by_channel": ("customer_daily", repeat_customers_by_channel),
    "revenue_by_customer": ("customer_daily", revenue_by_customer),
    "support_by_customer": ("customer_daily", support_by_customer),
    "stockouts": ("product_daily", stockouts),
    "revenue_by_category": ("product_daily", revenue_by_category),
    "refund_by_category": ("product_daily", refund_by_category),
    "top_products": ("product_daily", top_products),
    "observed_stockout_rate": ("product_daily", observed_stockout_rate),
    "stockout_detail": ("product_daily", stockout_detail),
    "campaign_roas": ("channel_campaign_daily", campaign_roas),
    "orders_by_channel_campaign": ("channel_campaign_daily", orders_by_channel_campaign),
    "spend_by_campaign": ("channel_campaign_daily", spend_by_campaign),
    "campaign_scorecard": ("channel_campaign_daily", campaign_scorecard),
    "daily_net_revenue": ("executive_kpis_daily", _by_day("net_revenue")),
    "daily_refund_rate": ("executive_kpis_daily", _by_day("refund_rate")),
    "daily_return_rate": ("executive_kpis_daily", _by_day("return_rate")),
    "daily_stockout_rate": ("executive_kpis_daily", _by_day("stockout_rate")),
    "kpi_dashboard": ("executive_kpis_daily", kpi_dashboard),
    "busiest_days": ("executive_kpis_daily", busiest_days),
    "last_refresh": ("executive_kpis_daily", last_refresh),
}

DEFAULT_MAX_ROWS = 100
MAX_ROWS_LIMIT = 1000


def answer_question(marts: dict[str, DataFrame], question: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Answer a named catalog question, or a SELECT over the marts, with at most ``max_rows`` rows.

    The marts are visible to SQL as temporary views under their own names, in a session
    of their own that has no other views. The text is planned as a subquery, where
    Spark's own parser takes nothing but a query. It may name no files, subqueries
    included, and read none other than those of the marts.
    """
    if not 1 <= max_rows <= MAX_ROWS_LIMIT:
        raise ValueError(f"max_rows must be between 1 and {MAX_ROWS_LIMIT}")
    if question in CATALOG:
        mart, query = CATALOG[question]
        return query(marts[mart]).limit(max_rows)
    text = question.strip().rstrip(";")
    spark = next(iter(marts.values())).sparkSession
    own = prepare_session(spark.newSession())
    own.conf.set("spark.sql.runSQLOnFiles", "false")
    for name, df in marts.items():
        df.createOrReplaceGlobalTempView(f"asked_{name}")
        own.table(f"global_temp.asked_{name}").createOrReplaceTempView(name)
    try:
        answer = own.sql(f"SELECT * FROM ({text}\n)")
    except ParseException as error:
        raise ValueError("only a single read-only SELECT statement is accepted") from error
    except AnalysisException as error:
        raise ValueError(f"the question doesn't fit the marts: {error.getCondition()}") from error
    if set(answer.inputFiles()) - {file for df in marts.values() for file in df.inputFiles()}:
        raise ValueError("only the marts can be read")
    return answer.limit(max_rows)


# The order in which a benchmark run asks the catalog's questions.
BENCHMARK = [
    "revenue_by_channel",
    "refund_rate_by_channel",
    "orders_per_day",
    "order_value_by_channel",
    "stockouts",
    "revenue_by_category",
    "active_customers",
    "repeat_rate",
    "campaign_roas",
    "orders_by_channel_campaign",
    "daily_net_revenue",
    "daily_refund_rate",
    "daily_return_rate",
    "daily_stockout_rate",
    "fully_refunded_orders",
    "revenue_by_customer",
    "support_by_customer",
    "refund_by_category",
    "spend_by_campaign",
    "busiest_days",
    "top_products",
    "captured_by_day",
    "refunds_by_day",
    "repeat_customers_by_channel",
    "last_refresh",
    "kpi_dashboard",
]


def question_benchmark(marts: dict[str, DataFrame]) -> DataFrame:
    """Answer every catalog question in full: its rows and the sum of its last column, if that is a number.

    A question that cannot be answered stops the run.
    """
    reports = []
    for number, name in enumerate(BENCHMARK, 1):
        mart, query = CATALOG[name]
        answer = query(marts[mart])
        last = answer.schema[-1]
        adds_up = isinstance(last.dataType, NumericType)
        total = F.coalesce(F.sum(last.name).cast("double"), F.lit(0.0)) if adds_up else F.lit(None).cast("double")
        report = answer.agg(F.count("*").alias("row_count"), total.alias("control_total"))
        reports.append(report.select(F.lit(f"Q{number:02d}").alias("question_id"), "row_count", "control_total", F.lit("PASS").alias("status")))
    return reduce(DataFrame.unionByName, reports)
