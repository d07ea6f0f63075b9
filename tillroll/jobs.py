"""Runnable jobs: each takes a Spark session and the landing folder.

Every job reads the six landing tables in ``raw_dir`` (reference_records,
customer_records, order_records, event_records, inventory_rows, spend_rows)
and returns a DataFrame. Layers are built once per application and landing
folder (see ``Warehouse``), so running several jobs in one session reuses the
written Silver tables and marts.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import analytics as A
from tillroll.plans import deliveries as D
from tillroll.plans import gold as G
from tillroll.plans import journeys as J
from tillroll.plans import named_marts
from tillroll.plans import planning as P
from tillroll.plans import quality as Q
from tillroll.plans import refresh as R
from tillroll.plans import silver as S
from tillroll.plans.changes import MartUpdate
from tillroll.plans.warehouse import DEFAULT_RUN_ID, SILVER_TABLES, Warehouse
from tillroll.sources import bronze as B
from tillroll.session import prepare_session, shared_dir, store_root
from tillroll.sources import delivered_files
from tillroll.sources.files import check_source_files as _check_source_files
from tillroll.sources.files import verify_manifest as _verify_manifest
from tillroll.sources.bronze_store import BronzeStore
from tillroll.sources.landing import DISPATCH_HEADER, JSON_TABLES, LANDING_TABLES, landing_state, read_all_records, read_landing

_done: dict[tuple, DataFrame] = {}
_lock = threading.Lock()


def _once(spark: SparkSession, raw_dir: str, step: str, run: Callable[[], DataFrame]) -> DataFrame:
    """Run a publishing step once per application and step, for what the landing folder holds now."""
    key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"), landing_state(spark, raw_dir), step)
    with _lock:
        if key not in _done:
            _done[key] = run()
        return _done[key]


def warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.open(spark, raw_dir, DEFAULT_RUN_ID)


def _mart(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return warehouse(spark, raw_dir).mart(name)

    job.__name__ = name
    job.__doc__ = f"The {name} mart, as built from the landing tables."
    return job


def _silver(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return warehouse(spark, raw_dir).silver_table(name)

    job.__name__ = name
    job.__doc__ = f"The {name} Silver table, as built from the landing tables."
    return job


def _catalog(name: str) -> Callable[[SparkSession, str], DataFrame]:
    mart, query = A.CATALOG[name]

    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return query(warehouse(spark, raw_dir).mart(mart))

    job.__name__ = name
    job.__doc__ = query.__doc__ or f"Catalog question {name} over the {mart} mart."
    return job


# -- Bronze and files -------------------------------------------------------
def bronze_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bronze over every landed record, without the storage partition column."""
    return warehouse(spark, raw_dir).bronze().select(*B.BRONZE_COLUMNS)


def bronze_run_summary(spark: SparkSession, raw_dir: str, run_date: str | None = None) -> DataFrame:
    """Bronze rows stored per source file by the run of ``run_date`` (default: the first landing day)."""
    bronze = warehouse(spark, raw_dir).bronze()
    if run_date is None:
        run_date = F.to_date(F.min("ingested_at_utc"))
        first = bronze.agg(run_date.alias("d"))
        day = F.to_date(F.col("ingested_at_utc"))
        return (
            bronze.join(first, day == F.col("d"), "left_semi")
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
    return B.bronze_run_summary(bronze, run_date)


def bronze_quality_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return B.bronze_quality_gate(warehouse(spark, raw_dir).bronze())


def check_source_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _check_source_files(read_all_records(spark, raw_dir))


# -- Silver -------------------------------------------------------------------
silver_cities = _silver("silver_cities")
silver_sales_channels = _silver("silver_sales_channels")
silver_products = _silver("silver_products")
silver_stores = _silver("silver_stores")
silver_promotions = _silver("silver_promotions")
silver_customers = _silver("silver_customers")
silver_customer_profiles = _silver("silver_customer_profiles")
silver_customer_addresses = _silver("silver_customer_addresses")
silver_product_categories = _silver("silver_product_categories")
silver_orders = _silver("silver_orders")
silver_order_items = _silver("silver_order_items")
silver_order_promotions = _silver("silver_order_promotions")
silver_payment_events = _silver("silver_payment_events")
silver_refund_events = _silver("silver_refund_events")
silver_return_events = _silver("silver_return_events")
silver_support_events = _silver("silver_support_events")
silver_web_events = _silver("silver_web_events")
silver_inventory_snapshots = _silver("silver_inventory_snapshots")
silver_campaign_spend = _silver("silver_campaign_spend")
payment_state = _silver("payment_state")
refund_state = _silver("refund_state")
return_state = _silver("return_state")
support_state = _silver("support_state")
missing_inventory = _silver("missing_inventory")
rejected_records = _silver("rejected_records")


def cancelled_with_capture(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return Q.cancelled_with_capture(wh.silver_table("silver_orders"), wh.silver_table("silver_payment_events"))


def silver_quality_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.silver_gate(warehouse(spark, raw_dir))


def silver_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return Q.silver_reconciliation(wh.silver_table, wh.bronze(), wh.rejected_records())


def row_conservation(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return Q.row_conservation(wh.silver_table, wh.bronze(), wh.rejected_records())


def inventory_completeness(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return Q.inventory_completeness(wh.silver_table("silver_inventory_snapshots"), wh.missing_inventory())


def reject_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.reject_summary(warehouse(spark, raw_dir).rejected_records())


def reject_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.reject_sample(warehouse(spark, raw_dir).rejected_records())


def late_arrivals_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.late_arrivals_by_day(warehouse(spark, raw_dir).silver_table)


# -- Gold -------------------------------------------------------------------
order_360 = _mart("order_360")
customer_daily = _mart("customer_daily")
product_daily = _mart("product_daily")
channel_campaign_daily = _mart("channel_campaign_daily")
executive_kpis_daily = _mart("executive_kpis_daily")


def order_line_allocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).order_line_allocation()


def data_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).data_freshness()


def allocation_residuals(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return Q.allocation_residuals(wh.mart("order_360"), wh.order_line_allocation())


def product_revenue_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return Q.product_revenue_reconciliation(
        wh.mart("product_daily"), wh.mart("order_360"), wh.silver_table("silver_order_items")
    )


def gold_quality_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.gold_gate(warehouse(spark, raw_dir))


def gold_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return Q.gold_reconciliation(R.build_marts(wh), wh.silver_table("silver_orders"), wh.state("refund_state"))


def duplicate_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    tables = {n: wh.silver_table(n) for n in SILVER_TABLES if n != "rejected_records"}
    tables.update(R.build_marts(wh))
    return Q.duplicate_key_report(tables)


def gold_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the marts under their SQL names (``gold.order_360`` and so on) and list their columns."""
    marts = R.build_marts(warehouse(spark, raw_dir))
    named_marts.publish_named(spark, marts, f"{shared_dir(spark)}/tillroll/named-marts")
    return named_marts.gold_schema(spark)


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile of all five marts: row count and role per mart and column."""
    wh = warehouse(spark, raw_dir)
    profiles = [
        Q.column_profile(wh.mart(m), keys).select(F.lit(m).alias("mart"), "*") for m, keys in G.MART_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


# -- Publication ---------------------------------------------------------------
def _publisher(spark: SparkSession, raw_dir: str) -> R.Publisher:
    return R.Publisher.for_input(spark, raw_dir)


def silver_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build, gate and publish every Silver table; returns (table_name, row_count)."""
    return _once(
        spark, raw_dir, "silver", lambda: R.silver_refresh(warehouse(spark, raw_dir), _publisher(spark, raw_dir))
    )


def gold_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the marts from published Silver, gate and publish them; returns row counts."""
    silver_refresh(spark, raw_dir)
    return _once(
        spark, raw_dir, "gold", lambda: R.gold_refresh(warehouse(spark, raw_dir), _publisher(spark, raw_dir))
    )


def table_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Built and published row counts of every Silver table and mart."""
    wh = warehouse(spark, raw_dir)
    silver_counts = silver_refresh(spark, raw_dir).withColumnRenamed("row_count", "stored_row_count")
    gold_counts = gold_refresh(spark, raw_dir).withColumnRenamed("row_count", "stored_row_count")
    built = {n: wh.silver_table(n) for n in SILVER_TABLES}
    built.update(R.build_marts(wh))
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("silver" if n in SILVER_TABLES else "gold").alias("layer"), F.lit(n).alias("table_name"), "row_count"
        )
        for n, df in built.items()
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    stored = silver_counts.unionByName(gold_counts)
    df = counts.join(stored, "table_name", "left")
    status = F.when(F.col("layer") == "silver", "INFO").when(
        F.col("stored_row_count") == F.col("row_count"), "PASS"
    ).otherwise("FAIL")
    return df.select(
        "layer",
        "table_name",
        F.col("row_count").cast("bigint"),
        F.col("stored_row_count").cast("bigint"),
        status.alias("status"),
    )


def published_gold_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check the order mart that this session's own refresh published; fails if any check does."""
    gold_refresh(spark, raw_dir)
    return R.published_gold_check(_publisher(spark, raw_dir), DEFAULT_RUN_ID)


def run_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts of this run, stored partitioned by run id (replacing only this run)."""
    gold_refresh(spark, raw_dir)
    return _once(
        spark,
        raw_dir,
        "metrics",
        lambda: R.record_run_metrics(warehouse(spark, raw_dir), _publisher(spark, raw_dir)),
    )


def daily_refresh(spark: SparkSession, raw_dir: str, run_id: str = "daily") -> DataFrame:
    """The full scheduled run for ``run_id`` over everything landed by now; returns the run's metrics."""
    return R.daily_refresh(spark, raw_dir, run_id)


# -- Analytic questions ------------------------------------------------------
revenue_by_channel = _catalog("revenue_by_channel")
refund_rate_by_channel = _catalog("refund_rate_by_channel")
orders_per_day = _catalog("orders_per_day")
order_value_by_channel = _catalog("order_value_by_channel")
fully_refunded_orders = _catalog("fully_refunded_orders")
captured_by_day = _catalog("captured_by_day")
refunds_by_day = _catalog("refunds_by_day")
channel_scorecard = _catalog("channel_scorecard")
active_customers = _catalog("active_customers")
repeat_rate = _catalog("repeat_rate")
repeat_customers_by_channel = _catalog("repeat_customers_by_channel")
revenue_by_customer = _catalog("revenue_by_customer")
support_by_customer = _catalog("support_by_customer")
stockouts = _catalog("stockouts")
revenue_by_category = _catalog("revenue_by_category")
refund_by_category = _catalog("refund_by_category")
top_products = _catalog("top_products")
observed_stockout_rate = _catalog("observed_stockout_rate")
stockout_detail = _catalog("stockout_detail")
campaign_roas = _catalog("campaign_roas")
orders_by_channel_campaign = _catalog("orders_by_channel_campaign")
spend_by_campaign = _catalog("spend_by_campaign")
campaign_scorecard = _catalog("campaign_scorecard")
busiest_days = _catalog("busiest_days")
last_refresh = _catalog("last_refresh")


def revenue_by_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and net revenue per day by the customer segment valid at order time."""
    wh = warehouse(spark, raw_dir)
    return A.revenue_by_segment(
        wh.silver_table("silver_orders"), wh.silver_table("silver_customer_profiles"), wh.mart("order_360")
    )


def answer_question(
    spark: SparkSession, raw_dir: str, question: str = "revenue_by_channel", max_rows: int = A.DEFAULT_MAX_ROWS
) -> DataFrame:
    """Answer a catalog question or a SELECT over the five marts, at most ``max_rows`` rows."""
    wh = warehouse(spark, raw_dir)
    return A.answer_question(R.build_marts(wh), question, max_rows)


def question_benchmark(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every catalog question answered in full, with its row count and a control total."""
    return A.question_benchmark(R.build_marts(warehouse(spark, raw_dir)))


# -- Customer journeys ---------------------------------------------------------
def last_touch_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return J.last_touch_attribution(wh.mart("order_360"), wh.silver_table("silver_orders"), wh.silver_table("silver_web_events"))


def session_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return J.session_funnel(warehouse(spark, raw_dir).silver_table("silver_web_events"))


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    return J.products_bought_together(warehouse(spark, raw_dir).silver_table("silver_order_items"))


def customer_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return J.customer_cohorts(warehouse(spark, raw_dir).mart("order_360"))


def customer_profile_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return J.customer_profile_as_of(wh.silver_table("silver_orders"), wh.silver_table("silver_customer_profiles"))


def promotion_uplift(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return J.promotion_uplift(wh.mart("order_360"), wh.silver_table("silver_promotions"), wh.silver_table("silver_order_promotions"))


def return_reasons(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    tables = ["silver_order_items", "silver_product_categories", "silver_return_events", "silver_support_events"]
    return J.return_reasons(wh.mart("order_360"), *[wh.silver_table(t) for t in tables])


def campaign_reach(spark: SparkSession, raw_dir: str) -> DataFrame:
    return J.campaign_reach(warehouse(spark, raw_dir).silver_table("silver_web_events"))


# -- Stock and demand ------------------------------------------------------------
def cleaned_dispatches(wh: Warehouse) -> DataFrame:
    """All dispatch records, typed and judged; rejected ones are stored with their reason."""
    landed = wh.spark.read.parquet(f"{wh.raw_dir}/dispatch_rows.parquet")
    record = F.to_json(F.struct(*DISPATCH_HEADER), {"ignoreNullFields": "false"}).alias("record")
    rows = B.bronze_records(landed.select("source_file", "source_row_number", "landed_at_utc", record), wh.run_id)
    typed = wh.stored("typed/dispatches", lambda: S.typed_rows(rows, P.DISPATCHES))
    judged = wh.stored(
        "classified/dispatches", lambda: S.classify_typed(typed, P.DISPATCHES, wh.parent_keys, wh.keeper("dispatches"))
    )
    wh.stored("silver/rejected_dispatches", lambda: S.rejected_rows(judged, P.DISPATCHES, wh.clock_lit()))
    return judged


def inventory_cover(spark: SparkSession, raw_dir: str, days: int = 28) -> DataFrame:
    """For how many days the stock of each location lasts."""
    wh = warehouse(spark, raw_dir)
    sent = S.accepted_table(cleaned_dispatches(wh), P.DISPATCHES)
    return P.inventory_cover(wh.silver_table("silver_inventory_snapshots"), sent, days)


def demand_forecast(spark: SparkSession, raw_dir: str, cut_date: dt.date | None = None) -> DataFrame:
    """Units that each product will sell on each of the two weeks after ``cut_date``."""
    return P.demand_forecast(warehouse(spark, raw_dir).order_line_allocation(), cut_date)


# -- Deliveries ------------------------------------------------------------------
def verify_manifest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each delivered or listed file, and whether its digest is the one that the sender lists."""
    files = spark.read.parquet(f"{raw_dir}/landed_files.parquet")
    digests = files.select(F.col("source_file").alias("path"), F.sha2(F.col("content").cast("binary"), 256).alias("sha256"))
    manifest = spark.read.parquet(f"{raw_dir}/delivery_manifest.parquet")
    return _verify_manifest(digests, manifest.withColumnRenamed("source_file", "path"))


def bronze_from_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Records of whole delivered files, appended to the lasting Bronze table, with one row for each broken file."""
    prepare_session(spark)
    files = spark.read.parquet(f"{raw_dir}/landed_files.parquet")
    BronzeStore.for_input(spark, raw_dir).add_files(files, DEFAULT_RUN_ID)
    return delivered_files.file_report(delivered_files.file_records(files))


def delivery_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Take every new delivery into the lasting Bronze table and list what each one has added so far."""
    prepare_session(spark)
    store = BronzeStore.for_input(spark, raw_dir)
    store.add_landed(raw_dir, DEFAULT_RUN_ID)
    store.add_files(spark.read.parquet(f"{raw_dir}/landed_files.parquet"), DEFAULT_RUN_ID)
    return store.ledger().drop("batch")


def backfill_runs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The history as daily runs: what each run stored, and which one the marts are named after."""
    prepare_session(spark)
    return R.backfill_runs(spark, raw_dir, BronzeStore.for_input(spark, raw_dir, "backfill"))


def bronze_dead_letters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw records that are not JSON objects, with counts for their delivery."""
    prepare_session(spark)
    tables = [read_landing(spark, raw_dir, t) for t in JSON_TABLES]
    return D.dead_letters([*tables, spark.read.parquet(f"{raw_dir}/pushed_records.parquet")])


def delivery_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per source and landing day, the records that landed after their business day."""
    prepare_session(spark)
    return D.delivery_lateness(read_landing(spark, raw_dir, "event_records"), read_landing(spark, raw_dir, "order_records"))


def _last_landing(spark: SparkSession, raw_dir: str) -> dt.date:
    """The last UTC date on which anything landed."""
    landed = [read_landing(spark, raw_dir, t).agg(F.max(F.to_date("landed_at_utc"))).first()[0] for t in LANDING_TABLES]
    return max((d for d in landed if d), default=dt.date(1970, 1, 1))


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def gold_changes(spark: SparkSession, raw_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Mart rows that the deliveries of ``as_of`` (default: the last landing day) add, remove or change."""
    prepare_session(spark)
    day = as_of or _last_landing(spark, raw_dir)

    def update() -> DataFrame:
        root = f"{store_root(spark, raw_dir)}/{landing_state(spark, raw_dir)}"
        states = [Warehouse(spark, raw_dir, root=f"{root}/until-{d}", landed_before=_midnight(d)) for d in (day, day + dt.timedelta(days=1))]
        changed = MartUpdate(*states)
        changed.run()
        return changed.changes()

    return _once(spark, raw_dir, f"changes-{day}", update)


def order_status_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long each order stayed in each status."""
    wh = warehouse(spark, raw_dir)
    return D.order_status_history(wh.typed("orders"), wh.silver_table("silver_orders"))


def restated_order_days(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """How orders and revenue of past days have changed since ``as_of`` (default: 30 days before the last landing)."""
    now = warehouse(spark, raw_dir)
    if as_of is None:
        landed = [read_landing(spark, raw_dir, t).agg(F.max(F.to_date("landed_at_utc"))).first()[0] for t in JSON_TABLES]
        as_of = dt.datetime.combine(max(d for d in landed if d) - dt.timedelta(days=30), dt.time(), dt.timezone.utc)
    root = f"{store_root(spark, raw_dir)}/as-of-{as_of:%Y%m%dT%H%M%S}"
    then = _once(
        spark, raw_dir, root, lambda: Warehouse(spark, raw_dir, root=root, landed_before=as_of).mart("order_360")
    )
    return D.restated_days(then, now.mart("order_360"), as_of.date().isoformat())
