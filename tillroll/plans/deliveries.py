"""Reports on what was delivered: broken records, late records, and days restated since."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.json_text import with_json_fault
from tillroll.functions.parse import parse_timestamp_utc
from tillroll.functions.records import source_name

DELIVERY = ["source_file", "landed_at_utc"]
RECORD = [*DELIVERY, "source_row_number"]

# The time that dates a record, per source with a business day.
BUSINESS_TIMES = {
    "payment_events.json": "occurred_at_utc",
    "refund_events.json": "occurred_at_utc",
    "return_events.json": "occurred_at_utc",
    "support_events.json": "occurred_at_utc",
    "web_events.json": "occurred_at_utc",
    "orders.json": "ordered_at_utc",
}


def dead_letters(tables: list[DataFrame]) -> DataFrame:
    """Raw records that are not one JSON object, with the size of their delivery and its broken records."""
    records = reduce(DataFrame.unionByName, [t.select(*RECORD, "record") for t in tables])
    read = with_json_fault(records, F.col("record"), "reason")
    once = read.groupBy(*RECORD).agg(F.max("reason").alias("reason"))
    deliveries = once.groupBy(*DELIVERY).agg(F.count("*").alias("delivery_records"), F.count("reason").alias("delivery_broken"))
    broken = read.where("reason is not null").dropDuplicates(RECORD)
    return broken.join(deliveries, DELIVERY).select(*RECORD, "reason", "record", "delivery_records", "delivery_broken")


def delivery_lateness(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per source and landing day: records, undated ones, late ones, and the greatest delay in days."""
    records = events.select(*RECORD, "record").unionByName(orders.select(*RECORD, "record"))
    named = records.withColumn("source_name", source_name(F.col("source_file"))).where(F.col("source_name").isin(list(BUSINESS_TIMES)))
    fields = F.from_json("record", "occurred_at_utc string, ordered_at_utc string, payload string")
    inner = F.from_json(fields["payload"], "occurred_at_utc string, ordered_at_utc string")
    of = lambda name: F.coalesce(fields[name], inner[name])
    time = F.when(F.col("source_name") == "orders.json", of("ordered_at_utc")).otherwise(of("occurred_at_utc"))
    dated = named.select("source_name", *RECORD, F.to_date(parse_timestamp_utc(time)).alias("day")).distinct()
    landed = F.to_date("landed_at_utc")
    late = F.datediff(landed, "day")
    return dated.groupBy("source_name", landed.alias("landed_date")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("day").isNull()).alias("undated_records"),
        F.count_if(late > 0).alias("late_records"),
        F.greatest(F.coalesce(F.max(late), F.lit(0)), F.lit(0)).alias("max_days_late"),
    )


def restated_days(then: DataFrame, now: DataFrame, before: str) -> DataFrame:
    """Orders and revenue per order date before ``before``, in an earlier and in the present order mart."""
    one = then.select("order_id", "order_date", F.col("net_revenue").alias("r_then"), F.lit(1).alias("then"))
    two = now.select("order_id", "order_date", F.col("net_revenue").alias("r_now"), F.lit(1).alias("now"))
    both = one.join(two, ["order_id", "order_date"], "full").where(F.col("order_date") < F.lit(before).cast("date"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)")
    return both.groupBy("order_date").agg(
        F.count("then").alias("orders_then"),
        F.count("now").alias("orders_now"),
        total("r_then").alias("net_revenue_then"),
        total("r_now").alias("net_revenue_now"),
        F.count_if(F.col("then").isNull() | F.col("now").isNull() | ~F.col("r_then").eqNullSafe(F.col("r_now"))).alias("changed_orders"),
    )


def order_status_history(copies: DataFrame, orders: DataFrame) -> DataFrame:
    """How long each of ``orders`` stayed in each status, from all typed ``copies`` of its record.

    Of copies with the same update time, the one counts that the current orders would
    take. Neighbouring copies with one status form a period; the last one is open.
    """
    known = copies.where("status is not null and updated_at_utc is not null").join(orders.select("order_id"), "order_id", "left_semi")
    preferred = F.struct(-F.unix_micros("bronze_ingested_at_utc"), "source_file", -F.col("source_row_number"))
    updates = known.groupBy("order_id", "updated_at_utc").agg(F.min_by("status", preferred).alias("status"))
    in_time = Window.partitionBy("order_id").orderBy("updated_at_utc")
    turns = updates.withColumn("before", F.lag("status").over(in_time)).where("before is null or before <> status")
    periods = turns.select(
        "order_id",
        F.row_number().over(in_time).alias("period_number"),
        "status",
        F.col("updated_at_utc").alias("from_utc"),
        F.lead("updated_at_utc").over(in_time).alias("to_utc"),
    )
    return periods.withColumn("hours", (F.unix_micros("to_utc") - F.unix_micros("from_utc")) / F.lit(3_600_000_000.0))
