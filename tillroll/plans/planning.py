"""Stock and demand: how long goods last, and what will sell."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.silver import Dedup, Entity, Field, Reference, Rule

# A CSV source beside the warehouse's own ones, cleaned by the same rules.
DISPATCHES = Entity(
    "dispatches",
    [Field("dispatch_id"), Field("product_id"), Field("location_id"), Field("dispatched_at_utc", "ts"), Field("quantity", "whole")],
    [
        Dedup(["dispatch_id"], "dispatch_id"),
        Rule("missing_required_field", lambda: F.col("dispatch_id").isNull() | F.col("dispatched_at_utc").isNull()),
        Rule("quantity_must_be_positive_integer", lambda: F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        Reference("product_id", "products", "invalid_product_reference"),
    ],
    ["dispatch_id", "product_id", "location_id", "dispatched_at_utc", "quantity"],
)


def inventory_cover(snapshots: DataFrame, dispatches: DataFrame, days: int = 28) -> DataFrame:
    """For how many days each location's latest stock of a product lasts at the sales of the ``days`` before."""
    place = ["product_id", "location_id"]
    stock = snapshots.groupBy(*place).agg(F.max(F.struct("snapshot_date", "available_quantity")).alias("last"))
    stock = stock.select(*place, F.col("last.snapshot_date").alias("stock_date"), F.col("last.available_quantity").alias("available_quantity"))
    sold = dispatches.groupBy(*place, F.to_date("dispatched_at_utc").alias("day")).agg(F.sum("quantity").alias("units"))
    same = [stock[c].eqNullSafe(sold[c]) for c in place]
    recent = sold["day"].between(F.date_sub(stock["stock_date"], days - 1), stock["stock_date"])
    units = F.coalesce(F.sum("units"), F.lit(0)).cast("bigint")
    covered = stock.join(sold, [*same, recent], "left").groupBy(stock["product_id"], stock["location_id"], "stock_date", "available_quantity")
    cover = F.col("available_quantity").cast("double") * days / F.nullif("units_sold", F.lit(0))
    return covered.agg(units.alias("units_sold")).withColumn("days_of_cover", cover)


def _rates(daily: DataFrame, cut: dt.date, first: dt.date) -> DataFrame:
    """Each product's mean daily units up to ``cut``: over four weeks, over all time, and that of all products."""
    known = daily.where(F.col("metric_date") <= F.lit(cut))
    days = (cut - first).days + 1
    late = F.col("metric_date") > F.date_sub(F.lit(cut), 28)
    rates = known.groupBy("product_id").agg(
        (F.coalesce(F.sum(F.when(late, F.col("units"))), F.lit(0)) / min(28, days)).alias("recent"), (F.sum("units") / days).alias("lasting")
    )
    return rates.crossJoin(rates.agg(F.avg("lasting").alias("usual")))  # one row


def _next_days(rates: DataFrame, cut: dt.date, days: int) -> DataFrame:
    ahead = F.sequence(F.lit(cut + dt.timedelta(days=1)), F.lit(cut + dt.timedelta(days=days)))
    return rates.withColumn("forecast_date", F.explode(ahead))


def _weekday_shares(daily: DataFrame, cut: dt.date, first: dt.date) -> Column:
    """How much more or less than on other days is sold on each weekday, over whole weeks up to ``cut``.

    With few units sold, chance makes most of the difference, so it counts for less.
    """
    weeks = ((cut - first).days + 1) // 7
    start = cut - dt.timedelta(days=7 * weeks)
    sold = daily.where((F.col("metric_date") <= F.lit(cut)) & (F.col("metric_date") > F.lit(start)))
    units = {r.d: float(r.u) for r in sold.groupBy(F.weekday("metric_date").alias("d")).agg(F.sum("units").alias("u")).collect()}
    mean = sum(units.values()) / 7
    shares = [1 + (units.get(d, 0.0) / mean - 1) * mean / (mean + 500) if mean else 1.0 for d in range(7)]
    return F.element_at(F.array(*[F.lit(x) for x in shares]), F.weekday("forecast_date") + 1)


def demand_forecast(lines: DataFrame, cut_date: dt.date | None = None, days: int = 14, trials: int = 3) -> DataFrame:
    """Units that each product will sell on each of the ``days`` after ``cut_date``, and what it did sell.

    ``lines`` has product_id, metric_date and quantity. A forecast is a weighted sum of the
    product's recent and lasting mean and the mean of all products, times the weekday's
    share. The weights are those that would have been best at up to ``trials`` earlier
    cuts, so a product with few sales leans on the others as far as that has helped
    before. Nothing sold after ``cut_date`` plays a part. By default that is ``days``
    before the last sale.
    """
    daily = lines.groupBy("product_id", "metric_date").agg(F.sum("quantity").cast("bigint").alias("units"))
    first, last = daily.agg(F.min("metric_date"), F.max("metric_date")).first()
    first, last = first or dt.date(1970, 1, 1), last or dt.date(1970, 1, 1)
    cut = cut_date or last - dt.timedelta(days=days)
    means = ["recent", "lasting", "usual"]

    def expected(at: dt.date) -> DataFrame:
        share = _weekday_shares(daily, at, first)
        ahead = _next_days(_rates(daily, at, first), at, days)
        return ahead.select("product_id", "forecast_date", *[(F.col(m).cast("double") * share).alias(m) for m in means])

    def with_actual(ahead: DataFrame) -> DataFrame:
        return ahead.join(daily.withColumnRenamed("metric_date", "forecast_date"), ["product_id", "forecast_date"], "left")

    # Least squares over all products and trials; without much history, all three means count about alike.
    squares, products = 20 * np.eye(3), 20 * np.array([0.3, 0.4, 0.3])
    for k in range(1, trials + 1):
        at = cut - dt.timedelta(days=days * k)
        if (at - first).days < 27:
            break
        sold = F.coalesce("units", F.lit(0)).cast("double")
        pairs = [F.sum(F.col(a) * (sold if b is None else F.col(b))) for a in means for b in [*means, None]]
        sums = np.array([x or 0.0 for x in with_actual(expected(at)).agg(*pairs).first()]).reshape(3, 4)
        squares, products = squares + sums[:, :3], products + sums[:, 3]
    weights = np.linalg.solve(squares, products)

    forecast = sum((F.col(m) * float(w) for m, w in zip(means, weights)), F.lit(0.0))
    actual = F.when(F.col("forecast_date") <= F.lit(last), F.coalesce("units", F.lit(0)))
    return with_actual(expected(cut)).select(
        "product_id", "forecast_date", F.greatest(forecast, F.lit(0.0)).alias("forecast_units"), actual.alias("actual_units")
    )
