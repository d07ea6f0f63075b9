"""Brings the marts up to date by rebuilding only what new deliveries affect.

Two states of Silver are compared: the one that the stored marts were built from, and
the one with the new deliveries. Rows that differ name the orders, customer-days,
product-days, campaign cells and dates whose mart rows can differ. Only these are built,
by the same functions as a full build, from the Silver rows that they depend on; all
other mart rows are taken over.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parse import utc_date
from tillroll.plans import gold as G
from tillroll.plans.warehouse import Warehouse

# Columns that tell about a run rather than about the business.
_RUN_COLUMNS = {"pipeline_run_id", "data_freshness_utc"}
_LINEAGE = {"source_file", "source_row_number"}


def _all(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _matching(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (or, with ``left_anti``, is not); NULL equals NULL."""
    named = keys.select(*[F.col(c).alias(f"_key_{c}") for c in keys.columns])
    same: Column = reduce(Column.__and__, [df[c].eqNullSafe(named[f"_key_{c}"]) for c in keys.columns])
    return df.join(named, same, how)


def differing_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two tables holds, or holds more often."""
    columns = [c for c in new.columns if c not in _LINEAGE]
    sides = old.select(*columns, F.lit(-1).alias("_side")).unionByName(new.select(*columns, F.lit(1).alias("_side")))
    return sides.groupBy(*columns).agg(F.sum("_side").alias("_side")).where("_side <> 0").drop("_side")


class MartUpdate:
    """Marts of ``before``, brought to the state of ``after``'s Silver and stored as ``after``'s marts."""

    def __init__(self, before: Warehouse, after: Warehouse):
        self.before, self.after = before, after
        self._affected: dict[str, DataFrame] = {}
        self._rebuilt: dict[str, DataFrame] = {}

    # -- what differs ------------------------------------------------------
    def _stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.after.stored(f"changes/{name}", build)

    def _differing(self, table: str) -> DataFrame:
        return self._stored(table, lambda: differing_rows(self.before.silver_table(table), self.after.silver_table(table)))

    def _both(self, table: str) -> DataFrame:
        old, new = self.before.silver_table(table), self.after.silver_table(table)
        return old.unionByName(new)

    def _touched_orders(self) -> DataFrame:
        """Orders with other lines, promotions or events, and all orders of customers whose orders differ.

        The latter may lose or gain the flag of a customer's first order.
        """
        parts = ["silver_orders", "silver_order_items", "silver_order_promotions", "payment_state", "refund_state", "return_state"]
        own = _all(*[self._differing(t).select("order_id") for t in parts])
        customers = self._differing("silver_orders").select("customer_id").distinct()
        theirs = _matching(self._both("silver_orders"), customers).select("order_id")
        return self._stored("orders", lambda: own.unionByName(theirs).distinct())

    # -- rebuilding ----------------------------------------------------------
    def _facts(self) -> DataFrame:
        """Facts of the touched orders as they are now; all facts are stored as those of ``after``."""
        touched, silver = self._touched_orders(), self.after.silver_table
        owners = _matching(silver("silver_orders"), touched).select("customer_id").distinct()

        def needed(table: str) -> DataFrame:
            # A customer's first order is found among all of them.
            return _matching(silver(table), owners if table == "silver_orders" else touched)

        new = self._stored("facts", lambda: _matching(G.order_facts(needed), touched))
        self.after.stored("gold/order_facts", lambda: _matching(self.before.order_facts(), touched, "left_anti").unionByName(new))
        lines = self._stored("lines", lambda: G.order_line_allocation(needed, new))
        self.after.stored(
            "gold/order_line_allocation",
            lambda: _matching(self.before.order_line_allocation(), touched, "left_anti").unionByName(lines),
        )
        return new

    def _customer_days(self, facts: DataFrame) -> DataFrame:
        """Customer-days whose orders, refunds, returns or tickets differ, and all days of customers with another first order."""
        owners = facts.select("order_id", "customer_id").distinct()
        closed = _all(*[self._both(t).select("order_id", "status_occurred_at_utc") for t in ("refund_state", "return_state")])
        events = closed.join(owners, "order_id").select("customer_id", utc_date(F.col("status_occurred_at_utc")).alias("metric_date"))
        tickets = self._differing("silver_support_events").select("customer_id", utc_date(F.col("occurred_at_utc")).alias("metric_date"))
        days = _all(facts.select("customer_id", F.col("order_date").alias("metric_date")), events, tickets)

        first = [
            _matching(wh.order_facts(), owners.select("customer_id").distinct()).groupBy("customer_id").agg(F.min("order_date").alias("day"))
            for wh in (self.before, self.after)
        ]
        moved = differing_rows(*first).select("customer_id").distinct()
        return days.unionByName(_matching(self.before.mart("customer_daily"), moved).select(*days.columns))

    def _product_days(self) -> DataFrame:
        """Product-days whose lines or stock differ, and all days of products with other categories."""
        touched = self._touched_orders()
        lines = _all(*[_matching(wh.order_line_allocation(), touched).select("product_id", "metric_date") for wh in (self.before, self.after)])
        stock = self._differing("silver_inventory_snapshots").select("product_id", F.col("snapshot_date").alias("metric_date"))
        renamed = self._differing("silver_product_categories").select("product_id").distinct()
        return _all(lines, stock, _matching(self.before.mart("product_daily"), renamed).select("product_id", "metric_date"))

    def _campaign_cells(self) -> DataFrame:
        """Campaign cells whose spend, sessions or attributed orders differ."""
        web = _matching(self._both("silver_web_events"), self._touched_orders()).drop(*_LINEAGE)
        web = _all(web, self._differing("silver_web_events")).where("campaign_id is not null")
        cell = ["metric_date", F.col("channel").alias("sales_channel"), "campaign_id"]
        spend = self._differing("silver_campaign_spend").withColumn("metric_date", F.col("spend_date")).select(*cell)
        return spend.unionByName(web.withColumn("metric_date", utc_date(F.col("occurred_at_utc"))).select(*cell))

    def _replace(self, mart: str, keys: DataFrame, build: Callable[[DataFrame], DataFrame]) -> None:
        """Build the mart's rows for ``keys`` anew, and take all others over."""
        affected = self._affected[mart] = self._stored(f"keys/{mart}", lambda: keys.select(*G.MART_KEYS[mart]).distinct())
        new = self._rebuilt[mart] = self._stored(f"marts/{mart}", lambda: _matching(build(affected), affected))
        kept = _matching(self.before.mart(mart), affected, "left_anti")
        if mart == "executive_kpis_daily":
            kept = kept.drop("data_freshness_utc").crossJoin(self.after.data_freshness()).select(*new.columns)  # one row
        self.after.stored(f"gold/{mart}", lambda: kept.unionByName(new))

    def run(self) -> None:
        """Bring all five marts up to date. A stopped run is started again from the same two states."""
        after, run_id = self.after, self.after.run_id
        new_facts, touched = self._facts(), self._touched_orders()
        facts = self._stored("facts-of-both", lambda: _matching(self.before.order_facts(), touched).unionByName(new_facts))
        self._replace("order_360", touched, lambda _: G.order_360(new_facts, run_id))

        def customers(days: DataFrame) -> DataFrame:
            people = days.select("customer_id").distinct()
            tickets = lambda t: _matching(after.silver_table(t), people) if t == "silver_support_events" else after.silver_table(t)
            return G.customer_daily(tickets, _matching(after.order_facts(), people), run_id)

        def products(days: DataFrame) -> DataFrame:
            stock_days = days.withColumnRenamed("metric_date", "snapshot_date")
            stock = lambda t: _matching(after.silver_table(t), stock_days) if t == "silver_inventory_snapshots" else after.silver_table(t)
            return G.product_daily(stock, after.order_facts(), _matching(after.order_line_allocation(), days), run_id)

        def campaigns(cells: DataFrame) -> DataFrame:
            def within(table: str) -> DataFrame:
                rows, dated = after.silver_table(table), cells.withColumnRenamed("sales_channel", "channel")
                if table == "silver_campaign_spend":
                    return _matching(rows, dated.withColumnRenamed("metric_date", "spend_date"))
                return _matching(rows.withColumn("metric_date", utc_date(F.col("occurred_at_utc"))), dated).drop("metric_date")

            return G.channel_campaign_daily(within, after.order_facts(), run_id)

        def kpis(dates: DataFrame) -> DataFrame:
            ordered = _matching(after.order_facts(), dates.withColumnRenamed("metric_date", "order_date"))
            people, goods = [_matching(after.mart(m), dates) for m in ("customer_daily", "product_daily")]
            return G.executive_kpis_daily(ordered, people, goods, after.data_freshness(), run_id)

        self._replace("customer_daily", self._customer_days(facts), customers)
        self._replace("product_daily", self._product_days(), products)
        self._replace("channel_campaign_daily", self._campaign_cells(), campaigns)
        dates = [facts.select(F.col("order_date").alias("metric_date"))]
        dates += [self._affected[m].select("metric_date") for m in ("customer_daily", "product_daily")]
        self._replace("executive_kpis_daily", _all(*dates), kpis)

    def changes(self) -> DataFrame:
        """``(mart, row_key, change)`` for every mart row that was added, removed or changed."""
        parts = []
        for mart, rebuilt in self._rebuilt.items():
            keys = G.MART_KEYS[mart]
            values = F.struct(*[c for c in rebuilt.columns if c not in _RUN_COLUMNS]).alias("row")
            key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]).alias("row_key")
            old = _matching(self.before.mart(mart), self._affected[mart]).select(key, values.alias("old"))
            both = old.join(rebuilt.select(key, values.alias("new")), "row_key", "full")
            change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
            parts.append(both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.lit(mart).alias("mart"), "row_key", change.alias("change")))
        return _all(*parts)
