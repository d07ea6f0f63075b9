"""The warehouse over one landing folder: layers built once, written, then reused.

Every layer is a plain DataFrame function of the layer below. The warehouse
materialises each layer boundary (Bronze, each classified Silver entity, the
state tables, the marts) as Parquet under the shared folder the cluster names
in ``spark.checkpoint.dir``. That cuts lineage, so a lost executor recomputes
from the last written table, not from the raw files, and later queries read
compact, pruned Parquet instead of re-running the cascade of reference checks.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.calendar import calendar_gaps
from tillroll.operators.state import latest_state
from tillroll.plans import gold as G
from tillroll.plans import silver as S
from tillroll.session import prepare_session, store_root
from tillroll.sources import bronze as B
from tillroll.sources.bronze_store import BronzeStore
from tillroll.sources.landing import SOURCE_BY_ENTITY, landing_state

DEFAULT_RUN_ID = "adhoc"

# Current state of each event log: state table -> (log entity, identity, carried columns).
STATE_TABLES = {
    "payment_state": ("payment_events", "payment_id", ["order_id", "amount"]),
    "refund_state": ("refund_events", "refund_id", ["order_id", "amount"]),
    "return_state": ("return_events", "return_id", ["order_id"]),
    "support_state": ("support_events", "ticket_id", ["customer_id", "order_id", "reason"]),
}


class Warehouse:
    """Layers over the landing tables in ``raw_dir``, built lazily and written once."""

    _open: dict[tuple, Warehouse] = {}
    _open_guard = threading.Lock()

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        run_id: str | None = DEFAULT_RUN_ID,
        clock: dt.datetime | None = None,
        root: str | None = None,
        bronze_store: BronzeStore | None = None,
        landed_before: dt.datetime | None = None,
    ):
        self.spark = prepare_session(spark)
        self.raw_dir = raw_dir.rstrip("/")
        self.run_id = run_id
        now = clock or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        self.clock = now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)
        self.root = root or f"{store_root(spark, raw_dir)}/{run_id}"
        self._bronze_store = bronze_store or BronzeStore.for_input(spark, raw_dir)
        self.landed_before = landed_before
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._locks_guard = threading.Lock()

    @classmethod
    def open(cls, spark: SparkSession, raw_dir: str, run_id: str = DEFAULT_RUN_ID) -> Warehouse:
        """This application's warehouse for what ``raw_dir`` holds now, built on first use."""
        state = landing_state(spark, raw_dir)
        key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"), run_id, state)
        with cls._open_guard:
            if key not in cls._open:
                cls._open[key] = cls(spark, raw_dir, run_id, root=f"{store_root(spark, raw_dir)}/{run_id}/{state}")
            prepare_session(spark)
            return cls._open[key]

    # -- materialisation -------------------------------------------------
    def stored(self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
        """Write ``build()`` to the store once and return the written table.

        Safe to call from several threads: a table being written by one thread
        is waited for, not written twice.
        """
        with self._lock(name):
            if name not in self._tables:
                path = f"{self.root}/{name}"
                writer = build().write.mode("overwrite")
                if partition_by:
                    writer = writer.partitionBy(partition_by)
                writer.parquet(path)
                self._tables[name] = self.spark.read.parquet(path)
        return self._tables[name]

    @staticmethod
    def in_parallel(steps: list[Callable[[], object]]) -> None:
        """Run independent build steps concurrently; Spark schedules their jobs side by side."""
        if len(steps) <= 1:
            for step in steps:
                step()
            return
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            for future in [pool.submit(step) for step in steps]:
                future.result()

    def prefetch(self, *table_names: str) -> None:
        """Materialise several Silver tables concurrently."""
        self.in_parallel([lambda n=n: self.silver_table(n) for n in table_names])

    def clock_lit(self) -> Column:
        return F.lit(self.clock).cast("timestamp")

    # -- Bronze ----------------------------------------------------------
    def _lock(self, name: str) -> threading.Lock:
        with self._locks_guard:
            return self._locks.setdefault(name, threading.Lock())

    def bronze(self) -> DataFrame:
        """Bronze over every landed record: the lasting table, after taking in what is new."""
        with self._lock("bronze"):
            if "bronze" not in self._tables:
                self._bronze_store.add_landed(self.raw_dir, self.run_id)
                rows = self._bronze_store.records(whole_files=False).select(*B.BRONZE_COLUMNS, B.PARTITION_COLUMN)
                if self.landed_before is not None:
                    rows = rows.where(F.col("ingested_at_utc") < F.lit(self.landed_before))
                self._tables["bronze"] = rows
        return self._tables["bronze"]

    def source_rows(self, entity: str) -> DataFrame:
        """Bronze rows of one source; the partition filter prunes the other sources."""
        return self.bronze().filter(F.col(B.PARTITION_COLUMN) == SOURCE_BY_ENTITY[entity].name)

    # -- Silver ----------------------------------------------------------
    def typed(self, entity: str) -> DataFrame:
        """The source's Bronze rows with fields read from JSON and typed, written once.

        JSON parsing is the dominant cost of Silver; the rules read this narrow
        table (twice: rows and dedup winners) instead of parsing twice.
        """
        spec = S.ENTITIES[entity]
        return self.stored(f"typed/{entity}", lambda: S.typed_rows(self.source_rows(entity), spec))

    def classified(self, entity: str) -> DataFrame:
        spec = S.ENTITIES[entity]
        if f"classified/{entity}" not in self._tables:
            self.bronze()
            self.in_parallel(
                [lambda: self.typed(entity)] + [lambda p=p: self.classified(p) for p in sorted(set(spec.parents))]
            )
        return self.stored(
            f"classified/{entity}",
            lambda: S.classify_typed(self.typed(entity), spec, self.parent_keys, self.keeper(entity)),
        )

    def keeper(self, entity: str) -> Callable[[str, DataFrame], DataFrame]:
        """Stores what the rules of ``entity`` look up."""
        return lambda name, df: self.stored(f"lookups/{entity}/{name}", lambda: df)

    def parent_keys(self, parent: str) -> DataFrame:
        key = S.PARENT_KEYS[parent]
        return self.silver(parent).select(key)

    def silver(self, entity: str) -> DataFrame:
        """Accepted rows of one Silver entity, in its declared columns."""
        return S.accepted_table(self.classified(entity), S.ENTITIES[entity])

    def rejects(self, entity: str) -> DataFrame:
        return S.rejected_rows(self.classified(entity), S.ENTITIES[entity], self.clock_lit())

    def rejected_records(self) -> DataFrame:
        """The reject ledger over all 19 sources."""

        def build() -> DataFrame:
            self.in_parallel([lambda e=e: self.classified(e) for e in S.BUILD_ORDER])
            parts = [self.rejects(e) for e in S.BUILD_ORDER]
            out = parts[0]
            for part in parts[1:]:
                out = out.unionByName(part)
            return out

        return self.stored("silver/rejected_records", build)

    def state(self, name: str) -> DataFrame:
        log, identity, carry = STATE_TABLES[name]
        return self.stored(f"silver/{name}", lambda: latest_state(self.silver(log), identity, carry))

    def missing_inventory(self) -> DataFrame:
        return self.stored(
            "silver/missing_inventory",
            lambda: calendar_gaps(
                self.silver("inventory_snapshots"), ["product_id", "location_id"], "snapshot_date"
            ),
        )

    def silver_table(self, table_name: str) -> DataFrame:
        """Any Silver table by its published name (silver_orders, payment_state, ...)."""
        if table_name.startswith("silver_") and table_name[len("silver_") :] in S.ENTITIES:
            return self.silver(table_name[len("silver_") :])
        if table_name in STATE_TABLES:
            return self.state(table_name)
        if table_name == "missing_inventory":
            return self.missing_inventory()
        if table_name == "rejected_records":
            return self.rejected_records()
        raise KeyError(table_name)

    # -- Gold ------------------------------------------------------------
    def order_facts(self) -> DataFrame:
        """Exact, unrounded order measures behind order_360 (internal)."""

        def build() -> DataFrame:
            self.prefetch(
                "silver_orders",
                "silver_order_items",
                "silver_order_promotions",
                "payment_state",
                "refund_state",
                "return_state",
            )
            return G.order_facts(self.silver_table)

        return self.stored("gold/order_facts", build)

    def order_line_allocation(self) -> DataFrame:
        return self.stored(
            "gold/order_line_allocation", lambda: G.order_line_allocation(self.silver_table, self.order_facts())
        )

    def data_freshness(self) -> DataFrame:
        def build() -> DataFrame:
            self.prefetch("silver_orders", *[f"silver_{log}" for log in S.EVENT_LOGS])
            return G.data_freshness(self.silver_table)

        return self.stored("gold/data_freshness", build)

    def mart(self, name: str) -> DataFrame:
        """A built mart, in its published column types, stamped with this run id."""
        return self.stored(f"gold/{name}", lambda: self._build_mart(name))

    def _build_mart(self, name: str) -> DataFrame:
        facts = self.order_facts()
        if name == "order_360":
            return G.order_360(facts, self.run_id)
        if name == "customer_daily":
            self.prefetch("refund_state", "return_state", "silver_support_events")
            return G.customer_daily(self.silver_table, facts, self.run_id)
        if name == "product_daily":
            self.in_parallel(
                [
                    self.order_line_allocation,
                    lambda: self.prefetch(
                        "silver_order_promotions", "silver_inventory_snapshots", "silver_product_categories"
                    ),
                ]
            )
            return G.product_daily(self.silver_table, facts, self.order_line_allocation(), self.run_id)
        if name == "channel_campaign_daily":
            self.prefetch("silver_campaign_spend", "silver_web_events")
            return G.channel_campaign_daily(self.silver_table, facts, self.run_id)
        if name == "executive_kpis_daily":
            self.in_parallel(
                [lambda: self.mart("customer_daily"), lambda: self.mart("product_daily"), self.data_freshness]
            )
            return G.executive_kpis_daily(
                facts, self.mart("customer_daily"), self.mart("product_daily"), self.data_freshness(), self.run_id
            )
        raise KeyError(name)

    def build_all(self) -> None:
        """Materialise every Silver table and mart, independent ones concurrently."""
        self.in_parallel([lambda n=n: self.silver_table(n) for n in SILVER_TABLES])
        self.in_parallel([lambda m=m: self.mart(m) for m in G.MARTS] + [self.order_line_allocation])


SILVER_TABLES = [f"silver_{e}" for e in S.BUILD_ORDER] + list(STATE_TABLES) + [
    "missing_inventory",
    "rejected_records",
]
