"""Reusable operators against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.operators.calendar import calendar_gaps
from tillroll.operators.state import latest_state

T0 = dt.datetime(2026, 7, 1, 12, 0, 0)


def _rows(spark, rows):
    schema = (
        "raw_record_id string, k string, t timestamp, bronze_ingested_at_utc timestamp, "
        "source_file string, source_row_number bigint"
    )
    return cleaning.start(spark.createDataFrame(rows, schema))


def _brute_dedup(rows):
    """Winner per key: latest t (NULL last), latest ingestion, smallest file, largest row."""
    winners = {}
    for key, group in itertools.groupby(sorted(rows, key=lambda r: str(r[1])), key=lambda r: r[1]):
        group = list(group)
        best = sorted(
            group,
            key=lambda r: (r[2] is None, -(r[2].timestamp() if r[2] else 0), -r[3].timestamp(), r[4], -r[5]),
        )[0]
        winners[key] = best[0]
    return set(winners.values())


def test_dedup_matches_brute_force_with_null_keys_and_ties(spark):
    h = dt.timedelta(hours=1)
    rows = [
        ("r1", "A", T0, T0, "f1", 1),
        ("r2", "A", T0 + h, T0, "f1", 2),  # latest time wins
        ("r3", "A", None, T0 + 5 * h, "f1", 3),  # NULL time sorts last
        ("r4", "B", T0, T0, "f2", 1),
        ("r5", "B", T0, T0 + h, "f1", 1),  # tie on time, later ingestion wins
        ("r6", "C", T0, T0, "f2", 9),
        ("r7", "C", T0, T0, "f1", 1),  # tie, smaller file wins
        ("r8", "D", T0, T0, "f1", 1),
        ("r9", "D", T0, T0, "f1", 4),  # tie, larger row wins
        ("r10", None, T0, T0, "f1", 5),  # NULL keys form one group
        ("r11", None, T0, T0, "f1", 6),
        ("r12", "E", None, T0, "f1", 1),  # a lone row always wins
    ]
    out = cleaning.dedup(_rows(spark, rows), ["k"], "k", "t")
    kept = {r.raw_record_id for r in cleaning.accepted(out).collect()}
    assert kept == _brute_dedup(rows)
    losers = {r.raw_record_id: (r._reason, r._dedup_key) for r in cleaning.rejected(out).collect()}
    assert losers["r1"] == ("duplicate_k", "A")
    assert losers["r10"] == ("duplicate_k", None)


def test_dedup_ignores_rows_already_rejected(spark):
    rows = [("r1", "A", T0, T0, "f1", 1), ("r2", "A", T0, T0, "f1", 2)]
    df = cleaning.reject_when(_rows(spark, rows), F.col("source_row_number") == 2, "bad")
    out = cleaning.dedup(df, ["k"], "k", "t")
    got = {r.raw_record_id: r._reason for r in out.collect()}
    assert got == {"r1": None, "r2": "bad"}


def test_first_failing_rule_names_the_reason(spark):
    rows = [("r1", None, None, T0, "f", 1), ("r2", "x", None, T0, "f", 2), ("r3", "x", T0, T0, "f", 3)]
    df = _rows(spark, rows)
    df = cleaning.reject_when(df, F.col("k").isNull(), "missing_k")
    df = cleaning.reject_when(df, F.col("t").isNull() | F.col("k").isNull(), "missing_t")
    got = {r.raw_record_id: r._reason for r in df.collect()}
    assert got == {"r1": "missing_k", "r2": "missing_t", "r3": None}


def test_reference_modes(spark):
    child = cleaning.start(
        spark.createDataFrame(
            [("a", "P1"), ("b", None), ("c", "P9"), ("d", "STORE-9"), ("e", "WH-1"), ("f", "")],
            "raw_record_id string, fk string",
        )
    )
    parents = spark.createDataFrame([("P1",), ("STORE-1",)], "key string")
    req = {r.raw_record_id: r._reason for r in cleaning.check_reference(child, "fk", parents, "bad").collect()}
    assert req == {"a": None, "b": "bad", "c": "bad", "d": "bad", "e": "bad", "f": "bad"}
    opt = {r.raw_record_id: r._reason for r in cleaning.check_reference(child, "fk", parents, "bad", "optional").collect()}
    assert opt == {"a": None, "b": None, "c": "bad", "d": "bad", "e": "bad", "f": "bad"}
    pre = {
        r.raw_record_id: r._reason
        for r in cleaning.check_reference(child, "fk", parents, "bad", "store_prefix").collect()
    }
    assert pre == {"a": None, "b": None, "c": None, "d": "bad", "e": None, "f": None}


def test_comparing_only_repeated_keys_gives_the_same_winners(spark):
    rows = [(f"r{i}", None if i % 7 == 0 else str(i % 40), T0 + dt.timedelta(hours=i % 5), T0, "f", i) for i in range(60)]
    df = cleaning.reject_when(_rows(spark, rows), F.col("source_row_number") % 11 == 0, "bad")
    repeated = cleaning.repeated_keys(df, ["k"])
    assert 0 < repeated.count() < df.select("k").distinct().count()
    got = cleaning.dedup_repeated(df, ["k"], "k", "t", repeated)
    assert sorted(map(str, got.collect())) == sorted(map(str, cleaning.dedup(df, ["k"], "k", "t").collect()))


def test_rows_are_not_shuffled_to_find_few_unknown_references(spark, scratch):
    spark.range(30000).selectExpr("concat('r', id) raw_record_id", "concat('p', id) fk").write.parquet(f"{scratch}/rows")
    spark.range(1, 30000).selectExpr("concat('p', id) key").write.parquet(f"{scratch}/parents")
    rows, parents = cleaning.start(spark.read.parquet(f"{scratch}/rows")), spark.read.parquet(f"{scratch}/parents")
    cleaning.unknown_values(rows, "fk", parents).write.parquet(f"{scratch}/unknown")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # the parents are larger
    try:
        checked = cleaning.check_reference(rows, "fk", parents, "bad", unknown=spark.read.parquet(f"{scratch}/unknown"))
        plan = checked._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan
        assert [r.fk for r in cleaning.rejected(checked).collect()] == ["p0"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_latest_state_orders_by_time_then_ingestion_then_id(spark):
    s = dt.timedelta(seconds=1)
    events = spark.createDataFrame(
        [
            ("e1", "P1", "AUTH", T0, T0, 10),
            ("e2", "P1", "CAPT", T0 - s, T0 + s, 10),  # captured earlier than authorised: loses
            ("e3", "P2", "AUTH", T0, T0, 5),
            ("e4", "P2", "FAIL", T0, T0 + s, 5),  # same time, later ingestion wins
            ("e5", "P3", "AUTH", T0, T0, 1),
            ("e6", "P3", "CAPT", T0, T0, 1),  # full tie, larger event id wins
        ],
        "event_id string, pid string, event_type string, occurred_at_utc timestamp, ingested_at_utc timestamp, amount int",
    )
    got = {r.pid: (r.current_status, r.status_event_id) for r in latest_state(events, "pid", ["amount"]).collect()}
    assert got == {"P1": ("AUTH", "e1"), "P2": ("FAIL", "e4"), "P3": ("CAPT", "e6")}


def test_calendar_gaps_against_brute_force(spark):
    d = dt.date(2026, 7, 1)
    seen = [("P1", "L1", d), ("P1", "L1", d + dt.timedelta(days=3)), ("P2", None, d + dt.timedelta(days=1))]
    df = spark.createDataFrame(seen, "product_id string, location_id string, snapshot_date date")
    got = {tuple(r) for r in calendar_gaps(df, ["product_id", "location_id"], "snapshot_date").collect()}
    days = [d + dt.timedelta(days=i) for i in range(4)]
    want = {(p, loc, day) for p, loc in {(s[0], s[1]) for s in seen} for day in days} - set(seen)
    assert got == want


def test_as_of_picks_latest_valid_version(spark):
    from tillroll.operators.asof import as_of

    d = dt.datetime(2026, 6, 24)
    versions = spark.createDataFrame(
        [
            ("P1", dt.datetime(2026, 6, 1), d, "home"),
            ("P1", d, dt.datetime(2026, 6, 30), "garden"),  # both valid at d: latest start wins
            ("P2", dt.datetime(2026, 6, 23, 12), dt.datetime(2026, 6, 30), "toys"),
        ],
        "product_id string, valid_from_utc timestamp, valid_to_utc timestamp, category_name string",
    )
    points = spark.createDataFrame(
        [("P1", d), ("P1", dt.datetime(2026, 6, 2)), ("P2", dt.datetime(2026, 6, 23)), ("P3", d)],
        "product_id string, at timestamp",
    )
    got = {(r.product_id, r.at): r.category_name for r in as_of(points, "product_id", "at", versions, ["category_name"]).collect()}
    assert got == {("P1", d): "garden", ("P1", dt.datetime(2026, 6, 2)): "home"}
