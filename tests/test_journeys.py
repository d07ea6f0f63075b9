"""Customer journey reports on invented rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillroll.plans import journeys as J

WEB = "event_id string, event_type string, occurred_at_utc timestamp, session_id string, customer_id string, campaign_id string, channel string"


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 7, day, hour)


def test_last_touch(spark):
    events = [
        ("e1", "PAGE_VIEW", at(1), "s1", "C1", "K1", "WEB"),
        ("e2", "PAGE_VIEW", at(3, 9), "s2", "C1", "K2", "APP"),
        ("e3", "PAGE_VIEW", at(3, 9), "s2", "C1", "K3", "WEB"),  # a tie: the greater event id wins
        ("e4", "PAGE_VIEW", at(3, 18), "s3", "C1", "K4", "WEB"),
        ("e5", "PAGE_VIEW", at(3, 11), "s3", "C1", None, "WEB"),  # no campaign
        ("e6", "PAGE_VIEW", at(2), "s4", None, "K5", "WEB"),  # no customer
    ]
    placed = [("O0", "C1", at(1, 11)), ("O1", "C1", at(2)), ("O2", "C1", at(3)), ("O3", "C1", at(3, 18)), ("O4", "C1", at(9)), ("O5", "C2", at(9))]
    orders = spark.createDataFrame(placed, "order_id string, customer_id string, ordered_at_utc timestamp")
    mart = spark.createDataFrame([(o, t.date(), D("1.00")) for o, _, t in placed], "order_id string, order_date date, net_revenue decimal(14,2)")
    got = {r.order_id: (r.campaign_id, r.touch_event_id) for r in J.last_touch_attribution(mart, orders, spark.createDataFrame(events, WEB)).collect()}
    assert got == {"O0": (None, None), "O1": ("K1", "e1"), "O2": ("K3", "e3"), "O3": ("K4", "e4"), "O4": ("K4", "e4"), "O5": (None, None)}


def test_session_funnel(spark):
    events = [
        ("e2", "ADD_TO_CART", at(1, 23), "s1", None, None, "APP"),
        ("e1", "PAGE_VIEW", at(1, 23), "s1", None, None, "WEB"),  # same time: the smaller event id is first
        ("e3", "PURCHASE", at(2, 1), "s1", None, None, "WEB"),
        ("e4", "ADD_TO_CART", at(1), "s2", None, None, "WEB"),
        ("e5", "ADD_TO_CART", at(1), "s2", None, None, "WEB"),
        ("e6", "PURCHASE", at(1), "s3", None, None, "WEB"),
        ("e7", "PAGE_VIEW", at(1), "s4", None, None, "WEB"),
    ]
    rows = J.session_funnel(spark.createDataFrame(events, WEB)).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2026, 7, 1), "WEB", 4, 2, 2, 1, 0.5)]


def test_products_bought_together(spark):
    lines = [("O1", "P1"), ("O1", "P2"), ("O1", "P2"), ("O1", "P10"), ("O2", "P2"), ("O2", "P1"), ("O3", "P2"), ("O4", "P3")]
    got = {tuple(r)[:5]: r.lift for r in J.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string")).collect()}
    assert got == {("P1", "P2", 2, 2, 3): 2 * 4 / 6, ("P1", "P10", 1, 2, 1): 2.0, ("P10", "P2", 1, 1, 3): 4 / 3}


def test_customer_cohorts(spark):
    orders = [("C1", dt.date(2026, 7, 5), D("10")), ("C2", dt.date(2026, 6, 29), D("5")), ("C2", dt.date(2026, 7, 6), D("2")), ("C2", dt.date(2026, 7, 12), D("1")), ("C3", dt.date(2026, 7, 6), D("7"))]
    mart = spark.createDataFrame(orders, "customer_id string, order_date date, net_revenue decimal(14,2)")
    got = {(r.cohort_week.day, r.weeks_since): tuple(r)[2:] for r in J.customer_cohorts(mart).collect()}
    assert got == {(29, 0): (2, 2, 1.0, D("15.00")), (29, 1): (2, 1, 0.5, D("3.00")), (6, 0): (1, 1, 1.0, D("7.00"))}


def test_profile_at_the_start_of_the_order_day(spark):
    orders = spark.createDataFrame([("O1", "C1", at(3)), ("O2", "C1", at(4, 0)), ("O3", "C2", at(4))], "order_id string, customer_id string, ordered_at_utc timestamp")
    profiles = [("C1", "new", "A", at(1, 0), at(9, 0)), ("C1", "vip", "B", at(3, 1), at(9, 0)), ("C2", "new", "A", at(5, 0), at(9, 0))]
    versions = spark.createDataFrame(profiles, "customer_id string, customer_segment string, city_id string, valid_from_utc timestamp, valid_to_utc timestamp")
    got = {r.order_id: (r.customer_segment, r.city_id) for r in J.customer_profile_as_of(orders, versions).collect()}
    assert got == {"O1": ("new", "A"), "O2": ("vip", "B"), "O3": (None, None)}
