"""Reach, promotions, returns, stock, forecasts and status periods, against plain loops over the same Silver rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import planning

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def table(spark, folder):
    return lambda name: getattr(jobs, name)(spark, folder).collect()


def test_campaign_reach(table):
    people, sessions, dates = defaultdict(set), defaultdict(set), set()
    for r in table("silver_web_events"):
        if r.campaign_id is not None:
            key = (r.campaign_id, r.occurred_at_utc.date())
            dates.add(key)
            people[key] |= {r.customer_id} - {None}
            sessions[key] |= {r.session_id} - {None}

    def different(seen, campaign, first, last):
        return len(set().union(*[who for (c, d), who in seen.items() if c == campaign and first <= d <= last]))

    expected = {
        (c, d, len(people[c, d]), different(people, c, d - 6 * DAY, d), different(people, c, dt.date.min, d), len(sessions[c, d]), different(sessions, c, d - 6 * DAY, d))
        for c, d in dates
    }
    assert {tuple(r) for r in table("campaign_reach")} == expected and expected


def test_promotion_uplift(table):
    orders = {r.order_id: r for r in table("order_360")}
    carried = defaultdict(set)
    for r in table("silver_order_promotions"):
        carried[r.promotion_id].add(r.order_id)
    found = {r.promotion_id: r for r in table("promotion_uplift")}
    assert found.keys() == {r.promotion_id for r in table("silver_promotions")}
    for promotion, row in found.items():
        own = [o for i, o in orders.items() if i in carried[promotion]]
        customers = {o.customer_id for o in own}
        other = [o for i, o in orders.items() if o.customer_id in customers and i not in carried[promotion]]
        earned, rest = [sum(o.net_revenue for o in some) for some in (own, other)]
        assert tuple(row)[1:6] == (len(customers), len(own), earned, len(other), rest)
        expected = (float(earned) / len(own)) / (float(rest) / len(other)) - 1 if own and other and rest > 0 else None
        assert row.uplift == (None if expected is None else pytest.approx(expected))


def test_return_reasons(table):
    begun: dict = {}
    for r in table("silver_return_events"):
        begun[r.order_id] = min(r.occurred_at_utc, begun.get(r.order_id, r.occurred_at_utc))
    dates = {r.order_id: r.order_date for r in table("order_360")}
    versions = table("silver_product_categories")
    categories = defaultdict(set)
    for r in table("silver_order_items"):
        if r.order_id in begun:
            midnight = dt.datetime.combine(dates[r.order_id], dt.time())
            valid = [v for v in versions if v.product_id == r.product_id and v.valid_from_utc <= midnight <= v.valid_to_utc]
            categories[r.order_id].add(max(valid, key=lambda v: v.valid_from_utc).category_name if valid else None)
    warned = {
        (r.order_id, r.reason)
        for r in table("silver_support_events")
        if r.event_type == "SUPPORT_TICKET_CREATED" and r.order_id in begun and r.occurred_at_utc < begun[r.order_id]
    }
    returned = Counter(c for own in categories.values() for c in own)
    hits = Counter((c, reason) for order, reason in warned for c in categories[order])
    assert {tuple(r) for r in table("return_reasons")} == {(c, why, returned[c], n, n / returned[c]) for (c, why), n in hits.items()}


def test_order_status_history(spark, folder, table):
    periods = defaultdict(list)
    for r in sorted(table("order_status_history"), key=lambda r: (r.order_id, r.period_number)):
        periods[r.order_id].append(r)
    latest = {r.order_id: r.status for r in table("silver_orders") if r.status is not None}
    assert {o: p[-1].status for o, p in periods.items() if o in latest} == latest
    for own in periods.values():
        assert [p.period_number for p in own] == list(range(1, len(own) + 1))
        assert own[-1].to_utc is None and own[-1].hours is None
        for one, two in zip(own, own[1:]):
            assert one.status != two.status and one.to_utc == two.from_utc > one.from_utc
            assert one.hours == pytest.approx((one.to_utc - one.from_utc).total_seconds() / 3600)


def test_status_comes_back_and_equal_times(spark):
    at = lambda h: dt.datetime(2026, 7, 1, h)
    # (order, status, updated, ingested, file, row)
    copies = [("A", "PLACED", at(1), at(2), "f", 1), ("A", "PAID", at(3), at(4), "f", 1), ("A", "PAID", at(4), at(5), "f", 1), ("A", "PLACED", at(6), at(7), "f", 1)]
    copies += [("A", "LOST", at(3), at(3), "f", 1), ("A", None, at(9), at(9), "f", 1), ("A", "LATE", None, at(9), "f", 1), ("B", "PAID", at(1), at(1), "f", 1)]
    schema = "order_id string, status string, updated_at_utc timestamp, bronze_ingested_at_utc timestamp, source_file string, source_row_number long"
    from tillroll.plans.deliveries import order_status_history

    found = order_status_history(spark.createDataFrame(copies + copies[:2], schema), spark.createDataFrame([("A",)], "order_id string")).collect()
    assert sorted((r.period_number, r.status, r.hours) for r in found) == [(1, "PLACED", 2.0), (2, "PAID", 3.0), (3, "PLACED", None)]


def test_inventory_cover(spark, folder, table):
    judged = jobs.cleaned_dispatches(jobs.warehouse(spark, folder)).collect()
    good = [r for r in judged if r["_reason"] is None]
    assert len({r.dispatch_id for r in good}) == len(good)
    stored = spark.read.parquet(f"{jobs.warehouse(spark, folder).root}/silver/rejected_dispatches")
    assert stored.count() == len(judged) - len(good) > 0
    last: dict = {}
    for r in table("silver_inventory_snapshots"):
        place = (r.product_id, r.location_id)
        last[place] = max(last.get(place, (dt.date.min,)), (r.snapshot_date, r.available_quantity))
    expected = set()
    for place, (date, stock) in last.items():
        units = sum(int(r.quantity) for r in good if (r.product_id, r.location_id) == place and date - 27 * DAY <= r.dispatched_at_utc.date() <= date)
        expected.add((*place, date, stock, units, float(stock) * 28 / units if units else None))
    assert {tuple(r) for r in table("inventory_cover")} == expected and expected


def test_forecast_beats_the_recent_mean_and_sees_no_future(spark, data_dir):
    lines = jobs.order_line_allocation(spark, f"{data_dir}/sf0.01")
    rows = planning.demand_forecast(lines).collect()
    last = lines.agg(F.max("metric_date")).first()[0]
    cut = last - 14 * DAY
    recent = Counter()
    for r in lines.where(F.col("metric_date").between(F.lit(cut - 27 * DAY), F.lit(cut))).collect():
        recent[r.product_id] += int(r.quantity)
    assert sum((r.forecast_units - r.actual_units) ** 2 for r in rows) <= sum((recent[r.product_id] / 28 - r.actual_units) ** 2 for r in rows)
    known = lines.where(F.col("metric_date") <= F.lit(cut))
    assert len(rows) == 14 * known.select("product_id").distinct().count()
    blind = planning.demand_forecast(known, cut).collect()
    assert {(r.product_id, r.forecast_date): pytest.approx(r.forecast_units) for r in rows} == {(r.product_id, r.forecast_date): r.forecast_units for r in blind}
    assert all(r.actual_units is None for r in blind) and all(r.forecast_units >= 0 for r in rows)


def test_forecast_without_history(spark):
    none = spark.createDataFrame([], "product_id string, metric_date date, quantity int")
    assert planning.demand_forecast(none).count() == 0
    one = spark.createDataFrame([("P", dt.date(2026, 7, 1), 4)], none.schema)
    rows = planning.demand_forecast(one, dt.date(2026, 7, 2)).collect()
    assert [r.forecast_units for r in rows] == [pytest.approx(2.0)] * 14


def test_marts_by_name(spark, folder):
    columns = jobs.gold_schema(spark, folder).collect()
    assert len({(r.table_name, r.column_name) for r in columns}) == len(columns)
    for name in {r.table_name for r in columns}:
        mart, named = getattr(jobs, name)(spark, folder), spark.table(f"gold.{name}")
        assert named.dtypes == mart.dtypes == [(r.column_name, r.data_type) for r in sorted(columns, key=lambda r: r.position) if r.table_name == name]
        assert named.exceptAll(mart).isEmpty() and mart.exceptAll(named).isEmpty()
        assert all(r.null_rows == mart.where(F.col(r.column_name).isNull()).count() for r in columns if r.table_name == name and not r.required)
        assert all(r.required for r in columns if r.key_position)
