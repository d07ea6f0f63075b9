"""A small hand-checked scenario, built as raw landing rows, through every layer.

Invented retail data, made up for this test. Dates are June 2026, UTC.
Customers C1 and C2; products P1 (price 20) and P2 (price 40); promotions PR1
and PR2; channels WEB and STORE. Events happen at 12:00 and arrive at once.
The expected values were worked out by hand from the warehouse rules.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from tillroll import jobs

LANDED = dt.datetime(2026, 6, 27, 19, 0, 0)
NOON = "T12:00:00Z"


def _json_rows(path: str, records: list[dict]) -> list[tuple]:
    return [(path, i + 1, LANDED, json.dumps(r)) for i, r in enumerate(records)]


def _event(eid: str, etype: str, day: int, **fields) -> dict:
    t = f"2026-06-{day:02d}{NOON}"
    return {"event_id": eid, "event_type": etype, "occurred_at_utc": t, "ingested_at_utc": t, **fields}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("worked"))
    base = "raw/2026-06-27/b000"
    reference = (
        _json_rows(f"{base}/reference/city_reference.json", [{"city_id": "CTY-1", "city_name": "Alpha", "country": "id"}])
        + _json_rows(
            f"{base}/operational/sales_channels.json",
            [{"channel_id": "WEB", "channel_name": "Web"}, {"channel_id": "STORE", "channel_name": "Store"}],
        )
        + _json_rows(f"{base}/operational/stores.json", [{"store_id": "STORE-1", "store_name": "S", "city_id": "CTY-1", "location_type": "store"}])
        + _json_rows(
            f"{base}/operational/products.json",
            [{"product_id": "P1", "product_name": "One", "sku": "S1", "unit_price": 20},
             {"product_id": "P2", "product_name": "Two", "sku": "S2", "unit_price": 40}],
        )
        + _json_rows(
            f"{base}/operational/promotions.json",
            [{"promotion_id": p, "promotion_code": p, "promotion_type": "fixed", "discount_rate": 0.1,
              "start_date": "2026-06-01", "end_date": "2026-06-30"} for p in ("PR1", "PR2")],
        )
        + _json_rows(
            f"{base}/operational/product_categories.json",
            [
                {"product_id": "P1", "category_id": "CAT-1", "category_name": "Home",
                 "valid_from_utc": "2026-06-01T00:00:00Z", "valid_to_utc": "2026-06-24T00:00:00Z"},
                {"product_id": "P1", "category_id": "CAT-2", "category_name": "garden",
                 "valid_from_utc": "2026-06-24T00:00:00Z", "valid_to_utc": "2026-06-30T00:00:00Z"},
                {"product_id": "P2", "category_id": "CAT-3", "category_name": "toys",
                 "valid_from_utc": "2026-06-23T12:00:00Z", "valid_to_utc": "2026-06-30T00:00:00Z"},
            ],
        )
    )
    customers = _json_rows(
        f"{base}/operational/customers.json",
        [{"customer_id": c, "city_id": "CTY-1", "customer_segment": "regular", "created_at_utc": "2025-01-01T00:00:00Z"}
         for c in ("C1", "C2")],
    )
    orders = _json_rows(
        f"{base}/operational/orders.json",
        [
            {"order_id": "O1", "customer_id": "C1", "ordered_at_utc": "2026-06-22T23:30:00-05:00", "sales_channel": "WEB",
             "shipping_revenue": 10, "status": "COMPLETED", "updated_at_utc": "2026-06-23T10:00:00Z"},
            {"order_id": "O1", "customer_id": "C1", "ordered_at_utc": "2026-06-22T23:30:00-05:00", "sales_channel": "WEB",
             "shipping_revenue": 99, "status": "PLACED", "updated_at_utc": "2026-06-23T05:00:00Z"},
            {"order_id": "O2", "customer_id": "C1", "ordered_at_utc": "2026-06-24T10:00:00Z", "sales_channel": "STORE",
             "shipping_revenue": 0, "status": "CANCELLED", "updated_at_utc": "2026-06-24T10:00:00Z"},
            {"order_id": "O3", "customer_id": "C2", "ordered_at_utc": "2026-06-24T11:00:00Z", "sales_channel": "WEB",
             "shipping_revenue": 5, "status": "COMPLETED", "updated_at_utc": "2026-06-24T11:00:00Z"},
            {"order_id": "O4", "customer_id": "C9", "ordered_at_utc": "2026-06-24T11:00:00Z", "sales_channel": "WEB",
             "shipping_revenue": 5, "status": "COMPLETED", "updated_at_utc": "2026-06-24T11:00:00Z"},
        ],
    ) + _json_rows(
        f"{base}/operational/order_items.json",
        [
            {"order_item_id": "I1", "order_id": "O1", "product_id": "P1", "quantity": 3, "unit_price": 20, "item_discount_amount": 5},
            {"order_item_id": "I2", "order_id": "O1", "product_id": "P2", "quantity": 1, "unit_price": 40, "item_discount_amount": 0},
            {"order_item_id": "I3", "order_id": "O2", "product_id": "P1", "quantity": 1, "unit_price": 20, "item_discount_amount": 0},
            {"order_item_id": "I4", "order_id": "O3", "product_id": "P2", "quantity": -1, "unit_price": 40, "item_discount_amount": 0},
            {"order_item_id": "I5", "order_id": "O4", "product_id": "P1", "quantity": 1, "unit_price": 20, "item_discount_amount": 0},
        ],
    ) + _json_rows(
        f"{base}/operational/order_promotions.json",
        [{"order_id": "O1", "promotion_id": "PR1", "discount_amount": 3},
         {"order_id": "O1", "promotion_id": "PR2", "discount_amount": 2}],
    )
    events = (
        _json_rows(
            f"{base}/events/payment_events.json",
            [
                _event("e-pa1", "PAYMENT_AUTHORIZED", 23, payment_id="PA", order_id="O1", amount=60),
                _event("e-pa2", "PAYMENT_CAPTURED", 24, payment_id="PA", order_id="O1", amount=60),
                _event("e-pb1", "PAYMENT_CAPTURED", 23, payment_id="PB", order_id="O1", amount=40),
                _event("e-pc1", "PAYMENT_CAPTURED", 24, payment_id="PC", order_id="O2", amount=20),
            ],
        )
        + _json_rows(
            f"{base}/events/refund_events.json",
            [_event("e-r1", "REFUND_ISSUED", 24, refund_id="R1", order_id="O1", amount=50),
             _event("e-r2", "REFUND_COMPLETED", 25, payload={"refund_id": "R1", "order_id": "O1", "amount": "50"})],
        )
        + _json_rows(
            f"{base}/events/return_events.json",
            [_event("e-t1", "RETURN_REQUESTED", 24, return_id="T1", order_id="O1"),
             _event("e-t2", "return_closed", 26, return_id="T1", order_id="O1")],
        )
        + _json_rows(
            f"{base}/events/support_events.json",
            [_event("e-s1", "SUPPORT_TICKET_CREATED", 24, ticket_id="K1", customer_id="C2", order_id=None, reason="Late")],
        )
        + _json_rows(
            f"{base}/events/web_events.json",
            [
                _event("e-w1", "PURCHASE", 23, session_id="A", customer_id="C1", order_id="O1", campaign_id="K1", channel="web"),
                _event("e-w2", "PURCHASE", 23, session_id="A", customer_id="C1", order_id="O1", campaign_id="K1", channel="WEB"),
                _event("e-w3", "PAGE_VIEW", 23, session_id="B", customer_id=None, order_id=None, campaign_id="K1", channel="WEB"),
            ],
        )
    )
    lineage = "source_file string, source_row_number bigint, landed_at_utc timestamp"
    for name, rows in [("reference_records", reference), ("customer_records", customers),
                       ("order_records", orders), ("event_records", events)]:
        spark.createDataFrame(rows, f"{lineage}, record string").write.parquet(f"{root}/{name}.parquet")
    inv = [("P1", "WH-1", "2026-06-23", "0"), ("P1", "WH-1", "2026-06-25", "4"), ("P2", "WH-1", "2026-06-23", "5"),
           ("P2", "WH-1", "2026-06-24", "5"), ("P2", "WH-1", "2026-06-25", "5")]
    spark.createDataFrame(
        [(f"{base}/inventory/inventory_snapshots.csv", i + 1, LANDED, p, loc, d, a, "0", "1.00") for i, (p, loc, d, a) in enumerate(inv)],
        f"{lineage}, product_id string, location_id string, snapshot_date string, available_quantity string, "
        "reserved_quantity string, unit_cost string",
    ).write.parquet(f"{root}/inventory_rows.parquet")
    spark.createDataFrame(
        [(f"{base}/reference/campaign_spend.csv", 1, LANDED, "2026-06-23", "K1", "web", "25"),
         (f"{base}/reference/campaign_spend.csv", 2, LANDED, "2026-06-24", "K1", "WEB", "10")],
        f"{lineage}, spend_date string, campaign_id string, channel string, spend_amount string",
    ).write.parquet(f"{root}/spend_rows.parquet")
    return root


def _by(rows, *keys):
    return {tuple(getattr(r, k) for k in keys) if len(keys) > 1 else getattr(r, keys[0]): r for r in rows}


def test_order_360(spark, folder):
    o = _by(jobs.order_360(spark, folder).collect(), "order_id")
    assert set(o) == {"O1", "O2", "O3"}
    got = {k: (str(r.order_date), r.gross_merchandise_value, r.discount_amount, r.shipping_revenue,
               r.captured_payment_amount, r.refunded_amount, r.net_revenue, r.item_count, r.unit_quantity,
               r.payment_status, r.return_status, r.promotion_count, r.first_order_flag) for k, r in o.items()}
    assert got["O1"] == ("2026-06-23", D("100.00"), D("10.00"), D("10.00"), D("100.00"), D("50.00"), D("50.00"),
                         2, 4, "PAYMENT_CAPTURED", "RETURN_CLOSED", 2, True)
    assert got["O2"] == ("2026-06-24", D("20.00"), D("0.00"), D("0.00"), D("20.00"), D("0.00"), D("20.00"),
                         1, 1, "PAYMENT_CAPTURED", "NO_RETURN", 0, False)
    assert got["O3"] == ("2026-06-24", D("0.00"), D("0.00"), D("5.00"), D("0.00"), D("0.00"), D("5.00"),
                         0, 0, "NO_PAYMENT", "NO_RETURN", 0, True)


def test_rejects(spark, folder):
    got = {(r.source_entity, r.source_record_id, r.rejection_reason) for r in jobs.rejected_records(spark, folder).collect()}
    # Duplicates carry their key; other rejects carry source_row_id or event_id, absent here.
    assert got == {
        ("orders", "O1", "duplicate_order_id"),
        ("orders", None, "invalid_customer_reference"),
        ("order_items", None, "quantity_must_be_positive_integer"),
        ("order_items", None, "invalid_order_reference"),
    }


def test_customer_daily(spark, folder):
    c = _by(jobs.customer_daily(spark, folder).collect(), "customer_id", "metric_date")
    got = {(k[0], k[1].day): (r.order_count, r.unit_quantity, r.gross_revenue, r.net_revenue, r.refund_amount,
                              r.return_count, r.support_contacts, r.active_channel, r.new_customer_flag,
                              r.repeat_customer_flag) for k, r in c.items()}
    assert got == {
        ("C1", 23): (1, 4, D("100.00"), D("50.00"), D("0.00"), 0, 0, "WEB", True, False),
        ("C1", 24): (1, 1, D("20.00"), D("20.00"), D("0.00"), 0, 0, "STORE", False, True),
        ("C1", 25): (0, 0, D("0.00"), D("0.00"), D("50.00"), 0, 0, None, False, True),
        ("C1", 26): (0, 0, D("0.00"), D("0.00"), D("0.00"), 1, 0, None, False, True),
        ("C2", 24): (1, 0, D("0.00"), D("5.00"), D("0.00"), 0, 1, "WEB", True, False),
    }


def test_product_daily(spark, folder):
    p = _by(jobs.product_daily(spark, folder).collect(), "product_id", "metric_date")
    got = {(k[0], k[1].day): (r.active_category, r.units_sold, r.order_count, r.gross_revenue, r.net_revenue,
                              r.refunded_units, r.available_inventory, r.stockout_flag, r.promotion_count)
           for k, r in p.items()}
    assert got == {
        ("P1", 23): ("home", 3, 1, D("60.00"), D("30.00"), 2, 0, True, 2),
        ("P1", 24): ("garden", 1, 1, D("20.00"), D("20.00"), 0, None, None, 0),
        ("P1", 25): ("garden", 0, 0, D("0.00"), D("0.00"), 0, 4, False, 0),
        ("P2", 23): (None, 1, 1, D("40.00"), D("20.00"), 0, 5, False, 2),
        ("P2", 24): ("toys", 0, 0, D("0.00"), D("0.00"), 0, 5, False, 0),
        ("P2", 25): ("toys", 0, 0, D("0.00"), D("0.00"), 0, 5, False, 0),
    }


def test_channel_campaign_daily(spark, folder):
    c = _by(jobs.channel_campaign_daily(spark, folder).collect(), "metric_date", "sales_channel", "campaign_id")
    got = {k[0].day: (r.campaign_spend, r.attributed_orders, r.attributed_customers, r.gross_revenue,
                      r.net_revenue, r.refunds, r.roas, r.conversion_rate) for k, r in c.items()}
    assert got == {
        23: (D("25.00"), 1, 1, D("100.00"), D("50.00"), D("50.00"), D("2.0000"), D("0.5000")),
        24: (D("10.00"), 0, 0, D("0.00"), D("0.00"), D("0.00"), D("0.0000"), None),
    }


def test_executive_kpis(spark, folder):
    k = _by(jobs.executive_kpis_daily(spark, folder).collect(), "metric_date")
    got = {d.day: (r.total_orders, r.gross_revenue, r.net_revenue, r.average_order_value, r.refund_rate,
                   r.return_rate, r.repeat_customer_rate, r.stockout_rate, r.active_customers, r.support_contact_rate)
           for d, r in k.items()}
    assert got == {
        23: (1, D("100.00"), D("50.00"), D("50.00"), D("1.0000"), D("1.0000"), D("0.0000"), D("0.5000"), 1, D("0.0000")),
        24: (2, D("20.00"), D("25.00"), D("12.50"), D("0.0000"), D("0.0000"), D("0.5000"), D("0.0000"), 2, D("0.5000")),
    }
    assert {r.data_freshness_utc for r in k.values()} == {dt.datetime(2026, 6, 26, 12, 0)}


def test_reports(spark, folder):
    assert {(r.sales_channel, r.net_revenue) for r in jobs.revenue_by_channel(spark, folder).collect()} == {
        ("WEB", D("55.00")), ("STORE", D("20.00"))}
    assert [(r.product_id, r.snapshot_date.day) for r in jobs.missing_inventory(spark, folder).collect()] == [("P1", 24)]
    assert jobs.inventory_completeness(spark, folder).first().completeness_pct == D("83.33")
    assert [r.order_id for r in jobs.cancelled_with_capture(spark, folder).collect()] == ["O2"]
    assert [(r.order_id, r.residual) for r in jobs.allocation_residuals(spark, folder).collect()] == [("O3", D("5.000000"))]
