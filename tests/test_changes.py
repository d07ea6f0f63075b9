"""Marts brought up to date by one day's deliveries, against full builds of both states."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.plans import gold as G
from tillroll.plans.changes import MartUpdate
from tillroll.plans.warehouse import Warehouse

RUN_COLUMNS = {"pipeline_run_id"}


@pytest.mark.parametrize("day", [dt.datetime(2026, 8, 20), dt.datetime(2026, 9, 19)])
def test_equals_a_full_build(spark, data_dir, scratch, day):
    def state(name: str, until: dt.datetime) -> Warehouse:
        return Warehouse(spark, f"{data_dir}/sf0.001", name, root=f"{scratch}/{name}", landed_before=until.replace(tzinfo=dt.timezone.utc))

    before, after, full = state("before", day), state("after", day + dt.timedelta(days=1)), state("full", day + dt.timedelta(days=1))
    update = MartUpdate(before, after)
    update.run()
    expected = set()
    for mart, keys in G.MART_KEYS.items():
        columns = [c for c in before.mart(mart).columns if c not in RUN_COLUMNS]
        rows = [sorted(wh.mart(mart).select(*columns).collect(), key=str) for wh in (before, after, full)]
        assert rows[1] == rows[2], mart
        old, new = [{"|".join(str(r[k]) for k in keys): [r[c] for c in columns if c != "data_freshness_utc"] for r in some} for some in rows[::2]]
        expected |= {(mart, k, "removed") for k in old.keys() - new.keys()} | {(mart, k, "added") for k in new.keys() - old.keys()}
        expected |= {(mart, k, "changed") for k in old.keys() & new.keys() if old[k] != new[k]}
    assert {tuple(r) for r in update.changes().collect()} == expected
    assert expected
    rebuilt = update._rebuilt["customer_daily"].count()
    assert 0 < rebuilt < full.mart("customer_daily").count() / 2
