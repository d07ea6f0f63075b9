"""Each job with reference SQL equals DuckDB's independent rebuild, row for row."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tillroll import jobs
from tillroll.plans.duckdb_sql import DUCKDB_SQL
from tillroll.sources.landing import LANDING_TABLES


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return str(v.normalize())
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_job_matches_reference_sql(spark, case, name):
    folder, con = case
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in con.sql(DUCKDB_SQL[name]).fetchall())
    assert got - want == Counter() and want - got == Counter()


ORDERED = sorted(set(DUCKDB_SQL) & set(__import__("tillroll.plans.analytics", fromlist=["CATALOG"]).CATALOG))


@pytest.mark.parametrize("name", ORDERED)
def test_presentation_order_matches(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    got = [tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()]
    want = [tuple(_norm(x) for x in r) for r in con.sql(DUCKDB_SQL[name]).fetchall()]
    assert got == want
