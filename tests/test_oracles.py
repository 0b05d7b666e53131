"""Each query with oracle SQL beside it equals that SQL in DuckDB over the odd tables (NULLs,
repeated rows and keys) and the smallest scale."""

import datetime
import decimal
import glob
import math
import os

import duckdb
import pytest

from blotter.plans import alerts, bursts, cases, compare, places, quality, reports, stores, streams, topic

MODULES = [reports, compare, alerts, bursts, cases, places, quality, stores, streams, topic]
CASES = sorted(
    (m.__name__.rsplit(".", 1)[1], name)
    for m in MODULES
    for name in dir(m)
    if callable(getattr(m, name, None)) and hasattr(m, f"{name.upper()}_SQL")
)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 8)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 8)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return folder, con


def test_there_are_oracles():
    assert len(CASES) >= 35


@pytest.mark.parametrize("module,name", CASES)
def test_query_equals_sql(spark, tables, module, name):
    folder, con = tables
    mod = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}[module]
    got = [tuple(_norm(v) for v in r) for r in getattr(mod, name)(spark, folder).collect()]
    expected = [tuple(_norm(v) for v in r) for r in con.sql(getattr(mod, f"{name.upper()}_SQL")).fetchall()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)
