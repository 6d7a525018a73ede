"""Queries compared with independent DuckDB SQL over the same landing tables."""

import collections
import datetime as dt
import decimal
from pathlib import Path

import duckdb
import pytest

from tests.conftest import data_dir
from tidemark import jobs

SQL_DIR = Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
TABLES = ["raw_customers", "raw_products", "raw_orders", "load_runs"]


def canon(v):
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_duckdb_sql(spark, scale, name):
    folder, con = scale
    df = getattr(jobs, name)(spark, folder)
    got = collections.Counter(tuple(canon(x) for x in r) for r in df.collect())
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [c[0] for c in cur.description]
    idx = [cols.index(c) for c in df.columns]
    want = collections.Counter(tuple(canon(r[i]) for i in idx) for r in cur.fetchall())
    assert got == want
