"""Spark operators against independently written DuckDB SQL over the same files."""

import os

from decimal import Decimal

import duckdb
import pytest

from playledger.operators import sql as check_sql
from playledger.plans import jobs, runs
from tests.conftest import as_bag

TABLES = ["artists", "tracks", "scrobbles", "duration_fixes", "listening_export"]


FOLDERS = ["sf0.01", "odd"]
_connections = {}


def _duck(folder):
    if folder not in _connections:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
        _connections[folder] = con
    return _connections[folder]


def _duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in cur.fetchall()]
    return rows, cols


def _job(name):
    return getattr(jobs, name, None) or getattr(runs, name)


@pytest.mark.parametrize("data", FOLDERS)
@pytest.mark.parametrize("name", check_sql.names())
def test_matches_sql(spark, data, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    result = _job(name)(spark, folder)
    got = result.collect()
    want, cols = _duck_rows(_duck(folder), check_sql.load(name))
    assert result.columns == cols
    assert len(got) == len(want)
    assert as_bag(got) == as_bag(want)
