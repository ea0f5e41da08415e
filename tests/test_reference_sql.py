"""Jobs over landed tables equal their reference SQL (DuckDB) on the test tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from kessan import jobs
from kessan.oracles import ORACLE_SQL


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_reference_sql(spark, folder, name):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(ORACLE_SQL[name])
    want_cols = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == want_cols
    assert _rows(df.collect()) == want
