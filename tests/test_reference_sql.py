"""Each query with reference SQL returns what DuckDB computes from the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from lodestar import jobs
from lodestar.oracle import ORACLE_SQL

TABLES = ["planet_feed", "feed_extracts", "extract_files", "planet_dim", "stage_rows", "load_runs", "landing_manifests"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(ORACLE_SQL[name]).fetchall()), key=_key)
    df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert got == want
