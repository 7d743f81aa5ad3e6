"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from dayloom import jobs
from dayloom.oracles import ORACLE_SQL, TIMESTAMPED_SQL
from dayloom.sources.tables import SCHEMAS


def duck(base: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base, name + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


ALL_SQL = {**ORACLE_SQL, **TIMESTAMPED_SQL}


@pytest.mark.parametrize("name", sorted(ALL_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    got = getattr(jobs, name)(spark, base)
    want = duck(base).execute(ALL_SQL[name]).fetchall()
    got_rows = sorted((tuple(norm(v) for v in r) for r in got.collect()), key=repr)
    want_rows = sorted((tuple(norm(v) for v in r) for r in want), key=repr)
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows
