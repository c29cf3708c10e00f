"""Run DuckDB SQL over a table folder and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["ratings", "movies", "genres", "people", "ages", "raw_lines"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v, digits):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def assert_same(df, data_dir: str, sql: str, digits: int = 6):
    rows = df.collect()
    cols, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)
    want = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=repr)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == b
