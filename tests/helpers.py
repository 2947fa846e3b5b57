"""Small shared helpers for the tests."""

import datetime as dt
import glob
import math
import os

import duckdb

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'yyyy-MM-dd HH:mm:ss'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
