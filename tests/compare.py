"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("metric_samples", "api_responses", "snapshot_messages", "metric_catalog", "events")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, tables_dir: str, sql: str, check_columns: bool = True):
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.collect()
    if check_columns:
        assert spark_df.columns == cols, (spark_df.columns, cols)
    e, g = normalise(expected), normalise(got)
    if e != g:
        missing = [r for r in e if r not in set(g)]
        extra = [r for r in g if r not in set(e)]
        raise AssertionError(
            f"rows differ: {len(g)} got vs {len(e)} expected; {len(missing)} missing, e.g. "
            f"{str(missing[:2])[:600]}; {len(extra)} extra, e.g. {str(extra[:2])[:600]}"
        )
