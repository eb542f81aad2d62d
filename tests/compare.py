"""Comparing Spark results with DuckDB reference SQL."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("tweets", "feed_lines", "profiles", "places")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalize(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if hasattr(v, "asDict"):
        return normalize(tuple(v))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return [tuple(normalize(x) for x in r) for r in rows]


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_df, data_dir, sql):
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a = sorted(normalized(got), key=sort_key)
    b = sorted(normalized(expected), key=sort_key)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; missing {missing}; extra {extra}")
