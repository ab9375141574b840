"""Row-set comparison of a Spark result with a DuckDB result."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("genres", "venues", "artists", "listings", "listing_genres", "listing_artists", "serving_events",
          "scrape_runs", "form_posts", "admin_edits", "search_replies", "profile_saves")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=key)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=key)


def assert_same(df, con, sql, columns=None):
    columns = columns or [c for c in con.sql(sql).columns]
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark:  {g}\nduckdb: {w}"
