"""Compare a Spark result with DuckDB reference SQL over the same tables."""

import datetime
import math
import os

import duckdb

TABLES = ("news_articles", "article_revisions", "search_requests",
          "related_requests", "publications")


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(base_dir, sql):
    return sorted((tuple(_norm(x) for x in r) for r in duck(base_dir).execute(sql).fetchall()),
                  key=repr)


def assert_same(df, base_dir, sql):
    got = rows_of_spark(df)
    want = rows_of_sql(base_dir, sql)
    assert len(got) == len(want), (len(got), len(want), got[:3], want[:3])
    for a, b in zip(got, want):
        assert a == b, (a, b)
