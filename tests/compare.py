"""Comparing a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("match_docs", "match_files", "team_map", "venue_map")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool) or v is None or isinstance(v, (str, dt.date)):
        return v
    if isinstance(v, int):
        return v
    try:
        return int(v)
    except (TypeError, ValueError):
        return v


def assert_same_rows(df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got = df.select(*cols).collect()
    g = Counter(tuple(_norm(x) for x in r) for r in got)
    e = Counter(tuple(_norm(x) for x in r) for r in expected)
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    assert g == e, f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}"
