"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "stops", "trips", "stoptimes", "posts", "opinion_results", "stance_raw",
    "polarity_corpus", "lang_corpus", "lexicon", "place_aliases",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits) + 0.0
    return v


def rows_of(df, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def sql_rows(folder, sql, digits=6):
    con = duck(folder)
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall())


def assert_same(df, folder, sql, digits=6):
    got = rows_of(df, digits)
    want = sql_rows(folder, sql, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
