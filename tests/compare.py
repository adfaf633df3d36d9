"""Helpers to compare Spark results with expected rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), places)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, data_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def same_multiset(a: list[tuple], b: list[tuple], places: int = 6) -> tuple[bool, str]:
    ca = Counter(tuple(_norm(v, places) for v in r) for r in a)
    cb = Counter(tuple(_norm(v, places) for v in r) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"only in first: {only_a}\nonly in second: {only_b}"
