"""Row normalisation and comparison for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def norm(value, digits: int = 12):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "item"):
        return norm(value.item(), digits)
    return value


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return Rows(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck(data_dir: str, sql: str, tables=("markets", "crawl_runs", "search_pages", "fetch_log")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_rows(data_dir: str, sql: str, columns):
    con = duck(data_dir, sql)
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return Rows(tuple(norm(v) for v in row) for row in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in first: {only_a}\nonly in second: {only_b}"


class Rows(Counter):
    """A multiset of rows that compares floats with a relative tolerance."""

    @staticmethod
    def _shape(row):
        return tuple(None if isinstance(v, float) else v for v in row)

    def __eq__(self, other):
        if not isinstance(other, Counter):
            return NotImplemented
        if sum(self.values()) != sum(other.values()):
            return False
        if Counter.__eq__(self, other):
            return True
        mine, theirs = {}, {}
        for src, dst in ((self, mine), (other, theirs)):
            for row, n in src.items():
                dst.setdefault(self._shape(row), []).extend([row] * n)
        if set(mine) != set(theirs):
            return False
        for shape, rows in mine.items():
            a = sorted(rows, key=lambda r: tuple(x for x in r if isinstance(x, float)))
            b = sorted(theirs[shape], key=lambda r: tuple(x for x in r if isinstance(x, float)))
            if len(a) != len(b):
                return False
            for ra, rb in zip(a, b):
                for x, y in zip(ra, rb):
                    if isinstance(x, float) and isinstance(y, float):
                        if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                            return False
                    elif x != y:
                        return False
        return True

    __hash__ = None
