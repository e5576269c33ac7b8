"""Compare a job's Spark result with its expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

CENSUS_TABLES = ("enrolments", "assignments", "staff", "schools", "class_levels", "layout",
                 "assignment_submissions", "agewise_returns")


def duckdb_rows(census_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in CENSUS_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{census_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        return Decimal(v).normalize() if isinstance(v, Decimal) else Decimal(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def diff(spark_df, census_dir: str, sql: str) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows;
    otherwise a short description of the difference."""
    cols, expected = duckdb_rows(census_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    got = normalize(spark_df.collect())
    exp = normalize(expected)
    g, e = Counter(got), Counter(exp)
    if g == e:
        return None
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    return f"{len(got)} spark rows vs {len(exp)} sql rows; missing {missing}; extra {extra}"


def sorted_nulls_first(rows: list, keys: list[str]) -> bool:
    """Whether rows are in ascending order of ``keys`` with nulls first."""
    def key(r):
        return tuple((r[k] is not None, r[k]) for k in keys)
    return all(key(a) <= key(b) for a, b in zip(rows, rows[1:]))
