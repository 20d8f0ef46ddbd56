"""Compare query results as multisets of rows, with a tolerance on floats."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("filing", "submission", "submission_value", "bank", "bank_group", "country",
          "country_group", "country_code", "factor", "form")


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 2)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_cols, spark_rows, sql_cols, sql_rows, name=""):
    assert list(spark_cols) == list(sql_cols), f"{name}: columns {spark_cols} != {sql_cols}"
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_sort_key)
    right = sorted(([_norm(v) for v in r] for r in sql_rows), key=_sort_key)
    assert len(left) == len(right), f"{name}: {len(left)} rows != {len(right)} rows"
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_same(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{name}: row {i} differs\n spark {a}\n sql   {b}")
