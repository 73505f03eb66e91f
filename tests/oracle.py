"""Comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), digits) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, columns, digits: int) -> list:
    out = []
    for rec in pdf[list(columns)].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NaT or (isinstance(x, float) and math.isnan(x))) else x, digits)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sql: str, root: str, digits: int = 6, rel: float = 1e-6) -> list[str]:
    """Differences between the Spark frame and the SQL result (empty when they agree)."""
    got = spark_df.toPandas()
    exp = duckdb_result(sql, root)
    problems = []
    if list(got.columns) != list(exp.columns):
        problems.append(f"columns {list(got.columns)} != {list(exp.columns)}")
        common = [c for c in got.columns if c in exp.columns]
    else:
        common = list(got.columns)
    if len(got) != len(exp):
        problems.append(f"rows {len(got)} != {len(exp)}")
    a, b = rows_of(got, common, digits), rows_of(exp, common, digits)
    bad = 0
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x == y:
                continue
            if isinstance(x, float) and isinstance(y, float) and abs(x - y) <= rel * max(1.0, abs(x), abs(y)):
                continue
            bad += 1
            if bad <= 5:
                problems.append(f"row differs: {ra} vs {rb}")
            break
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
