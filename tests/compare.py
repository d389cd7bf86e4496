"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist"):
        return canon(v.tolist())
    return v


def spark_rows(df):
    return [tuple(canon(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(a, b, limit=5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b


def coarse(v):
    if isinstance(v, float):
        return (1, float(f"{v:.4g}"))
    if isinstance(v, tuple):
        return (2, tuple(coarse(x) for x in v))
    return (0, "" if v is None else str(v)) if not isinstance(v, (int, bool)) or v is None \
        else (0, f"{v:020d}" if isinstance(v, int) and not isinstance(v, bool) and v >= 0 else str(v))


def close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b) for a, b in zip(x, y))
    return x == y


def same_multiset(a, b):
    if len(a) != len(b):
        return False
    ka = sorted(a, key=lambda r: tuple(coarse(x) for x in r))
    kb = sorted(b, key=lambda r: tuple(coarse(x) for x in r))
    return all(close(x, y) for x, y in zip(ka, kb))


def assert_same(df, con, sql):
    cols = [c[0] for c in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    a, b = spark_rows(df), duck_rows(con, sql)
    if same_multiset(a, b):
        return
    only_spark, only_duck = diff(a, b)
    raise AssertionError(
        f"rows differ ({len(a)} spark vs {len(b)} reference)\n"
        f"only spark: {only_spark}\nonly reference: {only_duck}")
