"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["pos_transactions", "pos_landing_files", "report_snapshots"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, float) is False else (2, "") for v in row)


def rows_equal(a: list[tuple], b: list[tuple], rel: float = 1e-9, ordered: bool = False) -> str | None:
    """None when the bags (or sequences) of rows agree, else a description."""
    a = [tuple(_norm(v) for v in r) for r in a]
    b = [tuple(_norm(v) for v in r) for r in b]
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"{x} != {y}"
                elif not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    problem = rows_equal(got, expected, ordered=ordered)
    assert problem is None, problem
