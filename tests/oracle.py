"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["case_reports", "vaccination_reports", "parcel_sales", "game_sessions", "wager_stats",
          "sale_imports", "permits", "player_logins"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sortable(x):
    if x is None:
        return (1, "", 0)
    if isinstance(x, float):
        return (0, "n", float(f"{x:.10g}"))
    if isinstance(x, (int, bool)):
        return (0, "n", float(x))
    return (0, type(x).__name__, x)


def _key(row):
    return tuple(_sortable(x) for x in row)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, folder: str, check_names: bool = True) -> int:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, folder)
    if check_names:
        assert scols == dcols, (scols, dcols)
    a, b = normalized(srows), normalized(drows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"first difference:\n spark {x}\n sql   {y}"
    return len(a)
