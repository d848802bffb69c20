"""Row-set comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "users",
    "questions",
    "question_follows",
    "replies",
    "question_likes",
    "user_loads",
    "question_loads",
    "follow_loads",
    "like_loads",
    "reply_loads",
    "question_saves",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if hasattr(v, "__int__") and type(v).__name__ in ("Decimal",):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                if not math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-12):
                    return False, f"{x} vs {y}"
            elif p != q:
                return False, f"{x} vs {y}"
    return True, ""
