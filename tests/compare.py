"""Compare a Spark result with rows from a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return _norm(a, 12) == _norm(b, 12)


def same_rows(left: list[tuple], right: list[tuple], digits: int = 9,
              rel: float = 1e-7) -> tuple[bool, str]:
    """Multiset equality with floats equal to a relative tolerance."""
    a = Counter(tuple(_norm(v, digits) for v in r) for r in left)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in right)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    unmatched = []
    for row in only_a:
        for j, other in enumerate(only_b):
            if len(row) == len(other) and all(_close(x, y, rel) for x, y in zip(row, other)):
                del only_b[j]
                break
        else:
            unmatched.append(row)
    if not unmatched and not only_b:
        return True, f"{len(left)} rows equal"
    return False, (f"{len(left)} vs {len(right)} rows; only in first: {unmatched[:5]}; "
                   f"only in second: {only_b[:5]}")
