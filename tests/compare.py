"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import duckdb

TABLES = ("ontime_lines", "flight_legs", "tickets", "fuel_prices", "airport_stats", "carrier_filings")


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "asDict"):
        # Structs compare like DuckDB's struct dicts: by field name.
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(base_dir: str, sql: str):
    cols, rows = duck(base_dir, sql)
    return cols, [tuple(norm(x) for x in r) for r in rows]


def _skeleton(v):
    """The value with floats blanked out: rows that differ only in float noise share it."""
    if isinstance(v, float):
        return 0.0
    if isinstance(v, tuple):
        return tuple(_skeleton(x) for x in v)
    return v


def _close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _order(v):
    return repr(_skeleton(v)), repr(v)


def diff(a, b, limit: int = 5):
    """Rows of ``a`` not in ``b`` and of ``b`` not in ``a``, floats compared with a tolerance."""
    ca, cb = Counter(a), Counter(b)
    only_a = sorted((ca - cb).elements(), key=_order)
    only_b = sorted((cb - ca).elements(), key=_order)
    if len(only_a) == len(only_b) and all(_close(x, y) for x, y in zip(only_a, only_b)):
        return [], []
    return only_a[:limit], only_b[:limit]
