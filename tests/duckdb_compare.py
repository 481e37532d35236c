"""Helpers to compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

TABLES = ["txn_lines", "reviews", "review_feed", "passages", "set_members", "matrix_cells",
          "dense_rows", "target_items", "item_categories"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``tables_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    """Time zone aware datetimes become naive UTC, as Spark returns them in a UTC session."""
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _norm(v, digits: int):
    v = _plain(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    a, b = _plain(a), _plain(b)
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    return a == b


def _key(row, digits=6):
    return tuple(("~" if v is None else str(type(v).__name__ == "str"), str(_norm(v, digits)))
                 for v in row)


def compare_rows(got: list[tuple], want: list[tuple], rel: float = 1e-6) -> str | None:
    """None when the two row multisets match (floats within ``rel``), else a short message."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        if len(g) != len(w) or not all(_close(a, b, rel) for a, b in zip(g, w)):
            return f"first mismatch: got {g!r} want {w!r}"
    return None
