"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["gps_user", "activity", "trackpoint", "user_folders", "labeled_ids", "label_lines",
          "trajectory_lines", "mixed_trackpoint"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same(spark_df, root: str, sql: str, rel_tol: float = 1e-9) -> int:
    """Rows equal as multisets (floats to ~1e-9 relative); returns the row count."""
    s_cols = spark_df.columns
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_rows = [tuple(r) for r in spark_df.collect()]
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    s_sorted = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    d_sorted = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    for a, b in zip(s_sorted, d_sorted):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"
    return len(s_rows)
