"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["geo_posts", "geo_lines", "cell_writes", "feed_messages", "map_polls", "watch_boxes", "stop_words",
          "post_places", "places", "post_deletes"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize("UTC") if v.tzinfo is None else v.tz_convert("UTC")
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "utcoffset"):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.value // 1000
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, 0, ""))
        elif isinstance(x, bool) or not isinstance(x, (int, float)):
            out.append((2, 0, repr(x)))
        else:
            out.append((1, round(x, 4), ""))
    return tuple(out)


def compare(spark_df, con, sql: str, float_tol: float = 1e-6):
    """Return None when equal as multisets (floats to ``float_tol``), else a message."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = list(got.columns)
    if list(want.columns) != cols:
        return f"columns differ: spark {cols} vs sql {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: spark {len(got)} vs sql {len(want)}"
    g = sorted(rows_of(got, cols), key=_key)
    w = sorted(rows_of(want, cols), key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (int, float)) or isinstance(y, float) and isinstance(x, (int, float)):
                if abs(x - y) > float_tol * max(1.0, abs(y)):
                    return f"value differs: {a} vs {b}"
            elif x != y:
                return f"value differs: {a} vs {b}"
    return None
