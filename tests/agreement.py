"""Helpers comparing a Spark job's rows with rows from DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

TABLES = ("sensor_messages", "sensor_files", "store_cells", "labelled_points", "greenhouses")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n", None)
    return ("s", str(v))


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        if a[1] == "nan" or b[1] == "nan":
            return a[1] == b[1]
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple((k, round(v, 6) if isinstance(v, float) else v) if k == "f" else (k, str(v))
                 for k, v in row)


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(r))
    return df.columns, out


def compare(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, max_diffs: int = 5):
    """Return a list of differences (empty when the results agree)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    diffs = []
    if s_cols != d_cols:
        return [f"columns differ: {s_cols} vs {d_cols}"]
    if len(s_rows) != len(d_rows):
        diffs.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    s_norm = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    d_norm = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    for a, b in zip(s_norm, d_norm):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            diffs.append(f"spark {a}\n   sql {b}")
            if len(diffs) >= max_diffs:
                break
    return diffs
