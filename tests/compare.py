"""Compare a Spark result with a DuckDB statement over the same parquet tables.

Rows compare as multisets.  Null and NaN stay distinct, doubles compare to
six decimals and timestamps as UTC epoch microseconds.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["readings", "sensor_feed", "text_lines", "temp_store", "word_store", "sensor_settings"]
EPOCH = dt.datetime(1970, 1, 1)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(base_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    missing = [c for c in columns if c not in names]
    if missing:
        raise AssertionError(f"statement lacks columns {missing}")
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def _key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "num", f"{v:.3f}")
        return (1, type(v).__name__, str(v))
    return tuple(one(v) for v in row)


def _same(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif isinstance(y, float) and isinstance(x, int):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def diff(spark_df, base_dir: str, sql: str) -> str | None:
    """None when the Spark frame equals the statement's result, else a description."""
    cols = spark_df.columns
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duck_rows(base_dir, sql, cols))
    if len(got) == len(want) and all(_same(x, y) for x, y in zip(got, want)):
        return None
    if len(got) != len(want):
        a, b = set(got), set(want)
        return (f"{len(got)} rows vs {len(want)} expected; only in result {sorted(a - b, key=_key)[:4]}; "
                f"only expected {sorted(b - a, key=_key)[:4]}")
    for x, y in zip(got, want):
        if not _same(x, y):
            return f"first difference: {x} vs expected {y}"
    return "differs"
