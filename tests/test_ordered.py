"""Bucketed order-dependent helpers against plain in-memory versions, across bucket widths."""

import random

import pytest

from tidewater.operators.ordered import global_running_max, previous_rows, running_aggregates

SCHEMA = "seq long, id string, v double"


def _made_up_rows(n=300, seed=3):
    """Invented rows: one hot key, sparse keys, gaps in seq, null values."""
    rnd = random.Random(seed)
    rows, seq = [], 0
    for _ in range(n):
        seq += rnd.choice([1, 1, 2, 7])
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(5)}"
        v = None if rnd.random() < 0.05 else round(rnd.uniform(-5, 5), 2)
        rows.append((seq, key, v))
    return rows


def _by_key(rows):
    out = {}
    for r in sorted(rows):
        out.setdefault(r[1], []).append(r)
    return out


@pytest.mark.parametrize("width", [1 << 22, 8, 1])
def test_previous_rows(spark, width):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["seq"]: [p["v"] for p in r["prev"]]
           for r in previous_rows(df, ["id"], ["seq"], ["v"], 3, "prev", width).collect()}
    want = {}
    for key_rows in _by_key(rows).values():
        for i, r in enumerate(key_rows):
            want[r[0]] = [p[2] for p in key_rows[max(0, i - 3):i]]
    assert got == want


@pytest.mark.parametrize("width", [1 << 22, 8, 1])
def test_running_aggregates(spark, width):
    from pyspark.sql import functions as F
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    specs = {"s": ("sum", F.col("v")), "mx": ("max", F.col("v")), "mn": ("min", F.col("v"))}
    got = {r["seq"]: (r["s"], r["mx"], r["mn"])
           for r in running_aggregates(df, ["id"], ["seq"], specs, width).collect()}
    want = {}
    for key_rows in _by_key(rows).values():
        seen = []
        for r in key_rows:
            if r[2] is not None:
                seen.append(r[2])
            want[r[0]] = ((sum(seen), max(seen), min(seen)) if seen else (None, None, None))
    assert got.keys() == want.keys()
    for seq, (s, mx, mn) in want.items():
        gs, gmx, gmn = got[seq]
        assert (gs is None and s is None) or abs(gs - s) < 1e-9
        assert (gmx, gmn) == (mx, mn)


@pytest.mark.parametrize("width", [1 << 22, 16, 1])
def test_global_running_max(spark, width):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["seq"]: r["m"] for r in global_running_max(df, "seq", "v", "m", False, width).collect()}
    want, best = {}, None
    for r in sorted(rows):
        want[r[0]] = best
        if r[2] is not None:
            best = r[2] if best is None else max(best, r[2])
    assert got == want
