"""Arrival-lag profile against a brute-force pandas version."""

import datetime as dt
import math
import os

import pandas as pd

from tidewater.operators.quality import arrival_lag
from tidewater.plans.readings import arrival_lag_profile


def _brute(df: pd.DataFrame, delay: int) -> dict:
    out = {}
    for key, g in df.groupby("id"):
        lags = sorted(g["lag"].tolist())
        n = len(lags)
        pct = [lags[max(0, math.ceil(p * n) - 1)] for p in (0.5, 0.95, 0.99)]
        beyond = sum(1 for v in lags if v > delay)
        out[key] = (n, *pct, lags[-1], sum(1 for v in lags if v < 0), beyond, beyond / n)
    return out


def _rows(df):
    return {r["id"]: (r["readings"], r["lag_p50"], r["lag_p95"], r["lag_p99"], r["lag_max"],
                      r["ahead"], r["beyond_delay"], r["share_beyond"]) for r in df.collect()}


def test_arrival_lag_on_built_rows(spark):
    base = dt.datetime(2024, 5, 6, 6, 0, 0)
    epoch = int((base - dt.datetime(1970, 1, 1)).total_seconds())
    lags = {"a": [0, 1, 1, 2, 3, 3600, -4], "b": [0], "c": [5, 5, 5]}
    rows = [(k, epoch + i * 10 - lag, base + dt.timedelta(seconds=i * 10))
            for k, values in lags.items() for i, lag in enumerate(values)]
    df = spark.createDataFrame(rows, "id string, ts long, arrived_at timestamp")
    want = _brute(pd.DataFrame([(k, lag) for k, v in lags.items() for lag in v],
                               columns=["id", "lag"]), 2)
    assert _rows(arrival_lag(df, 2)) == want


def test_arrival_lag_profile_on_odd_tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = pd.read_parquet(os.path.join(base, "readings.parquet")).drop_duplicates("seq")
    raw = raw[raw["ts"].notna() & (raw["ts"] < 100_000_000_000)]
    arrived = raw["arrived_at"]
    if getattr(arrived.dt, "tz", None) is not None:
        arrived = arrived.dt.tz_convert("UTC").dt.tz_localize(None)
    seconds = arrived.astype("datetime64[us]").astype("int64") // 1_000_000
    frame = pd.DataFrame({"id": raw["id"], "lag": (seconds - raw["ts"]).astype("int64")})
    got = _rows(arrival_lag_profile(spark, base, 2))
    want = _brute(frame, 2)
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:7] == row[:7], key
        assert abs(got[key][7] - row[7]) < 1e-12
