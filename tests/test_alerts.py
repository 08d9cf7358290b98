"""Stateful alerts against a plain per-row replay of the same rules."""

import datetime as dt
import random
from collections import Counter

import pandas as pd
import pytest

from tidewater.operators import alerts

EPOCH = dt.datetime(2024, 5, 6, 6, 0, 0)
SCHEMA = "seq long, id string, tmp double, arrived_at timestamp"


def _no_drop_replay(rows, delay_us):
    """One pass in delivery order with a dict of per-key state."""
    state, fired = {}, Counter()
    for seq, key, tmp, at in sorted(rows):
        if tmp is None or tmp != tmp:
            continue
        c = (at - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        due, last = state.get(key, (None, None))
        if due is not None and due <= c:
            fired[(key, due)] += 1
            due = None
        if due is None or (last is not None and tmp < last):
            due = c + delay_us
        state[key] = (due, tmp)
    for key, (due, _) in state.items():
        if due is not None:
            fired[(key, due)] += 1
    return fired


def _made_up_rows(n, seed):
    """Invented readings: one hot key, flat stretches, ties in the clock, nulls and NaN."""
    rnd = random.Random(seed)
    rows, clock, temps = [], EPOCH, {}
    for seq in range(n):
        clock += dt.timedelta(milliseconds=rnd.choice([0, 0, 300, 900, 2500, 7000]))
        key = "hot" if rnd.random() < 0.4 else f"s{rnd.randrange(6)}"
        temp = temps.get(key, 20.0)
        step = rnd.random()
        if step < 0.3:
            temp -= 1.0
        elif step < 0.7:
            temp += 0.5
        temps[key] = temp
        value = None if rnd.random() < 0.03 else (float("nan") if rnd.random() < 0.02 else temp)
        rows.append((seq, key, value, clock))
    return rows


@pytest.mark.parametrize("bucket_width", [1 << 22, 100, 16, 2])
def test_no_drop_alerts_match_replay(spark, bucket_width):
    rows = _made_up_rows(600, seed=7)
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter(
        (r["id"], r["us"]) for r in alerts.no_drop_alerts(df, 5, bucket_width=bucket_width)
        .selectExpr("id", "unix_micros(fired_at) AS us").collect())
    assert got == _no_drop_replay(rows, 5_000_000)


def test_only_busy_keys_are_cut_into_ranges(spark):
    """A range for each key and stretch of positions would leave hardly a row to most ranges."""
    rows = [(seq, "busy" if seq % 2 else f"quiet_{seq % 10}", 20.0, seq) for seq in range(100)]
    found = alerts._split_busy_keys(spark.createDataFrame(rows, "seq long, id string, tmp double, _c long"), 20)
    ranges = {(r["id"], r["_split"], r["_b"]) for r in found.collect()}
    assert ranges == {("busy", True, b) for b in range(5)} | {(f"quiet_{k}", False, 0) for k in range(0, 10, 2)}


def test_no_drop_alerts_of_repeated_rows_and_rows_without_a_key(spark):
    rows = [(seq, None if key == "s1" else key, tmp, at) for seq, key, tmp, at in _made_up_rows(300, seed=3)]
    df = spark.createDataFrame(rows + rows[::3], SCHEMA)
    found = alerts.no_drop_alerts(df, 5, bucket_width=50).selectExpr("id", "unix_micros(fired_at) AS us").collect()
    assert Counter((r["id"] or "", r["us"]) for r in found) == _no_drop_replay([(s, k or "", t, at) for s, k, t, at in rows], 5_000_000)


def test_no_drop_alerts_rising_key_fires_every_delay(spark):
    # A key that never falls: the timer fires each time a row arrives at or after it.
    rows = [(i, "a", 10.0 + i, EPOCH + dt.timedelta(seconds=2 * i)) for i in range(8)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(r["fired_at"] for r in alerts.no_drop_alerts(df, 5, bucket_width=4).collect())
    assert got == [EPOCH + dt.timedelta(seconds=s) for s in (5, 11, 17)]


def test_jump_alerts_skip_invalid_values(spark):
    rows = [(1, "a", 10.0, EPOCH), (2, "a", None, EPOCH), (3, "a", float("nan"), EPOCH),
            (4, "a", 25.0, EPOCH), (5, "b", 0.0, EPOCH), (6, "a", 20.0, EPOCH),
            (7, "b", -10.5, EPOCH)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in alerts.jump_alerts(df, 10.0, bucket_width=2).collect())
    assert got == [(4, "a", 10.0, 25.0), (7, "b", 0.0, -10.5)]


def test_no_drop_alerts_with_partitions_that_have_no_rows(spark):
    rows = [(k, "th_1", 20.0, EPOCH + dt.timedelta(seconds=k)) for k in range(12)]
    found = alerts.no_drop_alerts(spark.createDataFrame(rows, SCHEMA)).persist()  # keeps empty partitions
    assert found.count() == 3
    found.unpersist()
    assert alerts.no_drop_alerts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_entering_timers_are_passed_on_batch_by_batch():
    """A task must not hold all buckets of its keys at once."""
    def batches():
        for n in range(100):
            taken.append(n)
            yield pd.DataFrame({"id": [f"th_{n // 2}"], "_b": [n % 2], "first_tmp": [1.0], "last_tmp": [1.0], "later_start": [True],
                                "end_due": [n], "cand_c": [[0]], "cand_due": [[5]]})

    taken = []
    folded = alerts._fold(batches())
    assert next(folded).values.tolist() == [["th_0", 0, pd.NA, pd.NA, False]] and len(taken) == 2
    rest = pd.concat(list(folded))
    assert len(rest) == 99 and rest["is_last"].sum() == 50 and rest["d_in"].dropna().tolist() == list(range(0, 100, 2))
