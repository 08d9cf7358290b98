"""Stateful per-sensor alerts, replayed over a table in delivery order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import valid_double
from tidewater.operators.groups import whole_groups
from tidewater.operators.ordered import DEFAULT_BUCKET_WIDTH, bucket_of, previous_rows


def jump_alerts(df: DataFrame, jump: float = 10.0, key: str = "id", order: str = "seq",
                bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Readings whose ``tmp`` differs from the key's previous valid one by more than ``jump``.

    Null and NaN readings are skipped and leave the previous value in place.
    Output: seq, id, prev_tmp, tmp.
    """
    kept = df.where(valid_double("tmp").isNotNull())
    prev = previous_rows(kept, [key], [order], ["tmp"], 1, "_prev", bucket_width)
    prev = prev.withColumn("prev_tmp", F.get(F.col("_prev"), 0)["tmp"])
    return (prev.where(F.abs(F.col("prev_tmp") - F.col("tmp")) > F.lit(jump))
            .select(order, key, "prev_tmp", "tmp"))


def delayed_timers(df: DataFrame, delay_seconds: int = 5, key: str = "id",
                   clock: str = "arrived_at") -> DataFrame:
    """Each row at once, plus one timer per key and due time ``clock + delay``.

    The clock is truncated to the millisecond before the delay is added;
    timers of one key with the same due time collapse into one.  Output:
    kind ('row' or 'timer'), seq (null for timers), id, at.
    """
    rows = df.select(F.lit("row").alias("kind"), "seq", key, F.col(clock).alias("at"))
    due = F.date_trunc("millisecond", F.col(clock)) + F.make_interval(secs=F.lit(delay_seconds))
    timers = (df.select(key, due.alias("at")).distinct()
              .select(F.lit("timer").alias("kind"), F.lit(None).cast("bigint").alias("seq"), key, "at"))
    return rows.unionByName(timers)




# No-drop alert ------------------------------------------------------------------
#
# Per key, in delivery order: a due timer fires before a row at or after its
# due time is handled; with no timer pending a row sets one at
# ``clock + delay``; with one pending, a value strictly below the previous
# one moves it there.  Pending timers fire at the end of input.
#
# The state machine is sequential per key.  Most keys have few rows, and one
# task replays all rows of such a key.  The rows of the busiest keys are cut
# into ranges of the delivery position (buckets), and for them the work runs in
# three passes over partitions sorted by (key, bucket, position):
#
# 1. each bucket is summarised by how it maps the pending timer entering it
#    to the one leaving it.  The clock never decreases in delivery order, so
#    an entering timer is due at most ``delay`` after the bucket's first
#    clock and fires at one of the rows within ``delay`` of it; the summary
#    lists those rows with the timer each one leaves at the bucket's end;
# 2. per key, a fold over its (few) bucket summaries gives the timer and the
#    previous value entering every bucket;
# 3. each bucket replays its rows from that entering state and emits alerts,
#    in the same pass as the keys that were left whole.

# A key with at most so many rows is left whole.
WHOLE_KEY_ROWS = 10_000

# No more keys than this are cut into ranges.  Any other key has less than a thousandth of all rows.
MOST_SPLIT_KEYS = 1000

_SUMMARY = ("id string, _b long, first_c long, first_tmp double, last_tmp double, "
            "later_start boolean, end_due long, cand_c array<long>, cand_due array<long>")
_ENTRY = "id string, _b long, d_in long, prev_tmp double, is_last boolean"


def _groups(batches: Iterator[pd.DataFrame], key: str,
            cols: Sequence[str]) -> Iterator[tuple[dict[str, np.ndarray], list[tuple[int, int]]]]:
    """Whole (key, bucket) groups of sorted batches: column arrays and the row range of each group in them."""
    for rows, edges in whole_groups(batches, [key, "_b"]):
        yield {c: rows[c].to_numpy() for c in (key, "_b", *cols)}, list(zip(edges, edges[1:]))


def _summarise(delay: int, key: str):
    def summary(arrays: dict[str, np.ndarray], lo: int, hi: int) -> tuple:
        c = arrays["_c"][lo:hi].astype(np.int64)
        tmp = arrays["tmp"][lo:hi].astype(float)
        falls = np.flatnonzero(tmp[1:] < tmp[:-1]) + 1
        b0 = int(falls[0]) if len(falls) else len(c)
        # Timer left at the end of the prefix [0, b0) when a timer fires at row j.
        nxt = np.searchsorted(c[:b0], c[:b0] + delay, side="left").tolist()
        clocks = c.tolist()
        due_from = [0] * b0
        for j in range(b0 - 1, -1, -1):
            k = nxt[j]
            due_from[j] = due_from[k] if k < b0 else clocks[j] + delay
        n_cand = min(int(np.searchsorted(c[:b0], c[0] + delay, side="left")) + 1, b0)
        end_due = None
        if b0 < len(c):
            values = tmp.tolist()
            due = clocks[b0] + delay
            for i in range(b0 + 1, len(clocks)):
                if due <= clocks[i] or values[i] < values[i - 1]:
                    due = clocks[i] + delay
            end_due = due
        return (arrays[key][lo], int(arrays["_b"][lo]), clocks[0], float(tmp[0]),
                float(tmp[-1]), b0 < len(c), end_due, clocks[:n_cand], due_from[:n_cand])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["id", "_b", "first_c", "first_tmp", "last_tmp", "later_start", "end_due",
                "cand_c", "cand_due"]
        for arrays, groups in _groups(batches, key, ("_c", "tmp")):
            frame = pd.DataFrame([summary(arrays, lo, hi) for lo, hi in groups], columns=cols)
            frame["end_due"] = frame["end_due"].astype("Int64")
            yield frame
    return run


def _entries(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["id", "_b", "d_in", "prev_tmp", "is_last"])
    return frame.astype({"d_in": "Int64", "prev_tmp": "Float64"})


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per key, the timer and previous value entering each bucket (input sorted by key, bucket).

    Whether a bucket is its key's last one shows with the next row, so one entry waits for the next batch.
    """
    waiting, due, last = None, None, None
    for s in batches:
        done = []
        columns = [s[c].tolist() for c in ("id", "_b", "first_tmp", "last_tmp", "later_start", "end_due", "cand_c", "cand_due")]
        for k, bucket, first_tmp, last_tmp, later_start, end_due, cand_c, cand_due in zip(*columns):
            if waiting is not None:
                done.append((*waiting, k != waiting[0]))
                if k != waiting[0]:
                    due, last = None, None
            waiting = (k, bucket, due, last)
            fresh = due is None or first_tmp < last
            if later_start:
                due = int(end_due)
            else:
                j = 0 if fresh else int(np.searchsorted(cand_c, due, side="left"))
                due = int(cand_due[j]) if j < len(cand_c) else due
            last = float(last_tmp)
        if done:
            yield _entries(done)
    if waiting is not None:
        yield _entries([(*waiting, True)])


def _replay(delay: int):
    """Alerts of sorted rows: a bucket begins with its entry state, a key that was left whole with its first reading."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, due, last, is_last = None, None, None, False
        for batch in batches:
            ids, fired = [], []
            columns = [batch[c].tolist() for c in ("id", "_b", "_kind", "_c", "tmp", "d_in", "prev_tmp", "is_last")]
            for k, bucket, kind, c, tmp, d_in, prev_tmp, ends in zip(*columns):
                if group != (k, bucket):
                    if is_last and due is not None:
                        ids.append(group[0])
                        fired.append(due)
                    group, due, last, is_last = (k, bucket), None, None, True
                if kind == 0:
                    due = None if pd.isna(d_in) else int(d_in)
                    last = None if pd.isna(prev_tmp) else prev_tmp
                    is_last = ends
                    continue
                if due is not None and due <= c:
                    ids.append(k)
                    fired.append(due)
                    due = None
                if due is None or (last is not None and tmp < last):
                    due = int(c) + delay
                last = tmp
            yield _fired(ids, fired)
        if is_last and due is not None:
            yield _fired([group[0]], [due])
    return run


def _fired(ids: list, due: list[int]) -> pd.DataFrame:
    return pd.DataFrame({"id": pd.Series(ids, dtype=object), "_due": pd.Series(due, dtype="int64")})


def _split_busy_keys(rows: DataFrame, bucket_width: int) -> DataFrame:
    """Add ``_split``, whether the rows of the key are cut into ranges, and ``_b``, the row's range."""
    busiest = (rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.count("_c").alias("_n"))
               .where(F.col("_n") > min(WHOLE_KEY_ROWS, bucket_width)).orderBy(F.desc("_n"), "id").limit(MOST_SPLIT_KEYS)
               .select("id", F.lit(True).alias("_split")))
    return (rows.join(busiest, "id", "left").withColumn("_split", F.coalesce("_split", F.lit(False)))
            .withColumn("_b", F.when(F.col("_split"), bucket_of("seq", bucket_width)).otherwise(F.lit(0))))


def no_drop_alerts(df: DataFrame, delay_seconds: int = 5, key: str = "id", order: str = "seq",
                   clock: str = "arrived_at",
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Alert when a key's value has not fallen for ``delay_seconds`` of the clock.

    Rows with a null or NaN value are skipped.  The clock must not decrease
    in delivery order, as holds for a processing-time clock.  Output: id,
    fired_at.
    """
    delay = delay_seconds * 1_000_000
    kept = _split_busy_keys(df.where(valid_double("tmp").isNotNull()).select(
        F.col(key).alias("id"), F.col(order).alias("seq"), "tmp", F.unix_micros(F.col(clock)).alias("_c")), bucket_width)
    by_bucket = kept.where("_split").select("id", "_b", "seq", "tmp", "_c").repartition("id", "_b").sortWithinPartitions("id", "_b", "seq")
    summaries = by_bucket.mapInPandas(_summarise(delay, "id"), _SUMMARY)
    entries = (summaries.repartition("id").sortWithinPartitions("id", "_b")
               .mapInPandas(_fold, _ENTRY))

    heads = entries.select("id", "_b", F.lit(0).alias("_kind"), "d_in", "prev_tmp", "is_last")
    rows = kept.select("id", "_b", F.lit(1).alias("_kind"), "seq", "tmp", "_c")
    replay = (rows.unionByName(heads, allowMissingColumns=True).repartition("id", "_b")
              .sortWithinPartitions("id", "_b", "_kind", "seq")
              .mapInPandas(_replay(delay), "id string, _due long"))
    return replay.select(F.col("id").alias(key), F.timestamp_micros("_due").alias("fired_at"))
