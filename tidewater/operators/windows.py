"""Tumbling, sliding and session windows in event and processing time.

Time windows use Spark's ``window`` grouping column, which aligns windows to
the epoch (plus an optional offset) and makes them half-open, so the same
code runs on tables and streams.  Event time is ``ts`` in epoch seconds and
bounds are reported as epoch seconds; processing time is a recorded
timestamp column and bounds stay timestamps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.strings import valid_double
from tidewater.operators.groups import whole_groups


def _seconds(n: int) -> str:
    return f"{n} seconds"


def event_time(ts: str = "ts") -> Column:
    """Event-time timestamp of epoch seconds ``ts``."""
    return F.timestamp_seconds(F.col(ts))


def window_column(time: Column, size: int, slide: int | None = None, offset: int = 0) -> Column:
    """Spark window struct of ``size`` seconds, advancing by ``slide``, shifted by ``offset``."""
    slide = slide or size
    return F.window(time, _seconds(size), _seconds(slide), _seconds(offset))


def event_windows(df: DataFrame, size: int, slide: int | None = None, key: str = "id",
                  aggs: Sequence[Column] = (), ts: str = "ts") -> DataFrame:
    """Aggregate per key and event-time window; bounds in epoch seconds.

    Output: key, window_start, window_end, then ``aggs`` (default ``ct``).
    """
    aggs = list(aggs) or [F.count(F.lit(1)).alias("ct")]
    grouped = df.groupBy(key, window_column(event_time(ts), size, slide).alias("_w")).agg(*aggs)
    return grouped.select(key, F.unix_seconds(F.col("_w.start")).alias("window_start"),
                          F.unix_seconds(F.col("_w.end")).alias("window_end"),
                          *[c for c in grouped.columns if c not in (key, "_w")])


def window_sum_first_ts(df: DataFrame, size: int, key: str = "id") -> DataFrame:
    """Tumbling event-time sum of ``tmp`` keeping the ts of the window's first arrival."""
    tmp = valid_double("tmp")
    return event_windows(df, size, None, key, [
        F.min_by("ts", "seq").alias("ts"),
        F.sum(tmp).alias("sum_tmp")])


def hourly_stats(df: DataFrame, key: str = "id") -> DataFrame:
    """Per key and event-time hour: ct, n_tmp, min, max and average temperature."""
    tmp = valid_double("tmp")
    out = event_windows(df, 3600, None, key, [
        F.count(F.lit(1)).alias("ct"),
        F.count(tmp).alias("n_tmp"),
        F.min(tmp).alias("min_tmp"),
        F.max(tmp).alias("max_tmp"),
        F.avg(tmp).alias("avg_tmp")])
    return out.withColumnRenamed("window_start", "hour_start").drop("window_end")


def processing_windows(df: DataFrame, size: int, slide: int | None = None, offset: int = 0,
                       keys: Sequence[str] = ("id",), clock: str = "arrived_at",
                       aggs: Sequence[Column] = ()) -> DataFrame:
    """Aggregate per key and processing-time window of the recorded ``clock``.

    Output: keys, window_start, window_end (timestamps), then ``aggs``
    (default ``ct``).
    """
    aggs = list(aggs) or [F.count(F.lit(1)).alias("ct")]
    grouped = df.groupBy(*keys, window_column(F.col(clock), size, slide, offset).alias("_w")).agg(*aggs)
    return grouped.select(*keys, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"),
                          *[c for c in grouped.columns if c not in (*keys, "_w")])


def sessions(df: DataFrame, key: str, time: str, gap: int) -> DataFrame:
    """Sessions per key: rows at most ``gap`` apart in ``time`` share a session.

    ``time`` is a whole number.  Output: key, start (first time), last (last time), ct (rows).

    Rows that lie in the same stretch of ``gap`` share a session whatever lies between them, so they are
    counted first.  A key then has one row for each stretch, however many rows it has in it.
    """
    stretch = F.floor(F.col(time) / F.lit(max(gap, 1))).alias("_stretch")
    parts = df.groupBy(key, stretch).agg(F.min(time).alias("start"), F.max(time).alias("last"), F.count(F.lit(1)).alias("ct"))
    along = Window.partitionBy(key).orderBy("start")
    begins = F.coalesce(F.col("start") - F.lag("last").over(along) > gap, F.lit(True)).cast("int")
    numbered = parts.withColumn("_new", begins).withColumn(
        "_session", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(key, "_session").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.sum("ct").alias("ct")).drop("_session")


def event_sessions(df: DataFrame, gap: int = 5, key: str = "id") -> DataFrame:
    """Event-time sessions per key; ``session_end`` is the last ts plus ``gap``."""
    return sessions(df, key, "ts", gap).select(
        key, F.col("start").alias("session_start"), (F.col("last") + gap).alias("session_end"), "ct")


def processing_sessions(df: DataFrame, gap: int = 5, key: str = "id", clock: str = "arrived_at") -> DataFrame:
    """Processing-time sessions per key over the recorded clock (microsecond precision)."""
    out = sessions(df.select(key, F.unix_micros(F.col(clock)).alias("_us")), key, "_us", gap * 1_000_000)
    return out.select(key, F.timestamp_micros("start").alias("session_start"),
                      F.timestamp_micros(F.col("last") + gap * 1_000_000).alias("session_end"), "ct")


def apply_per_window(df: DataFrame, fn: Callable[[str, pd.Timestamp, pd.Timestamp, dict[str, np.ndarray]], int],
                     size: int, key: str = "word", clock: str = "arrived_at") -> DataFrame:
    """Call ``fn(key, start, end, rows)`` once per key and processing-time window.

    ``fn`` sees the window's whole content in one call, as an array for each
    column, and returns a count.  Output: key, window_start, window_end, ct.

    Most windows hold a few rows, so a task takes many of them from each
    Arrow batch of its sorted rows.
    """
    content = [c for c in df.columns if c != key]
    staged = df.withColumn("_w", window_column(F.col(clock), size)).select(
        key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *content)
    group = [key, "window_start"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, edges in whole_groups(batches, group):
            arrays = {c: rows[c].to_numpy() for c in content}
            out = rows[[key, "window_start", "window_end"]].iloc[edges[:-1]]
            cts = [fn(k, start, end, {c: a[lo:hi] for c, a in arrays.items()})
                   for k, start, end, lo, hi in zip(out[key], out["window_start"], out["window_end"], edges, edges[1:])]
            yield out.assign(ct=cts)

    schema = f"{key} string, window_start timestamp, window_end timestamp, ct long"
    return staged.repartition(*group).sortWithinPartitions(*group).mapInPandas(run, schema)
