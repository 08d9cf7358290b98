"""Per-key stateful processors for ``transformWithStateInPandas``.

State lives in the stream's state store and is checkpointed with it, so
values and timers survive a restart.  Within a micro-batch a
key's rows are sorted by their ordering columns before they are applied;
across batches the source delivers each key's rows in order.  Event-time
timers run on a recorded clock column with a watermark on it, so a replay
gives the same result as the live run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor,
                                                      StatefulProcessorHandle, TimerValues)

from tidewater.session import STATE_STORE


def _all_rows(rows: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    frames = list(rows)
    df = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
    return df.sort_values(list(order), kind="stable").reset_index(drop=True)


def epoch_micros(clock: pd.Series) -> np.ndarray:
    """Epoch microseconds of a timestamp column (naive values are in the session's UTC)."""
    if getattr(clock.dt, "tz", None) is not None:
        clock = clock.dt.tz_convert("UTC").dt.tz_localize(None)
    return clock.astype("datetime64[us]").astype("int64").to_numpy()


def _timestamps(micros: list[int]) -> pd.Series:
    return pd.Series(pd.to_datetime(micros, unit="us"))


class SilenceWatch(StatefulProcessor):
    """User keyed logic: report a sensor that stays silent for ``timeout`` of event time.

    Per key it keeps the latest reading time and the number of readings; each
    reading moves the key's timer to ``latest + timeout`` (deleting the old
    one).  When the timer fires the key is reported with its count and the
    time it fell silent.  Output: id, silent_since, readings.

    Event-time timers fire when the stream's watermark passes them, and the
    watermark moves once per micro-batch; a key that reports again within
    the same micro-batch that would have fired its timer is not reported, so
    the reports depend on how the input is cut into micro-batches.
    """

    def __init__(self, timeout_seconds: int = 60, time_col: str = "rt"):
        self.timeout_ms = timeout_seconds * 1000
        self.time_col = time_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", "latest_ms long, readings long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _all_rows(rows, ["seq"])
        latest, count = self.state.get() if self.state.exists() else (None, 0)
        newest = int(epoch_micros(df[self.time_col]).max() // 1000)
        if latest is not None and newest > latest:
            self.handle.deleteTimer(latest + self.timeout_ms)
        if latest is None or newest > latest:
            latest = newest
            self.handle.registerTimer(latest + self.timeout_ms)
        self.state.update((latest, count + len(df)))
        return iter([])

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        latest, count = self.state.get()
        yield pd.DataFrame({"id": [key[0]], "silent_since": _timestamps([latest * 1000]),
                            "readings": [count]})

    def close(self) -> None:
        pass


def keyed_process(df: DataFrame, key: str, processor: StatefulProcessor, output_schema: str,
                  time_mode: str = "None", event_time: str | None = None,
                  watermark_delay: str = "0 seconds") -> DataFrame:
    """Run ``processor`` per key; with an event-time column, timers follow its watermark.

    Processors keep several states per key, which of Spark's state stores only the RocksDB one
    can; the session is set to it.
    """
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    if event_time is not None:
        df = df.withWatermark(event_time, watermark_delay)
    return df.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output_schema,
        outputMode="Append", timeMode=time_mode)
