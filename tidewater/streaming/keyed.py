"""Stream jobs with keyed state and timers: alerts, word state, late data and continuous counts.

Each job runs the same operator as its batch form over the new rows of a micro-batch, together with the
few rows that stand for the state of their keys.  Its results are those of one run over all
rows, wherever the stream was cut or stopped.  Outputs lie in folders under ``work``, see
``carried.delivered``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.strings import valid_double
from tidewater.operators import alerts, lateness, words
from tidewater.sources.tables import event_time_readings
from tidewater.streaming import upserts
from tidewater.streaming.carried import KeyedState, delivered, in_order


def _after(clock: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(clock) + seconds * 1_000_000)


def jump_alerts(readings: DataFrame, work: str, jump: float = 10.0) -> StreamingQuery:
    """Readings that differ by more than ``jump`` from the sensor's previous one, delivered to ``alerts``.

    The state is the last valid reading of each sensor.
    """
    last = KeyedState(readings.sparkSession, f"{work}/last", ["id"], "id string, seq long, tmp double")

    def step(new: DataFrame, batch_id: int) -> None:
        kept = new.where(valid_double("tmp").isNotNull()).select("id", "seq", "tmp")
        found = alerts.jump_alerts(last.of(kept, batch_id).unionByName(kept), jump)
        upserts.batch_writer(f"{work}/alerts")(found, batch_id)
        last.write(kept.groupBy("id").agg(F.max("seq").alias("seq"), F.max_by("tmp", "seq").alias("tmp")), batch_id)

    return in_order(readings, "seq", work, step, "jump_alerts")


def _no_drop_state(spark: SparkSession, work: str) -> KeyedState:
    return KeyedState(spark, f"{work}/timers", ["id"], "id string, seq long, tmp double, arrived_at timestamp")


def no_drop_alerts(readings: DataFrame, work: str, delay: int = 5) -> StreamingQuery:
    """Alerts (id, due_at) for sensors whose temperature has not fallen for ``delay`` seconds, delivered to ``alerts``.

    A pending timer is kept as the reading that would set it: the sensor's last temperature at the time when
    the timer was set.  Timers fire as soon as a reading of any sensor shows that their time has come.
    """
    timers = _no_drop_state(readings.sparkSession, work)

    def step(new: DataFrame, batch_id: int) -> None:
        now = new.agg(F.max("arrived_at")).first()[0]
        pending = timers.before(batch_id).where(F.col("arrived_at").isNotNull())
        rows = pending.unionByName(new.where(valid_double("tmp").isNotNull()).select(*pending.columns))
        due = alerts.no_drop_alerts(rows, delay).withColumnRenamed("fired_at", "due_at").persist()
        try:
            fired = F.coalesce(F.col("due_at") <= F.lit(now), F.lit(False))
            upserts.batch_writer(f"{work}/alerts")(due.where(fired), batch_id)
            latest = rows.groupBy("id").agg(F.max("seq").alias("seq"), F.max_by("tmp", "seq").alias("tmp"))
            left = due.where(~fired).select("id", _after(F.col("due_at"), -delay).alias("arrived_at"))
            timers.write(latest.join(left, "id", "left"), batch_id)
        finally:
            due.unpersist()

    return in_order(readings, "seq", work, step, "no_drop_alerts")


def pending_no_drop_timers(spark: SparkSession, work: str, delay: int = 5) -> DataFrame:
    """Timers (id, due_at) that wait in the state of ``no_drop_alerts``."""
    held = _no_drop_state(spark, work).current().where(F.col("arrived_at").isNotNull())
    return held.select("id", _after(F.col("arrived_at"), delay).alias("due_at"))


def _delayed_state(spark: SparkSession, work: str) -> KeyedState:
    return KeyedState(spark, f"{work}/pending", ["id", "at"], "id string, at timestamp, waits boolean")


def delayed_timers(readings: DataFrame, work: str, delay: int = 5) -> StreamingQuery:
    """Each reading at once (``rows``), and a message ``delay`` seconds after it (``timers``): kind, seq, id, at.

    Timers of a sensor that are due together are one.  They fire once a reading of any sensor shows that their time has come.
    """
    timers = _delayed_state(readings.sparkSession, work)

    def step(new: DataFrame, batch_id: int) -> None:
        now = new.agg(F.max("arrived_at")).first()[0]
        made = alerts.delayed_timers(new, delay)
        upserts.batch_writer(f"{work}/rows")(made.where("kind = 'row'"), batch_id)
        held, added = timers.before(batch_id).where("waits").select("id", "at"), made.where("kind = 'timer'").select("id", "at")
        waits = F.coalesce(F.col("at") > F.lit(now), F.lit(True)).alias("waits")
        # Most timers are set and fire in one batch; the state never holds those.
        timers.write(held.union(added.where(waits)).distinct().select("id", "at", waits), batch_id)
        fired = held.union(added).where(~waits).distinct().select(F.lit("timer").alias("kind"), F.lit(None).cast("long").alias("seq"), "id", "at")
        upserts.batch_writer(f"{work}/timers")(fired, batch_id)

    return in_order(readings, "seq", work, step, "delayed_timers")


def pending_delayed_timers(spark: SparkSession, work: str) -> DataFrame:
    """Messages that wait in the state of ``delayed_timers``."""
    return _delayed_state(spark, work).current().where("waits").select(
        F.lit("timer").alias("kind"), F.lit(None).cast("long").alias("seq"), "id", "at")


def _tokens(lines: DataFrame) -> DataFrame:
    return words.tokenize(lines.where(F.col("line").isNotNull()))


def first_seen(lines: DataFrame, work: str) -> StreamingQuery:
    """Each word where it first occurs (word, line_id, position), delivered to ``words``, which is the state too."""
    seen = KeyedState(lines.sparkSession, f"{work}/words", ["word"], "word string, line_id long, position int")

    def step(new: DataFrame, batch_id: int) -> None:
        first = words.first_occurrences(_tokens(new))
        seen.write(first.join(seen.before(batch_id).select("word"), "word", "left_anti"), batch_id)

    return in_order(lines, "line_id", work, step, "first_seen")


def word_ordinals(lines: DataFrame, work: str) -> StreamingQuery:
    """Each word with how many times it has occurred so far (line_id, position, word, n), delivered to ``ordinals``."""
    counts = KeyedState(lines.sparkSession, f"{work}/counts", ["word"], "word string, ct long")

    def step(new: DataFrame, batch_id: int) -> None:
        tokens = _tokens(new)
        earlier = counts.of(tokens, batch_id)
        numbered = words.running_word_count(tokens, "n").join(earlier, "word", "left").select(
            "line_id", "position", "word", (F.col("n") + F.coalesce("ct", F.lit(0))).alias("n"))
        upserts.batch_writer(f"{work}/ordinals")(numbered, batch_id)
        counts.write(counted_up(words.word_count(tokens), earlier, ["word"]), batch_id)

    return in_order(lines, "line_id", work, step, "word_ordinals")


def counted_up(counts: DataFrame, earlier: DataFrame, keys: list[str]) -> DataFrame:
    """``counts`` (keys, ct) with the count that ``earlier`` has for the same keys added."""
    before = earlier.select(*keys, F.col("ct").alias("_before"))
    return counts.join(before, keys, "left").withColumn("ct", F.col("ct") + F.coalesce("_before", F.lit(0))).drop("_before")


class WindowTable(KeyedState):
    """Counts of windows.  Those that only one batch can count lie apart, as there is nothing to merge or look up for them."""

    def __init__(self, spark: SparkSession, work: str):
        super().__init__(spark, f"{work}/windows", ["id", "window_start", "window_end"],
                         "id string, window_start long, window_end long, ct long")
        self.work = work

    def write_final(self, counts: DataFrame, batch_id: int) -> None:
        """Keep counts of windows that no other batch adds to."""
        upserts.batch_writer(f"{self.work}/final_windows")(counts, batch_id)

    def current(self) -> DataFrame:
        return super().current().unionByName(delivered(self.spark, self.work, "final_windows"))


def late_windows(readings: DataFrame, work: str, size: int, slide: int | None = None, delay: int = 2, allowed: int = 2) -> StreamingQuery:
    """Counts per sensor and event-time window as upserts (see ``window_state``), and readings that no window took to ``late``.

    The watermark follows every single reading: the largest event time before it, of all sensors, minus ``delay``.
    That time is carried from batch to batch.  Most windows begin after all event times of earlier batches and close before
    the batch ends, so their counts are final.  The others are added to what earlier batches counted.
    """
    windows = window_state(readings.sparkSession, work)
    largest = KeyedState(readings.sparkSession, f"{work}/largest", ["job"], "job string, seq long, ts long")

    def step(new: DataFrame, batch_id: int) -> None:
        rows = event_time_readings(new).select("seq", "id", "ts", "tmp")
        before = largest.before(batch_id)
        seen = next((row["ts"] for row in before.collect()), None)
        carried = before.select("seq", F.lit(None).cast("string").alias("id"), "ts", F.lit(None).cast("double").alias("tmp"))
        latest = rows.unionByName(carried).agg(F.max("seq").alias("seq"), F.max("ts").alias("ts")).where("seq is not null")
        largest.write(latest.select(F.lit("all").alias("job"), "seq", "ts"), batch_id)
        reached = next((row["ts"] for row in largest.before(batch_id + 1).collect()), None)
        marked = lateness.with_watermark(rows.unionByName(carried), delay).where(F.col("id").isNotNull()).persist()
        try:
            upserts.batch_writer(f"{work}/late")(lateness.rejected_rows(marked, size, slide, allowed), batch_id)
            pairs = lateness.assign_windows(marked, size, slide)
            closed = F.lit(reached).cast("long") - delay - allowed
            final = (F.col("window_end") <= closed) & (F.lit(True) if seen is None else F.col("window_start") > seen)
            windows.write_final(lateness.accepted_counts(pairs.where(final), allowed), batch_id)
            # Only readings near the ends of the batch's time lie in windows that other batches count too.
            near = (F.col("ts") > closed - size) | (F.lit(False) if seen is None else F.col("ts") < seen + size)
            shared = lateness.assign_windows(marked.where(near), size, slide).where(~final)
            added = lateness.accepted_counts(shared, allowed).withColumn("changed", F.lit(True))
            still_open = F.lit(True) if seen is None else F.col("window_end") > seen - delay - allowed
            known = windows.before(batch_id).where(still_open).withColumn("changed", F.lit(False))
            merged = added.unionByName(known).groupBy(*windows.keys).agg(F.sum("ct").alias("ct"), F.bool_or("changed").alias("changed"))
            windows.write(merged.where("changed").drop("changed"), batch_id)
        finally:
            marked.unpersist()

    return in_order(readings, "seq", work, step, "late_windows")


def window_state(spark: SparkSession, work: str) -> WindowTable:
    """The table of counts that ``late_windows`` keeps."""
    return WindowTable(spark, work)


def document_counts(rows: DataFrame, order: str, work: str, keys: list[str], schema: str, write,
                    prepare=lambda new: new) -> StreamingQuery:
    """Rows per ``keys``; ``write(changed, batch_id)`` gets each key whose count a batch changed, with its new count."""
    counts = KeyedState(rows.sparkSession, f"{work}/counts", keys, f"{schema}, ct long")

    def step(new: DataFrame, batch_id: int) -> None:
        added = prepare(new).groupBy(*keys).agg(F.count("*").alias("ct"))
        counts.write(counted_up(added, counts.of(added, batch_id), keys), batch_id)
        write(upserts.current(rows.sparkSession, counts.folder, keys, [batch_id]), batch_id)

    return in_order(rows, order, work, step, "document_counts")
