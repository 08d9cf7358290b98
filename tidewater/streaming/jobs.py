"""Streaming jobs.

Each job takes a streaming DataFrame and the folders for its output and its
checkpoint, runs until the available input is processed
(``availableNow``), and can be started again on the same checkpoint when
more input has arrived: state, offsets and outputs carry over, so a stop
and restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.strings import valid_double
from tidewater.operators import words
from tidewater.operators.windows import event_windows
from tidewater.sinks.files import CSV_OPTIONS
from tidewater.sources import feed as parsing
from tidewater.sources.tables import event_time_readings
from tidewater.streaming import upserts
from tidewater.streaming.carried import KeyedState, in_order


def run_available(query: StreamingQuery, timeout: int | None = None) -> None:
    """Wait for an ``availableNow`` run to finish; only a given ``timeout`` in seconds stops it."""
    if timeout is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout} s")
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, mode: str,
           batch: Callable[[DataFrame, int], None], name: str) -> StreamingQuery:
    return (df.writeStream.queryName(name).outputMode(mode).foreachBatch(batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def window_upserts(readings: DataFrame, out: str, checkpoint: str, size: int = 60, delay: int = 4000) -> StreamingQuery:
    """Event-time window count and valid-temperature sum per sensor, upserted per batch.

    Readings arrive in the order of ``seq``, which counts once even when repeated in a later batch; rows
    without a usable second-resolution ``ts`` are left out.  The watermark trails the largest event time of
    earlier batches by ``delay`` seconds, and windows that ended before it take no more readings.  The
    table of windows, keyed by (id, window_start), is the state too: a batch adds to the windows still open.
    """
    spark = readings.sparkSession
    windows = KeyedState(spark, out, ["id", "window_start", "window_end"],
                         "id string, window_start long, window_end long, ct long, sum_tmp double")
    largest = KeyedState(spark, f"{checkpoint}/largest", ["job"], "job string, ts long")

    def step(new: DataFrame, batch_id: int) -> None:
        seen = next((row["ts"] for row in largest.before(batch_id).collect()), None)
        still_open = F.lit(True) if seen is None else F.col("window_end") > seen - delay
        totals = [F.count(F.lit(1)).alias("ct"), F.sum(valid_double("tmp")).alias("sum_tmp")]
        added = event_windows(event_time_readings(new), size, aggs=totals).withColumn("changed", F.lit(True))
        known = windows.before(batch_id).withColumn("changed", F.lit(False))
        merged = added.unionByName(known).where(still_open).groupBy(*windows.keys).agg(
            F.sum("ct").alias("ct"), F.sum("sum_tmp").alias("sum_tmp"), F.bool_or("changed").alias("changed"))
        windows.write(merged.where("changed").drop("changed"), batch_id)
        latest = event_time_readings(new).agg(F.greatest(F.max("ts"), F.lit(seen).cast("long")).alias("ts"))
        largest.write(latest.where("ts is not null").select(F.lit("all").alias("job"), "ts"), batch_id)

    return in_order(readings.select("seq", "id", "ts", "tmp"), "seq", checkpoint, step, "window_upserts")


def dedup_table(readings: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Exactly-once readings table partitioned by arrival hour.

    Repeated deliveries of a ``seq`` are dropped against the stream's state,
    also across batches and restarts; the file sink's commit log makes each
    batch land once.
    """
    rows = (readings.dropDuplicates(["seq"])
            .withColumn("arrival_hour", F.date_trunc("hour", "arrived_at")))
    return (rows.writeStream.queryName("dedup_table").format("parquet").outputMode("append")
            .partitionBy("arrival_hour").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(out))


def word_counts(lines: DataFrame, out: str, checkpoint: str, sep: str = " ") -> StreamingQuery:
    """Running word counts over arriving lines, upserted per batch keyed by word.

    Lines count once per ``line_id`` across batches and restarts.
    """
    unique = lines.where(F.col("line").isNotNull()).dropDuplicates(["line_id"])
    counts = words.word_count(words.tokenize(unique, sep=sep))
    return _start(counts, checkpoint, "update", upserts.batch_writer(out), "word_counts")


def key_counts(readings: DataFrame, out: str, checkpoint: str, key: str = "id",
               sink: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Continuously updated number of rows per key (one per ``seq``)."""
    counts = readings.dropDuplicates(["seq"]).groupBy(key).agg(F.count(F.lit(1)).alias("ct"))
    return _start(counts, checkpoint, "update", sink or upserts.batch_writer(out), "key_counts")


def ingest_feed(messages: DataFrame, out: str, quarantine: str, checkpoint: str,
                parser: Callable[[DataFrame], DataFrame] = parsing.parse_csv_readings) -> StreamingQuery:
    """Parse topic messages into a readings table and a quarantine.

    Messages count once per ``msg_id`` across batches.  Each batch is parsed
    once, persisted, and written to both outputs under its batch id, so a
    retried batch replaces its own files.
    """
    unique = messages.dropDuplicates(["msg_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parser(batch).persist()
        try:
            (parsing.valid_readings(parsed).write.mode("overwrite")
             .parquet(f"{out}/_batch={batch_id}"))
            (parsing.quarantined(parsed).write.mode("overwrite")
             .parquet(f"{quarantine}/_batch={batch_id}"))
        finally:
            parsed.unpersist()

    return _start(unique, checkpoint, "append", write, "ingest_feed")


def append_csv(rows: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append rows to a folder of headerless CSV files as the stream advances."""
    return (rows.writeStream.queryName("append_csv").format("csv").options(**CSV_OPTIONS)
            .outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(out))


def append_rows(rows: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append rows to a Parquet table as the stream advances."""
    return (rows.writeStream.queryName("append_rows").format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
