"""Delivery audits and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import MILLIS_THRESHOLD


def offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct messages, repeats, offset range and gaps.

    Counts come from one aggregation over all rows; distinct counts are
    taken after a first grouping by delivery id, so nothing is collected
    per partition.
    """
    per_message = messages.groupBy("topic", "kafka_partition", "msg_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("partition_offset").alias("_offset"),
        F.max(F.col("value").isNull().cast("int")).alias("_null"))
    per_offset = per_message.groupBy("topic", "kafka_partition", "_offset").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_messages"),
        F.sum("_null").alias("_nulls"))
    out = per_offset.groupBy("topic", "kafka_partition").agg(
        F.sum("_rows").alias("rows"), F.sum("_messages").alias("messages"),
        F.min("_offset").alias("first_offset"), F.max("_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("_offsets"), F.sum("_nulls").alias("null_values"))
    return out.select(
        "topic", "kafka_partition", F.col("rows").cast("bigint").alias("rows"),
        F.col("messages").cast("bigint").alias("messages"),
        (F.col("rows") - F.col("messages")).cast("bigint").alias("repeats"),
        "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_offsets")).cast("bigint").alias("missing"),
        F.col("null_values").cast("bigint").alias("null_values"))


def readings_quality(raw: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Per sensor: repeats, missing and millisecond times, missing and NaN values, late and ahead rows.

    Computed over the raw rows; the per-reading counts use one copy per
    ``seq``, found by a first grouping on (id, seq).
    """
    arrival = F.unix_seconds(F.col("arrived_at"))
    seconds = F.col("ts").isNotNull() & (F.col("ts") < MILLIS_THRESHOLD)
    per_seq = raw.groupBy("id", "seq").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("ts").alias("ts"),
        F.first("tmp").alias("tmp"), F.first("arrived_at").alias("arrived_at"))
    flag = lambda c: F.sum(F.coalesce(c, F.lit(False)).cast("bigint"))
    out = per_seq.groupBy("id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("readings"),
        flag(F.col("ts").isNull()).alias("null_ts"),
        flag(F.col("ts") >= MILLIS_THRESHOLD).alias("ms_ts"),
        flag(F.col("tmp").isNull()).alias("null_tmp"),
        flag(F.isnan("tmp")).alias("nan_tmp"),
        flag(seconds & (F.col("ts") < arrival - late_seconds)).alias("late"),
        flag(F.col("ts") > arrival).alias("ahead"))
    return out.select("id", F.col("rows").cast("bigint").alias("rows"), "readings",
                      (F.col("rows") - F.col("readings")).cast("bigint").alias("repeats"),
                      "null_ts", "ms_ts", "null_tmp", "nan_tmp", "late", "ahead")


def arrival_lag(df: DataFrame, delay_seconds: int = 2, accuracy: int = 10000) -> DataFrame:
    """Per sensor, how far arrival lags event time: the input for choosing a watermark delay.

    ``df`` holds one row per reading with ``ts`` in epoch seconds.  The lag
    is arrival second minus ``ts`` (negative when a reading runs ahead of
    arrival).  Percentiles are approximate with rank error about
    1/``accuracy``; the sketch is merged across tasks, so a hot sensor is
    summarised before the shuffle like any other.  Output: id, readings,
    lag_p50, lag_p95, lag_p99, lag_max, ahead, beyond_delay, share_beyond.
    """
    lag = (F.unix_seconds(F.col("arrived_at")) - F.col("ts")).alias("_lag")
    staged = df.select("id", lag)
    out = staged.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("_lag", [0.5, 0.95, 0.99], accuracy).alias("_p"),
        F.max("_lag").alias("lag_max"),
        F.sum((F.col("_lag") < 0).cast("bigint")).alias("ahead"),
        F.sum((F.col("_lag") > delay_seconds).cast("bigint")).alias("beyond_delay"))
    return out.select(
        "id", "readings", F.col("_p")[0].alias("lag_p50"), F.col("_p")[1].alias("lag_p95"),
        F.col("_p")[2].alias("lag_p99"), "lag_max", "ahead", "beyond_delay",
        (F.col("beyond_delay") / F.col("readings")).alias("share_beyond"))
