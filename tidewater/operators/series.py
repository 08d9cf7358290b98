"""Even series and gaps of irregular readings, in event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.strings import valid_double
from tidewater.operators.windows import event_sessions


def even_series(readings: DataFrame, step: int = 60, longest_fill: int = 600) -> DataFrame:
    """Mean temperature per sensor and ``step`` seconds: id, minute (start of the step), ct, avg_tmp.

    A step without readings that starts at most ``longest_fill`` seconds after the last one with readings takes
    over its mean, with ct 0, if readings follow later.  Null and NaN temperatures are left out.
    """
    start = (F.col("ts") - F.pmod(F.col("ts"), F.lit(step))).alias("start")
    means = (readings.where(valid_double("tmp").isNotNull()).groupBy("id", start)
             .agg(F.count("*").alias("n"), F.avg("tmp").alias("avg_tmp")))
    following = F.lead("start").over(Window.partitionBy("id").orderBy("start"))
    filled = means.withColumn("next", following).withColumn("last", F.when(
        F.col("next").isNull(), F.col("start")).otherwise(F.least(F.col("next") - step, F.col("start") + longest_fill)))
    return (filled.withColumn("minute", F.explode(F.sequence("start", "last", F.lit(step).cast("bigint"))))
            .select("id", "minute", F.when(F.col("minute") == F.col("start"), F.col("n")).otherwise(0).alias("ct"), "avg_tmp"))


def silences(readings: DataFrame, timeout: int = 5) -> DataFrame:
    """Stretches of more than ``timeout`` seconds without a reading: id, silent_from, silent_to, seconds.

    Silence lies between the sessions of a sensor.  After its last session it lasts to the largest ``ts`` of
    all sensors, and ``silent_to`` is null.
    """
    active = event_sessions(readings, timeout).select(
        "id", F.col("session_start").alias("start"), (F.col("session_end") - timeout).alias("silent_from"))
    resumed = F.lead("start").over(Window.partitionBy("id").orderBy("start"))
    end = readings.agg(F.max("ts")).scalar()
    return (active.withColumn("silent_to", resumed)
            .withColumn("seconds", F.coalesce("silent_to", end) - F.col("silent_from"))
            .where(F.col("seconds") > timeout).select("id", "silent_from", "silent_to", "seconds"))
