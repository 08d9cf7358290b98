"""Readings joined with the settings of their sensor, and what follows from the limits in them.

A settings message holds for its sensor from ``valid_from`` on, until the next one does.  The join
is a running maximum over both tables in event-time order, so a hot sensor is split into ranges
of time and no reading meets more than one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import valid_double
from tidewater.operators.ordered import running_aggregates
from tidewater.session import work_root
from tidewater.sources.tables import MILLIS_THRESHOLD, event_time_readings

# Seconds of event time that one task handles of a sensor.
TIME_BUCKET = 600

SETTINGS = ("change_id", "site", "max_tmp")


def with_settings(readings: DataFrame, settings: DataFrame, bucket_width: int = TIME_BUCKET) -> DataFrame:
    """Add change_id, site and max_tmp in force at each reading's ``ts``, and over_limit.

    In force is the sensor's message with the largest ``valid_from`` not above ``ts``, of equal ones that with
    the largest ``change_id``, with all its fields, nulls too.  Readings without a usable ``ts`` or
    without a message get nulls.  ``over_limit`` is null where temperature or limit is null or NaN.
    """
    in_force = F.struct("valid_from", *SETTINGS)
    messages = settings.where(F.col("id").isNotNull() & F.col("valid_from").isNotNull()).select(
        "id", F.col("valid_from").alias("_time"), F.lit(0).alias("_kind"), in_force.alias("_message"))
    rows = readings.withColumns({"_time": F.when(F.col("ts") < MILLIS_THRESHOLD, F.col("ts")), "_kind": F.lit(1)})
    joined = running_aggregates(rows.unionByName(messages, allowMissingColumns=True), ["id"], ["_time", "_kind"],
                                {"_held": ("max", F.col("_message"))}, bucket_width)
    over = valid_double("tmp") > valid_double("max_tmp")
    return (joined.where("_kind = 1").select(*readings.columns, *[F.col(f"_held.{name}").alias(name) for name in SETTINGS])
            .withColumn("over_limit", over))


def breach_episodes(readings: DataFrame, settings: DataFrame, bucket_width: int = TIME_BUCKET) -> DataFrame:
    """Longest runs of a sensor's readings above its limit: id, first_seq, start_ts, end_ts, ct, peak_tmp.

    Readings are ordered by ``ts``, then ``seq``; those without a valid temperature or a usable ``ts`` are left out.
    A reading without a limit ends a run like one below it.
    """
    usable = event_time_readings(readings).where(valid_double("tmp").isNotNull()).select("seq", "id", "ts", "tmp")
    work_root(readings.sparkSession)
    # Both halves of the running count below read the joined rows, so they are written once.
    marked = with_settings(usable, settings, bucket_width).select(
        "seq", "id", "ts", "tmp", F.coalesce("over_limit", F.lit(False)).alias("over")).checkpoint()
    # Readings of one run have the same number of readings that are not over before them.
    counted = running_aggregates(marked, ["id"], ["ts", "seq"], {"_ended": ("sum", (~F.col("over")).cast("bigint"))}, bucket_width)
    return counted.where("over").groupBy("id", "_ended").agg(
        F.min(F.struct("ts", "seq"))["seq"].alias("first_seq"), F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count("*").alias("ct"), F.max("tmp").alias("peak_tmp")).drop("_ended")
