"""Loading the keyed input tables.

Readings, feed messages and text lines arrive at least once: a repeated
delivery is an identical copy of the row with the same delivery id.  Every
job that counts or orders rows first keeps one copy per delivery id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import bound_tasks

# Delivery ids of the at-least-once tables.
DELIVERY_ID = {"readings": "seq", "sensor_feed": "msg_id", "text_lines": "line_id", "sensor_settings": "change_id"}

# Epoch-second stamps at or above this value are taken to be milliseconds.
MILLIS_THRESHOLD = 100_000_000_000


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def once_per_delivery(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one copy of each delivery; repeated deliveries are identical rows.

    Few rows are repeats, so they go to their tasks as they are: looking for repeats before the shuffle as
    well would sort each part of the table for nothing.
    """
    return df.repartition(id_col).dropDuplicates([id_col])


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, one row per distinct ``seq``: seq, id, ts, tmp, arrived_at."""
    bound_tasks(spark)
    return once_per_delivery(load(spark, base_dir, "readings"), "seq")


def sensor_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settings messages, one row per distinct ``change_id``."""
    return once_per_delivery(load(spark, base_dir, "sensor_settings"), "change_id")


def feed(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """Sensor topic messages, one row per distinct ``msg_id``.

    The topic filter is applied before de-duplication so that it reaches
    the parquet scan as a pushed filter.
    """
    df = load(spark, base_dir, "sensor_feed")
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return once_per_delivery(df, "msg_id")


def text_lines(spark: SparkSession, base_dir: str, source_prefix: str | None = None,
               keep_null: bool = False) -> DataFrame:
    """Text lines, one row per distinct ``line_id``.

    ``source_prefix`` selects landing files (``'landing/'``) or topic lines
    (``'topic:'``); null lines are skipped unless ``keep_null``.
    """
    df = load(spark, base_dir, "text_lines")
    if source_prefix is not None:
        df = df.where(F.col("source").startswith(source_prefix))
    if not keep_null:
        df = df.where(F.col("line").isNotNull())
    return once_per_delivery(df, "line_id")


def event_time_readings(df: DataFrame) -> DataFrame:
    """Readings usable in event time: ``ts`` present and in seconds."""
    return df.where(F.col("ts").isNotNull() & (F.col("ts") < MILLIS_THRESHOLD))
