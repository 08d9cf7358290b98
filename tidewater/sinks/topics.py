"""Message topics: frames in the Kafka sink schema.

Messages are built as ``key`` / ``value`` text columns (and optionally
``topic``).  Writing needs Spark's Kafka connector on the classpath; the
frames can be built, inspected and tested without it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double_text(c: Column) -> Column:
    """A double as the shortest decimal reading back to it (``30.0``, ``31.75``, ``NaN``)."""
    return c.cast("string")


def csv_value(cols: Sequence[Column]) -> Column:
    """Comma-joined text of the columns; a null becomes an empty field."""
    return F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def messages(df: DataFrame, value: Column, key: Column | None = None,
             topic: str | None = None) -> DataFrame:
    """Frame with the sink's columns: key (null when unkeyed), value, topic."""
    out = df.select((key if key is not None else F.lit(None).cast("string")).alias("key"),
                    value.alias("value"))
    if topic is not None:
        out = out.withColumn("topic", F.lit(topic))
    return out


def publish(frame: DataFrame, bootstrap_servers: str, topic: str | None = None,
            options: dict[str, str] | None = None) -> None:
    """Write a message frame to a topic through Spark's Kafka connector."""
    writer = frame.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.options(**(options or {})).save()


def publish_stream(frame: DataFrame, bootstrap_servers: str, checkpoint: str,
                   topic: str | None = None, options: dict[str, str] | None = None):
    """Start a stream writing a message frame to a topic."""
    writer = (frame.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint))
    if topic is not None:
        writer = writer.option("topic", topic)
    return writer.options(**(options or {})).start()


def read_topic(spark, bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Stream a topic's messages with their values as text."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .options(**(options or {})))
    return reader.load().select(
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        "topic", F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("partition_offset"), F.col("timestamp").alias("received_at"))
