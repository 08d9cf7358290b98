"""Jobs over the sensor topic messages (CSV and JSON topics).

Messages are taken once per ``msg_id``.  Parsing never fails a job: each
message either becomes a typed reading or goes to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.strings import split_parts
from tidewater.operators import quality, routing
from tidewater.sinks.documents import index_content
from tidewater.sinks.stores import Store
from tidewater.sources import feed as parsing
from tidewater.sources.tables import feed, load


def feed_offset_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, repeats, offset range and gaps per topic partition."""
    return quality.offset_audit(load(spark, base_dir, "sensor_feed"))


def csv_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsing.parse_csv_readings(feed(spark, base_dir, parsing.CSV_TOPIC))


def json_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsing.parse_json_readings(feed(spark, base_dir, parsing.JSON_TOPIC))


def feed_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of the valid CSV messages."""
    return parsing.valid_readings(csv_parsed(spark, base_dir))


def feed_csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CSV messages that do not parse, with their raw value."""
    return parsing.quarantined(csv_parsed(spark, base_dir))


def feed_json_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of the valid JSON messages."""
    return parsing.valid_readings(json_parsed(spark, base_dir))


def feed_json_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON messages that do not parse, with their raw value."""
    return parsing.quarantined(json_parsed(spark, base_dir))


def feed_route_high_low(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """Valid CSV readings with their route, high or low."""
    valid = parsing.valid_readings(csv_parsed(spark, base_dir))
    return routing.tag_by_threshold(valid, threshold, name="route")


def json_topic_select(spark: SparkSession, base_dir: str, sensor_id: str = "th_1001") -> DataFrame:
    """SQL selection of one sensor's id and tmp from the typed JSON topic table."""
    parsing.valid_readings(json_parsed(spark, base_dir)).createOrReplaceTempView("json_readings")
    return spark.sql("SELECT msg_id, id, tmp FROM json_readings WHERE id = :sensor",
                     args={"sensor": sensor_id})


def explode_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per comma-separated field of each CSV message."""
    msgs = feed(spark, base_dir, parsing.CSV_TOPIC)
    return msgs.select("msg_id", F.posexplode(split_parts("value", ",")).alias("position", "field"))


def docs_raw_sink(spark: SparkSession, base_dir: str, store: Store | None = None) -> DataFrame:
    """Index the first three fields of each CSV message as text, and return the index's content."""
    msgs = feed(spark, base_dir, parsing.CSV_TOPIC).withColumn("_f", split_parts("value", ","))
    return index_content(msgs.where(F.size("_f") >= 3).select(
        "msg_id", F.get("_f", 0).alias("id"), F.get("_f", 1).alias("ts"), F.get("_f", 2).alias("tmp")), ["msg_id"], store)


def parse_word_count_csv(messages: DataFrame, value: str = "value") -> DataFrame:
    """Typed (word, count) rows from CSV messages split at the last comma."""
    text = F.col(value)
    cut = F.length(text) - F.locate(",", F.reverse(text)) + 1
    word = F.substr(text, F.lit(1), cut - 1)
    count = F.substr(text, cut + 1, F.length(text)).try_cast("bigint")
    return messages.select(word.alias("word"), count.alias("count"))
