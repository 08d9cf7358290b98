"""Jobs over the sensor readings table.

Each job takes a session and the folder holding the tables and returns the
result as a DataFrame.  Readings are taken once per delivery id ``seq``;
ids compare exactly, so ``' th_1001'`` and ``'TH_1001'`` are other sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import user
from tidewater.functions.strings import valid_double
from tidewater.operators import alerts, lateness, quality, routing, running, series, settings, windows
from tidewater.operators.resources import (SensorCatalog, fahrenheit_with_id_check,
                                           map_with_resource)
from tidewater.session import bound_tasks
from tidewater.sinks import topics
from tidewater.sinks.documents import index_content
from tidewater.sinks.relational import latest_per_key, merge_into
from tidewater.sinks.stores import Store, deliver
from tidewater.sources import feed as feed_parsing
from tidewater.sources.tables import event_time_readings, feed, load, once_per_delivery, readings, sensor_settings

READINGS_COLS = ["seq", "id", "ts", "tmp"]


# Filters, projections and routes -----------------------------------------

def _one_sensor(spark: SparkSession, base_dir: str, sensor_id: str, filter_first: bool = True) -> DataFrame:
    """seq, id and tmp of one sensor.  Repeats are identical rows, so the filter goes first and reaches the scan."""
    rows = routing.select_sensor(load(spark, base_dir, "readings"), sensor_id, ("seq", "id", "tmp"), filter_first)
    return once_per_delivery(rows, "seq")


def high_temp_filter(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """Whole readings with a temperature strictly above the threshold."""
    high = routing.high_readings(load(spark, base_dir, "readings"), threshold)
    return once_per_delivery(high.select(*READINGS_COLS), "seq")


def sensor_select_where(spark: SparkSession, base_dir: str, sensor_id: str = "th_1001",
                        filter_first: bool = True) -> DataFrame:
    """seq, id and tmp of one sensor's readings."""
    return _one_sensor(spark, base_dir, sensor_id, filter_first)


def split_high_low(spark: SparkSession, base_dir: str, threshold: float = 30.0,
                   tags: tuple[str, ...] = ("high", "low")) -> DataFrame:
    """Readings tagged high or low, restricted to the selected tags."""
    tagged = routing.tag_by_threshold(readings(spark, base_dir), threshold)
    return routing.select_tags(tagged, tags).select(*READINGS_COLS, "tag")


def side_output_low_ids(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """Main output of high readings and side output of the other ids, in one pass."""
    return routing.main_and_side(readings(spark, base_dir), threshold)


def connect_warn_healthy(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """High readings as warnings with their temperature, the rest as healthy."""
    high, low = routing.split_high_low(readings(spark, base_dir), threshold)
    return routing.connect_warn_healthy(high, low)


def union_readings_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and the parsed CSV topic in one frame, duplicates kept."""
    parsed = feed_parsing.valid_readings(
        feed_parsing.parse_csv_readings(feed(spark, base_dir, feed_parsing.CSV_TOPIC)))
    return routing.union_same_type(
        {"readings": readings(spark, base_dir), "feed": parsed},
        {"readings": "seq", "feed": "msg_id"})


def id_parts_lateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading joined with the underscore-separated parts of its id."""
    return routing.id_parts(readings(spark, base_dir).select(*READINGS_COLS))


def declared_table(spark: SparkSession, base_dir: str, view: str = "readings_rt",
                   watermark_delay: str = "1 second") -> DataFrame:
    """Readings declared as a table with event time ``rt`` and a watermark.

    ``rt`` is the timestamp ``ts`` seconds after the epoch (null when ts is
    null; millisecond stamps give far-future times).  The watermark
    ``rt - 1 second`` is declared on the frame and the frame is registered
    as ``view``.
    """
    df = readings(spark, base_dir).select(*READINGS_COLS)
    df = df.withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", watermark_delay)
    df.createOrReplaceTempView(view)
    return df


def processing_time_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with ``pt``, the wall clock at which they are handled."""
    return readings(spark, base_dir).select(*READINGS_COLS, F.current_timestamp().alias("pt"))


# Aggregates and user functions -------------------------------------------

def count_avg_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor and their average valid temperature."""
    return readings(spark, base_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("ct"), F.avg(valid_double("tmp")).alias("avg_tmp"))




def udaf_avg_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average temperature per sensor through the registered user aggregate."""
    user.register(spark)
    return user.average_by_key(readings(spark, base_dir))


def udf_scalar_length(spark: SparkSession, base_dir: str, via_sql: bool = True) -> DataFrame:
    """Each reading with the length of its id from the registered scalar function."""
    user.register(spark)
    df = readings(spark, base_dir)
    if not via_sql:
        return df.select("seq", "id", user.length_column("id").alias("id_length"))
    df.createOrReplaceTempView("readings_for_length")
    return spark.sql("SELECT seq, id, char_count(id) AS id_length FROM readings_for_length")


def top_two_temps_per_sensor(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The n highest valid temperatures per sensor with ranks."""
    return running.top_n_per_key(readings(spark, base_dir), n)


def hourly_sensor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly event-time count, min, max and average per sensor."""
    return windows.hourly_stats(event_time_readings(readings(spark, base_dir)))


def docs_upsert_count(spark: SparkSession, base_dir: str, store: Store | None = None) -> DataFrame:
    """Upsert one document per (id, ts), ts as given, with its number of readings, and return the index's content."""
    df = readings(spark, base_dir).where(F.col("ts").isNotNull())
    df.createOrReplaceTempView("readings_for_docs")
    counts = spark.sql("SELECT id, ts, count(id) AS ct FROM readings_for_docs GROUP BY id, ts")
    return index_content(counts, ["id", "ts"], store)


# Running aggregates and OVER windows ---------------------------------------

def running_max_tmp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum per sensor; ts stays that of the sensor's first reading."""
    return running.running_max_first_fields(readings(spark, base_dir))


def running_max_by_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the earliest reading holding the sensor's highest temperature so far."""
    return running.running_max_by(readings(spark, base_dir))


def running_max_latest_ts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, its own ts with the sensor's highest temperature so far."""
    return running.running_max_latest(readings(spark, base_dir))


def over_arrival_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative count per sensor in arrival order."""
    return running.cumulative_count(readings(spark, base_dir))


def over_arrival_rows(spark: SparkSession, base_dir: str, preceding: int = 3) -> DataFrame:
    """Count and valid-temperature sum over the reading and 3 earlier ones."""
    return running.count_sum_last_rows(readings(spark, base_dir), preceding)


def over_event_time_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative count per sensor in event-time order, equal times as peers."""
    return running.event_time_count(event_time_readings(readings(spark, base_dir)))


def over_event_time_rows(spark: SparkSession, base_dir: str, preceding: int = 5) -> DataFrame:
    """Count and maximum over the reading and up to 5 earlier ones in event time."""
    return running.event_time_rows_max(event_time_readings(readings(spark, base_dir)), preceding)


def retract_changelog_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retractions and additions of the running count per sensor."""
    return running.retract_changelog(readings(spark, base_dir))


# Windows ------------------------------------------------------------------

def tumble_event_count(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Readings per sensor per event-time tumbling window."""
    return windows.event_windows(event_time_readings(readings(spark, base_dir)), size)


def tumble_event_sum(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Temperature sum per sensor per window with the ts of the first arrival."""
    return windows.window_sum_first_ts(event_time_readings(readings(spark, base_dir)), size)


def slide_event_count(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Readings per sensor per sliding event-time window."""
    return windows.event_windows(event_time_readings(readings(spark, base_dir)), size, slide)


def session_event_count(spark: SparkSession, base_dir: str, gap: int = 5) -> DataFrame:
    """Readings per sensor per event-time session."""
    return windows.event_sessions(event_time_readings(readings(spark, base_dir)), gap)


def tumble_proc_count(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Readings per sensor per processing-time tumbling window (recorded clock)."""
    df = readings(spark, base_dir)
    df.createOrReplaceTempView("readings_for_tumble")
    return spark.sql(f"""
        SELECT id, window.start AS window_start, window.end AS window_end, count(id) AS ct
        FROM readings_for_tumble
        GROUP BY id, window(arrived_at, '{size} seconds')""")


def slide_proc_count(spark: SparkSession, base_dir: str, slide: int = 2, size: int = 6) -> DataFrame:
    """Readings per sensor over sliding processing-time windows (recorded clock)."""
    df = readings(spark, base_dir)
    df.createOrReplaceTempView("readings_for_slide")
    return spark.sql(f"""
        SELECT id, window.start AS window_start, window.end AS window_end, count(id) AS ct
        FROM readings_for_slide
        GROUP BY id, window(arrived_at, '{size} seconds', '{slide} seconds')""")


def session_proc_count(spark: SparkSession, base_dir: str, gap: int = 5) -> DataFrame:
    """Readings per sensor per processing-time session (recorded clock)."""
    return windows.processing_sessions(readings(spark, base_dir), gap)


# Watermarks and late data ---------------------------------------------------

def _replay(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_time_readings(readings(spark, base_dir)).select(*READINGS_COLS)


def watermark_ascending_windows(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Window counts under a watermark that tolerates no disorder."""
    return lateness.window_counts_with_watermark(_replay(spark, base_dir), size, delay=0)


def watermark_bounded_windows(spark: SparkSession, base_dir: str, size: int = 5,
                              delay: int = 2) -> DataFrame:
    """Window counts under a watermark lagging the largest time by ``delay``."""
    return lateness.window_counts_with_watermark(_replay(spark, base_dir), size, delay=delay)


def allowed_lateness_firings(spark: SparkSession, base_dir: str, size: int = 5, delay: int = 2,
                             allowed: int = 2) -> DataFrame:
    """Every firing of event-time windows with allowed lateness."""
    return lateness.firing_trace(_replay(spark, base_dir), size, delay, allowed)


def late_side_output(spark: SparkSession, base_dir: str, size: int = 5, delay: int = 2,
                     allowed: int = 2) -> DataFrame:
    """Readings that arrived after their window closed."""
    return lateness.late_rows(_replay(spark, base_dir), size, delay, allowed)


def sliding_late_counts(spark: SparkSession, base_dir: str, size: int = 30, slide: int = 5,
                        delay: int = 2, allowed: int = 2) -> DataFrame:
    """Sliding window counts of accepted (reading, window) pairs."""
    return lateness.window_counts_with_watermark(_replay(spark, base_dir), size, delay, allowed,
                                                 slide)


def sliding_late_rows(spark: SparkSession, base_dir: str, size: int = 30, slide: int = 5,
                      delay: int = 2, allowed: int = 2) -> DataFrame:
    """Side output of the sliding count: readings with no accepted window."""
    return lateness.late_rows(_replay(spark, base_dir), size, delay, allowed, slide)


# Alerts and timers -----------------------------------------------------------

def jump_alert(spark: SparkSession, base_dir: str, jump: float = 10.0) -> DataFrame:
    """Readings that jump by more than ``jump`` from the sensor's previous one."""
    return alerts.jump_alerts(readings(spark, base_dir), jump)


def delayed_timer(spark: SparkSession, base_dir: str, delay: int = 5) -> DataFrame:
    """Each reading at once and a timer ``delay`` seconds after its arrival."""
    return alerts.delayed_timers(readings(spark, base_dir), delay)


def no_drop_alert(spark: SparkSession, base_dir: str, delay: int = 5) -> DataFrame:
    """Alerts for sensors whose temperature has not fallen for ``delay`` seconds."""
    return alerts.no_drop_alerts(readings(spark, base_dir), delay)


# Settings, series and silence ---------------------------------------------------

def readings_with_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with the settings in force for its sensor, and whether it is over the limit."""
    return settings.with_settings(readings(spark, base_dir).select(*READINGS_COLS), sensor_settings(spark, base_dir))


def limit_breach_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of readings above the limit that the sensor's settings allow, with length and peak."""
    return settings.breach_episodes(readings(spark, base_dir), sensor_settings(spark, base_dir))


def minute_series(spark: SparkSession, base_dir: str, step: int = 60, longest_fill: int = 600) -> DataFrame:
    """An even series of mean temperatures per sensor, with short gaps filled."""
    return series.even_series(event_time_readings(readings(spark, base_dir)), step, longest_fill)


def silence_report(spark: SparkSession, base_dir: str, timeout: int = 5) -> DataFrame:
    """Stretches without a reading per sensor, also those that last to the end."""
    bound_tasks(spark)
    return series.silences(event_time_readings(load(spark, base_dir, "readings")), timeout)


# Quality ----------------------------------------------------------------------

def readings_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor delivery and value quality counts over the raw rows."""
    return quality.readings_quality(load(spark, base_dir, "readings"))


def arrival_lag_profile(spark: SparkSession, base_dir: str, delay: int = 2) -> DataFrame:
    """Per sensor arrival lag behind event time, and the share later than ``delay`` seconds."""
    return quality.arrival_lag(event_time_readings(readings(spark, base_dir)), delay)


# Deliveries --------------------------------------------------------------------

def hash_latest_temp(spark: SparkSession, base_dir: str, store: Store | None = None) -> DataFrame:
    """Write each sensor's last temperature to the hash ``sensor`` and return its content."""
    kept = readings(spark, base_dir).where(F.col("tmp").isNotNull())
    latest = latest_per_key(kept, ["id"], ["tmp"], "seq")
    pairs = latest.select(F.lit("sensor").alias("hash"), F.col("id").alias("field"), topics.double_text(F.col("tmp")).alias("value"))
    return deliver(pairs, ["hash", "field"], "hash", store).select(
        F.col("field").alias("id"), F.col("value").cast("double").alias("tmp"))


def jdbc_latest_temp_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The temperature store after upserting each sensor's latest temperature."""
    kept = readings(spark, base_dir).where(F.col("tmp").isNotNull())
    latest = latest_per_key(kept, ["id"], ["tmp"], "seq").withColumnRenamed("tmp", "temp")
    return merge_into(load(spark, base_dir, "temp_store"), latest, ["id"])


def jdbc_count_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The count-per-sensor table once all readings have been read."""
    return readings(spark, base_dir).groupBy("id").agg(F.count(F.lit(1)).alias("ct"))


def kafka_csv_sink(spark: SparkSession, base_dir: str, sensor_id: str = "th_1001", store: Store | None = None) -> DataFrame:
    """Publish one sensor's readings as CSV messages ``id,tmp`` without a key, and return the topic's messages."""
    value = topics.csv_value([F.col("id"), topics.double_text(F.col("tmp"))])
    frame = _one_sensor(spark, base_dir, sensor_id).select("seq", F.lit(None).cast("string").alias("key"), value.alias("value"))
    return deliver(frame, ["seq"], "topic", store).select("value")


def docs_append_sink(spark: SparkSession, base_dir: str, sensor_id: str = "th_1001", store: Store | None = None) -> DataFrame:
    """Index one sensor's readings as typed documents named by seq, and return the index's content."""
    rows = _one_sensor(spark, base_dir, sensor_id).select("seq", "id", valid_double("tmp").alias("tmp"))
    return index_content(rows, ["seq"], store)


def calibrated_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings in Fahrenheit with an id check, through a per-task resource."""
    return map_with_resource(readings(spark, base_dir).select("seq", "id", "tmp"), SensorCatalog,
                             fahrenheit_with_id_check, "seq long, id string, tmp_f double, id_ok boolean",
                             lambda catalog: catalog.close())
